"""Report data quality issues in the raw downloads that need fixing before publishing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    col,
    get,
    inline,
    isnull,
    lit,
    posexplode_outer,
    struct,
    transform,
    when,
)

from statpanel import domain
from statpanel.functions.cells import is_malformed
from statpanel.operators import filter_any_of
from statpanel.plans.estimates import ESTIMATE_TYPES
from statpanel.publishing.feeds import REPORT_EXPORTS, RESPONSES, make_document_loader
from statpanel.sources.decoded import string_array_literal
from statpanel.sources.documents import repartition_documents
from statpanel.sources.payloads import (
    expected_dataset_headers,
    get_estimate_headers,
    parse_payloads,
)
from statpanel.sources.reports import extract_report_tables, parse_table_records
from statpanel.storage import files
from statpanel.storage.parquet import store_table
from statpanel.storage.workspace import resolve_output_folder

LOCATION = domain.LOCATION_HEADER["location"]
TEXT_HEADERS = (LOCATION, "Footnotes")

# Columns that locate a finding within its document; null where not applicable.
CELL_COLUMN_TYPES = {"row_no": "int", "column_name": "string", "cell": "string"}


def download_findings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List unreadable inputs, missing columns and malformed cells across all responses and reports.

    An input is ``unreadable`` if it is empty, failed or has no header. Otherwise, each missing
    required column is flagged ``absent``, and each cell in a numeric column that is neither a number
    nor a known marker is flagged ``junk``, whether or not a chart uses its row. The results are also
    written to ``findings``.
    """
    load_documents = make_document_loader(spark, source)
    findings = _validate_responses(load_documents(RESPONSES)).union(
        _validate_reports(load_documents(REPORT_EXPORTS))
    )
    path = files.join(
        resolve_output_folder(spark, output), "findings", "download_findings"
    )
    return store_table(findings.hint("rebalance"), path)


def _validate_responses(payloads: DataFrame) -> DataFrame:
    known_payloads = repartition_documents(
        filter_any_of(payloads, "dataset", domain.DATASET_HEADERS)
    )
    parsed_df = parse_payloads(known_payloads).withColumn("header", get("records", 0))
    numeric_headers = list(get_estimate_headers(*ESTIMATE_TYPES).values())
    numeric_mask = transform("header", lambda name: name.isin(numeric_headers))
    return _validate_documents(
        parsed_df, "payload", "payload_id", expected_dataset_headers(), numeric_mask
    )


def _validate_reports(reports: DataFrame) -> DataFrame:
    expected_reports = repartition_documents(
        filter_any_of(reports, "file_name", domain.EXPECTED_FILES)
    )
    parsed_df = extract_report_tables(expected_reports).withColumn(
        "records", parse_table_records()
    )

    def build_required_headers(headers: dict[str, str]) -> Column:
        return string_array_literal([LOCATION, *headers.values(), "Total"])

    file_name = col("file_name")
    required_headers = (
        when(
            file_name.isin(*domain.COVERAGE_FILES),
            build_required_headers(domain.SHARE_HEADERS),
        )
        .when(
            file_name == domain.INCOME_FILE,
            build_required_headers(domain.INCOME_BAND_HEADERS),
        )
        .when(file_name != domain.POLICY_FILE, string_array_literal([LOCATION]))
    )

    def is_numeric_column(name: Column, index: Column) -> Column:
        is_count = index.isin(*map(domain.POLICY_COLUMNS.index, domain.POLICY_COUNTS))
        is_text = name.isin(*TEXT_HEADERS)
        return when(file_name == domain.POLICY_FILE, is_count).otherwise(~is_text)

    return _validate_documents(
        parsed_df,
        "report",
        "file_id",
        required_headers,
        transform("header", is_numeric_column),
    )


def _validate_documents(
    documents: DataFrame,
    kind: str,
    id_col: str,
    required_headers: Column,
    numeric_mask: Column,
) -> DataFrame:
    """Return the findings for documents that have ``header`` and ``records`` columns.

    ``numeric_mask`` flags the header positions whose cells are validated as numbers.
    """

    def build_finding(problem: str, **details: Column) -> Column:
        fields = (
            lit(details.get(name)).cast(dtype).alias(name)
            for name, dtype in CELL_COLUMN_TYPES.items()
        )
        return struct(lit(problem).alias("problem"), *fields)

    def build_malformed_finding(index: Column) -> Column:
        name = get("header", index)
        cell = get("cells", index)
        return build_finding("junk", row_no=col("at"), column_name=name, cell=cell)

    def get_index_to_validate(is_numeric: Column, index: Column) -> Column:
        is_first_occurrence = (
            array_position("header", get("header", index)) == index + 1
        )
        return when(is_numeric & is_first_occurrence, index)

    malformed_findings = transform(
        F.filter("places", lambda index: is_malformed(get("cells", index))),
        build_malformed_finding,
    )
    missing_column_findings = transform(
        "lacking", lambda name: build_finding("absent", column_name=name)
    )
    record_findings = (
        when(isnull("header"), array(build_finding("unreadable")))
        .when(col("at") == 0, missing_column_findings)
        .otherwise(malformed_findings)
    )
    header_exprs = {
        "places": array_compact(transform(numeric_mask, get_index_to_validate)),
        "lacking": array_except(required_headers, "header"),
    }
    exploded_records = posexplode_outer("records").alias("at", "cells")
    lineage_cols = "batch_id", lit(kind).alias("kind"), col(id_col).alias("input_id")
    return (
        documents.withColumns(header_exprs)
        .select("batch_id", id_col, "header", *header_exprs, exploded_records)
        .select(*lineage_cols, inline(record_findings))
    )
