"""Decode saved API responses: JSON arrays of rows, where the first row is the header."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, equal_null, get, isnull, lit, when

from statpanel.domain import DATASET_HEADERS, ESTIMATE_HEADERS
from statpanel.functions.columns import typed_literal
from statpanel.functions.json_table import is_json_table, parse_json_table
from statpanel.sources.decoded import (
    cell_at,
    filter_data_rows,
    find_header_positions,
    check_required_headers,
    string_array_literal,
    explode_records,
)
from statpanel.sources.documents import HTTP_OK, read_payloads, repartition_documents
from statpanel.storage import files
from statpanel.storage.parquet import materialize, write_table
from statpanel.storage.workspace import resolve_output_folder

FAILED = "failed"
MALFORMED = "malformed"


def payload_problem() -> Column:
    """Return a response's rejection reason, ``failed`` or ``malformed``, or null if it is valid."""
    is_http_ok = equal_null("http_status", lit(HTTP_OK))
    return when(~is_http_ok, FAILED).when(~is_json_table("body"), MALFORMED)


def parse_payloads(payloads_df: DataFrame) -> DataFrame:
    """Replace ``body`` with parsed ``records``, or ``problem`` and ``rejected_text`` if invalid."""
    is_valid = isnull("problem")
    return (
        payloads_df.withColumn("problem", payload_problem())
        .withColumns(
            {
                "records": when(is_valid, parse_json_table("body")),
                "rejected_text": when(~is_valid, col("body")),
            }
        )
        .drop("body")
    )


def expected_dataset_headers() -> Column:
    """Return the expected headers for a response's ``dataset``, or null for an unknown dataset."""
    return typed_literal(DATASET_HEADERS, "map<string, array<string>>")[col("dataset")]


def decode_payloads(
    payloads_df: DataFrame,
    columns: Mapping[str, str] = ESTIMATE_HEADERS,
    needed: Column | None = None,
) -> DataFrame:
    """Decode responses to string columns; ``columns`` maps each output name to its header.

    Columns are resolved by name against each response's header, so order does not matter and
    missing cells are null. Any header in ``needed`` that is missing is reported in ``problem``.
    """
    return bind_records(parse_payloads(payloads_df), columns, needed)


def bind_records(
    parsed_df: DataFrame, columns: Mapping[str, str], needed: Column | None = None
) -> DataFrame:
    """Decode parsed responses, resolving header positions once per response rather than per row."""
    header = get("records", 0)
    header_exprs = {
        "_at": find_header_positions(header, string_array_literal(columns.values()))
    }
    if needed is not None:
        header_exprs["problem"] = coalesce(
            "problem", check_required_headers(header, needed)
        )
    cell_exprs = {name: cell_at(f"_at[{index}]") for index, name in enumerate(columns)}
    records_df = explode_records(
        parsed_df.withColumns(header_exprs), col("records"), "records"
    )
    return records_df.withColumns(cell_exprs).drop("_at", "_cells")


def get_estimate_headers(*names: str) -> dict[str, str]:
    """Map the given estimate columns to their headers, for use with ``decode_payloads``."""
    return {name: ESTIMATE_HEADERS[name] for name in names}


def scan_header_json(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    columns: Mapping[str, str] = ESTIMATE_HEADERS,
) -> DataFrame:
    """Read all saved responses, from their table or JSON files, into a DataFrame of string cells.

    Invalid responses are excluded and quarantined in ``set_aside`` with the rejection reason.
    """
    payloads_df = repartition_documents(read_payloads(spark, source))
    decoded_df = materialize(decode_payloads(payloads_df, columns))
    invalid_df = decoded_df.filter("row_no = 0").withColumnRenamed(
        "rejected_text", "body"
    )
    quarantine_df = invalid_df.select(*payloads_df.columns, "problem").hint("rebalance")
    write_table(
        quarantine_df, files.join(resolve_output_folder(spark, output), "set_aside")
    )
    return filter_data_rows(decoded_df).select("payload_id", "row_no", *columns)
