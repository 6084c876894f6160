"""Audit saved responses and report files before they are loaded."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_join,
    array_size,
    coalesce,
    count,
    get,
    lit,
    min_by,
    nullif,
    regexp_replace,
    sha2,
    struct,
    transform,
)

from statpanel.domain import NATIONAL
from statpanel.functions.cells import plain_decimal, parse_integer
from statpanel.functions.columns import all_not_null, any_not_null
from statpanel.functions.delimited import data_cells
from statpanel.operators import join_lookup
from statpanel.sources.decoded import filter_data_rows, string_array_literal
from statpanel.sources.documents import (
    read_payloads,
    read_reports,
    repartition_documents,
)
from statpanel.sources.payloads import decode_payloads, parse_payloads
from statpanel.sources.reports import (
    STATE_TABLE_BOUNDS,
    TableBounds,
    extract_report_tables,
)
from statpanel.storage import files
from statpanel.storage.parquet import write_table
from statpanel.storage.workspace import checkpoint, resolve_output_folder

# Columns expected in every response, regardless of dataset.
COMMON_HEADERS = ("NAME", "STABREV", "PCTUI_PT", "time", "state")


def payload_audit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Classify each saved response as ``failed``, ``malformed``, ``empty`` or ``ok``.

    For valid responses, also report the row count, the number of rows whose length differs from the
    header, any missing common columns and, for duplicates, the first identical response in the
    batch. Invalid responses are written to ``quarantine``.
    """
    payloads = read_payloads(spark, source)
    header = get("records", 0)
    ragged_records = F.filter(
        "records", lambda record: array_size(record) != array_size(header)
    )
    missing_columns = array_join(
        array_except(string_array_literal(COMMON_HEADERS), header), ","
    )
    # Compare response bodies by hash to avoid shuffling them.
    audit_df = checkpoint(
        parse_payloads(
            repartition_documents(payloads).withColumn("digest", sha2("body", 256))
        )
        .withColumns(
            {
                "verdict": F.expr(
                    "coalesce(problem, if(array_size(records) = 1, 'empty', 'ok'))"
                ),
                "n_rows": array_size("records") - 1,
                "n_ragged": array_size(ragged_records),
                "absent_columns": nullif(missing_columns, lit("")),
            }
        )
        .drop("records")
    )
    invalid_df = audit_df.filter("problem IS NOT NULL").withColumnRenamed(
        "rejected_text", "body"
    )
    write_table(
        invalid_df.select(*payloads.columns, "verdict").hint("rebalance"),
        files.join(resolve_output_folder(spark, output), "quarantine"),
    )

    duplicate_key = ["batch_id", "digest"]
    originals = audit_df.filter("problem IS NULL").groupBy(*duplicate_key)
    originals = originals.agg(F.min("payload_id").alias("original"))
    return join_lookup(audit_df, originals, duplicate_key, how="left").selectExpr(
        "payload_id",
        "verdict",
        "n_rows",
        "n_ragged",
        "absent_columns",
        "if(problem IS NULL AND original < payload_id, original, NULL) AS repeat_of",
    )


def repeated_estimates(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate estimates within a batch and flag those with conflicting rates.

    The chart tables are not deduplicated, so a duplicate estimate is plotted twice. If it is
    ``conflicting``, a chart shows two values; the rate from the latest response is included to
    resolve the conflict.
    """
    estimates = filter_data_rows(
        decode_payloads(repartition_documents(read_payloads(spark, source)))
    ).withColumns(
        {
            "category": coalesce("race_desc", "age_desc"),
            "year": parse_integer("time", "int"),
            "rate": plain_decimal("pctui_pt"),
        }
    )
    latest = F.max(struct("fetched_at", "payload_id", "row_no", "rate"))
    rates_match = F.expr(
        "count(rate) = 0 OR (count(rate) = count(*) AND min(rate) = max(rate))"
    )
    return (
        estimates.filter(
            all_not_null(["state", "year"]) & any_not_null(["county", "category"])
        )
        .groupBy("batch_id", "dataset", "state", "county", "category", "year")
        .agg(
            count("*").alias("n_rows"),
            (~rates_match).alias("conflicting"),
            latest["payload_id"].alias("latest_payload_id"),
            latest["rate"].alias("latest_rate"),
        )
        .filter("n_rows > 1")
    )


def report_frame_audit(
    spark: SparkSession, source: str, frame: TableBounds = STATE_TABLE_BOUNDS
) -> DataFrame:
    """Check that the fixed table bounds neither include notes nor truncate a report's state rows.

    Within the bounds, count national rows, duplicate locations, notes (single-cell rows) and rows
    wider than the header. ``n_cut_rows`` counts the lines beyond the bounds that look like data.
    All counts are computed within the report's own DataFrame row, so they require no shuffle.
    """
    reports = repartition_documents(
        read_reports(spark, source).select("file_id", "content")
    )

    def parse_records(start: int, length: Column | int) -> Column:
        return transform(F.slice("lines", start + 1, length), data_cells)

    parsed_df = extract_report_tables(reports, frame).select(
        "file_id",
        array_size("header").alias("width"),
        parse_records(1, frame.rows).alias("kept"),
        parse_records(frame.rows + 1, array_size("lines")).alias("cut"),
    )
    locations = array_compact(transform("kept", lambda cells: get(cells, 0)))
    count_exprs = {
        "n_columns": "width",
        "n_rows": "array_size(kept)",
        "n_national": f"array_size(filter(locations, location -> location = '{NATIONAL}'))",
        "n_repeated": "array_size(locations) - array_size(array_distinct(locations))",
        "n_notes": "array_size(filter(kept, cells -> array_size(cells) = 1))",
        "n_wide": "array_size(filter(kept, cells -> array_size(cells) > width))",
        "n_cut_rows": "array_size(filter(cut, cells -> array_size(cells) > 1))",
    }
    error_count_expr = "n_repeated + n_notes + n_wide + n_cut_rows"
    return (
        parsed_df.withColumn("locations", locations)
        .selectExpr(
            "file_id",
            *(f"coalesce({expr}, 0) AS {name}" for name, expr in count_exprs.items()),
        )
        .withColumn(
            "ok",
            F.expr(
                f"n_rows = {frame.rows} AND n_national = 1 AND {error_count_expr} = 0"
            ),
        )
    )


def header_drift(spark: SparkSession, source: str) -> DataFrame:
    """Detect schema drift: columns added, removed or reordered relative to a report's baseline.

    Reports are grouped into families by file name with digits removed. A family's baseline is its
    most frequent header, with ties broken by the lowest file ID.
    """
    reports = repartition_documents(
        read_reports(spark, source).select("file_id", "file_name", "content")
    )
    family = regexp_replace("file_name", "[0-9]", "").alias("family")
    headers = checkpoint(
        extract_report_tables(reports).select("file_id", family, "header")
    )
    headers = headers.filter("header IS NOT NULL")

    baseline_headers = (
        headers.groupBy("family", "header")
        .agg(struct(-count("*"), F.min("file_id")).alias("precedence"))
        .groupBy("family")
        .agg(min_by("header", "precedence").alias("usual"))
    )
    return (
        join_lookup(headers, baseline_headers, "family")
        .filter("header != usual")
        .selectExpr(
            "file_id",
            "family",
            "array_size(array_except(header, usual)) AS n_added",
            "array_size(array_except(usual, header)) AS n_lost",
            "array_intersect(header, usual) != array_intersect(usual, header) AS reordered",
        )
    )
