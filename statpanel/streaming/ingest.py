"""Streaming ingestion of API payloads and reports, and batch readiness tracking."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    expr,
    when,
)

from statpanel.domain import EXPECTED_FILES, NATIONAL, SNAPSHOT_YEAR
from statpanel.functions.cells import percent_as_fraction, parse_integer
from statpanel.functions.delimited import split_non_blank_lines
from statpanel.functions.json_table import is_json_table
from statpanel.operators import union_by_name
from statpanel.plans.coverage import coverage_shares
from statpanel.session import run_concurrently
from statpanel.sources.documents import HTTP_OK, repartition_documents
from statpanel.sources.payloads import decode_payloads
from statpanel.sources.report_scans import SHARE_COLUMNS, filter_reports_by_period
from statpanel.sources.reports import STATE_TABLE_BOUNDS, decode_by_header
from statpanel.sources.tables import PAYLOADS, REPORTS
from statpanel.storage import files
from statpanel.storage.increments import AppendTable, KeyedTable
from statpanel.storage.workspace import resolve_output_folder
from statpanel.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    run_stream,
    read_table_stream,
)

# Datasets that must be present for the snapshot year before a batch can be published.
REQUIRED_DATASETS = ("race", "county")

_ESTIMATES_SCHEMA = """
    payload_id bigint, row_no int, dataset string, name string, state string, county string,
    category string, time int, percent_uninsured double
"""
_PAYLOAD_QUARANTINE_SCHEMA = """
    payload_id bigint, batch_id bigint, dataset string, http_status int, problem string,
    rejected_text string
"""
_SHARES_SCHEMA = """
    file_id bigint, row_no int, year int, half string, location string, employer double,
    medicaid double, uninsured double, other double
"""
_REPORT_QUARANTINE_SCHEMA = """
    file_id bigint, batch_id bigint, file_name string, problem string, rejected_text string
"""
_STATUS_SCHEMA = "batch_id bigint, n_files int, n_datasets int, ready_at timestamp_ntz"


def _route_micro_batch(
    decoded_df: DataFrame, epoch_id: int, routes: Mapping[str, AppendTable]
) -> None:
    """Append matching rows to each route's table, caching the micro-batch to decode it once."""
    output_columns = {name for table in routes.values() for name in table.columns}
    decoded_df = decoded_df.select(
        *(name for name in decoded_df.columns if name in output_columns)
    ).persist()
    try:
        writers = [
            partial(table.write, decoded_df.filter(condition), epoch_id)
            for condition, table in routes.items()
        ]
        run_concurrently(decoded_df.sparkSession, writers)
    finally:
        decoded_df.unpersist()


def stream_payload_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream API payloads from all datasets into a single typed table, ``estimates``.

    Invalid payloads are written to ``quarantine`` with the rejection reason.
    """
    output = resolve_output_folder(spark, output)
    estimates = AppendTable(spark, files.join(output, "estimates"), _ESTIMATES_SCHEMA)
    quarantine = AppendTable(
        spark, files.join(output, "quarantine"), _PAYLOAD_QUARANTINE_SCHEMA
    )

    def process_batch(payloads_df: DataFrame, epoch_id: int) -> None:
        typed_df = decode_payloads(repartition_documents(payloads_df)).withColumns(
            {
                "category": coalesce("race_desc", "age_desc"),
                "time": parse_integer("time", "int"),
                "percent_uninsured": percent_as_fraction("pctui_pt"),
            }
        )
        _route_micro_batch(
            typed_df, epoch_id, {"row_no > 0": estimates, "row_no = 0": quarantine}
        )

    run_stream(
        read_table_stream(spark, source, PAYLOADS, pace), output, process_batch, pace
    )
    return estimates.read()


def stream_report_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream and clean yearly coverage reports, including reports for new years.

    Writes national rows to ``rollup`` and all other rows to ``detail``, and returns their union.
    Files missing a header or a share column are quarantined in ``set_aside``.
    """
    output = resolve_output_folder(spark, output)
    rollup = AppendTable(spark, files.join(output, "rollup"), _SHARES_SCHEMA)
    detail = AppendTable(spark, files.join(output, "detail"), _SHARES_SCHEMA)
    routes = {
        "row_no > 0 AND half = 'rollup'": rollup,
        "row_no > 0 AND half = 'detail'": detail,
        "row_no = 0": AppendTable(
            spark, files.join(output, "set_aside"), _REPORT_QUARANTINE_SCHEMA
        ),
    }

    def process_batch(reports_df: DataFrame, epoch_id: int) -> None:
        shares_df = coverage_shares(
            decode_by_header(repartition_documents(reports_df), SHARE_COLUMNS)
        )
        row_type = when(col("location") == NATIONAL, "rollup").otherwise("detail")
        _route_micro_batch(shares_df.withColumn("half", row_type), epoch_id, routes)

    coverage_reports_df = filter_reports_by_period(
        read_table_stream(spark, source, REPORTS, pace), periods=None
    )
    run_stream(coverage_reports_df, output, process_batch, pace)
    return union_by_name([rollup.read(), detail.read()])


def _match_required_inputs(reports_df: DataFrame, payloads_df: DataFrame) -> DataFrame:
    """Return each input's batch ID, fetch time and matched requirement (``need``, null if none)."""
    is_valid_report = col("file_name").isin(*EXPECTED_FILES) & (
        array_size(split_non_blank_lines("content", STATE_TABLE_BOUNDS.skip)) > 1
    )
    is_valid_payload = (
        col("dataset").isin(*REQUIRED_DATASETS)
        & expr(
            f"coalesce(request_year = {SNAPSHOT_YEAR}, true) AND http_status = {HTTP_OK}"
        )
        & is_json_table("body", min_data_rows=1)
    )
    inputs = [
        (reports_df, is_valid_report, "file_name"),
        (payloads_df, is_valid_payload, "dataset"),
    ]
    return union_by_name(
        df.select(
            "batch_id", "fetched_at", when(is_valid, col(column_name)).alias("need")
        )
        for df, is_valid, column_name in inputs
    )


def stream_batch_readiness(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track when each download batch is ready to publish, using the payload and report streams.

    A batch requires its 18 expected files and the race and county estimates for 2018, each with at
    least one data row. ``ready_at`` is the earliest time at which all required inputs were present.
    Results are upserted into the ``status`` table.
    """
    output = resolve_output_folder(spark, output)
    status = KeyedTable(
        spark, files.join(output, "status"), _STATUS_SCHEMA, ("batch_id",)
    )

    def get_first_fetch_times(required_inputs: tuple[str, ...]) -> Column:
        first_fetch_times = (
            expr(f"min(if(need = '{name}', fetched_at, NULL))")
            for name in required_inputs
        )
        return array_compact(array(*first_fetch_times))

    # State per batch is bounded to one timestamp per required input, regardless of input volume.
    batches_df = (
        _match_required_inputs(
            *(
                read_table_stream(spark, source, name, pace)
                for name in (REPORTS, PAYLOADS)
            )
        )
        .groupBy("batch_id")
        .agg(
            get_first_fetch_times(EXPECTED_FILES).alias("files"),
            get_first_fetch_times(REQUIRED_DATASETS).alias("datasets"),
        )
    )
    n_required = len(EXPECTED_FILES) + len(REQUIRED_DATASETS)
    updates_df = batches_df.selectExpr(
        "batch_id",
        "size(files) AS n_files",
        "size(datasets) AS n_datasets",
        f"if(size(files || datasets) = {n_required}, array_max(files || datasets), NULL) AS ready_at",
    )
    run_stream(updates_df, output, status.upsert, pace)
    return status.read()
