"""Compare the stored coverage panel with new report files, and reload a year from them."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, struct, when

from statpanel.domain import COVERAGE_YEARS, MAIN_SHARES, SHARES
from statpanel.functions.columns import concat_matching_labels
from statpanel.operators import add_literal, cast_numeric, current_rows
from statpanel.operators.versions import RECENCY_ORDER
from statpanel.plans.current import COVERAGE_KEY, filter_state_rows
from statpanel.sources.decoded import filter_data_rows
from statpanel.sources.documents import read_reports, repartition_documents
from statpanel.sources.report_scans import SHARE_COLUMNS, filter_reports_by_period
from statpanel.sources.reports import decode_by_header
from statpanel.sources.tables import COVERAGE_ROWS, read_table
from statpanel.storage import files
from statpanel.storage.parquet import SUCCESS_MARKER, overwrite_partition, write_table
from statpanel.storage.workspace import resolve_output_folder


def current_shares(
    coverage: DataFrame,
    share_cols: Sequence[str],
    order_cols: Sequence[str] = RECENCY_ORDER,
) -> DataFrame:
    """Return the latest coverage shares for each state and year, cast to double."""
    latest_df = current_rows(
        filter_state_rows(coverage), COVERAGE_KEY, share_cols, order_cols
    )
    return cast_numeric(latest_df, dict.fromkeys(share_cols, "double"))


def released_shares(
    reports: DataFrame, years: Iterable[int], share_cols: Sequence[str]
) -> DataFrame:
    """Parse shares from report files, keeping the latest file's last row per state and year."""
    decoded_df = filter_data_rows(
        decode_by_header(
            repartition_documents(filter_reports_by_period(reports, periods=years)),
            SHARE_COLUMNS,
        )
    )
    coverage = decoded_df.withColumnRenamed("year", "data_year")
    return current_shares(coverage, share_cols, ["fetched_at", "file_id", "row_no"])


def replace_coverage_year(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    year: int = COVERAGE_YEARS[-1],
) -> DataFrame:
    """Reload one year of the stored coverage panel from report files, and return the panel.

    ``coverage_panel`` is partitioned by year and initialized from the landed coverage rows. The
    year's whole partition is overwritten, so states missing from the files are removed; other
    partitions are untouched. ``origin`` marks each row as ``stored`` or ``reloaded``.
    """
    path = files.join(resolve_output_folder(spark, output), "coverage_panel")
    if not files.exists(spark, files.join(path, SUCCESS_MARKER)):
        initial_df = current_shares(
            read_table(spark, source, COVERAGE_ROWS), MAIN_SHARES
        )
        write_table(add_literal(initial_df, "origin", "stored"), path, "data_year")

    release_df = released_shares(read_reports(spark, source), [year], MAIN_SHARES)
    reloaded_df = add_literal(release_df, "origin", "reloaded")
    overwrite_partition(reloaded_df, path, "data_year", year)
    return (
        spark.read.schema(reloaded_df.schema).parquet(path).select(*reloaded_df.columns)
    )


def coverage_release_diff(spark: SparkSession, source: str) -> DataFrame:
    """List the states and years that loading the coverage reports would add, remove or change.

    Shares are compared numerically, so ``.25`` equals ``0.250``.
    """
    snapshots = {
        "old": current_shares(read_table(spark, source, COVERAGE_ROWS), SHARES),
        "new": released_shares(read_reports(spark, source), COVERAGE_YEARS, SHARES),
    }
    old_df, new_df = (
        df.select(*COVERAGE_KEY, struct(*SHARES).alias(side))
        for side, df in snapshots.items()
    )
    changed_cols = concat_matching_labels(
        {name: expr(f"NOT old.{name} <=> new.{name}") for name in SHARES}
    )
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    return (
        old_df.join(new_df, list(COVERAGE_KEY), "full")
        .filter("NOT old <=> new")
        .select(
            *COVERAGE_KEY,
            change_type.alias("change"),
            when(change_type == "changed", changed_cols).alias("changed_columns"),
        )
    )
