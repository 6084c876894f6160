"""Filter the landing tables to the rows that a chart needs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from statpanel.domain import BASE_YEAR, BLACK, NATIONAL, WHITE
from statpanel.operators import (
    distinct_rows,
    filter_any_of,
    filter_since,
    slice_rows,
    split_rollup,
    union_by_name,
)
from statpanel.plans.current import filter_all_races, unpivot_limits
from statpanel.session import run_concurrently
from statpanel.sources.documents import read_reports, repartition_documents
from statpanel.sources.reports import STATE_TABLE_BOUNDS, explode_report_lines
from statpanel.sources.tables import (
    COVERAGE_ROWS,
    INCOME_ROWS,
    LIMIT_ROWS,
    POLICY_ROWS,
    RACE_ROWS,
    read_table,
)
from statpanel.storage import files
from statpanel.storage.parquet import store_table
from statpanel.storage.workspace import resolve_output_folder

# The measure column returned for each report table when listing its rollup and detail rows.
PRIMARY_MEASURE_COLUMNS = {
    INCOME_ROWS: "total",
    POLICY_ROWS: "total_medicaid_enrollment",
    COVERAGE_ROWS: "uninsured",
}


def whole_population_rows(spark: SparkSession, source: str) -> DataFrame:
    """Filter the state estimates to the all-races category."""
    return filter_all_races(read_table(spark, source, RACE_ROWS))


def compared_group_rows(spark: SparkSession, source: str) -> DataFrame:
    """Filter the state estimates to the two race groups that the charts compare."""
    return filter_any_of(
        read_table(spark, source, RACE_ROWS), "race_desc", (WHITE, BLACK)
    )


def recent_state_limits(
    spark: SparkSession, source: str, since: int = BASE_YEAR
) -> DataFrame:
    """Return the income limits from year ``since`` onward, excluding national rows."""
    limits_df = unpivot_limits(
        read_table(spark, source, LIMIT_ROWS), ["row_id", "location"]
    )
    return filter_since(limits_df, "year", since, exclude={"location": NATIONAL})


def state_code_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct state name and code pairs across all years of the state estimates."""
    return distinct_rows(
        filter_all_races(read_table(spark, source, RACE_ROWS)), ["name", "state"]
    )


def lines_by_position(
    spark: SparkSession,
    source: str,
    start: int = STATE_TABLE_BOUNDS.rows + 1,
    stop: int | None = None,
) -> DataFrame:
    """Slice each report's raw lines by position, defaulting to the notes and rows after row 52.

    The header is at position 0, blank lines are not counted, and ``stop`` is exclusive.
    """
    reports_df = repartition_documents(
        read_reports(spark, source).select("file_id", "content")
    )
    return slice_rows(explode_report_lines(reports_df), "row_no", start, stop)


def national_and_state_halves(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Split three report tables into published national rollup rows and state detail rows.

    Both splits are written with all their columns, to ``<table>/rollup`` and ``<table>/detail``.
    Returns every written row with its split name and primary measure.
    """
    output = resolve_output_folder(spark, output)

    def write_split(table: str, split: str, df: DataFrame) -> DataFrame:
        return store_table(df, files.join(output, table, split)).select(
            lit(table).alias("table_name"),
            "row_id",
            "location",
            lit(split).alias("half"),
            col(PRIMARY_MEASURE_COLUMNS[table]).alias("cell"),
        )

    writers = []
    for table in PRIMARY_MEASURE_COLUMNS:
        splits = split_rollup(read_table(spark, source, table), "location", NATIONAL)
        writers += [
            partial(write_split, table, split, df)
            for split, df in splits._asdict().items()
        ]
    return union_by_name(run_concurrently(spark, writers))
