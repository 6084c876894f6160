"""Select, rename and add columns so the landing tables match downstream schemas."""

from pyspark.sql import DataFrame, SparkSession

from statpanel.domain import MAIN_SHARES, POLICY_COUNTS
from statpanel.operators import (
    add_literal,
    drop_columns,
    relabel_period,
    rename_columns,
    rename_positional,
    select_columns,
)
from statpanel.plans.current import LIMIT_COLUMN_REMAP
from statpanel.sources.tables import (
    COVERAGE_ROWS,
    INCOME_ROWS,
    LIMIT_ROWS,
    POLICY_ROWS,
    RACE_ROWS,
    read_table,
)

INCOME_REPORT_YEAR = 2018


def main_coverage_shares(spark: SparkSession, source: str) -> DataFrame:
    """Select the coverage key and the three main shares; other columns are pruned from the scan."""
    coverage_df = read_table(spark, source, COVERAGE_ROWS)
    return select_columns(
        coverage_df, ["row_id", "location", "data_year", *MAIN_SHARES]
    )


def income_bands_only(spark: SparkSession, source: str) -> DataFrame:
    """Drop the total and footnotes columns from the income table, keeping the four bands."""
    return drop_columns(read_table(spark, source, INCOME_ROWS), ["total", "footnotes"])


def readable_race_columns(spark: SparkSession, source: str) -> DataFrame:
    """Rename the race table's columns from API variable codes to readable names."""
    column_mapping = {
        "nui_pt": "number_uninsured",
        "pctui_pt": "rate",
        "race_desc": "race_category",
    }
    return rename_columns(read_table(spark, source, RACE_ROWS), column_mapping)


def short_policy_columns(spark: SparkSession, source: str) -> DataFrame:
    """Rename the expansion report's columns by position to short chart labels."""
    policy_df = read_table(spark, source, POLICY_ROWS)
    report_df = select_columns(
        policy_df, ["row_id", "location", "expanded_medicaid", *POLICY_COUNTS]
    )
    count_cols = ["enrolled", "by_expansion", "newly_eligible", "eligible_before"]
    return rename_positional(report_df, ["row_id", "location", "expanded", *count_cols])


def dated_income_rows(spark: SparkSession, source: str) -> DataFrame:
    """Add the income report's ``data_year`` as a join key for the yearly tables."""
    return add_literal(
        read_table(spark, source, INCOME_ROWS), "data_year", INCOME_REPORT_YEAR
    )


def limits_with_2010(spark: SparkSession, source: str) -> DataFrame:
    """Relabel the income limits of December 2009 as January 2010, the year that has no column."""
    return relabel_period(read_table(spark, source, LIMIT_ROWS), LIMIT_COLUMN_REMAP)
