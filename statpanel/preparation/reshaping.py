"""Unpivot the report tables from wide to long format."""

from pyspark.sql import DataFrame, SparkSession

from statpanel.domain import AGE_GROUPS, SHARES
from statpanel.functions.cells import plain_decimal
from statpanel.operators import melt, stack_compound
from statpanel.plans.current import unpivot_limits
from statpanel.sources.tables import AGE_ROWS, COVERAGE_ROWS, LIMIT_ROWS, read_table


def long_coverage_shares(spark: SparkSession, source: str) -> DataFrame:
    """Unpivot the six coverage shares to one row each, including missing values."""
    coverage_df = read_table(spark, source, COVERAGE_ROWS)
    id_cols = ["row_id", "location", "data_year"]
    return melt(coverage_df, id_cols, SHARES, "source", "share", plain_decimal)


def age_figures_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Unpivot age reports to a row per year and a column per age group, dropping empty years."""
    id_cols = ["row_id", "report", "location"]
    yearly_df = stack_compound(
        read_table(spark, source, AGE_ROWS), id_cols, parse=plain_decimal
    )
    return yearly_df.select(*id_cols, "year", *AGE_GROUPS)


def limits_by_period(spark: SparkSession, source: str) -> DataFrame:
    """Unpivot the published income limits to one row each, with the period's month and year."""
    return unpivot_limits(read_table(spark, source, LIMIT_ROWS), ["row_id", "location"])
