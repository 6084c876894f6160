"""Latest-record views of the landed tables, used by most checks, analyses and models.

Rows are always deduplicated to the latest per key before their values are validated, so a newer
``N/A`` overrides an older value.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, min_by, size, sort_array, struct

from statpanel.domain import ALL_RACES, ESTIMATE_YEARS, EXPANDED, NATIONAL, NOT_EXPANDED
from statpanel.functions.cells import plain_decimal
from statpanel.operators import (
    current_rows,
    filter_any_of,
    filter_equals,
    keep_numbers,
    relabel_period,
    split_rollup,
    split_to_columns,
    stack_columns,
    stack_compound,
)
from statpanel.sources.tables import LIMIT_ROWS, WIDE_TABLE_IDS

COUNTY_KEY = ("geoid", "data_year")
STATE_KEY = ("state", "data_year")
COVERAGE_KEY = ("location", "data_year")

# The limits for 2010 were recorded a month early.
LIMIT_COLUMN_REMAP = {"december_2009": "january_2010"}


def filter_state_rows(df: DataFrame) -> DataFrame:
    """Exclude the national rollup rows from a report table."""
    return split_rollup(df, "location", NATIONAL).detail


def filter_all_races(race_df: DataFrame) -> DataFrame:
    """Keep only the estimates for a state's whole population."""
    return filter_equals(race_df, "race_desc", ALL_RACES)


def county_rates(county_df: DataFrame, *cols: str) -> DataFrame:
    """Return the latest ``rate``, in percent, per county and year, dropping non-numeric values."""
    latest_df = current_rows(county_df, COUNTY_KEY, [*cols, "pctui_pt"])
    return keep_numbers(latest_df, "pctui_pt", "rate")


def build_county_histories(rates: DataFrame) -> DataFrame:
    """Collect each county's ``years`` and ``rates`` into parallel arrays, by ascending year."""
    series = sort_array(collect_list(struct("data_year", "rate"))).alias("series")
    histories = rates.groupBy("geoid").agg(series)
    return histories.selectExpr(
        "geoid", "series.data_year AS years", "series.rate AS rates"
    )


def build_county_profiles(
    county_df: DataFrame, *cols: str, years: Sequence[int] = ESTIMATE_YEARS
) -> DataFrame:
    """Return the rates (``profile``) and latest ``cols`` of counties with rates for all years."""
    rates = county_rates(filter_any_of(county_df, "data_year", years), *cols)
    series = sort_array(collect_list(struct("data_year", "rate", *cols)))
    latest_exprs = (f"element_at(series, -1).{name} AS {name}" for name in cols)
    return (
        rates.groupBy("geoid")
        .agg(series.alias("series"))
        .filter(size("series") == len(years))
        .selectExpr("geoid", *latest_exprs, "series.rate AS profile")
    )


def get_state_names(race_df: DataFrame) -> DataFrame:
    """Map each ``state`` to its earliest name (``location``), which reports keep after a rename."""
    earliest_name = min_by("name", struct("data_year", "row_id")).alias("location")
    return race_df.filter("name IS NOT NULL").groupBy("state").agg(earliest_name)


def get_expansion_flags(policy_df: DataFrame) -> DataFrame:
    """Return the latest raw ``expanded_medicaid`` flag for each location."""
    return current_rows(policy_df, "location", "expanded_medicaid")


def get_expansion_cohorts(policy_df: DataFrame) -> DataFrame:
    """Return the locations whose latest flag is ``EXPANDED`` or ``NOT_EXPANDED``."""
    flags = get_expansion_flags(policy_df)
    return filter_any_of(flags, "expanded_medicaid", (EXPANDED, NOT_EXPANDED))


def get_limit_period_columns(limits_df: DataFrame) -> list[str]:
    """Return the period column names of the income limits table."""
    return [
        name for name in limits_df.columns if name not in WIDE_TABLE_IDS[LIMIT_ROWS]
    ]


def unpivot_limits(limits_df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot to one ``month``, ``year``, ``elig_limit`` row per period with a numeric limit."""
    wide_df = relabel_period(
        limits_df.select(*id_cols, *get_limit_period_columns(limits_df)),
        LIMIT_COLUMN_REMAP,
    )
    long_df = keep_numbers(
        stack_columns(wide_df, id_cols, "period", "elig_limit"), "elig_limit"
    )
    return split_to_columns(long_df, "period", "_", ["month", "year"]).select(
        *id_cols, "month", col("year").try_cast("int").alias("year"), "elig_limit"
    )


def get_yearly_limits(limits_df: DataFrame) -> DataFrame:
    """Return the latest ``elig_limit`` per location and ``year``, dropping non-numeric values."""
    latest_df = current_rows(limits_df, "location", get_limit_period_columns(limits_df))
    return unpivot_limits(latest_df, ["location"]).drop("month")


def get_yearly_age_metrics(age_df: DataFrame) -> DataFrame:
    """Return the latest ``adults``, ``children`` and ``total`` per location, report and year."""
    keys = ["location", "report"]
    return stack_compound(current_rows(age_df, keys), keys, parse=plain_decimal)
