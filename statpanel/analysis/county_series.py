"""Time series analyses of county uninsured rates.

The input is first deduplicated to the latest revision per county and year, so window partitions
and groups stay small no matter how often a county was fetched.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    regr_intercept,
    regr_slope,
    regr_sxy,
    regr_syy,
    sqrt,
    when,
)

from statpanel.domain import BASE_YEAR, ESTIMATE_YEARS
from statpanel.functions.cells import round_float_error, plain_decimal
from statpanel.operators import current_rows
from statpanel.plans.current import COUNTY_KEY, county_rates
from statpanel.sources.tables import COUNTY_ROWS, read_table

# A line through two points would always fit perfectly.
MIN_TREND_YEARS = 3


def county_year_over_year(
    spark: SparkSession, source: str, window_years: int = 3
) -> DataFrame:
    """Compute the year-over-year change and moving average of each county's rate.

    Both use calendar years: after a gap, the change is null and the average covers fewer values.
    """
    year_window = Window.partitionBy("geoid").orderBy("data_year")
    rolling_window = year_window.rangeBetween(1 - window_years, 0)
    is_consecutive = lag("data_year").over(year_window) + 1 == col("data_year")
    return county_rates(read_table(spark, source, COUNTY_ROWS)).withColumns(
        {
            "change": when(
                is_consecutive,
                round_float_error(col("rate") - lag("rate").over(year_window)),
            ),
            "n_window": count("rate").over(rolling_window).cast("int"),
            "moving_mean": round_float_error(avg("rate").over(rolling_window)),
        }
    )


def county_wide_by_year(
    spark: SparkSession, source: str, years: Sequence[int] = ESTIMATE_YEARS
) -> DataFrame:
    """Pivot county rates to wide format, with one row per county and one column per year."""
    current = current_rows(
        read_table(spark, source, COUNTY_ROWS), COUNTY_KEY, ["name", "pctui_pt"]
    )
    rate_cols = (
        expr(f"max(rate) FILTER (WHERE data_year = {y:d}) AS rate_{y:d}") for y in years
    )
    return (
        current.withColumn("rate", plain_decimal("pctui_pt"))
        .groupBy("geoid")
        .agg(max_by("name", "data_year").alias("name"), *rate_cols)
    )


def fill_county_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Fill gaps in each county's series by linear interpolation and flag the filled years.

    Does not extrapolate before a county's first rate or after its last.
    """
    year_window = Window.partitionBy("geoid").orderBy("data_year")
    lead_cols = {
        "next_year": lead("data_year").over(year_window),
        "next_rate": lead("rate").over(year_window),
    }
    interpolated = expr(
        "rate + (next_rate - rate) * (year - data_year) / (next_year - data_year)"
    )
    is_filled = expr("year > data_year")
    return (
        county_rates(read_table(spark, source, COUNTY_ROWS))
        .withColumns(lead_cols)
        .selectExpr(
            "*",
            "explode(sequence(data_year, coalesce(next_year - 1, data_year))) AS year",
        )
        .select(
            "geoid",
            col("year").alias("data_year"),
            when(is_filled, round_float_error(interpolated))
            .otherwise(col("rate"))
            .alias("rate"),
            is_filled.alias("filled"),
        )
    )


def county_trend_lines(spark: SparkSession, source: str) -> DataFrame:
    """Fit a least-squares trend line per county to find where rates change fastest.

    ``slope`` is in percentage points per year. ``rmse`` is the fit's root mean squared error.
    """
    regr_args = (col("rate"), col("data_year").cast("double") - BASE_YEAR)
    residual_ss = regr_syy(*regr_args) - regr_slope(*regr_args) * regr_sxy(*regr_args)
    rmse = sqrt(greatest(residual_ss, lit(0.0)) / count("*"))
    return (
        county_rates(read_table(spark, source, COUNTY_ROWS))
        .groupBy("geoid")
        .agg(
            count("*").cast("int").alias("n_years"),
            round_float_error(regr_slope(*regr_args)).alias("slope"),
            round_float_error(regr_intercept(*regr_args)).alias(f"level_{BASE_YEAR}"),
            round_float_error(rmse, 5).alias("rmse"),
        )
        .filter(col("n_years") >= MIN_TREND_YEARS)
    )
