"""Approximate aggregations using fixed-size sketches that merge across any number of tasks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    to_date,
    trunc,
)

from statpanel.plans.current import county_rates
from statpanel.sources.tables import COUNTY_ROWS, read_table

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 10_000

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14


def approx_rate_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the nine decile breaks of the county rates per year, for map legends.

    Each break is an observed rate, with a relative rank error of at most 0.01%.
    """
    deciles = [decile / 10 for decile in range(1, 10)]
    return (
        county_rates(read_table(spark, source, COUNTY_ROWS))
        .groupBy("data_year")
        .agg(
            count("*").alias("n_counties"),
            percentile_approx("rate", deciles, QUANTILE_ACCURACY).alias("breaks"),
        )
        .selectExpr("data_year", "n_counties", "posexplode(breaks) AS (index, rate)")
        .selectExpr("data_year", "index + 1 AS decile", "n_counties", "rate")
    )


def approx_distinct_counties(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the monthly and cumulative number of distinct counties in the feed."""
    monthly_sketches = (
        read_table(spark, source, COUNTY_ROWS)
        .groupBy(trunc(to_date("fetched_at"), "month").alias("month_start"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("geoid", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    # An unpartitioned window is safe here because there is only one sketch per calendar month.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("month_start"))
    return monthly_sketches.select(
        "month_start",
        "n_rows",
        hll_sketch_estimate("sketch").alias("n_counties"),
        hll_sketch_estimate(cumulative_sketch).alias("n_counties_so_far"),
    )
