"""Estimate how coverage shares vary with the Medicaid income limit for parents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    count,
    expr,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from statpanel.domain import MAIN_SHARES
from statpanel.functions.cells import round_float_error
from statpanel.functions.columns import array_sum
from statpanel.models.year_effects import fit_year_effects, with_residuals
from statpanel.operators import current_rows, keep_numbers, melt
from statpanel.plans.current import COVERAGE_KEY, filter_state_rows, get_yearly_limits
from statpanel.sources.tables import COVERAGE_ROWS, LIMIT_ROWS, read_table
from statpanel.storage.workspace import checkpoint

# Below this residual sum of squares, the limit is treated as collinear with the fixed effects.
MIN_VARIATION = 1e-9
DIGITS = 12


def limit_coverage_regression(spark: SparkSession, source: str) -> DataFrame:
    """Regress each main coverage share on the income limit, with state and year fixed effects.

    ``slope`` is the least-squares coefficient of the limit, and ``std_error`` is clustered by
    state. Both are null if the fixed effects fully explain the limit. The fixed effects are
    partialled out of the share and the limit exactly, even for an unbalanced panel, so no design
    matrix is built.
    """
    histories = checkpoint(_load_state_histories(spark, source))
    unpivot = "stack(2, source || ' limit', limits, source || ' share', shares) AS (series, rates)"
    effects = fit_year_effects(histories.selectExpr("years", unpivot))
    residuals = with_residuals(
        histories, "limits", effects, expr("source || ' limit'"), "x"
    )
    residuals = with_residuals(
        residuals, "shares", effects, expr("source || ' share'"), "y"
    )

    def dot(left: str, right: str) -> Column:
        return array_sum(zip_with(left, right, lambda a, b: a * b)).alias(left + right)

    state_sums = residuals.select(
        "source", size("x").alias("n"), dot("x", "x"), dot("x", "y")
    )
    slope = when(F.sum("xx") >= MIN_VARIATION, F.sum("xy") / F.sum("xx")).alias("slope")
    # Safe to broadcast: one row per main share.
    slopes = broadcast(state_sums.groupBy("source").agg(slope))
    std_error = expr("try_divide(sqrt(sum(pow(xy - slope * xx, 2))), sum(xx))")
    return (
        state_sums.join(slopes, "source")
        .groupBy("source")
        .agg(
            F.sum("n").alias("n_obs"),
            count("*").alias("n_locations"),
            round_float_error(F.max("slope"), DIGITS).alias("slope"),
            round_float_error(std_error, DIGITS).alias("std_error"),
        )
    )


def _load_state_histories(spark: SparkSession, source: str) -> DataFrame:
    """Load limit and share arrays per coverage source and state, for the years that have both."""
    coverage = filter_state_rows(read_table(spark, source, COVERAGE_ROWS))
    limits = get_yearly_limits(filter_state_rows(read_table(spark, source, LIMIT_ROWS)))
    join_keys = list(COVERAGE_KEY)
    joined = current_rows(coverage, join_keys, MAIN_SHARES).join(
        limits.withColumnRenamed("year", "data_year"), join_keys
    )
    unpivoted = melt(joined, [*join_keys, "elig_limit"], MAIN_SHARES, "source", "share")
    series = sort_array(collect_list(struct("data_year", "elig_limit", "share")))
    return (
        keep_numbers(unpivoted, "share")
        .groupBy("source", "location")
        .agg(series.alias("s"))
        .selectExpr(
            "source",
            "s.data_year AS years",
            "s.elig_limit AS limits",
            "s.share AS shares",
        )
    )
