"""Compare the states that expanded Medicaid with those that did not.

The expansion flag comes from a single snapshot. The same two cohorts are used for every year,
including years before any state had expanded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, var_samp, when

from statpanel.domain import (
    BASE_YEAR,
    EXPANDED,
    INCOME_BANDS,
    MAIN_SHARES,
    NOT_EXPANDED,
    SHARES,
)
from statpanel.functions.cells import round_float_error, plain_decimal
from statpanel.operators import cast_numeric, current_rows, filter_since, melt
from statpanel.operators.distribution import mean, quantile, value_counts
from statpanel.operators.resampling import bootstrap_means
from statpanel.plans.coverage import SOURCE_LABELS, coverage_shares
from statpanel.plans.current import (
    COVERAGE_KEY,
    get_expansion_cohorts,
    filter_state_rows,
)
from statpanel.sources.tables import COVERAGE_ROWS, INCOME_ROWS, POLICY_ROWS, read_table
from statpanel.storage.workspace import checkpoint

COHORT_COLUMN = "expanded_medicaid"
BOX_PLOT_QUANTILES = {"low": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "high": 1.0}

# Minimum sample size for bootstrapping.
MIN_RESAMPLED_STATES = 5


def _with_cohort(df: DataFrame, spark: SparkSession, source: str) -> DataFrame:
    """Join the expansion cohort to deduplicated rows (at most one per location and year)."""
    return df.join(
        get_expansion_cohorts(read_table(spark, source, POLICY_ROWS)), "location"
    )


def _changes_since_base(
    spark: SparkSession, source: str, shares: Sequence[str]
) -> DataFrame:
    """Compute the ``change`` in each state's shares from the base year to each later year."""
    coverage = filter_state_rows(read_table(spark, source, COVERAGE_ROWS))
    current = current_rows(
        filter_since(coverage, "data_year", BASE_YEAR), COVERAGE_KEY, shares
    )
    typed = _with_cohort(
        cast_numeric(current, dict.fromkeys(shares, "double")), spark, source
    )

    is_base_year = col("data_year") == BASE_YEAR
    state_window = Window.partitionBy("location")
    changes = {
        s: col(s) - F.max(when(is_base_year, col(s))).over(state_window) for s in shares
    }
    wide_df = typed.withColumns(changes).filter(~is_base_year)
    long_df = melt(wide_df, [*COVERAGE_KEY, COHORT_COLUMN], shares, "source", "change")
    return long_df.filter("change IS NOT NULL")


def expansion_cohort_trend(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean and exact median share of each coverage source per cohort and year."""
    coverage = filter_state_rows(read_table(spark, source, COVERAGE_ROWS))
    shares = coverage_shares(current_rows(coverage, COVERAGE_KEY, SHARES))
    id_cols = [COHORT_COLUMN, "data_year"]
    long_df = melt(
        _with_cohort(shares, spark, source), id_cols, SOURCE_LABELS, "source", "share"
    )
    return (
        value_counts(long_df, [*id_cols, "source"], "share")
        .groupBy(*id_cols, "source")
        .agg(
            F.sum("n").alias("n_states"),
            mean("share").alias("mean_share"),
            quantile("share", 0.5).alias("median_share"),
        )
    )


def expansion_effect(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the effect of expansion on each coverage share using difference-in-differences.

    Changes are measured from 2008. The standard error does not assume equal variances.
    """
    treated, control = (
        when(col(COHORT_COLUMN) == flag, col("change"))
        for flag in (EXPANDED, NOT_EXPANDED)
    )
    std_error = sqrt(
        sum(
            try_divide(var_samp(cohort), count(cohort)) for cohort in (treated, control)
        )
    )
    metrics = {
        "mean_yes": avg(treated),
        "mean_no": avg(control),
        "effect": avg(treated) - avg(control),
        "std_error": std_error,
    }
    return (
        _changes_since_base(spark, source, MAIN_SHARES)
        .groupBy("source", "data_year")
        .agg(
            count(treated).alias("n_yes"),
            count(control).alias("n_no"),
            *(
                round_float_error(metric, 12).alias(name)
                for name, metric in metrics.items()
            ),
        )
        .filter("n_yes > 0 AND n_no > 0")
    )


def bootstrap_cohort_change(spark: SparkSession, source: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for each cohort's mean change in uninsured share.

    Changes are measured from 2008. Results are deterministic for a given input.
    """
    keys = [COHORT_COLUMN, "data_year"]
    changes = checkpoint(
        _changes_since_base(spark, source, ["uninsured"]).drop("source")
    )
    return (
        bootstrap_means(changes, keys, unit="location", value="change")
        .filter(col("n") >= MIN_RESAMPLED_STATES)
        .select(
            *keys,
            "n",
            *(round_float_error(name, 12) for name in ("mean", "low", "high")),
        )
        .toDF(*keys, "n_states", "mean_change", "low", "high")
    )


def income_band_spread(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact box plot statistics of state uninsured rates by cohort and income band."""
    income = filter_state_rows(read_table(spark, source, INCOME_ROWS))
    current = _with_cohort(
        current_rows(income, "location", INCOME_BANDS), spark, source
    )
    rates = melt(
        current, COHORT_COLUMN, INCOME_BANDS, "income_level", "rate", plain_decimal
    )
    quantile_cols = (
        quantile("rate", p).alias(name) for name, p in BOX_PLOT_QUANTILES.items()
    )
    keys = [COHORT_COLUMN, "income_level"]
    counts = value_counts(rates, keys, "rate")
    return counts.groupBy(*keys).agg(F.sum("n").alias("n_states"), *quantile_cols)
