"""Check the current records for inconsistent values and time series gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    sort_array,
    try_subtract,
    try_sum,
    when,
)

from statpanel.domain import (
    AGE_GROUPS,
    ALL_RACES,
    ESTIMATE_YEARS,
    MAIN_SHARES,
    MEDICAID_COUNT_REPORT,
    NATIONAL,
    RACE_GROUPS,
    SHARES,
)
from statpanel.functions.cells import (
    round_float_error,
    is_censored,
    is_decimal,
    plain_decimal,
    parse_integer,
)
from statpanel.functions.columns import all_not_null
from statpanel.operators import current_rows, filter_any_of, melt, union_by_name
from statpanel.plans.current import (
    COUNTY_KEY,
    COVERAGE_KEY,
    STATE_KEY,
    filter_all_races,
    get_yearly_age_metrics,
)
from statpanel.sources.tables import (
    AGE_ROWS,
    COUNTY_ROWS,
    COVERAGE_ROWS,
    RACE_COUNT_ROWS,
    RACE_ROWS,
    read_table,
)

# Rounding tolerance for the sum of six three-decimal shares, and the upper bound of a censored share.
SHARE_TOLERANCE = 0.002
CENSORING_THRESHOLD = 0.01

# Published enrollment counts are rounded to hundreds.
COUNT_TOLERANCE = 100

# The three race group counts and their total are each rounded to an integer.
RACE_TOLERANCE = 2


def share_sum_check(spark: SparkSession, source: str) -> DataFrame:
    """Find locations and years whose coverage share sum is ``incomplete``, ``over`` or ``under`` 1.

    Each censored share is treated as 0 and reduces the lower bound by ``CENSORING_THRESHOLD``.
    """
    censored_flags = [is_censored(share) for share in SHARES]
    share_values = [
        when(flag, 0.0).otherwise(plain_decimal(s))
        for s, flag in zip(SHARES, censored_flags)
    ]
    sum_exprs = {
        "share_sum": round_float_error(sum(share_values)),
        "n_censored": sum(flag.cast("int") for flag in censored_flags),
    }
    coverage_df = read_table(spark, source, COVERAGE_ROWS).withColumns(sum_exprs)
    total = col("share_sum")
    lower_bound = round_float_error(
        1 - SHARE_TOLERANCE - CENSORING_THRESHOLD * col("n_censored")
    )
    problem = (
        when(total.isNull(), "incomplete")
        .when(total > 1 + SHARE_TOLERANCE, "over")
        .when(total < lower_bound, "under")
    )
    current_df = current_rows(coverage_df, COVERAGE_KEY, sum_exprs)
    return current_df.withColumn("problem", problem).filter("problem IS NOT NULL")


def race_total_check(spark: SparkSession, source: str) -> DataFrame:
    """Find states and years whose uninsured counts by race do not sum to the all-races total.

    The sum is flagged ``over`` or ``under`` if the difference exceeds the rounding tolerance, or
    ``incomplete`` if a current count is missing, is not an integer, or causes an overflow.
    """
    race_df = read_table(spark, source, RACE_COUNT_ROWS)
    filtered_df = filter_any_of(race_df, "race_desc", (ALL_RACES, *RACE_GROUPS))
    counts_df = filtered_df.withColumn("persons", parse_integer("nui_pt"))
    is_total = col("race_desc") == ALL_RACES
    group_count = when(~is_total, col("persons").cast("decimal(20)"))
    group_sum = when(
        count(group_count) == len(RACE_GROUPS), F.sum(group_count)
    ).try_cast("bigint")
    totals_df = (
        current_rows(counts_df, [*STATE_KEY, "race_desc"], "persons")
        .groupBy(*STATE_KEY)
        .agg(
            F.max(when(is_total, col("persons"))).alias("total"),
            group_sum.alias("group_sum"),
        )
    )
    difference = try_subtract("group_sum", "total")
    problem = (
        when(difference.isNull(), "incomplete")
        .when(difference > RACE_TOLERANCE, "over")
        .when(difference < -RACE_TOLERANCE, "under")
    )
    flagged_df = totals_df.withColumns({"difference": difference, "problem": problem})
    return flagged_df.filter("problem IS NOT NULL")


def age_total_check(spark: SparkSession, source: str) -> DataFrame:
    """Find published age totals that are inconsistent with their adult and child values.

    A total count must be the sum of the two, and a total rate must lie between them.
    """
    metrics_df = get_yearly_age_metrics(read_table(spark, source, AGE_ROWS)).filter(
        all_not_null(AGE_GROUPS)
    )
    sum_mismatch = (
        round_float_error(expr("abs(total - adults - children)")) > COUNT_TOLERANCE
    )
    rate_out_of_range = expr(
        "total NOT BETWEEN least(adults, children) AND greatest(adults, children)"
    )
    is_count = col("report") == MEDICAID_COUNT_REPORT
    invalid_df = metrics_df.filter(
        when(is_count, sum_mismatch).otherwise(rate_out_of_range)
    )
    return invalid_df.select("location", "report", "year", *AGE_GROUPS)


def national_vs_state_mean(spark: SparkSession, source: str) -> DataFrame:
    """Compare each published national share with the unweighted mean and range of state shares.

    The national share is weighted by population, so the mean is not a valid substitute; ``gap`` is
    the difference between the two.
    """
    current_df = current_rows(
        read_table(spark, source, COVERAGE_ROWS), COVERAGE_KEY, MAIN_SHARES
    )
    shares_df = melt(
        current_df, COVERAGE_KEY, MAIN_SHARES, "source", "share", plain_decimal
    )
    is_national = col("location") == NATIONAL
    state_share = when(~is_national, col("share"))
    return (
        shares_df.groupBy("data_year", "source")
        .agg(
            F.max(when(is_national, col("share"))).alias("published"),
            count(state_share).alias("n_states"),
            avg(state_share).alias("state_mean"),
            F.min(state_share).alias("state_min"),
            F.max(state_share).alias("state_max"),
        )
        .withColumn("gap", round_float_error(expr("published - state_mean")))
    )


def county_state_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the sum of the county counts with each state's published count, year by year.

    ``n_unknown`` is the number of counties without a valid count, which may explain a shortfall.
    """
    uninsured_count = parse_integer("nui_pt")
    counties = current_rows(
        read_table(spark, source, COUNTY_ROWS), COUNTY_KEY, ["state", "nui_pt"]
    )
    states = current_rows(
        filter_all_races(read_table(spark, source, RACE_ROWS)), STATE_KEY, "nui_pt"
    )
    combined_df = union_by_name(
        [
            counties.select(*STATE_KEY, "geoid", uninsured_count.alias("county_count")),
            states.select(*STATE_KEY, uninsured_count.alias("state_count")),
        ]
    )
    return (
        combined_df.groupBy(*STATE_KEY)
        .agg(
            count("geoid").alias("n_counties"),
            (count("geoid") - count("county_count")).alias("n_unknown"),
            try_sum("county_count").alias("county_sum"),
            F.max("state_count").alias("state_count"),
        )
        .withColumn("difference", try_subtract("county_sum", "state_count"))
    )


def county_panel_gaps(
    spark: SparkSession, source: str, years: Sequence[int] = ESTIMATE_YEARS
) -> DataFrame:
    """List the ranges of consecutive years for which a county has no valid rate.

    ``n_absent`` counts the years in a gap that have no row, as opposed to a row without a rate.
    """
    min_year, max_year = min(years), max(years)
    current_df = current_rows(
        read_table(spark, source, COUNTY_ROWS), COUNTY_KEY, "pctui_pt"
    )
    year = when(col("data_year").between(min_year, max_year), col("data_year"))
    county_years = current_df.groupBy("geoid").agg(
        collect_list(year).alias("present"),
        sort_array(collect_list(when(is_decimal("pctui_pt"), year))).alias("rated"),
    )
    # Pair each year that has a rate with the next such year. Sentinel years just outside the range
    # catch leading and trailing gaps.
    bounds_expr = f"arrays_zip(array_prepend(rated, {min_year - 1}), array_append(rated, {max_year + 1}))"
    return (
        county_years.selectExpr(
            "geoid", "present", f"inline({bounds_expr}) AS (before, after)"
        )
        .filter("after - before > 1")
        .selectExpr(
            "geoid",
            "before + 1 AS first_year",
            "after - 1 AS last_year",
            "array_size(array_except(sequence(before + 1, after - 1), present)) AS n_absent",
        )
    )
