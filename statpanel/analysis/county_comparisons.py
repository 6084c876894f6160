"""Compare counties within each year and relate them to state-level data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    lit,
    row_number,
    sort_array,
    struct,
)

from statpanel.functions.cells import round_float_error, plain_decimal, parse_integer
from statpanel.operators import current_rows, join_lookup
from statpanel.operators.distribution import (
    gini,
    quantile,
    value_counts,
    weighted_median,
    with_rank_counts,
)
from statpanel.plans.current import (
    COUNTY_KEY,
    STATE_KEY,
    get_expansion_cohorts,
    county_rates,
    get_state_names,
    get_yearly_limits,
)
from statpanel.sources.tables import (
    COUNTY_ROWS,
    LIMIT_ROWS,
    POLICY_ROWS,
    RACE_ROWS,
    read_table,
)

ALL_LABEL = "ALL"
UNKNOWN_COHORT = "Unknown"


def county_map_classes(
    spark: SparkSession, source: str, n_classes: int = 5
) -> DataFrame:
    """Compute each county's exact national rank and quantile map class per year.

    ``n_lower`` is the number of counties with a lower rate. Ties get the same count and class.
    """
    rates = county_rates(read_table(spark, source, COUNTY_ROWS))
    return with_rank_counts(rates, ["data_year"], "rate").selectExpr(
        *COUNTY_KEY,
        "rate",
        "n_lower",
        f"int(1 + {n_classes:d} * n_lower div n_total) AS map_class",
    )


def top_counties_per_state(
    spark: SparkSession, source: str, n_places: int = 5
) -> DataFrame:
    """Return the top ``n_places`` counties by uninsured rate for each state and year."""
    rates = county_rates(read_table(spark, source, COUNTY_ROWS), "state", "name")
    # Spark applies the row_number limit in each task before the shuffle, so large states do not
    # cause skew.
    rank_window = Window.partitionBy(*STATE_KEY).orderBy(desc("rate"), "geoid")
    ranked = rates.withColumn("place", row_number().over(rank_window))
    county_counts = rates.groupBy(*STATE_KEY).agg(count("*").alias("n_counties"))
    return (
        ranked.filter(col("place") <= n_places)
        .join(county_counts, list(STATE_KEY))
        .select(*STATE_KEY, "place", "geoid", "name", "rate", "n_counties")
    )


def county_spread_by_state(spark: SparkSession, source: str) -> DataFrame:
    """Compute the median, weighted median and Gini coefficient of county rates per state and year.

    ``weighted_median`` weights each county's rate by its number of uninsured people.
    """
    rates = county_rates(read_table(spark, source, COUNTY_ROWS), "state", "nui_pt")
    uninsured_count = greatest(parse_integer("nui_pt"), lit(0)).cast("double")
    return (
        value_counts(rates, STATE_KEY, "rate", weight=uninsured_count)
        .groupBy(*STATE_KEY)
        .agg(
            F.sum("n").alias("n_counties"),
            quantile("rate", 0.5).alias("median_rate"),
            round_float_error(gini("rate")).alias("gini"),
            weighted_median("rate").alias("weighted_median"),
        )
    )


def uninsured_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up county estimates to state, expansion cohort and national level per year.

    Rates are weighted by county population, which is derived from the uninsured count and rate.
    States without a valid expansion flag are assigned to the ``Unknown`` cohort.
    """
    counties = county_rates(read_table(spark, source, COUNTY_ROWS), "state", "nui_pt")
    state_totals = (
        counties.withColumn("uninsured", parse_integer("nui_pt"))
        .filter("uninsured > 0 AND rate > 0")
        .groupBy(*STATE_KEY)
        .agg(
            count("*").alias("n_counties"),
            F.sum(col("uninsured").cast("decimal(19, 0)")).alias("number_uninsured"),
            F.sum(expr("100 * double(uninsured) / rate")).alias("population"),
        )
    )
    names = get_state_names(read_table(spark, source, RACE_ROWS))
    flags = join_lookup(
        names, get_expansion_cohorts(read_table(spark, source, POLICY_ROWS)), "location"
    )
    with_cohort = join_lookup(
        state_totals, flags, "state", "expanded_medicaid", "left"
    ).withColumn("cohort", coalesce("expanded_medicaid", lit(UNKNOWN_COHORT)))

    group_cols = ["data_year", "cohort", "state"]
    level = expr(
        "CASE grouping_id() WHEN 0 THEN 'state' WHEN 1 THEN 'cohort' ELSE 'all' END"
    )
    sums = (
        F.sum(name).alias(name)
        for name in ("n_counties", "number_uninsured", "population")
    )
    return (
        with_cohort.groupingSets(
            [group_cols, group_cols[:2], group_cols[:1]], *group_cols
        )
        .agg(level.alias("level"), *sums)
        .fillna(ALL_LABEL, ["cohort", "state"])
        .selectExpr(
            "data_year",
            "level",
            "cohort",
            "state",
            "n_counties",
            "try_cast(number_uninsured AS bigint) AS number_uninsured",
            "population",
            "try_divide(number_uninsured, population) AS percent_uninsured",
        )
    )


def county_limit_in_force(spark: SparkSession, source: str) -> DataFrame:
    """Join each county estimate to its state's latest income limit as of that year.

    Unmatched rows are kept with a null limit.
    """
    # A state has at most one limit per period column, so collect them into a small array. The
    # as-of join then avoids fanning out the county rows or sorting them by state.
    latest_first = sort_array(collect_list(struct("year", "elig_limit")), asc=False)
    limits = get_yearly_limits(read_table(spark, source, LIMIT_ROWS))
    histories = limits.groupBy("location").agg(latest_first.alias("limits"))
    state_limits = join_lookup(
        get_state_names(read_table(spark, source, RACE_ROWS)), histories, "location"
    )

    county_rows = read_table(spark, source, COUNTY_ROWS)
    counties = current_rows(county_rows, COUNTY_KEY, ["state", "pctui_pt"])
    effective_limit = expr("get(filter(limits, period -> period.year <= data_year), 0)")
    return (
        join_lookup(counties, state_limits, "state", "limits", "left")
        .withColumns({"rate": plain_decimal("pctui_pt"), "latest": effective_limit})
        .selectExpr(
            *COUNTY_KEY,
            "state",
            "rate",
            "latest.year AS limit_year",
            "latest.elig_limit",
        )
    )
