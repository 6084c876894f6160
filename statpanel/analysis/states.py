"""State-level comparisons and trends."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    expr,
    lag,
    min_by,
    struct,
    try_divide,
    when,
)

from statpanel.domain import (
    BASE_YEAR,
    BLACK,
    SNAPSHOT_YEAR,
    UNINSURED_RATE_REPORT,
    WHITE,
)
from statpanel.functions.cells import (
    round_float_error,
    percent_as_fraction,
    plain_decimal,
)
from statpanel.functions.columns import all_not_null
from statpanel.operators import (
    cast_numeric,
    current_rows,
    filter_any_of,
    filter_equals,
    filter_since,
    join_lookup,
)
from statpanel.operators.distribution import with_rank_counts
from statpanel.operators.versions import RECENCY_ORDER
from statpanel.plans.current import (
    COVERAGE_KEY,
    STATE_KEY,
    filter_all_races,
    get_expansion_flags,
    filter_state_rows,
    get_yearly_age_metrics,
    get_yearly_limits,
)
from statpanel.sources.tables import (
    AGE_ROWS,
    COVERAGE_ROWS,
    LIMIT_ROWS,
    POLICY_ROWS,
    RACE_ROWS,
    read_table,
)
from statpanel.storage import files
from statpanel.storage.parquet import store_table
from statpanel.storage.workspace import resolve_output_folder


def _latest_where(col: str, value: object, *fields: str) -> Column:
    """Build an aggregate returning ``fields`` of the latest row where ``col`` equals ``value``."""
    return F.max(when(F.col(col) == value, struct(*RECENCY_ORDER, *fields)))


def state_change_ranking(
    spark: SparkSession, source: str, first: int = BASE_YEAR, last: int = SNAPSHOT_YEAR
) -> DataFrame:
    """Rank states by percentage-point change in uninsured rate, by default from 2008 to 2018.

    Ties share a rank. ``highlight`` is 1 for the largest decrease and 2 for the smallest, so the
    states selected for the trend chart can be validated against the data.
    """
    estimates = filter_all_races(read_table(spark, source, RACE_ROWS))
    start, end = (
        _latest_where("data_year", year, "name", "pctui_pt") for year in (first, last)
    )
    rate_cols = [f"rate_{first}", f"rate_{last}"]
    changes = (
        filter_any_of(estimates, "data_year", (first, last))
        .groupBy("state")
        .agg(
            end["name"].alias("name"),
            plain_decimal(start["pctui_pt"]).alias(rate_cols[0]),
            plain_decimal(end["pctui_pt"]).alias(rate_cols[1]),
        )
        .filter(all_not_null(rate_cols))
        .withColumn(
            "change", round_float_error(F.col(rate_cols[1]) - F.col(rate_cols[0]))
        )
    )
    return with_rank_counts(changes, [], "change").selectExpr(
        *changes.columns,
        "n_lower + 1 AS change_rank",
        "CASE WHEN n_lower = 0 THEN 1 WHEN n_higher = 0 THEN 2 ELSE 0 END AS highlight",
    )


def race_gap_trend(spark: SparkSession, source: str) -> DataFrame:
    """Compute the percentage-point gap between Black and White uninsured rates per state and year.

    ``gap_change`` is measured from the state's first year with both rates.
    """
    groups = {"white_rate": WHITE, "black_rate": BLACK}
    rate_cols = (
        plain_decimal(_latest_where("race_desc", group, "pctui_pt")["pctui_pt"]).alias(
            name
        )
        for name, group in groups.items()
    )
    gap = expr("black_rate - white_rate")
    first_gap = F.first(gap).over(Window.partitionBy("state").orderBy("data_year"))
    return (
        filter_any_of(
            read_table(spark, source, RACE_ROWS), "race_desc", groups.values()
        )
        .groupBy(*STATE_KEY)
        .agg(*rate_cols)
        .filter(all_not_null(groups))
        .withColumns(
            {
                "gap": round_float_error(gap),
                "ratio": try_divide("black_rate", "white_rate"),
                "gap_change": round_float_error(gap - first_gap),
            }
        )
    )


def eligibility_spells(
    spark: SparkSession, source: str, since: int = BASE_YEAR
) -> DataFrame:
    """Collapse each state's income limits into spells and compute the change between them.

    A spell is a run of years with the same limit. A year with no value does not end a spell.
    """
    limits = get_yearly_limits(filter_state_rows(read_table(spark, source, LIMIT_ROWS)))
    year_window = Window.partitionBy("location").orderBy("year")
    spell_window = Window.partitionBy("location").orderBy("spell")
    limit = F.col("elig_limit")
    return (
        filter_since(limits, "year", since)
        .withColumn("starts", ~limit.eqNullSafe(lag(limit).over(year_window)))
        .withColumn("spell", count_if("starts").over(year_window))
        .groupBy("location", "spell")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            count("*").cast("int").alias("n_years"),
            F.max(limit).alias("elig_limit"),
        )
        .withColumn("change", round_float_error(limit - lag(limit).over(spell_window)))
        .drop("spell")
    )


def state_year_profile(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Join all reports and estimates into one table with one row per state and year.

    The coverage report is the base table. Other sources are left-joined by state name, leaving
    nulls where there is no match. The result is written to ``state_year_profile``.
    """
    share_types = {"medicaid": "double", "uninsured": "double"}
    coverage = filter_state_rows(read_table(spark, source, COVERAGE_ROWS))
    ages = filter_equals(
        read_table(spark, source, AGE_ROWS), "report", UNINSURED_RATE_REPORT
    )
    yearly_lookups = [
        get_yearly_age_metrics(ages).selectExpr(
            "location", "year", "children AS child_uninsured"
        ),
        get_yearly_limits(read_table(spark, source, LIMIT_ROWS)),
        _estimates_by_name(read_table(spark, source, RACE_ROWS)),
    ]

    # Each lookup is unique on the join key, so there is no skew and partitioning is preserved.
    profile = cast_numeric(
        current_rows(coverage, COVERAGE_KEY, share_types), share_types
    )
    for lookup in yearly_lookups:
        renamed_lookup = lookup.withColumnRenamed("year", "data_year")
        profile = profile.join(renamed_lookup, list(COVERAGE_KEY), "left")
    flags = get_expansion_flags(read_table(spark, source, POLICY_ROWS))
    profile = join_lookup(profile, flags, "location", how="left")

    lookup_cols = [
        "expanded_medicaid",
        "child_uninsured",
        "elig_limit",
        "state",
        "percent_uninsured",
    ]
    path = files.join(resolve_output_folder(spark, output), "state_year_profile")
    return store_table(profile.select(*COVERAGE_KEY, *share_types, *lookup_cols), path)


def _estimates_by_name(race_rows: DataFrame) -> DataFrame:
    """Return the latest overall rate per name and year, breaking ties by lowest state code."""
    current = current_rows(filter_all_races(race_rows), STATE_KEY, ["name", "pctui_pt"])
    return current.groupBy(F.col("name").alias("location"), "data_year").agg(
        F.min("state").alias("state"),
        percent_as_fraction(min_by("pctui_pt", "state")).alias("percent_uninsured"),
    )
