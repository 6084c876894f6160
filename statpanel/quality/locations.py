"""Find locations that joins on name or state code would drop, and suggest corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr

from statpanel.domain import NATIONAL
from statpanel.operators import (
    add_literal,
    distinct_rows,
    join_lookup,
    melt,
    union_by_name,
)
from statpanel.operators.components import connected_components
from statpanel.operators.matching import match_within_one_edit
from statpanel.plans.current import filter_all_races, filter_state_rows
from statpanel.sources.tables import (
    AGE_ROWS,
    COVERAGE_ROWS,
    INCOME_ROWS,
    LIMIT_ROWS,
    POLICY_ROWS,
    RACE_ROWS,
    read_table,
)
from statpanel.storage.workspace import checkpoint

JOINED_TABLES = (COVERAGE_ROWS, INCOME_ROWS)
REPORT_TABLES = (COVERAGE_ROWS, POLICY_ROWS, INCOME_ROWS, AGE_ROWS, LIMIT_ROWS)


def _count_rows_by_location(tables: dict[str, DataFrame]) -> DataFrame:
    """Count each table's rows per location in a single shuffle, excluding national rows."""
    locations_df = union_by_name(
        add_literal(df.select("location"), "table_name", name)
        for name, df in tables.items()
    )
    count_exprs = (count_if(col("table_name") == name).alias(name) for name in tables)
    return filter_state_rows(locations_df).groupBy("location").agg(*count_exprs)


def unmatched_locations(spark: SparkSession, source: str) -> DataFrame:
    """Return report locations missing from the policy or state-code lookup, with row counts."""
    tables = {
        name: read_table(spark, source, name) for name in (*JOINED_TABLES, POLICY_ROWS)
    }
    crosswalk_df = filter_all_races(read_table(spark, source, RACE_ROWS)).selectExpr(
        "name AS location"
    )
    counts_df = _count_rows_by_location(tables | {RACE_ROWS: crosswalk_df}).withColumns(
        {
            "in_policy": expr(f"location IS NOT NULL AND {POLICY_ROWS} > 0"),
            "in_crosswalk": expr(f"location IS NOT NULL AND {RACE_ROWS} > 0"),
        }
    )
    unmatched_df = counts_df.filter("NOT (in_policy AND in_crosswalk)")
    flag_cols = ["in_policy", "in_crosswalk"]
    by_table_df = melt(
        unmatched_df, ["location", *flag_cols], JOINED_TABLES, "table_name", "n_rows"
    )
    return by_table_df.filter("n_rows > 0").select(
        "table_name", "location", "n_rows", *flag_cols
    )


def location_name_repair(spark: SparkSession, source: str) -> DataFrame:
    """Suggest a state name for each unrecognized report location by fuzzy matching.

    A match differs only in case and whitespace (``distance`` 0) or also by one character (1).
    Locations without a match are returned with no suggestion.
    """
    names_df = checkpoint(
        distinct_rows(read_table(spark, source, RACE_ROWS), "name").dropna()
    )
    reported_df = union_by_name(
        read_table(spark, source, t).select("location") for t in REPORT_TABLES
    )
    locations_df = reported_df.filter(col("location") != NATIONAL).distinct()
    # Use a left join because Spark would push an anti-join below the deduplication.
    unmatched_df = locations_df.join(names_df, expr("location = name"), "left").filter(
        "name IS NULL"
    )
    matches_df = match_within_one_edit(unmatched_df.select("location"), names_df)
    return matches_df.toDF("location", "matched_name", "distance")


def state_identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group state codes so that a time series can be tracked across name and code changes.

    Codes that ever shared a name belong to the same connected component. ``root_state`` is the
    component's minimum code; ``n_codes`` and ``n_names`` count its distinct codes and names.
    """
    code_names_df = read_table(spark, source, RACE_ROWS).selectExpr(
        "state", "nullif(name, '') AS name"
    )
    code_names_df = code_names_df.distinct()
    # Link each code to the minimum code for each of its names, rather than to every code sharing
    # the name. Each name then has exactly one self-loop, which is used to count it once.
    anchors_df = code_names_df.groupBy("name").agg(F.min("state").alias("anchor"))
    edges_df = checkpoint(
        join_lookup(code_names_df, anchors_df, "name", how="left").select(
            "state", "anchor"
        )
    )

    codes_df = edges_df.groupBy("state").agg(
        count_if(expr("state = anchor")).alias("own_names")
    )
    components_df = connected_components(edges_df).withColumnRenamed("node", "state")
    members_df = codes_df.join(components_df, "state", "left")
    members_df = checkpoint(
        members_df.withColumn("component", coalesce("component", "state"))
    )
    component_stats_df = members_df.groupBy("component").agg(
        F.min("state").alias("root_state"),
        count("*").alias("n_codes"),
        F.sum("own_names").alias("n_names"),
    )
    grouped_df = join_lookup(members_df, component_stats_df, "component")
    return grouped_df.select("state", "root_state", "n_codes", "n_names")
