"""Join, union and export the landing tables."""

from pyspark.sql import DataFrame, SparkSession

from statpanel.functions.cells import percent_as_fraction
from statpanel.operators import (
    add_literal,
    fill_missing,
    join_crosswalk,
    join_lookup,
    rename_columns,
    union_by_name,
)
from statpanel.plans.current import filter_all_races, filter_state_rows
from statpanel.sources.tables import (
    COUNTY_ROWS,
    COVERAGE_ROWS,
    POLICY_ROWS,
    RACE_ROWS,
    read_table,
)
from statpanel.storage import files
from statpanel.storage.csv import read_csv, sink_csv
from statpanel.storage.workspace import resolve_output_folder


def coverage_with_policy(spark: SparkSession, source: str) -> DataFrame:
    """Join each coverage row to every fetch of its state's expansion flag and enrollment.

    The flag is a point-in-time snapshot applied to all years. The national row appears in every
    export and is filtered out of both sides before the join.
    """
    policy_cols = ["expanded_medicaid", "total_medicaid_enrollment"]
    coverage_df = filter_state_rows(read_table(spark, source, COVERAGE_ROWS))
    policy_df = fill_missing(
        filter_state_rows(read_table(spark, source, POLICY_ROWS)), cols=policy_cols
    )
    policy_df = rename_columns(policy_df, {"row_id": "policy_row_id"})
    lookup_cols = ["policy_row_id", *policy_cols]
    return join_lookup(
        coverage_df, policy_df, "location", lookup_cols, rebalance=False
    ).select("row_id", "location", "data_year", "policy_row_id", *policy_cols)


def counties_with_state_names(spark: SparkSession, source: str) -> DataFrame:
    """Join each county row, on state code, to every matching name in the state estimates."""
    id_cols = ["row_id", "geoid", "data_year", "state"]
    counties_df = read_table(spark, source, COUNTY_ROWS).select(*id_cols)
    states_df = rename_columns(
        filter_all_races(read_table(spark, source, RACE_ROWS)), {"name": "state_name"}
    )
    joined_df = join_crosswalk(counties_df, states_df, "state", "state", "state_name")
    return joined_df.select(*id_cols, "state_name")


def state_and_county_estimates(spark: SparkSession, source: str) -> DataFrame:
    """Union the state and county estimates by column name."""
    tables_by_level = {"state": RACE_ROWS, "county": COUNTY_ROWS}
    combined_df = union_by_name(
        add_literal(read_table(spark, source, table), "geo_level", level)
        for level, table in tables_by_level.items()
    )
    estimate_cols = [
        "name",
        "stabrev",
        "nui_pt",
        "pctui_pt",
        "racecat",
        "race_desc",
        "data_year",
    ]
    return combined_df.select(
        "geo_level",
        "row_id",
        *estimate_cols,
        "state",
        "geoid",
        "county",
        "fetched_at",
        "loaded_at"
    )


def export_rates_as_csv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the county and race rates to two CSV folders, and return the rows read back."""
    output = resolve_output_folder(spark, output)
    id_cols = ["row_id", "name", "stabrev", "state", "data_year"]
    rate = percent_as_fraction("pctui_pt").alias("percent_uninsured")
    tables = {
        name: read_table(spark, source, table).select(*id_cols, rate)
        for name, table in {"county": COUNTY_ROWS, "race": RACE_ROWS}.items()
    }
    sink_csv(tables, output)
    return union_by_name(
        add_literal(
            read_csv(spark, files.join(output, name), df.schema), "table_name", name
        )
        for name, df in tables.items()
    ).select("table_name", *id_cols, "percent_uninsured")
