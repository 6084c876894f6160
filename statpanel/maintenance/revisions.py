"""Build revision history and point-in-time views of the estimates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, max_by, struct, when

from statpanel.functions.cells import percent_as_fraction, plain_decimal, parse_integer
from statpanel.operators.ordering import MAX_ROWS_PER_WINDOW, Ordering, apply_in_order
from statpanel.operators.versions import RECENCY_ORDER
from statpanel.plans.current import COUNTY_KEY, STATE_KEY, filter_all_races
from statpanel.sources.tables import COUNTY_ROWS, RACE_ROWS, read_table
from statpanel.storage import files
from statpanel.storage.parquet import store_table
from statpanel.storage.workspace import resolve_output_folder

AS_OF_DATES = (date(2016, 1, 1), date(2018, 1, 1), date(2020, 1, 1))


def build_estimate_versions(
    county_rows: DataFrame, max_rows: int = MAX_ROWS_PER_WINDOW
) -> DataFrame:
    """Collapse consecutive fetches of an unchanged county estimate into one row per version."""
    fetches = county_rows.groupBy(*COUNTY_KEY, "fetched_at").agg(
        struct(
            max_by(parse_integer("nui_pt"), "row_id").alias("number_uninsured"),
            max_by(plain_decimal("pctui_pt"), "row_id").alias("rate"),
        ).alias("figures")
    )

    def assign_versions(df: DataFrame, ordering: Ordering) -> DataFrame:
        lagged_df = ordering.with_previous(df, "figures", "earlier")
        changes = lagged_df.filter("NOT figures <=> earlier").drop("earlier")
        versioned_df = ordering.with_position(changes, "version")
        return ordering.with_next(versioned_df, "fetched_at", "valid_to")

    fetch_order = Ordering(COUNTY_KEY, ["fetched_at"])
    return apply_in_order(
        fetches, fetch_order, assign_versions, county_rows, max_rows
    ).selectExpr(
        *COUNTY_KEY,
        "int(version) AS version",
        "figures.*",
        "fetched_at AS valid_from",
        "valid_to"
    )


def county_revision_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of county estimates, with a validity interval per version.

    A fetch creates a new version only if the count or rate changes. The current version has a null
    ``valid_to``. The history is written to ``county_history``.
    """
    versions = build_estimate_versions(read_table(spark, source, COUNTY_ROWS))
    return store_table(
        versions, files.join(resolve_output_folder(spark, output), "county_history")
    )


def overall_trend_as_of(
    spark: SparkSession, source: str, days: Sequence[date] = AS_OF_DATES
) -> DataFrame:
    """Reconstruct the state trend as of the start of each day, and flag values revised since."""
    record = struct(*RECENCY_ORDER, "name", "pctui_pt")

    def build_snapshot(day: date) -> Column:
        is_before_cutoff = col("fetched_at") < lit(day).cast("timestamp_ntz")
        return struct(
            lit(day).alias("as_of"),
            F.max(when(is_before_cutoff, record)).alias("known"),
        )

    # Compute all snapshots in one aggregation, so the rows are read and shuffled only once.
    snapshots = (
        filter_all_races(read_table(spark, source, RACE_ROWS))
        .groupBy(*STATE_KEY)
        .agg(
            F.max(record).alias("now"), array(*map(build_snapshot, days)).alias("looks")
        )
        .withColumn("percent_now", percent_as_fraction(col("now.pctui_pt")))
    )
    as_of_rate = percent_as_fraction(col("known.pctui_pt")).alias("percent_uninsured")
    return (
        snapshots.select("*", inline("looks"))
        .filter("known IS NOT NULL")
        .select("as_of", *STATE_KEY, "known.name", as_of_rate, "percent_now")
        .withColumn("revised", expr("NOT percent_uninsured <=> percent_now"))
    )
