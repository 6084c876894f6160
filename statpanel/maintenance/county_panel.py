"""Build the stored county panel and upsert new releases into it."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_distinct, expr

from statpanel.functions.cells import percent_as_fraction, parse_integer
from statpanel.functions.columns import all_not_null
from statpanel.operators import add_literal, current_rows, filter_equals
from statpanel.plans.current import COUNTY_KEY
from statpanel.session import run_concurrently
from statpanel.sources.decoded import filter_data_rows
from statpanel.sources.documents import read_payloads, repartition_documents
from statpanel.sources.payloads import decode_payloads, get_estimate_headers
from statpanel.sources.tables import COUNTY_ROWS, read_table
from statpanel.storage import files
from statpanel.storage.increments import KeyedTable
from statpanel.storage.parquet import materialize, store_table, write_table
from statpanel.storage.workspace import checkpoint, resolve_output_folder

# County estimate tables are partitioned by year and sorted by county.
YEAR_COUNTY_COLUMNS = ("data_year", "geoid")

_RATES_SCHEMA = """
    geoid string, data_year int, name string, percent_uninsured double, fetched_at timestamp_ntz,
    action string
"""


def current_county_panel(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Resolve duplicate, revised and late-arriving rows to one typed estimate per county and year.

    The panel is written to ``county_panel``, partitioned by year. ``n_versions`` is the number of
    distinct source rows for each estimate.
    """
    value_cols = ["name", "state", "nui_pt", "pctui_pt", "fetched_at"]
    county_rows = read_table(spark, source, COUNTY_ROWS)
    # Duplicates don't affect which row is latest, so deduplicate only the ids, not the full rows.
    version_counts = county_rows.groupBy(*COUNTY_KEY).agg(
        count_distinct("row_id").alias("n_versions")
    )
    latest_df = current_rows(county_rows, COUNTY_KEY, value_cols).join(
        version_counts, list(COUNTY_KEY)
    )
    panel = latest_df.select(
        *COUNTY_KEY,
        "name",
        "state",
        parse_integer("nui_pt").alias("number_uninsured"),
        percent_as_fraction("pctui_pt").alias("percent_uninsured"),
        "fetched_at",
        "n_versions",
    )
    return store_table(
        panel,
        files.join(resolve_output_folder(spark, output), "county_panel"),
        "data_year",
    )


def county_rates_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the rates table, keyed by county and year; ``action`` records how a row was written."""
    return KeyedTable(
        spark, path, _RATES_SCHEMA, COUNTY_KEY, ordered_by=YEAR_COUNTY_COLUMNS
    )


def build_pruning_predicate(estimates: DataFrame) -> Column:
    """Build a file-pruning predicate from the years and ``geoid`` range in ``estimates``."""
    bounds = collect_set("data_year"), F.min("geoid"), F.max("geoid")
    years, min_geoid, max_geoid = (
        estimates.filter(all_not_null(COUNTY_KEY)).agg(*bounds).first()
    )
    return col("data_year").isin(years) & col("geoid").between(min_geoid, max_geoid)


def _get_latest_rates(df: DataFrame, order_cols: list[str]) -> DataFrame:
    rate = percent_as_fraction("pctui_pt").alias("percent_uninsured")
    latest_df = current_rows(
        df, COUNTY_KEY, ["name", "pctui_pt", "fetched_at"], order_cols
    )
    return latest_df.select(*COUNTY_KEY, "name", rate, "fetched_at")


def load_county_rates(table: KeyedTable, county_rows: DataFrame) -> None:
    """Initialize the table with the latest county rows, marked ``kept``, if it has no increments."""
    if not table.increments():
        rates = _get_latest_rates(county_rows, ["fetched_at", "row_id"])
        table.upsert(add_literal(rates, "action", "kept"), 0)


def merge_county_release(
    table: KeyedTable, payloads: DataFrame, quarantine_path: str
) -> None:
    """Upsert a release: insert new estimates and update those with a strictly older ``fetched_at``.

    Only changed rows are written, in a single increment, so the merge is atomic and idempotent.
    Invalid responses and rows with a null key are written to ``quarantine_path``.
    """
    responses = repartition_documents(filter_equals(payloads, "dataset", "county"))
    decoded_df = decode_payloads(
        responses, get_estimate_headers("name", "geoid", "pctui_pt", "time")
    )
    decoded_df = materialize(
        decoded_df.withColumn("data_year", parse_integer("time", "int"))
    )
    rejected_df = decoded_df.filter(~all_not_null(COUNTY_KEY)).fillna(
        {"problem": "no key"}
    )

    def upsert_changes() -> None:
        release_df = _get_latest_rates(
            filter_data_rows(decoded_df), ["fetched_at", "payload_id", "row_no"]
        )
        join_keys = list(COUNTY_KEY)
        # Prune and semi-join first, so a small release doesn't scan or shuffle the whole panel.
        existing_df = table.read(where=build_pruning_predicate(decoded_df)).join(
            release_df.select(*join_keys), join_keys, "left_semi"
        )
        changes = checkpoint(
            release_df.join(
                existing_df.selectExpr(*join_keys, "fetched_at AS stored_at"),
                join_keys,
                "left",
            )
            .filter("stored_at IS NULL OR fetched_at > stored_at")
            .withColumn("action", expr("if(stored_at IS NULL, 'inserted', 'updated')"))
            .drop("stored_at")
        )
        if not changes.isEmpty():
            table.upsert(changes, max(table.increments(), default=-1) + 1)

    run_concurrently(
        table.spark,
        [
            upsert_changes,
            partial(write_table, rejected_df.hint("rebalance"), quarantine_path),
        ],
    )


def upsert_county_release(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert newly downloaded county responses into ``county_rates`` and return the table.

    The table is initialized from the landed county rows. Rows are never deleted.
    """
    output = resolve_output_folder(spark, output)
    table = county_rates_table(spark, files.join(output, "county_rates"))
    load_county_rates(table, read_table(spark, source, COUNTY_ROWS))
    merge_county_release(
        table, read_payloads(spark, source), files.join(output, "set_aside")
    )
    return table.read()
