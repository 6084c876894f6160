"""Keep tables up to date from streams of revised, late and duplicate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, to_date, trunc

from statpanel.functions.cells import is_decimal, percent_as_fraction, parse_integer
from statpanel.operators import cast_numeric, current_rows, fill_missing, join_lookup
from statpanel.plans.current import STATE_KEY, get_expansion_flags, filter_state_rows
from statpanel.sources.tables import (
    COUNTY_ROWS,
    COVERAGE_ROWS,
    POLICY_ROWS,
    RACE_ROWS,
    read_table,
)
from statpanel.storage import files
from statpanel.storage.increments import AppendTable, KeyedTable
from statpanel.storage.workspace import checkpoint, resolve_output_folder
from statpanel.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    run_stream,
    read_table_stream,
)

LATENESS_THRESHOLD = "INTERVAL 24 HOURS"

_ESTIMATES_SCHEMA = """
    state string, data_year int, race_desc string, row_id bigint, name string,
    number_uninsured bigint, percent_uninsured double, fetched_at timestamp_ntz
"""
_COVERAGE_SCHEMA = """
    row_id bigint, location string, data_year int, medicaid double, uninsured double,
    matched boolean, expanded_medicaid string
"""
_WEEKS_SCHEMA = """
    week_start date, state string, n_rows bigint, n_late bigint, n_unrated bigint,
    last_loaded_at timestamp_ntz
"""


def stream_current_estimates(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest estimate per state, year and race group into the ``estimates`` table.

    A late-arriving row never overwrites a more recently fetched one.
    """
    output = resolve_output_folder(spark, output)
    key_cols = (*STATE_KEY, "race_desc")
    estimates = KeyedTable(
        spark, files.join(output, "estimates"), _ESTIMATES_SCHEMA, key_cols
    )
    value_cols = ["row_id", "name", "nui_pt", "pctui_pt", "fetched_at"]
    latest = current_rows(
        read_table_stream(spark, source, RACE_ROWS, pace), key_cols, value_cols
    ).withColumns(
        {
            "number_uninsured": parse_integer("nui_pt"),
            "percent_uninsured": percent_as_fraction("pctui_pt"),
        }
    )
    run_stream(latest, output, estimates.upsert, pace)
    return estimates.read()


def stream_flagged_coverage(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate coverage rows and append them to ``coverage`` with the expansion flag.

    Duplicates can arrive at any time, so each micro-batch is anti-joined against the stored IDs
    instead of keeping them in memory. Rows with an unknown location are kept with ``matched`` false.
    """
    output = resolve_output_folder(spark, output)
    coverage = AppendTable(spark, files.join(output, "coverage"), _COVERAGE_SCHEMA)
    flags = checkpoint(
        fill_missing(get_expansion_flags(read_table(spark, source, POLICY_ROWS)))
    )
    share_types = {"medicaid": "double", "uninsured": "double"}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # IDs increase as rows arrive, so this range filter lets the scan skip most stored files.
        min_id, max_id = batch_df.agg(F.min("row_id"), F.max("row_id")).first()
        existing = coverage.read(before=batch_id).filter(
            col("row_id").between(min_id, max_id)
        )
        new_rows = batch_df.join(existing, "row_id", "left_anti").distinct()
        flagged = join_lookup(
            cast_numeric(new_rows, share_types), flags, "location", how="left"
        )
        coverage.write(
            flagged.withColumn("matched", isnotnull("expanded_medicaid")), batch_id
        )

    states = filter_state_rows(read_table_stream(spark, source, COVERAGE_ROWS, pace))
    run_stream(
        states.select("row_id", "location", "data_year", *share_types),
        output,
        process_batch,
        pace,
    )
    return coverage.read()


def stream_load_windows(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count the county feed's rows, late rows and invalid rates per state and fetch week.

    Weeks start on Monday. A row is late if it was loaded more than a day after it was fetched, and
    still counts toward its fetch week. Results are upserted into the ``weeks`` table.
    """
    output = resolve_output_folder(spark, output)
    weeks = KeyedTable(
        spark, files.join(output, "weeks"), _WEEKS_SCHEMA, ("week_start", "state")
    )
    weekly_metrics = (
        read_table_stream(spark, source, COUNTY_ROWS, pace)
        .groupBy(trunc(to_date("fetched_at"), "week").alias("week_start"), "state")
        .agg(
            count("*").alias("n_rows"),
            count_if(expr(f"loaded_at > fetched_at + {LATENESS_THRESHOLD}")).alias(
                "n_late"
            ),
            (count("*") - count_if(is_decimal("pctui_pt"))).alias("n_unrated"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    run_stream(weekly_metrics, output, weeks.upsert, pace)
    return weeks.read()
