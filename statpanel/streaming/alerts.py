"""Alert on large revisions of county rates, and correct the alerts for late-arriving rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from statpanel.functions.cells import round_float_error
from statpanel.maintenance.county_panel import (
    YEAR_COUNTY_COLUMNS,
    build_pruning_predicate,
)
from statpanel.operators import add_literal, join_lookup, keep_numbers, union_by_name
from statpanel.operators.ordering import MAX_ROWS_PER_WINDOW, Ordering, apply_in_order
from statpanel.operators.versions import RECENCY_ORDER
from statpanel.plans.current import COUNTY_KEY
from statpanel.sources.tables import COUNTY_ROWS
from statpanel.storage import files
from statpanel.storage.increments import INCREMENT, KeyedTable
from statpanel.storage.workspace import checkpoint, resolve_output_folder
from statpanel.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    run_stream,
    read_table_stream,
)

ALERT_THRESHOLD_POINTS = 2.0

_ROW_KEY = (*COUNTY_KEY, "row_id")
_RATES_SCHEMA = (
    "row_id bigint, geoid string, data_year int, fetched_at timestamp_ntz, rate double"
)
_ALERTS_SCHEMA = """
    row_id bigint, geoid string, data_year int, fetched_at timestamp_ntz, old_rate double,
    new_rate double, change double, withdrawn boolean
"""


def find_large_revisions(
    rates: DataFrame,
    points: float = ALERT_THRESHOLD_POINTS,
    max_rows: int = MAX_ROWS_PER_WINDOW,
) -> DataFrame:
    """Return rows whose rate differs from the estimate's previous rate by at least ``points``."""

    def add_old_rate(rows: DataFrame, ordering: Ordering) -> DataFrame:
        return ordering.with_previous(rows, "rate", "old_rate")

    fetch_ordering = Ordering(COUNTY_KEY, RECENCY_ORDER)
    return (
        apply_in_order(rates.distinct(), fetch_ordering, add_old_rate, rates, max_rows)
        .withColumnRenamed("rate", "new_rate")
        .withColumn("change", round_float_error(expr("new_rate - old_rate")))
        .filter(F.abs("change") >= points)
    )


def _update_alerts(
    history: KeyedTable, alerts: KeyedTable, points: float, rows: DataFrame, number: int
) -> None:
    """Upsert a micro-batch and recompute alerts for only the affected estimates."""
    history.upsert(rows.distinct(), number)
    batch_df = history.read_increments([number]).drop(INCREMENT)
    keys = batch_df.select(*COUNTY_KEY).distinct()
    predicate = build_pruning_predicate(batch_df)
    existing_rates, existing_alerts = (
        join_lookup(
            table.read(number, where=predicate), keys, COUNTY_KEY, how="left_semi"
        )
        for table in (history, alerts)
    )
    # Checkpoint both DataFrames: they are reused, and the stored rates should be scanned only once.
    rates = union_by_name([batch_df, checkpoint(existing_rates)])
    active_df = checkpoint(find_large_revisions(rates, points))
    stale_df = existing_alerts.filter("NOT withdrawn").join(
        active_df, "row_id", "left_anti"
    )
    changes = [
        add_literal(active_df, "withdrawn", False),
        add_literal(stale_df, "withdrawn", True),
    ]
    alerts.upsert(union_by_name(changes), number)


def stream_revision_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    points: float = ALERT_THRESHOLD_POINTS,
) -> DataFrame:
    """Emit an alert when a revision changes a county's rate by at least ``points`` (default 2).

    Late-arriving rows are ordered by fetch time, so they can update or withdraw an alert. Rate
    history is stored in the ``rates`` table rather than in memory, and ``alerts`` retains withdrawn
    alerts as soft deletes. Both tables are compacted as they grow, and each micro-batch prunes its
    reads to its own years and county range. Returns the active alerts.
    """
    output = resolve_output_folder(spark, output)
    history, alerts = (
        KeyedTable(
            spark,
            files.join(output, name),
            schema,
            _ROW_KEY,
            ordered_by=YEAR_COUNTY_COLUMNS,
        )
        for name, schema in {"rates": _RATES_SCHEMA, "alerts": _ALERTS_SCHEMA}.items()
    )
    rates = keep_numbers(
        read_table_stream(spark, source, COUNTY_ROWS, pace), "pctui_pt", "rate"
    )
    process_batch = partial(_update_alerts, history, alerts, points)
    run_stream(rates.select(*history.columns), output, process_batch, pace)
    return alerts.read().filter("NOT withdrawn").drop("withdrawn")
