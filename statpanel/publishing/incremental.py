"""Incrementally update the ten chart tables as downloads arrive, rebuilding only affected batches.

A run has three steps, each of which writes an increment identified by the run ID:

1. ``inputs/`` records the documents of the changed batches, which fixes the scope of the run;
2. ``tables/<name>/`` stores the rebuilt rows of those batches;
3. ``batches/`` lists those batches. This final write commits the run for all ten tables at once.

Readers see each batch's rows from the latest committed run that built it. An interrupted run is
invisible to readers, and the next call resumes it, skipping completed tables. Responses or reports
are not decoded again if all of their tables and findings have already been written.

Changes are detected by batch fingerprint: a hash of the document IDs, fetch timestamps and chart
config. Adding, re-downloading or removing a file therefore rebuilds its batch. A batch that has
been removed from the source entirely stays published.
"""

import json
import logging
from collections.abc import Container, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, lit, xxhash64

from statpanel.operators import current_rows, filter_equals, join_lookup, union_by_name
from statpanel.operators.combine import with_id_join_hint
from statpanel.publishing.charts import (
    DEFAULT_CHART_CONFIG,
    Chart,
    ChartConfig,
    get_required_feeds,
    overall_trend,
    get_published_charts,
    shared_lookup,
)
from statpanel.publishing.feeds import (
    DOCUMENT_KINDS,
    RESPONSES,
    DocumentKind,
    DocumentLoader,
    decode_feeds,
    make_document_loader,
)
from statpanel.session import run_concurrently
from statpanel.storage import files
from statpanel.storage.csv import sink_csv
from statpanel.storage.increments import INCREMENT, AppendTable
from statpanel.storage.parquet import SUCCESS_MARKER
from statpanel.storage.workspace import (
    checkpoint,
    resolve_output_folder,
    scratch_folder,
)

log = logging.getLogger(__name__)

# Composite key of a build: the batch and the run that built it.
_BUILD_KEY = ["batch_id", INCREMENT]

_INPUTS_SCHEMA = (
    "input_table string, input_id bigint, batch_id bigint, fingerprint bigint"
)
_BATCHES_SCHEMA = "batch_id bigint, n_inputs bigint, fingerprint bigint"


class ChartStore:
    """Stores the chart tables and tracks the inputs they were built from."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        edition: ChartConfig = DEFAULT_CHART_CONFIG,
    ) -> None:
        self.spark = spark
        self.path = path
        self.edition = edition
        self.charts = get_published_charts(edition)
        self.inputs = self._table("inputs", _INPUTS_SCHEMA)
        self.batches = self._table("batches", _BATCHES_SCHEMA)

    def publish(self, load_documents: DocumentLoader) -> list[int]:
        """Resume any interrupted run, then publish changed batches. Returns the completed run IDs."""
        run_ids = []
        if (interrupted_run_id := self.stopped_run()) is not None:
            log.warning("finishing run %d, which was stopped", interrupted_run_id)
            run_ids.append(self.finish_run(interrupted_run_id, load_documents))
        if (run_id := self.begin_run(load_documents)) is not None:
            run_ids.append(self.finish_run(run_id, load_documents))
        return run_ids

    def stopped_run(self) -> int | None:
        """Return the ID of the run that was started but not committed, if any."""
        return max(
            set(self.inputs.increments()) - set(self.batches.increments()), default=None
        )

    def begin_run(self, load_documents: DocumentLoader) -> int | None:
        """Record the documents of the changed batches as the next run's inputs.

        Returns the new run ID, or None if no batch has changed.
        """
        run_ids = self.batches.increments()
        run_id = max(run_ids, default=0) + 1
        source_inputs = self._identities(load_documents)
        latest_builds = self._last_builds(run_ids)
        changed_batches = _fingerprint_batches(source_inputs).join(
            latest_builds, ["batch_id", "fingerprint"], "left_anti"
        )
        new_inputs = checkpoint(
            join_lookup(source_inputs, changed_batches, "batch_id", [], how="left_semi")
        )
        if new_inputs.isEmpty():
            log.info("no new inputs")
            return None
        self.inputs.write(new_inputs, run_id)
        return run_id

    def build_tables(
        self, run_id: int, load_documents: DocumentLoader, charts: Sequence[Chart]
    ) -> None:
        """Write the run's findings and the given chart tables, skipping completed tables."""
        completed_charts = {
            x.name: x for x in self.charts if run_id in self._stored(x).increments()
        }
        pending_charts = [
            chart for chart in charts if chart.name not in completed_charts
        ]
        findings_path = files.join(self.path, "findings", f"run={run_id}")
        findings_written = files.exists(
            self.spark, files.join(findings_path, SUCCESS_MARKER)
        )
        if findings_written and not pending_charts:
            return
        completed_kinds = self._used_up_by(completed_charts) if findings_written else []
        required_feeds = [
            x
            for x in get_required_feeds([*completed_charts.values(), *pending_charts])
            if x.layout.kind not in completed_kinds
        ]

        with scratch_folder(self.spark) as scratch:
            decoded = decode_feeds(
                self.spark,
                self._documents_of(run_id, load_documents),
                required_feeds,
                scratch,
            )
            trend_df = None
            if RESPONSES in completed_kinds:
                trend_df = self._stored(overall_trend(self.edition)).read_increments(
                    [run_id]
                )
            # Write the findings first so that, once complete, they cover every completed table.
            write_findings = partial(
                decoded.write_findings,
                required_feeds,
                findings_path,
                keep=completed_kinds,
            )
            build_lookup = partial(
                shared_lookup, pending_charts, decoded, scratch, trend_df
            )
            _, lookup = run_concurrently(self.spark, [write_findings, build_lookup])

            def write_chart(chart: Chart) -> None:
                self._stored(chart).write(chart.build(decoded, lookup), run_id)

            run_concurrently(
                self.spark, [partial(write_chart, chart) for chart in pending_charts]
            )

    def finish_run(self, run_id: int, load_documents: DocumentLoader) -> int:
        """Build the remaining tables and commit the run."""
        self.build_tables(run_id, load_documents, self.charts)
        self.batches.write(
            _fingerprint_batches(self.inputs.read_increments([run_id])), run_id
        )
        return run_id

    def table(self, chart: Chart) -> DataFrame:
        """Return the published rows of a chart table."""
        run_ids = self.batches.increments()
        # Few batches are ever rebuilt, so anti-join against the small set of superseded builds.
        builds = self.batches.read_increments(run_ids).select(*_BUILD_KEY)
        superseded_builds = builds.join(
            self._last_builds(run_ids), _BUILD_KEY, "left_anti"
        )
        chart_df = self._stored(chart).read_increments(run_ids)
        return join_lookup(
            chart_df, superseded_builds, _BUILD_KEY, how="left_anti"
        ).drop(INCREMENT)

    def status(self) -> DataFrame:
        """Return the input count, latest run ID and stored row count for each batch."""
        run_ids = self.batches.increments()
        stored_rows = union_by_name(
            self._stored(chart).read_increments(run_ids).select(*_BUILD_KEY)
            for chart in self.charts
        )
        batch_counts = self._last_builds(run_ids).join(
            stored_rows.groupBy(*_BUILD_KEY).count(), _BUILD_KEY, "left"
        )
        return batch_counts.selectExpr(
            "batch_id",
            "n_inputs",
            f"{INCREMENT} AS last_run",
            "coalesce(count, 0) AS n_rows",
        )

    def _table(self, name: str, schema: str) -> AppendTable:
        return AppendTable(self.spark, files.join(self.path, name), schema)

    def _stored(self, chart: Chart) -> AppendTable:
        return self._table(f"tables/{chart.name}", chart.schema)

    def _used_up_by(self, table_names: Container[str]) -> list[DocumentKind]:
        """Return the document kinds that no chart outside ``table_names`` depends on."""
        remaining_charts = [
            chart for chart in self.charts if chart.name not in table_names
        ]
        required_kinds = {
            feed.layout.kind for chart in remaining_charts for feed in chart.feeds
        }
        return [kind for kind in DOCUMENT_KINDS if kind not in required_kinds]

    def _last_builds(self, run_ids: list[int]) -> DataFrame:
        return current_rows(
            self.batches.read_increments(run_ids), "batch_id", order=[INCREMENT]
        )

    def _identities(self, load_documents: DocumentLoader) -> DataFrame:
        """Return the source table, ID, batch ID and fingerprint of every response and report."""
        config_json = json.dumps(vars(self.edition))
        return union_by_name(
            load_documents(kind)
            .select(
                lit(kind.table),
                kind.id_col,
                "batch_id",
                xxhash64(lit(kind.table + config_json), kind.id_col, "fetched_at"),
            )
            .toDF(*self.inputs.columns)
            for kind in DOCUMENT_KINDS
        )

    def _documents_of(
        self, run_id: int, load_documents: DocumentLoader
    ) -> DocumentLoader:
        """Return a loader filtered to the run's inputs; late arrivals are left for the next run."""
        inputs = self.inputs.read_increments([run_id])
        input_stats = inputs.selectExpr("min(batch_id)", "max(batch_id)", "count(*)")
        min_batch_id, max_batch_id, n_inputs = input_stats.first()
        # The range predicate is pushed down to the scans, which can then skip other batches' files.
        in_range = col("batch_id").between(min_batch_id, max_batch_id)
        documents_by_kind = {
            kind: load_documents(kind).filter(in_range) for kind in DOCUMENT_KINDS
        }

        # For an initial load or a run with only new batches, the range filter is exact, so the
        # semi-join is skipped and no document text is shuffled.
        if self._identities(documents_by_kind.get).count() != n_inputs:
            for kind in DOCUMENT_KINDS:
                input_ids = filter_equals(inputs, "input_table", kind.table).select(
                    "input_id"
                )
                hinted_ids = with_id_join_hint(input_ids.toDF(kind.id_col), n_inputs)
                documents_by_kind[kind] = documents_by_kind[kind].join(
                    hinted_ids, kind.id_col, "left_semi"
                )
        return documents_by_kind.get


def _fingerprint_batches(inputs: DataFrame) -> DataFrame:
    fingerprint = bit_xor("fingerprint").alias("fingerprint")
    return inputs.groupBy("batch_id").agg(count("*").alias("n_inputs"), fingerprint)


def incremental_publish(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    edition: ChartConfig = DEFAULT_CHART_CONFIG,
) -> DataFrame:
    """Update the stored chart tables, rebuilding only the batches whose inputs changed.

    Rerun with the same ``output`` to process new downloads or resume an interrupted run. Returns
    the status of every batch.
    """
    store = ChartStore(spark, resolve_output_folder(spark, output), edition)
    store.publish(make_document_loader(spark, source))
    return store.status()


def export_stored_charts(
    spark: SparkSession, store_path: str, output: str
) -> DataFrame:
    """Export the ten tables maintained by ``incremental_publish`` as CSV folders.

    ``store_path`` is that job's output folder. Returns the status of every batch.
    """
    store = ChartStore(spark, store_path)
    if not store.batches.increments():
        raise FileNotFoundError(f"no run has been published in {store_path}")
    sink_csv({chart.name: store.table(chart) for chart in store.charts}, output)
    return store.status()
