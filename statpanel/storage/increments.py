"""Parquet tables stored as numbered increments.

Each increment has its own folder and is committed only once Spark writes its success marker.
Partial writes are therefore invisible, rewriting an increment replaces it instead of duplicating
its rows, and write cost scales with the increment rather than the table. Only one writer at a time
is supported.
"""

import logging
import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from statpanel.operators import current_rows
from statpanel.session import create_small_df
from statpanel.storage import files
from statpanel.storage.parquet import SUCCESS_MARKER, write_table

log = logging.getLogger(__name__)

INCREMENT = "increment"
SNAPSHOT = "snapshot"

# Deltas are compacted into a snapshot once they reach both this count and this fraction of the base
# size. The size threshold bounds write amplification: rewrites stay proportional to data written.
COMPACT_AFTER_INCREMENTS = 8
COMPACTION_SIZE_RATIO = 0.25


@dataclass(frozen=True)
class AppendTable:
    """A table that is the union of all its increments.

    With ``ordered_by``, each increment is partitioned by the first column and its files are sorted
    by the rest, so filters on these columns benefit from partition pruning and data skipping.
    """

    spark: SparkSession
    path: str
    schema: str
    ordered_by: tuple[str, ...] = field(default=(), kw_only=True)

    @property
    def columns(self) -> list[str]:
        """The names of the stored columns."""
        return StructType.fromDDL(self.schema).names

    def increments(self) -> list[int]:
        """Return the IDs of the committed increments in ascending order."""
        return self._complete(INCREMENT)

    def write(self, rows: DataFrame, increment_id: int) -> None:
        """Write the rows as the given increment, keeping only the table's columns."""
        self._write_folder(rows, INCREMENT, increment_id)
        log.info("stored increment %d of %s", increment_id, self.path)

    def read(
        self, before: int | None = None, where: Column | str = "true"
    ) -> DataFrame:
        """Read rows matching ``where``, only from increments earlier than ``before`` if given."""
        return (
            self.read_increments(self._complete(INCREMENT, before))
            .filter(where)
            .drop(INCREMENT)
        )

    def read_increments(self, increment_ids: list[int]) -> DataFrame:
        """Read the given increments, with each row's increment ID in the ``increment`` column."""
        return self._read_folders(INCREMENT, increment_ids)

    def _folder(self, kind: str, folder_id: int | str) -> str:
        return files.join(self.path, f"{kind}={folder_id}")

    def _write_folder(self, rows: DataFrame, kind: str, folder_id: int) -> None:
        rows = rows.select(*self.columns)
        if self.ordered_by:
            rows = rows.sortWithinPartitions(*self.ordered_by)
        write_table(rows, self._folder(kind, folder_id), *self.ordered_by[:1])

    def _complete(self, kind: str, before: int | None = None) -> list[int]:
        markers = files.glob_paths(
            self.spark, files.join(self._folder(kind, "*"), SUCCESS_MARKER)
        )
        folder_ids = (int(re.search(r"=(\d+)/[^/]+$", marker)[1]) for marker in markers)
        return sorted(
            folder_id
            for folder_id in folder_ids
            if before is None or folder_id < before
        )

    def _read_folders(self, kind: str, folder_ids: list[int]) -> DataFrame:
        schema = f"{self.schema}, {kind} int"
        if not folder_ids:
            return create_small_df(self.spark, [], schema)
        folders = [self._folder(kind, folder_id) for folder_id in folder_ids]
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )
        return df.select(*self.columns, kind)


@dataclass(frozen=True)
class KeyedTable(AppendTable):
    """A merge-on-read table with one row per key, where each increment is an upsert.

    Keys must be non-null and unique within an increment.
    """

    keys: tuple[str, ...]

    def upsert(self, rows: DataFrame, increment_id: int) -> None:
        """Insert or replace the rows, then compact the table if needed."""
        self.write(rows, increment_id)
        if self._compaction_due():
            self.compact()

    def read(
        self, before: int | None = None, where: Column | str = "true"
    ) -> DataFrame:
        """Return the latest row for each key matching ``where``, a predicate on the key columns.

        As long as the deltas are small, the base is not shuffled.
        """
        kind, base_ids, delta_ids = self._live_folders(before)
        rows = self._read_folders(kind, base_ids).filter(where).drop(kind)
        if not delta_ids:
            return rows
        updates = self.read_increments(delta_ids).filter(where)
        if len(delta_ids) > 1:
            updates = current_rows(updates, self.keys, order=[INCREMENT])
        unchanged = rows.join(updates.select(*self.keys), list(self.keys), "left_anti")
        return unchanged.unionByName(updates.drop(INCREMENT)).select(*rows.columns)

    def compact(self) -> None:
        """Merge the base and deltas into a snapshot that supersedes all earlier folders."""
        _, _, delta_ids = self._live_folders()
        if delta_ids:
            self._write_folder(self.read(), SNAPSHOT, delta_ids[-1])
            log.info("compacted %s up to increment %d", self.path, delta_ids[-1])

    def _live_folders(
        self, before: int | None = None
    ) -> tuple[str, list[int], list[int]]:
        """Return the base folder's kind and ID, if any, and the IDs of the increments after it."""
        increment_ids = self._complete(INCREMENT, before)
        latest_snapshot = self._complete(SNAPSHOT, before)[-1:]
        if latest_snapshot:
            return (
                SNAPSHOT,
                latest_snapshot,
                [n for n in increment_ids if n > latest_snapshot[0]],
            )
        return INCREMENT, increment_ids[:1], increment_ids[1:]

    def _compaction_due(self) -> bool:
        kind, base_ids, delta_ids = self._live_folders()
        if len(delta_ids) < COMPACT_AFTER_INCREMENTS:
            return False
        return self._size(INCREMENT, delta_ids) >= COMPACTION_SIZE_RATIO * self._size(
            kind, base_ids
        )

    def _size(self, kind: str, folder_ids: list[int]) -> int:
        return sum(
            files.size_in_bytes(self.spark, self._folder(kind, n)) for n in folder_ids
        )
