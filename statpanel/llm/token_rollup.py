"""Incrementally maintain token totals by source, language and tokenizer version.

Each batch stores the new counts of changed documents. A change yields at most two signed delta rows,
one retracting the old count and one adding the new, which are summed into the previous totals. Only
changed texts are tokenized, and partial aggregation reduces skewed sources before the shuffle.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from statpanel.llm.bpe import ENCODING_SLICE_BYTES, BpeEncoder
from statpanel.llm.tokenizing import TokenizerFile
from statpanel.llm.words import map_texts
from statpanel.session import create_small_df
from statpanel.storage import files
from statpanel.storage.increments import AppendTable, KeyedTable

KEY_COLUMNS = ("doc_id", "tokenizer")
GROUP_COLUMNS = ("source", "lang", "tokenizer")

# A null count is a tombstone for a deleted document.
COUNTS_SCHEMA = (
    "doc_id bigint, tokenizer string, source string, lang string, n_tokens bigint"
)
TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents bigint, n_tokens bigint"
)


def count_tokens(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Add the full text's token count as ``n_tokens`` (0 if null) and the version as ``tokenizer``."""
    encoder = BpeEncoder(tokenizer)

    def count_slice_tokens(texts: pa.Array) -> pa.Array:
        return encoder(texts).value_lengths().cast(pa.int64())

    versioned = docs.withColumn("tokenizer", lit(tokenizer.version))
    return map_texts(
        versioned, "n_tokens", count_slice_tokens, "bigint", ENCODING_SLICE_BYTES
    )


class TokenRollup:
    """Token totals and their underlying per-document counts, stored under one directory.

    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._counts = KeyedTable(
            spark, files.join(path, "counts"), COUNTS_SCHEMA, KEY_COLUMNS
        )
        self._totals = AppendTable(spark, files.join(path, "totals"), TOTALS_SCHEMA)

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return self._counts.increments()

    def totals(self, before: int | None = None) -> DataFrame:
        """Return the latest document and token totals per non-empty group, optionally before a batch."""
        batch_ids = [
            batch_id
            for batch_id in self._totals.increments()
            if before is None or batch_id < before
        ]
        return self._totals.read_increments(batch_ids[-1:]).select(
            *self._totals.columns
        )

    def commit(
        self,
        batch_id: int,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch unless its ID is already committed, and return whether it was new.

        ``counts`` holds ``count_tokens`` rows to upsert. An update may move a document to another
        group; a null source or language is a valid group key. Duplicate rows for a document are
        deduplicated by keeping the largest count. Rows with a null ``doc_id`` cannot be tracked and
        are ignored, as are extra columns. An empty batch is still committed and leaves the totals
        unchanged.

        ``deleted`` lists ``doc_id`` values to delete for every tokenizer, even if they also appear
        in ``counts``. Unknown IDs are ignored.

        Batch IDs must be non-negative and increasing. A batch is committed once its counts are
        stored: an earlier failure has no effect, and after a later one the next call completes the totals.
        """
        committed = self.batches()
        is_new = batch_id not in committed
        if is_new:
            if batch_id < max(committed, default=0):
                raise ValueError(
                    f"batch {batch_id} is out of order; committed are {committed}"
                )
            self._counts.upsert(self._changes(counts, deleted), batch_id)
        self._catch_up()
        return is_new

    def _changes(
        self, counts: DataFrame | None, deleted: DataFrame | None
    ) -> DataFrame:
        """Return one row per key that the batch upserts or deletes."""
        upserts = (
            create_small_df(self._spark, [], COUNTS_SCHEMA)
            if counts is None
            else counts
        )
        max_row = F.max(struct("n_tokens", "source", "lang")).alias("row")
        changes = (
            upserts.filter("doc_id IS NOT NULL")
            .groupBy(*KEY_COLUMNS)
            .agg(max_row)
            .select(*KEY_COLUMNS, "row.*")
        )
        if deleted is not None:
            deleted_ids = deleted.select("doc_id")
            tombstones = (
                self._counts.read()
                .select(*KEY_COLUMNS)
                .join(deleted_ids, "doc_id", "left_semi")
            )
            changes = changes.join(deleted_ids, "doc_id", "left_anti").unionByName(
                tombstones, True
            )
        return changes.to(create_small_df(self._spark, [], COUNTS_SCHEMA).schema)

    def _catch_up(self) -> None:
        for batch_id in sorted({*self.batches()} - {*self._totals.increments()}):
            sums = (F.sum(name).alias(name) for name in ("n_documents", "n_tokens"))
            combined = self.totals(before=batch_id).unionByName(
                self._signed_rows(batch_id)
            )
            self._totals.write(
                combined.groupBy(*GROUP_COLUMNS).agg(*sums).filter("n_documents != 0"),
                batch_id,
            )

    def _signed_rows(self, batch_id: int) -> DataFrame:
        """Return delta rows that retract the old counts of the batch's documents and add the new ones."""
        new_counts = self._counts.read_increments([batch_id])
        # The range filter lets a batch of new IDs skip existing files using their min/max statistics.
        in_range = col("doc_id").between(
            *new_counts.agg(F.min("doc_id"), F.max("doc_id")).first()
        )
        old_counts = (
            self._counts.read(before=batch_id)
            .filter(in_range)
            .join(new_counts, list(KEY_COLUMNS), "left_semi")
        )

        def to_deltas(df: DataFrame, sign: int) -> DataFrame:
            delta_exprs = f"{sign}L AS n_documents", f"{sign} * n_tokens AS n_tokens"
            return df.filter("n_tokens IS NOT NULL").selectExpr(
                *GROUP_COLUMNS, *delta_exprs
            )

        return to_deltas(old_counts, -1).unionByName(to_deltas(new_counts, 1))
