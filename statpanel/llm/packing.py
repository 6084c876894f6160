"""Pack tokenized documents into training sequences with online, bounded-space bin packing.

Each partition keeps a fixed number of bins open. A chunk goes into the best-fit bin; if none has
enough capacity, the fullest is emitted and a new one is opened. Only the bins still open at the end
are shuffled: they are hashed into groups of bounded size, and each group is repacked using best-fit
decreasing. A document is split only if it exceeds the sequence length.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from statpanel.llm.bpe import ENCODING_SLICE_BYTES, BpeEncoder
from statpanel.llm.tokenizing import TokenizerFile
from statpanel.llm.words import configure_arrow_batch_size, text_slices, sanitize_text
from statpanel.storage.parquet import materialize

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT_ID = 1
MAX_OPEN_BINS = 128

# Approximate number of leftover bins per merge group, which bounds the size of each merge task.
BINS_PER_MERGE = 256

# Token ids are stored as little-endian uint32, so a trainer can memory-map them.
TOKEN_DTYPE = np.dtype("<u4")

PLACEMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "tokens": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "is_leftover": pa.bool_(),
    }
)
ROWS_PER_BATCH = 1024


class DocumentChunk(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    tokens: bytes


class OpenBins:
    """Up to ``limit`` partially filled sequences, sorted by remaining capacity."""

    def __init__(self, length: int, limit: int) -> None:
        self._length, self._limit = length, limit
        self._windows: list[tuple[int, list[DocumentChunk]]] = []

    def fill(self, chunks: Iterable[DocumentChunk]) -> Iterator[list[DocumentChunk]]:
        """Assign each chunk to its best-fit bin, yielding bins as they fill up or are evicted."""
        for chunk in chunks:
            best_index = bisect_left(
                self._windows, chunk.length, key=_remaining_capacity
            )
            if best_index < len(self._windows):
                capacity, bin_chunks = self._windows.pop(best_index)
            else:
                capacity, bin_chunks = self._length, []
            bin_chunks.append(chunk)
            if capacity == chunk.length:
                yield bin_chunks
                continue
            if len(self._windows) == self._limit:
                yield self._windows.pop(0)[1]
            insort(
                self._windows,
                (capacity - chunk.length, bin_chunks),
                key=_remaining_capacity,
            )

    def leftovers(self) -> list[list[DocumentChunk]]:
        """Return the contents of the bins that are still open."""
        return [bin_chunks for _, bin_chunks in self._windows]


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    *,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = END_OF_DOCUMENT_ID,
    open_windows: int = MAX_OPEN_BINS,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and assign every token to exactly one sequence.

    Returns one row per chunk: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its token ids as binary ``tokens``, and its ``sequence_id`` and
    ``offset``. Chunks in a sequence are contiguous from offset 0. Null or empty text produces only
    ``end_id``. Every row is packed, including duplicates and rows with a null id. Ties between bins
    go to the most recently used. Other columns are ignored, and empty input gives empty output.

    Placements depend on the input partitioning. The first pass is materialized to shared storage
    so that they stay consistent if an executor is lost.
    """
    if min(sequence_length, open_windows) < 1:
        raise ValueError("sequence_length and open_windows must be positive")
    encoder = BpeEncoder(tokenizer)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        bins = OpenBins(sequence_length, open_windows)
        sequence_ids = _generate_sequence_ids(2 * partition_id)
        chunks = _iter_document_chunks(batches, encoder, sequence_length, end_id)
        yield from _iter_placement_batches(bins.fill(chunks), sequence_ids)
        yield from _iter_placement_batches(
            bins.leftovers(), sequence_ids, is_leftover=True
        )
        pa.default_memory_pool().release_unused()

    def merge_leftovers(rows: pa.Table) -> pa.Table:
        sequence_ids = _generate_sequence_ids(2 * rows["merge_group"][0].as_py() + 1)
        sort_keys = [
            ("length", "descending"),
            ("sequence_id", "ascending"),
            ("offset", "ascending"),
        ]
        chunks = [
            DocumentChunk(**row)
            for row in rows.sort_by(sort_keys).select(DocumentChunk._fields).to_pylist()
        ]
        bins = OpenBins(sequence_length, limit=len(chunks))
        sequences = [*bins.fill(chunks), *bins.leftovers()]
        return pa.Table.from_batches(
            _iter_placement_batches(sequences, sequence_ids), PLACEMENT_SCHEMA
        )

    configure_arrow_batch_size(docs.sparkSession)
    schema = from_arrow_schema(PLACEMENT_SCHEMA)
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    placements = materialize(texts.mapInArrow(pack_partition, schema))
    leftovers = placements.where("is_leftover")
    n_groups = math.ceil(leftovers.where("offset = 0").count() / BINS_PER_MERGE) or 1
    grouped = leftovers.withColumn(
        "merge_group", pmod(F.hash("sequence_id"), lit(n_groups))
    )
    merged = grouped.groupBy("merge_group").applyInArrow(merge_leftovers, schema)
    return placements.where("NOT is_leftover").unionByName(merged).drop("is_leftover")


def assemble_sequences(
    chunks: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Combine chunks into one row per sequence, with ``n_tokens``, chunk ``offsets`` and ``tokens``.

    Each sequence is padded to ``sequence_length`` unless its token count is a power of two.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "tokens"))).alias("pieces"),
    )
    concatenated = aggregate("pieces.tokens", lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(np.array(pad_id, TOKEN_DTYPE).tobytes())
    padded = rpad(concatenated, sequence_length * TOKEN_DTYPE.itemsize, padding)
    tokens = when(bit_count("n_tokens") == 1, concatenated).otherwise(padded)
    offsets = col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", "n_tokens", offsets, tokens.alias("tokens"))


def _remaining_capacity(window: tuple[int, list[DocumentChunk]]) -> int:
    return window[0]


def _generate_sequence_ids(packer_id: int) -> Iterator[int]:
    """Generate sequence ids unique to ``packer_id`` (even for partitions, odd for merge groups)."""
    return count(packer_id << 32)


def _iter_document_chunks(
    batches: Iterable[pa.RecordBatch], encoder: BpeEncoder, length: int, end_id: int
) -> Iterator[DocumentChunk]:
    for batch in batches:
        for row_slice in text_slices(batch["text"], ENCODING_SLICE_BYTES):
            encoded = encoder(batch["text"][row_slice])
            for doc_id, encoded_doc in zip(
                batch["doc_id"][row_slice].to_pylist(), encoded, strict=True
            ):
                token_ids = np.append(encoded_doc.values.to_numpy(), end_id).astype(
                    TOKEN_DTYPE
                )
                for start in range(0, len(token_ids), length):
                    chunk = token_ids[start : start + length]
                    yield DocumentChunk(
                        doc_id, start, len(chunk), len(token_ids), chunk.tobytes()
                    )


def _iter_placement_batches(
    sequences: Iterable[list[DocumentChunk]],
    sequence_ids: Iterator[int],
    is_leftover: bool = False,
) -> Iterator[pa.RecordBatch]:
    def iter_placements() -> Iterator[tuple]:
        for chunks in sequences:
            sequence_id, offset = next(sequence_ids), 0
            for chunk in chunks:
                yield *chunk, sequence_id, offset, is_leftover
                offset += chunk.length

    rows = iter_placements()
    while batch_rows := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.record_batch(
            list(zip(*batch_rows, strict=True)), schema=PLACEMENT_SCHEMA
        )
