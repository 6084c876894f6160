"""Arrow and NumPy helpers for processing text in Python workers, in size-bounded slices."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

SLICE_BYTES = 4 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Fixed overhead added to each row's size, so that slices of empty texts are also bounded.
ROW_BYTES = 2048


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: text ``i`` has ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split on ASCII whitespace and dictionary-encode, so each distinct word is processed once."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(is_word).dictionary_encode()
    token_offsets = tokens.offsets.to_numpy()
    offsets = token_offsets - np.flatnonzero(~is_word).searchsorted(token_offsets)
    return EncodedWords(
        encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), offsets
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across machines."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the polynomial hash of each sequence after appending one value to it."""
    return hashes * 0x9E3779B97F4A7C15 + values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def slice_bounds(
    row_sizes: np.ndarray, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Group consecutive rows into slices of about ``slice_bytes``, without splitting any row."""
    starts = lengths_to_offsets(row_sizes.astype(np.int64) + ROW_BYTES)[:-1]
    boundaries = np.flatnonzero(np.diff(starts // slice_bytes, prepend=-1))
    return (
        slice(start, stop)
        for start, stop in pairwise([*boundaries.tolist(), len(row_sizes)])
    )


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Group consecutive texts into slices of about ``slice_bytes``."""
    return slice_bounds(pc.binary_length(texts).to_numpy(), slice_bytes)


def sanitize_text(text_col: str = "text") -> Column:
    """Prepare text for a Python UDF: nulls become empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col(text_col), lit("")))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one slice, unless the user has already configured a size.

    By default, text batches can reach 64 MB, and three copies of each are held off-heap.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, SLICE_BYTES)


def map_texts(
    docs: DataFrame,
    output_col: str,
    func: Callable[[pa.Array], pa.Array],
    dtype: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add ``output_col`` by applying ``func`` to slices of the ``text`` column in an Arrow UDF."""

    @arrow_udf(dtype)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts, slice_bytes):
                yield func(texts[row_slice])
        pa.default_memory_pool().release_unused()

    configure_arrow_batch_size(docs.sparkSession)
    # Mark the UDF nondeterministic so Spark doesn't inline it into a later filter and run it twice.
    return docs.withColumn(
        output_col, process_batches.asNondeterministic()(sanitize_text())
    )
