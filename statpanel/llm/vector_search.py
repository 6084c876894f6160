"""Approximate maximum inner product search using random rotation and one-bit quantization.

Each vector is centred, randomly rotated and quantized to its sign bits. Combined with three
correction scalars, the bits give an unbiased inner product estimate and an error bound (Gao and
Long, "RaBitQ", 2024). A candidate is scored exactly only if its upper bound reaches the k-th best
exact score, so the number of reranked candidates is data-dependent and has no fixed cap.

The query set may be as large as the index, so neither side is broadcast. Both are hash-partitioned
by id into blocks of bounded size, which avoids skew from duplicate vectors. Each pair of blocks is
processed in a single task.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from statpanel.llm.corpus import bounded_sample
from statpanel.storage.parquet import materialize

# Lower-dimensional vectors are projected up to this size, since error scales as 1 / sqrt(bits).
MIN_CODE_BITS = 256

# Maximum number of vectors sampled to compute the centre (their component-wise median).
SAMPLE_SIZE = 2000

# Error bound width in standard deviations. The worst-case miss rate per neighbour is 1 in 700.
CONFIDENCE_MULTIPLIER = 3.0

# Approximate number of vector components per block (8 MB in double precision).
BLOCK_COMPONENTS = 1 << 20

# Number of query-vector estimates a task holds in memory at a time.
PAIRS_PER_BATCH = 1 << 21

CODE_SCHEMA = "struct<bits: binary, scale: double, error: double, shift: double>"
NEIGHBOURS_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class Quantizer:
    """One-bit quantizer defined by a centre and a random rotation of shape (dimensions, bits)."""

    centre: np.ndarray
    rotation: np.ndarray

    def matrix(self, vectors: pa.ListArray) -> np.ndarray:
        """Convert vectors to matrix rows, zero-padded or truncated to the index's dimensions."""
        lengths = vectors.value_lengths().to_numpy()
        dimensions = len(self.centre)
        padded = np.zeros((len(vectors), lengths.max(initial=dimensions)))
        padded[np.arange(padded.shape[1]) < lengths[:, None]] = (
            vectors.flatten().to_numpy()
        )
        return padded[:, :dimensions]

    def encode(self, vectors: np.ndarray) -> pa.StructArray:
        """Encode each vector as packed sign bits and correction scalars."""
        residuals = vectors - self.centre
        rotated = residuals @ self.rotation
        n_bits = self.rotation.shape[1]
        squared_norms = (residuals**2).sum(axis=1)
        l1_norms = np.abs(rotated).sum(axis=1)
        scale = squared_norms / np.where(l1_norms > 0, l1_norms, 1)
        error = np.sqrt((n_bits * scale**2 - squared_norms).clip(min=0) / (n_bits - 1))
        bits = pa.array(map(bytes, np.packbits(rotated > 0, axis=1)), pa.binary())
        fields = {
            "bits": bits,
            "scale": scale,
            "error": error,
            "shift": residuals @ self.centre,
        }
        return pa.record_batch(fields).to_struct_array()


@dataclass(frozen=True)
class VectorIndex:
    """The materialized ``vec_id``, ``embedding`` and ``code`` of every valid vector."""

    rows: DataFrame
    quantizer: Quantizer


def clean_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid vectors and deduplicate by ``vec_id``, keeping the maximum ``embedding``.

    Embeddings are cast to ``array<double>``. A row is invalid if its id is null, or if its vector
    is null, all zeros, or contains a null or non-finite component. Other columns are dropped.
    """
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_nonzero = exists("embedding", lambda x: x != 0)
    valid_df = typed_df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def build_index(
    vectors: DataFrame,
    *,
    min_code_bits: int = MIN_CODE_BITS,
    sample_size: int = SAMPLE_SIZE,
    seed: int = 0,
) -> VectorIndex:
    """Build a quantized index of the valid vectors, treating shorter ones as zero-padded."""
    valid_df = materialize(clean_vectors(vectors))
    n_rows, max_length = valid_df.agg(count("*"), F.max(size("embedding"))).first()
    dimensions = max_length or 1
    n_bits = 8 * math.ceil(max(dimensions, min_code_bits) / 8)
    rotation = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(n_bits, dimensions))
    )[0].T
    quantizer = Quantizer(np.zeros(dimensions), rotation)
    sample = bounded_sample(valid_df, "vec_id", sample_size, n_rows).toArrow()[
        "embedding"
    ]
    if len(sample):
        centre = np.median(quantizer.matrix(sample.combine_chunks()), axis=0)
        quantizer = Quantizer(centre, rotation)

    @arrow_udf(CODE_SCHEMA)
    def quantize(embeddings: pa.Array) -> pa.Array:
        return quantizer.encode(quantizer.matrix(embeddings))

    return VectorIndex(
        materialize(valid_df.withColumn("code", quantize("embedding"))), quantizer
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    *,
    confidence: float = CONFIDENCE_MULTIPLIER,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Find the approximate top ``k`` indexed vectors by inner product for each valid query.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``. Ties are broken by
    ascending ``vec_id``, and the vector with the query's own id is excluded. If there are fewer
    than ``k`` candidates, all are returned, so an empty index gives no rows.
    """
    valid_queries = materialize(clean_vectors(queries))
    quantizer = index.quantizer
    rows_per_block = max(
        1, block_components // max(len(quantizer.centre), MIN_CODE_BITS // 4)
    )
    n_blocks, n_shards = (
        math.ceil(df.count() / rows_per_block) or 1
        for df in (valid_queries, index.rows)
    )

    def hash_partition_id(n_partitions: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")

    def explode_partition_ids(n_partitions: int) -> Column:
        return explode(sequence(lit(0), lit(n_partitions - 1)))

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        return Shard(quantizer, shard).search(block, k, confidence)

    blocks = valid_queries.select(
        "*",
        hash_partition_id(n_blocks).alias("block"),
        explode_partition_ids(n_shards).alias("shard"),
    )
    shards = index.rows.select(
        "*",
        explode_partition_ids(n_blocks).alias("block"),
        hash_partition_id(n_shards).alias("shard"),
    )
    cogrouped = blocks.groupBy("block", "shard").cogroup(
        shards.groupBy("block", "shard")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked_df = cogrouped.applyInArrow(search_shard, NEIGHBOURS_SCHEMA).withColumn(
        "rank", rank
    )
    return ranked_df.filter(col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


class Shard:
    """One block of the index, loaded into memory within a task."""

    def __init__(self, quantizer: Quantizer, rows: pa.Table) -> None:
        self._quantizer = quantizer
        self._ids = rows["vec_id"].to_numpy()
        self._vectors = quantizer.matrix(rows["embedding"].combine_chunks())
        bits, *scalars = rows["code"].combine_chunks().flatten()
        self._scale, self._error, self._shift = (
            values.to_numpy() for values in scalars
        )
        unpacked = np.unpackbits(np.frombuffer(b"".join(bits.to_pylist()), np.uint8))
        self._signs = (
            unpacked.reshape(-1, quantizer.rotation.shape[1]).astype(np.float32) * 2 - 1
        )

    def search(self, block: pa.Table, k: int, confidence: float) -> pa.Table:
        """Return the top ``k`` matches in this shard for each query."""
        query_ids = block["vec_id"].to_numpy()
        queries = self._quantizer.matrix(block["embedding"].combine_chunks())
        batch_size = max(1, PAIRS_PER_BATCH // max(len(self._ids), 1))
        batches = (
            slice(start, start + batch_size)
            for start in range(0, len(query_ids) + 1, batch_size)
        )
        return pa.concat_tables(
            self._best(query_ids[batch], queries[batch], k, confidence)
            for batch in batches
        )

    def estimate(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimate each query-row inner product and its standard error from the quantized codes."""
        residuals = queries - self._quantizer.centre
        norms = np.linalg.norm(residuals, axis=1, keepdims=True)
        directions = (
            residuals / np.where(norms > 0, norms, 1) @ self._quantizer.rotation
        )
        estimates = (directions.astype(np.float32) @ self._signs.T) * self._scale
        estimates *= norms
        estimates += self._shift
        estimates += (queries @ self._quantizer.centre)[:, None]
        return estimates, norms * self._error

    def _best(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, confidence: float
    ) -> pa.Table:
        estimates, errors = self.estimate(queries)
        upper_bounds = estimates + confidence * errors
        thresholds = self._bars(queries, estimates, k)
        query_idx, rows = np.nonzero(upper_bounds >= thresholds[:, None])
        scores = self._exact(queries, query_idx, rows)

        is_candidate = (scores >= thresholds[query_idx]) & (
            self._ids[rows] != query_ids[query_idx]
        )
        query_idx = query_idx[is_candidate]
        vec_ids = self._ids[rows[is_candidate]]
        scores = scores[is_candidate]
        order = np.lexsort((vec_ids, -scores, query_idx))
        top_k_idx = order[np.arange(len(order)) - query_idx.searchsorted(query_idx) < k]
        return pa.table(
            {"query_id": query_ids[query_idx], "vec_id": vec_ids, "score": scores}
        ).take(top_k_idx)

    def _bars(self, queries: np.ndarray, estimates: np.ndarray, k: int) -> np.ndarray:
        """Compute a pruning threshold per query by exactly scoring the highest-estimated rows.

        At least ``k`` rows, excluding any self-match, meet it. Small shards are not pruned.
        """
        n_candidates = 4 * (k + 1)
        if len(self._ids) <= n_candidates:
            return np.full(len(queries), -np.inf)
        candidates = np.argpartition(estimates, -n_candidates, axis=1)[
            :, -n_candidates:
        ]
        scores = self._exact(
            queries,
            np.repeat(np.arange(len(queries)), n_candidates),
            candidates.ravel(),
        )
        thresholds = np.sort(scores.reshape(candidates.shape), axis=1)[:, -(k + 1)]
        # A vector at the centre has a zero error bound, so allow a tolerance for rounding error.
        return thresholds - 1e-9 * np.abs(thresholds)

    def _exact(
        self, queries: np.ndarray, query_idx: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Compute exact inner products pair by pair, so equal vectors get bit-identical scores."""
        scores = np.empty(len(rows))
        batch_size = max(1, (1 << 17) // queries.shape[1])
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            scores[batch] = (
                queries[query_idx[batch]] * self._vectors[rows[batch]]
            ).sum(axis=1)
        return scores
