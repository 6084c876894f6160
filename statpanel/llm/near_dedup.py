"""Cluster near-duplicate texts using fast similarity sketches, LSH banding and exact verification.

1. Texts with identical shingle sets are deduplicated, so any number of copies costs one
   aggregation.
2. Each sketch band maps to a bucket, whose lowest id is its *pivot*. Each member is verified
   against its pivots, which connects most of a near-duplicate cluster in linear time.
3. Members that share a pivot but are still in different components may also be similar. All such
   pairs are verified in tiles of bounded size (see ``tiles``), so no bucket is ever capped.

Every edge is verified on the full shingle sets. With the default 32 bands of four values, a pair
exactly at the threshold has a false negative rate of about 1 in 200,000. The rate is far lower for
more similar pairs.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col, count, explode, first, size

from statpanel.functions.columns import column
from statpanel.llm.sketching import (
    compute_band_keys,
    build_shingle_sets,
    compute_similarity_sketches,
)
from statpanel.llm.tiles import BLOCK_SHINGLES, is_similar, find_member_edges
from statpanel.llm.words import map_texts, lengths_to_offsets
from statpanel.operators.combine import with_id_join_hint
from statpanel.operators.components import connected_components
from statpanel.storage.parquet import materialize

# Distributed graph contraction runs until this many edges remain, then a single task finishes.
EDGES_PER_TASK = 500_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard threshold and LSH banding parameters for near-duplicate detection."""

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 32
    band_length: int = 4


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_shingles: int = BLOCK_SHINGLES,
    links_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Two texts share an edge if the Jaccard similarity of their shingle sets is at least
    ``min_percent``. Each connected component is identified by its lowest id, and that document is
    kept. A text shorter than a shingle counts as one shingle. Null texts, texts without words and
    rows with a null id are never matched and are kept. Rows that share an id are treated as one
    document, which can match on any of its texts. Texts are never truncated, other columns are
    ignored, and empty input gives empty output.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    sketches = materialize(_compute_sketches(texts, similarity))
    eligible_docs = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    unique_docs = materialize(_deduplicate_by_digest(eligible_docs))
    duplicate_digests = unique_docs.filter("n_copies > 1").selectExpr(
        "digest", "doc_id AS original"
    )
    exact_edges = eligible_docs.join(duplicate_digests, "digest").select(
        "original", "doc_id"
    )

    members = materialize(_members_by_pivot(unique_docs))
    shingle_sets = materialize(
        _build_candidate_shingle_sets(texts, members, similarity.shingle_words)
    )
    pivot_edges = _find_pivot_edges(members, shingle_sets, similarity.min_percent)
    initial_components = connected_components(
        exact_edges.union(pivot_edges), links_per_task
    )
    member_edges = find_member_edges(
        members,
        shingle_sets,
        initial_components,
        similarity.min_percent,
        block_shingles,
    )
    components = connected_components(
        initial_components.union(member_edges), links_per_task
    )

    min_ids = materialize(
        components.groupBy("component").agg(F.min("node").alias("least_id"))
    )
    assignments = components.join(min_ids, "component").selectExpr(
        "node AS doc_id", "least_id"
    )
    return sketches.join(assignments, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(least_id, doc_id) AS component_id",
        "coalesce(least_id = doc_id, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` flags as kept, with all their columns.

    Rows with the same id and text are also deduplicated. Only rows with a repeated id go through
    that aggregation, and their join hint is sized separately from the near duplicates', so that a
    few repeated ids do not trigger a second shuffle.
    """
    dedup_results = find_near_duplicates(docs, similarity).filter("doc_id IS NOT NULL")
    id_counts = dedup_results.groupBy("doc_id", "kept").count()
    affected_ids = materialize(id_counts.filter("NOT kept OR count > 1"))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        filtered_docs = docs.join(
            with_id_join_hint(ids.select("doc_id"), ids.count()), "doc_id", how
        )
        return filtered_docs.select(*map(column, docs.columns))

    repeated_docs = filter_by_ids(affected_ids.filter("kept"), "left_semi")
    return filter_by_ids(affected_ids, "left_anti").union(
        repeated_docs.dropDuplicates(["doc_id", "text"])
    )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the shingle count, shingle set digest and LSH buckets of each text."""

    def sketch_texts(texts: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(texts, similarity.shingle_words)
        sketches = compute_similarity_sketches(
            shingle_sets, similarity.bands * similarity.band_length
        )
        keys = compute_band_keys(sketches, similarity.bands).ravel()
        fields = {
            "n_shingles": shingle_sets.sizes,
            "digest": [
                xxhash.xxh3_128_digest(hashes.tobytes())
                for hashes in shingle_sets.each()
            ],
            "buckets": pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * similarity.bands, keys
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    dtype = "struct<n_shingles: bigint, digest: binary, buckets: array<bigint>>"
    return map_texts(docs, "sketch", sketch_texts, dtype).select("doc_id", "sketch.*")


def _deduplicate_by_digest(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("n_copies"),
        first("n_shingles").alias("n_shingles"),
        first("buckets").alias("buckets"),
    )


def _members_by_pivot(unique_docs: DataFrame) -> DataFrame:
    """Pair each ``doc_id`` and its ``n_shingles`` with its buckets' pivots, excluding itself."""
    doc_buckets = unique_docs.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    buckets = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("size")
    )
    shared_buckets = materialize(buckets.filter("size > 1").drop("size"))
    members = doc_buckets.join(shared_buckets, "bucket").filter(
        col("doc_id") != col("pivot")
    )
    return members.select("pivot", "doc_id", "n_shingles").distinct()


def _build_candidate_shingle_sets(
    texts: DataFrame, members: DataFrame, shingle_words: int
) -> DataFrame:
    """Build ``shingles`` for members and pivots only, since shingle sets are expensive to store."""

    def compute_shingles(batch: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(batch, shingle_words)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(shingle_sets.sizes), shingle_sets.hashes.view(np.int64)
        )

    ids = materialize(
        members.selectExpr("explode(array(pivot, doc_id)) AS doc_id").distinct()
    )
    candidates = texts.join(
        with_id_join_hint(ids, ids.count()), "doc_id", "left_semi"
    ).distinct()
    shingle_sets = map_texts(
        candidates, "shingles", compute_shingles, "array<bigint>"
    ).drop("text")
    return shingle_sets.filter(size("shingles") > 0)


def _find_pivot_edges(
    members: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    pairs = members.join(shingle_sets, "doc_id").join(
        shingle_sets.toDF("pivot", "pivot_shingles"), "pivot"
    )
    n_shared = size(array_intersect("shingles", "pivot_shingles")).cast("long")
    size_sum = size("shingles").cast("long") + size("pivot_shingles")
    return pairs.filter(is_similar(n_shared, size_sum, min_percent)).select(
        "pivot", "doc_id"
    )
