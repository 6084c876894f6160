"""Read corpus tables and build size-limited samples for model training."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, lit, octet_length, pmod, xxhash64

from statpanel.llm.words import sanitize_text
from statpanel.sources.tables import get_table_path
from statpanel.storage import files
from statpanel.storage.workspace import checkpoint

# A Parquet file up to this size often has a single row group, which cannot be split across tasks.
MAX_ROW_GROUP_BYTES = 128 << 20

# Hashes are mapped to this many buckets, so a threshold on the bucket selects a fraction of rows.
N_HASH_BUCKETS = 1 << 48

# Maximum fraction of a training sample's byte budget that a single text may use.
MAX_TEXT_SHARE = 1 / 32


class LabelledExamples(NamedTuple):
    """Untruncated texts and their binary (0 or 1) labels."""

    texts: pa.Array
    labels: np.ndarray


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the documents table, repartitioning a single small file to use all cores."""
    path = get_table_path(source, "documents")
    docs = spark.read.parquet(path)
    if (
        files.is_file(spark, path)
        and files.size_in_bytes(spark, path) <= MAX_ROW_GROUP_BYTES
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def read_labels(spark: SparkSession, source: str) -> DataFrame:
    """Read the ``quality`` and ``toxic`` labels, which cover a subset of the documents."""
    return spark.read.parquet(get_table_path(source, "labels"))


def read_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Read the embeddings table, with columns ``vec_id`` and ``embedding``."""
    return spark.read.parquet(get_table_path(source, "embeddings"))


def bounded_sample(df: DataFrame, key: str, max_rows: int, n_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` of ``n_rows`` rows by lowest key hash, regardless of partitioning.

    Prefilters to about twice the sample size, so that tasks do not each send ``max_rows`` rows.
    """
    bucket = pmod(xxhash64(key), lit(N_HASH_BUCKETS))
    fraction = min(1.0, (2 * max_rows + 32) / max(n_rows, 1))
    return (
        df.filter(bucket < int(fraction * N_HASH_BUCKETS))
        .orderBy(bucket)
        .limit(max_rows)
    )


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label: str, max_per_label: int, max_bytes: int
) -> LabelledExamples:
    """Sample up to ``max_per_label`` documents per label, within a total of ``max_bytes`` of text.

    Texts are never truncated; the longest are dropped until the rest fit. Labels other than 0 and 1
    are ignored, as are documents with conflicting labels. Duplicate rows count once.
    """
    binary_labels = labels.select("doc_id", col(label).alias("label")).filter(
        "label IN (0, 1)"
    )
    consistent_labels = (
        binary_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    label_counts = dict(consistent_labels.groupBy("label").count().collect())

    def sample_class(value: int) -> DataFrame:
        class_rows = consistent_labels.filter(col("label") == value)
        return bounded_sample(
            class_rows, "doc_id", max_per_label, label_counts.get(value, 0)
        )

    sampled_docs = checkpoint(
        docs.select("doc_id", "text")
        .join(broadcast(sample_class(0).union(sample_class(1))), "doc_id")
        .select("doc_id", "label", sanitize_text().alias("text"))
        .filter(octet_length("text") <= max_bytes * MAX_TEXT_SHARE)
        .distinct()
    )
    size_counts = (
        sampled_docs.select(octet_length("text").alias("size"))
        .groupBy("size")
        .count()
        .collect()
    )
    histogram = np.array([(0, 0), *sorted(size_counts)])
    size_cutoff = histogram[np.cumsum(histogram.prod(axis=1)) <= max_bytes, 0].max()
    rows = sampled_docs.filter(octet_length("text") <= int(size_cutoff)).toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return LabelledExamples(
        rows["text"].combine_chunks(), rows["label"].to_numpy().astype(np.int64)
    )
