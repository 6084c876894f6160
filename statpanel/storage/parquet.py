"""Write plain Parquet tables."""

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from statpanel.session import default_settings
from statpanel.storage import files
from statpanel.storage.workspace import checkpoint, new_work_folder

# Spark writes this marker last, after all other files in the folder are committed.
SUCCESS_MARKER = "_SUCCESS"

# Each open file buffers one row group, so keep row groups small when using concurrent writers.
CONCURRENT_WRITE_ROW_GROUP_BYTES = 8 << 20

# The concurrent writer limit is session-wide. A partitioned write planned with it set fails if it
# is unset before the write starts, so partitioned writes are serialized.
_PARTITIONED_WRITE_LOCK = Lock()


def write_table(
    df: DataFrame, path: str, partition_by: str | list[str] | None = None
) -> None:
    """Overwrite the table at ``path``, partitioned by ``partition_by`` if given."""
    with nullcontext() if partition_by is None else _PARTITIONED_WRITE_LOCK:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(path, partitionBy=partition_by)
        )


@contextmanager
def side_by_side(spark: SparkSession, n_values: int) -> Iterator[None]:
    """Hold the partitioned write lock and let each task keep ``n_values`` files open."""
    # Spark falls back to sort-based writing as soon as a task reaches this many open files.
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(n_values + 1)}
    with _PARTITIONED_WRITE_LOCK, default_settings(spark, writer_conf):
        yield


def _write_partitions_concurrently(
    df: DataFrame, path: str, partition_by: str | list[str]
) -> None:
    """Write with one open file per output partition, avoiding Spark's per-task sort."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("parquet.block.size", CONCURRENT_WRITE_ROW_GROUP_BYTES)
        .parquet(path, partitionBy=partition_by)
    )


def store_table(
    df: DataFrame,
    path: str,
    partition_by: str | list[str] | None = None,
    n_values: int | None = None,
    *,
    own_turn: bool = True,
) -> DataFrame:
    """Overwrite the table at ``path`` and read it back.

    If ``partition_by`` has low cardinality, pass its distinct count as ``n_values`` so that task
    memory does not grow with the row count. To run several such writes concurrently, wrap them in
    one ``side_by_side`` block and pass ``own_turn=False`` so they do not acquire the lock again.
    """
    if partition_by is None or n_values is None:
        write_table(df, path, partition_by)
    else:
        with side_by_side(df.sparkSession, n_values) if own_turn else nullcontext():
            _write_partitions_concurrently(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def materialize(df: DataFrame) -> DataFrame:
    """Truncate lineage by writing a Parquet table to the shared folder and reading it back.

    This is slower than a checkpoint but gives Spark accurate size statistics. A checkpoint keeps
    the old estimate, which is too low after decoding and compounds over repeated joins.
    """
    return store_table(df, new_work_folder(df.sparkSession))


def overwrite_partition(
    df: DataFrame, path: str, partition_by: str, value: int
) -> None:
    """Overwrite a single partition, leaving all other partitions untouched.

    The new rows are checkpointed before the old ones are deleted. An empty DataFrame clears the
    partition, whereas a dynamic partition overwrite would keep its old rows.
    """
    write_table(
        checkpoint(df.drop(partition_by)), files.join(path, f"{partition_by}={value}")
    )
