"""Helpers for reading landing tables as streams and running streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from statpanel.session import default_settings, is_local_mode
from statpanel.sources.tables import SCHEMAS, get_table_path
from statpanel.storage import files

# Default micro-batch input limit per core, so that a large backlog is processed in increments
# that are committed separately.
BYTES_PER_CORE = 256 * 2**20

STREAM_SETTINGS = {
    # State grows as large as the target table, so keep it on disk in RocksDB and upload only the
    # changelog with each micro-batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Let AQE coalesce a small micro-batch cached for multiple tables, so fewer files are written.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger interval for a streaming query.

    By default the query processes all available files and terminates. If ``every`` is set, e.g. to
    ``"5 minutes"``, it polls for new files at that interval until stopped.
    """

    max_files: int | None = None
    every: str | None = None


AVAILABLE_NOW = Pace()


def read_table_stream(
    spark: SparkSession,
    source: str,
    table_name: str,
    trigger_config: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Read a landing table as a file stream using its declared schema."""
    # By default Spark would skip a file that is a week older than the newest one it has seen.
    reader = spark.readStream.schema(SCHEMAS[table_name]).option("maxFileAge", "36500d")
    if trigger_config.max_files is None:
        reader.option(
            "maxBytesPerTrigger", BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
    else:
        reader.option("maxFilesPerTrigger", trigger_config.max_files)
    path = get_table_path(source, table_name)
    # File streams require a directory or a glob, so use a glob for single-file tables.
    return reader.parquet(
        get_table_path(source, f"{{{table_name}}}")
        if files.is_file(spark, path)
        else path
    )


def run_stream(
    stream_df: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_config: Pace = AVAILABLE_NOW,
) -> None:
    """Call ``process_batch`` with each micro-batch's new or updated rows and its epoch ID."""
    trigger = (
        {"availableNow": True}
        if trigger_config.every is None
        else {"processingTime": trigger_config.every}
    )
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", files.join(output, "progress"))
        .trigger(**trigger)
    )
    spark = stream_df.sparkSession
    settings = dict(STREAM_SETTINGS)
    if is_local_mode(spark):
        # State partitions are never coalesced at runtime, and the default 200 overloads one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with default_settings(spark, settings):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
