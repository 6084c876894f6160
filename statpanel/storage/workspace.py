"""Keep intermediate results in the shared folder named by ``spark.checkpoint.dir``.

What lies there outlives any executor, and every machine of the cluster can read it.
"""

import atexit
import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from statpanel.session import is_local_mode
from statpanel.storage import files

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory within the shared folder, setting it if needed.

    The shared folder is optional only in local mode, which uses a temporary folder deleted at exit.
    """
    sc = spark.sparkContext
    conf_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    active_dir = sc.getCheckpointDir()
    if conf_dir is not None:
        if active_dir is None or not active_dir.startswith(
            files.qualify_path(spark, conf_dir) + "/"
        ):
            sc.setCheckpointDir(conf_dir)
    elif active_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="statpanel-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession) -> str:
    """Return a unique path in the shared folder."""
    return files.join(get_shared_folder(spark), f"statpanel-{uuid.uuid4().hex}")


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the job's output folder, defaulting to a new path in the shared folder."""
    folder = new_work_folder(spark) if output is None else str(output)
    log.info("writing to %s", folder)
    return folder


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a uniquely named folder and delete it when the block exits."""
    folder = new_work_folder(spark)
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def temporary_workspace(spark: SparkSession) -> Iterator[None]:
    """Redirect the block's intermediate results to a scratch folder inside the shared folder.

    A DataFrame returned by a job may still read from them, so consume it inside the block. Jobs
    without an explicit output folder also write there.
    """
    previous_dir = get_shared_folder(spark).rpartition("/")[0]
    with scratch_folder(spark) as folder:
        spark.sparkContext.setCheckpointDir(folder)
        try:
            yield
        finally:
            spark.sparkContext.setCheckpointDir(previous_dir)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
