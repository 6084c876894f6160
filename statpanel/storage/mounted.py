"""List and read the files under a local or mounted folder on the executors.

Spark's built-in readers collect every file's status on the driver, which does not scale to a million
small files. Here the listing is checkpointed to the shared folder and the driver sees only totals.
"""

import os
import re
from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udf

from statpanel.storage import files
from statpanel.storage.workspace import checkpoint

BYTES_PER_TASK = 32 << 20

# File names that Spark's readers skip, and the characters they percent-encode in a path.
_HIDDEN_FILE_PATTERN = re.compile(r"\A\.|\A_[^=]*\Z|\._COPYING_\Z")
_URI_ESCAPE_PATTERN = re.compile(r'[\x00-\x1f\x7f-\x9f\s"#%<>?\[\\\]^`{|}]')

# For folders, every field except location is null.
_FILE_ENTRY_SCHEMA = "location binary, path string, changed bigint, size bigint"


def is_local_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a folder on the local file system."""
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    return fs.getUri().getScheme() == "file" and fs.isDirectory(hadoop_path)


def read_texts(spark: SparkSession, folder: str, glob: str) -> DataFrame | None:
    """Recursively read the files whose names match ``glob``, or return None if there are none.

    Columns are ``path`` (URI), ``changed`` (modification time in milliseconds, 0 for empty files)
    and ``value`` (file content). A file is opened only if a query uses its content.
    """

    @udf("binary", useArrow=False)
    def read_file(location: bytes) -> bytes:
        with open(bytes(location), "rb") as file:
            return file.read()

    listing = _list_files_recursively(spark, folder, glob)
    [n_bytes] = listing.agg(F.sum("size")).first()
    if n_bytes is None:
        return None
    n_tasks = max(spark.sparkContext.defaultParallelism, n_bytes // BYTES_PER_TASK + 1)
    partitioned = checkpoint(listing.repartition(n_tasks, "location"))
    return partitioned.select(
        "path", "changed", read_file("location").cast("string").alias("value")
    )


def _list_files_recursively(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """List matching files breadth-first, repartitioning the folders at each level."""

    def list_children(parent: Row) -> Iterator[tuple]:
        with os.scandir(bytes(parent.location)) as entries:
            for entry in entries:
                path = entry.path.decode(errors="replace")
                name = os.path.basename(path)
                if _HIDDEN_FILE_PATTERN.search(name):
                    continue
                if entry.is_dir():
                    yield entry.path, None, None, None
                elif entry.is_file() and fnmatchcase(name, glob):
                    status = entry.stat()
                    mtime_ms = status.st_mtime_ns // 1_000_000 if status.st_size else 0
                    uri = "file:" + _URI_ESCAPE_PATTERN.sub(
                        lambda match: quote(match[0]), path
                    )
                    yield entry.path, uri, mtime_ms, status.st_size

    sc = spark.sparkContext
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    root = Row(location=fs.makeQualified(hadoop_path).toUri().getPath().encode())
    parents, listings = sc.parallelize([root], 1), []
    while True:
        level = checkpoint(
            spark.createDataFrame(parents.flatMap(list_children), _FILE_ENTRY_SCHEMA)
        )
        listings.append(level.filter("size IS NOT NULL"))
        folders = level.filter("size IS NULL").select("location")
        n_folders = folders.count()
        if n_folders == 0:
            return reduce(DataFrame.union, listings)
        parents = folders.repartition(
            min(n_folders, sc.defaultParallelism), "location"
        ).rdd
