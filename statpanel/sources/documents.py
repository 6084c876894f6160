"""Read raw responses and reports, one row per document, from their table or from plain files.

When reading from files, the metadata columns are parsed from the path::

    [<batch_id>/][<id>~]<report name>.csv
    [<batch_id>/][<id>~]<dataset>[_<request year>][.<http status>|.timeout].json

Each folder is a separate batch. A numbered folder directly under the source uses its number as the
batch id, the source itself is batch 0 unless it is numbered, and any other folder uses a hash of
its path. A missing id defaults to a hash of the file path, and a missing status to HTTP 200.
``fetched_at`` is the file's modification time; zero-byte files get the Unix epoch, so they sort
before any real fetch.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    unix_millis,
    url_decode,
    when,
    xxhash64,
)

from statpanel.sources.tables import PAYLOADS, REPORTS, read_table, get_table_path
from statpanel.storage import files, mounted

HTTP_OK = 200

_ID_PREFIX_PATTERN = r"\A(-?[0-9]+)~"
_BATCH_FOLDER_PATTERN = r"/(-?[0-9]+)/[^/]*\z"
_PAYLOAD_NAME_PATTERN = r"\A(.*?)(?:_([0-9]{4}))?(?:\.([0-9]{3}|timeout))?\.json\z"


class NoDocumentsError(FileNotFoundError):
    """No documents were found, likely due to a wrong path; continuing would erase valid output."""


def read_payloads(spark: SparkSession, source: str) -> DataFrame:
    """Read saved responses from the source's table, falling back to its ``*.json`` files."""
    if files.exists(spark, get_table_path(source, PAYLOADS)):
        return read_table(spark, source, PAYLOADS)
    return read_payload_files(spark, source)


def read_reports(spark: SparkSession, source: str) -> DataFrame:
    """Read report exports from the source's table, falling back to its ``*.csv`` files."""
    if files.exists(spark, get_table_path(source, REPORTS)):
        return read_table(spark, source, REPORTS)
    return read_report_files(spark, source)


def read_payload_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder's ``*.json`` files into the response table's schema."""
    dataset, year, status = (
        regexp_extract("name", _PAYLOAD_NAME_PATTERN, group) for group in (1, 2, 3)
    )
    return _read_files(spark, folder, "*.json").select(
        col("id").alias("payload_id"),
        "batch_id",
        dataset.alias("dataset"),
        year.try_cast("int").alias("request_year"),
        "fetched_at",
        when(status == "", HTTP_OK)
        .otherwise(status.try_cast("int"))
        .alias("http_status"),
        col("value").alias("body"),
    )


def read_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder's ``*.csv`` files into the report table's schema."""
    files_df = _read_files(spark, folder, "*.csv")
    return files_df.toDF("file_id", "batch_id", "file_name", "fetched_at", "content")


def _read_files(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    path = col("path")
    name = url_decode(replace(substring_index(path, "/", -1), lit("+"), lit("%2B")))
    parts = split(path, "/")
    root_parts = split(_normalize_path(lit(files.qualify_path(spark, folder))), "/")
    subfolders = F.slice(
        parts,
        size(root_parts) + 1,
        greatest(size(parts) - size(root_parts) - 1, lit(0)),
    )
    batch_id = coalesce(
        when(size(subfolders) <= 1, _extract_number(path, _BATCH_FOLDER_PATTERN)),
        when(size(subfolders) == 0, 0).otherwise(xxhash64(subfolders)),
    )
    return _read_file_texts(spark, folder, glob).select(
        coalesce(_extract_number(name, _ID_PREFIX_PATTERN), xxhash64(path)).alias("id"),
        batch_id.alias("batch_id"),
        regexp_replace(name, _ID_PREFIX_PATTERN, "").alias("name"),
        # Offset from the epoch so the timestamp is UTC regardless of the session time zone.
        expr(
            "TIMESTAMP_NTZ '1970-01-01' + changed * INTERVAL 1 MILLISECOND AS fetched_at"
        ),
        "value",
    )


def _read_file_texts(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """Read each matching file's ``path``, modification time (``changed``, epoch ms) and text.

    Local and mounted folders are listed on the executors. Any other path needs Spark's reader,
    which holds the file listing on the driver.
    """
    read_fn = (
        mounted.read_texts
        if mounted.is_local_folder(spark, folder)
        else _read_texts_with_spark
    )
    texts_df = read_fn(spark, folder, glob)
    if texts_df is None:
        raise NoDocumentsError(
            f"{folder} holds neither a document table nor any {glob} file"
        )
    return texts_df


def _read_texts_with_spark(
    spark: SparkSession, folder: str, glob: str
) -> DataFrame | None:
    """Read matching files with Spark's ``binaryFile`` source, or return None if there are none.

    Spark lists zero-byte files but does not scan them, so they are recovered by anti-joining the
    listing against the scanned paths.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=glob
    )
    binary_df = reader.load(str(folder))
    paths = files.list_input_files(binary_df)
    if not paths:
        return None
    paths_df = spark.createDataFrame(pa.table({"path": paths})).select(
        _normalize_path(col("path"))
    )
    texts_df = binary_df.select(
        _normalize_path(col("_metadata.file_path")),
        unix_millis("modificationTime").alias("changed"),
        col("content").cast("string").alias("value"),
    )
    empty_files_df = paths_df.join(texts_df.select("path"), "path", "left_anti")
    return texts_df.union(empty_files_df.selectExpr("path", "0L", "''"))


def _normalize_path(path: Column) -> Column:
    """Normalize a path to one slash after the URI scheme, since Spark emits one or three."""
    return regexp_replace(path, r"\A([^/]*)/+", "$1/").alias("path")


def _extract_number(text: Column, pattern: str) -> Column:
    return regexp_extract(text, pattern, 1).try_cast("bigint")


def repartition_documents(documents_df: DataFrame) -> DataFrame:
    """Repartition documents to decode on all cores. The first column must be the document id.

    Documents compress so well that a few small files, read by one task, can take minutes to
    decode. An input that already has enough partitions is not shuffled.
    """
    parallelism = documents_df.sparkSession.sparkContext.defaultParallelism
    if 2 * documents_df.rdd.getNumPartitions() > parallelism:
        return documents_df
    return documents_df.repartition(documents_df.columns[0])
