"""Path helpers that use the Hadoop FileSystem API to support HDFS, S3 and local disks."""

from pyspark.sql import DataFrame, SparkSession


def join(folder: str, *parts: str) -> str:
    """Append path segments to a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def list_input_files(df: DataFrame) -> list[str]:
    """Fetch input file paths from the JVM in bulk. ``inputFiles`` would fetch them one by one."""
    paths = df.sparkSession._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles())
    return [] if paths.isEmpty() else paths.mkString("\n").split("\n")
