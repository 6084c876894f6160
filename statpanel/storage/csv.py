"""Write CSV folders that other tools can read, and read them back unchanged."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from statpanel.session import run_concurrently
from statpanel.storage import files

# RFC 4180 quoting. By default Spark would escape quotes with a backslash and trim whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV folder. Nulls and empty strings are both written as empty fields."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS, emptyValue="").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read ``write_csv`` output. The explicit schema keeps codes like ``01`` as strings."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    # This option defaults to the NUL character, which would then be dropped from quoted strings.
    return reader.option("charToEscapeQuoteEscaping", '"').csv(path)


def sink_csv(tables: Mapping[str, DataFrame], directory: str) -> None:
    """Write the tables concurrently, each to a CSV folder named after it."""
    if not tables:
        return
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark,
        [
            partial(write_csv, df, files.join(directory, name))
            for name, df in tables.items()
        ],
    )
