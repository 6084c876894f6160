"""Store fitted parameters and error reports as small tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from statpanel.session import create_small_df
from statpanel.storage.parquet import write_table


def write_parameters(
    spark: SparkSession, rows: Sequence[tuple], schema: str, path: str
) -> None:
    """Write a small table of model parameters as a single file."""
    write_table(create_small_df(spark, rows, schema).coalesce(1), path)


def write_mae_report(
    scored: DataFrame, predictions: Mapping[str, str], path: str
) -> None:
    """Write each prediction column's mean absolute error over rows with a non-null ``actual``."""
    errors = (
        expr(f"avg(abs({col} - actual)) AS {name}") for name, col in predictions.items()
    )
    write_table(scored.agg(count("actual").alias("n_tested"), *errors), path)
