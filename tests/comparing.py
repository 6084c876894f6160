"""Compute expected results in DuckDB and compare results regardless of row order."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from statpanel.sqlspec import expand_sql


def run_sql(source: Path | str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with each source table registered as a view."""
    with duckdb.connect() as connection:
        for table in Path(source).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.read_parquet(str(files)).create_view(table.stem)
        return connection.sql(sql).to_arrow_table()


def query(source: Path | str, sql: str) -> pd.DataFrame:
    """Run SQL that may reference the library's named queries, and return a pandas DataFrame."""
    return run_sql(source, expand_sql(sql)).to_pandas()


def load_complete_profiles(source: Path | str) -> tuple[pd.DataFrame, list[str]]:
    """Return rates (indexed by geoid) and states for counties with a rate in every year 2008-2018."""
    rates = query(
        source, "SELECT * FROM rated_counties WHERE data_year BETWEEN 2008 AND 2018"
    )
    wide = rates.pivot(
        index="geoid", columns="data_year", values=["rate", "state"]
    ).dropna()
    return wide["rate"].astype(float), wide["state"][2018].tolist()


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so rounding error cannot reorder otherwise distinct rows."""
    exact_key = repr([None if isinstance(value, float) else value for value in row])
    return exact_key, [
        round(value, 7) if isinstance(value, float) else -math.inf for value in row
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        # Results rounded to nine decimal places may round in either direction on a tie.
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1.01e-9)
    return left == right


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _assert_equal_unordered(actual: list[tuple], expected: list[tuple]) -> None:
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the rows of ``df`` match ``expected``, ignoring order."""
    _assert_equal_unordered(_to_tuples(df.toArrow()), [tuple(row) for row in expected])


def assert_matches_sql(df: DataFrame, source: Path | str, sql: str) -> int:
    """Assert that rows, column names and types match the SQL result, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(source, sql)
    assert actual.column_names == expected.column_names, expected.column_names
    assert actual.schema.types == expected.schema.types, expected.schema.types
    _assert_equal_unordered(_to_tuples(actual), _to_tuples(expected))
    return len(actual)
