"""Select, rename and add columns."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from statpanel.functions.columns import to_name_list, quoted, require_columns


def select_columns(df: DataFrame, cols: str | Iterable[str]) -> DataFrame:
    """Select the named columns, in the order given."""
    return df.select(*map(quoted, to_name_list(cols)))


def drop_columns(df: DataFrame, cols: str | Iterable[str]) -> DataFrame:
    """Drop the named columns. Unlike ``DataFrame.drop``, raise an error if one is missing."""
    names = to_name_list(cols)
    require_columns(df, names)
    return df.drop(*names)


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace all column names by position. The new names must be distinct."""
    if len(names) != len(df.columns):
        raise ValueError(
            f"{len(names)} names given for the {len(df.columns)} columns {df.columns}"
        )
    duplicates = sorted({name for name in names if names.count(name) > 1})
    if duplicates:
        raise ValueError(f"more than one column would be named {duplicates}")
    return df.toDF(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns all at once, so that names can be swapped. Missing columns are ignored."""
    return rename_positional(df, [mapping.get(name, name) for name in df.columns])


def relabel_period(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename period columns of a wide table. The target columns must not already exist."""
    conflicts = [
        new for old, new in mapping.items() if old in df.columns and new in df.columns
    ]
    if conflicts:
        raise ValueError(f"the periods {conflicts} already exist")
    return rename_columns(df, mapping)


def add_literal(df: DataFrame, name: str, value: object) -> DataFrame:
    """Add a column with a constant value."""
    return df.withColumn(name, lit(value))
