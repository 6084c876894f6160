"""Column helpers that safely handle special characters in report headers."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    concat_ws,
    expr,
    from_json,
    greatest,
    least,
    lit,
    map_from_arrays,
    nullif,
    when,
)
from pyspark.sql.types import MapType


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(value: Column | str) -> Column:
    """Return the column with this exact name, or pass a Column through unchanged."""
    return expr(quoted(value)) if isinstance(value, str) else value


def to_name_list(names: str | Iterable[str]) -> list[str]:
    """Normalize a single name or an iterable of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if any required column is missing, to catch schema drift."""
    available = df.columns
    missing = [name for name in names if name not in available]
    if missing:
        raise ValueError(f"unknown columns {missing}; the table has {available}")


def all_not_null(names: Iterable[str]) -> Column:
    """Check that all named columns are non-null. Unlike ``dropna``, supports predicate pushdown."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names) or "true")


def any_not_null(names: Iterable[str]) -> Column:
    """Check that at least one named column is non-null."""
    return expr(" OR ".join(f"{quoted(name)} IS NOT NULL" for name in names) or "false")


def matching_labels(conditions: dict[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    return array_compact(
        array(*(when(cond, label) for label, cond in conditions.items()))
    )


def concat_matching_labels(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated labels whose condition is true, or null if none match."""
    joined = concat_ws(",", *(when(cond, label) for label, cond in conditions.items()))
    return nullif(joined, lit(""))


def typed_literal(value: list | Mapping, dtype: str) -> Column:
    """Build a literal of the given type from a small list or mapping, such as model parameters."""
    if isinstance(value, Mapping):
        map_type = MapType.fromDDL(dtype)
        keys = typed_literal(list(value), f"array<{map_type.keyType.simpleString()}>")
        values = typed_literal(
            list(value.values()), f"array<{map_type.valueType.simpleString()}>"
        )
        return map_from_arrays(keys, values)
    return from_json(lit(json.dumps(value)), dtype)


def array_sum(values: Column | str) -> Column:
    """Sum a numeric array, returning 0 if it is empty."""
    return aggregate(column(values), lit(0.0), lambda acc, value: acc + value)


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clamp the value to the range ``[lower, upper]``."""
    return least(greatest(value, lit(lower)), lit(upper))
