"""Replace sentinel values in published data and cast strings to numeric types."""

from collections.abc import Iterable, Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, raise_error, when
from pyspark.sql.types import NumericType

from statpanel.functions.cells import (
    CENSORED,
    NOT_AVAILABLE,
    convert_number,
    is_decimal,
    is_missing,
    parse_number,
)
from statpanel.functions.columns import (
    column,
    concat_matching_labels,
    to_name_list,
    quoted,
    require_columns,
)

Scope = Literal["cell", "row"]


def validate_scope(scope: str) -> None:
    """Raise ``ValueError`` unless the scope is ``cell`` or ``row``."""
    if scope not in ("cell", "row"):
        raise ValueError(f"scope must be 'cell' or 'row', not {scope!r}")


def cast_numeric(
    df: DataFrame,
    types: Mapping[str, str],
    strict: bool = False,
    bad_col: str | None = None,
) -> DataFrame:
    """Cast string or numeric columns to the given numeric types.

    Missing values become null. Invalid values (present but not a number of the target type) also
    become null, or fail the job if ``strict`` is set. ``bad_col`` adds a column with a
    comma-separated list of each row's invalid columns.
    """
    require_columns(df, types)
    parsed = {
        name: (convert_number if _is_numeric(df, name) else parse_number)(name, dtype)
        for name, dtype in types.items()
    }
    if not strict and bad_col is None:
        return df.withColumns(parsed)

    is_invalid = {
        name: value.isNull() & ~is_missing(name) for name, value in parsed.items()
    }
    if strict:
        parsed = {
            name: when(is_invalid[name], _cast_error(name, types[name])).otherwise(
                value
            )
            for name, value in parsed.items()
        }
    error_cols = (
        {} if bad_col is None else {bad_col: concat_matching_labels(is_invalid)}
    )
    return df.withColumns(parsed | error_cols)


def _is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, NumericType)


def _cast_error(name: str, dtype: str) -> Column:
    return raise_error(concat(lit(f"column {name} holds no {dtype}: "), column(name)))


def keep_numbers(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Keep rows where ``col`` is numeric, cast it to double and optionally rename it to ``out``."""
    is_number = ~is_missing(col) if _is_numeric(df, col) else is_decimal(col)
    numeric_df = df.filter(is_number).withColumn(col, column(col).try_cast("double"))
    return numeric_df if out is None else numeric_df.withColumnRenamed(col, out)


def sentinel_to_null(
    df: DataFrame,
    col: str,
    token: str = NOT_AVAILABLE,
    scope: Scope | Column = "cell",
    keep: str | Iterable[str] = (),
) -> DataFrame:
    """Where ``col`` equals ``token``, set that cell or its whole row to null; no rows are dropped.

    Row scope leaves the ``keep`` columns unchanged. Pass a Column as ``scope`` to set it per row.
    """
    return _replace_matches(df, col, token, None, scope, to_name_list(keep))


def replace_censored(
    df: DataFrame,
    col: str,
    token: str = CENSORED,
    value: float = 0,
    scope: Scope | Column = "cell",
    keep: str | Iterable[str] = (),
) -> DataFrame:
    """Where ``col`` equals ``token``, set that cell or its whole row to ``value``.

    The value is cast to each column's type. Row scope leaves the ``keep`` columns unchanged. Pass a
    Column as ``scope`` to set it per row.
    """
    return _replace_matches(df, col, token, value, scope, to_name_list(keep))


def _replace_matches(
    df: DataFrame,
    col: str,
    token: str,
    value: object,
    scope: Scope | Column,
    keep: list[str],
) -> DataFrame:
    require_columns(df, [col, *keep])
    targets = {"cell": [col], "row": [name for name in df.columns if name not in keep]}
    if not isinstance(scope, Column):
        validate_scope(scope)
        targets = {scope: targets[scope]}
    is_match = column(col).cast("string") == token

    def replace_value(name: str) -> Column:
        in_scope = lit(scope).isin(
            [key for key, cols in targets.items() if name in cols]
        )
        replacement = lit(value).cast(df.schema[name].dataType)
        return when(is_match & in_scope, replacement).otherwise(column(name))

    # Use a single projection so that every condition is evaluated against the original row.
    return df.withColumns(
        {name: replace_value(name) for cols in targets.values() for name in cols}
    )


def fill_missing(
    df: DataFrame, value: float = 0, cols: str | Iterable[str] | None = None
) -> DataFrame:
    """Fill nulls with ``value`` in numeric columns and with ``str(value)`` in string columns."""
    subset = [
        quoted(name) for name in (df.columns if cols is None else to_name_list(cols))
    ]
    return df.fillna(value, subset).fillna(str(value), subset)
