"""Unpivot tables from wide to long format, without a shuffle.

The three operators differ in their null handling: ``melt`` keeps nulls, ``stack_columns`` drops
them, and ``stack_compound`` drops a period only if all its measures are null. Each takes an
optional ``parse`` function that converts strings to typed values. It runs after the unpivot, so
the query plan holds one copy of it however wide the table is.
"""

import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from statpanel.functions.columns import any_not_null, column, to_name_list, quoted

Parser = Callable[[Column], Column]


def melt(
    df: DataFrame,
    id_cols: str | Iterable[str],
    value_cols: Iterable[str] | Mapping[str, str],
    name_col: str,
    value_col: str,
    parse: Parser | None = None,
) -> DataFrame:
    """Unpivot ``value_cols`` into rows, keeping null values and dropping unlisted columns.

    ``value_cols`` may map each column to its label in ``name_col``.
    """
    if isinstance(value_cols, Mapping):
        value_exprs = [column(name).alias(label) for name, label in value_cols.items()]
    else:
        value_exprs = [quoted(name) for name in value_cols]
    long_df = df.unpivot(
        [quoted(name) for name in to_name_list(id_cols)],
        value_exprs,
        name_col,
        value_col,
    )
    return (
        long_df
        if parse is None
        else long_df.withColumn(value_col, parse(column(value_col)))
    )


def stack_columns(
    df: DataFrame,
    id_cols: str | Iterable[str],
    name_col: str,
    value_col: str,
    parse: Parser | None = None,
) -> DataFrame:
    """Unpivot all columns except ``id_cols`` into rows, dropping null values."""
    id_cols = to_name_list(id_cols)
    value_cols = [name for name in df.columns if name not in id_cols]
    return melt(df, id_cols, value_cols, name_col, value_col, parse).filter(
        any_not_null([value_col])
    )


def stack_compound(
    df: DataFrame,
    id_cols: str | Iterable[str],
    sep: str = "__",
    period_col: str = "year",
    parse: Parser | None = None,
) -> DataFrame:
    """Unpivot columns like ``2008__adults`` or ``y2008__adults`` to year rows and measure columns.

    Years and measures are inferred from the column names. A measure missing for a year is null.
    Columns that neither match the pattern nor appear in ``id_cols`` are dropped.
    """
    id_cols = to_name_list(id_cols)
    pattern = re.compile(rf"[A-Za-z]*([0-9]{{4}}){re.escape(sep)}(.+)")
    source_cols = {
        (int(match[1]), match[2]): name
        for name in df.columns
        if name not in id_cols and (match := pattern.fullmatch(name))
    }
    if not source_cols:
        raise ValueError(f"no column of {df.columns} is named <year>{sep}<measure>")
    measures = list(dict.fromkeys(measure for _, measure in source_cols))

    def build_row_sql(year: int) -> str:
        names = (source_cols.get((year, measure)) for measure in measures)
        return ", ".join(
            [str(year), *(quoted(name) if name else "NULL" for name in names)]
        )

    years = sorted({year for year, _ in source_cols})
    stack_expr = expr(f"stack({len(years)}, {', '.join(map(build_row_sql, years))})")
    long_df = df.select(*map(quoted, id_cols), stack_expr.alias(period_col, *measures))
    if parse is not None:
        long_df = long_df.withColumns(
            {measure: parse(column(measure)) for measure in measures}
        )
    return long_df.filter(any_not_null(measures))
