"""The output schema shared by all decoders, which yields both data and errors in a single pass.

A *decoded* table has one row per data row of a document, with a 1-based ``row_no``. An invalid
document also has a row 0, whose ``problem`` describes the error; if the document could not be
parsed at all, ``rejected_text`` holds its full text. Document-level columns, such as the id and
batch, are repeated on every row.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    concat,
    expr,
    lit,
    nullif,
    posexplode_outer,
    transform,
)

from statpanel.functions.columns import typed_literal


def explode_records(
    documents_df: DataFrame, records: Column, *drop_cols: str
) -> DataFrame:
    """Explode each document's records, header first, into ``row_no`` and the array ``_cells``.

    The input must have a ``problem`` column. ``drop_cols`` are excluded from the output.
    """
    keep_cols = [name for name in documents_df.columns if name not in drop_cols]
    return (
        documents_df.select(
            *keep_cols, posexplode_outer(records).alias("row_no", "_cells")
        )
        .fillna({"row_no": 0})
        .filter("row_no > 0 OR problem IS NOT NULL")
    )


def string_array_literal(values: Iterable[str]) -> Column:
    """Return the values as an ``array<string>`` literal."""
    return typed_literal(list(values), "array<string>")


def find_header_positions(header: Column, names: Column) -> Column:
    """Return each name's first 0-based header index, or -1 (read as a null cell) if missing."""
    return transform(names, lambda name: (array_position(header, name) - 1).cast("int"))


def check_required_headers(header: Column, required: Column) -> Column:
    """Return an error message listing the missing required headers, or null if there are none."""
    missing = nullif(array_join(array_except(required, header), ", "), lit(""))
    return concat(lit("lacks "), missing)


def cell_at(position_sql: str) -> Column:
    """Return an exploded record's cell at a 0-based position, or null if out of bounds."""
    return expr(f"get(_cells, {position_sql})")


def filter_data_rows(decoded_df: DataFrame) -> DataFrame:
    """Return the data rows of a decoded table, without the error columns."""
    return decoded_df.filter("row_no > 0").drop("problem", "rejected_text")
