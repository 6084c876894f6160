"""Decode spreadsheet-style CSV exports: a preamble, a header, data rows, then footer notes.

Spark's CSV reader cannot skip or limit lines per file, so each report is loaded as one row of text
and parsed independently, with columns resolved against its own header. This needs no shuffle and
collects no headers to the driver. A report must fit in one task; multiline cells are unsupported.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    flatten,
    format_string,
    get,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
    substr,
    substring,
    transform,
    when,
)

from statpanel.domain import AGE_GROUP_HEADERS, LOCATION_HEADER
from statpanel.functions.delimited import (
    split_non_blank_lines,
    data_cells,
    parse_header,
)
from statpanel.sources.decoded import (
    cell_at,
    find_header_positions,
    check_required_headers,
    string_array_literal,
    explode_records,
)

NO_HEADER = "no header"
LAYOUT_COLUMN = "_layout"

_PERIOD_HEADER_PATTERN = r"\A\p{L}+ [0-9]{4}\z"


@dataclass(frozen=True)
class TableBounds:
    """Bounds of a report's table: a header and up to ``rows`` data rows, after ``skip`` lines.

    Blank lines count toward ``skip`` but are ignored after the preamble.
    """

    skip: int = 2
    rows: int = 52

    def __post_init__(self) -> None:
        if self.skip < 0 or self.rows < 0:
            raise ValueError(f"line counts must not be negative: {self}")


STATE_TABLE_BOUNDS = TableBounds()


def extract_report_tables(
    reports: DataFrame, frame: TableBounds = STATE_TABLE_BOUNDS
) -> DataFrame:
    """Add the non-blank ``lines`` after the preamble and the parsed ``header`` (null if absent)."""
    header = parse_header(get("lines", 0))
    lines = split_non_blank_lines("content", frame.skip)
    return reports.withColumn("lines", lines).withColumn("header", header)


def parse_table_records(frame: TableBounds = STATE_TABLE_BOUNDS) -> Column:
    """Parse the header and data rows in ``lines`` into arrays of cells."""
    return transform(F.slice("lines", 1, frame.rows + 1), data_cells)


def explode_report_lines(
    reports: DataFrame, frame: TableBounds = STATE_TABLE_BOUNDS
) -> DataFrame:
    """Return one row per non-blank ``line``, from the header (``row_no`` 0) through the notes."""
    lines = posexplode_outer(split_non_blank_lines("content", frame.skip)).alias(
        "row_no", "line"
    )
    return reports.select("*", lines).drop("content").filter("row_no IS NOT NULL")


def explode_report_cells(
    reports: DataFrame, frame: TableBounds = STATE_TABLE_BOUNDS
) -> DataFrame:
    """Explode reports of any layout to one row per data row and header column, both 1-based."""
    records_df = _explode_report_records(
        extract_report_tables(reports, frame), lit(None), frame
    ).filter("row_no > 0")
    id_cols = [name for name in reports.columns if name != "content"]
    return records_df.select("*", posexplode("header").alias("_at", "_name")).select(
        *id_cols,
        "row_no",
        F.expr("_at + 1 AS col_no"),
        F.expr("nullif(_name, '') AS header"),
        cell_at("_at").alias("cell"),
    )


@dataclass(frozen=True, eq=False)
class ColumnBinding:
    """Mapping from one layout's cells to the columns ``names``, based on a report's ``header``.

    Each data row yields one output row per entry in ``slots``; an entry holds a ``_period`` and the
    cell position of each column. ``dating`` defines extra time columns, derived from that period or
    the file name.
    """

    names: Sequence[str]
    slots: Column
    problem: Column
    dating: Mapping[str, Column] = field(default_factory=dict)


def by_name(columns: Mapping[str, str], year: Column | None = None) -> ColumnBinding:
    """Bind columns by header name; ``columns`` maps each output name to its header."""
    required_headers = string_array_literal(columns.values())
    header = col("header")
    slots = array(
        _build_period_slot(lit(None), find_header_positions(header, required_headers))
    )
    period_exprs = {} if year is None else {"year": year}
    return ColumnBinding(
        list(columns),
        slots,
        check_required_headers(header, required_headers),
        period_exprs,
    )


def by_position(names: Sequence[str]) -> ColumnBinding:
    """Bind columns by position, for reports whose header names vary."""
    num_cols = size("header")
    problem = when(
        num_cols != len(names), format_string(f"%d columns, not {len(names)}", num_cols)
    )
    return ColumnBinding(
        names,
        array(_build_period_slot(lit(None), lit(list(range(len(names)))))),
        problem,
    )


def by_year_and_group(
    groups: Mapping[str, str] = AGE_GROUP_HEADERS,
    ids: Mapping[str, str] = LOCATION_HEADER,
) -> ColumnBinding:
    """Bind ``<year>__<group>`` headers, unpivoting to a row per ``year`` and a column per group."""

    def build_year_headers(year: Column) -> Column:
        return array(*(concat(year, lit(f"__{group}")) for group in groups.values()))

    def is_compound_header(name: Column) -> Column:
        return name.rlike(r"\A[0-9]{4}__") & substr(name, lit(7)).isin(*groups.values())

    years = transform(
        F.filter("header", is_compound_header), lambda name: substring(name, 1, 4)
    )
    binding = _build_period_binding(ids, years, build_year_headers, groups)
    return replace(binding, dating={"year": col("_period").try_cast("int")})


def by_period(
    value_col: str, ids: Mapping[str, str] = LOCATION_HEADER
) -> ColumnBinding:
    """Bind ``<Month> <year>`` headers, unpivoting each to a row with the header as ``period``."""
    periods = F.filter("header", lambda name: name.rlike(_PERIOD_HEADER_PATTERN))
    return _build_period_binding(ids, periods, lambda name: array(name), [value_col])


@dataclass(frozen=True, eq=False)
class MultiLayoutBinding:
    """Single-pass decoder for several report layouts. Each case is a (condition, binding) pair."""

    cases: Sequence[tuple[Column, ColumnBinding]]

    def decode(
        self, reports: DataFrame, frame: TableBounds = STATE_TABLE_BOUNDS
    ) -> DataFrame:
        """Decode to numbered string columns, with each report's case index in ``LAYOUT_COLUMN``."""
        bindings = [binding for _, binding in self.cases]
        layout_index = coalesce(
            *(when(condition, i) for i, (condition, _) in enumerate(self.cases))
        )

        def select_by_layout(exprs: Iterable[Column]) -> Column:
            return coalesce(
                *(when(col(LAYOUT_COLUMN) == i, expr) for i, expr in enumerate(exprs))
            )

        tables_df = extract_report_tables(
            reports.withColumn(LAYOUT_COLUMN, layout_index), frame
        )
        bound_df = tables_df.withColumn(
            "_slots", select_by_layout(binding.slots for binding in bindings)
        )
        records_df = _explode_report_records(
            bound_df, select_by_layout(binding.problem for binding in bindings), frame
        )
        cell_exprs = {
            name: cell_at(f"get(_at, {i})")
            for i, name in enumerate(self._cell_columns())
        }
        return (
            records_df.select("*", F.expr("inline_outer(if(row_no > 0, _slots, NULL))"))
            .withColumns(cell_exprs)
            .drop("header", "_cells", "_slots", "_at")
        )

    def separate(self, decoded_df: DataFrame) -> list[DataFrame]:
        """Split the decoded rows into one DataFrame per case, using that case's column names."""
        cell_cols = self._cell_columns()
        return [
            decoded_df.filter(col(LAYOUT_COLUMN) == layout_index)
            .withColumns(
                dict(zip(binding.names, map(col, cell_cols), strict=False))
                | binding.dating
            )
            .drop(LAYOUT_COLUMN, "_period", *cell_cols)
            for layout_index, (_, binding) in enumerate(self.cases)
        ]

    def cells_of(self, layout_index: int) -> dict[str, Column]:
        """Map a case's column names to the numbered columns produced by ``decode``."""
        _, binding = self.cases[layout_index]
        return dict(zip(binding.names, map(col, self._cell_columns()), strict=False))

    def _cell_columns(self) -> list[str]:
        return [
            f"_cell_{i}"
            for i in range(max(len(binding.names) for _, binding in self.cases))
        ]


def decode_reports(
    reports: DataFrame, binding: ColumnBinding, frame: TableBounds = STATE_TABLE_BOUNDS
) -> DataFrame:
    """Decode reports of one layout to string columns."""
    decoder = MultiLayoutBinding([(lit(True), binding)])
    return decoder.separate(decoder.decode(reports, frame))[0]


def decode_by_header(
    reports: DataFrame,
    columns: Mapping[str, str],
    frame: TableBounds = STATE_TABLE_BOUNDS,
) -> DataFrame:
    """Decode reports to string columns; ``columns`` maps each output name to its header."""
    return decode_reports(reports, by_name(columns), frame)


def decode_compound(
    reports: DataFrame,
    groups: Mapping[str, str] = AGE_GROUP_HEADERS,
    ids: Mapping[str, str] = LOCATION_HEADER,
    frame: TableBounds = STATE_TABLE_BOUNDS,
) -> DataFrame:
    """Decode ``<year>__<group>`` reports to one row per ``year`` and one column per group."""
    return decode_reports(reports, by_year_and_group(groups, ids), frame)


def _build_period_binding(
    ids: Mapping[str, str],
    periods: Column,
    get_measure_headers: Callable[[Column], Column],
    measure_cols: Iterable[str],
) -> ColumnBinding:
    """Build a binding that unpivots by period; ``get_measure_headers`` lists a period's headers."""
    header = col("header")
    id_headers = string_array_literal(ids.values())
    periods = array_distinct(periods)

    def build_slot(period: Column) -> Column:
        return _build_period_slot(
            period,
            find_header_positions(
                header, concat(id_headers, get_measure_headers(period))
            ),
        )

    required_headers = concat(
        id_headers, flatten(transform(periods, get_measure_headers))
    )
    problem = when(size(periods) == 0, "no period columns").otherwise(
        check_required_headers(header, required_headers)
    )
    period_exprs = {"period": col("_period")}
    return ColumnBinding(
        [*ids, *measure_cols], transform(periods, build_slot), problem, period_exprs
    )


def _build_period_slot(period: Column, positions: Column) -> Column:
    return struct(period.cast("string").alias("_period"), positions.alias("_at"))


def _explode_report_records(
    tables_df: DataFrame, header_problem: Column, frame: TableBounds
) -> DataFrame:
    is_header_missing = isnull("header")
    validated_df = tables_df.withColumns(
        {
            "problem": when(is_header_missing, NO_HEADER).otherwise(header_problem),
            "rejected_text": when(is_header_missing, col("content")),
        }
    )
    return explode_records(validated_df, parse_table_records(frame), "content", "lines")
