"""Read reports from a source table or a folder of files into a single DataFrame."""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    collect_set,
    explode,
    posexplode_outer,
    regexp_extract,
)

from statpanel.domain import (
    AGE_GROUP_HEADERS,
    COVERAGE_FILE_PATTERN,
    COVERAGE_YEARS,
    LOCATION_HEADER,
    SHARE_HEADERS,
)
from statpanel.functions.cells import parse_integer
from statpanel.functions.columns import any_not_null, typed_literal
from statpanel.operators import cast_numeric, filter_any_of
from statpanel.sources.decoded import filter_data_rows
from statpanel.sources.documents import read_reports, repartition_documents
from statpanel.sources.reports import (
    STATE_TABLE_BOUNDS,
    TableBounds,
    decode_compound,
    decode_by_header,
    extract_report_tables,
    explode_report_cells,
)
from statpanel.storage import files
from statpanel.storage.parquet import write_table
from statpanel.storage.workspace import resolve_output_folder

SHARE_COLUMNS = LOCATION_HEADER | SHARE_HEADERS
COVERAGE_COLUMNS = SHARE_COLUMNS | {"total": "Total", "footnotes": "Footnotes"}

# More distinct headers than this indicates a mix of unrelated report types.
MAX_COLUMNS = 2000

_YEAR_PLACEHOLDER = "{year}"


def filter_reports_by_period(
    reports_df: DataFrame,
    pattern: str = COVERAGE_FILE_PATTERN,
    periods: Iterable[int] | None = COVERAGE_YEARS,
) -> DataFrame:
    """Keep reports whose file name matches ``pattern`` for one of ``periods``, and add ``year``.

    ``{year}`` in the pattern matches four digits. If ``periods`` is None, any year matches.
    """
    year = extract_file_year(pattern)
    if periods is None:
        return reports_df.withColumn("year", year).filter("year IS NOT NULL")
    # Filter on exact file names because, unlike a regex, they allow predicate pushdown.
    file_names = [
        pattern.replace(_YEAR_PLACEHOLDER, f"{period:04d}") for period in periods
    ]
    return filter_any_of(reports_df, "file_name", file_names).withColumn("year", year)


def extract_file_year(pattern: str = COVERAGE_FILE_PATTERN) -> Column:
    """Extract the year from ``file_name``, or return null if it does not match ``pattern``."""
    if pattern.count(_YEAR_PLACEHOLDER) != 1:
        raise ValueError(f"the pattern {pattern!r} must hold {_YEAR_PLACEHOLDER} once")
    name_regex = (
        r"\A"
        + "([0-9]{4})".join(map(re.escape, pattern.split(_YEAR_PLACEHOLDER)))
        + r"\z"
    )
    return parse_integer(regexp_extract("file_name", name_regex, 1), "int")


def missing_periods(
    reports_df: DataFrame, pattern: str, periods: Sequence[int]
) -> DataFrame:
    """Return, per batch, the years in ``periods`` that have no report matching ``pattern``."""
    found_years = collect_set(extract_file_year(pattern))
    missing_years = array_except(
        typed_literal(list(periods), "array<int>"), found_years
    )
    return reports_df.groupBy("batch_id").agg(explode(missing_years).alias("year"))


def scan_report_csv(
    spark: SparkSession,
    source: str,
    skip: int = STATE_TABLE_BOUNDS.skip,
    rows: int = STATE_TABLE_BOUNDS.rows,
) -> DataFrame:
    """Read reports of any layout as one row per cell, skipping the preamble and footer notes."""
    reports_df = repartition_documents(
        read_reports(spark, source).select("file_id", "content")
    )
    return explode_report_cells(reports_df, TableBounds(skip, rows))


def scan_report_table(
    spark: SparkSession, path: str, frame: TableBounds = STATE_TABLE_BOUNDS
) -> DataFrame:
    """Read a report, or a folder of similar reports, into string columns named by their headers.

    The generic operators expect this wide format. Columns are aligned by name and are null for
    reports that lack them. Only the distinct header names are collected to the driver.
    """
    reports_df = repartition_documents(
        read_reports(spark, path).select("file_id", "content")
    )
    headers_df = extract_report_tables(reports_df, frame).select(
        posexplode_outer("header").alias("at", "name")
    )
    min_positions_df = (
        headers_df.filter("name != ''").groupBy("name").agg(F.min("at").alias("at"))
    )
    names = [
        row.name for row in min_positions_df.orderBy("at", "name").take(MAX_COLUMNS + 1)
    ]
    if not 0 < len(names) <= MAX_COLUMNS:
        raise ValueError(
            f"the reports in {path} must have 1 to {MAX_COLUMNS} different headers"
        )

    columns = {f"cell_{index}": name for index, name in enumerate(names)}
    return (
        filter_data_rows(decode_by_header(reports_df, columns, frame))
        .select(*columns)
        .toDF(*names)
    )


def scan_period_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pattern: str = COVERAGE_FILE_PATTERN,
    periods: Sequence[int] = COVERAGE_YEARS,
    columns: Mapping[str, str] = COVERAGE_COLUMNS,
    frame: TableBounds = STATE_TABLE_BOUNDS,
) -> DataFrame:
    """Read one report per year and batch in a single scan, aligned by name and tagged by year.

    The years for which a batch has no report are written to the ``missing_periods`` table.
    """
    reports_df = read_reports(spark, source)
    missing_df = missing_periods(reports_df, pattern, periods)
    write_table(
        missing_df, files.join(resolve_output_folder(spark, output), "missing_periods")
    )
    data_df = filter_data_rows(
        decode_by_header(
            repartition_documents(
                filter_reports_by_period(reports_df, pattern, periods)
            ),
            columns,
            frame,
        )
    )
    return data_df.select("file_id", "row_no", "year", *columns)


def scan_compound_report(
    spark: SparkSession,
    source: str,
    groups: Mapping[str, str] = AGE_GROUP_HEADERS,
    ids: Mapping[str, str] = LOCATION_HEADER,
    frame: TableBounds = STATE_TABLE_BOUNDS,
) -> DataFrame:
    """Read ``<year>__<group>`` reports into one row per year and one numeric column per group.

    Reports are detected by header, not file name. Rows whose group values are all null are dropped.
    """
    data_df = filter_data_rows(
        decode_compound(
            repartition_documents(read_reports(spark, source)), groups, ids, frame
        )
    )
    typed_df = cast_numeric(data_df, dict.fromkeys(groups, "double"))
    return typed_df.filter(any_not_null(groups)).select(
        "file_id", "row_no", *ids, "year", *groups
    )
