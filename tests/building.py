"""Builders for small test datasets. All locations and values are synthetic."""

import itertools
import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from statpanel import domain
from statpanel.sources import tables

AGE_COLUMNS = [
    f"y{year}__{group}" for year in domain.COVERAGE_YEARS for group in domain.AGE_GROUPS
]
LIMIT_COLUMNS = [
    *("march_2002", "may_2003", "august_2004", "june_2005", "september_2006"),
    *("january_2008", "january_2009", "december_2009"),
    *(f"january_{year}" for year in range(2011, 2021)),
]

RACE_HEADER = [
    "NAME",
    "STABREV",
    "NUI_PT",
    "PCTUI_PT",
    "RACECAT",
    "RACE_DESC",
    "time",
    "state",
]
COUNTY_HEADER = ["NAME", "GEOID", "STABREV", "PCTUI_PT", "time", "state", "county"]
COVERAGE_HEADER = ["Location", *domain.SHARE_HEADERS.values(), "Total", "Footnotes"]

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_TEXT_COLUMNS = {
    tables.AGE_ROWS: ["location", "report", *AGE_COLUMNS],
    tables.LIMIT_ROWS: ["location", *LIMIT_COLUMNS, "footnotes"],
}
_ids = itertools.count(1)


def get_arrow_schema(table: str) -> pa.Schema:
    """Return the Arrow schema of a landing table."""
    if table in _TEXT_COLUMNS:
        string_fields = dict.fromkeys(_TEXT_COLUMNS[table], pa.string())
        return pa.schema(
            {"row_id": pa.int64(), **string_fields, "fetched_at": pa.timestamp("us")}
        )
    fields = (field.split() for field in tables.SCHEMAS[table].split(","))
    return pa.schema({name: _TYPES[dtype] for name, dtype in fields})


def day(offset: float) -> datetime:
    """Return the timestamp ``offset`` days after 2020-01-01."""
    return datetime(2020, 1, 1) + timedelta(days=offset)


def append_source_rows(source: Path, **rows_by_table: Iterable[dict]) -> str:
    """Append one Parquet file to each given source table. Missing IDs auto-increment in row order."""
    for table, rows in rows_by_table.items():
        schema = get_arrow_schema(table)
        defaults = {"batch_id": 1, "fetched_at": day(0), "loaded_at": day(0)}
        records = [{schema.names[0]: next(_ids), **defaults, **row} for row in rows]
        folder = source / f"{table}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{next(_ids):08d}.parquet"
        )
    return str(source)


def make_county_row(geoid: str, year: int, rate: object, **cells: object) -> dict:
    """Build a county row, using the first two characters of ``geoid`` as the state code."""
    row = {
        "geoid": geoid,
        "state": geoid[:2],
        "county": geoid[2:],
        "name": f"County {geoid}",
    }
    return {
        **row,
        "data_year": year,
        "pctui_pt": None if rate is None else str(rate),
        **cells,
    }


def payload(
    dataset: str, records: Sequence, year: int | None = 2018, **columns: object
) -> dict:
    """Build an API payload row from ``records``, the first of which is the header."""
    response = {"dataset": dataset, "request_year": year, "http_status": 200}
    return {**response, "body": json.dumps(records), **columns}


def csv_line(cells: Iterable[object], quote_all: bool = True) -> str:
    """Format ``cells`` as a CSV line."""

    def format_field(text: str) -> str:
        needs_quotes = quote_all or '"' in text or "," in text
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return ",".join(format_field("" if cell is None else str(cell)) for cell in cells)


def make_report(
    file_name: str, records: Iterable[Iterable[object]], **columns: object
) -> dict:
    """Build a report row containing a preamble followed by ``records`` as CSV, header first."""
    lines = ['"A title"', '"Timeframe: some year"', *map(csv_line, records)]
    return {"file_name": file_name, "content": "\n".join(lines) + "\n", **columns}


def snapshot_files(folder: Path) -> dict[str, bytes]:
    """Map each file under ``folder`` to its contents, so tests can detect rewrites."""
    return {
        str(path): path.read_bytes() for path in folder.rglob("*") if path.is_file()
    }


def corrupt_year_partition(folder: Path, year: int) -> None:
    """Corrupt the Parquet files in a year's partition so that any job reading them fails."""
    partition_files = list(folder.rglob(f"data_year={year}/*.parquet"))
    assert partition_files
    for path in partition_files:
        path.write_text("made up, and no Parquet")
