"""Test the decoders against Python's standard parsers. All malformed documents are synthetic."""

import csv
import json
import os
import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statpanel import operators as ops
from statpanel.functions.cells import plain_decimal
from statpanel.functions.json_table import is_json_table
from statpanel.session import create_small_df
from statpanel.sources.decoded import filter_data_rows
from statpanel.sources.documents import read_payloads, read_reports
from statpanel.sources.payloads import decode_payloads, scan_header_json
from statpanel.sources.report_scans import (
    scan_period_files,
    scan_report_csv,
    scan_report_table,
)
from statpanel.sources.reports import (
    TableBounds,
    by_period,
    by_position,
    decode_compound,
    decode_by_header,
    decode_reports,
    explode_report_cells,
)
from tests.building import (
    COVERAGE_HEADER,
    csv_line,
    append_source_rows,
    payload,
    make_report,
)
from tests.comparing import assert_rows


def is_table_in_python(text: str) -> bool:
    try:
        rows = json.loads(text)
    except ValueError:
        return False
    if not (
        isinstance(rows, list) and rows and all(isinstance(row, list) for row in rows)
    ):
        return False
    return all(cell is None or isinstance(cell, str) for row in rows for cell in row)


def test_json_validation_matches_strict_parser_on_fuzzed_bodies(spark):
    rng = Random(1)
    valid_bodies = [
        '[["a","b"],["1","2"]]',
        ' [ ["a", null],\n[],["\\u00e9\\n\\"\\\\", ""] ]\r\n',
    ]
    texts = {
        "[]",
        "[[]]",
        "[['a']]",
        '[["a"],null]',
        '[["a"],[true]]',
        '[[["a"]]]',
        *valid_bodies,
    }
    for _ in range(3000):
        text = rng.choice(valid_bodies)
        offset = rng.randrange(len(text) + 1)
        replacement = rng.choice(["", *'[],"\\ \n\t\f1un{'])
        texts.add(text[:offset] + replacement + text[offset + rng.randrange(3) :])

    result = create_small_df(spark, [(t,) for t in texts], "body string").select(
        "*", is_json_table("body")
    )
    assert_rows(result, [(text, is_table_in_python(text)) for text in texts])


def test_large_body_is_decoded_without_truncation(spark, source):
    records = [["NAME"], *([f"é {i}"] for i in range(200_000)), ['"' * 500_000]]
    append_source_rows(source, api_payloads=[payload("race", records)])
    df = filter_data_rows(decode_payloads(read_payloads(spark, source)))
    assert_rows(df.selectExpr("count(*)", "max(length(name))"), [(200_001, 500_000)])


def test_response_fields_use_first_matching_header(spark, source):
    records = [
        ["time", None, "NAME", "NAME"],
        ["2018", "x", "first", "second", "surplus"],
        ["N/A"],
    ]
    append_source_rows(
        source, api_payloads=[payload("race", records), payload("race", records[:1])]
    )
    df = filter_data_rows(decode_payloads(read_payloads(spark, source)))
    expected = [(1, "first", "2018", None), (2, None, "N/A", None)]
    assert_rows(df.select("row_no", "name", "time", "state"), expected)


def parse_cells_in_python(content: str, bounds: TableBounds) -> list[tuple]:
    lines = [
        line for line in re.split("\r?\n", content)[bounds.skip :] if line.strip(" ")
    ]
    header, *rows = list(csv.reader(lines[: bounds.rows + 1])) or [[]]
    return [
        (row_no, col_no, name or None, None if cell in ("", "N/A") else cell)
        for row_no, row in enumerate(rows, 1)
        for col_no, (name, cell) in enumerate(zip(header, row + [""] * len(header)), 1)
    ]


_lines = st.builds(
    csv_line,
    st.lists(st.text('a ,"\\é', max_size=4) | st.just("N/A"), max_size=4),
    st.booleans(),
)
_contents = st.builds(
    str.join, st.sampled_from(["\n", "\r\n"]), st.lists(_lines, max_size=8)
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(_contents, min_size=15, max_size=25))
def test_report_parsing_matches_csv_module(spark, contents):
    bounds = TableBounds(skip=1, rows=3)
    reports = create_small_df(
        spark, enumerate(contents), "file_id bigint, content string"
    )
    expected = [
        (i, *cell)
        for i, text in enumerate(contents)
        for cell in parse_cells_in_python(text, bounds)
    ]
    assert_rows(explode_report_cells(reports, bounds), expected)


def test_byte_order_mark_is_stripped_from_header(spark, source):
    append_source_rows(
        source,
        report_files=[{"content": '\N{BYTE ORDER MARK}"Location"\nNorth\nSouth'}],
    )
    cells = scan_report_csv(spark, source, skip=0, rows=1)
    assert_rows(cells.select("header", "cell"), [("Location", "North")])


@pytest.mark.parametrize(
    ("decode", "header", "problem"),
    [
        (
            lambda df: decode_by_header(df, {"a": "A", "b": "B", "c": "C"}),
            ["B"],
            "lacks A, C",
        ),
        (
            lambda df: decode_reports(df, by_position("ab")),
            ["A", "B", "C"],
            "3 columns, not 2",
        ),
        (
            decode_compound,
            ["Location", "2008__Total", "2008__Adults 19-64"],
            "lacks 2008__Children 0-18",
        ),
        (
            lambda df: decode_reports(df, by_period("limit")),
            ["Location", "2008"],
            "no period columns",
        ),
    ],
)
def test_invalid_headers_are_reported(spark, source, decode, header, problem):
    error_page = {"file_name": "b.csv", "content": "<html>"}
    append_source_rows(
        source, report_files=[make_report("a.csv", [header, ["x"]]), error_page]
    )
    decoded = decode(read_reports(spark, source))
    problems = decoded.filter("row_no = 0").select(
        "file_name", "problem", "rejected_text"
    )
    assert_rows(problems, [("a.csv", problem, None), ("b.csv", "no header", "<html>")])


def test_payload_metadata_is_derived_from_file_paths(spark, source):
    (source / "7").mkdir(parents=True)
    names = [
        "race.json",
        "7/12~county_2018.json",
        "7/13~age_2009.503.json",
        "7/14~age.timeout.json",
    ]
    for name in names:
        (source / name).write_text("[]")
        os.utime(source / name, (0, 86_400))

    payloads = read_payloads(spark, source)
    assert_rows(
        payloads.selectExpr(
            "if(batch_id = 0, NULL, payload_id)", *payloads.columns[1:4], "http_status"
        ),
        [
            (None, 0, "race", None, 200),
            (12, 7, "county", 2018, 200),
            (13, 7, "age", 2009, 503),
            (14, 7, "age", None, None),
        ],
    )
    assert {str(row.fetched_at) for row in payloads.collect()} == {
        "1970-01-02 00:00:00"
    }


def test_invalid_files_are_quarantined_with_reason(spark, source, output):
    source.mkdir()
    (source / "1~race.json").write_text('[["NAME"],["North"]]')
    (source / "2~race.json").write_text('[["NAME"],["North"],["Sou')
    (source / "3~race.429.json").write_text("Try later")

    assert_rows(
        scan_header_json(spark, source, output, {"name": "NAME"}), [(1, 1, "North")]
    )
    quarantined = spark.read.parquet(str(output / "set_aside")).select(
        "payload_id", "problem"
    )
    assert_rows(quarantined, [(2, "malformed"), (3, "failed")])


def test_period_scan_adds_year_and_reports_missing_periods(spark, source, output):
    content = make_report("", [COVERAGE_HEADER, ["North"]])["content"]
    for name in [
        "1/a+b 2008.csv",
        "1/a+b 2009 (1).csv",
        "1/a+b 2020.csv",
        "2/other.csv",
    ]:
        (source / name).parent.mkdir(parents=True, exist_ok=True)
        (source / name).write_text(content)

    df = scan_period_files(spark, source, output, "a+b {year}.csv", [2008, 2009])
    assert_rows(df.select("year", "location"), [(2008, "North")])
    missing = spark.read.parquet(str(output / "missing_periods"))
    assert_rows(missing, [(1, 2009), (2, 2008), (2, 2009)])


def test_wide_reports_can_be_unpivoted_with_generic_operators(spark, tmp_path):
    exports = {
        "a.csv": [["Location", "December 2009", "Footnotes"], ["North", 1.5, "1"]],
        "b.csv": [
            ["Location", "", "May 2003", "December 2009"],
            ["South", "x", 0.5, "N/A"],
        ],
    }
    for name, records in exports.items():
        (tmp_path / name).write_text(make_report(name, records)["content"])
    assert scan_report_table(spark, tmp_path / "a.csv").columns == exports["a.csv"][0]

    wide_df = ops.drop_columns(scan_report_table(spark, tmp_path), "Footnotes")
    relabelled_df = ops.relabel_period(wide_df, {"December 2009": "January 2010"})
    long_df = ops.stack_columns(
        relabelled_df, "Location", "period", "limit", plain_decimal
    )
    assert_rows(long_df, [("North", "January 2010", 1.5), ("South", "May 2003", 0.5)])
