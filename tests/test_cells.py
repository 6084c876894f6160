from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statpanel.functions.cells import (
    is_censored,
    is_malformed,
    is_missing,
    plain_decimal,
    parse_integer,
)
from statpanel.session import create_small_df
from tests.comparing import assert_rows


def make_cells_df(spark, texts):
    return create_small_df(spark, [(text,) for text in texts], "cell string")


def test_parses_numbers_for_each_target_type(spark):
    expected = [
        ("12", 12.0, 12, 12),
        (" -1.0 ", -1.0, -1, -1),
        ("+5.", 5.0, 5, 5),
        (".25", 0.25, None, None),
        (".0", 0.0, 0, 0),
        ("0" * 50 + "7." + "0" * 50, 7.0, 7, 7),
        ("2147483648", 2147483648.0, 2147483648, None),
        ("9223372036854775807", 2.0**63, 2**63 - 1, None),
        ("9223372036854775808", 2.0**63, None, None),
    ]
    parsed = make_cells_df(spark, [row[0] for row in expected]).select(
        "cell",
        plain_decimal("cell"),
        parse_integer("cell"),
        parse_integer("cell", "int"),
    )
    assert_rows(parsed, expected)


def test_integer_overflow_yields_null_in_comparisons(spark):
    overflow_df = spark.range(1).selectExpr(
        "concat('922337203685477580', id + 8) AS cell"
    )
    assert_rows(overflow_df.select(parse_integer("cell") >= 0), [(None,)])


@pytest.mark.parametrize(
    ("texts", "classes"),
    [
        ([None, "", "  ", "N/A", " NaN "], (True, False, False)),
        (["<.01"], (False, True, False)),
        (
            ["n/a", " <.01", "1e3", "2d", "Infinity", "1,204", "7\n", "\t7", "١", "."],
            (False, False, True),
        ),
    ],
    ids=["missing", "censored", "junk"],
)
def test_non_numeric_cells_parse_to_null_and_match_exactly_one_class(
    spark, texts, classes
):
    classified = make_cells_df(spark, texts).select(
        plain_decimal("cell"),
        is_missing("cell"),
        is_censored("cell"),
        is_malformed("cell"),
    )
    assert_rows(classified, [(None, *classes)] * len(texts))


def parse_cell_in_python(text: str) -> tuple:
    trimmed = text.strip(" ")
    unsigned = trimmed[1:] if trimmed[:1] in ("+", "-") else trimmed
    if not unsigned.replace(".", "", 1).isdigit():
        return text, None, None
    return (
        text,
        float(trimmed),
        int(Decimal(trimmed)) if Decimal(trimmed) % 1 == 0 else None,
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("00129.+- e", max_size=6), min_size=100, max_size=200))
def test_parsing_matches_python_reference(spark, texts):
    parsed = make_cells_df(spark, texts).select(
        "cell", plain_decimal("cell"), parse_integer("cell")
    )
    assert_rows(parsed, [parse_cell_in_python(text) for text in texts])
