"""Validate and parse a JSON table: an array of rows, each an array of strings and nulls.

``from_json`` alone is too permissive to validate a response. It coerces numbers and objects to
strings and ignores trailing content after the closing bracket, so the structure is validated with
a regex first. All quantifiers are possessive, so it matches megabytes in a single pass without
backtracking or recursion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, from_json, lit, rlike

from statpanel.functions.columns import column

_WHITESPACE = r"[ \t\r\n]*+"
_UNESCAPED_CHARS = r'[^"\\\x00-\x1f]*+'
_ESCAPE = r'\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})'
_STRING = rf'"{_UNESCAPED_CHARS}(?:{_ESCAPE}{_UNESCAPED_CHARS})*+"'
_CELL = rf"(?:{_STRING}|null){_WHITESPACE}"
_ANY_ROW = rf"\[{_WHITESPACE}(?:{_CELL}(?:,{_WHITESPACE}{_CELL})*+)?+\]"
# Fast path: most rows have no nulls, escapes or whitespace, and match this much cheaper pattern.
_COMPACT_ROW = rf'\["{_UNESCAPED_CHARS}(?:","{_UNESCAPED_CHARS})*+"\]'
_ROW = rf"(?>{_COMPACT_ROW}|{_ANY_ROW}){_WHITESPACE}"


def is_json_table(text: Column | str, min_data_rows: int = 0) -> Column:
    """Check for a JSON table with a header and at least ``min_data_rows`` data rows. Never null."""
    pattern = rf"\A{_WHITESPACE}\[{_WHITESPACE}{_ROW}(?:,{_WHITESPACE}{_ROW}){{{min_data_rows},}}+\]{_WHITESPACE}\z"
    return coalesce(rlike(column(text), lit(pattern)), lit(False))


def parse_json_table(text: Column | str) -> Column:
    """Parse text validated by ``is_json_table`` into an array of rows, header first."""
    return from_json(column(text), "array<array<string>>")
