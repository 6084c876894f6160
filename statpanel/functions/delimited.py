"""Split report text into lines and parse CSV lines into cells.

``from_csv`` needs the column count in advance, but it varies between reports, so fields are
extracted with a regex instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    ltrim,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    trim,
    when,
)

from statpanel.functions.cells import NOT_AVAILABLE
from statpanel.functions.columns import column

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Matches a comma and the following field. Quoted fields are captured with the opening quote only.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+(?="(?:,|\z))|[^,]*+)'
_BLANKS = ("", '"', NOT_AVAILABLE, f'"{NOT_AVAILABLE}')


def split_non_blank_lines(text: Column | str, skip_lines: int) -> Column:
    """Skip the first ``skip_lines`` lines and return the non-blank ones, without line endings."""
    text = column(text)
    if skip_lines == 0:
        text = ltrim(text, lit(_BYTE_ORDER_MARK))
    lines = split(replace(text, lit("\r\n"), lit("\n")), "\n")
    return F.filter(
        lines, lambda line, index: (index >= skip_lines) & (trim(line) != "")
    )


def _fields(line: Column | str) -> Column:
    return regexp_extract_all(concat(lit(","), column(line)), lit(_FIELD), 1)


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2)), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def parse_header(line: Column | str) -> Column:
    """Parse a CSV line into fields, stripping outer quotes and unescaping doubled quotes."""
    return transform(_fields(line), _unquote_field)


def data_cells(line: Column | str) -> Column:
    """Parse a CSV data line into unquoted fields, converting empty and ``N/A`` values to null."""
    return transform(
        _fields(line), lambda field: when(~field.isin(*_BLANKS), _unquote_field(field))
    )
