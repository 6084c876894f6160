"""DuckDB SQL reference implementations that the tests compare job results against.

Each job's statement is next to its code, in a file named after the job. The files in this folder
define tables shared by several statements. A statement can reference any other by name, and can
use the macros below.
"""

import re
from functools import cache
from pathlib import Path

_IF_DECIMAL = r"CASE WHEN regexp_full_match({0}, ' *[+-]?(\d+\.?\d*|\.\d+) *') THEN "
_IF_WHOLE = r"CASE WHEN regexp_full_match({0}, ' *[+-]?(\d+\.?0*|\.0+) *') THEN "

SQL_MACROS = {
    "plain_decimal": _IF_DECIMAL + "try_cast({0} AS DOUBLE) END",
    "whole_bigint": _IF_WHOLE + "try_cast({0} AS BIGINT) END",
    "whole_int": _IF_WHOLE + "try_cast({0} AS INTEGER) END",
    "cell_headed": "cells[list_position(header, {0})]",
}


@cache
def _find_statement_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.parent.rglob("*.sql")}


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_find_statement_files())


def _read_statement_text(name: str) -> str:
    return _find_statement_files()[name].read_text(encoding="utf-8")


def expand_sql(sql: str) -> str:
    """Make SQL self-contained by inlining referenced statements as CTEs and expanding macros."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(text: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", text, re.IGNORECASE):
            if name in _find_statement_files() and name not in dependencies:
                collect_dependencies(_read_statement_text(name))
                dependencies[name] = _read_statement_text(name)

    collect_dependencies(sql)
    if dependencies:
        ctes = ",\n".join(
            f"{name} AS (\n{text})" for name, text in dependencies.items()
        )
        sql = f"WITH {ctes}\nSELECT * FROM (\n{sql})"
    macro_pattern = rf"\b({'|'.join(SQL_MACROS)})\(([^()]*)\)"
    return re.sub(
        macro_pattern, lambda match: f"({SQL_MACROS[match[1]].format(match[2])})", sql
    )


def load_statement(name: str) -> str:
    """Load and expand the named statement. It expects views named after the landing tables."""
    return expand_sql(_read_statement_text(name))
