"""Generic DataFrame operators, independent of the health insurance domain."""

from statpanel.operators.cleaning import (
    cast_numeric,
    fill_missing,
    keep_numbers,
    replace_censored,
    sentinel_to_null,
)
from statpanel.operators.combine import (
    distinct_rows,
    join_crosswalk,
    join_lookup,
    union_by_name,
)
from statpanel.operators.derive import (
    case_map,
    rescale,
    split_to_columns,
    string_prefix,
    sum_columns,
)
from statpanel.operators.filters import (
    filter_any_of,
    filter_equals,
    filter_since,
    slice_rows,
    split_rollup,
)
from statpanel.operators.projection import (
    add_literal,
    drop_columns,
    relabel_period,
    rename_columns,
    rename_positional,
    select_columns,
)
from statpanel.operators.reshape import melt, stack_columns, stack_compound
from statpanel.operators.versions import current_rows

__all__ = [
    "add_literal",
    "case_map",
    "cast_numeric",
    "current_rows",
    "distinct_rows",
    "drop_columns",
    "fill_missing",
    "filter_any_of",
    "filter_equals",
    "filter_since",
    "join_crosswalk",
    "join_lookup",
    "keep_numbers",
    "melt",
    "relabel_period",
    "rename_columns",
    "rename_positional",
    "replace_censored",
    "rescale",
    "select_columns",
    "sentinel_to_null",
    "slice_rows",
    "split_rollup",
    "split_to_columns",
    "stack_columns",
    "stack_compound",
    "string_prefix",
    "sum_columns",
    "union_by_name",
]
