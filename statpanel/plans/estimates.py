"""Tables built from the statistics service's estimates of the uninsured."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from statpanel.domain import ALL_RACES, BLACK, MEASURE_TYPES, SNAPSHOT_YEAR, WHITE
from statpanel.operators import (
    case_map,
    cast_numeric,
    filter_any_of,
    filter_equals,
    rename_columns,
    rescale,
    sentinel_to_null,
    string_prefix,
)
from statpanel.operators.cleaning import Scope

ESTIMATE_TYPES = MEASURE_TYPES | {"time": "int"}

# States highlighted in the trend chart: the largest decrease (1) and the smallest (2).
HIGHLIGHT_CODES = {"New Mexico": 1, "Massachusetts": 2}

SHORT_LABEL_LENGTH = 5

_CHART_COLUMN_NAMES = {
    "nui_pt": "number_uninsured",
    "pctui_pt": "percent_uninsured",
    "race_desc": "race_category",
}


def _select_and_cast(df: DataFrame, *columns: str) -> DataFrame:
    column_types = {
        name: dtype for name, dtype in ESTIMATE_TYPES.items() if name in columns
    }
    return cast_numeric(df.select("batch_id", *columns), column_types)


def _format_for_charts(df: DataFrame) -> DataFrame:
    return rename_columns(rescale(df, "pctui_pt", 100), _CHART_COLUMN_NAMES)


def _select_category_estimates(
    df: DataFrame, code_col: str, label_col: str
) -> DataFrame:
    return _select_and_cast(
        df,
        "name",
        "stabrev",
        "nui_pt",
        "pctui_pt",
        code_col,
        label_col,
        "time",
        "state",
    )


def _select_race_groups(race: DataFrame, groups: Sequence[str]) -> DataFrame:
    filtered_df = filter_any_of(race, "race_desc", groups)
    return _format_for_charts(
        _select_category_estimates(filtered_df, "racecat", "race_desc")
    )


def group_snapshot(
    race: DataFrame, year: int = SNAPSHOT_YEAR, groups: Sequence[str] = (WHITE, BLACK)
) -> DataFrame:
    """Return one year's uninsured count and rate by state for ``groups``, with a short label."""
    snapshot_df = filter_equals(_select_race_groups(race, groups), "time", year)
    return string_prefix(
        snapshot_df, "race_category", SHORT_LABEL_LENGTH, "race_cat_short"
    )


def overall_trend(
    race: DataFrame,
    group: str = ALL_RACES,
    highlights: Mapping[str, int] = HIGHLIGHT_CODES,
) -> DataFrame:
    """Return the uninsured count and rate by state and year, with a highlight code."""
    return case_map(
        _select_race_groups(race, [group]), "name", highlights, 0, "highlight"
    )


def county_snapshot(
    county: DataFrame, year: int = SNAPSHOT_YEAR, scope: Scope = "row"
) -> DataFrame:
    """Return the uninsured rate by county for the given request year.

    An unavailable rate nulls out the entire row, or only the rate when ``scope`` is ``cell``.
    """
    year_df = filter_equals(county, "request_year", year)
    cleaned_df = sentinel_to_null(year_df, "pctui_pt", scope=scope, keep="batch_id")
    columns = ("name", "geoid", "stabrev", "pctui_pt", "time", "state", "county")
    return _format_for_charts(_select_and_cast(cleaned_df, *columns))


def age_estimates(age: DataFrame) -> DataFrame:
    """Return the uninsured count and percentage (0 to 100) by state, year and age category."""
    return _select_category_estimates(age, "agecat", "age_desc")
