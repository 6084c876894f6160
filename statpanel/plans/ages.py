"""Tables built from the age group reports, decoded to one row per location and year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import substring_index

from statpanel.domain import AGE_GROUP_HEADERS, AGE_GROUPS, NATIONAL
from statpanel.functions.columns import any_not_null
from statpanel.operators import cast_numeric, melt, rescale, split_rollup


def _cast_and_drop_empty_years(report: DataFrame) -> DataFrame:
    """Cast the age group columns to double, and drop rows where all of them are null."""
    return cast_numeric(report, dict.fromkeys(AGE_GROUPS, "double")).filter(
        any_not_null(AGE_GROUPS)
    )


def _national_series(
    report: DataFrame, national: str, value_col: str, groups: Sequence[str] = AGE_GROUPS
) -> DataFrame:
    national_df = _cast_and_drop_empty_years(
        split_rollup(report, "location", national).rollup
    )
    labels = {group: AGE_GROUP_HEADERS[group] for group in groups}
    return melt(national_df, ["batch_id", "year"], labels, "age_group", value_col)


def enrollment_rate_by_age(report: DataFrame, national: str = NATIONAL) -> DataFrame:
    """Return the national Medicaid enrollment rate per year, for adults, children and both."""
    return _national_series(report, national, "perc_medicaid")


def enrollment_count_by_age(report: DataFrame, national: str = NATIONAL) -> DataFrame:
    """Return yearly national Medicaid enrollment for adults and children, raw and in millions."""
    counts = _national_series(report, national, "num_medicaid", ("adults", "children"))
    return rescale(counts, "num_medicaid", 1_000_000, "num_medicaid_mil")


def uninsured_rate_by_age(report: DataFrame, national: str = NATIONAL) -> DataFrame:
    """Return the national uninsured rate per year, for adults, children and both."""
    return _national_series(report, national, "perc_uninsured")


def state_age_panel(reports: DataFrame, national: str = NATIONAL) -> DataFrame:
    """Return one row per report, state and year, with one column per age group."""
    state_df = _cast_and_drop_empty_years(
        split_rollup(reports, "location", national).detail
    )
    report_name = substring_index("file_name", ".csv", 1).alias("report")
    return state_df.select("batch_id", report_name, "location", "year", *AGE_GROUPS)
