"""The table built from the report on parents' Medicaid income limits."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from statpanel.domain import BASE_YEAR, NATIONAL
from statpanel.operators import case_map, filter_since, keep_numbers, split_to_columns

# The limits for 2010 were recorded a month early. This does not apply to other December periods.
PERIOD_REMAP = {"December 2009": "January 2010"}


def eligibility_history(
    limits: DataFrame,
    since: int = BASE_YEAR,
    moved: Mapping[str, str] = PERIOD_REMAP,
    national: str = NATIONAL,
) -> DataFrame:
    """Return the income limit per state and year, given one row per location and ``period``."""
    remapped = case_map(limits, "period", moved, col("period"), "period")
    with_date_parts = split_to_columns(remapped, "period", " ", ["month", "year"])
    recent_limits = filter_since(
        with_date_parts.withColumn("year", col("year").try_cast("int")),
        "year",
        since,
        exclude={"location": national},
    )
    return keep_numbers(recent_limits, "elig_limit").select(
        "batch_id", "location", "elig_limit", "year"
    )
