"""Tables built from the reports on sources of coverage, income bands and Medicaid expansion."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from statpanel.domain import (
    BASE_YEAR,
    INCOME_BAND_HEADERS,
    MAIN_SHARES,
    NATIONAL,
    OTHER_SHARES,
    POLICY_COLUMNS,
    POLICY_COUNTS,
    SHARE_HEADERS,
    SHARES,
    SNAPSHOT_YEAR,
)
from statpanel.functions.cells import CENSORED, plain_decimal
from statpanel.operators import (
    case_map,
    cast_numeric,
    fill_missing,
    filter_any_of,
    filter_equals,
    join_crosswalk,
    join_lookup,
    melt,
    replace_censored,
    split_rollup,
    sum_columns,
)
from statpanel.operators.cleaning import Scope, validate_scope

COMPARED_YEARS = (BASE_YEAR, SNAPSHOT_YEAR)

# Column -> label of the four charted sources of coverage.
SOURCE_LABELS = {share: SHARE_HEADERS[share] for share in MAIN_SHARES} | {
    "other": "Other"
}

# The order in which charts stack the sources.
COLOR_ORDER = {"Medicaid": 1, "Employer": 2, "Other": 3, "Uninsured": 4}

_LOCATION_KEY = ["batch_id", "location"]


def with_other_share(coverage: DataFrame) -> DataFrame:
    """Cast the six shares to double and add ``other``, the sum of the three minor ones."""
    typed_df = cast_numeric(coverage, dict.fromkeys(SHARES, "double"))
    return sum_columns(typed_df, OTHER_SHARES, "other")


def coverage_shares(coverage: DataFrame, scope: Scope = "cell") -> DataFrame:
    """Cast the shares and add ``other``.

    A censored military share becomes 0 with ``scope="cell"``; ``scope="row"`` drops its row.
    """
    validate_scope(scope)
    if scope == "row":
        return with_other_share(
            filter_equals(coverage, "military", CENSORED, negate=True)
        )
    return with_other_share(replace_censored(coverage, "military"))


def policy_dimension(report: DataFrame, national: str = NATIONAL) -> DataFrame:
    """Return the expansion flag and enrollment counts per state, filling missing values with 0."""
    states = split_rollup(report, "location", national).detail.select(
        "batch_id", *POLICY_COLUMNS
    )
    return fill_missing(cast_numeric(states, dict.fromkeys(POLICY_COUNTS, "bigint")))


def state_lookup(policy: DataFrame, trend: DataFrame) -> DataFrame:
    """Return each location's expansion flag, with the ``name`` and ``state`` code used by maps.

    To reuse the lookup across tables, store it and pass it as ``policy``, omitting ``trend``.
    """
    flags = fill_missing(policy, cols="expanded_medicaid").select(
        *_LOCATION_KEY, "expanded_medicaid"
    )
    return join_crosswalk(
        flags, trend, _LOCATION_KEY, ["batch_id", "name"], "state", keep_right_key=True
    )


def _join_state_lookup(
    states: DataFrame, policy: DataFrame, trend: DataFrame | None
) -> DataFrame:
    """Join the state lookup. If ``trend`` is None, ``policy`` is the materialized lookup."""
    if trend is None:
        # Avoid a broadcast: the lookup grows with the reports but compresses enough to look small.
        return join_lookup(states, policy.hint("merge"), _LOCATION_KEY, rebalance=False)
    return join_lookup(states, state_lookup(policy, trend), _LOCATION_KEY)


def coverage_by_state(
    coverage: DataFrame,
    policy: DataFrame,
    trend: DataFrame | None = None,
    years: Sequence[int] = COMPARED_YEARS,
    scope: Scope = "row",
    national: str = NATIONAL,
) -> DataFrame:
    """Return the four charted shares per state in ``years``, with expansion flag and state code."""
    states = split_rollup(
        filter_any_of(coverage, "year", years), "location", national
    ).detail
    return _join_state_lookup(coverage_shares(states, scope), policy, trend).select(
        "batch_id",
        "location",
        *MAIN_SHARES,
        "year",
        "other",
        "expanded_medicaid",
        "name",
        "state"
    )


def coverage_national(
    coverage: DataFrame, scope: Scope = "row", national: str = NATIONAL
) -> DataFrame:
    """Return the published national share per year and source, with the chart stacking order."""
    shares = coverage_shares(split_rollup(coverage, "location", national).rollup, scope)
    long_df = melt(shares, ["batch_id", "year"], SOURCE_LABELS, "source", "percent")
    return case_map(long_df, "source", COLOR_ORDER, None, "color_order")


def rate_by_income_band(
    income: DataFrame,
    policy: DataFrame,
    trend: DataFrame | None = None,
    bands: Mapping[str, str] = INCOME_BAND_HEADERS,
    national: str = NATIONAL,
) -> DataFrame:
    """Return the uninsured rate per state and poverty band, with expansion flag and state code."""
    # Join before unpivoting, so that each state is looked up once rather than once per band.
    states = _join_state_lookup(
        split_rollup(income, "location", national).detail, policy, trend
    )
    id_cols = ["batch_id", "location", "expanded_medicaid", "state"]
    return melt(
        states, id_cols, bands, "income_level", "percent", plain_decimal
    ).select(
        "batch_id", "location", "income_level", "percent", "expanded_medicaid", "state"
    )
