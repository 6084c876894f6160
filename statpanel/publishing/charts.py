"""Definitions of the published chart tables: schemas, input feeds and query plans."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from statpanel import domain, plans
from statpanel.operators.cleaning import Scope
from statpanel.plans.estimates import HIGHLIGHT_CODES
from statpanel.publishing import feeds
from statpanel.publishing.feeds import DecodedFeeds, Feed
from statpanel.storage import files
from statpanel.storage.parquet import store_table


@dataclass(frozen=True)
class ChartConfig:
    """Chart parameters: the snapshot year, base year, race groups and highlighted states.

    Highlight codes are assigned in order, starting at 1. The national coverage series runs from
    ``base_year`` through ``year + 1``, because those reports are published a year earlier.
    """

    year: int = domain.SNAPSHOT_YEAR
    base_year: int = domain.BASE_YEAR
    groups: Sequence[str] = (domain.WHITE, domain.BLACK)
    highlights: Sequence[str] = tuple(HIGHLIGHT_CODES)


DEFAULT_CHART_CONFIG = ChartConfig()


@dataclass(frozen=True)
class Chart:
    """A published table. ``plan`` takes one DataFrame per feed; ``measure`` is the plotted column.

    If ``coded`` is set, the plan also takes the state expansion flags and state codes.
    """

    name: str
    feeds: tuple[Feed, ...]
    plan: Callable[..., DataFrame]
    measure: str
    schema: str
    coded: bool = False

    def build(
        self, decoded: DecodedFeeds, lookup_df: DataFrame | None = None
    ) -> DataFrame:
        """Build the table. A ``coded`` chart uses the materialized state lookup if provided."""
        inputs = [decoded.rows(feed) for feed in self.feeds]
        if self.coded:
            inputs += (
                _get_policy_and_trend(decoded) if lookup_df is None else [lookup_df]
            )
        return self.plan(*inputs)


def get_required_feeds(charts: Iterable[Chart]) -> list[Feed]:
    """Return the feeds that the charts depend on, including those for the state lookup."""
    required_feeds = []
    for chart in charts:
        required_feeds += (
            (*chart.feeds, _POLICY_FEED, _ALL_RACES_FEED)
            if chart.coded
            else chart.feeds
        )
    return required_feeds


def shared_lookup(
    charts: Iterable[Chart],
    decoded: DecodedFeeds,
    folder: str,
    trend: DataFrame | None = None,
) -> DataFrame | None:
    """Materialize the state lookup in ``folder``, or return None if the charts would not benefit.

    If a prebuilt ``trend`` table is given, state codes come from it instead of the API responses.
    """
    n_lookup_charts = sum(chart.coded for chart in charts)
    if n_lookup_charts == 0 or (n_lookup_charts == 1 and trend is None):
        return None
    inputs = (
        _get_policy_and_trend(decoded)
        if trend is None
        else [decoded.rows(_POLICY_FEED), trend]
    )
    return store_table(plans.state_lookup(*inputs), files.join(folder, "state_lookup"))


def _get_policy_and_trend(decoded: DecodedFeeds) -> list[DataFrame]:
    return [
        decoded.rows(_POLICY_FEED),
        plans.overall_trend(decoded.rows(_ALL_RACES_FEED)),
    ]


def _age_report_feed(report: str) -> Feed:
    return Feed(feeds.AGES, (f"{report}.csv",), only={"location": [domain.NATIONAL]})


def _coverage_feed(years: Iterable[int], **only: Sequence[object]) -> Feed:
    file_names = tuple(domain.COVERAGE_FILE_PATTERN.format(year=year) for year in years)
    return Feed(feeds.COVERAGE, file_names, only=only)


def _race_estimates_feed(**only: Sequence[object]) -> Feed:
    return Feed(feeds.ESTIMATES, ("race",), only=only)


_ALL_RACES_FEED = _race_estimates_feed(race_desc=[domain.ALL_RACES])
_POLICY_FEED = Feed(feeds.POLICY, (domain.POLICY_FILE,))
_RACE_SCHEMA = """
    batch_id bigint, name string, stabrev string, number_uninsured bigint,
    percent_uninsured double, racecat string, race_category string, time int, state string
"""


def group_snapshot(edition: ChartConfig) -> Chart:
    """Define the snapshot chart for the configured race groups and year."""
    return Chart(
        name="group_snapshot",
        feeds=(_race_estimates_feed(race_desc=edition.groups, time=[edition.year]),),
        plan=partial(plans.group_snapshot, year=edition.year, groups=edition.groups),
        measure="percent_uninsured",
        schema=f"{_RACE_SCHEMA}, race_cat_short string",
    )


def overall_trend(edition: ChartConfig) -> Chart:
    """Define the trend chart across all years, highlighting the configured states."""
    highlight_codes = {state: code for code, state in enumerate(edition.highlights, 1)}
    return Chart(
        name="overall_trend",
        feeds=(_ALL_RACES_FEED,),
        plan=partial(plans.overall_trend, highlights=highlight_codes),
        measure="percent_uninsured",
        schema=f"{_RACE_SCHEMA}, highlight int",
    )


def county_snapshot(edition: ChartConfig, scope: Scope = "row") -> Chart:
    """Define the county snapshot chart for the configured year."""
    return Chart(
        name="county_snapshot",
        feeds=(Feed(feeds.ESTIMATES, ("county",), f"request_year = {edition.year:d}"),),
        plan=partial(plans.county_snapshot, year=edition.year, scope=scope),
        measure="percent_uninsured",
        schema="""
            batch_id bigint, name string, geoid string, stabrev string, percent_uninsured double,
            time int, state string, county string
        """,
    )


def coverage_by_state(edition: ChartConfig, scope: Scope = "row") -> Chart:
    """Define the chart of state coverage shares for the base and snapshot years."""
    years = (edition.base_year, edition.year)
    return Chart(
        name="coverage_by_state",
        feeds=(_coverage_feed(years),),
        plan=partial(plans.coverage_by_state, years=years, scope=scope),
        coded=True,
        measure="uninsured",
        schema="""
            batch_id bigint, location string, employer double, medicaid double, uninsured double,
            year int, other double, expanded_medicaid string, name string, state string
        """,
    )


def coverage_national(edition: ChartConfig, scope: Scope = "row") -> Chart:
    """Define the chart of national coverage shares from ``base_year`` through ``year + 1``."""
    years = range(edition.base_year, edition.year + 2)
    return Chart(
        name="coverage_national",
        feeds=(_coverage_feed(years, location=[domain.NATIONAL]),),
        plan=partial(plans.coverage_national, scope=scope),
        measure="percent",
        schema="batch_id bigint, year int, source string, percent double, color_order int",
    )


# These tables do not depend on the chart config.
RATE_BY_INCOME_BAND = Chart(
    name="rate_by_income_band",
    feeds=(Feed(feeds.INCOME, (domain.INCOME_FILE,)),),
    plan=plans.rate_by_income_band,
    coded=True,
    measure="percent",
    schema="""
        batch_id bigint, location string, income_level string, percent double,
        expanded_medicaid string, state string
    """,
)
ENROLLMENT_RATE_BY_AGE = Chart(
    name="enrollment_rate_by_age",
    feeds=(_age_report_feed(domain.MEDICAID_RATE_REPORT),),
    plan=plans.enrollment_rate_by_age,
    measure="perc_medicaid",
    schema="batch_id bigint, year int, age_group string, perc_medicaid double",
)
ENROLLMENT_COUNT_BY_AGE = Chart(
    name="enrollment_count_by_age",
    feeds=(_age_report_feed(domain.MEDICAID_COUNT_REPORT),),
    plan=plans.enrollment_count_by_age,
    measure="num_medicaid",
    schema="""
        batch_id bigint, year int, age_group string, num_medicaid double, num_medicaid_mil double
    """,
)
UNINSURED_RATE_BY_AGE = Chart(
    name="uninsured_rate_by_age",
    feeds=(_age_report_feed(domain.UNINSURED_RATE_REPORT),),
    plan=plans.uninsured_rate_by_age,
    measure="perc_uninsured",
    schema="batch_id bigint, year int, age_group string, perc_uninsured double",
)
ELIGIBILITY_HISTORY = Chart(
    name="eligibility_history",
    feeds=(Feed(feeds.LIMITS, (domain.LIMITS_FILE,)),),
    plan=plans.eligibility_history,
    measure="elig_limit",
    schema="batch_id bigint, location string, elig_limit double, year int",
)


def get_published_charts(
    edition: ChartConfig = DEFAULT_CHART_CONFIG,
) -> tuple[Chart, ...]:
    """Return the ten charts published by a full run."""
    return (
        group_snapshot(edition),
        overall_trend(edition),
        county_snapshot(edition),
        coverage_by_state(edition),
        coverage_national(edition),
        RATE_BY_INCOME_BAND,
        ENROLLMENT_RATE_BY_AGE,
        ENROLLMENT_COUNT_BY_AGE,
        UNINSURED_RATE_BY_AGE,
        ELIGIBILITY_HISTORY,
    )


# Supporting tables, built on demand.
AGE_ESTIMATES = Chart(
    name="age_estimates",
    feeds=(Feed(feeds.ESTIMATES, ("age",)),),
    plan=plans.age_estimates,
    measure="pctui_pt",
    schema="""
        batch_id bigint, name string, stabrev string, nui_pt bigint, pctui_pt double,
        agecat string, age_desc string, time int, state string
    """,
)
POLICY_DIMENSION = Chart(
    name="policy_dimension",
    feeds=(_POLICY_FEED,),
    plan=plans.policy_dimension,
    measure="total_medicaid_enrollment",
    schema="""
        batch_id bigint, location string, expanded_medicaid string,
        total_medicaid_enrollment bigint, expansion_enrollment bigint,
        enrollment_newly_eligible bigint, enrollment_not_newly_eligible bigint
    """,
)
STATE_AGE_PANEL = Chart(
    name="state_age_panel",
    feeds=(Feed(feeds.AGES, domain.AGE_FILES),),
    plan=plans.state_age_panel,
    measure="total",
    schema="""
        batch_id bigint, report string, location string, year int, adults double,
        children double, total double
    """,
)
