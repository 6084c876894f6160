"""Test that jobs that eagerly evaluate their input handle empty sources."""

import pytest

from statpanel.analysis import county_comparisons, expansion, states
from statpanel.maintenance import county_panel, coverage_panel, revisions
from statpanel.models import child_rates, clusters, forecast, propensity, year_effects
from statpanel.publishing import incremental, jobs
from statpanel.quality import locations
from statpanel.streaming import alerts, feeds


@pytest.mark.parametrize(
    "job",
    [
        jobs.publish_chart_tables,
        incremental.incremental_publish,
        county_panel.current_county_panel,
        county_panel.upsert_county_release,
        coverage_panel.replace_coverage_year,
        revisions.county_revision_history,
        locations.state_identity_groups,
        states.state_change_ranking,
        expansion.bootstrap_cohort_change,
        county_comparisons.county_spread_by_state,
        year_effects.county_year_effects,
        clusters.cluster_county_trends,
        clusters.approx_peer_counties,
        forecast.forecast_county_rates,
        child_rates.impute_child_rates,
        propensity.expansion_propensity,
        feeds.stream_flagged_coverage,
        alerts.stream_revision_alerts,
    ],
)
def test_empty_source_returns_empty_result(spark, empty_source, job):
    assert job(spark, empty_source).collect() == []
