"""Test that approximate analyses stay within their documented error bounds."""

import numpy as np
import pytest

from statpanel.analysis.expansion import bootstrap_cohort_change
from statpanel.analysis.sketches import approx_distinct_counties, approx_rate_quantiles
from tests.building import append_source_rows
from tests.comparing import query


def test_approx_deciles_are_observed_rates_within_rank_tolerance(spark, any_source):
    rates = query(any_source, "SELECT * FROM rated_counties").groupby("data_year")[
        "rate"
    ]
    deciles = approx_rate_quantiles(spark, any_source).collect()

    assert len(deciles) == 9 * rates.ngroups
    for year, decile, n_counties, rate in deciles:
        exact = rates.get_group(year)
        rank = len(exact) * decile / 10
        tolerance = len(exact) / 1000 + 1
        assert n_counties == len(exact) and (exact == rate).any()
        assert (exact < rate).sum() <= rank + tolerance and (
            exact <= rate
        ).sum() >= rank - tolerance


def test_approx_distinct_counties_are_within_five_percent(spark, any_source):
    rows = query(
        any_source,
        "SELECT strftime(fetched_at, '%Y-%m-01') AS month, geoid FROM county_rows",
    )
    months = approx_distinct_counties(spark, any_source).collect()

    assert sorted(str(month.month_start) for month in months) == sorted(set(rows.month))
    for start, n_rows, n_counties, n_cumulative in months:
        monthly = rows.geoid[rows.month == str(start)]
        cumulative = rows.geoid[rows.month <= str(start)]
        assert n_rows == len(monthly)
        assert n_counties == pytest.approx(monthly.nunique(), rel=0.05, abs=2)
        assert n_cumulative == pytest.approx(cumulative.nunique(), rel=0.05, abs=2)


def assert_matches_reference_bootstrap(intervals, source):
    changes = query(source, "SELECT * FROM cohort_changes WHERE source = 'uninsured'")
    groups = changes.groupby(["expanded_medicaid", "data_year"])["change"]
    assert len(intervals) == (groups.size() >= 5).sum() > 0
    for flag, year, n_states, mean, low, high in intervals:
        values = groups.get_group((flag, year)).to_numpy()
        means = (
            np.random.default_rng(0).choice(values, (20_000, len(values))).mean(axis=1)
        )
        bounds = np.quantile(means, [0.003, 0.07, 0.93, 0.997]).round(12)
        assert (n_states, mean) == (
            len(values),
            pytest.approx(values.mean(), abs=1e-12),
        )
        assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]


def test_bootstrap_intervals_match_reference_and_are_deterministic(
    spark, sample_source
):
    intervals = bootstrap_cohort_change(spark, sample_source).collect()
    assert_matches_reference_bootstrap(intervals, sample_source)
    assert sorted(bootstrap_cohort_change(spark, sample_source).collect()) == sorted(
        intervals
    )


def test_bootstrap_intervals_handle_small_skewed_or_constant_samples(spark, source):
    shares_by_year = {
        2008: [".2"] * 5,
        2009: [".2", ".21", ".22", ".23", ".9"],
        2010: [".1"] * 5,
        2011: [".1", ".2", ".3", ".4", "N/A"],
    }
    coverage = [
        {"location": f"State {index}", "data_year": year, "uninsured": share}
        for year, shares in shares_by_year.items()
        for index, share in enumerate(shares)
    ]
    policy = [
        {"location": f"State {index}", "expanded_medicaid": "Yes"} for index in range(5)
    ]
    append_source_rows(source, coverage_rows=coverage, policy_rows=policy)
    assert_matches_reference_bootstrap(
        bootstrap_cohort_change(spark, source).collect(), source
    )
