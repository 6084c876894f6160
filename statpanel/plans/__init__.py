"""Lazy transformations that build typed chart tables from decoded rows.

This package performs no I/O. Inputs have string values and a ``batch_id`` that identifies one
complete download; lookup joins are always scoped to a single batch.
"""

from statpanel.plans.ages import (
    enrollment_count_by_age,
    enrollment_rate_by_age,
    state_age_panel,
    uninsured_rate_by_age,
)
from statpanel.plans.coverage import (
    coverage_by_state,
    coverage_national,
    policy_dimension,
    rate_by_income_band,
    state_lookup,
)
from statpanel.plans.eligibility import eligibility_history
from statpanel.plans.estimates import (
    age_estimates,
    county_snapshot,
    group_snapshot,
    overall_trend,
)

__all__ = [
    "age_estimates",
    "county_snapshot",
    "coverage_by_state",
    "coverage_national",
    "eligibility_history",
    "enrollment_count_by_age",
    "enrollment_rate_by_age",
    "group_snapshot",
    "overall_trend",
    "policy_dimension",
    "rate_by_income_band",
    "state_age_panel",
    "state_lookup",
    "uninsured_rate_by_age",
]
