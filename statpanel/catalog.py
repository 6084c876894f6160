"""Registry of all jobs. Each job takes a SparkSession and a source and returns a DataFrame."""

from statpanel.analysis import (
    county_comparisons,
    county_series,
    expansion,
    sketches,
    states,
)
from statpanel.maintenance import county_panel, coverage_panel, revisions
from statpanel.models import (
    child_rates,
    clusters,
    forecast,
    limit_effects,
    propensity,
    year_effects,
)
from statpanel.preparation import combining, layouts, reshaping, subsets, values
from statpanel.publishing import incremental, jobs
from statpanel.quality import cells, consistency, documents, downloads, locations
from statpanel.sources import payloads, report_scans, stat_api
from statpanel.streaming import alerts, feeds, ingest

JOBS = (
    # Publishing
    jobs.publish_chart_tables,
    jobs.publish_editions,
    jobs.publish_minority_editions,
    incremental.incremental_publish,
    incremental.export_stored_charts,
    jobs.group_snapshot,
    jobs.overall_trend,
    jobs.county_snapshot,
    jobs.coverage_by_state,
    jobs.coverage_national,
    jobs.rate_by_income_band,
    jobs.enrollment_rate_by_age,
    jobs.enrollment_count_by_age,
    jobs.uninsured_rate_by_age,
    jobs.eligibility_history,
    jobs.state_age_panel,
    jobs.age_estimates,
    jobs.policy_dimension,
    # Sources
    stat_api.fetch_live_estimates,
    stat_api.scan_stat_api,
    payloads.scan_header_json,
    report_scans.scan_report_csv,
    report_scans.scan_period_files,
    report_scans.scan_compound_report,
    # Stored panels and revisions
    county_panel.current_county_panel,
    county_panel.upsert_county_release,
    coverage_panel.replace_coverage_year,
    coverage_panel.coverage_release_diff,
    revisions.county_revision_history,
    revisions.overall_trend_as_of,
    # Data quality checks
    downloads.download_findings,
    documents.payload_audit,
    documents.repeated_estimates,
    documents.report_frame_audit,
    documents.header_drift,
    cells.cell_quality_profile,
    cells.validate_county_rows,
    consistency.share_sum_check,
    consistency.age_total_check,
    consistency.race_total_check,
    consistency.national_vs_state_mean,
    consistency.county_state_reconciliation,
    consistency.county_panel_gaps,
    locations.unmatched_locations,
    locations.location_name_repair,
    locations.state_identity_groups,
    # Analyses
    states.state_change_ranking,
    states.race_gap_trend,
    states.eligibility_spells,
    states.state_year_profile,
    expansion.expansion_cohort_trend,
    expansion.expansion_effect,
    expansion.bootstrap_cohort_change,
    expansion.income_band_spread,
    county_comparisons.county_map_classes,
    county_comparisons.top_counties_per_state,
    county_comparisons.county_spread_by_state,
    county_comparisons.uninsured_rollup,
    county_comparisons.county_limit_in_force,
    county_series.county_year_over_year,
    county_series.county_wide_by_year,
    county_series.fill_county_gaps,
    county_series.county_trend_lines,
    sketches.approx_rate_quantiles,
    sketches.approx_distinct_counties,
    # Models
    year_effects.county_year_effects,
    clusters.cluster_county_trends,
    clusters.approx_peer_counties,
    forecast.forecast_county_rates,
    child_rates.impute_child_rates,
    propensity.expansion_propensity,
    limit_effects.limit_coverage_regression,
    # Streaming
    ingest.stream_payload_ingest,
    ingest.stream_report_ingest,
    ingest.stream_batch_readiness,
    feeds.stream_current_estimates,
    feeds.stream_flagged_coverage,
    feeds.stream_load_windows,
    alerts.stream_revision_alerts,
    # Single-step transformations on the landing tables
    layouts.main_coverage_shares,
    layouts.income_bands_only,
    layouts.readable_race_columns,
    layouts.short_policy_columns,
    layouts.dated_income_rows,
    layouts.limits_with_2010,
    subsets.whole_population_rows,
    subsets.compared_group_rows,
    subsets.recent_state_limits,
    subsets.state_code_pairs,
    subsets.lines_by_position,
    subsets.national_and_state_halves,
    values.typed_county_measures,
    values.blanked_county_rates,
    values.uncensored_shares,
    values.zero_filled_policy,
    values.rescaled_estimates,
    values.other_coverage_share,
    values.highlighted_states,
    values.short_race_labels,
    values.county_name_parts,
    reshaping.long_coverage_shares,
    reshaping.age_figures_by_year,
    reshaping.limits_by_period,
    combining.coverage_with_policy,
    combining.counties_with_state_names,
    combining.state_and_county_estimates,
    combining.export_rates_as_csv,
)
