"""Tests for the physical plan properties that let jobs scale with data volume."""

import re

import pytest
from pyspark.sql import functions as F

from statpanel.analysis import county_comparisons, county_series, states
from statpanel.maintenance.revisions import overall_trend_as_of
from statpanel.operators import join_lookup
from statpanel.preparation import combining, layouts, reshaping, subsets, values
from statpanel.quality.locations import unmatched_locations
from statpanel.sources.documents import (
    read_payloads,
    read_reports,
    repartition_documents,
)
from statpanel.sources.payloads import decode_payloads
from statpanel.sources.reports import decode_compound


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (reshaping.long_coverage_shares, 0),
        (reshaping.age_figures_by_year, 0),
        (reshaping.limits_by_period, 0),
        (values.typed_county_measures, 0),
        (combining.coverage_with_policy, 0),
        (overall_trend_as_of, 1),
        (unmatched_locations, 1),
        (county_series.county_year_over_year, 2),
        (county_series.county_trend_lines, 2),
        (states.eligibility_spells, 2),
    ],
)
def test_jobs_have_expected_shuffle_count_and_no_python_udfs(
    spark, sample_source, plan_of, job, shuffles
):
    plan = plan_of(job(spark, sample_source))
    assert count_plan_nodes(plan, "Exchange") == shuffles
    assert "Python" not in plan


@pytest.mark.parametrize("job", [values.blanked_county_rates, values.uncensored_shares])
def test_both_scopes_share_one_scan(spark, sample_source, plan_of, job):
    assert count_plan_nodes(plan_of(job(spark, sample_source)), "Scan parquet") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_source, plan_of):
    plan = plan_of(subsets.whole_population_rows(spark, sample_source))
    assert re.search(r"PushedFilters: .*\(race_desc,All Races\)", plan)
    assert "footnotes" not in plan_of(
        layouts.main_coverage_shares(spark, sample_source)
    )


def test_filter_on_decoded_column_does_not_repeat_decoding(
    spark, sample_source, plan_of
):
    payload_plan = plan_of(
        decode_payloads(read_payloads(spark, sample_source)).filter("name = 'x'")
    )
    assert (payload_plan.count("from_json"), payload_plan.count("RLIKE(body")) == (1, 1)
    report_plan = plan_of(
        decode_compound(read_reports(spark, sample_source)).filter("location = 'x'")
    )
    assert report_plan.count("split(") == 1
    assert count_plan_nodes(payload_plan + report_plan, "Exchange") == 0


def test_repartition_documents_is_noop_with_enough_partitions(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert repartition_documents(df) is df


def test_top_counties_applies_window_group_limit_before_shuffle(
    spark, sample_source, plan_of
):
    assert "row_number(), 5, Partial" in plan_of(
        county_comparisons.top_counties_per_state(spark, sample_source)
    )


def test_uses_skew_join_when_aggregated_lookup_is_too_large_to_broadcast(
    spark, plan_of
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    facts_df = session.range(50_000, numPartitions=8).selectExpr(
        "id", "if(id > 999, 0, id) AS key"
    )

    joined_df = join_lookup(
        facts_df, facts_df.groupBy("key").agg(F.max("id").alias("last")), "key"
    )
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in plan_of(joined_df)
