"""Tests that publishing reads back only the decoded rows it needs. All test data is synthetic."""

import pytest

from statpanel import domain
from statpanel.publishing import jobs
from statpanel.publishing.incremental import incremental_publish
from tests.building import (
    COVERAGE_HEADER,
    RACE_HEADER,
    append_source_rows,
    payload,
    make_report,
)
from tests.downloads import make_complete_download
from tests.observing import capture_spark_events, get_task_metrics

AGE_HEADER = [
    "Location",
    *(f"2008__{group}" for group in domain.AGE_GROUP_HEADERS.values()),
]


def count_rows_read(events: list[dict], in_plan: str = "") -> int:
    return sum(
        task["Records Read"]
        for task in get_task_metrics(events, "Input Metrics", in_plan)
    )


def test_unused_valid_rows_are_not_read_back(spark, source, output, tmp_path):
    n_unused = 5000
    race_rows = [
        RACE_HEADER,
        *[["North", "NO", "7", "9.5", "1", domain.WHITE, "2011", "01"]] * n_unused,
    ]
    age_rows = [AGE_HEADER, *[["North", 1, 2, 3]] * 50]
    coverage_rows = [COVERAGE_HEADER, *[["North", *[0.125] * 6]] * 50]
    unused = [
        (domain.AGE_FILES[0], age_rows),
        (domain.COVERAGE_FILES[3], coverage_rows),
    ] * (n_unused // 50)
    append_source_rows(source, **make_complete_download())
    append_source_rows(
        source,
        api_payloads=[payload("race", race_rows)],
        report_files=[make_report(*x) for x in unused],
    )

    events = capture_spark_events(
        spark, lambda: incremental_publish(spark, source, output), tmp_path / "log"
    )
    assert 0 < count_rows_read(events) < n_unused


def test_editions_compute_state_lookup_once(spark, source, output, tmp_path):
    append_source_rows(source, **make_complete_download())
    events = capture_spark_events(
        spark,
        lambda: jobs.publish_minority_editions(spark, source, output),
        tmp_path / "log",
    )
    start_events = [
        event for event in events if event["Event"].endswith("SQLExecutionStart")
    ]
    plans = [event["physicalPlanDescription"] for event in start_events]
    assert sum("HashAggregate" in plan for plan in plans) == 1
    lookup_plans = [
        plan for plan in plans if "state_lookup" in plan and "HashAggregate" not in plan
    ]
    assert len(lookup_plans) == 4
    assert not any("Broadcast" in plan for plan in lookup_plans)


def test_findings_and_datasets_read_only_their_own_rows(
    spark, source, output, tmp_path
):
    download = make_complete_download()
    # Interleave the datasets so that file statistics cannot be used for data skipping.
    append_source_rows(
        source, **download | {"api_payloads": download["api_payloads"] * 20}
    )
    events = capture_spark_events(
        spark,
        lambda: jobs.publish_chart_tables(spark, source, output),
        tmp_path / "log",
    )
    assert count_rows_read(events, str(output / "findings")) == 20 * 1
    assert count_rows_read(events, str(output / "county_snapshot")) == 20 * 2
    assert count_rows_read(events, str(output / "overall_trend")) <= 20 * 4
