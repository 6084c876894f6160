"""However a stream is cut, ordered, stopped or replayed, it ends with the rows of a batch run."""

import os
from random import Random

import pytest

from statpanel.sqlspec import load_statement
from statpanel.streaming import alerts, feeds, ingest
from statpanel.streaming.runner import Pace
from tests.awkward import generate_edge_case_rows
from tests.building import (
    make_county_row,
    day,
    append_source_rows,
    corrupt_year_partition,
)
from tests.comparing import assert_matches_sql, assert_rows
from tests.downloads import make_complete_download

STREAMS = {
    ingest.stream_payload_ingest: ["api_payloads"],
    ingest.stream_report_ingest: ["report_files"],
    ingest.stream_batch_readiness: ["api_payloads", "report_files"],
    feeds.stream_current_estimates: ["race_rows"],
    feeds.stream_flagged_coverage: ["coverage_rows"],
    feeds.stream_load_windows: ["county_rows"],
    alerts.stream_revision_alerts: ["county_rows"],
}


def delete_checkpoint_commit(output, number):
    """Leave things as after a crash between storing a micro-batch and noting it as done."""
    for name in (f"{number}", f".{number}.crc"):
        (output / "progress" / "commits" / name).unlink()


@pytest.mark.parametrize("job", STREAMS)
def test_a_restart_loses_and_doubles_nothing(spark, source, output, job):
    tables = generate_edge_case_rows(seed=1)
    for rows in tables.values():
        Random(0).shuffle(rows)

    def deliver_third(number):
        append_source_rows(
            source, **{name: tables[name][number::3] for name in STREAMS[job]}
        )

    append_source_rows(source, policy_rows=tables["policy_rows"])
    deliver_third(0)
    deliver_third(1)
    job(spark, source, output, Pace(max_files=1))
    delete_checkpoint_commit(output, 1)

    deliver_third(2)
    result = job(spark, source, output, Pace(max_files=1))
    assert assert_matches_sql(result, source, load_statement(job.__name__)) > 0
    assert (output / "progress" / "commits" / "2").exists()


def test_a_late_row_withdraws_an_alert_and_another_raises_it_again(
    spark, source, output
):
    def alerts_after(*revisions):
        rows = [
            make_county_row("01001", 2018, rate, fetched_at=day(when))
            for when, rate in revisions
        ]
        standing = alerts.stream_revision_alerts(
            spark, append_source_rows(source, county_rows=rows), output
        )
        return standing.select("old_rate", "new_rate")

    assert_rows(alerts_after((1, 10.3), (9, 12.3)), [(10.3, 12.3)])
    assert_rows(alerts_after((3, 11.0)), [])
    assert_rows(alerts_after((5, 10.0)), [(10.0, 12.3)])


def test_a_batch_is_ready_from_when_its_last_need_was_first_met(spark, source, output):
    download = make_complete_download()
    race, counties = download["api_payloads"]
    append_source_rows(
        source, report_files=download["report_files"], api_payloads=[race]
    )
    assert_rows(
        ingest.stream_batch_readiness(spark, source, output), [(1, 18, 1, None)]
    )

    append_source_rows(
        source, api_payloads=[counties | {"fetched_at": day(when)} for when in (7, 4)]
    )
    assert_rows(
        ingest.stream_batch_readiness(spark, source, output), [(1, 18, 2, day(4))]
    )


def test_a_file_that_turns_up_long_after_it_was_written_still_counts(
    spark, source, output
):
    append_source_rows(source, county_rows=[make_county_row("01001", 2018, 10)])
    feeds.stream_load_windows(spark, source, output)

    append_source_rows(source, county_rows=[make_county_row("01002", 2018, 10)])
    os.utime(max((source / "county_rows.parquet").iterdir()), (0, day(0).timestamp()))
    assert_rows(
        feeds.stream_load_windows(spark, source, output).select("n_rows"), [(2,)]
    )


def test_alerts_for_one_year_read_no_other_year(spark, source, output):
    revised = [
        make_county_row("01001", year, n, fetched_at=day(n))
        for year in (2008, 2018)
        for n in (1, 5)
    ]
    alerts.stream_revision_alerts(
        spark, append_source_rows(source, county_rows=revised), output
    )
    corrupt_year_partition(output, 2008)
    append_source_rows(
        source, county_rows=[make_county_row("01001", 2018, 9, fetched_at=day(9))]
    )
    standing = alerts.stream_revision_alerts(spark, source, output).filter(
        "data_year = 2018"
    )
    assert_rows(standing.select("old_rate", "new_rate"), [(1.0, 5.0), (5.0, 9.0)])
