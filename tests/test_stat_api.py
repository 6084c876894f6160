"""These tests never call the real API: responses are synthetic and come from files or stubs."""

import io
import json
import urllib.error

import pytest

from statpanel.publishing.jobs import overall_trend
from statpanel.sources import download
from statpanel.sources.download import (
    FetchPolicy,
    Response,
    send_with_retries,
    http_get,
)
from statpanel.sources.stat_api import (
    ESTIMATE_QUERIES,
    DatasetQuery,
    fetch_live_estimates,
    scan_stat_api,
)
from tests.building import COUNTY_HEADER, RACE_HEADER, day, append_source_rows, payload
from tests.comparing import assert_rows

OK_RESPONSE = Response(200, '[["NAME"]]')
NO_BACKOFF_POLICY = FetchPolicy(max_attempts=2, first_wait_seconds=0, connections=2)


def test_request_url_includes_variables_geography_and_year():
    query = DatasetQuery("county", ["NAME", "PCTUI_PT"], "county", [2018])
    query_string = "get=NAME,PCTUI_PT&for=county:*&time=2018"
    assert (
        query.url("https://example.org/data", 2018)
        == f"https://example.org/data?{query_string}"
    )
    assert (
        query.url("https://example.org/?v=1", 2018)
        == f"https://example.org/?v=1&{query_string}"
    )


def test_unknown_geography_is_rejected():
    with pytest.raises(ValueError, match="geography"):
        DatasetQuery("race", ["NAME"], "planet", [2018])


@pytest.mark.parametrize(
    ("responses", "waits"),
    [
        ([OK_RESPONSE], []),
        ([Response(404, "")], []),
        (
            [
                Response(None, None),
                Response(429, ""),
                Response(200, '[["NA'),
                OK_RESPONSE,
            ],
            [1, 2, 4],
        ),
        ([Response(503, "")] * 4, [1, 2, 4]),
    ],
    ids=["answered", "hopeless", "answered at last", "given up"],
)
def test_retries_are_bounded_with_exponential_backoff(monkeypatch, responses, waits):
    sleep_calls = []
    monkeypatch.setattr(download.time, "sleep", sleep_calls.append)
    actual = list(
        send_with_retries(
            {}, lambda request, attempt, timeout: responses[attempt], FetchPolicy()
        )
    )
    assert (actual, sleep_calls) == (responses, waits)


@pytest.mark.parametrize(
    ("error", "expected"),
    [
        (TimeoutError(), Response(None, None)),
        (
            urllib.error.HTTPError("", 503, "", {}, io.BytesIO(b"Back soon")),
            Response(503, "Back soon"),
        ),
    ],
)
def test_http_get_returns_error_response_instead_of_raising(
    monkeypatch, error, expected
):
    def failing_urlopen(url, timeout):
        assert timeout == 7
        raise error

    monkeypatch.setattr(download.urllib.request, "urlopen", failing_urlopen)
    assert http_get({"url": "https://example.org"}, 0, 7) == expected


def make_file_endpoint(tmp_path, query, year, records) -> str:
    """Create a file-backed endpoint that serves one query and year, and return its URL."""
    (tmp_path / query.url("service", year)).write_text(json.dumps(records))
    return f"file://{tmp_path}/service"


def test_download_can_be_resumed_and_used_as_publishing_source(spark, tmp_path, output):
    row = ["North", "NO", "100", "12.5", "0", "All Races", "2010", "01"]
    endpoint = make_file_endpoint(
        tmp_path, ESTIMATE_QUERIES[0], 2010, [RACE_HEADER, row]
    )

    first_run_df = fetch_live_estimates(
        spark, endpoint, output, batch_id=5, policy=NO_BACKOFF_POLICY
    )
    assert_rows(
        first_run_df.groupBy("answered", "n_attempts").count(),
        [(True, 1, 1), (False, 2, 22)],
    )
    payloads_df = spark.read.parquet(str(output / "api_payloads.parquet"))
    assert payloads_df.select("payload_id").distinct().count() == 45

    rerun_df = fetch_live_estimates(
        spark, endpoint, output, batch_id=5, policy=NO_BACKOFF_POLICY
    )
    assert_rows(
        rerun_df.groupBy("answered", "n_attempts").count(),
        [(True, 1, 1), (False, 4, 22)],
    )
    trend_df = overall_trend(spark, output).select(
        "batch_id", "name", "percent_uninsured"
    )
    assert_rows(trend_df, [(5, "North", 0.125)])


def test_scan_uses_first_valid_response_and_reports_failed_requests(
    spark, source, output
):
    def make_records(name):
        return [COUNTY_HEADER, [name, "01001", "NO", "N/A", "2018", "01", "001"]]

    payloads = [
        payload("county", make_records("revised"), fetched_at=day(3)),
        payload("county", make_records("first usable"), fetched_at=day(2)),
        payload("county", make_records("refused"), fetched_at=day(1), http_status=503),
        payload("county", make_records("refused"), 2019, http_status=500),
        payload("county", make_records("other year"), 2017),
    ]
    actual_df = scan_stat_api(
        spark, append_source_rows(source, api_payloads=payloads), output
    )
    assert_rows(actual_df, [(1, 2018, 1, "first usable", "N/A", "2018", "01", "001")])
    assert_rows(
        spark.read.parquet(str(output / "unanswered")), [(1, "county", 2019, 1, 500)]
    )


def test_live_scan_matches_scan_of_saved_responses(spark, tmp_path, source):
    records = [["AGECAT", "time", "state"], ["1", "2009", "01"]]
    params = {"variables": ["AGECAT"], "geography": "state", "years": [2009]}
    endpoint = make_file_endpoint(
        tmp_path, DatasetQuery("age", **params), 2009, records
    )
    append_source_rows(source, api_payloads=[payload("age", records, 2009, batch_id=0)])

    expected = [(0, 2009, 1, "1", "2009", "01")]
    assert_rows(scan_stat_api(spark, source, **params), expected)
    assert_rows(
        scan_stat_api(spark, endpoint, **params, live=True, policy=NO_BACKOFF_POLICY),
        expected,
    )


def test_missing_year_falls_back_to_all_years_response(spark, source, output):
    def make_records(name, *years):
        return [["NAME", "time", "state"], *([name, str(year), "01"] for year in years)]

    payloads = [
        payload(
            "race", make_records("all years", 2016, 2017, 2018), None, payload_id=1
        ),
        payload(
            "race", make_records("own", 2017), 2017, payload_id=2, fetched_at=day(1)
        ),
        payload(
            "race",
            make_records("refused", 2018),
            None,
            batch_id=2,
            http_status=500,
            payload_id=3,
        ),
    ]
    append_source_rows(source, api_payloads=payloads)
    actual_df = scan_stat_api(
        spark, source, output, ["NAME", "PCTUI"], "state", [2017, 2018]
    )
    expected = [(2017, 1, "own", None), (2018, 3, "all years", None)]
    assert_rows(actual_df.select("request_year", "row_no", "name", "pctui"), expected)
    unanswered_df = spark.read.parquet(str(output / "unanswered"))
    assert_rows(unanswered_df, [(2, "race", year, 1, 500) for year in (2017, 2018)])
    incomplete_df = spark.read.parquet(str(output / "incomplete")).select(
        "payload_id", "problem"
    )
    assert_rows(incomplete_df, [(1, "lacks PCTUI"), (2, "lacks PCTUI")])


def test_state_scan_includes_every_batch(spark, sample_source, output):
    actual_df = scan_stat_api(
        spark, sample_source, output, geography="state", years=[2018]
    )
    payloads_df = spark.read.parquet(f"{sample_source}/api_payloads.parquet")
    assert_rows(
        actual_df.select("batch_id").distinct(),
        payloads_df.select("batch_id").distinct().collect(),
    )


def test_retries_stop_when_sender_returns_none():
    responses = [Response(503, ""), None]
    actual = send_with_retries(
        {}, lambda request, attempt, timeout: responses[attempt], NO_BACKOFF_POLICY
    )
    assert list(actual) == responses[:1]
