"""Tests for downloads stored as plain files. Truncated and empty files are synthetic."""

import os

import pytest

from statpanel.publishing import jobs
from statpanel.publishing.charts import ChartConfig
from statpanel.publishing.incremental import incremental_publish
from statpanel.quality.downloads import download_findings
from statpanel.sources.documents import read_reports
from statpanel.sources.report_scans import scan_period_files
from tests.building import make_report
from tests.comparing import assert_rows
from tests.downloads import save_as_files
from tests.observing import capture_spark_events, get_task_metrics


def test_empty_files_are_reported(spark, source, output):
    save_as_files(source)
    (source / "1~race_2017.json").touch()
    (source / "2~coverage_by_state_2018.csv").touch()
    jobs.publish_chart_tables(spark, source, output)
    findings_df = spark.read.parquet(str(output / "findings" / "publish_chart_tables"))
    unusable_df = findings_df.filter("row_no = 0").select("input_id", "problem")
    assert_rows(unusable_df, [(1, "malformed"), (2, "no header")])
    unreadable_df = download_findings(spark, source, output).filter(
        "problem = 'unreadable'"
    )
    assert_rows(
        unreadable_df.select("kind", "input_id"), [("payload", 1), ("report", 2)]
    )


def test_files_with_special_characters_in_path_are_read_once(spark, tmp_path):
    folder = tmp_path / "dé jà" / "a+b"
    folder.mkdir(parents=True)
    contents = {"a (1).csv": "x", "ö+100%.csv": "y", "em pty+%é.csv": ""}
    for name, content in contents.items():
        (folder / name).write_text(content)
    reports_df = read_reports(spark, folder.parent).select("file_name", "content")
    assert_rows(reports_df, list(contents.items()))


def test_driver_result_size_does_not_scale_with_file_count(spark, tmp_path):
    def measure_result_bytes(years: range) -> int:
        folder = tmp_path / f"since-{years[0]}"
        for batch in range(40):
            (folder / str(batch)).mkdir(parents=True)
            for year in years:
                report = make_report(
                    f"coverage_by_state_{year}.csv", [["Location"], ["Northland"]]
                )
                (folder / str(batch) / report["file_name"]).write_text(
                    report["content"]
                )

        def scan() -> None:
            assert scan_period_files(spark, folder, periods=years).count() == 40 * len(
                years
            )

        events = capture_spark_events(spark, scan, tmp_path / f"events-{years[0]}")
        return sum(get_task_metrics(events, "Result Size"))

    assert measure_result_bytes(range(1920, 2020)) < 1.2 * measure_result_bytes(
        range(2018, 2020)
    )


def test_directory_and_glob_reads_return_identical_rows(spark, tmp_path):
    folder = tmp_path / "dé jà"
    included = [
        "a.csv",
        "7/3~b.csv",
        "7/deep/er/c.csv",
        "x y%/d #?;&'^|\u00a0.csv",
        "_k=v/e.csv",
    ]
    ignored = [
        "_f.csv",
        ".g.csv",
        "_temporary/h.csv",
        ".git/i.csv",
        "7/j.CSV",
        "7/k.txt",
    ]
    for name in included + ignored:
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(b"\xef\xbb\xbfmade up\r\n\xff" + name.encode())
    (folder / "7" / "empty.csv").touch()
    (folder / "8").symlink_to(folder / "7" / "deep")
    directory_rows = sorted(read_reports(spark, folder).collect())
    assert len(directory_rows) == len(included) + 2
    assert directory_rows == sorted(read_reports(spark, tmp_path / "d*").collect())


def test_missing_api_responses_do_not_block_report_based_tables(spark, source):
    save_as_files(source, responses=False)
    assert jobs.publish_chart_tables(spark, source).count() == 5
    with pytest.raises(FileNotFoundError):
        jobs.overall_trend(spark, source)


def test_each_directory_is_a_separate_batch(spark, source):
    for folder in ("2021-01", "2021/02", "2022/02"):
        save_as_files(source / folder)
    batch_counts_df = jobs.coverage_by_state(spark, source).groupBy("batch_id").count()
    assert_rows(batch_counts_df.select("count"), [(2,)] * 3)


def test_file_or_chart_config_change_triggers_republish(spark, source, output):
    def publish_and_count(**options) -> int:
        return incremental_publish(spark, source, output, **options).first().n_rows

    save_as_files(source)
    response_path = source / "race_2018.json"
    full_content = response_path.read_text()
    response_path.write_text(full_content[:50])
    os.utime(response_path, (0, 86_400))
    assert publish_and_count() == 60
    response_path.write_text(full_content)
    assert publish_and_count() == 70
    assert publish_and_count(edition=ChartConfig(groups=["no such group"])) == 69
