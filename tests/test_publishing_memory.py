"""Decoded rows are streamed to files, so task memory does not grow with the number of reports."""

from threading import Event

from pyspark.sql import DataFrameWriter

from statpanel.publishing import jobs
from statpanel.session import run_concurrently
from statpanel.storage.parquet import store_table
from tests.downloads import save_as_files
from tests.observing import capture_spark_events, get_task_metrics


def measure_decoding_memory(spark, publish, log_dir) -> set[int]:
    events = capture_spark_events(spark, publish, log_dir / "events")
    return set(get_task_metrics(events, "Peak Execution Memory", in_plan="inline("))


def test_full_run_does_not_buffer_decoded_reports(spark, source, output, tmp_path):
    save_as_files(source)
    peak_memory = measure_decoding_memory(
        spark, lambda: jobs.publish_chart_tables(spark, source, output), tmp_path
    )
    assert peak_memory == {0}


def test_editions_do_not_buffer_decoded_reports(spark, source, output, tmp_path):
    save_as_files(source)
    peak_memory = measure_decoding_memory(
        spark, lambda: jobs.publish_minority_editions(spark, source, output), tmp_path
    )
    assert peak_memory == {0}
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_concurrent_writes_use_their_own_file_writer_limits(
    spark, tmp_path, monkeypatch
):
    df = spark.range(6).selectExpr("id", "id % 2 AS k")
    original_write = DataFrameWriter.parquet
    writer_limits = []
    first_started = Event()
    second_started = Event()
    first_done = Event()

    def blocking_write(writer, path, **kwargs):
        started, wait_event = (
            (first_started, second_started)
            if path.endswith("first")
            else (second_started, first_done)
        )
        started.set()
        wait_event.wait(2 if started is first_started else 60)
        writer_limits.append(
            spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None)
        )
        original_write(writer, path, **kwargs)

    def write_first_table():
        store_table(df, str(tmp_path / "first"), "k", n_values=2)
        first_done.set()

    def write_second_table():
        first_started.wait(60)
        store_table(df, str(tmp_path / "second"), "k", n_values=5)

    monkeypatch.setattr(DataFrameWriter, "parquet", blocking_write)
    run_concurrently(spark, [write_first_table, write_second_table])
    assert writer_limits == ["3", "6"]
