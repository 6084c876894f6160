import pytest

from statpanel import cli
from statpanel.catalog import JOBS
from statpanel.domain import BLACK, WHITE
from statpanel.storage.csv import read_csv
from tests.building import RACE_HEADER, make_county_row, append_source_rows, payload
from tests.comparing import assert_rows
from tests.downloads import make_complete_download


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_help_is_available_for_cli_and_every_job(run, capsys):
    for args in [[], *([job.__name__] for job in JOBS)]:
        with pytest.raises(SystemExit, match="0"):
            run(*args, "--help")
    assert capsys.readouterr().out.count("usage:") == len(JOBS) + 1


def test_job_accepts_paths_and_options(run, source, output, capsys):
    run(
        "county_snapshot",
        append_source_rows(source, **make_complete_download()),
        output,
        "--scope",
        "cell",
    )
    assert "Isle County" in capsys.readouterr().out
    assert (output / "county_snapshot" / "_SUCCESS").exists()


def test_save_writes_job_result(spark, run, source, output):
    append_source_rows(source, county_rows=[make_county_row("01001", 2009, 7.5)])
    run(
        "county_wide_by_year",
        source,
        "--years",
        2008,
        2009,
        "--save",
        output,
        "--format",
        "csv",
    )
    saved = read_csv(
        spark,
        str(output),
        "geoid string, name string, rate_2008 double, rate_2009 double",
    )
    assert_rows(saved, [("01001", "County 01001", None, 7.5)])


def test_save_does_not_overwrite_existing_directory(run, source):
    append_source_rows(source, county_rows=[make_county_row("01001", 2009, 7.5)])
    with pytest.raises(SystemExit, match="exists already"):
        run("county_wide_by_year", source, "--save", source)
    assert (source / "county_rows.parquet").exists()


def test_max_files_limits_micro_batch_size(run, source, output):
    for year in (2008, 2009):
        append_source_rows(source, county_rows=[make_county_row("01001", year, 7.5)])
    run("stream_load_windows", source, output, "--max-files", 1)
    assert len(list((output / "weeks").glob("increment=*"))) == 2


def test_publish_accepts_custom_year_and_groups(spark, run, source, output):
    rows = [
        ["North", "NO", "9", "4.5", "1", group, "2017", "01"]
        for group in (WHITE, BLACK)
    ]
    append_source_rows(source, api_payloads=[payload("race", [RACE_HEADER, *rows])])
    run("publish_chart_tables", source, output, "--year", 2017, "--groups", BLACK)
    published = spark.read.csv(str(output / "group_snapshot"), header=True)
    assert_rows(published.select("time", "race_cat_short"), [("2017", "Black")])
