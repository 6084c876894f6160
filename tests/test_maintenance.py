import pytest

from statpanel.maintenance.county_panel import (
    current_county_panel,
    upsert_county_release,
)
from statpanel.maintenance.coverage_panel import replace_coverage_year
from statpanel.maintenance.revisions import build_estimate_versions
from statpanel.sources.tables import COUNTY_ROWS, read_table
from statpanel.sqlspec import load_statement
from tests.building import (
    COVERAGE_HEADER,
    make_county_row,
    day,
    append_source_rows,
    snapshot_files,
    payload,
    make_report,
    corrupt_year_partition,
)
from tests.comparing import assert_matches_sql, assert_rows


def test_county_panel_is_overwritten_and_partitioned_by_year(spark, tmp_path, output):
    for year in (2008, 2018):
        source = append_source_rows(
            tmp_path / str(year), county_rows=[make_county_row("01001", year, 10)]
        )
        panel_df = current_county_panel(spark, source, output)
    assert_rows(panel_df.select("data_year", "percent_uninsured"), [(2018, 0.1)])
    assert [path.name for path in (output / "county_panel").glob("*=*")] == [
        "data_year=2018"
    ]


class TestMergingARelease:
    MERGED = [
        ("01001", None, "updated"),
        ("01002", 0.1, "kept"),
        ("01003", 0.1, "kept"),
        ("01004", 0.3, "inserted"),
    ]

    @pytest.fixture
    def merge(self, spark, source, output):
        existing_rows = [
            make_county_row(f"0100{n}", 2018, 10, fetched_at=day(n)) for n in (1, 2, 3)
        ]
        release = [
            ["GEOID", "time", "PCTUI_PT"],
            ["01001", "2018", "N/A"],
            ["01002", "2018", "20"],
            ["01004", "2018", "20"],
            ["01004", "2018", "30"],
            [None, "2018", "40"],
            ["01005", "soon", "50"],
        ]
        responses = [
            payload("county", release, fetched_at=day(2)),
            payload("county", {}),
        ]
        append_source_rows(source, county_rows=existing_rows, api_payloads=responses)
        columns = ["geoid", "percent_uninsured", "action"]
        return lambda: upsert_county_release(spark, source, output).select(*columns)

    def test_upsert_updates_only_older_rows_and_is_idempotent(
        self, spark, merge, output
    ):
        assert_rows(merge(), self.MERGED)
        rejected_df = spark.read.parquet(str(output / "set_aside")).select(
            "pctui_pt", "problem"
        )
        assert_rows(
            rejected_df, [("40", "no key"), ("50", "no key"), (None, "malformed")]
        )

        files_before = snapshot_files(output / "county_rates")
        assert_rows(merge(), self.MERGED)
        assert snapshot_files(output / "county_rates") == files_before

    def test_upsert_recovers_from_partial_write(self, merge, output):
        merge()
        increment_dir = output / "county_rates" / "increment=1"
        (increment_dir / "_SUCCESS").unlink()
        next(increment_dir.rglob("*.parquet")).write_text("made up, as if cut off")
        assert_rows(merge(), self.MERGED)


@pytest.mark.parametrize(
    "reloaded", [[("South", 2019, 0.25, "reloaded")], []], ids=["some", "none"]
)
def test_reload_overwrites_only_target_year_partition(spark, source, output, reloaded):
    existing_rows = [
        {"location": "North", "data_year": year, "employer": "0.5"}
        for year in (2018, 2019)
    ]
    records = [COVERAGE_HEADER, *([row[0], row[2]] for row in reloaded)]
    append_source_rows(
        source,
        coverage_rows=existing_rows,
        report_files=[make_report("coverage_by_state_2019.csv", records)],
    )

    other_year_snapshots = []
    for _ in range(2):
        panel_df = replace_coverage_year(spark, source, output).drop(
            "medicaid", "uninsured"
        )
        assert_rows(panel_df, [("North", 2018, 0.5, "stored"), *reloaded])
        other_year_snapshots.append(
            snapshot_files(output / "coverage_panel" / "data_year=2018")
        )
    assert other_year_snapshots[0] == other_year_snapshots[1] != {}


def test_revision_history_matches_sql_when_hot_keys_are_split(spark, source):
    hot_key_rows = [
        make_county_row("01001", 2018, i // 3 % 2 or None, fetched_at=day(i // 2))
        for i in range(600)
    ]
    append_source_rows(
        source, county_rows=[*hot_key_rows, make_county_row("01002", 2018, 5)]
    )
    versions_df = build_estimate_versions(
        read_table(spark, source, COUNTY_ROWS), max_rows=40
    )
    assert (
        assert_matches_sql(
            versions_df, source, load_statement("county_revision_history")
        )
        > 100
    )


def test_upsert_reads_only_affected_year_partition(spark, source, output):
    existing_rows = [make_county_row("01001", year, 10) for year in (2008, 2018)]
    upsert_county_release(
        spark,
        append_source_rows(source, county_rows=existing_rows, api_payloads=[]),
        output,
    )
    corrupt_year_partition(output, 2008)
    release = [["GEOID", "time", "PCTUI_PT"], ["01001", "2018", "20"]]
    append_source_rows(
        source, api_payloads=[payload("county", release, fetched_at=day(1))]
    )
    merged_df = upsert_county_release(spark, source, output).filter("data_year = 2018")
    assert_rows(merged_df.select("percent_uninsured", "action"), [(0.2, "updated")])
