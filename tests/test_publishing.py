import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import StructType

from statpanel import domain
from statpanel.publishing import charts, feeds, jobs
from statpanel.publishing.charts import Chart, get_required_feeds, get_published_charts
from statpanel.publishing.feeds import decode_feeds, make_document_loader
from statpanel.storage.csv import read_csv
from tests.building import append_source_rows, snapshot_files, payload, make_report
from tests.comparing import assert_rows
from tests.downloads import make_complete_download, save_as_files

ADULTS, CHILDREN, TOTAL = domain.AGE_GROUP_HEADERS.values()
NATIONAL_BY_AGE = [(2008, ADULTS, 2e6), (2008, CHILDREN, None), (2008, TOTAL, 2.5e6)]
NATIONAL_SHARES = [
    ("Medicaid", 0.25, 1),
    ("Employer", 0.5, 2),
    ("Other", 0.125, 3),
    ("Uninsured", 0.125, 4),
]

# Hand-calculated rows expected from the test download, excluding batch_id.
EXPECTED = {
    "group_snapshot": [
        ("New Mexico", "NM", None, 0.062, "1", domain.WHITE, 2018, "35", "White")
    ],
    "overall_trend": [
        ("New Mexico", "NM", 300, 0.235, "0", domain.ALL_RACES, 2008, "35", 1),
        ("New Mexico", "NM", 150, 0.111, "0", domain.ALL_RACES, 2018, "35", 1),
        ("Northland", "NL", 90, 0.09, "0", domain.ALL_RACES, 2018, "01", 0),
    ],
    "county_snapshot": [
        ("Lake County, NL", "01001", "NL", 0.08, 2018, "01", "001"),
        (None,) * 7,
    ],
    "coverage_by_state": [
        ("New Mexico", 0.5, 0.25, 0.0625, year, None, "Yes", "New Mexico", "35")
        for year in (2008, 2018)
    ],
    "coverage_national": [
        (year, *share) for year in range(2008, 2020) for share in NATIONAL_SHARES
    ],
    "rate_by_income_band": [
        ("Northland", band, rate, "0", "01")
        for band, rate in zip(
            domain.INCOME_BAND_HEADERS.values(), [0.4, 0.3, None, 0.1]
        )
    ],
    "enrollment_rate_by_age": NATIONAL_BY_AGE,
    "enrollment_count_by_age": [(2008, ADULTS, 2e6, 2.0), (2008, CHILDREN, None, None)],
    "uninsured_rate_by_age": NATIONAL_BY_AGE,
    "eligibility_history": [("Northland", 1.25, 2009), ("Northland", 1.5, 2010)],
}


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    """Publish all charts from raw files, including a truncated response; return the output path."""
    source = tmp_path_factory.mktemp("files")
    output = tmp_path_factory.mktemp("published")
    save_as_files(source)
    (source / "race_2017.json").write_text('[["NAME"')
    jobs.publish_chart_tables(spark, source, output)
    return output


@pytest.mark.parametrize("chart", get_published_charts(), ids=lambda chart: chart.name)
def test_full_run_writes_each_table(spark, published, chart):
    actual_df = read_csv(spark, str(published / chart.name), chart.schema)
    assert_rows(actual_df.drop("batch_id"), EXPECTED[chart.name])
    headers = {
        part.read_text().partition("\n")[0]
        for part in (published / chart.name).glob("*.csv")
    }
    assert headers == {",".join(actual_df.columns)}


def test_full_run_reports_malformed_inputs_and_invalid_cells(spark, published):
    findings_df = spark.read.parquet(
        str(published / "findings" / "publish_chart_tables")
    )
    assert_rows(
        findings_df.select("input_name", "row_no", "problem", "column_name", "text"),
        [
            ("race", 0, "malformed", None, '[["NAME"'),
            ("race", 3, "junk cell", "nui_pt", "1,204"),
        ],
    )


def test_chart_tables_match_declared_schemas(spark, source, tmp_path):
    static_charts = [
        chart for chart in vars(charts).values() if isinstance(chart, Chart)
    ]
    all_charts = [*get_published_charts(), *static_charts]
    loader = make_document_loader(
        spark, append_source_rows(source, **make_complete_download())
    )
    decoded = decode_feeds(
        spark, loader, get_required_feeds(all_charts), str(tmp_path / "decoded")
    )
    for chart in all_charts:
        expected_schema = StructType.fromDDL(chart.schema)
        assert (
            chart.build(decoded).schema.simpleString() == expected_schema.simpleString()
        )


def test_cell_scope_preserves_other_columns(spark, source):
    append_source_rows(source, **make_complete_download())
    county_df = jobs.county_snapshot(spark, source, scope="cell")
    assert_rows(
        county_df.select("geoid", "percent_uninsured"),
        [("01001", 0.08), ("01003", None)],
    )
    state_df = jobs.coverage_by_state(spark, source, scope="cell").filter("year = 2018")
    assert_rows(
        state_df.select("location", "other"),
        [("New Mexico", None), ("Northland", 0.25)],
    )


def test_rerun_overwrites_output_and_failed_run_preserves_it(spark, source, output):
    append_source_rows(source, **make_complete_download())
    summary_rows = jobs.publish_chart_tables(spark, source, output).collect()
    assert_rows(jobs.publish_chart_tables(spark, source, output), summary_rows)

    files_before = snapshot_files(output)
    (source / "report_files.parquet" / "damaged.parquet").write_text(
        "made up, and no Parquet"
    )
    with pytest.raises(Py4JJavaError):
        jobs.publish_chart_tables(spark, source, output)
    assert snapshot_files(output) == files_before


def test_empty_source_directory_raises_without_writing_output(spark, tmp_path, output):
    with pytest.raises(FileNotFoundError):
        jobs.overall_trend(spark, tmp_path, output)
    assert not output.exists()


def test_reports_invalid_cells_and_missing_variables_in_unused_data(
    spark, source, output
):
    race_rows = [
        ["NAME", "STABREV", "PCTUI_PT", "RACECAT", "RACE_DESC", "time", "state"],
        ["North", "NO", "9.5", "2", domain.BLACK, "2,018", "01"],
        ["North", "NO", "9.5%", "3", domain.OTHER_RACES, "2011", "01"],
    ]
    age_rows = [
        ["Location", *(f"2008__{x}" for x in (ADULTS, CHILDREN, TOTAL))],
        ["North", 1, "n/a"],
    ]
    reports = [make_report(domain.AGE_FILES[0], age_rows)]
    append_source_rows(
        source, api_payloads=[payload("race", race_rows)], report_files=reports
    )
    assert_rows(jobs.publish_chart_tables(spark, source, output), [])
    findings_df = spark.read.parquet(str(output / "findings" / "publish_chart_tables"))
    assert_rows(
        findings_df.select("row_no", "problem", "column_name", "text"),
        [
            (0, "lacks NUI_PT", None, None),
            (1, "junk cell", "time", "2,018"),
            (2, "junk cell", "pctui_pt", "9.5%"),
            (1, "junk cell", "children", "n/a"),
        ],
    )


def test_run_scans_each_table_once_and_pushes_down_county_year_filter(
    spark, source, monkeypatch, capsys
):
    original_store_table = feeds.store_table

    def explain_and_store(df, *args, **kwargs):
        df.explain("formatted")
        return original_store_table(df, *args, **kwargs)

    monkeypatch.setattr(feeds, "store_table", explain_and_store)
    jobs.publish_chart_tables(
        spark, append_source_rows(source, **make_complete_download())
    )
    plans = capsys.readouterr().out
    assert (plans.count("content:string"), plans.count("body:string")) == (1, 1)
    jobs.county_snapshot(spark, source)
    assert "EqualTo(request_year,2018)" in capsys.readouterr().out


def test_editions_are_isolated_and_default_to_standard_edition(spark, source, output):
    append_source_rows(source, **make_complete_download())
    default_summary_df = jobs.publish_editions(spark, source, output)
    counts_df = default_summary_df.select("edition", "table_name", "n_rows")
    assert_rows(counts_df, [(2018, name, len(rows)) for name, rows in EXPECTED.items()])
    files_before = snapshot_files(output / "2018")

    custom_summary_df = jobs.publish_editions(
        spark, source, output, [2009], highlights=["Isle", "Northland"]
    )
    filtered_df = custom_summary_df.filter("table_name RLIKE 'snapshot|trend|coverage'")
    assert_rows(
        filtered_df.select("table_name", "n_rows", "highlight_sum"),
        [
            ("overall_trend", 3, 2),
            ("coverage_by_state", 2, None),
            ("coverage_national", 12, None),
        ],
    )
    assert snapshot_files(output / "2018") == files_before
