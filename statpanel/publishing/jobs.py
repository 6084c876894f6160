"""Jobs that publish a single chart table or all ten.

Every job reads the responses and reports in ``source``, as tables or as plain files, and writes
into ``output``:

* ``<table>/``, a CSV folder with a header, overwriting any previous output;
* ``findings/<job>/``, which holds quarantined documents with their rejection reasons, along with
  documents that have missing columns and malformed numeric cells.

Pass a ``ChartConfig`` to override the default years, race groups or highlighted states named below.

A corrupt or missing input drops only the rows that depend on it. All inputs are read and decoded
before the first write, so a failure at that stage leaves the previous output unchanged.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from statpanel.domain import BLACK, OTHER_RACES
from statpanel.operators import union_by_name
from statpanel.operators.cleaning import Scope
from statpanel.publishing import charts
from statpanel.publishing.charts import (
    DEFAULT_CHART_CONFIG,
    Chart,
    ChartConfig,
    get_required_feeds,
    get_published_charts,
)
from statpanel.publishing.feeds import DecodedFeeds, decode_feeds, make_document_loader
from statpanel.session import run_concurrently
from statpanel.storage import files
from statpanel.storage.csv import read_csv, write_csv
from statpanel.storage.workspace import (
    resolve_output_folder,
    scratch_folder,
    new_work_folder,
)


def publish_chart_tables(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    edition: ChartConfig = DEFAULT_CHART_CONFIG,
) -> DataFrame:
    """Publish all ten chart tables from the saved responses and report exports.

    Returns a summary computed from the written files: the row count and the count and sum of the
    table's measure, per table and batch.
    """
    output = resolve_output_folder(spark, output)
    chart_specs = get_published_charts(edition)
    with scratch_folder(spark) as scratch:
        _publish(spark, source, {output: chart_specs}, "publish_chart_tables", scratch)
    return _summarize_published_tables(spark, output, chart_specs).drop("highlight_sum")


def publish_editions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    years: Sequence[int] = (DEFAULT_CHART_CONFIG.year,),
    base_year: int = DEFAULT_CHART_CONFIG.base_year,
    groups: Sequence[str] = DEFAULT_CHART_CONFIG.groups,
    highlights: Sequence[str] = DEFAULT_CHART_CONFIG.highlights,
) -> DataFrame:
    """Publish an edition of the ten chart tables for each given year, decoding the inputs once.

    Each edition is written to its year's folder without affecting the others, so later runs can add
    editions with different groups or highlights. Returns the combined summaries, including the sum
    of the trend table's highlight codes.
    """
    output = resolve_output_folder(spark, output)
    folders_by_year = {year: files.join(output, str(year)) for year in years}
    charts_by_folder = {
        folder: get_published_charts(ChartConfig(year, base_year, groups, highlights))
        for year, folder in folders_by_year.items()
    }
    with scratch_folder(spark) as scratch:
        _publish(spark, source, charts_by_folder, "publish_chart_tables", scratch)
    return union_by_name(
        _summarize_published_tables(spark, folder, charts_by_folder[folder]).select(
            lit(year).alias("edition"), "*"
        )
        for year, folder in folders_by_year.items()
    )


def publish_minority_editions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish 2017 and 2019 editions for the Black and other groups, highlighting Massachusetts."""
    config_overrides = {
        "groups": (BLACK, OTHER_RACES),
        "highlights": ("Massachusetts",),
    }
    return publish_editions(spark, source, output, (2017, 2019), **config_overrides)


def publish_chart(
    spark: SparkSession, source: str, output: str | None, chart: Chart
) -> DataFrame:
    """Publish one table and return its typed rows."""
    charts_by_folder = {resolve_output_folder(spark, output): [chart]}
    return chart.build(
        _publish(spark, source, charts_by_folder, chart.name, new_work_folder(spark))
    )


def _publish(
    spark: SparkSession,
    source: str,
    charts_by_folder: Mapping[str, Sequence[Chart]],
    job_name: str,
    scratch: str,
) -> DecodedFeeds:
    """Decode the feeds required by all charts, then write each folder's charts and findings."""
    all_charts = [
        chart for chart_specs in charts_by_folder.values() for chart in chart_specs
    ]
    required_feeds = get_required_feeds(all_charts)
    load_documents = make_document_loader(
        spark, source, (feed.layout.kind for feed in required_feeds)
    )
    decoded = decode_feeds(spark, load_documents, required_feeds, scratch)
    lookup = charts.shared_lookup(all_charts, decoded, scratch)
    write_tasks = []
    for folder, chart_specs in charts_by_folder.items():
        findings_path = files.join(folder, "findings", job_name)
        write_tasks.append(
            partial(
                decoded.write_findings, get_required_feeds(chart_specs), findings_path
            )
        )
        for chart in chart_specs:
            chart_df = chart.build(decoded, lookup)
            write_tasks.append(
                partial(write_csv, chart_df, files.join(folder, chart.name))
            )
    run_concurrently(spark, write_tasks)
    return decoded


def _summarize_published_tables(
    spark: SparkSession, folder: str, chart_specs: Sequence[Chart]
) -> DataFrame:
    published_df = union_by_name(
        read_csv(spark, files.join(folder, chart.name), chart.schema).selectExpr(
            f"'{chart.name}' AS table_name",
            "batch_id",
            f"{chart.measure} AS value",
            "highlight" if chart.name == "overall_trend" else "int(NULL) AS highlight",
        )
        for chart in chart_specs
    )
    return published_df.groupBy("table_name", "batch_id").agg(
        count("*").alias("n_rows"),
        count("value").alias("n_values"),
        F.sum("value").alias("value_sum"),
        F.sum("highlight").alias("highlight_sum"),
    )


def group_snapshot(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    edition: ChartConfig = DEFAULT_CHART_CONFIG,
) -> DataFrame:
    """Publish the 2018 uninsured count and rate per state for the White and Black groups."""
    return publish_chart(spark, source, output, charts.group_snapshot(edition))


def overall_trend(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    edition: ChartConfig = DEFAULT_CHART_CONFIG,
) -> DataFrame:
    """Publish the uninsured count and rate per state and year, with two states highlighted."""
    return publish_chart(spark, source, output, charts.overall_trend(edition))


def county_snapshot(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    scope: Scope = "row",
    edition: ChartConfig = DEFAULT_CHART_CONFIG,
) -> DataFrame:
    """Publish the 2018 uninsured rate per county.

    An unavailable estimate nulls out its whole row or, with the ``cell`` scope, only the rate.
    """
    return publish_chart(spark, source, output, charts.county_snapshot(edition, scope))


def age_estimates(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the uninsured count and percentage per state, year and age category."""
    return publish_chart(spark, source, output, charts.AGE_ESTIMATES)


def policy_dimension(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish each state's expansion flag and zero-filled enrollment counts."""
    return publish_chart(spark, source, output, charts.POLICY_DIMENSION)


def coverage_by_state(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    scope: Scope = "row",
    edition: ChartConfig = DEFAULT_CHART_CONFIG,
) -> DataFrame:
    """Publish the coverage shares per state in 2008 and 2018, with expansion flag and state code.

    A censored military share drops its row or, with the ``cell`` scope, is treated as 0.
    """
    return publish_chart(
        spark, source, output, charts.coverage_by_state(edition, scope)
    )


def coverage_national(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    scope: Scope = "row",
    edition: ChartConfig = DEFAULT_CHART_CONFIG,
) -> DataFrame:
    """Publish the national share per year and source of coverage, with a display order.

    A censored military share drops its year or, with the ``cell`` scope, is treated as 0.
    """
    return publish_chart(
        spark, source, output, charts.coverage_national(edition, scope)
    )


def rate_by_income_band(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the uninsured rate per state and poverty-level band, with flag and state code."""
    return publish_chart(spark, source, output, charts.RATE_BY_INCOME_BAND)


def enrollment_rate_by_age(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the national Medicaid rate per year for adults, children and both."""
    return publish_chart(spark, source, output, charts.ENROLLMENT_RATE_BY_AGE)


def enrollment_count_by_age(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the national Medicaid enrollment count per year for adults and children."""
    return publish_chart(spark, source, output, charts.ENROLLMENT_COUNT_BY_AGE)


def uninsured_rate_by_age(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the national uninsured rate per year for adults, children and both."""
    return publish_chart(spark, source, output, charts.UNINSURED_RATE_BY_AGE)


def eligibility_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish parents' Medicaid income limit per state and year, from 2008 on."""
    return publish_chart(spark, source, output, charts.ELIGIBILITY_HISTORY)


def state_age_panel(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish all three age reports as a state panel with a column per age group."""
    return publish_chart(spark, source, output, charts.STATE_AGE_PANEL)
