"""Cell-level and row-level data quality checks for the landed tables."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, least, lit

from statpanel.domain import INCOME_BANDS, MEASURE_TYPES, POLICY_COUNTS, SHARES
from statpanel.functions.cells import (
    is_censored,
    is_missing,
    plain_decimal,
    parse_integer,
)
from statpanel.functions.columns import matching_labels
from statpanel.operators import cast_numeric, melt, union_by_name
from statpanel.session import run_concurrently, create_small_df
from statpanel.sources import tables
from statpanel.sources.tables import COUNTY_ROWS, WIDE_TABLE_IDS, read_table
from statpanel.storage import files
from statpanel.storage.parquet import store_table, write_table
from statpanel.storage.workspace import resolve_output_folder

MEASURE_COLUMNS = {
    tables.COUNTY_ROWS: tuple(MEASURE_TYPES),
    tables.RACE_ROWS: tuple(MEASURE_TYPES),
    tables.POLICY_ROWS: POLICY_COUNTS,
    tables.COVERAGE_ROWS: (*SHARES, "total"),
    tables.INCOME_ROWS: (*INCOME_BANDS, "total"),
}


def _read_measure_cells(spark: SparkSession, source: str) -> DataFrame:
    """Unpivot all measure columns into one row per cell.

    Each column also gets a placeholder row with ``counted`` set to false, so that columns of empty
    tables still appear in the profile.
    """
    cell_dfs, placeholders = [], []
    for table_name in (*MEASURE_COLUMNS, *WIDE_TABLE_IDS):
        df = read_table(spark, source, table_name)
        measures = MEASURE_COLUMNS.get(table_name) or [
            c for c in df.columns if c not in WIDE_TABLE_IDS[table_name]
        ]
        tagged_df = df.withColumns(
            {"table_name": lit(table_name), "counted": lit(True)}
        )
        cell_dfs.append(
            melt(tagged_df, ["table_name", "counted"], measures, "column_name", "cell")
        )
        placeholders += [(table_name, measure, False) for measure in measures]
    schema = "table_name string, column_name string, counted boolean"
    return union_by_name([*cell_dfs, create_small_df(spark, placeholders, schema)])


def cell_quality_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return each measure's range and its numeric, missing, censored and malformed cell counts."""
    profile_df = (
        _read_measure_cells(spark, source)
        .withColumn("value", plain_decimal("cell"))
        .groupBy("table_name", "column_name")
        .agg(
            count_if("counted").alias("n_cells"),
            count("value").alias("n_number"),
            count_if(col("counted") & is_missing("cell")).alias("n_missing"),
            count_if(is_censored("cell")).alias("n_censored"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    count_cols = ["n_number", "n_missing", "n_censored"]
    malformed_count_expr = f"n_cells - ({' + '.join(count_cols)}) AS n_junk"
    return profile_df.selectExpr(
        "table_name",
        "column_name",
        *count_cols,
        malformed_count_expr,
        "min_value",
        "max_value",
    )


def _build_county_checks() -> dict[str, Column]:
    """Map each failure reason to a non-null condition that is true when a county row passes."""

    def is_valid_or_missing(col_name: str, is_valid: Column) -> Column:
        return coalesce(is_valid, is_missing(col_name))

    return {
        "geoid": expr("geoid <=> concat(state, county)"),
        "name": expr("coalesce(trim(name), '') != ''"),
        "count": is_valid_or_missing("nui_pt", parse_integer("nui_pt") >= 0),
        "rate": is_valid_or_missing(
            "pctui_pt", plain_decimal("pctui_pt").between(0, 100)
        ),
    }


def validate_county_rows(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Split the landed county rows into accepted and quarantined rows; return each failed check.

    A row fails if its geoid differs from its concatenated state and county codes, its name is
    blank, its count is not a non-negative integer, or its rate is not a number from 0 to 100.
    Missing counts and rates are allowed. Valid rows are cast and written to ``accepted``; invalid
    rows are written to ``quarantine`` with their raw values and failure reasons.
    """
    output = resolve_output_folder(spark, output)
    county_df = read_table(spark, source, COUNTY_ROWS)
    checks = _build_county_checks()
    is_valid = least(*checks.values())
    reasons = matching_labels({reason: ~passed for reason, passed in checks.items()})

    valid_df = cast_numeric(county_df.filter(is_valid).distinct(), MEASURE_TYPES)
    invalid_df = county_df.filter(~is_valid).distinct().withColumn("reasons", reasons)
    quarantined_df, _ = run_concurrently(
        spark,
        [
            partial(store_table, invalid_df, files.join(output, "quarantine")),
            partial(write_table, valid_df, files.join(output, "accepted")),
        ],
    )
    return quarantined_df.selectExpr(
        "row_id", "explode(reasons) AS reason", "geoid", "data_year"
    )
