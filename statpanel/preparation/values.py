"""Clean values in the landing tables and add derived columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from statpanel.domain import MEASURE_TYPES, OTHER_SHARES, POLICY_COUNTS, SHARES
from statpanel.operators import (
    case_map,
    cast_numeric,
    fill_missing,
    replace_censored,
    rescale,
    sentinel_to_null,
    split_to_columns,
    string_prefix,
)
from statpanel.plans.coverage import with_other_share
from statpanel.plans.estimates import HIGHLIGHT_CODES, SHORT_LABEL_LENGTH
from statpanel.sources.tables import (
    COUNTY_ROWS,
    COVERAGE_ROWS,
    POLICY_ROWS,
    RACE_ROWS,
    read_table,
)

SCOPES = ("cell", "row")
SCOPED_KEY = ("scope", "row_id")


def typed_county_measures(
    spark: SparkSession, source: str, strict: bool = False
) -> DataFrame:
    """Cast county counts and rates to numeric types, distinguishing missing and malformed values.

    Both become null. Columns with malformed values are listed in ``bad_columns``, or fail the job
    if ``strict`` is set.
    """
    measures_df = read_table(spark, source, COUNTY_ROWS).select(
        "row_id", *MEASURE_TYPES
    )
    return cast_numeric(measures_df, MEASURE_TYPES, strict, bad_col="bad_columns")


def blanked_county_rates(spark: SparkSession, source: str) -> DataFrame:
    """Replace unavailable county rates with null, once at cell scope and once at row scope."""
    columns = ["row_id", "name", "geoid", "nui_pt", "pctui_pt", "data_year", "state"]
    counties_df = _explode_scopes(
        read_table(spark, source, COUNTY_ROWS).select(*columns)
    )
    return sentinel_to_null(
        counties_df, "pctui_pt", scope=col("scope"), keep=SCOPED_KEY
    )


def uncensored_shares(spark: SparkSession, source: str) -> DataFrame:
    """Replace censored military shares with 0, once per scope (cell and row), and add ``other``."""
    id_cols = ["row_id", "location", "data_year"]
    coverage_df = _explode_scopes(
        read_table(spark, source, COVERAGE_ROWS).select(*id_cols, *SHARES)
    )
    cleaned_df = replace_censored(
        coverage_df, "military", scope=col("scope"), keep=SCOPED_KEY
    )
    share_cols = ["employer", "medicaid", "military", "uninsured", "other"]
    return with_other_share(cleaned_df).select("scope", *id_cols, *share_cols)


def zero_filled_policy(spark: SparkSession, source: str) -> DataFrame:
    """Cast enrollment counts and fill missing values with 0 (no expansion means no enrollees)."""
    policy_df = read_table(spark, source, POLICY_ROWS)
    return fill_missing(cast_numeric(policy_df, dict.fromkeys(POLICY_COUNTS, "bigint")))


def rescaled_estimates(spark: SparkSession, source: str) -> DataFrame:
    """Rescale the state estimates to chart units: rates as fractions, counts in millions."""
    measures_df = read_table(spark, source, RACE_ROWS).select("row_id", *MEASURE_TYPES)
    rescaled_df = rescale(
        cast_numeric(measures_df, MEASURE_TYPES), "pctui_pt", 100, "percent_uninsured"
    )
    return rescale(rescaled_df, "nui_pt", 1_000_000, "millions_uninsured")


def other_coverage_share(spark: SparkSession, source: str) -> DataFrame:
    """Sum the three minor coverage shares into ``other``, which is null if any is missing."""
    coverage_df = with_other_share(read_table(spark, source, COVERAGE_ROWS))
    return coverage_df.select("row_id", "location", "data_year", *OTHER_SHARES, "other")


def highlighted_states(spark: SparkSession, source: str) -> DataFrame:
    """Map the trend chart's two highlighted states to codes 1 and 2, and all others to 0."""
    states_df = read_table(spark, source, RACE_ROWS).select("row_id", "name")
    return case_map(states_df, "name", HIGHLIGHT_CODES, 0, "highlight")


def short_race_labels(spark: SparkSession, source: str) -> DataFrame:
    """Add the five-character race group label used in chart legends."""
    race_df = read_table(spark, source, RACE_ROWS).select("row_id", "race_desc")
    return string_prefix(race_df, "race_desc", SHORT_LABEL_LENGTH, "race_cat_short")


def county_name_parts(spark: SparkSession, source: str) -> DataFrame:
    """Split names like ``Lake County, OR`` on the comma into ``county_name`` and ``qualifier``."""
    counties_df = read_table(spark, source, COUNTY_ROWS).select("row_id", "name")
    return split_to_columns(counties_df, "name", ", ", ["county_name", "qualifier"])


def _explode_scopes(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``scope``, using a single scan."""
    return df.select(explode(lit(list(SCOPES))).alias("scope"), "*")
