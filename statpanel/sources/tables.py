"""Raw Parquet landing tables. A *source* is a folder that holds them as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from statpanel.storage import files

PAYLOADS = "api_payloads"
REPORTS = "report_files"
COUNTY_ROWS = "county_rows"
RACE_ROWS = "race_rows"
RACE_COUNT_ROWS = "race_count_rows"
POLICY_ROWS = "policy_rows"
COVERAGE_ROWS = "coverage_rows"
INCOME_ROWS = "income_rows"
AGE_ROWS = "age_rows"
LIMIT_ROWS = "limit_rows"

SCHEMAS = {
    PAYLOADS: """
        payload_id bigint, batch_id bigint, dataset string, request_year int,
        fetched_at timestamp_ntz, http_status int, body string
    """,
    REPORTS: """
        file_id bigint, batch_id bigint, file_name string, fetched_at timestamp_ntz, content string
    """,
    COUNTY_ROWS: """
        row_id bigint, name string, geoid string, stabrev string, nui_pt string, pctui_pt string,
        data_year int, state string, county string, fetched_at timestamp_ntz,
        loaded_at timestamp_ntz
    """,
    RACE_ROWS: """
        row_id bigint, name string, stabrev string, nui_pt string, pctui_pt string, racecat string,
        race_desc string, data_year int, state string, fetched_at timestamp_ntz
    """,
    POLICY_ROWS: """
        row_id bigint, location string, expanded_medicaid string, total_medicaid_enrollment string,
        expansion_enrollment string, enrollment_newly_eligible string,
        enrollment_not_newly_eligible string, fetched_at timestamp_ntz
    """,
    COVERAGE_ROWS: """
        row_id bigint, location string, data_year int, employer string, non_group string,
        medicaid string, medicare string, military string, uninsured string, total string,
        footnotes string, fetched_at timestamp_ntz
    """,
    INCOME_ROWS: """
        row_id bigint, location string, under_100 string, from_100_to_199 string,
        from_200_to_399 string, from_400 string, total string, footnotes string,
        fetched_at timestamp_ntz
    """,
}
SCHEMAS[RACE_COUNT_ROWS] = SCHEMAS[RACE_ROWS]

# These wide tables gain columns every period, so their schemas are inferred from the files. Only
# the non-measure columns are listed here.
WIDE_TABLE_IDS = {
    AGE_ROWS: ("row_id", "report", "location", "fetched_at"),
    LIMIT_ROWS: ("row_id", "location", "footnotes", "fetched_at"),
}


def get_table_path(source: str, table_name: str) -> str:
    """Return the path of a table within a source folder."""
    return files.join(source, f"{table_name}.parquet")


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read a landing table without filtering or transforming it."""
    reader = (
        spark.read
        if table_name in WIDE_TABLE_IDS
        else spark.read.schema(SCHEMAS[table_name])
    )
    return reader.parquet(get_table_path(source, table_name))
