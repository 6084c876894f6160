"""Read estimates from the statistics API or from saved API responses."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import urlencode

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from statpanel.domain import ESTIMATE_YEARS, SNAPSHOT_YEAR
from statpanel.functions.cells import parse_integer
from statpanel.functions.json_table import parse_json_table
from statpanel.operators.combine import with_id_join_hint
from statpanel.session import run_concurrently, create_small_df
from statpanel.sources.decoded import filter_data_rows, string_array_literal
from statpanel.sources.documents import read_payloads, repartition_documents
from statpanel.sources.download import (
    DEFAULT_POLICY,
    REQUEST_KEY,
    FetchPolicy,
    Sender,
    download,
    http_get,
)
from statpanel.sources.payloads import bind_records, payload_problem
from statpanel.sources.tables import PAYLOADS, read_table, get_table_path
from statpanel.storage import files
from statpanel.storage.parquet import materialize, write_table
from statpanel.storage.workspace import checkpoint, resolve_output_folder

# The US Census Bureau's public Small Area Health Insurance Estimates (SAHIE) API.
PUBLIC_ENDPOINT = "https://api.census.gov/data/timeseries/healthins/sahie"

# Columns the API always returns at each geography level, even when not requested.
IMPLICIT_COLUMNS = {"state": ("time", "state"), "county": ("time", "state", "county")}

# Sort key that orders a request's attempts chronologically.
ATTEMPT_ORDER = ("fetched_at", "payload_id")


@dataclass(frozen=True)
class DatasetQuery:
    """API query parameters and the dataset name under which the responses are saved."""

    dataset: str
    variables: Sequence[str]
    geography: str
    years: Sequence[int]

    def __post_init__(self) -> None:
        if self.geography not in IMPLICIT_COLUMNS:
            raise ValueError(
                f"geography must be one of {list(IMPLICIT_COLUMNS)}: {self.geography!r}"
            )

    def url(self, endpoint: str, year: int) -> str:
        """Build the request URL for one year."""
        params = {
            "get": ",".join(self.variables),
            "for": f"{self.geography}:*",
            "time": year,
        }
        return f"{endpoint}{'&' if '?' in endpoint else '?'}{urlencode(params, safe=',:*')}"

    def columns(self) -> dict[str, str]:
        """Map each output column name to its header in the response."""
        return {
            name.lower(): name
            for name in (*self.variables, *IMPLICIT_COLUMNS[self.geography])
        }


_STATE_VARIABLES = ("NAME", "STABREV", "NUI_PT", "PCTUI_PT")

# Queries for a full download. Years are explicit so that reruns send the same requests.
ESTIMATE_QUERIES = (
    DatasetQuery(
        "race", (*_STATE_VARIABLES, "RACECAT", "RACE_DESC"), "state", ESTIMATE_YEARS
    ),
    DatasetQuery(
        "age", (*_STATE_VARIABLES, "AGECAT", "AGE_DESC"), "state", ESTIMATE_YEARS
    ),
    DatasetQuery(
        "county", ("NAME", "GEOID", "STABREV", "PCTUI_PT"), "county", (SNAPSHOT_YEAR,)
    ),
)


def plan_requests(
    spark: SparkSession,
    endpoint: str,
    queries: Iterable[DatasetQuery],
    batch_id: int = 0,
) -> DataFrame:
    """Build a DataFrame with one request per query and year."""
    requests = [
        (batch_id, query.dataset, year, query.url(endpoint, year))
        for query in queries
        for year in query.years
    ]
    schema = "batch_id bigint, dataset string, request_year int, url string"
    return create_small_df(spark, requests, schema)


def summarize_request_outcomes(
    attempts: DataFrame, order_by: Sequence[str] = ATTEMPT_ORDER
) -> DataFrame:
    """Return each request's attempt count, last status and selected ``payload_id``, if any.

    The selected payload is the first valid attempt by ``order_by``. Response bodies are validated
    at read time and are never sorted or shuffled.
    """
    is_valid = col("problem").isNull()
    return attempts.groupBy(*REQUEST_KEY).agg(
        count("*").alias("n_attempts"),
        max_by("http_status", struct(*ATTEMPT_ORDER)).alias("last_status"),
        bool_or(is_valid).alias("answered"),
        min_by("payload_id", when(is_valid, struct(*order_by))).alias("payload_id"),
    )


def _validate_attempts(attempts: DataFrame) -> DataFrame:
    return attempts.withColumn("problem", payload_problem()).drop("body")


def _summarize_outcomes_by_year(attempts: DataFrame, years: Sequence[int]) -> DataFrame:
    """Count all-years attempts toward each requested year, preferring year-specific attempts."""
    requested_years = lit(sorted(set(years)))
    covered_years = when(col("all_years"), requested_years).otherwise(
        array("request_year")
    )
    flagged = _validate_attempts(attempts).withColumn(
        "all_years", isnull("request_year")
    )
    by_year = flagged.withColumn("request_year", explode(covered_years))
    return summarize_request_outcomes(by_year, ("all_years", *ATTEMPT_ORDER))


def _decode_selected_responses(
    attempts: DataFrame, outcomes: DataFrame, query: DatasetQuery
) -> DataFrame:
    """Decode only the selected responses, each with the ``years`` it was selected for."""
    years = collect_list("request_year").alias("years")
    selected = outcomes.filter("answered").groupBy("payload_id").agg(years)
    responses = repartition_documents(attempts).join(
        with_id_join_hint(selected, outcomes.count()), "payload_id"
    )
    null_string = lit(None).cast("string")
    headers = query.columns()
    parsed = responses.withColumns(
        {"records": parse_json_table("body"), "problem": null_string}
    )
    return bind_records(
        parsed.drop("body"), headers, needed=string_array_literal(headers.values())
    )


def scan_stat_api(
    spark: SparkSession,
    endpoint: str,
    output: str | None = None,
    variables: Sequence[str] = ("NAME", "PCTUI_PT"),
    geography: str = "county",
    years: Sequence[int] = (2018, 2019),
    live: bool = False,
    policy: FetchPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Read the given variables, geography and years from the API or its saved responses.

    An HTTP(S) endpoint, or any other URL if ``live`` is set, is fetched on the executors. Any other
    endpoint is read as a source of saved responses, with attempts in chronological order. In both
    cases the first valid attempt per request is used and its values remain strings. Requests with
    no valid attempt are written to ``unanswered``, to distinguish failed downloads from missing
    data. Responses that lack a variable are listed in ``incomplete``.

    State data can also be requested for all years at once. A saved all-years response, filtered by
    ``time``, is the fallback for each requested year that has no valid response of its own.
    """
    by_age = any(name.startswith("AGE") for name in variables)
    dataset = "county" if geography == "county" else "age" if by_age else "race"
    query = DatasetQuery(dataset, variables, geography, years)
    if live or str(endpoint).startswith(("http://", "https://")):
        attempts = checkpoint(download(plan_requests(spark, endpoint, [query]), policy))
    else:
        year_filter = col("request_year").isin(*years)
        if geography == "state":
            year_filter |= isnull("request_year")
        attempts = read_payloads(spark, endpoint).filter(
            (col("dataset") == dataset) & year_filter
        )

    outcomes = checkpoint(_summarize_outcomes_by_year(attempts, years))
    decoded = materialize(_decode_selected_responses(attempts, outcomes, query))
    audits = {
        "unanswered": outcomes.filter("NOT answered").drop("answered", "payload_id"),
        "incomplete": decoded.filter("row_no = 0").select(
            "payload_id", *REQUEST_KEY, "problem"
        ),
    }
    output = resolve_output_folder(spark, output)
    writes = (
        partial(write_table, df, files.join(output, name))
        for name, df in audits.items()
    )
    run_concurrently(spark, writes)

    year = coalesce("request_year", parse_integer("time", "int"))
    rows = filter_data_rows(decoded).filter(array_contains("years", year))
    return rows.select(
        "batch_id", year.alias("request_year"), "row_no", *query.columns()
    )


def save_responses(
    requests: DataFrame,
    output: str,
    policy: FetchPolicy = DEFAULT_POLICY,
    send: Sender = http_get,
) -> DataFrame:
    """Send the requests that have no valid response yet in the response table in ``output``.

    Every attempt is appended to that table. Returns the cumulative outcome of each request.
    """
    spark = requests.sparkSession
    path = get_table_path(output, PAYLOADS)
    # A struct join key is null-safe, so requests with a null year still match.
    join_key = struct(*REQUEST_KEY)
    requests = checkpoint(requests.withColumn("request", join_key))

    def read_saved_outcomes() -> DataFrame:
        outcomes = summarize_request_outcomes(
            _validate_attempts(read_table(spark, output, PAYLOADS))
        )
        return outcomes.drop("payload_id").withColumn("request", join_key)

    pending = requests
    if files.exists(spark, path):
        pending = requests.join(
            read_saved_outcomes().filter("answered"), "request", "left_anti"
        )
    download(pending.drop("request"), policy, send).write.mode("append").parquet(path)
    return read_saved_outcomes().join(requests, "request", "left_semi").drop("request")


def fetch_live_estimates(
    spark: SparkSession,
    endpoint: str = PUBLIC_ENDPOINT,
    output: str | None = None,
    batch_id: int = 0,
    policy: FetchPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Download the race, age and county estimates in parallel, and save every response.

    Each request has a timeout, a status check and a bounded number of retries. Rerunning a batch
    sends only the requests that still lack a valid response. The output folder can serve as the
    source for the publishing jobs. Returns the outcome of each request.
    """
    requests = plan_requests(spark, endpoint, ESTIMATE_QUERIES, batch_id)
    return save_responses(requests, resolve_output_folder(spark, output), policy)
