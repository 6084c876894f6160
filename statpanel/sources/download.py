"""Send a DataFrame of requests from the executors and record every attempt."""

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from http import HTTPStatus
from http.client import HTTPException
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

REQUEST_KEY = ("batch_id", "dataset", "request_year")

_ATTEMPT_SCHEMA = pa.schema(
    {
        "batch_id": pa.int64(),
        "dataset": pa.string(),
        "request_year": pa.int32(),
        "attempt": pa.int32(),
        "fetched_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)

# Any other 4xx status means the request itself is invalid, so it is not retried.
_RETRYABLE_CLIENT_ERRORS = (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)


class Response(NamedTuple):
    """An HTTP response; ``status`` is None if no response was received."""

    status: int | None
    body: str | None


# Takes the request row, the 0-based attempt number and the timeout in seconds. Returns None if no
# further attempt can be made.
Sender = Callable[[Mapping[str, Any], int, float], Response | None]


@dataclass(frozen=True)
class FetchPolicy:
    """Retry, timeout and concurrency settings for requests."""

    max_attempts: int = 4
    timeout_seconds: float = 60.0
    first_wait_seconds: float = 1.0
    connections: int = 8

    def __post_init__(self) -> None:
        if self.max_attempts < 1 or self.connections < 1:
            raise ValueError(
                f"at least one attempt and one connection are needed: {self}"
            )


DEFAULT_POLICY = FetchPolicy()


def http_get(request: Mapping[str, Any], attempt: int, timeout: float) -> Response:
    """Fetch the request's ``url`` once. A ``file:`` URL has no status and is treated as 200."""
    try:
        try:
            response = urllib.request.urlopen(request["url"], timeout=timeout)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return Response(
                response.status or 200,
                response.read().decode("utf-8", errors="replace"),
            )
    except (OSError, HTTPException):
        return Response(None, None)


def _is_json_table(body: str | None) -> bool:
    try:
        rows = json.loads(body or "")
    except (ValueError, RecursionError):
        return False
    if not (
        isinstance(rows, list) and rows and all(isinstance(row, list) for row in rows)
    ):
        return False
    return all(cell is None or isinstance(cell, str) for row in rows for cell in row)


def is_terminal_response(response: Response) -> bool:
    """Return whether the response is a 200 with a valid JSON table, or a non-retryable 4xx."""
    status = response.status
    if status == HTTPStatus.OK:
        return _is_json_table(response.body)
    return (
        status is not None
        and 400 <= status < 500
        and status not in _RETRYABLE_CLIENT_ERRORS
    )


def send_with_retries(
    request: Mapping[str, Any], send: Sender, policy: FetchPolicy
) -> Iterator[Response]:
    """Yield each attempt's response, retrying non-terminal ones with exponential backoff."""
    for attempt in range(policy.max_attempts):
        if attempt:
            time.sleep(policy.first_wait_seconds * 2 ** (attempt - 1))
        response = send(request, attempt, policy.timeout_seconds)
        if response is None:
            return
        yield response
        if is_terminal_response(response):
            return


def download(
    requests_df: DataFrame,
    policy: FetchPolicy = DEFAULT_POLICY,
    send: Sender = http_get,
) -> DataFrame:
    """Send the requests and return one row per attempt, in the response table's schema.

    ``requests_df`` needs ``batch_id``, ``dataset``, ``request_year`` and any columns ``send``
    reads. Every evaluation resends the requests, so write the result once and read it back.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for request in (row for batch in batches for row in batch.to_pylist()):
            records = [
                {
                    **{key: request[key] for key in REQUEST_KEY},
                    "attempt": attempt,
                    "fetched_at": datetime.now(timezone.utc).replace(tzinfo=None),
                    "http_status": response.status,
                    "body": response.body,
                }
                for attempt, response in enumerate(
                    send_with_retries(request, send, policy)
                )
            ]
            yield pa.RecordBatch.from_pylist(records, _ATTEMPT_SCHEMA)

    schema = from_arrow_schema(_ATTEMPT_SCHEMA, prefer_timestamp_ntz=True)
    attempts_df = requests_df.repartition(policy.connections).mapInArrow(
        fetch_partition, schema
    )
    payload_id = xxhash64(*REQUEST_KEY, "attempt", "fetched_at").alias("payload_id")
    return attempts_df.select(
        payload_id, *REQUEST_KEY, "fetched_at", "http_status", "body"
    )
