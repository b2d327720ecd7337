"""Client for the live search API, called from the executors.

Fetching only logs responses, one row per HTTP attempt. Page validation and job extraction are
handled by :mod:`jobstrata.operators.paging`, which processes live and recorded traffic the same way.
"""

import json
import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from jobstrata.operators.paging import MAX_RETRIES, RETRYABLE_STATUSES, build_searches

_ATTEMPT_SCHEMA = pa.schema(
    {
        "run_id": pa.int64(),
        "country": pa.string(),
        "page_cursor": pa.string(),
        "retry": pa.int32(),
        "requested_at": pa.timestamp("us", "UTC"),
        "elapsed_ms": pa.int32(),
        "status": pa.int32(),
        "body": pa.string(),
    }
)


class HttpResponse(NamedTuple):
    """An HTTP response. ``status`` is None after a connection error or a timeout."""

    status: int | None
    body: str | None = None
    retry_after: float | None = None


def http_get(url: str, headers: dict[str, str], timeout: float) -> HttpResponse:
    """Send a GET request, returning failures instead of raising. Headers are not forwarded on redirects."""
    request = Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        with urlopen(request, timeout=timeout) as response:
            return HttpResponse(
                response.status, response.read().decode(errors="replace")
            )
    except HTTPError as error:
        retry_after = error.headers.get("Retry-After", "")
        return HttpResponse(
            error.code, None, float(retry_after) if retry_after.isdecimal() else None
        )
    except (OSError, HTTPException):
        return HttpResponse(None)


@dataclass(frozen=True)
class SearchApi:
    """Client for a paginated job search API with bearer token auth. ``parallel_searches`` limits concurrency."""

    url: str
    token: str = field(repr=False)
    parallel_searches: int = 8
    timeout_seconds: float = 30
    backoff_seconds: float = 1
    transport: Callable[[str, dict[str, str], float], HttpResponse] = http_get

    def __post_init__(self) -> None:
        if not self.token:
            raise ValueError("The search API needs a bearer token")

    def fetch(self, runs_df: DataFrame) -> DataFrame:
        """Return the HTTP attempts for each run's searches. Every action calls the API again, so materialize first."""
        searches_df = build_searches(runs_df).repartition(self.parallel_searches)
        attempts_df = searches_df.mapInArrow(
            self._fetch_batches, from_arrow_schema(_ATTEMPT_SCHEMA)
        )
        # Response IDs must be unique across polls and preserve the order of a request's attempts.
        base_id = F.shiftleft(
            F.xxhash64("run_id", "country", "page_cursor"), MAX_RETRIES.bit_length()
        )
        return attempts_df.select(
            (base_id + F.col("retry")).alias("response_id"), "*"
        ).drop("retry")

    def _fetch_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for search in batch.to_pylist():
                seen_cursors: set[str | None] = set()
                cursor = None
                while (
                    cursor not in seen_cursors
                    and len(seen_cursors) < search["max_pages"]
                ):
                    seen_cursors.add(cursor)
                    attempts = list(self._attempts(search, cursor))
                    yield pa.RecordBatch.from_pylist(attempts, _ATTEMPT_SCHEMA)
                    cursor = _next_cursor(attempts[-1])

    def _attempts(self, search: dict, cursor: str | None) -> Iterator[dict]:
        # The query parameters that the API expects.
        params = {
            "title": search["search_title"],
            "location": search["location"],
            "limit": search["page_limit"],
            "extra_fields": "description",
            "next_page": cursor,
        }
        url = f"{self.url}?{urlencode({name: value for name, value in params.items() if value is not None})}"
        for retry in range(MAX_RETRIES + 1):
            requested_at = datetime.now(UTC)
            start_time = time.monotonic()
            response = self.transport(
                url, {"Authorization": f"Bearer {self.token}"}, self.timeout_seconds
            )
            yield {
                "run_id": search["run_id"],
                "country": search["location"],
                "page_cursor": cursor,
                "retry": retry,
                "requested_at": requested_at,
                "elapsed_ms": int((time.monotonic() - start_time) * 1000),
                "status": response.status,
                "body": response.body,
            }
            if retry == MAX_RETRIES or response.status not in (
                None,
                *RETRYABLE_STATUSES,
            ):
                return
            time.sleep(
                self.backoff_seconds * 2**retry
                if response.retry_after is None
                else response.retry_after
            )


def _next_cursor(attempt: dict) -> str | None:
    try:
        cursor = json.loads(attempt["body"])["pagination"]["next_page"]
    except (ValueError, TypeError, KeyError):
        return None
    return None if cursor in (None, "") or attempt["status"] >= 400 else str(cursor)


# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
