"""Client for an API with limit/offset pagination. Executors fetch pages in parallel."""

import json
import time
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from treeline.operators.pages import parse_pages
from treeline.schemas import PAGE_SCHEMA

PageResponse = tuple[int | None, str | None]

# Reasons a response can have no records, other than an HTTP error status.
EMPTY = "empty"
NO_RESULTS = "no_results"
UNREADABLE = "unreadable"

_ATTEMPTS_SCHEMA = StructType(list(PAGE_SCHEMA)).add("attempt", "integer")
_PAGES_PER_BATCH = 256


class PageError(RuntimeError):
    """Raised when the service fails to return a required page."""


class _ProbeResult(NamedTuple):
    records: int
    lack: int | str | None = None


def http_get(url: str, timeout: float) -> PageResponse:
    """Return the status and body of a GET request; both are None if there is no response."""
    try:
        with urlopen(url, timeout=timeout) as response:
            return response.status or 200, response.read().decode("utf-8", "replace")
    except HTTPError as http_error:
        return http_error.code, None
    except (OSError, HTTPException) as error:
        is_not_found = isinstance(getattr(error, "reason", None), FileNotFoundError)
        return HTTPStatus.NOT_FOUND.value if is_not_found else None, None


@dataclass(frozen=True)
class PagedService:
    """A paginated API client and its request settings.

    Attributes:
        url: The endpoint. `{limit}` and `{offset}` placeholders are substituted; without them,
            both are appended as query parameters.
        limit: Records per page.
        timeout: Request timeout in seconds.
        attempts: Maximum attempts per page. Retries stop on records or a non-retryable error.
        backoff: Seconds before the first retry; the delay doubles with each further retry.
        connections: Maximum concurrent requests; defaults to one per cluster core.
        transport: Sends one request. Override it to add authentication or a proxy.
        ends_with: Responses that can signal the end of the data: `EMPTY` for an empty list,
            `NO_RESULTS` for an object without a results list, or HTTP error statuses.
        look_ahead: The end is confirmed when this many consecutive pages after it, plus the
            same number at exponentially increasing distances, have no records.
    """

    url: str
    limit: int = 20
    timeout: float = 10.0
    attempts: int = 3
    backoff: float = 1.0
    connections: int | None = None
    transport: Callable[[str, float], PageResponse] = http_get
    ends_with: Collection[int | str] = (EMPTY, 400, 404, 416)
    look_ahead: int = 8

    def __post_init__(self) -> None:
        if min(self.limit, self.attempts, self.look_ahead) < 1:
            raise ValueError("limit, attempts and look_ahead must be at least 1")

    def address(self, offset: int) -> str:
        """Build the URL of the page that starts at `offset`."""
        url = self.url
        if "{offset}" not in url:
            url += ("&" if "?" in url else "?") + "limit={limit}&offset={offset}"
        return url.replace("{limit}", str(self.limit)).replace("{offset}", str(offset))

    def tries(self, offset: int, attempts: int | None = None) -> Iterator[PageResponse]:
        """Yield the response to each attempt, stopping on records or a non-retryable error."""
        for attempt in range(attempts or self.attempts):
            if attempt:
                time.sleep(self.backoff * 2 ** (attempt - 1))
            status, body = self.transport(self.address(offset), self.timeout)
            yield status, body
            is_non_retryable = (
                status in range(400, 500) and status != HTTPStatus.TOO_MANY_REQUESTS
            )
            if is_non_retryable or _parse_probe_response(status, body).records:
                return

    def request(self, offset: int) -> PageResponse:
        """Request a page with retries and return the final response."""
        return [*self.tries(offset)][-1]

    def find_end(
        self, start: int = 0, stop: int | None = None, skip_failed: bool = False
    ) -> int:
        """Find the offset after the last record before `stop`, using O(log n) requests.

        A page without records is not the end if a later page has records. After the last records,
        a page whose response is inconsistent with the pages far past the end counts as failed and
        raises `PageError`; with `skip_failed` it is assumed to be full. If the farthest page's
        response is not in `ends_with`, the service is considered down, which always raises.
        """
        page_sizes = {-1: self.limit}

        def probe_page(page: int, retry_on_end: bool = False) -> _ProbeResult:
            offset = start + page * self.limit
            max_records = self.limit if stop is None else min(self.limit, stop - offset)
            result = (
                self._probe(offset, retry_on_end)
                if max_records > 0
                else _ProbeResult(0)
            )
            if result.records:
                page_sizes[page] = min(result.records, max_records)
            return result

        near_distances = range(1, self.look_ahead + 1)
        distances, empty_reasons = [
            *near_distances,
            *(self.look_ahead << power for power in near_distances),
        ], {}
        while len(empty_reasons) < len(distances):
            last_page, empty_reasons = (
                _find_boundary_page(
                    max(page_sizes), lambda page: probe_page(page).records > 0
                ),
                {},
            )
            for distance in distances:
                if (
                    result := probe_page(
                        last_page + distance, retry_on_end=distance == 1
                    )
                ).records:
                    break
                empty_reasons[distance] = result.lack

        farthest_reason = empty_reasons[distances[-1]]
        end_signals = (
            self.ends_with
            if farthest_reason is None
            else {EMPTY, farthest_reason} & {*self.ends_with}
        )
        failed_pages = [
            last_page + distance
            for distance in near_distances
            if empty_reasons[distance] not in (None, *end_signals)
        ]
        is_down = farthest_reason is not None and farthest_reason not in self.ends_with
        if is_down or (failed_pages and not skip_failed):
            offset = (
                start
                + min(failed_pages, default=last_page + distances[-1]) * self.limit
            )
            raise PageError(
                f"the page at offset {offset} failed, so the end is unknown"
            )
        last_page = max(failed_pages, default=last_page)
        end = start + last_page * self.limit + page_sizes.get(last_page, self.limit)
        return end if stop is None else min(end, max(start, stop))

    def pages(
        self, spark: SparkSession, start: int, end: int, stride: int = 0
    ) -> DataFrame:
        """Fetch pages from `start` up to `end`, one row per attempt. Every Spark action refetches.

        A `stride` below the limit makes the pages overlap; by default they are contiguous.
        """
        return self._fetch(
            page_offsets(spark, start, end, stride or self.limit), self.attempts
        )

    def ask(self, offsets: DataFrame, attempts: int | None = None) -> DataFrame:
        """Fetch and parse each `page_offset`, one row per attempt. Every Spark action refetches.

        A page's `attempt` numbering continues from its previous attempt count in `tried`.
        """
        return parse_pages(self._fetch(offsets, attempts))

    def _fetch(self, offsets: DataFrame, attempts: int | None) -> DataFrame:
        schema = to_arrow_schema(_ATTEMPTS_SCHEMA)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk_start in range(0, batch.num_rows, _PAGES_PER_BATCH):
                    chunk = batch.slice(chunk_start, _PAGES_PER_BATCH).to_pylist()
                    rows = [
                        row
                        for page in chunk
                        for row in self._requests(attempts, **page)
                    ]
                    yield pa.RecordBatch.from_pylist(rows, schema)

        num_partitions = (
            self.connections or offsets.sparkSession.sparkContext.defaultParallelism
        )
        partitioned_df = offsets.select("page_offset", "tried").repartition(
            num_partitions, "page_offset"
        )
        return partitioned_df.mapInArrow(fetch_partition, _ATTEMPTS_SCHEMA)

    def _requests(
        self, attempts: int | None, page_offset: int, tried: int
    ) -> Iterator[dict]:
        for attempt, (status, body) in enumerate(
            self.tries(page_offset, attempts), tried + 1
        ):
            yield {
                "fetch_id": page_offset,
                "fetched_at": datetime.now(UTC).replace(tzinfo=None),
                "page_offset": page_offset,
                "page_limit": self.limit,
                "http_status": status,
                "body": body,
                "attempt": attempt,
            }

    def _probe(self, offset: int, retry_on_end: bool) -> _ProbeResult:
        """Probe a page for records. Unless `retry_on_end`, accept the first end-of-data response."""
        for response in self.tries(offset):
            result = _parse_probe_response(*response)
            if result.lack in self.ends_with and not retry_on_end:
                break
        return result


def page_offsets(spark: SparkSession, start: int, end: int, stride: int) -> DataFrame:
    """Generate each `page_offset` from `start` up to `end` by `stride`, with `tried` set to 0."""
    return spark.range(start, end, stride).selectExpr("id AS page_offset", "0 AS tried")


def _find_boundary_page(start_page: int, predicate: Callable[[int], bool]) -> int:
    """Find a page at or after `start_page` that satisfies `predicate` while the next does not.

    Uses exponential search followed by binary search.
    """
    step = 1
    while predicate(start_page + step):
        step *= 2
    candidates = range(start_page + step // 2 + 1, start_page + step)
    return (
        candidates.start
        - 1
        + bisect_left(candidates, True, key=lambda page: not predicate(page))
    )


def _parse_probe_response(status: int | None, body: str | None) -> _ProbeResult:
    if status is None or status >= 400:
        return _ProbeResult(0, status or UNREADABLE)
    try:
        # NaN and Infinity are not valid JSON; parsing them with `int` rejects them.
        results = json.loads(body, parse_constant=int).get("results")
    except (AttributeError, TypeError, ValueError):
        return _ProbeResult(0, UNREADABLE)
    if not isinstance(results, list):
        return _ProbeResult(0, NO_RESULTS if results is None else UNREADABLE)
    return _ProbeResult(len(results), None if results else EMPTY)
