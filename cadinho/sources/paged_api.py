"""Parallel extraction from an API with offset/limit pagination.

An endpoint's page count is unknown in advance, so its pages are assigned round-robin to *lanes*: with n lanes, lane i
requests pages i, i + n, i + 2n, ... until a page returns no records. Each Spark task fetches a bounded page range from
one lane. Every request, including failed ones, produces a row matching `cadinho.operators.paging.RESPONSE_SCHEMA`.

Offsets advance by the page size. The API may return fewer records than requested, so the actual size is probed first.
"""

import json
import sys
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from cadinho.session import stage
from cadinho.sources.folder import Folder

# Pickle by value because requests run on executors, where this package may not be installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Fetch = Callable[[str, int, int], tuple[int | None, str | None]]
"""Maps (endpoint, offset, limit) to (HTTP status, body). The status is None if no response was received."""

_ATTEMPT_SCHEMA = pa.schema(
    {
        "endpoint_no": pa.int64(),
        "page_no": pa.int32(),
        "attempt": pa.int64(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "http_status": pa.int32(),
        "body": pa.string(),
        "next_stretch": pa.int32(),
    }
)
_TRANSIENT_CLIENT_ERRORS = (408, 429)


@dataclass(frozen=True)
class HttpService:
    """A `Fetch` implementation that sends `GET <base_url>/<endpoint>?offset=...&limit=...`."""

    base_url: str
    timeout_seconds: float = 60

    def __call__(
        self, endpoint: str, offset: int, limit: int
    ) -> tuple[int | None, str | None]:
        url = f"{self.base_url.rstrip('/')}/{quote(endpoint)}?{urlencode({'offset': offset, 'limit': limit})}"
        try:
            try:
                response = urlopen(
                    Request(url, headers={"Accept": "application/json"}),
                    timeout=self.timeout_seconds,
                )
            except HTTPError as http_error:
                response = http_error
            with response:
                return response.status, response.read().decode(
                    "utf-8-sig", errors="replace"
                )
        except (OSError, HTTPException):
            return None, None


@dataclass(frozen=True)
class PaginationConfig:
    """Page size, concurrency and retry settings for an extraction.

    `lanes` limits concurrent requests per endpoint. `pages_per_task` limits the pages refetched after a task failure.
    """

    page_limit: int = 1000
    lanes: int = 4
    attempts: int = 3
    backoff_seconds: float = 1.0
    pages_per_task: int = 250

    def __post_init__(self) -> None:
        if min(self.page_limit, self.lanes, self.attempts, self.pages_per_task) < 1:
            raise ValueError(
                "page_limit, lanes, attempts and pages_per_task must be positive"
            )


class ScanStart(NamedTuple):
    """The starting page and page size of an endpoint scan."""

    page_no: int
    page_limit: int


def probe_scan_starts(
    spark: SparkSession,
    fetch: Fetch,
    endpoints: Sequence[str],
    config: PaginationConfig,
) -> dict[str, ScanStart]:
    """Return the start of a new scan for each endpoint, capping the page size at that of the first page returned."""

    def probe_page_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for endpoint in (
            endpoints[task_id]
            for batch in batches
            for task_id in batch.column("id").to_pylist()
        ):
            *_, last_response = _request_with_retries(
                fetch, endpoint, 0, config.page_limit, config
            )
            page_size = min(
                last_response.records or config.page_limit, config.page_limit
            )
            yield pa.record_batch({"endpoint": [endpoint], "size": [page_size]})

    tasks_df = spark.range(len(endpoints), numPartitions=max(len(endpoints), 1))
    return {
        name: ScanStart(0, size)
        for name, size in tasks_df.mapInArrow(
            probe_page_sizes, "endpoint string, size long"
        ).collect()
    }


def fetch_responses(
    spark: SparkSession,
    fetch: Fetch,
    scan_starts: Mapping[str, ScanStart],
    run_at: datetime,
    staging_dir: Folder,
    config: PaginationConfig = PaginationConfig(),
    first_response_id: int = 0,
) -> DataFrame:
    """Fetch one run's responses for the endpoints in `scan_starts`, each from its starting page onward.

    Each step fetches one page range per active lane and writes it to `staging_dir` before the next step begins.
    `staging_dir` must start empty, and the returned DataFrame reads from it.
    """
    endpoints = list(scan_starts)
    schema = from_arrow_schema(_ATTEMPT_SCHEMA)
    page_ranges = [
        _PageRange(endpoint_no, endpoint, start.page_no + lane, start.page_limit)
        for lane in range(config.lanes)
        for endpoint_no, (endpoint, start) in enumerate(scan_starts.items())
    ]
    step = 0
    while page_ranges:
        staged_df = stage(
            _fetch_page_ranges(spark, fetch, page_ranges, config),
            staging_dir / f"step={step}",
        )
        active_lanes = (
            staged_df.where("next_stretch IS NOT NULL")
            .select("endpoint_no", "next_stretch")
            .collect()
        )
        page_ranges = [
            _PageRange(
                idx, endpoints[idx], page, scan_starts[endpoints[idx]].page_limit
            )
            for idx, page in active_lanes
        ]
        step += 1
    attempts_df = staging_dir.read_parquet(schema)
    # IDs are derived only from the request, so they stay unique and increase with each retry, even if a task is rerun.
    request_no = (
        col("page_no").cast("bigint") * config.attempts + col("attempt")
    ) * len(endpoints)
    page_limits = lit([start.page_limit for start in scan_starts.values()]).cast(
        "array<int>"
    )
    return attempts_df.select(
        (request_no + col("endpoint_no") + first_response_id).alias("response_id"),
        lit(run_at).alias("run_at"),
        lit(endpoints).cast("array<string>")[col("endpoint_no")].alias("endpoint"),
        lit(0).cast("bigint").alias("slice_id"),
        "page_no",
        page_limits[col("endpoint_no")].alias("page_limit"),
        "fetched_at",
        "http_status",
        "body",
    )


class _PageResponse(NamedTuple):
    status: int | None
    body: str | None
    records: int | None


class _PageRange(NamedTuple):
    endpoint_no: int
    endpoint: str
    page_no: int
    page_limit: int


def _fetch_page_ranges(
    spark: SparkSession,
    fetch: Fetch,
    page_ranges: Sequence[_PageRange],
    config: PaginationConfig,
) -> DataFrame:
    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page_range in (
            page_ranges[task_id]
            for batch in batches
            for task_id in batch.column("id").to_pylist()
        ):
            for attempt_row in _fetch_page_range(fetch, page_range, config):
                yield pa.record_batch(
                    [[value] for value in attempt_row], _ATTEMPT_SCHEMA
                )

    return spark.range(len(page_ranges), numPartitions=len(page_ranges)).mapInArrow(
        fetch_partition, from_arrow_schema(_ATTEMPT_SCHEMA)
    )


def _fetch_page_range(
    fetch: Fetch, page_range: _PageRange, config: PaginationConfig
) -> Iterator[tuple]:
    """Yield `_ATTEMPT_SCHEMA` rows. If the lane is unfinished, the last row holds the first page of its next range."""
    pages = range(
        page_range.page_no,
        page_range.page_no + config.pages_per_task * config.lanes,
        config.lanes,
    )
    for page_no in pages:
        for attempt, response in enumerate(
            _request_with_retries(
                fetch, page_range.endpoint, page_no, page_range.page_limit, config
            )
        ):
            next_range_start = (
                pages.stop if response.records and page_no == pages[-1] else None
            )
            yield page_range.endpoint_no, page_no, attempt, datetime.now(
                UTC
            ), response.status, response.body, next_range_start
        if not response.records:
            return


def _request_with_retries(
    fetch: Fetch, endpoint: str, page_no: int, page_limit: int, config: PaginationConfig
) -> Iterator[_PageResponse]:
    """Yield each attempt's response, retrying with exponential backoff until success, a permanent error or the attempt limit."""
    for attempt in range(config.attempts):
        if attempt:
            time.sleep(config.backoff_seconds * 2 ** (attempt - 1))
        status, body = fetch(endpoint, page_no * page_limit, page_limit)
        response = _PageResponse(
            status, body, _count_records(body) if status == 200 else None
        )
        yield response
        if response.records is not None or _is_permanent_error(status):
            return


def _count_records(body: str | None) -> int | None:
    try:
        page = json.loads(body or "")
    except ValueError:
        return None
    return (
        len(page)
        if isinstance(page, list) and all(isinstance(record, dict) for record in page)
        else None
    )


def _is_permanent_error(status: int | None) -> bool:
    return (
        status is not None
        and 400 <= status < 500
        and status not in _TRANSIENT_CLIENT_ERRORS
    )
