"""Landing: store every response of every extraction run, and quarantine those that cannot be loaded."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, unix_micros

from cadinho.operators.paging import (
    audit_scans,
    filter_by_runs,
    find_incomplete_scans,
    get_latest_pages,
    rejected_responses,
    flag_rejected_responses,
)
from cadinho.session import checkpoint, stage, staging_folder
from cadinho.sources.paged_api import (
    Fetch,
    PaginationConfig,
    ScanStart,
    fetch_responses,
    probe_scan_starts,
)
from cadinho.sources.tables import TableStore

RESPONSES = "responses"
REJECTED_RESPONSES = "rejected_responses"
RUN_PARTITION = "run_micros"


def run_partition_expr(run_at: Column | str = "run_at") -> Column:
    """Return the partition column expression for tables partitioned by run."""
    return unix_micros(run_at).alias(RUN_PARTITION)


def run_micros(run_at: datetime) -> int:
    """Return a run's partition value in epoch microseconds, matching `run_partition_expr`."""
    return (run_at - datetime.fromtimestamp(0, UTC)) // timedelta(microseconds=1)


def extract(
    landing: TableStore,
    fetch: Fetch,
    endpoints: Sequence[str],
    run_at: datetime | None = None,
    pagination: PaginationConfig = PaginationConfig(),
) -> int:
    """Fetch all endpoints into `responses`, partitioned by run and endpoint. Reusing a `run_at` overwrites those partitions.

    Failed requests are landed too; use `audit_run` to check that the scans are complete.
    """
    run_at = run_at or datetime.now(UTC)
    return _fetch_and_land_responses(
        landing,
        fetch,
        probe_scan_starts(landing.spark, fetch, endpoints, pagination),
        pagination,
        run_at,
        landed_at=run_at,
    )


def audit_run(
    landing: TableStore, endpoints: Sequence[str], run_at: datetime
) -> DataFrame:
    """Return the incomplete scans of a landed run. See `find_incomplete_scans`."""
    return find_incomplete_scans(_read_run_pages(landing, endpoints, run_at))


def resume_extraction(
    landing: TableStore,
    fetch: Fetch,
    endpoints: Sequence[str],
    run_at: datetime,
    pagination: PaginationConfig = PaginationConfig(),
) -> int:
    """Resume the interrupted scans of an `extract` run, each from its stop page and with its original page size.

    New responses supersede the failed ones and go to a separate partition, so nothing is rewritten. If a scan
    failed on its first page, its page size is probed again.
    """
    spark = landing.spark
    pages = _read_run_pages(landing, endpoints, run_at)
    stop_pages = dict(
        audit_scans(pages)
        .filter("stop_reason <> 'end'")
        .select("endpoint", "stop_page")
        .collect()
    )
    if not stop_pages:
        return 0
    page_sizes = dict(
        pages.filter("page_no = 0").select("endpoint", "page_limit").collect()
    )
    scan_starts = {
        endpoint: ScanStart(page_no, page_sizes[endpoint])
        for endpoint, page_no in stop_pages.items()
        if page_no
    }
    scan_starts |= probe_scan_starts(
        spark,
        fetch,
        [endpoint for endpoint in stop_pages if endpoint not in scan_starts],
        pagination,
    )
    return _fetch_and_land_responses(
        landing, fetch, scan_starts, pagination, run_at, landed_at=datetime.now(UTC)
    )


def quarantine_responses(responses: DataFrame, quarantine: TableStore) -> int:
    """Overwrite `rejected_responses` with the full unusable responses, plus `reason` and `recovered` columns."""
    with staging_folder(quarantine.spark, "screened") as folder:
        return quarantine.replace(
            REJECTED_RESPONSES,
            rejected_responses(stage(flag_rejected_responses(responses), folder)),
        )


def _fetch_and_land_responses(
    landing: TableStore,
    fetch: Fetch,
    scan_starts: Mapping[str, ScanStart],
    pagination: PaginationConfig,
    run_at: datetime,
    landed_at: datetime,
) -> int:
    with staging_folder(landing.spark, "extraction") as folder:
        responses = fetch_responses(
            landing.spark,
            fetch,
            scan_starts,
            run_at,
            folder,
            pagination,
            _get_next_response_id(landing),
        )
        partitioned_df = responses.select("*", run_partition_expr(lit(landed_at)))
        return landing.overwrite_partitions(
            RESPONSES, partitioned_df, RUN_PARTITION, "endpoint"
        )


def _read_run_pages(
    landing: TableStore, endpoints: Sequence[str], run_at: datetime
) -> DataFrame:
    return checkpoint(
        get_latest_pages(
            filter_by_runs(landing.read(RESPONSES), dict.fromkeys(endpoints, run_at))
        )
    )


def _get_next_response_id(landing: TableStore) -> int:
    if not landing.exists(RESPONSES):
        return 0
    return (
        landing.read(RESPONSES)
        .selectExpr("coalesce(max(response_id) + 1, 0)")
        .first()[0]
    )
