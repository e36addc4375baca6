"""Bronze: load logged responses into one string-typed table per endpoint, or into a history of raw records."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from cadinho.functions.names import stored_name
from cadinho.operators import paging
from cadinho.operators.records import (
    extract_raw_records,
    diff_records,
    explode_response_records,
    parse_pages_as_strings,
)
from cadinho.operators.skew import splittable_join, spread
from cadinho.plans.landing import RUN_PARTITION, run_micros, run_partition_expr
from cadinho.plans.report import (
    TableOutcome,
    SkipTable,
    TableStatus,
    attempt_concurrently,
)
from cadinho.plans.resume import is_up_to_date, build_fingerprint, reuse_if_up_to_date
from cadinho.session import (
    run_concurrently,
    case_sensitive_names,
    stage,
    staging_folder,
)
from cadinho.sources.folder import Folder
from cadinho.sources.page_files import read_page_files
from cadinho.sources.tables import Properties, TableStore
from cadinho.transfers import AUDIT_COLUMN

TIER = "bronze"
RECORD_HISTORY = "record_history"
FAILED_PAGES = "failed_pages"

Runs = Mapping[str, datetime]


def refresh_bronze(
    responses: DataFrame,
    bronze: TableStore,
    endpoints: Sequence[str],
    run_id: str | None = None,
) -> list[TableOutcome]:
    """Overwrite each endpoint's table with its latest non-empty run, even if that run is incomplete.

    The schema is the union of the record keys, as nullable strings, plus the run timestamp as the audit column.
    A key that collides with the audit column gets a suffix. An endpoint with no such run keeps its existing table,
    and one whose run may be missing records is reported as partial.
    """
    distributed_responses = spread(responses, "response_id")
    runs = get_latest_runs(distributed_responses, endpoints)
    pages = stage(
        paging.get_latest_pages_with_keys(
            paging.filter_by_runs(distributed_responses, runs)
        )
    )
    return _publish_runs(responses, pages, runs, bronze, endpoints, run_id)


def refresh_bronze_strictly(
    responses: DataFrame,
    bronze: TableStore,
    reports: TableStore,
    endpoints: Sequence[str],
    run_id: str | None = None,
) -> list[TableOutcome]:
    """Like `refresh_bronze`, but only load runs in which every scan reached its final empty page.

    The pages where scans stopped early are written to `failed_pages`.
    """
    pages = stage(
        paging.get_latest_pages_with_keys(
            _filter_by_endpoints(spread(responses, "response_id"), endpoints)
        )
    )
    scans = stage(paging.audit_scans(pages))
    reports.replace(
        FAILED_PAGES,
        scans.filter("stop_reason <> 'end'").select(
            *paging.SCAN_KEY_COLUMNS, "stop_page", "stop_reason"
        ),
    )
    runs = _collect_runs(paging.get_latest_complete_runs(paging.summarise_runs(scans)))
    return _publish_runs(
        responses, paging.filter_by_runs(pages, runs), runs, bronze, endpoints, run_id
    )


def refresh_bronze_from_files(
    path: str,
    bronze: TableStore,
    endpoints: Sequence[str],
    run_at: datetime | None = None,
) -> list[TableOutcome]:
    """Overwrite each endpoint's table from the JSON page files that another tool landed in `<path>/<endpoint>`."""
    folder, run_at = Folder.at(bronze.spark, path), run_at or datetime.now(UTC)

    def publish(endpoint: str) -> int:
        if not (folder / endpoint).names():
            raise SkipTable("there are no page files")
        records = read_page_files(bronze.spark, (folder / endpoint).path)
        if records.isEmpty():
            raise SkipTable("the page files hold no records")
        return _write_bronze_table(
            bronze, endpoint, records, run_at, build_fingerprint(None)
        )

    with case_sensitive_names(bronze.spark):
        return attempt_concurrently(bronze.spark, TIER, endpoints, publish)


def list_run_times(responses: DataFrame) -> list[datetime]:
    """Return all run timestamps, oldest first."""
    return sorted(responses.select("run_at").distinct().toArrow()["run_at"].to_pylist())


def get_latest_runs(responses: DataFrame, endpoints: Sequence[str]) -> Runs:
    """Return the timestamp of the latest non-empty run for each of `endpoints` that has one."""
    return _collect_runs(
        paging.get_latest_nonempty_runs(_filter_by_endpoints(responses, endpoints))
    )


def get_latest_run_rows(
    responses: DataFrame, endpoint: str, keys: Sequence[str]
) -> DataFrame:
    """Return the rows a refresh would produce for one endpoint, with `keys` as columns, without writing the table."""
    runs = get_latest_runs(responses, [endpoint])
    responses = paging.filter_by_runs(responses, runs)
    loadable_responses = paging.get_responses_for_pages(
        responses,
        paging.get_pages_before_stop(stage(paging.get_latest_pages(responses))),
    )
    return _with_audit_column(
        parse_pages_as_strings(loadable_responses, "body", keys), runs.get(endpoint)
    )


def diff_latest_runs(
    responses: DataFrame, primary_keys: Mapping[str, str | None]
) -> DataFrame:
    """Compare each endpoint's two latest complete runs with `diff_records`, skipping endpoints with fewer than two.

    Incomplete runs are ignored because their missing pages would look like deletions.
    """
    pages = stage(
        paging.get_latest_pages(
            _filter_by_endpoints(
                responses, [name for name in primary_keys if primary_keys[name]]
            )
        )
    )
    runs = stage(paging.summarise_runs(paging.audit_scans(pages)))
    latest_runs = _collect_runs(paging.get_latest_complete_runs(runs))
    previous_runs = _collect_runs(
        paging.get_latest_complete_runs(runs.filter(~paging.is_in_runs(latest_runs)))
    )
    is_latest = paging.is_in_runs(
        {endpoint: latest_runs[endpoint] for endpoint in previous_runs}
    )
    in_compared_runs = is_latest | paging.is_in_runs(previous_runs)
    loadable_responses = paging.get_responses_for_pages(
        responses.filter(in_compared_runs),
        paging.get_pages_before_stop(pages.filter(in_compared_runs)),
    )
    return diff_records(
        explode_response_records(loadable_responses), is_latest, primary_keys
    )


def get_stored_run_time(bronze: TableStore, endpoint: str) -> datetime:
    """Return the timestamp of the run stored in an endpoint's table."""
    return datetime.fromisoformat(bronze.properties(endpoint)["run_at"])


def append_history(responses: DataFrame, bronze: TableStore) -> dict[datetime, int]:
    """Append new pages to `record_history`, oldest run first, and return the number of records added per run.

    Each page uses its latest usable response, even if its scan is incomplete, so a refetched page replaces its
    earlier records. The table is partitioned by run, and only runs with new pages are written.
    """
    added_counts = {
        run_at: _archive_run(responses, bronze, run_at)
        for run_at in list_run_times(responses)
    }
    return {run_at: count for run_at, count in added_counts.items() if count}


def _archive_run(responses: DataFrame, bronze: TableStore, run_at: datetime) -> int:
    run_responses = responses.filter(col("run_at") == run_at)
    partition = run_micros(run_at)
    if bronze.exists(RECORD_HISTORY):
        archived_df = bronze.read_partitions(RECORD_HISTORY, RUN_PARTITION, [partition])
        if not archived_df.isEmpty():
            return _upsert_archived_run(run_responses, archived_df, bronze, partition)
    usable_responses = paging.get_responses_for_pages(
        run_responses, paging.get_latest_usable_pages(run_responses)
    )
    return bronze.overwrite_partitions(
        RECORD_HISTORY, _build_history_rows(usable_responses), RUN_PARTITION
    )


def _upsert_archived_run(
    run_responses: DataFrame, archived_df: DataFrame, bronze: TableStore, partition: int
) -> int:
    """Parse only responses newer than their page's archived one, and rewrite the partition only if a page changed."""
    page_key_columns = ["endpoint", "slice_id", "page_no"]
    archived_pages = stage(
        archived_df.groupBy(*page_key_columns).agg(
            F.max("response_id").alias("archived_id")
        )
    )
    joined_df = splittable_join(
        run_responses.select(*page_key_columns, "response_id"),
        archived_pages,
        page_key_columns,
        "left",
    )
    newer_responses = run_responses.join(
        stage(joined_df.filter("(response_id <= archived_id) IS NOT TRUE")),
        "response_id",
        "left_semi",
    )
    usable_pages = paging.get_latest_usable_pages(newer_responses).join(
        archived_pages, page_key_columns, "left"
    )
    changed_pages = stage(usable_pages.filter("records > 0 OR archived_id IS NOT NULL"))
    page_count, record_count = changed_pages.selectExpr(
        "count(*)", "coalesce(sum(records), 0)"
    ).first()
    if page_count:
        added_df = _build_history_rows(
            run_responses.join(changed_pages, "response_id", "left_semi")
        )
        merged_df = archived_df.join(
            changed_pages, page_key_columns, "left_anti"
        ).unionByName(added_df)
        bronze.rewrite_partitions(
            RECORD_HISTORY, merged_df, [RUN_PARTITION], [[partition]]
        )
    return record_count


def _build_history_rows(responses: DataFrame) -> DataFrame:
    return extract_raw_records(responses, AUDIT_COLUMN).select(
        "*", run_partition_expr(AUDIT_COLUMN)
    )


def _publish_runs(
    responses: DataFrame,
    pages: DataFrame,
    runs: Runs,
    bronze: TableStore,
    endpoints: Sequence[str],
    run_id: str | None,
) -> list[TableOutcome]:
    """Parse each endpoint's loadable response bodies directly into its table, without shuffling the bodies."""
    spark = responses.sparkSession
    digests = _compute_response_digests(pages) if run_id else {}
    fingerprints = {
        endpoint: build_fingerprint(run_id, run_at.timestamp(), digests.get(endpoint))
        for endpoint, run_at in runs.items()
    }
    up_to_date_endpoints = [
        endpoint
        for endpoint in digests
        if is_up_to_date(bronze, endpoint, fingerprints[endpoint])
    ]
    pending_runs = {
        endpoint: run_at
        for endpoint, run_at in runs.items()
        if endpoint not in up_to_date_endpoints
    }

    with staging_folder(spark, "pages") as folder, case_sensitive_names(spark):
        pages = stage(paging.with_stop_page(pages), folder / "pages")
        steps = (
            lambda: _partition_bodies_by_endpoint(
                paging.filter_by_runs(responses, pending_runs), pages, folder / "bodies"
            ),
            lambda: _discover_keys(paging.get_pages_before_stop(pages)),
            lambda: dict(
                paging.find_incomplete_scans(pages)
                .groupBy("endpoint")
                .count()
                .collect()
            ),
        )
        bodies, keys, incomplete_scan_counts = run_concurrently(
            spark, lambda step: step(), steps
        )

        def publish(endpoint: str) -> int:
            if endpoint not in runs:
                raise SkipTable("no run qualifies")
            reuse_if_up_to_date(bronze, endpoint, fingerprints[endpoint])
            records = parse_pages_as_strings(
                bodies.filter(col("endpoint") == endpoint), "body", keys[endpoint]
            )
            return _write_bronze_table(
                bronze, endpoint, records, runs[endpoint], fingerprints[endpoint]
            )

        outcomes = attempt_concurrently(spark, TIER, endpoints, publish)
    return [
        _mark_partial_if_incomplete(
            outcome, incomplete_scan_counts.get(outcome.endpoint)
        )
        for outcome in outcomes
    ]


def _partition_bodies_by_endpoint(
    responses: DataFrame, pages: DataFrame, folder: Folder
) -> DataFrame:
    """Return loadable bodies partitioned by endpoint. Landed responses already have that layout and are not staged."""
    bodies = paging.get_responses_for_pages(
        responses, paging.get_pages_before_stop(pages)
    ).select("endpoint", "body")
    is_partitioned = all("/endpoint=" in file for file in responses.inputFiles())
    return bodies if is_partitioned else stage(bodies, folder, "endpoint")


def _mark_partial_if_incomplete(
    outcome: TableOutcome, incomplete_scan_count: int | None
) -> TableOutcome:
    if outcome.status is not TableStatus.WRITTEN or not incomplete_scan_count:
        return outcome
    return replace(
        outcome,
        status=TableStatus.PARTIAL,
        error=f"scans that broke off or had short pages: {incomplete_scan_count}",
    )


def _compute_response_digests(pages: DataFrame) -> dict[str, int]:
    """Return a hash per endpoint that changes when a page is added to its run or refetched."""
    return dict(
        pages.groupBy("endpoint").agg(bit_xor(xxhash64("response_id"))).collect()
    )


def _discover_keys(pages: DataFrame) -> dict[str, list[str]]:
    """Return the sorted record keys of each endpoint."""
    keys = defaultdict(list)
    for endpoint, key in sorted(
        pages.selectExpr("endpoint", "explode(keys)").distinct().collect()
    ):
        keys[endpoint].append(key)
    return keys


def _write_bronze_table(
    bronze: TableStore,
    endpoint: str,
    records: DataFrame,
    run_at: datetime,
    fingerprint: Properties,
) -> int:
    properties = {"run_at": run_at.isoformat(), **fingerprint}
    return bronze.replace(
        endpoint, _with_audit_column(records, run_at), properties=properties
    )


def _with_audit_column(records: DataFrame, run_at: datetime | None) -> DataFrame:
    return records.toDF(*map(stored_name, records.columns)).withColumn(
        AUDIT_COLUMN, lit(run_at).cast("timestamp")
    )


def _filter_by_endpoints(responses: DataFrame, endpoints: Sequence[str]) -> DataFrame:
    return responses.filter(col("endpoint").isin(list(endpoints)))


def _collect_runs(runs_df: DataFrame) -> Runs:
    return {run["endpoint"]: run["run_at"] for run in runs_df.toArrow().to_pylist()}
