"""Command handlers. A handler's docstring is its help text, and its return value, if any, is the exit code."""

import logging
from argparse import Namespace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cadinho.operators.inference import InferenceConfig
from cadinho.operators.paging import RESPONSE_SCHEMA
from cadinho.plans import bronze, landing
from cadinho.plans.audit import GOLD_AUDIT, audit_gold
from cadinho.plans.medallion import MedallionPipeline
from cadinho.plans.membership import apply_member_change
from cadinho.plans.report import TableOutcome, TableStatus, publish_report
from cadinho.plans.silver import TypingConfig
from cadinho.queries import get_available_queries
from cadinho.sources.paged_api import HttpService, PaginationConfig
from cadinho.sources.warehouse import Warehouse
from cadinho.streaming import events, responses, runner
from cadinho.streaming.cascade import cascade_streams

_log = logging.getLogger("cadinho")


def run_extract(spark: SparkSession, args: Namespace) -> int:
    """Fetch the API endpoints and write the responses to the landing zone."""
    if args.resume and not args.run_at:
        raise SystemExit("--resume needs the --run-at of the run to go on with")
    extract_fn = landing.resume_extraction if args.resume else landing.extract
    store = _open_warehouse(spark, args).landing
    endpoints = args.endpoints or args.lineage.tables
    service = HttpService(args.base_url, args.timeout)
    run_at = args.run_at or datetime.now(UTC)
    response_count = extract_fn(
        store,
        service,
        endpoints,
        run_at,
        PaginationConfig(args.page_limit, args.lanes, args.attempts),
    )
    _log.info(
        "landed %d responses for the run at %s", response_count, run_at.isoformat()
    )
    audit_df = landing.audit_run(store, endpoints, run_at)
    incomplete_scans = audit_df.select(
        "endpoint", "stop_page", "stop_reason", "short_pages"
    ).collect()
    for scan in incomplete_scans:
        _log.error(
            "%s may lack records: it stopped at page %d (%s), after %d short pages",
            *scan,
        )
    return int(bool(incomplete_scans))


def run_archive(spark: SparkSession, args: Namespace) -> None:
    """Append new pages to the raw record history and quarantine invalid responses."""
    warehouse = _open_warehouse(spark, args)
    responses_df = _read_responses(spark, args)
    for run_at, record_count in bronze.append_history(
        responses_df, warehouse.bronze
    ).items():
        _log.info("run %s: %d records", run_at, record_count)
    _log.info(
        "quarantined %d responses",
        landing.quarantine_responses(responses_df, warehouse.quarantine),
    )


def run_bronze(spark: SparkSession, args: Namespace) -> int:
    """Rebuild the string-typed Bronze tables from the responses."""
    pipeline = MedallionPipeline(
        _open_warehouse(spark, args),
        args.lineage,
        complete_runs_only=args.complete_runs_only,
    )
    return _report_outcomes(
        pipeline.warehouse,
        pipeline.bronze(_read_responses(spark, args), args.endpoints, args.run_id),
    )


def run_load_files(spark: SparkSession, args: Namespace) -> int:
    """Rebuild the string-typed Bronze tables from directories of JSON page files."""
    warehouse = _open_warehouse(spark, args)
    endpoints = args.endpoints or args.lineage.tables
    outcomes = bronze.refresh_bronze_from_files(
        args.input, warehouse.bronze, endpoints, args.run_at
    )
    return _report_outcomes(warehouse, outcomes)


def run_silver(spark: SparkSession, args: Namespace) -> int:
    """Rebuild the typed Silver tables from Bronze."""
    pipeline = MedallionPipeline(
        _open_warehouse(spark, args), args.lineage, typing=_build_typing(args)
    )
    return _report_outcomes(
        pipeline.warehouse, pipeline.silver(args.endpoints, args.run_id)
    )


def run_gold(spark: SparkSession, args: Namespace) -> int:
    """Rebuild the member-filtered Gold tables from Silver."""
    warehouse = _open_warehouse(spark, args)
    pipeline = MedallionPipeline(
        warehouse, args.lineage, args.members, on_empty_parent=args.on_empty_parent
    )
    return _report_outcomes(
        pipeline.warehouse, pipeline.gold(args.endpoints, args.run_id)
    )


def run_refresh(spark: SparkSession, args: Namespace) -> int:
    """Run bronze, silver and gold in order."""
    pipeline = MedallionPipeline(
        _open_warehouse(spark, args),
        args.lineage,
        args.members,
        _build_typing(args),
        args.complete_runs_only,
        args.on_empty_parent,
    )
    return _exit_code(
        pipeline.run(_read_responses(spark, args), args.endpoints, args.run_id)
    )


def run_audit(spark: SparkSession, args: Namespace) -> int:
    """Compare the stored Gold tables with the rows expected from Silver and the member list."""
    warehouse = _open_warehouse(spark, args)
    warehouse.reports.replace(
        GOLD_AUDIT,
        audit_gold(MedallionPipeline(warehouse, args.lineage, args.members).cascade),
    )
    findings = (
        warehouse.reports.read(GOLD_AUDIT)
        .filter("stale_rows > 0 OR missing_rows > 0")
        .collect()
    )
    for finding in findings:
        _log.error("gold %s has %d rows: %d are stale and %d missing", *finding)
    return int(bool(findings))


def run_change_members(spark: SparkSession, args: Namespace) -> None:
    """Update the stored Gold tables to match a new member list."""
    for change in apply_member_change(
        MedallionPipeline(
            _open_warehouse(spark, args), args.lineage, args.members
        ).cascade
    ):
        _log.info("%s: %d rows added, %d deleted, %d unchanged", *change)


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Process the Parquet files added to a directory since the last run."""
    writer = _build_stream_writer(spark, args)
    if args.follow:
        runner.start(spark, writer, args.progress).awaitTermination()
    else:
        runner.run_available_now(spark, writer, args.progress)


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of Parquet tables."""
    queries = get_available_queries()
    if args.name not in queries:
        raise SystemExit(
            f"there is no query {args.name}; choose from:\n  " + "\n  ".join(queries)
        )
    result_df = queries[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=60)


def _build_stream_writer(spark: SparkSession, args: Namespace) -> DataStreamWriter:
    def read_stream(schema: str | StructType, subdir: str = "") -> DataFrame:
        return runner.read_parquet_stream(
            spark, f"{args.input}/{subdir}", schema, args.files_per_batch
        )

    warehouse = _open_warehouse(spark, args)
    match args.job:
        case "append-records":
            return responses.append_records(read_stream(RESPONSE_SCHEMA), warehouse)
        case "track-readiness":
            return responses.track_readiness(
                read_stream(RESPONSE_SCHEMA), warehouse.reports
            )
        case "watch-types":
            return responses.watch_types(
                read_stream(RESPONSE_SCHEMA), warehouse.reports
            )
        case "upsert":
            table_spec = (args.endpoint, args.key, dict(args.columns))
            return responses.upsert_records(
                read_stream(RESPONSE_SCHEMA), warehouse.silver, *table_spec
            )
        case "member-history":
            return events.feed_member_history(
                read_stream(events.EVENT_SCHEMA), warehouse.gold
            )
        case "daily-counts":
            return events.count_by_day(read_stream(events.EVENT_SCHEMA), warehouse.gold)
        case "cascade":
            # Each table is read from a subdirectory named after it, using its Silver schema.
            streams = {
                table: read_stream(warehouse.silver.read(table).schema, table)
                for table in args.lineage.tables
            }
            return cascade_streams(
                streams,
                warehouse.gold,
                warehouse.quarantine,
                args.lineage,
                args.members,
            )
        case unknown:
            raise ValueError(f"there is no streaming job {unknown}")


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    if args.catalog:
        return Warehouse.in_catalog(spark, args.catalog, args.format)
    return Warehouse.in_folder(spark, args.warehouse)


def _read_responses(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.responses:
        df = spark.read.schema(RESPONSE_SCHEMA).parquet(args.responses)
    else:
        df = (
            _open_warehouse(spark, args)
            .landing.read(landing.RESPONSES)
            .drop(landing.RUN_PARTITION)
        )
    return df.filter(col("run_at") >= args.since) if args.since else df


def _build_typing(args: Namespace) -> TypingConfig:
    return TypingConfig(
        InferenceConfig(args.min_percent, args.sample_size, args.protect_identifiers)
    )


def _report_outcomes(warehouse: Warehouse, outcomes: list[TableOutcome]) -> int:
    publish_report(warehouse.reports, outcomes)
    return _exit_code(outcomes)


def _exit_code(outcomes: list[TableOutcome]) -> int:
    return int(any(outcome.status is TableStatus.FAILED for outcome in outcomes))
