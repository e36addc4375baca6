"""Streaming jobs for API responses. Results are independent of arrival order, batch boundaries and restarts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr
from pyspark.sql.streaming import DataStreamWriter

from cadinho.functions.json_text import text_of
from cadinho.operators import paging
from cadinho.operators.inference import cast_columns, inferred_type_expr
from cadinho.operators.profiling import count_type_patterns
from cadinho.operators.records import extract_raw_records, explode_response_records
from cadinho.operators.snapshots import get_last_row_per_key
from cadinho.plans.landing import RUN_PARTITION, run_partition_expr
from cadinho.session import cached, run_concurrently
from cadinho.sources.tables import TableStore
from cadinho.sources.warehouse import Warehouse
from cadinho.streaming.runner import append_batch
from cadinho.transfers import AUDIT_COLUMN

ARRIVED_RECORDS_TABLE = "arrived_records"
UNUSABLE_RESPONSES_TABLE = "unusable_responses"
RESPONSE_COUNTS_TABLE = "response_counts"
ARRIVED_PAGES_TABLE = "arrived_pages"
READINESS_TABLE = "readiness"
SCHEMAS_TABLE = "schemas"

_BUCKET_COLUMN = "key_bucket"


def append_records(responses: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append records from valid responses to Bronze exactly once, and quarantine invalid responses with a reason.

    The `response_counts` report holds the number of responses per batch, run and endpoint.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected_df = (
            paging.flag_rejected_responses(batch_df)
            .filter("reason IS NOT NULL")
            .drop("records")
        )
        outputs = [
            (
                warehouse.bronze,
                ARRIVED_RECORDS_TABLE,
                extract_raw_records(batch_df, AUDIT_COLUMN),
            ),
            (warehouse.quarantine, UNUSABLE_RESPONSES_TABLE, rejected_df),
            (
                warehouse.reports,
                RESPONSE_COUNTS_TABLE,
                batch_df.groupBy(*paging.RUN_KEY_COLUMNS).agg(
                    expr("count(*) AS responses")
                ),
            ),
        ]
        run_concurrently(
            batch_df.sparkSession,
            lambda output: append_batch(*output, batch_id),
            outputs,
        )

    return responses.writeStream.foreachBatch(write_batch)


def track_readiness(responses: DataFrame, reports: TableStore) -> DataStreamWriter:
    """Maintain the `readiness` table, which shows whether all scans are complete for each run and endpoint.

    Received pages are logged without their bodies and partitioned by run. Each batch rereads only the runs it affects.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            append_batch(
                reports, ARRIVED_PAGES_TABLE, batch_df, batch_id, RUN_PARTITION
            )
            affected_runs = [
                run for (run,) in batch_df.select(RUN_PARTITION).distinct().collect()
            ]
        readiness_df = paging.check_run_readiness(
            reports.read_partitions(ARRIVED_PAGES_TABLE, RUN_PARTITION, affected_runs)
        )
        reports.overwrite_partitions(
            READINESS_TABLE,
            readiness_df.select("*", run_partition_expr()),
            RUN_PARTITION,
        )

    pages_df = paging.with_record_count(responses).select(
        *paging.PAGE_KEY_COLUMNS, "records", run_partition_expr()
    )
    return pages_df.writeStream.foreachBatch(write_batch)


def watch_types(responses: DataFrame, reports: TableStore) -> DataStreamWriter:
    """Maintain the `schemas` table with each endpoint's JSON keys and their types, inferred from all values seen so far.

    The streaming state holds a few counters per key, so Bronze is never rescanned.
    """
    values_df = (
        explode_response_records(responses)
        .select("endpoint", "fetched_at", explode("record").alias("key_name", "marked"))
        .withColumn("value", text_of(col("marked")))
    )
    schemas_df = count_type_patterns(
        values_df, ["endpoint", "key_name"], F.min("fetched_at").alias("first_seen")
    ).select(
        "endpoint",
        "key_name",
        inferred_type_expr().alias("type_name"),
        expr("filled_rows AS filled_values"),
        "first_seen",
    )
    return schemas_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: reports.replace(SCHEMAS_TABLE, batch_df)
    )


def upsert_records(
    responses: DataFrame,
    silver: TableStore,
    endpoint: str,
    key: str,
    types: Mapping[str, str],
    keys_per_range: int = 1_000_000,
    num_buckets: int = 1024,
) -> DataStreamWriter:
    """Upsert the latest record per integer `key` into a Silver table with the columns and types in `types`.

    Each row stores its source run, response and position, so stale or duplicate pages do not change the result.
    Key ranges are assigned round-robin to `num_buckets` partitions. Each batch reads and rewrites only those it affects.
    """
    version_columns = [AUDIT_COLUMN, "response_id", "position"]
    raw_df = explode_response_records(
        responses.filter(col("endpoint") == endpoint)
    ).select(
        *(text_of(col("record")[name]).alias(name) for name in (key, *types)),
        col("run_at").alias(AUDIT_COLUMN),
        *version_columns[1:],
    )
    typed_df = (
        cast_columns(raw_df, {**types, key: "bigint"})
        .filter(col(key).isNotNull())
        .withColumn(
            _BUCKET_COLUMN, expr(f"pmod({key} DIV {keys_per_range}, {num_buckets})")
        )
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df) as candidates_df:
            if silver.exists(endpoint):
                affected_buckets = [
                    bucket
                    for (bucket,) in batch_df.select(_BUCKET_COLUMN)
                    .distinct()
                    .collect()
                ]
                candidates_df = silver.read_partitions(
                    endpoint, _BUCKET_COLUMN, affected_buckets
                ).unionByName(batch_df)
            latest_df = get_last_row_per_key(
                candidates_df, [key, _BUCKET_COLUMN], [*version_columns, *types]
            ).select(*typed_df.columns)
            silver.overwrite_partitions(
                endpoint, latest_df.hint("rebalance", _BUCKET_COLUMN), _BUCKET_COLUMN
            )

    return typed_df.writeStream.foreachBatch(upsert_batch)
