"""Queries that replay a stored table through a streaming job, with restarts, and return its final output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cadinho.operators.combine import union_all
from cadinho.operators.paging import RUN_KEY_COLUMNS
from cadinho.plans.gold import CascadeFilter
from cadinho.plans.landing import RUN_PARTITION
from cadinho.plans.report import raise_on_failure
from cadinho.queries.inputs import (
    create_warehouse,
    read_responses,
    read_table,
    read_tables,
)
from cadinho.sources.tables import ParquetFiles
from cadinho.streaming import events, responses
from cadinho.streaming.cascade import cascade_streams
from cadinho.streaming.runner import replay
from cadinho.transfers import AUDIT_COLUMN, LINEAGE, MEMBER_TAX_IDS

PLAN_TYPES = {"situacao": "string", "valor_total": "decimal"}


def bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming records to Bronze; count responses, quarantined responses and records per run and endpoint."""
    warehouse = create_warehouse(spark)
    replay(
        partial(responses.append_records, warehouse=warehouse),
        _read_response_inputs(spark, data_dir),
    )
    counts_df = warehouse.reports.read(responses.RESPONSE_COUNTS_TABLE).select(
        *RUN_KEY_COLUMNS, "responses"
    )
    rejected_df = warehouse.quarantine.read(responses.UNUSABLE_RESPONSES_TABLE).select(
        *RUN_KEY_COLUMNS, "reason"
    )
    records_df = warehouse.bronze.read(
        responses.ARRIVED_RECORDS_TABLE
    ).withColumnRenamed(AUDIT_COLUMN, "run_at")
    return (
        union_all(
            [counts_df, rejected_df, records_df.select(*RUN_KEY_COLUMNS, "position")]
        )
        .groupBy(*RUN_KEY_COLUMNS)
        .agg(
            F.sum("responses").alias("responses"),
            count("reason").alias("quarantined"),
            count("position").alias("records"),
        )
    )


def run_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether all pages have arrived for each run and endpoint, so the Silver refresh can start."""
    reports = create_warehouse(spark).reports
    replay(
        partial(responses.track_readiness, reports=reports),
        _read_response_inputs(spark, data_dir),
    )
    return reports.read(responses.READINESS_TABLE).drop(RUN_PARTITION)


def type_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each endpoint's JSON keys and inferred types as pages arrive."""
    reports = create_warehouse(spark).reports
    replay(
        partial(responses.watch_types, reports=reports),
        _read_response_inputs(spark, data_dir),
    )
    return reports.read(responses.SCHEMAS_TABLE)


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each micro-batch into a typed Silver table and return the latest version of each plan."""
    silver = create_warehouse(spark).silver
    endpoint = "plano_acao"
    key = "id_plano_acao"
    job = partial(
        responses.upsert_records,
        silver=silver,
        endpoint=endpoint,
        key=key,
        types=PLAN_TYPES,
    )
    replay(job, _read_response_inputs(spark, data_dir))
    return silver.read(endpoint).select(key, *PLAN_TYPES, AUDIT_COLUMN)


def gold_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append deduplicated member status events to Gold and return the resulting history."""
    silver = ParquetFiles(spark, data_dir)
    gold = create_warehouse(spark).gold
    raise_on_failure(
        CascadeFilter(
            silver, gold, LINEAGE.leading_to("plano_acao"), MEMBER_TAX_IDS
        ).refresh()
    )
    replay(
        partial(events.feed_member_history, gold=gold),
        _read_event_inputs(spark, data_dir),
    )
    return gold.read(events.HISTORY_TABLE).select(*events.EVENT_COLUMNS)


def daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status events per day, updating earlier days as late events arrive."""
    gold = create_warehouse(spark).gold
    replay(partial(events.count_by_day, gold=gold), _read_event_inputs(spark, data_dir))
    return gold.read(events.DAILY_COUNTS_TABLE)


def gold_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream reviews of member reports to Gold, handling plans, reports and reviews that arrive out of order."""
    warehouse = create_warehouse(spark)
    table = "relatorio_gestao_analise"
    lineage = LINEAGE.leading_to(table)
    replay(
        lambda **streams: cascade_streams(
            streams, warehouse.gold, warehouse.quarantine, lineage, MEMBER_TAX_IDS
        ),
        read_tables(spark, data_dir, *lineage.tables),
    )
    reviews_df = warehouse.gold.read(table)
    return reviews_df.select(
        "id_relatorio_gestao",
        "id_relatorio_gestao_analise",
        "resultado",
        "data_analise",
    )


def _read_response_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {"responses": read_responses(spark, data_dir)}


def _read_event_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "events": read_table(spark, data_dir, events.HISTORY_TABLE).select(
            *events.EVENT_COLUMNS
        )
    }
