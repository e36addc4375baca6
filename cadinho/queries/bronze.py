"""Queries that ingest API responses into Bronze tables and profile their contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, count_distinct

from cadinho.operators import discovery, paging, records
from cadinho.plans import bronze, catalogue, landing
from cadinho.plans.report import publish_report, written
from cadinho.plans.silver import publish_split
from cadinho.queries.inputs import (
    AGREEMENTS,
    create_warehouse,
    read_with_schema,
    read_records,
    read_responses,
    read_table,
    read_responses_for_parsing,
)
from cadinho.session import checkpoint
from cadinho.transfers import AUDIT_COLUMN, ENDPOINTS, PRIMARY_KEYS, RECIPIENT_COLUMN

PLAN_KEYS = (
    "id_plano_acao",
    "id_programa",
    RECIPIENT_COLUMN,
    "nome_ente_recebedor",
    "data_inicio_vigencia",
    "valor_total",
    "prioritario",
    "objetivo",
    "fundo",
)
SIGNER_FIELDS = {"nome": ["nome"], "cargo": ["cargo"], "uf": ["orgao", "uf"]}


def ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each endpoint's all-string Bronze table and describe the columns of the tables written."""
    warehouse = create_warehouse(spark)
    outcomes = bronze.refresh_bronze(
        read_responses(spark, data_dir), warehouse.bronze, ENDPOINTS
    )
    publish_report(warehouse.reports, outcomes)
    return catalogue.describe_bronze_columns(warehouse.bronze, written(outcomes))


def ingest_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest only complete runs, and return the loaded run and failed run count for each endpoint."""
    warehouse = create_warehouse(spark)
    responses_df = read_responses(spark, data_dir)
    endpoints_df = responses_df.select("endpoint").distinct()
    endpoints = sorted(endpoint for (endpoint,) in endpoints_df.collect())
    outcomes = bronze.refresh_bronze_strictly(
        responses_df, warehouse.bronze, warehouse.reports, endpoints
    )
    publish_report(warehouse.reports, outcomes)
    failures_by_endpoint = warehouse.reports.read(bronze.FAILED_PAGES).groupBy(
        "endpoint"
    )
    return (
        endpoints_df.join(
            catalogue.describe_bronze_tables(warehouse.bronze, written(outcomes)),
            "endpoint",
            "left",
        )
        .join(
            failures_by_endpoint.agg(count_distinct("run_at").alias("failed_runs")),
            "endpoint",
            "left",
        )
        .fillna({"failed_runs": 0})
    )


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the load status (written, partial or skipped) for each run and endpoint."""
    reports = create_warehouse(spark).reports
    reports.replace("bronze_runs", paging.summarise_runs(scan_audit(spark, data_dir)))
    return reports.read("bronze_runs")


def append_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every run's records to the history table as raw JSON with pagination metadata."""
    store = create_warehouse(spark).bronze
    bronze.append_history(read_responses_for_parsing(spark, data_dir), store)
    return read_with_schema(
        store,
        bronze.RECORD_HISTORY,
        "response_id bigint, position int, endpoint string, slice_id bigint, record_offset bigint, "
        f"{AUDIT_COLUMN} timestamp, key_count int, raw_json string",
    )


def plan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action plans from the latest run, with their fields as strings."""
    return bronze.get_latest_run_rows(
        read_responses(spark, data_dir), "plano_acao", PLAN_KEYS
    )


def scan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and why each scan stopped, and count the pages that indicate possible data loss."""
    return paging.audit_scans(
        checkpoint(paging.get_latest_pages(read_responses_for_parsing(spark, data_dir)))
    )


def page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine responses that cannot be loaded, recording the reason and whether a retry succeeded."""
    quarantine = create_warehouse(spark).quarantine
    landing.quarantine_responses(
        read_responses_for_parsing(spark, data_dir), quarantine
    )
    return quarantine.read(landing.REJECTED_RESPONSES).select(
        "response_id", "endpoint", "reason", "recovered"
    )


def key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each endpoint's JSON keys by frequency and value type."""
    return discovery.key_inventory(read_records(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns added or removed in each run. A refresh would apply these schema changes silently."""
    return discovery.detect_schema_drift(
        records.explode_response_keys(read_responses_for_parsing(spark, data_dir))
    )


def nested_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON path in the records to show the structure of values that Bronze stores as JSON strings."""
    return discovery.nested_paths(read_records(spark, data_dir))


def repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records duplicated within a run by unstable pagination."""
    responses_df = read_responses_for_parsing(spark, data_dir)
    pages_df = paging.get_pages_before_stop(
        checkpoint(paging.get_latest_pages(responses_df))
    )
    return records.find_duplicate_records(
        records.explode_response_records(
            paging.get_responses_for_pages(responses_df, pages_df)
        ),
        PRIMARY_KEYS,
    )


def record_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest complete run's inserts, updates and deletes, which a full refresh does not expose."""
    changes_df = bronze.diff_latest_runs(
        read_responses_for_parsing(spark, data_dir), PRIMARY_KEYS
    )
    return changes_df.withColumn("changed_keys", array_join("changed_keys", ","))


def flatten_signers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten agreement signers into a child table and quarantine rows with a malformed signer array."""
    warehouse = create_warehouse(spark)
    table = "termo_adesao_signatario"
    agreements_df = read_table(spark, data_dir, AGREEMENTS)
    signers_df = records.flatten_json_array(
        agreements_df, "signatarios", ["id_termo_adesao"], SIGNER_FIELDS
    )
    invalid_df = records.find_invalid_json_arrays(agreements_df, "signatarios")
    publish_split(table, signers_df, invalid_df, warehouse.bronze, warehouse.quarantine)
    return warehouse.bronze.read(table)
