"""Queries over the bank account history, stored as weekly full snapshots appended to one table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cadinho.operators.snapshots import LoadHistory
from cadinho.plans.merge import MERGE_REPORT_SCHEMA, merge_loads
from cadinho.queries.inputs import ACCOUNTS, create_warehouse, read_table
from cadinho.session import create_small_dataframe
from cadinho.transfers import AUDIT_COLUMN

AS_OF = datetime(2025, 6, 25, tzinfo=UTC)


def latest_accounts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the latest record for each account as of the given time."""
    return _read_account_history(spark, data_dir).latest(as_of)


def account_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed between the two latest loads."""
    return _read_account_history(spark, data_dir).last_changes()


def account_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each account's versions with their validity periods (SCD Type 2)."""
    silver = create_warehouse(spark).silver
    table = "plano_acao_dado_bancario_versions"
    silver.replace(table, _read_account_history(spark, data_dir).versions())
    return silver.read(table)


def upsert_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the loads in order into a current-state table, soft-delete missing accounts, and report on each load."""
    warehouse = create_warehouse(spark)
    table = "plano_acao_dado_bancario"
    merge_stats = merge_loads(
        _read_account_history(spark, data_dir),
        warehouse.silver,
        table,
        {"saldo": "decimal"},
    )
    warehouse.reports.replace(
        "merged_loads",
        create_small_dataframe(spark, merge_stats, MERGE_REPORT_SCHEMA).coalesce(1),
    )
    return warehouse.silver.read(table)


def _read_account_history(spark: SparkSession, data_dir: str) -> LoadHistory:
    accounts = read_table(spark, data_dir, ACCOUNTS)
    return LoadHistory(
        accounts,
        key="id_dado_bancario",
        tracked=("situacao_conta", "saldo"),
        load=AUDIT_COLUMN,
    )
