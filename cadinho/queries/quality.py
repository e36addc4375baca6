"""Data quality queries that validate and repair primary keys, foreign keys and tax IDs in the typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cadinho.lineage import ParentLink
from cadinho.marts.members import proposed_tax_ids
from cadinho.marts.plausibility import RULES, implausible_rows
from cadinho.operators import integrity
from cadinho.operators.combine import labelled_union
from cadinho.operators.snapshots import get_last_row_per_key
from cadinho.plans.silver import publish_split
from cadinho.queries.inputs import (
    TYPED_LINEAGE,
    create_warehouse,
    read_table,
    read_tables,
)
from cadinho.session import run_concurrently
from cadinho.transfers import AUDIT_COLUMN, BENEFICIARY_COLUMN, PRIMARY_KEYS

# When deduplicating events, keep the row that sorts last by these columns.
EVENT_PRECEDENCE = (
    AUDIT_COLUMN,
    "data_historico",
    "situacao",
    "id_plano_acao",
    "observacao",
)


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, duplicate rows and keys with conflicting rows in each table that has a primary key."""
    tables = read_tables(
        spark,
        data_dir,
        *(table for table in TYPED_LINEAGE.tables if PRIMARY_KEYS[table]),
    )
    metrics = run_concurrently(
        spark,
        lambda table: integrity.count_key_conflicts(tables[table], PRIMARY_KEYS[table]),
        tables,
    )
    return labelled_union(dict(zip(tables, metrics, strict=True)))


def link_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null foreign keys, orphans, childless parents and maximum fan-out for each relationship used by Gold."""
    tables = read_tables(spark, data_dir, *TYPED_LINEAGE.tables)

    def compute_link_metrics(link: ParentLink) -> DataFrame:
        metrics = integrity.check_referential_integrity(
            tables[link.table], tables[link.parent], link
        )
        return metrics.select(lit(link.parent).alias("parent"), "*")

    return labelled_union(
        {link.table: compute_link_metrics(link) for link in TYPED_LINEAGE.links}
    )


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that have valid types but violate business rules, such as a review dated before its report."""
    return implausible_rows(read_tables(spark, data_dir, *RULES))


def dedupe_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the status history, keeping one entire row per ID, and quarantine rows with a null ID."""
    warehouse = create_warehouse(spark)
    table = "plano_acao_historico"
    key = "id_historico"
    history = read_table(spark, data_dir, table)
    deduplicated = get_last_row_per_key(
        history.filter(f"{key} IS NOT NULL"), [key], EVENT_PRECEDENCE
    )
    publish_split(
        table,
        deduplicated,
        history.filter(f"{key} IS NULL"),
        warehouse.silver,
        warehouse.quarantine,
    )
    silver_history = warehouse.silver.read(table)
    return silver_history.select(
        key, "id_plano_acao", "situacao", "data_historico", "observacao", "copies"
    )


def tax_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and validate each distinct raw beneficiary tax ID to show what an exact-match filter would miss."""
    return integrity.check_tax_ids(
        read_table(spark, data_dir, "programa_beneficiario"), BENEFICIARY_COLUMN
    )


def recover_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose replacements for missing or masked beneficiary tax IDs."""
    return proposed_tax_ids(
        *read_tables(spark, data_dir, "programa_beneficiario", "plano_acao").values()
    )
