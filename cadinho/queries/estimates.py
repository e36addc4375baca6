"""Approximate profiling queries for large tables: cardinality, quantiles, key skew and foreign key discovery."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cadinho.functions.calendar import utc_date
from cadinho.operators import estimates
from cadinho.operators.combine import union_all
from cadinho.queries.inputs import ACCOUNTS, TYPED_LINEAGE, read_table, read_tables
from cadinho.transfers import AUDIT_COLUMN, RECIPIENT_COLUMN

AMOUNTS = {
    "plano_acao": "valor_total",
    "plano_acao_meta": "valor_meta",
    "plano_acao_meta_acao": "valor_acao",
    "relatorio_gestao": "valor_executado",
    "programa_beneficiario": "valor_beneficiario",
}
PERCENTS = (1, 25, 50, 75, 99)

SKEW_PRONE_KEYS = (
    ("plano_acao_historico", "id_plano_acao"),
    ("plano_acao", "id_programa"),
    ("plano_acao", RECIPIENT_COLUMN),
    ("programa_beneficiario", "id_programa"),
)
HOT_KEY_THRESHOLD = 0.01

ID_COLUMN_PATTERN = re.compile("^id_|_fk$")


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each account column, per load date and overall."""
    accounts = read_table(spark, data_dir, ACCOUNTS).withColumn(
        "load_day", utc_date(AUDIT_COLUMN).cast("string")
    )
    return estimates.estimate_distinct_counts(accounts, "load_day")


def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of each amount column, for use as thresholds in plausibility checks."""
    tables = read_tables(spark, data_dir, *AMOUNTS)
    return estimates.estimate_quantiles(
        {name: df.select(AMOUNTS[name]) for name, df in tables.items()}, PERCENTS
    )


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key values that account for at least 1% of a table's rows.

    These keys skew joins and may indicate a faulty integration generating excess rows.
    """
    tables = read_tables(spark, data_dir, *dict(SKEW_PRONE_KEYS))
    return union_all(
        estimates.find_hot_keys(tables[table], key, HOT_KEY_THRESHOLD).select(
            lit(table).alias("table_name"), lit(key).alias("column_name"), "*"
        )
        for table, key in SKEW_PRONE_KEYS
    )


def link_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the containment of each ID column in each parent key, for the plans table and its descendants.

    This helps discover foreign keys whose names differ from the keys they reference.
    """
    plan_tables = [
        table
        for table in TYPED_LINEAGE.tables
        if "plano_acao" in TYPED_LINEAGE.ancestry(table)
    ]
    tables = read_tables(spark, data_dir, *plan_tables)
    parent_keys = sorted(
        {
            (link.parent, link.key)
            for link in TYPED_LINEAGE.links
            if link.table in plan_tables
        }
    )
    candidates = [
        (table, name)
        for table in plan_tables
        for name in tables[table].columns
        if ID_COLUMN_PATTERN.search(name)
    ]
    columns = {
        f"{table}.{name}": tables[table].select(name) for table, name in candidates
    }
    pairs = [
        (".".join(child), ".".join(parent))
        for child in candidates
        for parent in parent_keys
        if child[0] != parent[0]
    ]
    return estimates.estimate_containment(columns, pairs)
