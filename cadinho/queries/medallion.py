"""Queries that process API responses through multiple medallion tiers."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cadinho.plans import catalogue
from cadinho.plans.bronze import refresh_bronze, list_run_times
from cadinho.plans.gold import MissingKeyPolicy
from cadinho.plans.medallion import MedallionPipeline
from cadinho.plans.report import RUN_REPORT, publish_report, raise_on_failure, written
from cadinho.plans.silver import TypingConfig, refresh_silver
from cadinho.queries.inputs import create_warehouse, read_with_schema, read_responses
from cadinho.session import new_work_folder, create_small_dataframe
from cadinho.sources.warehouse import Warehouse
from cadinho.transfers import AUDIT_COLUMN, ENDPOINTS, SERVICE_LINEAGE

# Consumers of these Gold tables depend on their column types, so declare them instead of inferring them on each run.
HISTORY_TYPES = {
    "id_plano_acao": "bigint",
    "id_historico": "bigint",
    "situacao": "string",
    "data_historico": "timestamp",
}
SIGNER_TYPES = {
    "plano_acao_analise_fk": "bigint",
    "nome_responsavel": "string",
    "cargo_responsavel": "string",
}


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Bronze, Silver and Gold for all endpoints and return row counts per endpoint and tier.

    The count is null where no table was written.
    """
    warehouse = create_warehouse(spark)
    MedallionPipeline(warehouse).run(read_responses(spark, data_dir))
    tiers = ("bronze", "silver", "gold")
    row_count_exprs = (
        expr(f"max(rows) FILTER (WHERE tier = '{tier}') AS {tier}_rows")
        for tier in tiers
    )
    return warehouse.reports.read(RUN_REPORT).groupBy("endpoint").agg(*row_count_exprs)


def inferred_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Bronze and Silver for all endpoints, and publish a report of the inferred schemas."""
    warehouse = create_warehouse(spark)
    bronze_outcomes = refresh_bronze(
        read_responses(spark, data_dir), warehouse.bronze, ENDPOINTS
    )
    silver_outcomes = refresh_silver(warehouse.bronze, warehouse.silver, ENDPOINTS)
    publish_report(warehouse.reports, bronze_outcomes + silver_outcomes)
    warehouse.reports.replace(
        "silver_schemas",
        catalogue.describe_silver_columns(
            warehouse.silver, written(silver_outcomes)
        ).coalesce(1),
    )
    return warehouse.reports.read("silver_schemas")


def member_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed status history of the members' plans from the API responses."""
    return _build_gold_table(spark, data_dir, "plano_acao_historico", HISTORY_TYPES)


def plan_review_signers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of signers of the members' plan reviews from the API responses."""
    return _build_gold_table(
        spark, data_dir, "plano_acao_analise_responsavel", SIGNER_TYPES
    )


def catalog_runs(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Replay the runs, oldest first, into catalog tables and return the table metadata after each run.

    Tables are named `<tier>_<namespace>.<endpoint>`. Each write overwrites data and schema; a failed or skipped
    table retains its previous contents. A unique namespace is generated if none is given, and the table files are
    stored in the shared directory.
    """
    namespace = namespace or f"funds_{uuid4().hex}"
    path = new_work_folder(spark, "catalog").path
    warehouse = Warehouse.in_catalog(spark, f"{{tier}}_{namespace}", path=path)
    tiers = {
        "bronze": warehouse.bronze,
        "silver": warehouse.silver,
        "gold": warehouse.gold,
    }
    responses = read_responses(spark, data_dir)
    table_summaries = []
    for run_at in list_run_times(responses):
        MedallionPipeline(warehouse).run(responses.filter(col("run_at") == run_at))
        table_summaries += [
            (run_at, *summary)
            for summary in catalogue.describe_tables(tiers, ENDPOINTS)
        ]
    return create_small_dataframe(
        spark,
        table_summaries,
        "run_at timestamp, tier string, endpoint string, table_rows bigint, column_names array<string>, "
        f"{AUDIT_COLUMN} timestamp",
    )


def _build_gold_table(
    spark: SparkSession, data_dir: str, table: str, types: dict[str, str]
) -> DataFrame:
    """Run all tiers for one endpoint and its ancestors, and read its Gold table. Raise if any table fails.

    Only a few columns are returned, so name collisions among the other columns must not fail the job.
    """
    warehouse = create_warehouse(spark)
    typing_config = TypingConfig(declared={table: types}, number_collisions=True)
    job = MedallionPipeline(
        warehouse,
        SERVICE_LINEAGE.leading_to(table),
        typing=typing_config,
        on_absent_key=MissingKeyPolicy.SKIP,
    )
    raise_on_failure(job.run(read_responses(spark, data_dir)))
    column_types = {**types, AUDIT_COLUMN: "timestamp"}
    return read_with_schema(
        warehouse.gold,
        table,
        ", ".join(f"{name} {data_type}" for name, data_type in column_types.items()),
    )
