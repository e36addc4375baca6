"""Queries that cast all-string tables to typed columns and report how casting affects their values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from cadinho.functions import repairs
from cadinho.functions.names import silver_name
from cadinho.operators import discovery, inference, profiling
from cadinho.operators.profiling import PROFILE_KEY_COLUMNS
from cadinho.operators.records import explode_response_keys
from cadinho.plans import catalogue
from cadinho.plans.report import publish_report, raise_on_failure, written
from cadinho.plans.silver import TypingConfig, publish_split, refresh_silver
from cadinho.queries.inputs import (
    ACCOUNTS,
    AGREEMENTS,
    create_warehouse,
    read_records,
    read_table,
    read_tables,
    read_responses_for_parsing,
)
from cadinho.session import checkpoint
from cadinho.sources.tables import ParquetFiles
from cadinho.transfers import AUDIT_COLUMN, LINEAGE

BRONZE_PREFIX = "bronze_"
TEXT_ENDPOINTS = ("termo_adesao", "plano_acao_dado_bancario")

AGREEMENT_TYPES = {
    "id_termo_adesao": "bigint",
    "id_plano_acao": "bigint",
    "cnpj_aderente": "bigint",
    "numero_processo": "bigint",
    "parcelas": "bigint",
    "situacao": "string",
    "valor_termo": "decimal",
    "data_assinatura": "date",
    "registrado_em": "timestamp",
    "assinado_em": "timestamp_iso",
    "vigente": "string",
}
# Target types for the agreement columns whose casts may lose data.
LOSSY_AGREEMENT_TYPES = {
    "cnpj_aderente": "bigint",
    "numero_processo": "bigint",
    "parcelas": "bigint",
    "valor_termo": "decimal",
    "valor_contrapartida": "decimal",
    "data_assinatura": "date",
    "data_publicacao": "date",
    "registrado_em": "timestamp",
    "assinado_em": "timestamp_iso",
    "enviado_em": "timestamp_iso",
}
ACCOUNT_TYPES = {
    "id_dado_bancario": "bigint",
    "id_plano_acao": "bigint",
    "saldo": "decimal",
    "data_abertura": "date",
}


def refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the Silver agreement and account tables and return metadata and statistics for the written columns."""
    warehouse = create_warehouse(spark)
    outcomes = refresh_silver(
        _get_bronze_source(spark, data_dir), warehouse.silver, TEXT_ENDPOINTS
    )
    publish_report(warehouse.reports, outcomes)
    tables = warehouse.silver.read_all(*written(outcomes))
    columns_df = catalogue.describe_silver_columns(
        warehouse.silver, list(tables)
    ).withColumnRenamed("endpoint", "table_name")
    if not tables:
        return columns_df.selectExpr("*", "0L AS filled_rows", "0L AS distinct_values")
    stats_df = profiling.compute_column_stats(
        {
            name: profiling.cast_to_strings(df.drop(AUDIT_COLUMN))
            for name, df in tables.items()
        }
    )
    profile_df = columns_df.join(
        stats_df.select(*PROFILE_KEY_COLUMNS, "filled_rows", "distinct_values"),
        list(PROFILE_KEY_COLUMNS),
    )
    return profile_df.withColumn("table_name", concat(lit(BRONZE_PREFIX), "table_name"))


def protect_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver tables with tax IDs, bank codes and case numbers kept as strings; return the identifier profile."""
    profile_df = checkpoint(
        inference.profile_identifier_columns(_read_text_tables(spark, data_dir))
    )
    safe_types = {endpoint: {} for endpoint in TEXT_ENDPOINTS}
    for row in profile_df.collect():
        safe_types[row.table_name.removeprefix(BRONZE_PREFIX)][
            silver_name(row.column_name)
        ] = row.safe_type
    silver = create_warehouse(spark).silver
    raise_on_failure(
        refresh_silver(
            _get_bronze_source(spark, data_dir),
            silver,
            TEXT_ENDPOINTS,
            TypingConfig(declared=safe_types),
        )
    )
    return profile_df


def type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values matching each type pattern per column, to explain the inferred types."""
    return profiling.profile_type_patterns(_read_text_tables(spark, data_dir)).drop(
        "zero_led", "too_large"
    )


def infer_sampled(
    spark: SparkSession, data_dir: str, sample_size: int = 50
) -> DataFrame:
    """Infer types from a small sample and count the values each cast would lose across the full column."""
    return inference.check_sampled_types(
        _read_text_tables(spark, data_dir), sample_size
    )


def infer_tolerant(
    spark: SparkSession, data_dir: str, min_percent: int = 99
) -> DataFrame:
    """Infer types that match at least `min_percent` of values, so one malformed value does not force a string type."""
    return (
        profiling.profile_type_patterns(_read_text_tables(spark, data_dir))
        .withColumn("type_name", inference.inferred_type_expr(min_percent))
        .select(
            *PROFILE_KEY_COLUMNS,
            "type_name",
            "filled_rows",
            inference.mismatch_count_expr().alias("unmatched")
        )
    )


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null, blank and distinct counts, maximum length and most frequent value of each column."""
    return profiling.compute_column_stats(_read_text_tables(spark, data_dir)).drop(
        "table_rows", "filled_rows"
    )


def type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes in the inferred account column types between loads, which can break Silver consumers."""
    return inference.detect_type_drift(
        read_table(spark, data_dir, ACCOUNTS), AUDIT_COLUMN
    )


def cast_agreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the Silver agreements table using a declared schema; invalid values become null."""
    silver = create_warehouse(spark).silver
    typed_df = inference.cast_columns(
        read_table(spark, data_dir, AGREEMENTS), AGREEMENT_TYPES
    )
    silver.replace("termo_adesao", typed_df.select(*AGREEMENT_TYPES, AUDIT_COLUMN))
    return silver.read("termo_adesao")


def cast_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that casting would silently nullify or alter, per agreement column."""
    return profiling.count_conversion_losses(
        read_table(spark, data_dir, AGREEMENTS), LOSSY_AGREEMENT_TYPES
    )


def quarantine_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accounts that cast successfully to Silver, then quarantine and return the rest with their raw values."""
    warehouse = create_warehouse(spark)
    table = "plano_acao_dado_bancario"
    valid_df, rejected_df = inference.split_by_cast_validity(
        read_table(spark, data_dir, ACCOUNTS),
        ACCOUNT_TYPES,
        required=("id_dado_bancario", "id_plano_acao"),
    )
    publish_split(table, valid_df, rejected_df, warehouse.silver, warehouse.quarantine)
    return warehouse.quarantine.read(table).select(
        *ACCOUNT_TYPES, AUDIT_COLUMN, "failed_columns"
    )


def repair_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the agreements by nullifying placeholders and parsing non-standard amounts, dates and timestamps."""
    return read_table(spark, data_dir, AGREEMENTS).select(
        "id_termo_adesao",
        repairs.repair_code(col("situacao")).alias("situacao"),
        repairs.repair_amount(col("valor_contrapartida")).alias("valor_contrapartida"),
        repairs.repair_date(col("data_publicacao")).alias("data_publicacao"),
        repairs.repair_instant(col("enviado_em")).alias("enviado_em"),
    )


def normalise_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each source key to its Silver column name and flag collisions that would make a table fail."""
    return discovery.column_names(
        explode_response_keys(read_responses_for_parsing(spark, data_dir))
    )


def link_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag parent and child join keys that would be inferred as different types in Silver."""
    return discovery.check_join_key_types(read_records(spark, data_dir), LINEAGE.links)


def _get_bronze_source(spark: SparkSession, data_dir: str) -> ParquetFiles:
    return ParquetFiles(spark, data_dir, BRONZE_PREFIX + "{table}.parquet")


def _read_text_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, data_dir, AGREEMENTS, ACCOUNTS)
