"""Helpers for reading query inputs and creating the output warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cadinho.operators.paging import RESPONSE_SCHEMA
from cadinho.operators.records import explode_response_records
from cadinho.operators.skew import spread
from cadinho.session import new_work_folder, create_small_dataframe
from cadinho.sources.tables import ParquetFiles, TableSource
from cadinho.sources.warehouse import Warehouse
from cadinho.transfers import LINEAGE

RESPONSES = "api_respostas"
AGREEMENTS = "bronze_termo_adesao"
ACCOUNTS = "bronze_plano_acao_dado_bancario"

# The nine endpoints stored as typed tables in the data directory.
TYPED_LINEAGE = LINEAGE.leading_to(
    "plano_acao_historico",
    "plano_acao_meta_acao",
    "programa",
    "relatorio_gestao_analise_responsavel",
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return ParquetFiles(spark, data_dir).read(table)


def read_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> dict[str, DataFrame]:
    return ParquetFiles(spark, data_dir).read_all(*tables)


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the logged API responses with a fixed schema."""
    return spark.read.schema(RESPONSE_SCHEMA).parquet(f"{data_dir}/{RESPONSES}.parquet")


def read_responses_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the logged API responses, partitioned to use all cores even if the input is a single small file."""
    return spread(read_responses(spark, data_dir), "response_id")


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records from all valid responses across all runs."""
    return explode_response_records(read_responses_for_parsing(spark, data_dir))


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the cluster's shared directory."""
    return Warehouse.in_folder(spark, new_work_folder(spark, "warehouse").path)


def read_with_schema(
    source: TableSource, table: str, schema: str | StructType
) -> DataFrame:
    """Read a table and conform it to `schema`, filling missing columns with nulls.

    Return an empty DataFrame if the table does not exist.
    """
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        source.read(table).to(target_schema)
        if source.exists(table)
        else create_small_dataframe(source.spark, [], target_schema)
    )
