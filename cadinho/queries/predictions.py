"""Queries that fit a model and return its predictions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cadinho.models import reports, segments
from cadinho.queries.inputs import read_table, read_tables

CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)

_REPORT_TABLES = (
    "relatorio_gestao",
    "relatorio_gestao_analise",
    "plano_acao",
    "programa",
)


def rejection_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the rejection probability of each report submitted since the cutoff, to prioritize audits."""
    return reports.rejection_risk(
        *read_tables(spark, data_dir, *_REPORT_TABLES).values(), cutoff
    )


def review_delay(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the number of days to first review for each report submitted since the cutoff."""
    return reports.review_delay(
        *read_tables(spark, data_dir, *_REPORT_TABLES).values(), cutoff
    )


def recipient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster recipients into five segments by the number and size of their plans."""
    return segments.recipient_segments(read_table(spark, data_dir, "plano_acao"))
