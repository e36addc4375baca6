"""Workload metrics for the signers of management report reviews."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, expr

from cadinho.functions.repairs import comparable_name
from cadinho.operators.skew import splittable_join

PLAN = "id_plano_acao"
REPORT = "id_relatorio_gestao"
REVIEW = "id_relatorio_gestao_analise"


def signer_workload(
    signatures: DataFrame, reviews: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return review, rejection and plan counts and the last review date per signer, ignoring name case and spacing."""
    signed_reviews = (
        signatures.select(
            comparable_name(col("nome_responsavel")).alias("reviewer"),
            col("relatorio_gestao_analise_fk").alias(REVIEW),
        )
        .distinct()
        .dropna()
    )
    verdicts = reviews.groupBy(REVIEW).agg(
        expr("bool_or(resultado = 'REJEITADO') AS rejected"),
        expr("max(data_analise) AS reviewed_at"),
    )
    # Deduplicate by reviewer and report first to avoid fan-out between a report's reviews and its plans.
    reviewer_reports = (
        splittable_join(
            signed_reviews, reviews.select(REVIEW, REPORT).distinct(), REVIEW
        )
        .drop(REVIEW)
        .distinct()
    )
    reviewer_plans = splittable_join(
        reviewer_reports, reports.select(REPORT, PLAN).dropna().distinct(), REPORT
    )
    return (
        splittable_join(signed_reviews, verdicts, REVIEW)
        .groupBy("reviewer")
        .agg(
            expr("count(*) AS reviews"),
            expr("count_if(rejected) AS rejections"),
            expr("max(reviewed_at) AS last_review_at"),
        )
        .join(
            reviewer_plans.groupBy("reviewer").agg(count_distinct(PLAN).alias("plans")),
            "reviewer",
            "left",
        )
        .selectExpr(
            "reviewer",
            "reviews",
            "rejections",
            "coalesce(plans, 0) AS plans",
            "last_review_at",
        )
    )
