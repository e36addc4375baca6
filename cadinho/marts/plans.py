"""Marts with one row per plan or goal: summaries, amount reconciliation, and outstanding reports.

Exact duplicate rows are counted once in every table. Rows that share an id but otherwise differ count separately.
Child rows are aggregated by parent id before any join, which avoids both double counting and skewed join keys.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lit

from cadinho.operators.combine import labelled_union
from cadinho.operators.skew import deduplicate_rows, splittable_join

PLAN = "id_plano_acao"
GOAL = "id_meta_plano_acao"
REPORT = "id_relatorio_gestao"
VERDICTS = ("APROVADO", "RESSALVA", "REJEITADO")


def plan_summary(
    plans: DataFrame,
    goals: DataFrame,
    actions: DataFrame,
    reports: DataFrame,
    history: DataFrame,
) -> DataFrame:
    """Summarise each plan's amount, goal and action counts and totals, reports, and current status."""
    action_totals = (
        splittable_join(
            goals.select(GOAL, PLAN).distinct(),
            _aggregate_child_totals(actions, GOAL, "valor_acao"),
            GOAL,
        )
        .groupBy(PLAN)
        .agg(
            expr("sum(children) AS actions"),
            expr("sum(children_value) AS action_value"),
        )
    )
    report_stats = (
        deduplicate_rows(reports, PLAN, "data_envio")
        .groupBy(PLAN)
        .agg(expr("count(*) AS reports"), expr("max(data_envio) AS last_report_at"))
    )
    latest_statuses = (
        history.dropna(subset=["data_historico", "situacao"])
        .groupBy(PLAN)
        .agg(
            expr(
                "max(struct(data_historico, id_historico, situacao)).situacao AS current_status"
            )
        )
    )
    return (
        _max_per_key(plans, PLAN, "valor_total")
        .join(_aggregate_child_totals(goals, PLAN, "valor_meta"), PLAN, "left")
        .join(action_totals, PLAN, "left")
        .join(report_stats, PLAN, "left")
        .join(latest_statuses, PLAN, "left")
        .selectExpr(
            PLAN,
            "valor_total",
            "coalesce(children, 0) AS goals",
            "coalesce(children_value, 0) AS goal_value",
            "coalesce(actions, 0) AS actions",
            "coalesce(action_value, 0) AS action_value",
            "coalesce(reports, 0) AS reports",
            "last_report_at",
            "current_status",
        )
    )


def amount_mismatches(
    plans: DataFrame, goals: DataFrame, actions: DataFrame
) -> DataFrame:
    """Return plans and goals whose declared amount differs from the sum of their goals or actions, respectively."""

    def reconcile(
        parents: DataFrame,
        key: str,
        declared_col: str,
        children: DataFrame,
        amount_col: str,
    ) -> DataFrame:
        return (
            _max_per_key(parents, key, declared_col)
            .join(_aggregate_child_totals(children, key, amount_col), key)
            .toDF("parent_id", "declared", "children", "children_value")
            .withColumn("difference", expr("children_value - declared"))
            .filter("difference <> 0")
        )

    return labelled_union(
        {
            "plan": reconcile(plans, PLAN, "valor_total", goals, "valor_meta"),
            "goal": reconcile(goals, GOAL, "valor_meta", actions, "valor_acao"),
        },
        "kind",
    )


def open_accountability(
    plans: DataFrame, reports: DataFrame, reviews: DataFrame, as_of: date
) -> DataFrame:
    """Return plans that ended before `as_of` and have no accepted final report, with their current review stage."""
    latest_verdicts = (
        reviews.filter(col("resultado").isin(*VERDICTS))
        .groupBy(REPORT)
        .agg(
            expr(
                "max(struct(data_analise, id_relatorio_gestao_analise, resultado)) AS review"
            )
        )
    )
    final_reports = reports.filter("tipo_relatorio = 'FINAL'").select(REPORT, PLAN)
    plan_verdicts = (
        splittable_join(final_reports, latest_verdicts, REPORT, "left")
        .groupBy(PLAN)
        .agg(expr("max(review).resultado AS verdict"), expr("true AS reported"))
    )
    stage_expr = """
        CASE WHEN reported IS NULL THEN 'no_report'
             WHEN verdict IS NULL THEN 'unreviewed'
             WHEN verdict = 'REJEITADO' THEN 'rejected' END AS stage"""
    return (
        _max_per_key(plans, PLAN, "data_fim_vigencia")
        .toDF(PLAN, "ended_on")
        .filter(col("ended_on") < as_of)
        .join(plan_verdicts, PLAN, "left")
        .select(
            PLAN,
            "ended_on",
            expr(stage_expr),
            datediff(lit(as_of), "ended_on").alias("days_open"),
        )
        .filter("stage IS NOT NULL")
    )


def _max_per_key(df: DataFrame, key: str, value_col: str) -> DataFrame:
    return (
        df.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(F.max(value_col).alias(value_col))
    )


def _aggregate_child_totals(
    children: DataFrame, foreign_key: str, amount_col: str
) -> DataFrame:
    return (
        deduplicate_rows(children, foreign_key, amount_col)
        .groupBy(foreign_key)
        .agg(
            expr("count(*) AS children"),
            expr(f"coalesce(sum({amount_col}), 0) AS children_value"),
        )
    )
