"""Planned, agreed and spent amounts and account balances per plan, from both typed and string-only tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cadinho.functions.shapes import cast_to_type
from cadinho.operators.combine import union_all
from cadinho.operators.narrowing import parse_padded_integer
from cadinho.operators.skew import deduplicate_rows
from cadinho.transfers import AUDIT_COLUMN

PLAN_ID = "id_plano_acao"


def fund_execution(
    plans: DataFrame, reports: DataFrame, agreements: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return `planned`, `agreed`, `spent`, `balance` and the `unreadable_amounts` count for each plan.

    `spent` comes from the latest report with a non-null amount. A measure is null if it has no usable value.
    The four tables are unioned and aggregated once instead of using three joins, so skewed plans are reduced
    by map-side partial aggregation.
    """
    report_expr = "struct(data_envio, id_relatorio_gestao, valor_executado) AS report"
    inputs = [
        plans.selectExpr(PLAN_ID, "true AS is_plan", "valor_total AS planned"),
        reports.filter("valor_executado IS NOT NULL").selectExpr(PLAN_ID, report_expr),
        _get_latest_amounts(agreements, "valor_termo", "agreed"),
        _get_latest_amounts(accounts, "saldo", "balance"),
    ]
    return (
        union_all(inputs)
        .dropna(subset=PLAN_ID)
        .groupBy(PLAN_ID)
        .agg(
            expr("bool_or(is_plan) AS is_plan"),
            expr("max(planned) AS planned"),
            expr("try_sum(agreed) AS agreed"),
            expr("max(report).valor_executado AS spent"),
            expr("try_sum(balance) AS balance"),
            expr("count_if(unreadable) AS unreadable_amounts"),
        )
        .filter("is_plan")
        .drop("is_plan")
    )


def _get_latest_amounts(
    raw_df: DataFrame, source_col: str, output_col: str
) -> DataFrame:
    """Deduplicate a string-only table's latest load and parse its plan ids and amounts, flagging invalid amounts."""
    latest_load = raw_df.agg(F.max(AUDIT_COLUMN)).scalar()
    amount = cast_to_type(col(source_col), "decimal")
    return deduplicate_rows(
        raw_df.filter(col(AUDIT_COLUMN) == latest_load), PLAN_ID, source_col
    ).select(
        parse_padded_integer(col(PLAN_ID)).alias(PLAN_ID),
        amount.alias(output_col),
        (col(source_col).isNotNull() & amount.isNull()).alias("unreadable"),
    )
