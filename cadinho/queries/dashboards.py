"""Dashboard queries. They cover all plans, including those of non-members."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cadinho.marts import execution, money, plans, star, status, workload
from cadinho.queries.inputs import (
    ACCOUNTS,
    AGREEMENTS,
    create_warehouse,
    read_table,
    read_tables,
)
from cadinho.transfers import MEMBER_TAX_IDS

REPORTING_DATE = date(2025, 7, 1)

_PLAN_TREE = ("plano_acao", "plano_acao_meta", "plano_acao_meta_acao")


def plan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per plan with its goals, actions, reports and current status."""
    tables = read_tables(
        spark, data_dir, *_PLAN_TREE, "relatorio_gestao", "plano_acao_historico"
    )
    gold = create_warehouse(spark).gold
    gold.replace("plan_summary", plans.plan_summary(*tables.values()))
    return gold.read("plan_summary")


def amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plans and goals whose declared amount differs from the sum of their child amounts."""
    return plans.amount_mismatches(*read_tables(spark, data_dir, *_PLAN_TREE).values())


def open_accountability(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return plans that ended before `as_of` and still require an accepted final report."""
    tables = read_tables(
        spark, data_dir, "plano_acao", "relatorio_gestao", "relatorio_gestao_analise"
    )
    return plans.open_accountability(*tables.values(), as_of)


def transfer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate planned transfers by state and year, with subtotals and the amount going to members."""
    return money.transfer_totals(
        read_table(spark, data_dir, "plano_acao"), MEMBER_TAX_IDS
    )


def top_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten recipients in each state by total amount."""
    return money.top_recipients(read_table(spark, data_dir, "plano_acao"))


def programme_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each programme's budget with its allocated and planned amounts."""
    tables = read_tables(
        spark, data_dir, "programa", "programa_beneficiario", "plano_acao"
    )
    return money.programme_uptake(*tables.values())


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and duration of plan status transitions."""
    return status.status_transitions(
        read_table(spark, data_dir, "plano_acao_historico")
    )


def monthly_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plans in each status at the end of every month."""
    return status.monthly_backlog(read_table(spark, data_dir, "plano_acao_historico"))


def status_at_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each management report with its plan's status as of submission."""
    return status.status_at_report(
        *read_tables(
            spark, data_dir, "relatorio_gestao", "plano_acao_historico"
        ).values()
    )


def signer_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews, rejections and plans for each review signer."""
    table_names = (
        "relatorio_gestao_analise_responsavel",
        "relatorio_gestao_analise",
        "relatorio_gestao",
    )
    return workload.signer_workload(
        *read_tables(spark, data_dir, *table_names).values()
    )


def star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish plan and allocation facts with their shared dimensions, and return the facts joined to the dimensions."""
    gold = create_warehouse(spark).gold
    star.publish_star(
        *read_tables(
            spark, data_dir, "plano_acao", "programa_beneficiario", "programa"
        ).values(),
        gold
    )
    return star.read_star(gold)


def fund_execution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each plan's planned, agreed and spent amounts and its bank balance."""
    tables = read_tables(
        spark, data_dir, "plano_acao", "relatorio_gestao", AGREEMENTS, ACCOUNTS
    )
    gold = create_warehouse(spark).gold
    gold.replace("fund_execution", execution.fund_execution(*tables.values()))
    return gold.read("fund_execution")
