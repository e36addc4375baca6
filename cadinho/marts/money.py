"""Planned transfer amounts aggregated by state and year, by recipient, and by programme.

Exact duplicate rows are counted once in every table. Rows that share an id but otherwise differ count separately.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, expr, row_number, when

from cadinho.functions.repairs import state_code
from cadinho.functions.tax_ids import restore_tax_id
from cadinho.operators.combine import labelled_union
from cadinho.operators.narrowing import is_member
from cadinho.operators.skew import deduplicate_rows
from cadinho.transfers import BENEFICIARY_COLUMN, RECIPIENT_COLUMN

PROGRAMME_ID = "id_programa"


def transfer_totals(plans: DataFrame, members: Sequence[str]) -> DataFrame:
    """Roll up plan counts, recipient counts, total value and member value by state and start year.

    An unknown start date maps to year 0. Subtotals have year -1, and the grand total has the state `ALL`.
    """
    deduplicated = deduplicate_rows(
        plans,
        RECIPIENT_COLUMN,
        "uf_ente_recebedor",
        "data_inicio_vigencia",
        "valor_total",
    )
    recipient_totals = deduplicated.groupBy(
        state_code(col("uf_ente_recebedor")).alias("state"),
        expr("coalesce(year(data_inicio_vigencia), 0) AS year"),
        RECIPIENT_COLUMN,
    ).agg(expr("count(*) AS plans"), expr("sum(valor_total) AS value"))
    member_value = when(
        is_member(deduplicated, RECIPIENT_COLUMN, members), col("value")
    )
    # A rollup of empty input has no grand total, so add a placeholder row with a null state and zero plans.
    placeholder_row = plans.sparkSession.sql("SELECT 0L AS plans")
    return (
        recipient_totals.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("state", "year")
        .agg(
            expr(
                "CASE grouping_id() WHEN 0 THEN 'state_year' WHEN 1 THEN 'state' ELSE 'all' END AS grain"
            ),
            F.sum("plans").alias("plans"),
            count_distinct(RECIPIENT_COLUMN).alias("recipients"),
            F.sum("value").alias("total_value"),
            F.sum(member_value).alias("member_value"),
        )
        .filter("plans > 0 OR grain = 'all'")
        .selectExpr(
            "grain",
            "coalesce(state, 'ALL') AS state_code",
            "coalesce(year, -1) AS start_year",
            "plans",
            "recipients",
            "coalesce(total_value, 0) AS total_value",
            "coalesce(member_value, 0) AS member_value",
        )
    )


def top_recipients(plans: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each state's `top_n` recipients by planned value, with their share of the state's total.

    Spark pushes the rank limit below the window's shuffle, so no single task receives all rows of a large state.
    """
    funded_plans = plans.filter(f"{RECIPIENT_COLUMN} IS NOT NULL AND valor_total > 0")
    recipient_totals = (
        deduplicate_rows(
            funded_plans, RECIPIENT_COLUMN, "uf_ente_recebedor", "valor_total"
        )
        .groupBy(
            state_code(col("uf_ente_recebedor")).alias("state_code"),
            col(RECIPIENT_COLUMN).alias("tax_id"),
        )
        .agg(expr("count(*) AS plans"), expr("sum(valor_total) AS total_value"))
    )
    state_totals = recipient_totals.groupBy("state_code").agg(
        expr("sum(total_value) AS state_value")
    )
    rank_window = Window.partitionBy("state_code").orderBy(
        desc("total_value"), "tax_id"
    )
    return (
        recipient_totals.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(state_totals, "state_code")
        .withColumn("state_share", expr("double(total_value) / double(state_value)"))
        .select("state_code", "place", "tax_id", "plans", "total_value", "state_share")
    )


def programme_uptake(
    programmes: DataFrame, beneficiaries: DataFrame, plans: DataFrame
) -> DataFrame:
    """Return each programme's budget, allocated and planned totals, beneficiary count, and how many filed no plan."""
    allocations = deduplicate_rows(
        beneficiaries, PROGRAMME_ID, BENEFICIARY_COLUMN, "valor_beneficiario"
    ).select(
        PROGRAMME_ID,
        restore_tax_id(col(BENEFICIARY_COLUMN)).try_cast("bigint").alias("tax_id"),
        col("valor_beneficiario").alias("allocated"),
    )
    filed_plans = deduplicate_rows(
        plans, PROGRAMME_ID, RECIPIENT_COLUMN, "valor_total"
    ).toDF(PROGRAMME_ID, "tax_id", "planned")
    amount_aggs = (expr("sum(allocated) AS allocated"), expr("sum(planned) AS planned"))
    uptake = (
        labelled_union({"allocation": allocations, "plan": filed_plans}, "source")
        .groupBy(PROGRAMME_ID, "tax_id")
        .agg(
            *amount_aggs,
            expr("bool_or(source = 'allocation') AS named"),
            expr("bool_or(source = 'plan') AS filed"),
        )
        .groupBy(PROGRAMME_ID)
        .agg(
            *amount_aggs,
            expr("count(tax_id) FILTER (WHERE named) AS beneficiaries"),
            expr("count(tax_id) FILTER (WHERE named AND NOT filed) AS without_plan"),
        )
    )
    measures = ("allocated", "planned", "beneficiaries", "without_plan")
    return (
        programmes.filter(f"{PROGRAMME_ID} IS NOT NULL")
        .groupBy(PROGRAMME_ID)
        .agg(expr("max(valor_global_programa) AS budget"))
        .join(uptake, PROGRAMME_ID, "left")
        .selectExpr(
            PROGRAMME_ID,
            "budget",
            *(f"coalesce({name}, 0) AS {name}" for name in measures),
        )
    )
