"""Plan status history marts. History can be heavily skewed by plan, so no step buffers a plan's full history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    lag,
    lead,
    lit,
    struct,
    trunc,
)

from cadinho.functions.calendar import MICROS_PER_HOUR, micros_between, utc_date
from cadinho.operators.ordered import as_of_join, exact_median, with_previous_value
from cadinho.session import checkpoint, stage

PLAN_ID = "id_plano_acao"
# A plan's events are sorted by these columns, nulls first.
EVENT_ORDER = ("data_historico", "id_historico", "situacao")


def status_transitions(history: DataFrame) -> DataFrame:
    """Return the count, distinct plan count, and mean and median elapsed hours for each status transition."""
    group_cols = ["from_status", "to_status"]
    events = with_previous_value(
        _valid_events(history).distinct(),
        PLAN_ID,
        EVENT_ORDER,
        struct("situacao", "data_historico"),
    )
    transitions = stage(
        events.filter("previous IS NOT NULL").select(
            col("previous.situacao").alias("from_status"),
            col("situacao").alias("to_status"),
            PLAN_ID,
            micros_between("previous.data_historico", "data_historico").alias("wait"),
        )
    )
    return (
        transitions.groupBy(*group_cols)
        .agg(
            count("*").alias("transitions"),
            count_distinct(PLAN_ID).alias("plans"),
            (avg("wait") / MICROS_PER_HOUR).alias("mean_hours"),
        )
        .join(exact_median(transitions, group_cols, "wait"), group_cols)
        .withColumn("median_hours", col("median") / MICROS_PER_HOUR)
        .drop("median")
    )


def monthly_backlog(history: DataFrame) -> DataFrame:
    """Count the plans in each status at the end of each UTC month, from the first event's month to the last's.

    To avoid expanding every plan to every month, each status change adds 1 to the new status and subtracts 1 from
    the old one, and a running total gives the backlog. Both windows have at most one row per month in each partition.
    """
    month_end_statuses = (
        _valid_events(history)
        .groupBy(PLAN_ID, trunc(utc_date("data_historico"), "month").alias("month"))
        .agg(F.max(struct(*EVENT_ORDER))["situacao"].alias("entered"))
        .withColumn(
            "exited", lag("entered").over(Window.partitionBy(PLAN_ID).orderBy("month"))
        )
    )
    net_changes = checkpoint(
        month_end_statuses.selectExpr(
            "month", "stack(2, entered, 1, exited, -1) AS (situacao, flow)"
        )
        .filter("situacao IS NOT NULL")
        .groupBy("situacao", "month")
        .agg(F.sum("flow").alias("flow"))
    )
    last_month = lit(net_changes.agg(F.max("month")).first()[0]).cast("date")
    status_window = Window.partitionBy("situacao").orderBy("month")
    valid_to = coalesce(add_months(lead("month").over(status_window), -1), last_month)
    return (
        net_changes.select(
            "situacao",
            "month",
            valid_to.alias("until"),
            F.sum("flow").over(status_window).alias("plans"),
        )
        .filter("plans > 0")
        .selectExpr(
            "*", "explode(sequence(0, int(months_between(until, month)))) AS later"
        )
        .selectExpr("add_months(month, later) AS month_start", "situacao", "plans")
    )


def status_at_report(reports: DataFrame, history: DataFrame) -> DataFrame:
    """Return each report with its plan's status as of submission and when it was set; null before the first event."""
    submissions = (
        reports.select("id_relatorio_gestao", PLAN_ID, "data_envio").dropna().distinct()
    )
    return as_of_join(
        submissions,
        _valid_events(history).distinct(),
        PLAN_ID,
        "data_envio",
        EVENT_ORDER,
    ).selectExpr(
        *submissions.columns, "event.situacao", "event.data_historico AS status_at"
    )


def _valid_events(history: DataFrame) -> DataFrame:
    return history.select(PLAN_ID, *EVENT_ORDER).filter(
        f"{PLAN_ID} IS NOT NULL AND data_historico IS NOT NULL AND situacao IS NOT NULL"
    )
