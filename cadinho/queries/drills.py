"""Failure simulations for the Gold refresh. Each runs the real job in an isolated warehouse."""

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cadinho.plans.audit import GOLD_AUDIT, audit_gold
from cadinho.plans.gold import CascadeFilter, EmptyParentPolicy
from cadinho.plans.report import TableStatus, raise_on_failure
from cadinho.queries.inputs import TYPED_LINEAGE, create_warehouse
from cadinho.session import run_concurrently, new_work_folder, create_small_dataframe
from cadinho.sources.folder_store import FolderStore, VersionPointer
from cadinho.sources.tables import ParquetFiles
from cadinho.transfers import LINEAGE, MEMBER_TAX_IDS


class _SimulatedCrash(BaseException):
    """Simulates a killed process. Extends BaseException to bypass per-table error handling."""


class _CrashingStore(FolderStore):
    """A store that crashes on tables at lineage depth 2 or more, after writing their files but before committing."""

    def _publish(self, table: str, pointer: VersionPointer) -> None:
        if TYPED_LINEAGE.depth(table) > 1:
            raise _SimulatedCrash
        super()._publish(table, pointer)


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash and resume a refresh, and return each table's row count and the attempt that completed it."""
    silver = ParquetFiles(spark, data_dir)
    path = new_work_folder(spark, "gold").path
    run_id = "restart-drill"
    job = CascadeFilter(
        silver,
        _CrashingStore(spark, path),
        TYPED_LINEAGE,
        MEMBER_TAX_IDS,
        EmptyParentPolicy.CLEAR,
    )
    with suppress(_SimulatedCrash):
        job.refresh(run_id=run_id)

    outcomes = replace(job, gold=FolderStore(spark, path)).refresh(run_id=run_id)
    raise_on_failure(outcomes)
    rows = (
        (
            outcome.endpoint,
            1 if outcome.status is TableStatus.REUSED else 2,
            outcome.rows,
        )
        for outcome in outcomes
    )
    return create_small_dataframe(
        spark, rows, "table_name string, attempt int, gold_rows bigint"
    )


def empty_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh existing Gold tables with no members under each policy, and report which are cleared or left stale."""
    silver = ParquetFiles(spark, data_dir)
    lineage = LINEAGE.leading_to("plano_acao_meta_acao")

    def run_scenario(policy: EmptyParentPolicy) -> list[tuple]:
        job = CascadeFilter(
            silver,
            create_warehouse(spark).gold,
            lineage,
            MEMBER_TAX_IDS,
            EmptyParentPolicy.CLEAR,
        )
        initial_outcomes = job.refresh()
        no_members_outcomes = replace(job, members=(), on_empty_parent=policy).refresh()
        raise_on_failure(initial_outcomes + no_members_outcomes)
        return [
            (
                policy,
                after.endpoint,
                after.status,
                before.rows,
                job.gold.row_count(after.endpoint),
            )
            for before, after in zip(initial_outcomes, no_members_outcomes, strict=True)
        ]

    results = run_concurrently(
        spark, run_scenario, [EmptyParentPolicy.SKIP, EmptyParentPolicy.CLEAR]
    )
    return create_small_dataframe(
        spark,
        (row for policy_rows in results for row in policy_rows),
        "policy string, table_name string, status string, rows_before bigint, rows_after bigint",
    )


def stale_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh with no members under the skip policy, then audit each Gold table for stale rows."""
    warehouse = create_warehouse(spark)
    initial_job = CascadeFilter(
        ParquetFiles(spark, data_dir),
        warehouse.gold,
        TYPED_LINEAGE,
        MEMBER_TAX_IDS,
        EmptyParentPolicy.CLEAR,
    )
    no_members_job = replace(
        initial_job, members=(), on_empty_parent=EmptyParentPolicy.SKIP
    )
    raise_on_failure(initial_job.refresh() + no_members_job.refresh())
    warehouse.reports.replace(GOLD_AUDIT, audit_gold(no_members_job))
    return warehouse.reports.read(GOLD_AUDIT)
