"""Gold: filter each Silver table to the rows that belong to a list of members."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from cadinho.functions.names import MissingColumnsError
from cadinho.lineage import Lineage, ParentLink, RootFilter
from cadinho.operators.narrowing import (
    Members,
    propagate_parent_labels,
    semi_join_parent,
    filter_members,
)
from cadinho.plans.report import (
    TableOutcome,
    SkipTable,
    TableStatus,
    attempt,
    attempt_concurrently,
)
from cadinho.plans.resume import (
    build_fingerprint,
    reuse_if_up_to_date,
    read_table_fingerprint,
)
from cadinho.session import Result, run_concurrently, session_settings
from cadinho.sources.tables import TableSource, TableStore

TIER = "gold"
# Child table property that stores the fingerprint of the parent table it was filtered by.
FILTERED_BY_PROPERTY = "narrowed_by"


class EmptyParentPolicy(StrEnum):
    """How to handle a child table whose Gold parent is empty: skip it, truncate it or fail."""

    SKIP = "skip"
    CLEAR = "clear"
    FAIL = "fail"


class MissingKeyPolicy(StrEnum):
    """How to handle a table that is missing its filter column: fail, skip it or truncate it.

    A child whose parent is missing the join key is skipped under `FAIL` and `SKIP`, and truncated under `CLEAR`.
    """

    FAIL = "fail"
    SKIP = "skip"
    CLEAR = "clear"


@dataclass(frozen=True)
class CascadeFilter:
    """Filters the root tables by member, then semi-joins each child to its stored Gold parent."""

    silver: TableSource
    gold: TableStore
    lineage: Lineage
    members: Members
    on_empty_parent: EmptyParentPolicy = EmptyParentPolicy.SKIP
    on_absent_key: MissingKeyPolicy = MissingKeyPolicy.FAIL

    def refresh(
        self, only: Collection[str] | None = None, run_id: str | None = None
    ) -> list[TableOutcome]:
        """Overwrite the Gold tables in dependency order, running independent branches concurrently.

        only: write only these tables, reading their parents as currently stored.
        run_id: makes the run resumable. A retry with the same id reuses the completed tables.

        A failed table blocks its descendants, which would otherwise use stale keys. Other branches are unaffected.
        """
        selected_tables = (
            self.lineage.tables
            if only is None
            else [self.lineage.rule(table).table for table in only]
        )

        def refresh_table(
            table: str, parent_outcome: TableOutcome | None
        ) -> TableOutcome | None:
            if table not in selected_tables:
                return None
            if parent_outcome and parent_outcome.status in (
                TableStatus.FAILED,
                TableStatus.BLOCKED,
            ):
                return TableOutcome(
                    TIER,
                    table,
                    TableStatus.BLOCKED,
                    error=f"{parent_outcome.endpoint} was not refreshed",
                )
            return attempt(TIER, table, partial(self._publish, run_id=run_id))

        return [outcome for outcome in self.for_each_table(refresh_table) if outcome]

    def for_each_table(
        self, step: Callable[[str, Result | None], Result]
    ) -> list[Result]:
        """Call `step(table, parent_result)` for each table as soon as its parent completes."""

        def traverse(
            rules: Sequence[RootFilter | ParentLink], parent_result: Result | None
        ) -> list[Result]:
            def run_branch(rule: RootFilter | ParentLink) -> list[Result]:
                result = step(rule.table, parent_result)
                return [result, *traverse(self.lineage.children(rule.table), result)]

            return [
                result
                for results in run_concurrently(self.gold.spark, run_branch, rules)
                for result in results
            ]

        return traverse(self.lineage.roots, None)

    def absent_key(self, rule: RootFilter | ParentLink) -> tuple[str, str] | None:
        """Return (table, column) if a column required by `rule` is missing from the stored tables, otherwise None."""
        if isinstance(rule, ParentLink) and rule.key not in self.gold.columns(
            rule.parent
        ):
            return rule.parent, rule.key
        return (
            None
            if rule.column in self.silver.columns(rule.table)
            else (rule.table, rule.column)
        )

    def _publish(self, table: str, run_id: str | None) -> int:
        if not self.silver.exists(table):
            raise SkipTable("there is no Silver table")
        rule = self.lineage.rule(table)
        filtered_by = (
            self.members
            if isinstance(rule, RootFilter)
            else read_table_fingerprint(self.gold, rule.parent)
        )
        fingerprint = build_fingerprint(
            run_id,
            read_table_fingerprint(self.silver, table),
            rule,
            self.lineage.integer_keys,
            filtered_by,
        )
        reuse_if_up_to_date(self.gold, table, fingerprint)
        properties = (
            fingerprint
            if isinstance(rule, RootFilter)
            else {**fingerprint, FILTERED_BY_PROPERTY: filtered_by}
        )
        return self.gold.replace(table, self._narrowed(rule), properties=properties)

    def _narrowed(self, rule: RootFilter | ParentLink) -> DataFrame:
        parent_row_count = (
            None if isinstance(rule, RootFilter) else self._checked_parent_rows(rule)
        )
        df = self.silver.read(rule.table)
        integer_keys = self.lineage.integer_keys
        if missing_key := self.absent_key(rule):
            if self.on_absent_key != MissingKeyPolicy.CLEAR:
                self._stop_for_absent_key(rule.table, *missing_key)
            return df.limit(0)
        if isinstance(rule, RootFilter):
            return filter_members(df, rule.column, self.members, integer_keys)
        return semi_join_parent(
            df,
            self.gold.read(rule.parent),
            rule,
            integer_keys=integer_keys,
            parent_rows=parent_row_count,
        )

    def _stop_for_absent_key(
        self, table: str, table_missing_key: str, column: str
    ) -> None:
        if table_missing_key != table:
            raise SkipTable(f"Gold table {table_missing_key} has no column {column}")
        raise (
            MissingColumnsError
            if self.on_absent_key == MissingKeyPolicy.FAIL
            else SkipTable
        )(f"{table} has no column {column}")

    def _checked_parent_rows(self, link: ParentLink) -> int:
        if not self.gold.exists(link.parent):
            raise SkipTable(f"there is no Gold table {link.parent}")
        row_count = self.gold.row_count(link.parent)
        if not row_count and self.on_empty_parent != EmptyParentPolicy.CLEAR:
            error_type = (
                SkipTable
                if self.on_empty_parent == EmptyParentPolicy.SKIP
                else ValueError
            )
            raise error_type(f"Gold table {link.parent} is empty")
        return row_count


def build_gold_views(
    silver: TableSource, lineage: Lineage, members: Members
) -> dict[str, DataFrame]:
    """Return the rows `CascadeFilter` keeps as lazy DataFrames. Cheaper than writing tables if few columns are needed."""
    views = silver.read_all(*lineage.tables)
    for table in lineage.tables:
        rule = lineage.rule(table)
        if isinstance(rule, RootFilter):
            views[table] = filter_members(
                views[table], rule.column, members, lineage.integer_keys
            )
        else:
            views[table] = semi_join_parent(
                views[table],
                views[rule.parent],
                rule,
                integer_keys=lineage.integer_keys,
            )
    return views


def refresh_by_label(
    silver: TableSource,
    gold: TableStore,
    lineage: Lineage,
    label_column: str,
    label_expr: Column,
) -> list[TableOutcome]:
    """Build the Gold tables for all groups at once, partitioned by the new column `label_column`.

    Root rows are labelled with `label_expr`; a child row appears once per distinct label of its parent rows.
    Each table is shuffled once. A child is written by its join tasks, each producing one file per label.
    """
    views = silver.read_all(*lineage.tables)
    for table in lineage.tables:
        rule = lineage.rule(table)
        if isinstance(rule, RootFilter):
            views[table] = views[table].withColumn(label_column, label_expr)
        else:
            views[table] = propagate_parent_labels(
                views[table], views[rule.parent], rule, label_column
            )

    def publish(table: str) -> int:
        df = views[table]
        if isinstance(lineage.rule(table), RootFilter):
            # Rebalancing coalesces a small group into one file and splits a large one across many tasks.
            df = df.hint("rebalance", label_column)
        return gold.replace(table, df, partition_by=[label_column])

    with session_settings(gold.spark, _join_and_write_settings(gold.spark)):
        return attempt_concurrently(gold.spark, TIER, lineage.tables, publish)


def _join_and_write_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings that keep tasks small when they both join rows and sort them by label."""
    advisory_partition_size = spark.conf.get(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    return {
        # A hash join avoids an extra sort. If the labels exceed this size, Spark keeps the sort-merge join, which can spill.
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": advisory_partition_size,
        # There is no rebalance after the join, so it must split skewed partitions at a lower threshold.
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": advisory_partition_size,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        # The label side grows with the parent, and a broadcast join would make each task sort a whole input split.
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
