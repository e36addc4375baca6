"""Incrementally update Gold tables when the member list changes, without a full rebuild from Silver."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import bool_or, col, expr, lit

from cadinho.lineage import ParentLink, RootFilter
from cadinho.operators.narrowing import (
    normalize_join_keys,
    semi_join_parent,
    filter_members,
    flag_parent_matches,
    flag_members,
)
from cadinho.operators.skew import splittable_join
from cadinho.plans.gold import FILTERED_BY_PROPERTY, CascadeFilter
from cadinho.plans.report import raise_on_failure
from cadinho.plans.resume import (
    build_fingerprint,
    get_fingerprint,
    read_table_fingerprint,
)
from cadinho.session import checkpoint, run_concurrently

# True for retained rows, false for deleted rows and null for added rows.
_RETAINED_FLAG = "_stays"
_ADDED_FLAG = "_gained"


class TableChange(NamedTuple):
    table_name: str
    added_rows: int
    deleted_rows: int
    unchanged_rows: int


class _KeyChanges(NamedTuple):
    """A parent's changed join keys, flagged as added or removed, with a count of each."""

    keys: DataFrame
    gained: int
    lost: int


class _TableUpdate(NamedTuple):
    """A table's flagged rows (None if it is unaffected) and the key changes to propagate to each child."""

    table: str
    rows: DataFrame | None
    moved: Mapping[str, _KeyChanges]


def apply_member_change(cascade: CascadeFilter) -> list[TableChange]:
    """Update the stored Gold tables to match `cascade.members`. Silver must be unchanged since they were built.

    Each parent's added and removed keys are computed once, and only those propagate to its children. Tables with no
    incoming key changes are not read, and unchanged tables are not written. A child that is out of sync with its stored
    parent, after a skip or an interrupted update, is compared with all of the parent's keys instead, which makes the
    update idempotent. Missing tables are built as in a refresh.
    """
    gold, spark = cascade.gold, cascade.gold.spark
    planned_updates = cascade.for_each_table(
        lambda table, parent_update: _plan_table_update(cascade, table, parent_update)
    )
    updates = {update.table: update for update in planned_updates if update}
    changes = run_concurrently(
        spark, lambda update: _count_changes(cascade, update), updates.values()
    )
    fingerprints = {
        change.table_name: build_fingerprint(None)
        for change in changes
        if change.added_rows or change.deleted_rows
    }

    def write(table: str) -> None:
        properties = dict(fingerprints[table])
        if isinstance(rule := cascade.lineage.rule(table), ParentLink):
            properties[FILTERED_BY_PROPERTY] = get_fingerprint(
                fingerprints.get(rule.parent) or gold.properties(rule.parent)
            )
        gold.replace(
            table,
            updates[table]
            .rows.filter(f"{_RETAINED_FLAG} IS NOT FALSE")
            .drop(_RETAINED_FLAG),
            properties=properties,
        )

    run_concurrently(spark, write, fingerprints)
    outcomes = cascade.refresh(
        only=[table for table in cascade.lineage.tables if table not in updates]
    )
    raise_on_failure(outcomes)
    return changes + [
        TableChange(outcome.endpoint, outcome.rows, 0, 0)
        for outcome in outcomes
        if outcome.rows is not None
    ]


def _plan_table_update(
    cascade: CascadeFilter, table: str, parent_update: _TableUpdate | None
) -> _TableUpdate | None:
    rule = cascade.lineage.rule(table)
    if not cascade.gold.exists(table) or (
        isinstance(rule, ParentLink) and parent_update is None
    ):
        return None
    if cascade.absent_key(rule):
        return _TableUpdate(table, None, {})
    flagged_df = (
        _flag_root_changes(cascade, rule)
        if isinstance(rule, RootFilter)
        else _flag_child_changes(cascade, rule, parent_update)
    )
    if flagged_df is None:
        return _TableUpdate(table, None, {})
    changes_by_key, changes_by_child = {}, {}
    for link in cascade.lineage.children(table):
        if cascade.gold.exists(link.table) and not cascade.absent_key(link):
            _, parent_key = normalize_join_keys(
                cascade.gold.read(link.table),
                flagged_df,
                link,
                cascade.lineage.integer_keys,
            )
            if str(parent_key) not in changes_by_key:
                changes_by_key[str(parent_key)] = _compute_key_changes(
                    _get_key_presence(flagged_df, parent_key), link
                )
            changes_by_child[link.table] = changes_by_key[str(parent_key)]
    return _TableUpdate(table, flagged_df, changes_by_child)


def _flag_root_changes(cascade: CascadeFilter, root: RootFilter) -> DataFrame:
    stored_df = cascade.gold.read(root.table)
    integer_keys = cascade.lineage.integer_keys
    desired_df = filter_members(
        cascade.silver.read(root.table), root.column, cascade.members, integer_keys
    )
    added_df = splittable_join(
        desired_df, stored_df.select(root.column).distinct(), root.column, "left_anti"
    )
    flagged_df = flag_members(
        stored_df, root.column, cascade.members, _RETAINED_FLAG, integer_keys
    )
    return flagged_df.unionByName(added_df, allowMissingColumns=True)


def _flag_child_changes(
    cascade: CascadeFilter, link: ParentLink, parent_update: _TableUpdate
) -> DataFrame | None:
    filtered_by = cascade.gold.properties(link.table).get(FILTERED_BY_PROPERTY)
    is_in_sync = filtered_by is not None and filtered_by == read_table_fingerprint(
        cascade.gold, link.parent
    )
    key_changes = (
        parent_update.moved.get(link.table)
        if is_in_sync
        else _diff_child_and_parent_keys(cascade, link, parent_update)
    )
    if not key_changes or not (key_changes.gained or key_changes.lost):
        return None
    stored_df = cascade.gold.read(link.table)
    options = {"integer_keys": cascade.lineage.integer_keys}
    removed_keys = key_changes.keys.filter(f"NOT {_ADDED_FLAG}")
    added_keys = key_changes.keys.filter(_ADDED_FLAG)
    flagged_df = flag_parent_matches(
        stored_df,
        removed_keys,
        link,
        _RETAINED_FLAG,
        parent_rows=key_changes.lost,
        **options,
    ).withColumn(_RETAINED_FLAG, ~col(_RETAINED_FLAG))
    if not key_changes.gained:
        return flagged_df
    added_df = semi_join_parent(
        cascade.silver.read(link.table),
        added_keys,
        link,
        parent_rows=key_changes.gained,
        **options,
    )
    return flagged_df.unionByName(added_df, allowMissingColumns=True)


def _diff_child_and_parent_keys(
    cascade: CascadeFilter, link: ParentLink, parent_update: _TableUpdate
) -> _KeyChanges:
    """Compare the child's stored foreign keys with the keys its parent will have after the update."""
    child_df = cascade.gold.read(link.table)
    parent_df = (
        cascade.gold.read(link.parent)
        if parent_update.rows is None
        else parent_update.rows.filter(f"{_RETAINED_FLAG} IS NOT FALSE")
    )
    child_key, parent_key = normalize_join_keys(
        child_df, parent_df, link, cascade.lineage.integer_keys
    )
    present, absent = lit(True), lit(False)
    return _compute_key_changes(
        child_df.select(child_key, present, absent).union(
            parent_df.select(parent_key, absent, present)
        ),
        link,
    )


def _get_key_presence(flagged_df: DataFrame, key: Column) -> DataFrame:
    return flagged_df.select(
        key,
        expr(f"{_RETAINED_FLAG} IS NOT NULL"),
        expr(f"{_RETAINED_FLAG} IS NOT FALSE"),
    )


def _compute_key_changes(key_presence_df: DataFrame, link: ParentLink) -> _KeyChanges:
    """Compute the added and removed keys from (key, present before, present after) rows."""
    counts = Observation()
    changed_keys = checkpoint(
        key_presence_df.toDF("key", "before", "after")
        .groupBy("key")
        .agg(bool_or("before").alias("before"), bool_or("after").alias("after"))
        .filter("key IS NOT NULL AND before <> after")
        .observe(
            counts, expr("count_if(after) AS gained"), expr("count_if(before) AS lost")
        )
    )
    return _KeyChanges(
        changed_keys.select("key", "after").toDF(link.key, _ADDED_FLAG), **counts.get
    )


def _count_changes(cascade: CascadeFilter, update: _TableUpdate) -> TableChange:
    if update.rows is None:
        return TableChange(update.table, 0, 0, cascade.gold.row_count(update.table))
    counts = dict(update.rows.groupBy(_RETAINED_FLAG).count().collect())
    return TableChange(
        update.table, *(counts.get(flag, 0) for flag in (None, False, True))
    )
