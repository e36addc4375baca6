"""Streaming version of the Gold cascade filter, where child rows may arrive long before their parents.

A stream-stream join would hold all pending rows for a key in a single task's state. Instead, pending rows are buffered
in Parquet tables, and each micro-batch promotes them using the regular semi-join, which splits skewed keys.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pmod, struct, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from cadinho.lineage import Lineage, ParentLink, RootFilter
from cadinho.operators.combine import union_all
from cadinho.operators.narrowing import (
    normalize_join_keys,
    anti_join_parent,
    semi_join_parent,
    filter_members,
)
from cadinho.session import cached, run_concurrently
from cadinho.sources.tables import TableStore, observe_partitions
from cadinho.streaming.runner import BATCH_ID_COLUMN, append_batch

BUCKET_COLUMN = "link_bucket"


def cascade_streams(
    streams: Mapping[str, DataFrame],
    gold: TableStore,
    pending_store: TableStore,
    lineage: Lineage,
    members: Sequence[str],
    num_buckets: int = 16,
) -> DataStreamWriter:
    """Append each row to Gold in the first micro-batch by which it and all its ancestors have arrived.

    Unmatched rows with a non-null foreign key are buffered in `pending_store` with no TTL and removed once promoted.
    Pending tables are hash-partitioned by foreign key, so only the buckets of new parent keys are scanned.
    `num_buckets` must not change for the lifetime of those tables.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        appended_counts = {}
        with cached(batch_df):
            for table in lineage.tables:
                incoming_df, rule = batch_df.filter(f"{table} IS NOT NULL").select(
                    f"{table}.*"
                ), lineage.rule(table)
                if isinstance(rule, RootFilter):
                    filtered_df = filter_members(
                        incoming_df, rule.column, members, lineage.integer_keys
                    )
                    appended_counts[table] = append_batch(
                        gold, table, filtered_df, batch_id
                    )
                else:
                    child_batch = _ChildBatch(
                        gold,
                        pending_store,
                        rule,
                        lineage.integer_keys,
                        num_buckets,
                        batch_id,
                    )
                    appended_counts[table] = child_batch.advance(
                        incoming_df, appended_counts[rule.parent]
                    )

    # Union all streams into one query so they share batch boundaries. Each row is wrapped in a struct named after its table.
    combined_df = union_all(
        streams[table].select(struct("*").alias(table)) for table in lineage.tables
    )
    return combined_df.writeStream.foreachBatch(write_batch)


@dataclass(frozen=True)
class _ChildBatch:
    """Processes one micro-batch of a child table."""

    gold: TableStore
    waiting: TableStore
    link: ParentLink
    integer_keys: bool
    buckets: int
    batch_id: int

    def advance(self, incoming_df: DataFrame, new_parent_count: int) -> int:
        """Append matched rows to Gold, buffer unmatched rows, and return the number appended to Gold.

        Gold is written before pending rows are removed, so a crash cannot lose data.
        """
        link = self.link
        parent_df = self.gold.read(self.link.parent)
        foreign_key, parent_key = normalize_join_keys(
            incoming_df, parent_df, link, self.integer_keys
        )
        join_options = {"integer_keys": self.integer_keys}
        unmatched_df = anti_join_parent(
            incoming_df.filter(foreign_key.isNotNull()), parent_df, link, **join_options
        )
        unmatched_df = unmatched_df.withColumn(
            BUCKET_COLUMN, self._bucket(foreign_key)
        ).hint("rebalance", BUCKET_COLUMN)
        matched_df = semi_join_parent(incoming_df, parent_df, link, **join_options)
        if not (new_parent_count and self.waiting.exists(link.table)):
            return self._append(matched_df, unmatched_df)

        new_parents_df = self.gold.read_partitions(
            link.parent, BATCH_ID_COLUMN, [self.batch_id]
        )
        buckets = [
            bucket
            for (bucket,) in new_parents_df.select(self._bucket(parent_key))
            .distinct()
            .collect()
        ]
        pending_df = self.waiting.read_partitions(
            link.table, BUCKET_COLUMN, buckets
        ).filter(col(BATCH_ID_COLUMN) < self.batch_id)
        promoted_df = semi_join_parent(
            pending_df,
            new_parents_df,
            link,
            parent_rows=new_parent_count,
            **join_options,
        )
        # Collect the source partitions of promoted rows during the Gold write. Incoming rows have nulls in these columns.
        matched_df, observation = observe_partitions(
            matched_df.unionByName(promoted_df, allowMissingColumns=True),
            [BUCKET_COLUMN, BATCH_ID_COLUMN],
        )
        appended_count = self._append(
            matched_df.drop(BUCKET_COLUMN, BATCH_ID_COLUMN), unmatched_df
        )
        if affected_partitions := [
            partition
            for partition in observation.get["partitions"]
            if partition[BATCH_ID_COLUMN] is not None
        ]:
            remaining_df = anti_join_parent(
                pending_df,
                new_parents_df,
                link,
                parent_rows=new_parent_count,
                **join_options,
            )
            self.waiting.rewrite_partitions(
                link.table,
                remaining_df,
                [BUCKET_COLUMN, BATCH_ID_COLUMN],
                affected_partitions,
            )
        return appended_count

    def _append(self, matched_df: DataFrame, unmatched_df: DataFrame) -> int:
        table = self.link.table
        if self.gold.exists(table):
            existing_df = self.gold.read_partitions(
                table, BATCH_ID_COLUMN, [self.batch_id]
            ).drop(BATCH_ID_COLUMN)
            if not existing_df.isEmpty():
                # On a batch retry, keep the rows already promoted, as they may no longer be in the pending table.
                matched_df = matched_df.exceptAll(existing_df).union(existing_df)
        writes = [
            (self.gold, table, matched_df, self.batch_id),
            (self.waiting, table, unmatched_df, self.batch_id, BUCKET_COLUMN),
        ]
        return run_concurrently(
            self.gold.spark, lambda args: append_batch(*args), writes
        )[0]

    def _bucket(self, key: Column) -> Column:
        return pmod(xxhash64(key), self.buckets)
