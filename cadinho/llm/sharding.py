"""Partition ordered groups of rows into contiguous shards, minimizing the size of the largest shard."""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    struct,
)

from cadinho.llm.frames import (
    bucketize,
    scratch,
    unused_column_name,
    text_digest,
    text_or_empty,
)
from cadinho.session import stage

# Groups are fetched in pages of this many size units. A page holds at most one group per unit.
_PAGE_UNITS = 1 << 17
_PAGES_PER_FETCH = 32
_CACHED_GROUPS = 1_000_000


class _GroupExtent(NamedTuple):
    """A group's cumulative size range, from `start` to `stop`, and the global `position` of its first row."""

    start: int
    stop: int
    position: int


def stored_size() -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text plus one separator."""
    return octet_length(text_or_empty()).cast("long") + 1


def shard_documents(documents: DataFrame, n_shards: int) -> DataFrame:
    """Run `assign_shards` by stored byte size, keeping identical texts in the same shard."""
    return assign_shards(documents, n_shards, stored_size(), text_digest(), ["doc_id"])


def assign_shards(
    rows: DataFrame,
    n_shards: int,
    size: Column,
    group_key: Column,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Add each row's `shard` and its `slot` within that shard, both numbered consecutively from 0.

    Rows are sorted by `group_key` and then `order_by`, nulls first, and groups are never split. A binary search finds
    the smallest capacity at which greedy packing needs at most `n_shards`, and that packing sets the boundaries.
    A group that exceeds the capacity gets its own shard, so the remaining shards are still balanced. If there are
    too few groups, the last shards stay empty.

    A null or negative size counts as 0, null keys form one group, and tied or duplicate rows get consecutive slots.
    The sort uses range partitioning, which distributes even a single huge group across many tasks.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    key_col, meta_col, offsets_col = (
        unused_column_name(rows, prefix) for prefix in ("group", "place", "before")
    )
    row_metadata = struct(
        spark_partition_id().alias("part"),
        monotonically_increasing_id().alias("serial"),
        greatest(size.cast("long"), lit(0)).alias("size"),
    )
    # Range partition boundaries come from sampling, so materialize the sorted rows before using them twice.
    sorted_rows = stage(
        rows.withColumn(key_col, group_key)
        .repartitionByRange(key_col, *order_by)
        .sortWithinPartitions(key_col, *order_by)
        .withColumn(meta_col, row_metadata)
    )
    offsets = stage(
        _partition_offsets(sorted_rows.select(f"{meta_col}.*")).select(
            struct("*").alias(offsets_col)
        )
    )
    joined = sorted_rows.join(
        broadcast(offsets), col(f"{meta_col}.part") == col(f"{offsets_col}.part")
    )
    position = col(f"{meta_col}.serial") + col(f"{offsets_col}.shift")
    sizes = joined.select(
        col(key_col).alias("group"),
        f"{meta_col}.*",
        f"{offsets_col}.offset",
        position.alias("position"),
    )
    with scratch(rows.sparkSession, "shards") as materialize:
        shard_starts = _find_minimax_boundaries(
            materialize(_group_extents(sizes)), n_shards
        )
    return (
        joined.withColumn("shard", bucketize(shard_starts[1:], position))
        .withColumn("slot", position - lit(shard_starts)[col("shard")])
        .drop(key_col, meta_col, offsets_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write to new `<path>/shard=<n>` directories. Reading a shard's files in name order yields rows in slot order."""
    sorted_rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)


def _partition_offsets(row_metadata: DataFrame) -> DataFrame:
    """Compute size and row offsets. With one row per shuffle partition, it is safe to sort in one task and broadcast."""
    totals = row_metadata.groupBy("part").agg(
        expr("sum(size) size"), expr("count(*) n"), expr("min(serial) serial")
    )
    return totals.selectExpr(
        "part",
        "sum(size) OVER (ORDER BY part) - size AS offset",
        "sum(n) OVER (ORDER BY part) - n - serial AS shift",
    )


def _group_extents(sizes: DataFrame) -> DataFrame:
    """Compute each group's `start` and `stop` size offsets, sorted so that range filters skip most files."""
    stop = col("offset") + F.sum("size").over(
        Window.partitionBy("part").orderBy("serial")
    )
    return (
        sizes.withColumn("stop", stop)
        .groupBy("group")
        .agg(
            expr("min(stop - size) AS start"),
            expr("max(stop) AS stop"),
            expr("min(position) AS position"),
        )
        .filter("stop > start")
        .orderBy("start")
        .drop("group")
    )


def _find_minimax_boundaries(groups: DataFrame, n_shards: int) -> list[int]:
    """Return the global position of each shard's first row."""
    total_size, max_group_size = groups.selectExpr(
        "coalesce(max(stop), 0)", "coalesce(max(stop - start), 0)"
    ).first()
    cache = _GroupPageCache(groups)

    def pack_shards(capacity: int) -> list[int]:
        start, boundaries = 0, [0]
        while len(boundaries) <= n_shards and (
            next_offsets := range(start + capacity, total_size, capacity)
        ):
            overflow_group = cache.holder(next_offsets)
            if overflow_group.start == start:
                if overflow_group.stop == total_size:
                    break
                overflow_group = cache.holder(
                    range(overflow_group.stop, total_size, capacity)
                )
            start = overflow_group.start
            boundaries.append(overflow_group.position)
        return boundaries

    avg_shard_size = max(-(-total_size // n_shards), 1)
    capacities = range(
        avg_shard_size if max_group_size <= avg_shard_size else 1,
        avg_shard_size + max_group_size + 1,
    )
    return pack_shards(
        capacities[
            bisect_left(
                capacities, True, key=lambda cap: len(pack_shards(cap)) <= n_shards
            )
        ]
    )


class _GroupPageCache:
    """Caches only the groups near candidate boundaries. The binary search revisits the same pages as it converges."""

    def __init__(self, groups: DataFrame):
        self._groups = groups
        self._pages: set[int] = set()
        self._known: list[_GroupExtent] = []

    def holder(self, offsets: range) -> _GroupExtent:
        """Return the group containing `offsets[0]`. The remaining offsets are prefetch hints."""
        if offsets[0] // _PAGE_UNITS not in self._pages:
            self._fetch(
                {offset // _PAGE_UNITS for offset in offsets[:_PAGES_PER_FETCH]}
            )
        return self._known[
            bisect_right(self._known, offsets[0], key=lambda group: group.start) - 1
        ]

    def _fetch(self, pages: set[int]) -> None:
        if len(self._known) > _CACHED_GROUPS:
            self._pages, self._known = set(), []
        predicate = " OR ".join(
            f"stop > {page * _PAGE_UNITS} AND start < {(page + 1) * _PAGE_UNITS}"
            for page in pages
        )
        self._pages |= pages
        self._known = sorted(
            {
                *self._known,
                *(
                    _GroupExtent(*row)
                    for row in self._groups.filter(predicate).collect()
                ),
            }
        )
