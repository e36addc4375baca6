import random
from collections import Counter
from functools import cache

import pytest
from pyspark.sql.functions import col, expr, lit

from cadinho.llm import sharding
from cadinho.llm.sharding import assign_shards, shard_documents, write_shards
from cadinho.session import create_small_dataframe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import to_multiset


@cache
def smallest_maximum(sizes, num_shards):
    if num_shards == 1 or not sizes:
        return sum(sizes)
    return min(
        max(sum(sizes[:split]), smallest_maximum(sizes[split:], num_shards - 1))
        for split in range(1, len(sizes) + 1)
    )


def assert_contiguous_slots(assignments):
    counts = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in range(len(counts)) for slot in range(counts[shard])
    ]


@pytest.mark.parametrize(
    ("shards", "scale", "hot_rows"),
    [(1, 9, 0), (5, 9, 0), (7, 300_000, 0), (4, 9, 150), (90, 9, 0)],
)
def test_shard_boundaries_minimize_max_shard_size(
    split_spark, monkeypatch, shards, scale, hot_rows
):
    monkeypatch.setattr(sharding, "_CACHED_GROUPS", 10)
    rng = random.Random(shards)
    groups = [*(rng.randrange(60) for _ in range(200)), *[30] * hot_rows]
    rows = [(group, n, rng.randrange(scale)) for n, group in enumerate(groups)]
    df = create_small_dataframe(split_spark, rows, "g int, n int, bytes long")
    sharded_rows = sorted(
        assign_shards(df, shards, col("bytes"), col("g"), ["n"]).collect()
    )
    assert [row[:3] for row in sharded_rows] == sorted(rows)
    assert_contiguous_slots([row[3:] for row in sharded_rows])
    assert len({(row.g, row.shard) for row in sharded_rows}) == len(set(groups))
    group_sizes, shard_sizes = Counter(), Counter()
    for row in sharded_rows:
        group_sizes[row.g] += row.bytes
        shard_sizes[row.shard] += row.bytes
    assert len(shard_sizes) <= shards
    assert max(shard_sizes.values()) == smallest_maximum(
        tuple(group_sizes.values()), shards
    )


def test_isolates_oversized_group_and_balances_remaining_shards(spark):
    sharded_df = assign_shards(
        spark.range(41), 5, expr("if(id = 10, 1000, 1)"), col("id")
    )
    assert to_multiset(sharded_df.groupBy("shard").count()) == to_multiset(
        enumerate([10, 1, 10, 10, 10])
    )


def test_edge_case_rows_are_written_to_assigned_shards(spark, tmp_path):
    rows = [(1, None), (2, ""), (None, "é"), (3, "é"), (3, "é"), (4, "x" * 500_000)]
    rows += [(n, str(n)) for n in range(5, 30)]
    sharded_df = shard_documents(
        with_conflicting_columns(documents(spark, rows)).withColumn("slot", lit("old")),
        3,
    )
    assert to_multiset(sharded_df.select("doc_id", "text")) == to_multiset(rows)
    assert_contiguous_slots(
        sorted(map(tuple, sharded_df.select("shard", "slot").collect()))
    )
    assert sharded_df.filter("text = 'é'").select("shard").distinct().count() == 1
    assert_conflicting_columns_preserved(sharded_df)

    output_df = sharded_df.select("doc_id", "text", "slot", "shard")
    write_shards(output_df, str(tmp_path / "shards"))
    assert to_multiset(spark.read.parquet(str(tmp_path / "shards"))) == to_multiset(
        output_df
    )


def test_handles_empty_input_and_null_or_negative_sizes(spark):
    assert shard_documents(documents(spark, []), 8).collect() == []
    sharded_df = assign_shards(
        spark.range(2), 4, expr("if(id = 0, NULL, -5)"), col("id")
    )
    assert to_multiset(sharded_df) == to_multiset([(0, 0, 0), (1, 0, 1)])
