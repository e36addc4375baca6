"""Contract tests for the table store implementations. Write failures are injected deliberately."""

import re

import pytest
from pyspark import TaskContext

from cadinho.session import create_small_dataframe
from cadinho.sources.folder_store import FolderStore
from cadinho.sources.warehouse import Warehouse
from tests.support import to_multiset, get_query_plan


def test_replace_overwrites_data_schema_and_properties(spark, any_warehouse):
    store = any_warehouse.silver
    properties = {"note": "it's \\ ${odd} é", "counts": [1, 2]}
    assert not store.exists("t")
    assert store.properties("t") == {}

    assert store.replace("t", spark.range(3), properties={"old": 1}) == 3
    derived_df = store.read("t").filter("id > 0").selectExpr("string(id) AS text")
    assert store.replace("t", derived_df, properties=properties) == 2
    assert store.columns("t") == ["text"]
    assert to_multiset(store.read("t")) == to_multiset([("1",), ("2",)])
    assert (store.row_count("t"), store.is_empty("t"), store.properties("t")) == (
        2,
        False,
        properties,
    )
    assert not any_warehouse.gold.exists("t")


def test_failed_write_preserves_existing_table(spark, any_warehouse):
    store = any_warehouse.silver
    store.replace("t", spark.range(2))
    failing_df = spark.range(9, numPartitions=2).selectExpr(
        "if(id < 8, id, raise_error('made-up failure')) AS id"
    )
    with pytest.raises(Exception, match="made-up failure"):
        store.replace("t", failing_df)
    assert to_multiset(store.read("t")) == to_multiset([(0,), (1,)])


def test_overwrite_partitions_preserves_other_partitions(spark, any_warehouse):
    store = any_warehouse.bronze
    for rows in ([], [(1, "a"), (-2, "b")], [(1, "c"), (3, "d")], [(3, "d")], []):
        assert store.overwrite_partitions(
            "t", create_small_dataframe(spark, rows, "load bigint, v string"), "load"
        ) == len(rows)
    assert to_multiset(store.read("t").select("load", "v")) == to_multiset(
        [(1, "c"), (-2, "b"), (3, "d")]
    )
    assert (store.row_count("t"), store.is_empty("t")) == (3, False)
    assert to_multiset(
        store.read_partitions("t", "load", [-2, 9]).select("load", "v")
    ) == to_multiset([(-2, "b")])
    assert store.read_partitions("t", "load", []).isEmpty()
    assert re.search(
        r"PartitionFilters: \[.*load#\d+L = 3",
        get_query_plan(store.read("t").filter("load = 3")),
    )


def test_rewrite_partitions_can_delete_some_or_all_rows(spark, any_warehouse):
    store = any_warehouse.bronze
    store.overwrite_partitions(
        "t", spark.range(6).selectExpr("id", "id % 3 AS load"), "load"
    )
    for load_id, deleted_id, remaining_ids in (
        (0, 3, [0, 1, 2, 4, 5]),
        (0, 0, [1, 2, 4, 5]),
        (1, 4, [1, 2, 5]),
    ):
        store.rewrite_partitions(
            "t", store.read("t").filter(f"id <> {deleted_id}"), ["load"], [[load_id]]
        )
        assert to_multiset(store.read("t").select("id")) == to_multiset(
            zip(remaining_ids)
        )


def test_rewrite_overwrites_and_clears_partitions_and_evaluates_input_once(
    spark, any_warehouse
):
    store = any_warehouse.bronze
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    df = spark.range(8, numPartitions=2).selectExpr(
        "id", "id % 2 AS bucket", "id DIV 4 AS load"
    )
    store.overwrite_partitions("t", df, "bucket", "load")
    retained_df = store.read("t").filter("id IN (0, 7)")
    store.rewrite_partitions(
        "t",
        retained_df.mapInArrow(count_rows, retained_df.schema),
        ["bucket", "load"],
        [[0, 0], [1, 0]],
    )
    assert to_multiset(store.read("t").select("id")) == to_multiset(
        zip([0, 4, 5, 6, 7])
    )
    assert row_counter.value == 2


def test_metadata_does_not_grow_with_partition_count(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    metadata_snapshots = []
    for load_id in range(4):
        store.overwrite_partitions(
            "t", spark.range(1).selectExpr("id", f"{load_id} AS load"), "load"
        )
        metadata_files = [
            file
            for file in tmp_path.rglob("*")
            if file.is_file() and "=" not in str(file)
        ]
        metadata_snapshots.append({file: file.read_bytes() for file in metadata_files})
    assert metadata_snapshots[1] == metadata_snapshots[3]


def test_partitioned_table_preserves_schema_even_when_empty(spark, any_warehouse):
    store = any_warehouse.gold
    for rows in ([(1, "007"), (2, "a/b=c")], []):
        store.replace(
            "t",
            create_small_dataframe(spark, rows, "id int, state string"),
            partition_by=["state"],
        )
        assert store.read("t").dtypes == [("id", "int"), ("state", "string")]
        assert to_multiset(store.read("t")) == to_multiset(rows)
    assert store.is_empty("t")


def test_reader_keeps_its_snapshot_after_replace(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    store.replace("t", spark.range(1))
    snapshot_df = store.read("t")
    store.replace("t", spark.range(5))
    assert (
        snapshot_df.count(),
        FolderStore(spark, str(tmp_path)).read("t").count(),
    ) == (1, 5)


def test_overwrite_partitions_rejects_schema_mismatch(spark, warehouse):
    warehouse.bronze.overwrite_partitions(
        "t", spark.range(1).selectExpr("id", "1 AS value"), "id"
    )
    with pytest.raises(ValueError, match="another schema"):
        warehouse.bronze.overwrite_partitions(
            "t", spark.range(1).selectExpr("id", "1 AS extra"), "id"
        )


@pytest.mark.parametrize("table", ["", "..", "../gold/t", "a/b", "_hidden"])
def test_table_name_validation_prevents_path_traversal(spark, warehouse, table):
    with pytest.raises(ValueError, match="not a table name"):
        warehouse.bronze.replace(table, spark.range(1))


def test_tiers_must_not_share_a_namespace(spark):
    with pytest.raises(ValueError, match="tier"):
        Warehouse.in_catalog(spark, "funds")


def test_task_retry_does_not_duplicate_rows(spark, any_warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    df = spark.range(50_000, numPartitions=2).mapInArrow(fail_first_attempt, "id long")
    assert any_warehouse.gold.replace("t", df) == 50_000
    assert to_multiset(
        any_warehouse.gold.read("t").selectExpr("count(*)", "count(DISTINCT id)")
    ) == to_multiset([(50_000, 50_000)])
