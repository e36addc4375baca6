from collections import Counter

import pytest
from pyspark import TaskContext

from cadinho.operators import integrity
from cadinho.operators.skew import digest_long_texts
from cadinho.session import checkpoint, create_small_dataframe
from tests.support import get_query_plan, collect_tuples

SCHEMA = "`row.id` bigint, a string, b string"
LONG_STRING = "x" * 100
TABLES = {
    "empty": [],
    "unique keys": [(1, "a", "b"), (2, "a", "b"), (None, "a", "b")],
    "only null keys": [(None, None, None), (None, None, None), (None, "", None)],
    "a null in another column": [
        (1, "a", None),
        (1, None, "a"),
        (2, None, None),
        (2, None, None),
        (3, "a", "b"),
    ],
    "long texts": [
        (1, LONG_STRING + "a", ""),
        (1, LONG_STRING + "a", ""),
        (2, LONG_STRING + "a", ""),
        (2, LONG_STRING + "b", ""),
    ],
    "a hot key": [
        (0 if number % 5 == 0 else number, str(number % 7), None)
        for number in range(500)
    ],
}


def compute_expected_counts(rows):
    distinct_rows_per_key = Counter(key for key, *_ in set(rows) if key is not None)
    null_key_count = sum(key is None for key, *_ in rows)
    conflict_count = sum(count > 1 for count in distinct_rows_per_key.values())
    return [
        (
            len(rows),
            null_key_count,
            len(distinct_rows_per_key),
            len(rows) - len(set(rows)),
            conflict_count,
        )
    ]


@pytest.mark.parametrize("plain_rows", [0, 20])
@pytest.mark.parametrize("odd_rows", TABLES.values(), ids=TABLES)
def test_key_conflict_counts_match_reference(split_spark, odd_rows, plain_rows):
    rows = odd_rows + [(1000 + number, "a", "b") for number in range(plain_rows)]
    counts_df = integrity.count_key_conflicts(
        create_small_dataframe(split_spark, rows, SCHEMA), "row.id"
    )
    assert collect_tuples(counts_df) == compute_expected_counts(rows)
    assert {dtype for _, dtype in counts_df.dtypes} == {"bigint"}


def test_skips_comparison_for_most_rows_with_unique_keys(spark, monkeypatch):
    compared_row_counts = []

    def count_and_digest(df, key):
        compared_row_counts.append(df.count())
        return digest_long_texts(df, key)

    monkeypatch.setattr(integrity, "digest_long_texts", count_and_digest)
    df = spark.range(10_100).selectExpr("id % 10000 AS key", "string(id) AS text")
    assert collect_tuples(integrity.count_key_conflicts(df, "key")) == [
        (10_100, 0, 10_000, 0, 100)
    ]
    assert 200 <= sum(compared_row_counts) < 500


def test_skips_prefilter_for_fully_duplicated_table(spark):
    counts_df = integrity.count_key_conflicts(
        spark.range(200).selectExpr("id % 100 AS key"), "key"
    )
    assert "Broadcast" not in get_query_plan(counts_df)
    assert collect_tuples(counts_df) == [(200, 0, 100, 100, 0)]


def test_counts_are_exact_when_duplicate_keys_exceed_filter_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(integrity, "MAX_SIEVED_KEYS", 8)
    rows = [(number % 700, str(number % 800 // 750), None) for number in range(1000)]
    assert collect_tuples(
        integrity.count_key_conflicts(
            create_small_dataframe(spark, rows, SCHEMA), "row.id"
        )
    ) == compute_expected_counts(rows)


def test_task_retry_does_not_double_count_keys(spark, monkeypatch):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    monkeypatch.setattr(
        integrity,
        "checkpoint",
        lambda keys_df: checkpoint(keys_df.mapInArrow(fail_once, keys_df.schema)),
    )
    rows = TABLES["a hot key"]
    assert collect_tuples(
        integrity.count_key_conflicts(
            create_small_dataframe(spark, rows, SCHEMA), "row.id"
        )
    ) == compute_expected_counts(rows)
