"""Tests for operators when their results are too large to broadcast-join to the documents, as on any large corpus."""

import random
from functools import partial

import pytest
from pyspark.sql.functions import col, lit

from cadinho.llm import frames, queries
from cadinho.llm.decontamination import drop_contaminated, find_leaks
from cadinho.llm.near_duplicates import drop_near_duplicates
from cadinho.queries.inputs import read_table
from cadinho.session import create_small_dataframe, stage
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_query_plan


def get_shuffled_columns(df):
    """Return the set of column names for each shuffle in the physical plan."""

    def to_list(scala_seq):
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    def walk(node):
        if node.nodeName() == "Exchange":
            yield {column.name() for column in to_list(node.output())}
        for child in to_list(node.children()):
            yield from walk(child)

    return list(walk(df._jdf.queryExecution().executedPlan().initialPlan()))


def collect_rounded_rows(df):
    return to_multiset(
        [round(value, 6) if isinstance(value, float) else value for value in row]
        for row in df.collect()
    )


@pytest.mark.parametrize(
    ("query", "moves_texts"),
    [
        (queries.benchmark_leaks, False),
        (queries.language_model_scores, False),
        (queries.near_duplicates, True),
        (queries.repeated_passages, True),
        (queries.temperature_mix, True),
    ],
)
def test_results_do_not_depend_on_broadcasts(
    spark, other_spark, data_root, monkeypatch, query, moves_texts
):
    data_dir = str(data_root / "sf0.001")
    monkeypatch.setattr(queries, "spread", lambda df, *cols: df)
    expected = collect_rounded_rows(query(spark, data_dir))
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    # The leak lookup join only runs when the benchmark spans multiple blocks.
    (item_bytes,) = (
        read_table(spark, data_dir, "benchmark")
        .selectExpr("sum(octet_length(text))")
        .first()
    )
    monkeypatch.setattr(
        queries, "find_leaks", partial(find_leaks, block_bytes=item_bytes // 2)
    )
    result_df = query(other_spark, data_dir)
    if not moves_texts:
        shuffles = get_shuffled_columns(result_df)
        assert shuffles and not any("text" in columns for columns in shuffles)
    assert collect_rounded_rows(result_df) == expected


def test_dropping_many_duplicates_shuffles_text_once(other_spark, monkeypatch):
    rng = random.Random(1)
    texts = [" ".join(prose(rng, 30)) for _ in range(5)]
    rows = [(doc_id, texts[doc_id % 5]) for doc_id in (*range(50), 2)]
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 200)
    deduplicated_df = drop_near_duplicates(stage(documents(other_spark, rows)))
    assert (
        sum("text" in columns for columns in get_shuffled_columns(deduplicated_df)) == 1
    )
    assert to_multiset(deduplicated_df) == to_multiset(rows[:5])


def test_dropping_many_contaminated_documents_does_not_shuffle(
    other_spark, monkeypatch
):
    rng = random.Random(2)
    item = " ".join(prose(rng, 30))
    rows = [
        (doc_id, " ".join([*prose(rng, 20), item * (doc_id % 2)]))
        for doc_id in range(50)
    ]
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    benchmark_df = create_small_dataframe(
        other_spark, [(1, item)], "item_id long, text string"
    )
    clean_df = drop_contaminated(stage(documents(other_spark, rows)), benchmark_df)
    assert "Exchange" not in get_query_plan(clean_df)
    assert to_multiset(clean_df) == to_multiset(rows[::2])


def test_inner_lookup_join_filters_rows_with_conflicting_column_names(
    other_spark, monkeypatch
):
    temp_columns = {name: lit(name) for name in ("_hash", "_word", "__bits", "_set")}
    df = with_conflicting_columns(other_spark.range(1000)).withColumns(temp_columns)
    lookup_df = other_spark.range(0, 1000, 100).selectExpr("id", "-id AS note")
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    joined_df = frames.join_lookup(
        df, col("id").cast("int"), lookup_df, "found", "inner"
    )
    assert joined_df.columns == [*df.columns, "found"]
    assert to_multiset(joined_df.select("id", "found", *temp_columns)) == to_multiset(
        (id_, -id_, *temp_columns) for id_ in range(0, 1000, 100)
    )
    assert_conflicting_columns_preserved(joined_df)
