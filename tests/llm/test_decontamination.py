"""Decontamination tests. All benchmark items and leaks are synthetic."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cadinho.llm import decontamination
from cadinho.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    ContaminationConfig,
    drop_contaminated,
    find_leaks,
    smith_waterman,
)
from cadinho.session import create_small_dataframe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset


def benchmark(spark, items):
    return create_small_dataframe(spark, items, "item_id long, text string")


def compute_best_match_score(passage, item):
    best_score, row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        prev_row, row = row, [0]
        for pos, passage_word in enumerate(passage):
            diagonal = prev_row[pos] + (
                MATCH if item_word == passage_word else MISMATCH
            )
            row.append(max(0, diagonal, prev_row[pos + 1] + GAP, row[-1] + GAP))
        best_score = max(best_score, *row)
    return best_score


def assert_leaks_match_brute_force(spark, items, texts, copies):
    docs_df = documents(
        spark, [(n, " ".join(text)) for n, text in enumerate(texts)] * copies
    )
    leaks_df = find_leaks(docs_df, benchmark(spark, enumerate(map(" ".join, items))))
    expected = [
        (doc_id, item_id, score / (MATCH * len(item)))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := compute_best_match_score(text, item))
        >= ContaminationConfig().needed_scores(len(item))
    ]
    exploded_df = leaks_df.selectExpr("doc_id", "inline(leaks)").select(
        "doc_id", "item_id", "score"
    )
    assert expected and to_multiset(exploded_df) == to_multiset(expected * copies)


@settings(max_examples=300)
@given(
    st.lists(st.integers(0, 3), max_size=20), st.lists(st.integers(0, 3), max_size=10)
)
def test_smith_waterman_matches_reference_on_padded_input(passage, item):
    (score,), (start,), (stop,) = smith_waterman(
        np.array([[*passage, -1, -1]]), np.array([[*item, -2]])
    )
    assert (
        score
        == compute_best_match_score(passage, item)
        == compute_best_match_score(passage[start:stop], item)
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 1000])
def test_detects_edited_copies_without_flagging_clean_texts(spark, block_bytes):
    rng = random.Random(5)
    items = [prose(rng, 40) for _ in range(10)]
    passages = [
        items[0],
        [f"{word.upper()}," for word in items[1]],
        ["other" if pos % 4 == 3 else word for pos, word in enumerate(items[2])],
        [*items[3][:10], "an", "aside", *items[3][10:20], *items[3][23:]],
        items[4][20:] + items[4][:20],
        items[5][5:18],
        items[6][:6],
        items[7][::-1],
        [],
    ]
    texts = {
        n: " ".join([*prose(rng, 100), *passage, *prose(rng, 50)])
        for n, passage in enumerate(passages)
    }
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    leaks = [
        row.leaks
        for row in sorted(
            find_leaks(
                documents(spark, texts), benchmark_df, block_bytes=block_bytes
            ).collect()
        )
    ]
    assert [[leak.item_id for leak in doc_leaks] for doc_leaks in leaks] == [
        [0],
        [1],
        [2],
        [3],
        [4],
        [5],
        [],
        [],
        [],
    ]
    assert tuple(leaks[1][0]) == (1.0, 1, 100, 140)
    for n in range(2, 6):
        assert leaks[n][0].score == compute_best_match_score(
            texts[n].split(), items[n]
        ) / (MATCH * 40)


def test_detects_frequently_leaked_item_with_shared_template(spark):
    rng = random.Random(6)
    template = prose(rng, 20)
    items = [" ".join(template + prose(rng, 20)) for _ in range(40)]
    texts = {**dict.fromkeys(range(500), items[3]), 500: " ".join(template)}
    leaks_df = find_leaks(documents(spark, texts), benchmark(spark, enumerate(items)))
    assert to_multiset(leaks_df.selectExpr("string(leaks.item_id)")) == to_multiset(
        [("[3]",)] * 500 + [("[]",)]
    )


@pytest.mark.parametrize(
    ("count", "shared", "own"),
    [(16, 200, 10), (17, 200, 10), (17, 60, 70), (17, 19, 1), (60, 9, 1), (17, 2, 1)],
)
def test_leaks_match_brute_force_when_items_share_a_passage(spark, count, shared, own):
    rng = random.Random(8)
    passage = prose(rng, shared)
    items = [passage + prose(rng, own) for _ in range(count)]
    reworded = ["other" if pos % 5 == 4 else word for pos, word in enumerate(passage)]
    texts = [
        [*prose(rng, 10), *snippet, *prose(rng, 10)]
        for snippet in (passage, passage[:13], reworded, items[3], [])
    ]
    assert_leaks_match_brute_force(spark, items, texts, copies=20)


def test_template_seeds_match_when_item_specific_words_are_heavily_edited(spark):
    rng = random.Random(9)
    template = prose(rng, 20)
    items = [template + prose(rng, 30) for _ in range(20)]
    reworded = template + [
        "other" if pos % 2 == 0 else word for pos, word in enumerate(items[3][20:])
    ]
    texts = map(" ".join, [reworded, items[4][30:45] + template, template])
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)),
        benchmark(spark, enumerate(map(" ".join, items))),
    )
    leaks = [row.leaks for row in sorted(leaks_df.collect())]
    assert [[leak.item_id for leak in doc_leaks] for doc_leaks in leaks] == [
        [3],
        [4],
        [],
    ]
    assert leaks[0][0].score == compute_best_match_score(reworded, items[3]) / (
        MATCH * 50
    )


def test_batched_shared_seed_join_matches_unbatched(monkeypatch):
    rng = random.Random(10)
    passage = prose(rng, 40)
    items = [" ".join(passage + prose(rng, 5)) for _ in range(50)]
    index = decontamination._SeedIndex.of(
        pa.table({"item_id": range(50), "text": items}), ContaminationConfig()
    )
    index = replace(index, rare=np.zeros(len(index.seeds), bool))
    texts = pa.array([items[0], "", " ".join(passage)])
    unbatched = index.leaks(texts).to_pylist()
    monkeypatch.setattr(decontamination, "_BATCH_HITS", 200)
    assert len(list(index.passages(*index.hits(texts)))) > 10
    assert index.leaks(texts).to_pylist() == unbatched
    assert list(map(len, unbatched)) == [50, 0, 50]


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_leaks_are_deduplicated_and_sorted_by_score_for_any_block_size(
    spark, block_bytes
):
    rng = random.Random(7)
    fully_leaked = " ".join(prose(rng, 20))
    partly_leaked = prose(rng, 20)
    benchmark_df = benchmark(
        spark,
        [
            (1, fully_leaked),
            (1, fully_leaked.upper()),
            (2, f"{fully_leaked}!"),
            (3, " ".join(partly_leaked)),
        ],
    )
    docs_df = with_conflicting_columns(
        documents(spark, {1: " ".join([*partly_leaked[:15], fully_leaked]), 2: None})
    )
    leaks_df = find_leaks(docs_df, benchmark_df, block_bytes=block_bytes)
    leaks_by_doc = {
        row.doc_id: [tuple(leak) for leak in row.leaks] for row in leaks_df.collect()
    }
    assert leaks_by_doc == {
        1: [(1.0, 2, 15, 35), (1.0, 1, 15, 35), (0.75, 3, 0, 15)],
        2: [],
    }
    assert_conflicting_columns_preserved(leaks_df, "leaks")


def test_handles_edge_case_rows_and_empty_tables(spark):
    item = "what is the colour of the made up moon"
    benchmark_df = benchmark(
        spark, [(1, None), (2, ""), (3, "the"), (None, item), (5, item), (5, item)]
    )
    clean_rows = [(1, None), (2, ""), (None, "the moon"), (3, "the"), (3, "the")]
    docs_df = with_conflicting_columns(
        documents(spark, [*clean_rows, (None, item), (4, "lorem " * 300_000 + item)])
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(clean_rows)
    assert_conflicting_columns_preserved(clean_df)
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == 7
    assert drop_contaminated(docs_df, benchmark(spark, [(1, None)])).count() == 7
    assert drop_contaminated(documents(spark, []), benchmark_df).collect() == []
