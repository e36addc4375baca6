import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cadinho.llm.substrings import SubstringDedupConfig, remove_repeated_spans
from cadinho.llm.suffix_automaton import SuffixAutomaton
from cadinho.llm.words import TokenizedTexts
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    prose,
    with_conflicting_columns,
    remove_duplicate_ngrams,
    tokenize_text,
)
from tests.support import to_multiset


def tokenize_characters(*texts):
    return TokenizedTexts.of(pa.array([" ".join(text) for text in texts], pa.string()))


def assert_matches_brute_force(deduplicated_df, rows, ngram_size):
    actual = [
        (row.doc_id, tuple(tokenize_text(row.kept_text)))
        for row in deduplicated_df.select("doc_id", "kept_text").collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (row[0], tuple(remaining_tokens))
        for row, remaining_tokens in zip(
            rows, remove_duplicate_ngrams(rows, ngram_size)
        )
    )


@settings(max_examples=500)
@given(
    st.lists(st.tuples(st.integers(-2, 2), st.text("abc", max_size=12)), max_size=5),
    st.text("abcd", max_size=15),
)
def test_matching_statistics_count_only_earlier_documents(references, query):
    automaton = SuffixAutomaton.of(
        [doc_id for doc_id, _ in references],
        tokenize_characters(*(text for _, text in references)),
    )
    earlier_text = "|".join(text for doc_id, text in references if doc_id < 1)
    expected_lengths = [
        max(n for n in range(end + 1) if query[end - n : end] in earlier_text)
        for end in range(1, len(query) + 1)
    ]
    assert (
        automaton.matching_statistics([1], tokenize_characters(query)).tolist()
        == expected_lengths
    )


@pytest.mark.parametrize(
    "repeats",
    [
        SubstringDedupConfig(12),
        SubstringDedupConfig(12, shard_words=300, broadcast_shards=3, crowd=5),
        SubstringDedupConfig(50, 200, 0),
    ],
    ids=["broadcast", "crowded", "shuffled"],
)
def test_deduplication_matches_brute_force_for_each_execution_strategy(
    other_spark, repeats
):
    rng = random.Random(9)
    passages = [prose(rng, size) for size in (11, 12, 13, 49, 50, 51, 90, 1500)]
    texts = [
        prose(rng, rng.randrange(30), 3) + rng.choice(passages[:-1]) + prose(rng, 25, 2)
        for _ in range(150)
    ]
    texts += [replace_random_words(rng, passages[-1], 20) for _ in range(6)] + [
        ["la"] * size for size in (10, 70, 200)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(map(" ".join, texts), -50))
    assert_matches_brute_force(
        remove_repeated_spans(documents(other_spark, rows), repeats),
        rows,
        repeats.min_words,
    )


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c"),
        (2, "c d e"),
        (3, " x\n\na  b c d e\ty A b c\n"),
        (4, "p q r p q r"),
        (5, "e y A"),
    ]
    deduplicated_rows = sorted(
        remove_repeated_spans(documents(spark, rows), SubstringDedupConfig(3)).collect()
    )
    assert [row.kept_text for row in deduplicated_rows] == [
        "a b c",
        "c d e",
        " x\n\ny A b c\n",
        "p q r p q r",
        "",
    ]
    assert [list(map(tuple, row.removed)) for row in deduplicated_rows] == [
        [],
        [],
        [(1, 6)],
        [],
        [(0, 3)],
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    rng = random.Random(10)
    text_a, text_b, long_text = (
        " ".join(prose(rng, size)) for size in (60, 60, 200_000)
    )
    rows = [
        (0, None),
        (1, ""),
        (None, text_a),
        (2, text_a),
        (2, text_a),
        (3, text_a),
        (3, text_a),
        (3, f"é {text_a} {text_b}"),
    ]
    rows += [
        (4, text_b),
        (5, long_text),
        (6, f"start {long_text[len(long_text) // 2 :]} end"),
    ]
    deduplicated_df = remove_repeated_spans(
        with_conflicting_columns(documents(spark, rows))
    )
    assert_matches_brute_force(deduplicated_df, rows, 50)
    assert_conflicting_columns_preserved(deduplicated_df)
    assert remove_repeated_spans(documents(spark, [])).collect() == []
