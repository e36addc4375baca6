import math
import random
from collections import Counter

import pytest

from cadinho.llm.mixing import MixTarget, sample_documents, mix_sources, source_weights
from cadinho.session import create_small_dataframe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_query_plan

TOKEN_COUNTS = (9000, 700, 250, 50)


def make_corpus(spark, rows):
    return create_small_dataframe(
        spark, rows, "doc_id long, text string, source string"
    ).coalesce(3)


def collect_source_weights(spark, target, token_counts=TOKEN_COUNTS):
    return source_weights(
        create_small_dataframe(spark, zip(token_counts), "tokens long"), target
    ).collect()


def test_exponent_achieves_target_entropy(spark):
    rows = collect_source_weights(spark, MixTarget(entropy=0.8))
    assert -sum(row.weight * math.log(row.weight, 4) for row in rows) == pytest.approx(
        0.8, abs=1e-5
    )
    raw_weights = [row.tokens**row.exponent for row in rows]
    assert [row.weight for row in rows] == pytest.approx(
        [weight / sum(raw_weights) for weight in raw_weights]
    )


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    rows = collect_source_weights(spark, MixTarget(budget=0.5, entropy=1, max_epochs=3))
    assert max(
        row.weight * 0.5 * sum(TOKEN_COUNTS) / row.tokens for row in rows
    ) == pytest.approx(3, abs=1e-4)


def test_mix_target_boundary_values(spark):
    assert {
        row.exponent for row in collect_source_weights(spark, MixTarget(entropy=0.1))
    } == {1}
    assert {
        row.weight for row in collect_source_weights(spark, MixTarget(entropy=1))
    } == {0.25}
    assert [
        row.budget for row in collect_source_weights(spark, MixTarget(budget=2), [7])
    ] == [14]
    with pytest.raises(ValueError, match="max_epochs"):
        MixTarget(budget=3, max_epochs=2)


def test_sources_meet_token_budgets_with_full_epochs_and_one_partial_epoch(
    spark, other_spark
):
    rng = random.Random(7)
    sources = ["hot"] * 900 + ["warm"] * 80 + [None] * 15 + [""] * 5
    rows = [
        (n, "w " * rng.randrange(1, 21), source) for n, source in enumerate(sources)
    ]
    total_tokens = sum(len(text.split()) for _, text, _ in rows)
    target = MixTarget(entropy=0.8)
    mixed_df = mix_sources(make_corpus(spark, rows), target)
    samples = mixed_df.collect()
    sample_counts = Counter(row.doc_id for row in samples)
    for source in set(sources):
        source_samples = [row for row in samples if row.source == source]
        assert sum(len(row.text.split()) for row in source_samples) == pytest.approx(
            source_samples[0].draw.weight * total_tokens, abs=10.5
        )
        counts = [
            sample_counts[n]
            for n, row_source in enumerate(sources)
            if row_source == source
        ]
        assert max(counts) - min(counts) <= 1
    assert (
        len({(row.doc_id, row.draw.epoch) for row in samples}) == len(samples)
        and max(sample_counts.values()) > 2
    )
    assert all(0 <= row.draw.progress < 1 for row in samples)
    assert "Python" not in get_query_plan(mixed_df)

    assert (
        Counter(
            row.doc_id
            for row in sample_documents(
                make_corpus(other_spark, rows[::-1]), target
            ).collect()
        )
        == sample_counts
    )
    assert (
        Counter(
            row.doc_id
            for row in sample_documents(
                make_corpus(spark, rows), target, seed=1
            ).collect()
        )
        != sample_counts
    )


def test_handles_edge_case_rows_and_empty_tables(spark):
    non_blank_rows = [
        (None, "a", "s"),
        (3, "b c", "s"),
        (3, "b c", "s"),
        (4, "w " * 200_000, "s"),
    ]
    docs_df = with_conflicting_columns(
        make_corpus(spark, [(1, None, "s"), (2, " \n", "blank"), *non_blank_rows])
    )
    sampled_df = sample_documents(docs_df, MixTarget(budget=2))
    assert sampled_df.columns == docs_df.columns
    assert to_multiset(sampled_df.select("doc_id", "text", "source")) == to_multiset(
        non_blank_rows * 2
    )
    assert_conflicting_columns_preserved(sampled_df)
    assert sample_documents(make_corpus(spark, []), MixTarget()).collect() == []
