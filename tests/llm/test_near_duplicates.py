import random

import numpy as np
import pytest

from cadinho.llm import near_duplicates
from cadinho.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from cadinho.llm.set_sketch import BASE, HashSets, estimate_jaccard, compute_sketches
from cadinho.llm.words import counts_to_offsets
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    brute_force_duplicate_clusters,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset


def build_sketches(*sets, num_registers=2048):
    elements = np.array([element for values in sets for element in values], np.uint64)
    return compute_sketches(
        HashSets(elements, counts_to_offsets([len(values) for values in sets])),
        num_registers,
    )


def test_sketches_merge_by_elementwise_max_and_are_independent_of_batch():
    left, right, empty, union = build_sketches(
        range(1), range(1, 5000), [], range(5000)
    )
    assert (np.maximum(left, right) == union).all() and not empty.any()
    assert (build_sketches(range(1))[0] == left).all()


@pytest.mark.parametrize("other", [range(50, 1100), range(800), range(900, 3000)])
def test_jaccard_estimate_maximizes_likelihood_and_is_close_to_exact(other):
    left, right = build_sketches(range(1000), other)
    (estimate,) = estimate_jaccard(left, 1000, right[None], np.array([len(other)]))
    assert estimate == pytest.approx(
        len({*range(1000)} & {*other}) / len({*range(1000), *other}), abs=0.03
    )

    u = 1000 / (1000 + len(other))
    v = len(other) / (1000 + len(other))
    grid = np.linspace(0, min(u / v, v / u), 5000)[1:-1]
    p_greater, p_less = (
        -np.log(1 - x * (BASE - 1) / BASE) / np.log(BASE)
        for x in (u - v * grid, v - u * grid)
    )
    counts = np.array(
        [(left > right).sum(), (left < right).sum(), (left == right).sum()]
    )
    assert estimate == pytest.approx(
        grid[np.argmax(counts @ np.log([p_greater, p_less, 1 - p_greater - p_less]))],
        abs=0.001,
    )


def make_edge_case_corpus():
    """Build a corpus with an edit chain, near-threshold variants, exact duplicates and short texts sharing a passage."""
    rng = random.Random(3)
    chain = [prose(rng, 120)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 1))
    base, passage = prose(rng, 150), prose(rng, 60)
    variants = [
        replace_random_words(rng, base, rng.choice([1, 2, 2, 3, 3, 3]))
        for _ in range(150)
    ]
    edited_variants = [
        replace_random_words(rng, variant, 1) for variant in variants[:40]
    ]
    shared_prefix_docs = [
        passage + prose(rng, rng.randrange(2, 30)) for _ in range(100)
    ]
    docs = [
        *chain,
        *variants,
        *edited_variants,
        *shared_prefix_docs,
        *[prose(rng, 30)] * 50,
        *(prose(rng, 40) for _ in range(50)),
    ]
    rng.shuffle(docs)
    return {doc_id: " ".join(words) for doc_id, words in enumerate(docs, -100)}


@pytest.mark.parametrize(
    "likeness",
    [SimilarityConfig(80), SimilarityConfig(85, block_shingles=15_000)],
    ids=["wide", "tiled"],
)
def test_clusters_match_brute_force(other_spark, likeness):
    texts = make_edge_case_corpus()
    clusters_df = cluster_near_duplicates(documents(other_spark, texts), likeness)
    assert to_multiset(clusters_df) == to_multiset(
        brute_force_duplicate_clusters(texts, likeness.percent)
    )


def test_skips_pairwise_comparison_of_texts_sharing_only_a_passage(spark, monkeypatch):
    rng = random.Random(5)
    candidate_counts = []
    original_confirmed_links = near_duplicates._confirmed_links

    def spy_confirmed_links(candidates_df, *args):
        candidate_counts.append(candidates_df.select("doc_id").distinct().count())
        return original_confirmed_links(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed_links", spy_confirmed_links)
    passage = prose(rng, 60)
    texts = {
        doc_id: " ".join(passage + prose(rng, 20, vocabulary=10**12))
        for doc_id in range(1000)
    }
    texts[1000] = f"{texts[999]} more"
    duplicates_df = cluster_near_duplicates(documents(spark, texts)).filter("NOT kept")
    assert to_multiset(duplicates_df.select("doc_id", "component_id")) == to_multiset(
        [(1000, 999)]
    )
    assert candidate_counts[0] > 950 and candidate_counts[1] == 2


def test_handles_short_long_and_blank_texts_and_exact_threshold(spark):
    long_doc = prose(random.Random(4), 250_000)
    threshold_docs = [
        [f"{prefix}{n}" for n in range(size + 4)]
        for prefix, size in (("a", 17), ("a", 20), ("b", 84), ("b", 99))
    ]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "two one",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
        "a a a a",
    ]
    texts = dict(
        enumerate(
            [*edge_cases, *map(" ".join, [*threshold_docs, long_doc, long_doc[9:]])]
        )
    )
    clusters_df = cluster_near_duplicates(
        with_conflicting_columns(documents(spark, texts)), SimilarityConfig(85)
    )
    assert to_multiset(clusters_df) == to_multiset(
        brute_force_duplicate_clusters(texts, 85)
    )


def test_keeps_one_row_per_cluster_with_duplicate_and_null_ids(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (3, "c"),
        (3, "c d e f g h"),
        (None, "a b"),
        (4, None),
        (5, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [rows[0], *rows[4:]]
    )
    assert_conflicting_columns_preserved(deduplicated_df)


def test_handles_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
