import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from cadinho.llm.merkle import compare_trees, fingerprint_documents, merkle_tree
from cadinho.session import create_small_dataframe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_query_plan


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def hash_sections(text):
    sections = [[]]
    for index, paragraph in enumerate((text or "").split("\n")):
        sections[-1].append((index, paragraph))
        if not paragraph or digest("paragraph:", paragraph) < "2":
            sections.append([])
    return [
        (digest("section:", *(digest("paragraph:", p) for _, p in section)), section)
        for section in sections
        if section
    ]


def root_of(text):
    return digest(
        "document:", *(section_hash for section_hash, _ in hash_sections(text))
    )


def find_changed_paragraphs(text, other_text):
    def get_unmatched_section_leaves(source, target):
        target_sections = dict(hash_sections(target))
        return [
            leaf
            for section_hash, leaves in hash_sections(source)
            if section_hash not in target_sections
            for leaf in leaves
        ]

    other_paragraphs = {
        paragraph for _, paragraph in get_unmatched_section_leaves(other_text, text)
    }
    return {
        index: paragraph
        for index, paragraph in get_unmatched_section_leaves(text, other_text)
        if paragraph not in other_paragraphs
    }


def compare_text_pairs(spark, pairs):
    pairs_df = create_small_dataframe(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "n int, old string, new string",
    )
    trees_df = pairs_df.repartition(2).withColumns(
        {name: merkle_tree(col(name)) for name in ("old", "new")}
    )
    return [
        row[1]
        for row in sorted(
            trees_df.select("n", compare_trees(col("old"), col("new"))).collect()
        )
    ]


def test_root_hashes_match_reference_on_edge_case_rows(spark):
    texts = [
        None,
        "",
        "\n",
        "a",
        "a\n",
        "a\r\n",
        "a\n\nb",
        "a\nb",
        "b\na",
        "é😀",
        "x" * 300_000,
    ]
    rows = [*enumerate(texts), (3, "a"), (None, "a")]
    fingerprinted_df = fingerprint_documents(
        with_conflicting_columns(documents(spark, rows))
    )
    assert to_multiset(fingerprinted_df.select("doc_id", "fingerprint")) == to_multiset(
        (doc_id, root_of(text)) for doc_id, text in rows
    )
    assert len(set(map(root_of, texts))) == len(texts) - 1
    assert "Python" not in get_query_plan(fingerprinted_df)
    assert_conflicting_columns_preserved(fingerprinted_df)
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_tree_diffs_match_reference(spark):
    rng = random.Random(1)
    texts = [
        "\n".join(rng.choices(["", *"abcdefghij", "long one"], k=rng.randrange(14)))
        for _ in range(200)
    ]
    pairs = [*zip(texts, texts[1:]), (None, ""), ("a", "a"), ("a", "b")]
    for (old, new), diff in zip(pairs, compare_text_pairs(spark, pairs), strict=True):
        removed, added = find_changed_paragraphs(old, new), find_changed_paragraphs(
            new, old
        )
        changed_chars = sum(
            len(paragraph) + 1 for paragraph in (*removed.values(), *added.values())
        )
        assert diff[:3] == ((old or "") == new, list(removed), list(added))
        assert diff.likeness == pytest.approx(
            1 - changed_chars / (len(old or "") + len(new) + 2)
        )


def test_locates_single_insertion_in_large_document(spark):
    lines = [f"line {number}" for number in range(50_000)]
    text = "\n".join(lines)
    other_text = "\n".join(line.upper() for line in lines)
    insertion_diff, unrelated_diff = compare_text_pairs(
        spark, [(text, "\n".join([*lines[:7], "new", *lines[7:]])), (text, other_text)]
    )
    assert insertion_diff[:3] == (False, [], [7])
    assert (unrelated_diff.likeness, len(unrelated_diff.added)) == (0, 50_000)
