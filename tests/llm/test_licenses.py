"""License scanning tests. All documents and license notices are synthetic."""

from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cadinho.llm.license_templates import TEMPLATES, LicenseTemplate
from cadinho.llm.licenses import patience_align, scan_licenses
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)


def notices(spark, *texts):
    rows = scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    return [[tuple(notice) for notice in row.notices] for row in rows]


@settings(max_examples=100)
@given(st.permutations(range(8)))
def test_unique_words_align_as_their_longest_common_subsequence(text):
    lcs_length = max(
        size
        for size in range(9)
        for subseq in combinations(text, size)
        if list(subseq) == sorted(subseq)
    )
    assert len(patience_align(text, range(8))) == lcs_length


@settings(max_examples=300)
@given(st.text("abcd", max_size=14), st.text("abcd", max_size=14))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = patience_align(text, template)
    assert all(
        text[text_pos] == template[template_pos] for text_pos, template_pos in pairs
    )
    assert all(
        prev[0] < curr[0] and prev[1] < curr[1] for prev, curr in pairwise(pairs)
    )
    assert len(patience_align(text, text)) == len(text)


def test_repeated_words_become_anchors_within_gaps():
    assert patience_align("xayQxay", "aQa") == [(1, 0), (3, 1), (5, 2)]


def test_distinguishes_each_template_from_similar_licenses(spark):
    actual = notices(
        spark,
        *(
            f"Some words. {template.text.upper()}\nMore of the words"
            for template in TEMPLATES
        ),
    )
    assert [[notice[:3] for notice in doc_notices] for doc_notices in actual] == [
        [(template.license, 1.0, 2)] for template in TEMPLATES
    ]


def test_reworded_repeated_and_scattered_notices(spark):
    filler = "the of lorem " * 20_000
    assert notices(
        spark,
        "Released under the MIT license",
        "Licensed under the BSD License",
        "all of us have rights that are reserved",
        f"{filler} licensed under the terms of Apache License 2.0 {filler}",
        "All rights reserved. All rights reserved. Licensed under CC-BY-NC-4.0",
    ) == [
        [("MIT", 0.8, 1, 5)],
        [],
        [],
        [("Apache-2.0", 7 / 8, 60_000, 60_009)],
        [
            ("CC-BY-NC-4.0", 1.0, 6, 13),
            *(("LicenseRef-All-Rights-Reserved", 1.0, n, n + 3) for n in (0, 3)),
        ],
    ]


def test_detects_short_notices_with_inserted_words(spark):
    assert notices(
        spark,
        "Licensed under the terms of the MIT License",
        "Licensed under the terms and conditions of the MIT License",
        "Licensed to you under the terms of the Apache License, Version 2.0",
        "Released under the MIT license. Licensed under the MIT License",
    ) == [
        [("MIT", 1.0, 0, 8)],
        [("MIT", 1.0, 0, 10)],
        [("Apache-2.0", 1.0, 0, 13)],
        [("MIT", 1.0, 5, 10), ("MIT", 0.8, 1, 5)],
    ]


def test_handles_edge_case_rows_and_empty_tables(spark):
    rows = [(1, None), (2, ""), (None, "All rights reserved"), (3, "é"), (3, "é")]
    scanned_df = scan_licenses(with_conflicting_columns(documents(spark, rows)))
    assert [len(row.notices) for row in scanned_df.orderBy("doc_id").collect()] == [
        1,
        0,
        0,
        0,
        0,
    ]
    assert_conflicting_columns_preserved(scanned_df)
    assert scan_licenses(documents(spark, [])).collect() == []
    invalid_utf8_df = spark.sql(
        "SELECT 1 AS doc_id, string(x'ff20') || 'all rights reserved' AS text"
    )
    assert len(scan_licenses(invalid_utf8_df).first().notices) == 1


def test_rejects_template_missing_required_words(spark):
    with pytest.raises(ValueError, match="required"):
        scan_licenses(
            documents(spark, []), [LicenseTemplate("X", "some words", "other")]
        )
