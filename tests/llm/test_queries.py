"""Tests for the predefined corpus queries and the pipeline, run against the sample tables."""

import zlib
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cadinho.llm import queries
from cadinho.session import create_small_dataframe, stage
from tests.llm.support import (
    compute_laplace_scores,
    assert_conflicting_columns_preserved,
    brute_force_duplicate_clusters,
    assign_fold,
    with_conflicting_columns,
    remove_duplicate_ngrams,
    tokenize_text,
)
from tests.support import to_multiset


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    return read_column_by_id(folder, "documents", "text")


def read_column_by_id(folder, table_name, column_name):
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


def find_contaminated_ids(folder, texts):
    benchmark_items = [
        " ".join(item.split())
        for item in read_column_by_id(folder, "benchmark", "text").values()
    ]
    normalized_texts = {
        doc_id: " ".join(text.split()) for doc_id, text in texts.items()
    }
    return {
        doc_id
        for doc_id, text in normalized_texts.items()
        if any(item in text for item in benchmark_items)
    }


def test_license_notices(spark, folder, texts):
    rows = queries.license_notices(spark, folder).collect()
    assert len(rows) == len(texts)
    for license_id, phrase in (
        ("MIT", "the MIT License"),
        ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
        ("GPL-3.0", "GNU General"),
    ):
        matched_ids = {
            row.doc_id for row in rows if license_id in row.licenses.split(",")
        }
        assert matched_ids and matched_ids == {
            doc_id for doc_id, text in texts.items() if phrase in text
        }


def test_near_duplicates(spark, folder, texts):
    assert to_multiset(queries.near_duplicates(spark, folder)) == to_multiset(
        brute_force_duplicate_clusters(texts, 85)
    )


def test_balanced_shards(spark, folder, texts):
    rows = queries.balanced_shards(spark, folder).collect()
    shard_sizes = Counter()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    for row in rows:
        shard_sizes[row.shard] += row.size
    assert (
        sorted(shard_sizes) == list(range(8))
        and max(shard_sizes.values()) < 1.02 * shard_sizes.total() / 8
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_benchmark_leaks(spark, folder, texts):
    rows = queries.benchmark_leaks(spark, folder).collect()
    assert len(rows) == len(texts)
    assert (
        {row.doc_id for row in rows if row.contaminated}
        == find_contaminated_ids(folder, texts)
        != set()
    )


def test_quality_scores_on_held_out_labels(spark, folder, texts):
    rows = queries.quality_scores(spark, folder).collect()
    labels = read_column_by_id(folder, "labels", "quality")
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (doc_id, assign_fold(doc_id, 4) == 2) for doc_id in texts
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.96 * len(is_correct)


def test_temperature_mix(spark, folder, texts):
    sampled_tokens = sum(
        row.n_tokens for row in queries.temperature_mix(spark, folder).collect()
    )
    assert sampled_tokens == pytest.approx(
        0.8 * sum(len(tokenize_text(text)) for text in texts.values()), rel=0.02
    )


def test_url_verdicts(spark, folder):
    rows = queries.url_verdicts(spark, folder).collect()
    assert sorted(row.page_id for row in rows) == sorted(
        read_column_by_id(folder, "pages", "url")
    )
    assert all(
        (row.verdict == "block") == (row.block_score > 0.5)
        for row in rows
        if not row.rule
    )
    model_matches_rule = [
        (row.verdict == "block") == (row.block_score > 0.5) for row in rows if row.rule
    ]
    assert sum(model_matches_rule) >= 0.9 * len(model_matches_rule)


def test_repeated_passages(spark, folder, texts):
    expected = [
        (
            doc_id,
            len(tokenize_text(text)),
            len(tokenize_text(text)) - len(remaining_tokens),
            sha256(" ".join(remaining_tokens).encode()).hexdigest(),
        )
        for (doc_id, text), remaining_tokens in zip(
            texts.items(), remove_duplicate_ngrams(list(texts.items()), 50)
        )
    ]
    assert to_multiset(queries.repeated_passages(spark, folder)) == to_multiset(
        expected
    )


def test_language_model_scores(spark, folder, texts):
    rows = sorted(queries.language_model_scores(spark, folder).collect())
    train_texts = [
        text for doc_id, text in texts.items() if assign_fold(doc_id, 7) != 2
    ]
    for row, expected in zip(
        rows,
        compute_laplace_scores(train_texts, map(texts.get, sorted(texts))),
        strict=True,
    ):
        assert row.held_out == (assign_fold(row.doc_id, 7) == 2)
        assert row[2:6] == pytest.approx(expected)
    held_out = [
        (row.bits_per_byte, texts[row.doc_id].encode()) for row in rows if row.held_out
    ]
    compressed_size = len(zlib.compress(b"\n".join(text for _, text in held_out), 9))
    assert (
        sum(bits_per_byte * (len(text) + 1) for bits_per_byte, text in held_out) / 8
        < 0.9 * compressed_size
    )


def test_pipeline_stages_process_previous_stage_output(spark, folder, texts):
    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, transform in corpus_pipeline.STAGES:
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], folder)))
    assert all(df.columns == stage_dfs[0].columns for df in stage_dfs[:-1])
    high_quality, deduplicated, decontaminated, mixed, sharded = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs[1:]
    )

    labels = read_column_by_id(folder, "labels", "quality")
    assert sum(
        (doc_id in high_quality) == label for doc_id, label in labels.items()
    ) >= 0.97 * len(labels)
    assert set(deduplicated) == {
        row[0]
        for row in brute_force_duplicate_clusters(
            {doc_id: texts[doc_id] for doc_id in high_quality}, 80
        )
        if row[3]
    }
    assert set(decontaminated) == set(deduplicated) - find_contaminated_ids(
        folder, texts
    )
    assert set(mixed) < set(decontaminated) and sharded == mixed


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_pipeline_stages_handle_edge_case_rows(spark, data_root, name):
    folder = str(data_root / "sf0.001")
    texts = read_column_by_id(folder, "documents", "text")
    labels = read_column_by_id(folder, "labels", "quality")
    contaminated_ids = find_contaminated_ids(folder, texts)
    clean_texts = sorted(
        {
            texts[doc_id]
            for doc_id, is_high_quality in labels.items()
            if is_high_quality and doc_id not in contaminated_ids
        },
        key=len,
    )
    rows = [
        (1, None, "s"),
        (2, "", None),
        (None, clean_texts[30], None),
        (3, clean_texts[31], "s"),
        (3, clean_texts[31], "s"),
    ]
    rows += [(4, "\n".join(clean_texts) * 5, "s"), (5, clean_texts[32], "")]
    input_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string, source string")
    )
    result_df = stage(dict(corpus_pipeline.STAGES)[name](spark, input_df, folder))
    assert result_df.columns[: len(input_df.columns)] == input_df.columns
    assert_conflicting_columns_preserved(result_df)
    row_counts = to_multiset(result_df.select("doc_id", "text", "source"))
    assert set(row_counts) <= set(rows)
    if name != "mixing":
        assert [row_counts[rows[index]] for index in (2, 3, 6)] == [
            1,
            1 if name == "near_dedup" else 2,
            1,
        ]


def test_pipeline_handles_empty_input(spark, folder, tmp_path):
    for table_name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_schema(f"{folder}/{table_name}.parquet").empty_table(),
            tmp_path / f"{table_name}.parquet",
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns[-2:] == ["shard", "slot"] and result_df.isEmpty()
