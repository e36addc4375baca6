import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cadinho.llm import frames
from cadinho.llm.batches import CHUNK_BYTES, iter_chunks, collect_top_keys
from cadinho.llm.words import TokenizedTexts, ngram_hashes, sliding_reduce
from cadinho.session import create_small_dataframe
from tests.llm.support import tokenize_text
from tests.support import to_multiset, get_query_plan


def decode_words(tokenized: TokenizedTexts) -> list[list[str]]:
    return [
        tokenized.vocabulary.take(tokenized[index]).to_pylist()
        for index in range(len(tokenized))
    ]


@settings(max_examples=200)
@given(st.lists(st.text("aB é\t\n\x0b\x0c\r\x1c\x85\xa0\x00", max_size=12), min_size=1))
def test_tokenizer_splits_only_on_ascii_whitespace(texts):
    assert decode_words(TokenizedTexts.of(pa.array(["skipped", *texts])[1:])) == [
        tokenize_text(text) for text in texts
    ]


def test_normalization_lowercases_and_strips_punctuation_in_unicode_text():
    normalized = TokenizedTexts.folded(
        pa.array(["«CC-BY 4.0» — Été,Straße", "", "...", "a\xa0b"])
    )
    assert decode_words(normalized) == [
        ["cc", "by", "4", "0", "été", "straße"],
        [],
        [],
        ["a", "b"],
    ]


@settings(max_examples=200)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 11))
def test_sliding_window_minima_and_ngram_hashes(values, window_size):
    windows = [
        tuple(values[start : start + window_size])
        for start in range(len(values) - window_size + 1)
    ]
    assert sliding_reduce(np.array(values), window_size, np.minimum).tolist() == [
        min(window) for window in windows
    ]
    hashes = ngram_hashes(
        TokenizedTexts.of(pa.array([" ".join(map(str, values))])).hashes(), window_size
    ).tolist()
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )


def test_chunks_cover_all_texts_and_long_text_starts_new_chunk():
    texts = pa.array(["a", "b" * 3 * CHUNK_BYTES, "", "c" * CHUNK_BYTES])
    assert list(iter_chunks(texts)) == [slice(0, 1), slice(1, 3), slice(3, 4)]


def test_collect_top_keys_respects_limit(spark):
    counts_df = create_small_dataframe(
        spark, [(5, 9), (-1, 7), (2, 1), (3, 1)], "key long, count long"
    )
    assert [values.tolist() for values in collect_top_keys(counts_df, 3)] == [
        [-1, 5],
        [7, 9],
    ]
    assert [values.tolist() for values in collect_top_keys(counts_df, 0)] == [[], []]


def test_lookup_is_broadcast_only_below_size_threshold(other_spark, monkeypatch):
    df = other_spark.range(3)
    lookup_df = other_spark.range(2).selectExpr("id", "id * 10")
    broadcast_join_df = frames.join_lookup(df, col("id"), lookup_df, "note")
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 10)
    shuffle_join_df = frames.join_lookup(df, col("id"), lookup_df, "note")
    assert "Broadcast" in get_query_plan(
        broadcast_join_df
    ) and "Broadcast" not in get_query_plan(shuffle_join_df)
    assert (
        to_multiset(broadcast_join_df)
        == to_multiset(shuffle_join_df)
        == to_multiset([(0, 0), (1, 10), (2, None)])
    )
