import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from cadinho.llm import batches, context_mixing, frames
from cadinho.llm.context_mixing import (
    BitPredictors,
    ByteNgrams,
    Mixer,
    code_lengths,
    get_slots_and_bits,
    find_missing_contexts,
)
from cadinho.llm.language_model import (
    count_tokens,
    fit_byte_model,
    score_bytes,
    score_tokens,
)
from tests.llm.support import (
    compute_laplace_scores,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)

# Synthetic vocabulary of eight equally likely words, giving an entropy of three bits per word.
VOCABULARY = "river stone été lantern moss quietly under bridge".split()


def generate_sentences(seed, count, num_words=40):
    rng = random.Random(seed)
    return [" ".join(rng.choices(VOCABULARY, k=num_words)) for _ in range(count)]


def bits(model, *texts):
    return code_lengths(pa.array(texts), model.predictors, model.mixer)


@pytest.fixture(scope="module")
def model(spark):
    return fit_byte_model(documents(spark, enumerate(generate_sentences(1, 300))))


def compute_decision_steps(text):
    """Return the five context slots and the target bit for each binary decision in the text."""
    slots, target_bits = get_slots_and_bits(ByteNgrams.of(pa.array([text])).all())
    return list(zip(slots.reshape(5, -1).T.tolist(), target_bits.ravel().tolist()))


def test_bits_reconstruct_text_and_slots_depend_only_on_preceding_context():
    (text,) = generate_sentences(2, 1, 80)
    padded, seen = b"\xff" * 4 + text.encode() + b"\xff", set()
    assert (
        np.packbits([bit for _, bit in compute_decision_steps(text)]).tobytes()
        == padded[4:]
    )
    for step, (slots, _) in enumerate(compute_decision_steps(text)):
        byte_pos, bit_pos = 4 + step // 8, step % 8
        prefix = f"{padded[byte_pos]:08b}"[:bit_pos]
        seen |= {
            ((padded[byte_pos - order : byte_pos], prefix), slot)
            for order, slot in enumerate(slots)
        }
    assert len(dict(seen)) == len(seen)
    assert len({slot for _, slot in seen}) > 0.99 * len(seen)


def test_code_lengths_match_bitwise_reference_coder(model):
    counts = Counter(
        (slot, bit)
        for text in generate_sentences(1, 300)
        for slots, bit in compute_decision_steps(text)
        for slot in slots
    )
    (text,), gains, grad_sq_sums, grads, total_bits = (
        generate_sentences(2, 1, 80),
        np.ones(5),
        np.full(5, 1e4),
        np.zeros(5),
        0.0,
    )
    for step, (slots, bit) in enumerate(compute_decision_steps(text), 1):
        inputs = np.array(
            [
                math.log((counts[slot, bit] + 0.4) / (counts[slot, 1 - bit] + 0.4)) / 5
                for slot in slots
            ]
        )
        prob = 1 / (1 + math.exp(-inputs @ gains))
        total_bits = total_bits - math.log2(prob)
        grads = grads + (1 - prob) * inputs
        if step % 1024 == 0:
            grad_sq_sums += grads**2
            gains = gains + 0.1 * grads / np.sqrt(grad_sq_sums)
            grads = np.zeros(5)
    assert code_lengths(
        pa.array([text]), model.predictors, Mixer.untrained()
    ) == pytest.approx([total_bits], rel=1e-5)


def test_unseen_text_code_length_is_close_to_entropy(model):
    (text,) = generate_sentences(3, 1, 2000)
    trained_bits, reversed_text_bits = bits(model, text, text[::-1])
    assert 3 * 2000 * 0.99 < trained_bits < 3 * 2000 * 1.1
    assert (
        trained_bits
        < code_lengths(pa.array([text]), model.predictors, Mixer.untrained())[0]
    )
    assert reversed_text_bits > 5 * trained_bits


def test_mixer_adapts_within_but_not_across_texts(model, monkeypatch):
    reversed_text = generate_sentences(4, 1, 300)[0][::-1]
    long_text = generate_sentences(4, 1, 500)[0]
    adapted_bits, (standalone_bits,) = bits(
        model, reversed_text, reversed_text * 2
    ), bits(model, long_text)
    monkeypatch.setattr(context_mixing, "_SEGMENT_BYTES", 256)
    assert bits(model, reversed_text, "", long_text)[2] == pytest.approx(
        standalone_bits, rel=1e-6
    )
    monkeypatch.setattr(context_mixing, "_GAIN_RATE", 0)
    first_half_savings, total_savings = (
        bits(model, reversed_text, reversed_text * 2) - adapted_bits
    )
    assert 0 < first_half_savings < total_savings / 2


def test_model_is_independent_of_partitioning(other_spark, model):
    refitted = fit_byte_model(
        documents(other_spark, enumerate(generate_sentences(1, 300)[::-1])).repartition(
            7
        )
    )
    assert (refitted.mixer.flat() == model.mixer.flat()).all()
    assert (refitted.predictors.log_odds == model.predictors.log_odds).all()


def test_context_slots_do_not_collide_at_scale():
    histories = np.unique(
        np.random.default_rng(1).integers(0, 1 << 32, 100_000, dtype=np.uint64)
    )
    slots, _ = get_slots_and_bits(histories)
    assert len(np.unique(slots[-1, :, 0])) == len(histories)


@pytest.mark.parametrize("broadcast_contexts", [0, 200])
def test_joined_and_broadcast_contexts_give_same_scores(
    other_spark, model, monkeypatch, broadcast_contexts
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    split_model = fit_byte_model(
        documents(other_spark, enumerate(generate_sentences(1, 300))),
        broadcast_contexts,
    )
    assert len(split_model.predictors.lines) <= broadcast_contexts
    assert len(split_model.predictors.lines) + split_model.rest.count() == len(
        model.predictors.lines
    )
    assert (split_model.mixer.flat() == model.mixer.flat()).all()
    texts = [
        None,
        "",
        "zzz",
        "moss",
        "moss",
        *generate_sentences(7, 3),
        "x" * 300_000 + " under bridge",
    ]
    scored_df = score_bytes(
        with_conflicting_columns(documents(other_spark, enumerate(texts))), split_model
    )
    expected = -bits(model, *(text or "" for text in texts)) * math.log10(2)
    assert [row.score for row in sorted(scored_df.collect())] == pytest.approx(expected)


@pytest.mark.parametrize("broadcast_contexts", [200, 10_000])
def test_task_caches_ngram_lookups_across_chunks(
    spark, monkeypatch, broadcast_contexts
):
    fitted = fit_byte_model(
        documents(spark, enumerate(generate_sentences(1, 300))), broadcast_contexts
    )
    predictors = fitted.predictors
    lookup_count = spark.sparkContext.accumulator(0)

    class CountingIndex:
        def get_indexer(self, keys):
            lookup_count.add(len(keys))
            return predictors.lines.get_indexer(keys)

    monkeypatch.setattr(batches, "CHUNK_BYTES", 8000)
    texts = generate_sentences(8, 200)
    instrumented = replace(
        fitted,
        predictors=BitPredictors(
            CountingIndex(), predictors.log_odds, predictors.evidence
        ),
    )
    assert len(
        score_bytes(
            documents(spark, enumerate(texts)).repartition(1), instrumented
        ).collect()
    ) == len(texts)
    passes = 1 if fitted.rest is None else 2
    min_lookups = (
        passes
        * context_mixing.context_keys(
            np.unique(ByteNgrams.of(pa.array(texts)).all())
        ).size
    )
    assert min_lookups <= lookup_count.value < 1.1 * min_lookups


@pytest.mark.parametrize(
    ("rows", "places_per_row"), [(1, 2), (2000, 2), (2000, 8), (100_000, 8)]
)
def test_results_are_independent_of_cache_contents(
    model, monkeypatch, rows, places_per_row
):
    rng = random.Random(9)
    context_index = model.predictors.lines[::2]
    # Synthetic noise with many distinct n-grams, which evict the vocabulary's n-grams from the cache.
    noise = [
        "".join(rng.choices("abcdeé \0", k=rng.choice([0, 20, 1000])))
        for _ in range(30)
    ]
    chunks = [
        ["\0" * 9, *generate_sentences(seed, 2), text]
        for seed, text in enumerate(noise)
    ]
    standalone_bits = [bits(model, *texts) for texts in chunks]
    monkeypatch.setattr(context_mixing, "_MEMO_ROWS", rows)
    monkeypatch.setattr(context_mixing, "_PLACES_PER_ROW", places_per_row)
    length_cache = context_mixing.NgramCache.for_code_lengths()
    missing_cache = context_mixing.NgramCache.for_missing_contexts()
    for texts, expected in zip(chunks, standalone_bits):
        assert (
            code_lengths(pa.array(texts), model.predictors, model.mixer, length_cache)
            == expected
        ).all()
        for text, keys in zip(
            texts,
            find_missing_contexts(
                pa.array(texts), context_index, missing_cache
            ).to_pylist(),
            strict=True,
        ):
            required_keys = context_mixing.context_keys(
                ByteNgrams.of(pa.array([text])).all()
            )
            assert sorted(keys) == np.setdiff1d(required_keys, context_index).tolist()
    assert len(length_cache.values) == len(missing_cache.values) <= max(rows, 2000)


@pytest.mark.parametrize("broadcast_words", [0, 3, 1000])
def test_baseline_matches_brute_force_on_edge_case_rows(spark, model, broadcast_words):
    train_texts = [*generate_sentences(5, 20), None, "", "Moss ÉTÉ </s>"]
    texts = [
        None,
        "",
        " ",
        "moss MOSS\tunknown ÉtÉ",
        "moss MOSS\tunknown ÉtÉ",
        "</s>",
        *generate_sentences(6, 1, 200_000),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts])
    )
    counts = count_tokens(documents(spark, enumerate(train_texts)))
    scored_df = score_bytes(score_tokens(docs_df, counts, broadcast_words), model)
    rows = scored_df.collect()
    assert Counter(row.text for row in rows) == Counter(texts)
    for row, expected in zip(
        rows, compute_laplace_scores(train_texts, [row.text for row in rows])
    ):
        assert (
            row.n_tokens,
            row.n_known,
            row.train_tokens,
            row.base_score,
        ) == pytest.approx(expected)
        (code_length,) = bits(model, row.text or "")
        assert row.score == pytest.approx(-code_length * math.log10(2))
        assert row.bits_per_byte == pytest.approx(
            code_length / (len((row.text or "").encode()) + 1)
        )
    assert_conflicting_columns_preserved(scored_df)


def test_handles_empty_tables(spark):
    empty_df = documents(spark, [])
    single_row_df = documents(spark, [(1, "a b")])
    counts = count_tokens(empty_df)
    empty_model = fit_byte_model(empty_df)
    row = score_bytes(score_tokens(single_row_df, counts), empty_model).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.bits_per_byte == pytest.approx(8)
    assert score_bytes(score_tokens(empty_df, counts), empty_model).collect() == []
