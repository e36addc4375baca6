"""Vectorized logistic context mixing (Mahoney, 2005).

A text is modeled as UTF-8 bytes followed by an end marker, and each byte is predicted one bit at a time. For each bit,
hash tables give the log-odds observed after the previous 0 to 4 bytes. These are combined in a weighted sum, with the
weight set selected by the evidence level of the longest contexts, and a learned correction is added. Each term's gain
adapts online as the text is processed.

An *n-gram* packs a byte (in the high bits) and the four preceding bytes into one integer. Table lookups for a byte
depend only on its n-gram, so they are computed per distinct n-gram and cached for later texts. Each nibble has one
*context* per order. A hash table of full keys maps each context to its own row of 16 slots, so contexts never share
counts.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from cadinho.llm.words import (
    GOLDEN_RATIO_64,
    run_starts,
    counts_to_offsets,
    splitmix64_mix,
)

CONTEXT_BYTES = 4
ORDERS = CONTEXT_BYTES + 1

# 0xFF never occurs in UTF-8, so it serves as both the end marker and the context padding before a text.
_BOUNDARY_PADDING = b"\xff" * CONTEXT_BYTES
_PRIOR_COUNT = 0.4
_EVIDENCE_THRESHOLDS = (1, 4, 32)
_NUM_GATES = (len(_EVIDENCE_THRESHOLDS) + 1) ** 2 * 8
_NUM_BUCKETS = 32
_NUM_TERMS = ORDERS + 1

_TRAINING_GRAMS, _TRAINING_RATE = 128, 0.05
_BLOCK_BYTES = 128
_GAIN_RATE = 0.1
_GAIN_INERTIA = 1e4
_SEGMENT_BYTES = 1 << 18
_CACHED_NGRAMS = 2048
_MEMO_ROWS, _PLACES_PER_ROW = 1 << 18, 8
_NGRAM_SENTINEL = np.uint64(1 << 8 * ORDERS)
_NUM_CONTEXT_IDS = 1 << 8 * CONTEXT_BYTES + 8
# Cap the log-odds against a bit so that the product of two inverse probabilities fits in a float32.
_MAX_LOG_ODDS = 30

# Lookup tables by (byte, bit position): the bit, its prefix with a leading 1, and the same prefix within its nibble.
_BIT_POSITIONS = np.arange(8)
_BIT = np.arange(256)[:, None] >> (7 - _BIT_POSITIONS) & 1
_PREFIX = np.arange(256, 512)[:, None] >> (8 - _BIT_POSITIONS)
_NIBBLE_PREFIX = _PREFIX & ((1 << _BIT_POSITIONS % 4) - 1) | 1 << _BIT_POSITIONS % 4
_LOSS_SIGNS = (1 - 2 * _BIT).astype(np.float32)
# Indexed by (bit value, nibble, slot): 1 if the nibble produces that bit value in that slot.
_NIBBLE_SLOT_INDICATORS = np.zeros((2, 16, 16), np.float32)
_NIBBLE_SLOT_INDICATORS[
    _BIT[:16, 4:], np.arange(16)[:, None], _NIBBLE_PREFIX[:16, 4:]
] = 1


class ByteNgrams(NamedTuple):
    """Byte n-grams for a batch of texts. Text `i` has `counts[i]` n-grams, starting at offset `starts[i]`."""

    windows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        buffer = (
            _BOUNDARY_PADDING
            + _BOUNDARY_PADDING.join(texts.cast(pa.large_binary()).to_pylist())
            + _BOUNDARY_PADDING
        )
        sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
        windows = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)
        return cls(windows, counts_to_offsets(sizes + CONTEXT_BYTES)[:-1], sizes + 1)

    def runs(self, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        windows = np.concatenate(
            [
                self.windows[start : start + count]
                for start, count in zip(starts, counts)
            ]
        )
        return windows & np.uint64((1 << 8 * ORDERS) - 1)

    def all(self) -> np.ndarray:
        return self.runs(self.starts, self.counts)


class Mixer(NamedTuple):
    """Mixer parameters: `weights` by (order, gate), and `corrections` by bit prefix and bucketed weighted sum."""

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untrained(cls) -> Self:
        return cls(
            np.full((ORDERS, _NUM_GATES), 1 / ORDERS, np.float32),
            np.zeros(256 * _NUM_BUCKETS, np.float32),
        )

    @classmethod
    def from_flat(cls, values: np.ndarray) -> Self:
        weights, corrections = np.split(
            values.astype(np.float32), [ORDERS * _NUM_GATES]
        )
        return cls(weights.reshape(ORDERS, _NUM_GATES), corrections)

    def flat(self) -> np.ndarray:
        return np.append(self.weights, self.corrections).astype(float)


class SlotCounts(NamedTuple):
    """Counts of 0 and 1 bits per slot for the context keys in `lines`. A final all-zero row covers unseen contexts."""

    lines: pd.Index
    zeros: np.ndarray
    ones: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Self:
        """Build from rows of a context `key` and its 16 next-nibble counts (`halves`), deduplicating by key."""
        keys, first_indices = np.unique(table["key"].to_numpy(), return_index=True)
        nibble_counts = np.zeros((len(keys) + 1, 16), np.float32)
        nibble_counts[:-1] = (
            pc.list_flatten(table["halves"]).to_numpy().reshape(-1, 16)[first_indices]
        )
        return cls(
            pd.Index(keys),
            *(
                (nibble_counts @ indicators).ravel()
                for indicators in _NIBBLE_SLOT_INDICATORS
            )
        )


@dataclass(frozen=True)
class BitPredictors:
    """Per-slot predictions: the log-odds of a 1 bit and an evidence level from 0 to 3.

    `rest` is the fallback for contexts whose keys are not in `lines`.
    """

    lines: pd.Index
    log_odds: np.ndarray
    evidence: np.ndarray
    rest: "BitPredictors | None" = None

    @classmethod
    def of(cls, counts: SlotCounts) -> Self:
        return cls(counts.lines, *_predict_from_counts(counts.zeros, counts.ones))

    def read(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return log-odds by (order, n-gram, bit position), and the evidence levels of the two highest orders."""
        slots = _lookup_slots(ngrams, self.lines)
        log_odds = self.log_odds.take(slots)
        evidence = self.evidence.take(slots[-2:])
        if self.rest is not None:
            missing = np.flatnonzero((slots[:, :, ::4].min(axis=0) < 0).any(axis=1))
            for values, fallback_values in zip(
                (log_odds, evidence), self.rest.read(ngrams[missing])
            ):
                values[:, missing] += fallback_values
        return log_odds, evidence


class NgramCache:
    """Cache of one model's `values` for recent n-grams, since most n-grams in a text also occur in earlier texts.

    Entries are looked up by hash and verified against the full n-gram. Evicted entries are recomputed, so results never
    depend on cache contents. `_MEMO_ROWS` rows are allocated on first use, or more if a single call needs them. Row 0
    is always zero.
    """

    def __init__(self, row_type: np.dtype):
        self._row_type = row_type
        self._start_afresh(1)

    @classmethod
    def for_code_lengths(cls) -> Self:
        return cls(np.dtype((np.float32, (8, _NUM_TERMS))))

    @classmethod
    def for_missing_contexts(cls) -> Self:
        return cls(np.dtype(np.uint16))

    def rows(
        self, ngrams: np.ndarray, compute_values: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return each n-gram's row index, valid until the next call.

        Cache misses are computed and written round-robin to rows that this call does not use.
        """
        rows = self._rows.take(self._places(ngrams)).astype(np.intp)
        misses = np.flatnonzero(self._grams.take(rows) != ngrams)
        codes, new_ngrams = pd.factorize(ngrams[misses], size_hint=len(misses) // 8)
        rows[misses] = 0
        is_evictable = np.ones(len(self._grams), bool)
        is_evictable[rows] = is_evictable[0] = False
        free_rows = np.flatnonzero(is_evictable)
        if len(free_rows) < len(new_ngrams):
            required_size = len(is_evictable) - len(free_rows) + len(new_ngrams)
            self._start_afresh(max(_MEMO_ROWS, required_size + required_size // 4))
            return self.rows(ngrams, compute_values)
        new_rows = np.roll(
            free_rows, -np.searchsorted(free_rows, self._newest, "right")
        )[: len(new_ngrams)]
        for start in range(0, len(new_ngrams), _CACHED_NGRAMS):
            batch = new_ngrams[start : start + _CACHED_NGRAMS]
            batch_rows = new_rows[start : start + _CACHED_NGRAMS]
            self.values[batch_rows], self._grams[batch_rows] = (
                compute_values(batch),
                batch,
            )
            self._rows[self._places(batch)], self._newest = batch_rows, batch_rows[-1]
        rows[misses] = new_rows[codes]
        return rows

    def _start_afresh(self, size: int) -> None:
        self.values, self._grams = np.zeros(size, self._row_type), np.full(
            size, _NGRAM_SENTINEL
        )
        self._rows, self._newest = np.zeros(size * _PLACES_PER_ROW, np.int32), 0

    def _places(self, ngrams: np.ndarray) -> np.ndarray:
        return (ngrams * GOLDEN_RATIO_64 >> 65 - len(self._rows).bit_length()).view(
            np.int64
        )


def context_keys(ngrams: np.ndarray) -> np.ndarray:
    """Return context keys indexed by (order, n-gram, nibble position)."""
    return _hash_context_ids(_context_ids(ngrams))


def extract_nibbles(ngrams: np.ndarray) -> np.ndarray:
    """Return the high and low nibbles of each n-gram's last byte."""
    return np.column_stack(np.divmod(_last_bytes(ngrams), 16))


def find_missing_contexts(
    texts: pa.Array, context_index: pd.Index, cache: NgramCache | None = None
) -> pa.ListArray:
    """Return each text's distinct context keys that are not in `context_index`.

    Calls with the same `context_index` may share a `cache`.
    """
    ngrams, packed_pairs = ByteNgrams.of(texts), []
    cache = cache or NgramCache.for_missing_contexts()
    flags = 1 << np.arange(2 * ORDERS, dtype=np.uint16)

    def flag_missing(unique_ngrams: np.ndarray) -> np.ndarray:
        keys = np.hstack(context_keys(unique_ngrams))
        return (context_index.get_indexer(keys.ravel()).reshape(keys.shape) < 0) @ flags

    for offset in range(0, ngrams.counts.max(), _SEGMENT_BYTES):
        active_texts = np.flatnonzero(ngrams.counts > offset)
        sizes = np.minimum(ngrams.counts[active_texts] - offset, _SEGMENT_BYTES)
        segment = ngrams.runs(ngrams.starts[active_texts] + offset, sizes)
        cache_rows = cache.rows(segment, flag_missing)
        missing_flags = cache.values.take(cache_rows)
        positions = np.flatnonzero(missing_flags > 0)
        text_indices = active_texts[
            np.searchsorted(np.cumsum(sizes), positions, "right")
        ]
        rows, columns = np.nonzero(missing_flags[positions, None] & flags)
        context_ids = _context_ids(segment[positions])[columns // 2, rows, columns % 2]
        packed_pairs.append(
            _sorted_unique(text_indices[rows] * _NUM_CONTEXT_IDS + context_ids)
        )
    text_indices, context_ids = np.divmod(
        _sorted_unique(np.concatenate(packed_pairs)), _NUM_CONTEXT_IDS
    )
    return pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(text_indices, minlength=len(texts))),
        _hash_context_ids(context_ids),
    )


def get_slots_and_bits(
    ngrams: np.ndarray, context_index: pd.Index | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return slots indexed by (order, n-gram, bit position), and bits indexed by (n-gram, bit position).

    Slots are offsets into a table keyed by `context_index`. Without an index, they are derived from the context keys.
    """
    return _lookup_slots(ngrams, context_index), _BIT[_last_bytes(ngrams)]


def train_mixer(ngrams: np.ndarray, counts: np.ndarray, table: SlotCounts) -> Mixer:
    """Train a mixer with mini-batch AdaGrad, visiting n-grams in hash order.

    Each n-gram's own occurrence is subtracted from the slot counts (leave-one-out), so the weights generalize to
    unseen text.
    """
    mixer = Mixer.untrained()
    grad_sq_sums = Mixer(*(np.ones(params.shape) for params in mixer))
    order = np.argsort(splitmix64_mix(ngrams))
    for batch in np.array_split(order, len(order) // _TRAINING_GRAMS + 1):
        slots, bits = get_slots_and_bits(ngrams[batch], table.lines)
        log_odds, evidence = _predict_from_counts(
            table.zeros[slots] - (1 - bits), table.ones[slots] - bits
        )
        gates = _gate_indices(evidence[-2:])
        mixed = (log_odds * mixer.weights[:, gates]).sum(axis=0)
        correction_indices = _correction_indices(_last_bytes(ngrams[batch]), mixed)
        error = counts[batch, None] * (bits - _sigmoid(mixed))
        residual = counts[batch, None] * (
            bits - _sigmoid(mixed + mixer.corrections[correction_indices])
        )
        grads = Mixer(
            np.stack(
                [
                    np.bincount(gates.ravel(), (error * inputs).ravel(), _NUM_GATES)
                    for inputs in log_odds
                ]
            ),
            np.bincount(
                correction_indices.ravel(), residual.ravel(), len(mixer.corrections)
            ),
        )
        for params, grad, grad_sq_sum in zip(mixer, grads, grad_sq_sums):
            grad_sq_sum += grad**2
            params += _TRAINING_RATE * grad / np.sqrt(grad_sq_sum)
    return mixer


def code_lengths(
    texts: pa.Array,
    predictors: BitPredictors,
    mixer: Mixer,
    cache: NgramCache | None = None,
) -> np.ndarray:
    """Return each text's code length in bits, including its end marker.

    Texts are processed together, block by block. Each block uses gains learned only from earlier blocks of the same
    text, so the lengths are achievable by a real encoder and texts do not affect each other. Very long texts are split
    into segments. Calls for the same model may share a `cache`, provided each call's `predictors` include all of the
    model's contexts that occur in its texts.
    """
    ngrams = ByteNgrams.of(texts)
    cache = cache or NgramCache.for_code_lengths()
    compute_terms = partial(_loss_logit_terms, predictors=predictors, mixer=mixer)
    order = np.argsort(-ngrams.counts, kind="stable")
    starts = ngrams.starts[order]
    counts = ngrams.counts[order]
    gains = np.ones((len(texts), _NUM_TERMS), np.float32)
    grad_sq_sums = np.full_like(gains, _GAIN_INERTIA)
    bits = np.zeros(len(texts))
    for offset in range(0, counts[0], _SEGMENT_BYTES):
        sizes = np.minimum(counts[counts > offset] - offset, _SEGMENT_BYTES)
        blocks, block_offsets = _pack_blocks(
            cache.rows(
                ngrams.runs(starts[: len(sizes)] + offset, sizes), compute_terms
            ),
            sizes,
        )
        block_counts = np.diff(block_offsets)
        for block, num_active in enumerate(
            np.searchsorted(-block_counts, -np.arange(block_counts[0])).tolist()
        ):
            inputs = cache.values.take(
                blocks[block_offsets[:num_active] + block], axis=0
            ).reshape(num_active, -1, _NUM_TERMS)
            inv_probs = 1 + np.exp(
                np.minimum(inputs @ gains[:num_active, :, None], _MAX_LOG_ODDS)
            ).reshape(num_active, 2, -1)
            bits[:num_active] += np.log(inv_probs[:, 0] * inv_probs[:, 1]).sum(
                axis=1, dtype=float
            ) / np.log(2)
            grads = ((1 / inv_probs - 1).reshape(num_active, 1, -1) @ inputs)[:, 0]
            grad_sq_sums[:num_active] += grads**2
            gains[:num_active] += (
                _GAIN_RATE * grads / np.sqrt(grad_sq_sums[:num_active])
            )
    # Subtract the cost of padding. Its terms are zero, so it adds 8 bits per byte and does not affect the gains.
    return (bits - 8 * (-counts % _BLOCK_BYTES))[np.argsort(order)]


def _pack_blocks(rows: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack each text's `rows` into blocks, padding with row 0. Return the blocks and the per-text block offsets."""
    padding = -sizes % _BLOCK_BYTES
    data_mask = np.repeat(
        np.tile([True, False], len(sizes)), np.column_stack([sizes, padding]).ravel()
    )
    blocks = np.zeros(len(data_mask), np.intp)
    blocks[data_mask] = rows
    return blocks.reshape(-1, _BLOCK_BYTES), counts_to_offsets(
        (sizes + padding) // _BLOCK_BYTES
    )


def _loss_logit_terms(
    ngrams: np.ndarray, predictors: BitPredictors, mixer: Mixer
) -> np.ndarray:
    """Return each order's weighted log-odds and the correction, indexed by (n-gram, bit position, term).

    Terms are signed so that positive values favor the incorrect bit.
    """
    (log_odds, evidence), last_bytes = predictors.read(ngrams), _last_bytes(ngrams)
    weighted = log_odds * mixer.weights.take(_gate_indices(evidence), axis=1)
    correction = mixer.corrections.take(
        _correction_indices(last_bytes, weighted.sum(axis=0))
    )
    signs = _LOSS_SIGNS.take(last_bytes, axis=0)
    return np.stack([term * signs for term in (*weighted, correction)], axis=-1)


def _context_ids(ngrams: np.ndarray) -> np.ndarray:
    """Return collision-free context IDs below `_NUM_CONTEXT_IDS`, indexed by (order, n-gram, nibble position)."""
    last_bytes = _last_bytes(ngrams)
    orders = np.arange(ORDERS)[:, None]
    history = np.repeat(
        ngrams.view(np.int64) & ((1 << 8 * CONTEXT_BYTES) - 1), 2
    ) >> 8 * (CONTEXT_BYTES - orders)
    return (
        history << 8 | orders << 5 | _PREFIX[:, ::4].take(last_bytes, axis=0).ravel()
    ).reshape(ORDERS, -1, 2)


def _hash_context_ids(context_ids: np.ndarray) -> np.ndarray:
    return (context_ids.view(np.uint64) * GOLDEN_RATIO_64).view(np.int64)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_starts(values)]


def _last_bytes(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams >> 8 * CONTEXT_BYTES).view(np.int64)


def _lookup_slots(ngrams: np.ndarray, context_index: pd.Index | None) -> np.ndarray:
    """Return slot indices. One lookup per nibble finds 16 contiguous slots, so its four bits share a CPU cache line."""
    keys = context_keys(ngrams).ravel()
    starts = (keys if context_index is None else context_index.get_indexer(keys)) << 4
    return np.repeat(starts, 4).reshape(ORDERS, -1, 8) + _NIBBLE_PREFIX.take(
        _last_bytes(ngrams), axis=0
    )


def _predict_from_counts(
    zeros: np.ndarray, ones: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    log_odds = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT), dtype=np.float32)
    return log_odds, sum(
        (zeros + ones >= threshold).view(np.uint8) for threshold in _EVIDENCE_THRESHOLDS
    )


def _gate_indices(evidence: np.ndarray) -> np.ndarray:
    return (
        evidence[0] * (len(_EVIDENCE_THRESHOLDS) + 1) + evidence[1]
    ) * 8 + _BIT_POSITIONS


def _correction_indices(last_bytes: np.ndarray, mixed: np.ndarray) -> np.ndarray:
    buckets = np.clip(mixed + _NUM_BUCKETS // 2, 0, _NUM_BUCKETS - 1).astype(np.int64)
    return _PREFIX.take(last_bytes, axis=0) * _NUM_BUCKETS + buckets


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
