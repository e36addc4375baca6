"""Flat-array representation of tokenized texts, for vectorized splitting, hashing and comparison within a task."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens. Text `i` is `codes[offsets[i]:offsets[i + 1]]`; each code indexes `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize non-null texts on ASCII whitespace."""
        return cls._of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def folded(cls, texts: pa.Array) -> Self:
        """Split texts into lowercase alphanumeric tokens, for matching that ignores case and punctuation."""
        tokens = cls.of(texts)
        subtokens = cls._of_lists(
            pc.split_pattern_regex(pc.utf8_lower(tokens.vocabulary), r"[^\pL\pM\pN]+")
        )
        counts = subtokens.lengths[tokens.codes]
        codes = subtokens.codes[concat_ranges(subtokens.offsets[tokens.codes], counts)]
        return cls(
            subtokens.vocabulary, codes, counts_to_offsets(counts)[tokens.offsets]
        )

    @classmethod
    def _of_lists(cls, lists: pa.ListArray) -> Self:
        tokens = lists.flatten()
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(non_empty).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            counts_to_offsets(non_empty)[lists.offsets.to_numpy()],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, text: int) -> np.ndarray:
        return self.codes[self.offsets[text] : self.offsets[text + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def recoded(self, vocabulary: pa.Array) -> Self:
        """Re-encode the tokens against another vocabulary, using -1 for out-of-vocabulary tokens."""
        code_map = (
            pc.index_in(self.vocabulary, vocabulary.cast(self.vocabulary.type))
            .fill_null(-1)
            .to_numpy()
        )
        return type(self)(vocabulary, code_map[self.codes], self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, deterministic across tasks."""
        return hash_strings(self.vocabulary)[self.codes]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index in `codes` of every `width`-token window that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.lengths - width + 1, 0))


def utf8_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null strings and the offsets of the string boundaries."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string to 64 bits by summing its 8-byte chunks, each mixed with the remaining byte count.

    Empty strings hash to 0.
    """
    data, offsets = utf8_bytes_and_offsets(strings)
    chunk_counts = (np.diff(offsets) + 7) // 8
    starts = np.repeat(offsets[:-1], chunk_counts) + 8 * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    remaining = (np.repeat(offsets[1:], chunk_counts) - starts).view(np.uint64)
    chunks = np.ndarray(len(data), "<u8", np.pad(data, (0, 7)), strides=1)[
        starts
    ] << 64 - 8 * np.minimum(remaining, 8)
    prefix_sums = counts_to_offsets(
        splitmix64_mix(chunks + splitmix64_mix(remaining)).view(np.int64)
    )
    return np.diff(prefix_sums[counts_to_offsets(chunk_counts)]).view(np.uint64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `counts` with a leading 0."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def find_sorted_indices(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence in a sorted array, or -1 if it is absent."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values in log(width) steps. `combine` may receive overlapping windows."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of `width` token hashes, including n-grams that cross text boundaries."""
    return sliding_reduce(
        hashes,
        width,
        lambda left, right: splitmix64_mix(left * GOLDEN_RATIO_64 + right),
    )
