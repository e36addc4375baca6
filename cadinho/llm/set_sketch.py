"""SetSketch (Ertl, 2021): MinHash minima quantized on a logarithmic scale, using two bytes per register."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cadinho.llm.words import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    ngram_hashes,
    concat_ranges,
    run_starts,
    counts_to_offsets,
    splitmix64_mix,
)

# The paper's settings for 16-bit registers, which support sets of up to 10**18 elements without clipping.
BASE = 1.001
RATE = 20.0
REGISTER_DTYPE = np.dtype("<u2")


class HashSets(NamedTuple):
    """A batch of sets of sorted 64-bit hashes. Set `i` is `elements[offsets[i]:offsets[i + 1]]`."""

    elements: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


def shingle_sets(texts: pa.Array, width: int) -> HashSets:
    """Hash each text's distinct `width`-word shingles, ASCII-lowercased. A shorter non-empty text is one shingle."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    lengths = np.where(words.lengths > 0, np.maximum(words.lengths, width), 0)
    padded_hashes = np.insert(
        words.hashes(), np.repeat(words.offsets[1:], lengths - words.lengths), 0
    )
    counts = np.maximum(lengths - width + 1, 0)
    shingles = ngram_hashes(padded_hashes, width)[
        concat_ranges(counts_to_offsets(lengths)[:-1], counts)
    ]
    offsets = counts_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    distinct_indices = run_starts(shingles, np.repeat(np.arange(len(counts)), counts))
    return HashSets(
        shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)
    )


def compute_sketches(sets: HashSets, n_registers: int) -> np.ndarray:
    """Return one sketch per set, with registers floor(1 - log_BASE(minimum)). Sketches merge by element-wise maximum.

    Every element seeds a stream of exponentially spaced points, each assigned to a random register. A stream stops
    once it exceeds all minima of its set, so a large set costs about one point per element.
    """
    minima = np.full((len(sets.sizes), n_registers), np.inf)
    elements = sets.elements
    set_ids = np.repeat(np.arange(len(minima)), sets.sizes)
    last_points, step = np.zeros(len(elements)), 0
    while len(elements):
        steps = np.arange(step, step + min(max(step, 1), n_registers), dtype=np.uint64)
        bits = splitmix64_mix(elements + (steps[:, None] + 1) * GOLDEN_RATIO_64)
        points = last_points - np.cumsum(np.log(((bits >> 16) + 0.5) / 2.0**48), axis=0)
        register_indices = set_ids * n_registers + (
            ((bits & 0xFFFF) * np.uint64(n_registers)) >> 16
        ).astype(np.int64)
        np.minimum.at(minima.reshape(-1), register_indices.ravel(), points.ravel())
        active = points[-1] < minima.max(axis=1)[set_ids]
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1][active]
        step = step + len(steps)
    levels = np.floor(1 - np.log(minima / (RATE * n_registers)) / np.log(BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate Jaccard similarities from the set sizes and the counts of greater, equal and smaller registers.

    Uses the closed-form maximum likelihood estimate for a base near 1; at `BASE` the approximation is within 0.001.
    """
    greater = (sketch > other_sketches).mean(axis=1)
    smaller = (sketch < other_sketches).mean(axis=1)
    u = size / (size + other_sizes)
    v = other_sizes / (size + other_sizes)
    u_term = u**2 * (1 - greater)
    v_term = v**2 * (1 - smaller)
    return (
        u_term
        + v_term
        - np.sqrt((u_term - v_term) ** 2 + 4 * greater * smaller * (u * v) ** 2)
    ) / (2 * u * v)
