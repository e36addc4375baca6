"""Detect exact and fuzzy benchmark matches in training data using Smith-Waterman alignments seeded by rare n-grams."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    get,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from cadinho.llm.batches import (
    count_keys,
    map_texts,
    share,
    struct_array,
    valid_utf8_text,
)
from cadinho.llm.frames import (
    join_lookup,
    evaluate_once,
    scratch,
    unused_column_name,
    text_digest,
)
from cadinho.llm.words import (
    TokenizedTexts,
    ngram_hashes,
    concat_ranges,
    find_sorted_indices,
    run_starts,
    counts_to_offsets,
    splitmix64_mix,
)
from cadinho.operators.combine import union_all
from cadinho.session import stage

MATCH, MISMATCH, GAP = 2, -1, -1
BLOCK_BYTES = 8 << 20

_POSITION_BITS = 28
_BATCH_WORDS = 1 << 18
_BATCH_HITS = 1 << 19
_ALL_WORDS = -1


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for detecting benchmark leaks.

    An alignment must reach `min_share` of an exact copy's score, and at least the score of `min_words` consecutive
    matches, unless the item is shorter. The score of `sure_words` consecutive matches is sufficient for any item.

    Seeds are n-grams of `seed_words` words. A seed is rare if its corpus frequency is at most `rare_share`. A passage
    is aligned if it contains one rare seed or `common_seeds` common ones, so heavily duplicated items are still
    detected. Items too short for that many seeds require only those they have. A seed generates candidates for every
    item that contains it, with no cap.

    A span of up to `template_words` words shared by more than `max_items` items is treated as a template, such as an
    instruction, unless shared spans make up more than `min_share` of the item. An aligned passage is discarded as
    boilerplate only if it would not be a candidate without the template and the item's other words add nothing to its
    score.
    """

    min_share: float = 0.5
    min_words: int = 8
    sure_words: int = 13
    seed_words: int = 3
    rare_share: float = 1e-6
    common_seeds: int = 2
    max_items: int = 16
    template_words: int = 32

    def needed_scores(self, item_lengths: np.ndarray) -> np.ndarray:
        return MATCH * np.minimum(
            item_lengths,
            np.clip(self.min_share * item_lengths, self.min_words, self.sure_words),
        )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    block_bytes: int = BLOCK_BYTES,
    column: str = "leaks",
) -> DataFrame:
    """Add an array of leaks to `documents`: structs of `score`, `item_id`, `start` and `stop`, highest score first.

    `benchmark` must have `item_id` and `text` columns. Words are lowercased alphanumeric sequences, and `start` and
    `stop` are word offsets. A complete exact copy scores 1. Items with identical text are deduplicated to the smallest
    ID. Items shorter than a seed and null or empty documents never match. Ties are ordered by descending item ID.

    The benchmark is measured and broadcast in blocks of about `block_bytes`, one at a time. Each block takes two passes
    over the documents: one to count seeds and one to align. The last block is aligned lazily, so a single-block
    benchmark needs no join, regardless of how many documents match. Leaks from earlier blocks are joined back.
    """
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    leaks_type = (
        f"array<struct<score: double, item_id: {item_type}, start: long, stop: long>>"
    )
    leaks = array().cast(leaks_type)
    staged_dfs = []
    previous_col = unused_column_name(documents, "earlier")
    with scratch(documents.sparkSession, "leaks") as materialize:
        for block_idx, items in enumerate(
            _iter_benchmark_blocks(benchmark, block_bytes)
        ):
            if block_idx:
                staged_dfs.append(
                    materialize(_explode_leaks_by_digest(documents, leaks))
                )
            index = _with_rarity_flags(_SeedIndex.of(items, config), documents)
            leaks = _detect_leaks(share(documents.sparkSession, index), leaks_type)
        result_df = documents.withColumn(column, leaks)
        if staged_dfs:
            lookup_df = union_all(staged_dfs).groupBy("digest").agg(collect_set("leak"))
            all_leaks = concat(column, coalesce(previous_col, array()))
            result_df = (
                join_lookup(result_df, text_digest(), lookup_df, previous_col)
                .withColumn(column, all_leaks)
                .drop(previous_col)
            )
    return result_df.withColumn(column, _deduplicate_and_sort_leaks(col(column)))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows of `documents` that have no leaks, unchanged."""
    leaks_col = unused_column_name(documents, "leaks")
    return (
        find_leaks(documents, benchmark, config, column=leaks_col)
        .filter(size(leaks_col) == 0)
        .drop(leaks_col)
    )


def smith_waterman(
    passages: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the best local alignment's score, start and stop for each row pair of two padded word-code matrices.

    Vectorized across pairs, with one item word per iteration. Each cell packs its score in the high bits and its
    alignment's start position in the low bits, so taking a maximum also propagates the start. Gaps within a row are
    resolved with a single cumulative maximum.
    """
    positions = np.arange(passages.shape[1] + 1)
    match, mismatch, gap = (score << _POSITION_BITS for score in (MATCH, MISMATCH, GAP))
    cells = np.tile(positions, (len(passages), 1))
    best = cells.copy()
    for word in items.T:
        diagonal = cells[:, :-1] + np.where(passages == word[:, None], match, mismatch)
        cells[:, 1:] = np.maximum(
            np.maximum(diagonal, cells[:, 1:] + gap), positions[1:]
        )
        cells = np.maximum.accumulate(cells - gap * positions, axis=1) + gap * positions
        np.maximum(best, cells, out=best)
    stops = (best >> _POSITION_BITS).argmax(axis=1)
    scores, starts = np.divmod(best[np.arange(len(best)), stops], 1 << _POSITION_BITS)
    return scores, starts, stops


class _CandidatePassages(NamedTuple):
    """Word spans in a batch of texts, each to be aligned with one item.

    `telling` flags passages that qualify as candidates without any template seeds.
    """

    text: np.ndarray
    item: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    telling: np.ndarray

    def take(self, mask: np.ndarray) -> Self:
        return self._make(values[mask] for values in self)


@dataclass(frozen=True)
class _SeedIndex:
    """Inverted index from seed n-grams to the items of one benchmark block.

    Seed `i` has the hash `seeds[i]` and the posting list `holders[postings[i]:postings[i + 1]]`. `telling` flags
    postings whose seed is outside the item's template. `templates` holds the items with non-template words masked.
    """

    sensitivity: ContaminationConfig
    item_ids: pa.Array
    items: TokenizedTexts
    templates: TokenizedTexts
    template_sizes: np.ndarray
    seeds: np.ndarray
    postings: np.ndarray
    holders: np.ndarray
    telling: np.ndarray
    rare: np.ndarray | None = None

    @classmethod
    def of(cls, block: pa.Table, config: ContaminationConfig) -> Self:
        items = TokenizedTexts.folded(block["text"].combine_chunks())
        positions = items.window_starts(config.seed_words)
        hashes = _hash_word_ngrams(items, config.seed_words)[positions]
        order = np.argsort(hashes, kind="stable")
        hashes, positions, item_indices = (
            hashes[order],
            positions[order],
            items.owners()[positions[order]],
        )
        # Deduplicate n-grams within an item; candidate passages are wide enough to cover every occurrence.
        unique_indices = run_starts(hashes, item_indices)
        seeds, item_counts = np.unique(hashes[unique_indices], return_counts=True)
        is_shared = item_counts[np.searchsorted(seeds, hashes)] > config.max_items
        in_template = _template_mask(items, positions[is_shared], config)
        return cls(
            config,
            block["item_id"].combine_chunks(),
            items,
            templates=replace(items, codes=np.where(in_template, items.codes, -2)),
            template_sizes=np.diff(counts_to_offsets(in_template)[items.offsets]),
            seeds=seeds,
            postings=counts_to_offsets(item_counts),
            holders=item_indices[unique_indices],
            telling=~(is_shared & in_template[positions])[unique_indices],
        )

    def hits(self, texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
        """Return the texts encoded with the item vocabulary, and the start position and seed index of each hit."""
        words = TokenizedTexts.folded(texts).recoded(self.items.vocabulary)
        ngram_size = self.sensitivity.seed_words
        starts = words.window_starts(ngram_size)
        oov_cumsum = counts_to_offsets(words.codes < 0)
        starts = starts[oov_cumsum[starts] == oov_cumsum[starts + ngram_size]]
        seeds = find_sorted_indices(
            self.seeds, _hash_word_ngrams(words, ngram_size)[starts]
        )
        return words, starts[seeds >= 0], seeds[seeds >= 0]

    def joined(
        self, starts: np.ndarray, seeds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Join hits to postings on seed, yielding hit and posting indices sorted by item and position.

        Each batch has about `_BATCH_HITS` pairs. An item is never split across batches.
        """
        seed_order = np.argsort(seeds, kind="stable")
        unique_seeds, offsets, counts = np.unique(
            seeds[seed_order], return_index=True, return_counts=True
        )
        fanout = self.postings[unique_seeds + 1] - self.postings[unique_seeds]
        postings = concat_ranges(self.postings[unique_seeds], fanout)
        item_order = np.argsort(self.holders[postings], kind="stable")
        postings = postings[item_order]
        offsets = np.repeat(offsets, fanout)[item_order]
        counts = np.repeat(counts, fanout)[item_order]
        boundaries = run_starts(self.holders[postings])
        boundaries = boundaries[
            run_starts(counts_to_offsets(counts)[boundaries] // _BATCH_HITS)
        ]
        for low, high in pairwise([*boundaries.tolist(), len(postings)]):
            hits = seed_order[concat_ranges(offsets[low:high], counts[low:high])]
            hit_postings = np.repeat(postings[low:high], counts[low:high])
            order = np.lexsort((starts[hits], self.holders[hit_postings]))
            yield hits[order], hit_postings[order]

    def passages(
        self, words: TokenizedTexts, starts: np.ndarray, seeds: np.ndarray
    ) -> Iterator[_CandidatePassages]:
        """Yield candidate passages by extending hits two item lengths each way and merging overlaps per (text, item)."""
        text_indices = np.searchsorted(words.offsets, starts, "right") - 1
        common_seeds = self.sensitivity.common_seeds
        for hits, postings in self.joined(starts, seeds):
            texts = text_indices[hits]
            items = self.holders[postings]
            lengths = self.items.lengths[items]
            weights = np.where(self.rare[seeds[hits]], common_seeds, 1)
            span_starts = np.maximum(starts[hits] - 2 * lengths, words.offsets[texts])
            span_stops = np.minimum(
                starts[hits] + 2 * lengths, words.offsets[texts + 1]
            )
            first_hits = run_starts(
                items, np.cumsum(span_starts >= np.roll(span_stops, 1))
            )
            last_hits = np.append(first_hits[1:], len(items)) - 1
            min_weights = np.minimum(
                common_seeds, lengths[first_hits] - self.sensitivity.seed_words + 1
            )
            is_candidate = np.add.reduceat(weights, first_hits) >= min_weights
            is_item_specific = (
                np.add.reduceat(weights * self.telling[postings], first_hits)
                >= min_weights
            )
            yield _CandidatePassages(
                texts[first_hits],
                items[first_hits],
                span_starts[first_hits],
                span_stops[last_hits],
                is_item_specific,
            ).take(is_candidate)

    def confirmed(
        self, words: TokenizedTexts, passages: _CandidatePassages
    ) -> np.ndarray:
        """Return stacked text, item, score, start and stop arrays for non-boilerplate passages that meet the threshold."""
        scores, starts, stops = _align_passages(words, self.items, passages)
        is_leak = scores >= self.sensitivity.needed_scores(
            self.items.lengths[passages.item]
        )
        maybe_template = (
            is_leak
            & ~passages.telling
            & (scores <= MATCH * self.template_sizes[passages.item])
        )
        is_leak[maybe_template] = (
            scores[maybe_template]
            > _align_passages(words, self.templates, passages.take(maybe_template))[0]
        )
        offsets = passages.start - words.offsets[passages.text]
        return np.stack(
            [passages.text, passages.item, scores, starts + offsets, stops + offsets]
        )[:, is_leak]

    def leaks(self, texts: pa.Array) -> pa.ListArray:
        words, positions, seeds = self.hits(texts)
        batches = (
            self.confirmed(words, passages)
            for passages in self.passages(words, positions, seeds)
        )
        matches = np.hstack([np.zeros((5, 0), np.int64), *batches])
        text_indices, items, scores, starts, stops = matches[
            :, np.argsort(matches[0], kind="stable")
        ]
        normalized_scores = scores / (MATCH * self.items.lengths[items])
        records = struct_array(
            score=normalized_scores,
            item_id=self.item_ids.take(items),
            start=starts,
            stop=stops,
        )
        return pa.ListArray.from_arrays(
            counts_to_offsets(np.bincount(text_indices, minlength=len(texts))), records
        )


def _template_mask(
    items: TokenizedTexts, shared_starts: np.ndarray, config: ContaminationConfig
) -> np.ndarray:
    """Return a mask of the items' template words, given the start positions of n-grams shared by many items."""
    is_shared = np.zeros(len(items.codes), bool)
    item_indices = items.owners()
    is_shared[shared_starts[:, None] + np.arange(config.seed_words)] = True
    span_lengths = np.diff(
        np.append(run_starts(item_indices, is_shared), len(is_shared))
    )
    within_share_limit = (
        np.diff(counts_to_offsets(is_shared)[items.offsets])
        <= config.min_share * items.lengths
    )
    return (
        is_shared
        & np.repeat(span_lengths <= config.template_words, span_lengths)
        & within_share_limit[item_indices]
    )


def _align_passages(
    words: TokenizedTexts, items: TokenizedTexts, passages: _CandidatePassages
) -> np.ndarray:
    """Return stacked score, start and stop arrays for each passage's best alignment with its item."""
    item_starts = items.offsets[passages.item]
    item_stops = items.offsets[passages.item + 1]
    alignments = np.zeros((3, len(passages.item)), np.int64)
    for batch in _batch_by_length(
        passages.stop - passages.start, item_stops - item_starts
    ):
        passage_matrix = _build_padded_matrix(
            words.codes, passages.start[batch], passages.stop[batch], -1
        )
        item_matrix = _build_padded_matrix(
            items.codes, item_starts[batch], item_stops[batch], -2
        )
        alignments[:, batch] = smith_waterman(passage_matrix, item_matrix)
    return alignments


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items_df = stage(
        benchmark.groupBy(valid_utf8_text().alias("text")).agg(
            F.min("item_id").alias("item_id")
        )
    )
    num_blocks = math.ceil(
        (items_df.agg(F.sum(octet_length("text"))).first()[0] or 0) / block_bytes
    )
    for block_idx in range(num_blocks):
        if len(
            block := items_df.filter(
                pmod(xxhash64("text"), num_blocks) == block_idx
            ).toArrow()
        ):
            yield block


def _with_rarity_flags(index: _SeedIndex, documents: DataFrame) -> _SeedIndex:
    get_index = share(documents.sparkSession, index)

    def extract_count_keys(texts: pa.Array) -> np.ndarray:
        words, _, seeds = get_index().hits(texts)
        return np.append(seeds, np.full(len(words.codes), _ALL_WORDS))

    # Collects at most one row per seed in the block, plus one for the total word count.
    key_counts = count_keys(documents, extract_count_keys).toArrow()
    counts = np.zeros(len(index.seeds) + 1)
    counts[key_counts["key"].to_numpy()] = key_counts["count"].to_numpy()
    return replace(
        index,
        rare=counts[:-1]
        <= math.ceil(index.sensitivity.rare_share * counts[_ALL_WORDS]),
    )


def _detect_leaks(get_index: Callable[[], _SeedIndex], leaks_type: str) -> Column:
    return map_texts(lambda texts: get_index().leaks(texts), leaks_type)


def _explode_leaks_by_digest(documents: DataFrame, leaks: Column) -> DataFrame:
    return (
        documents.select(text_digest(), leaks)
        .toDF("digest", "leaks")
        .selectExpr("digest", "explode(leaks) AS leak")
    )


def _deduplicate_and_sort_leaks(leaks: Column) -> Column:
    """Return the distinct leaks in descending order. Avoids `array_distinct`, which is quadratic for structs."""

    def drop_adjacent_duplicates(sorted_leaks: Column) -> Column:
        return F.filter(
            sorted_leaks, lambda leak, i: ~leak.eqNullSafe(get(sorted_leaks, i - 1))
        )

    return evaluate_once(sort_array(leaks, asc=False), drop_adjacent_duplicates)


def _batch_by_length(
    passage_lengths: np.ndarray, item_lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of pair indices, bucketed by length to reduce padding and split to limit memory use."""
    buckets = np.frexp(passage_lengths)[1] * 64 + np.frexp(item_lengths)[1]
    for bucket in np.unique(buckets):
        indices = np.flatnonzero(buckets == bucket)
        yield from np.array_split(
            indices,
            min(passage_lengths[indices].sum() // _BATCH_WORDS + 1, len(indices)),
        )


def _hash_word_ngrams(words: TokenizedTexts, ngram_size: int) -> np.ndarray:
    return ngram_hashes(splitmix64_mix(words.codes.astype(np.uint64) + 2), ngram_size)


def _build_padded_matrix(
    codes: np.ndarray, starts: np.ndarray, stops: np.ndarray, pad_value: int
) -> np.ndarray:
    positions = starts[:, None] + np.arange((stops - starts).max())
    return np.where(
        positions < stops[:, None], codes.take(positions, mode="clip"), pad_value
    )
