"""Detect verbatim or reworded license notices by aligning documents to templates with the patience diff algorithm."""

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cadinho.llm.batches import map_texts
from cadinho.llm.license_templates import TEMPLATES, LicenseTemplate
from cadinho.llm.words import TokenizedTexts

MIN_COVERAGE = 0.8
# Maximum notice length as a multiple of the template length. Prevents false matches on scattered words.
_WINDOW_LENGTH_FACTOR = 1.3
# The factor leaves little slack for short templates, so allow this many extra words, capped at the template length.
_WINDOW_SLACK_WORDS = 6
_NOTICES_SCHEMA = (
    "array<struct<license: string, coverage: double, start: long, stop: long>>"
)

Pair = tuple[int, int]


class _Match(NamedTuple):
    """A template match. Sorts best first: most aligned minus missed words, then shortest span, then earliest start."""

    shortfall: int
    span: int
    start: int
    license: str
    coverage: float


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add `notices`, an array of (`license`, `coverage`, `start`, `stop`) structs with the best match first.

    Words are lowercased alphanumeric runs, and `start` and `stop` are word offsets. Coverage is the fraction of the
    template's words that are aligned. When notices overlap, only the best is kept, with ties broken by earliest start
    and then by license name. Null or empty text has no notices. Does not trigger a shuffle.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1")
    template_words = TokenizedTexts.folded(
        pa.array([template.text for template in templates], pa.string())
    )
    required = TokenizedTexts.folded(
        pa.array([template.required for template in templates], pa.string())
    )
    required = required.recoded(template_words.vocabulary)
    if (required.codes < 0).any() or not template_words.lengths.all():
        raise ValueError("every template must have words, its required ones among them")
    result_type = to_arrow_type(DataType.fromDDL(_NOTICES_SCHEMA))

    def find_notices(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.folded(texts).recoded(template_words.vocabulary)
        in_vocab = words.codes >= 0
        has_word = np.zeros((len(template_words.vocabulary), len(words)), bool)
        has_word[words.codes[in_vocab], words.owners()[in_vocab]] = True
        matches = [[] for _ in range(len(words))]
        for i, template in enumerate(templates):
            min_aligned = math.ceil(round(min_coverage * len(template_words[i]), 9))
            # Only words present in the text can be aligned, so this prefilter rules out nearly all texts.
            is_candidate = (
                has_word[template_words[i]].sum(axis=0) >= min_aligned
            ) & has_word[required[i]].all(axis=0)
            for row in np.flatnonzero(is_candidate):
                matches[row] += _find_template_matches(
                    words[row],
                    template_words[i],
                    set(required[i].tolist()),
                    min_aligned,
                    template.license,
                )
        return pa.array(
            [_drop_overlapping_matches(row_matches) for row_matches in matches],
            result_type,
        )

    return documents.withColumn("notices", map_texts(find_notices, _NOTICES_SCHEMA))


def patience_align(text: Sequence, template: Sequence) -> list[Pair]:
    """Return the (text index, template index) pairs of aligned words, increasing in both indices.

    The anchors are the longest increasing subsequence of the words that occur exactly once in each input. The gaps
    between anchors are aligned the same way, since a repeated word may be unique within a gap. A gap with no such
    anchors falls back to matching its first or last words.
    """
    pairs = []
    gaps = [((-1, -1), (len(text), len(template)))]
    while gaps:
        left, right = gaps.pop()
        text_gap, template_gap = range(left[0] + 1, right[0]), range(
            left[1] + 1, right[1]
        )
        if text_gap and template_gap:
            text_positions, template_positions = _unique_word_positions(
                text, text_gap
            ), _unique_word_positions(template, template_gap)
            unique_pairs = [
                (pos, template_positions[word])
                for word, pos in text_positions.items()
                if word in template_positions
            ]
            boundary_pairs = [
                (text_gap[i], template_gap[i])
                for i in (0, -1)
                if text[text_gap[i]] == template[template_gap[i]]
            ]
            if (
                anchors := _longest_increasing_subsequence(unique_pairs)
                or boundary_pairs[:1]
            ):
                pairs += anchors
                gaps += pairwise([left, *anchors, right])
    return sorted(pairs)


def _unique_word_positions(words: Sequence, positions: range) -> dict:
    counts = Counter(words[pos] for pos in positions)
    return {words[pos]: pos for pos in positions if counts[words[pos]] == 1}


def _longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence of `pairs` whose second index is increasing, using patience sorting."""
    pile_tops: list[Pair] = []
    predecessors: dict[Pair, Pair | None] = {}
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1], key=lambda top: top[1])
        predecessors[pair] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [pair]
    subsequence = pile_tops[-1:]
    while subsequence and (pair := predecessors[subsequence[-1]]):
        subsequence.append(pair)
    return subsequence[::-1]


def _find_template_matches(
    text: np.ndarray,
    template_words: np.ndarray,
    required: set[int],
    min_aligned: int,
    spdx_id: str,
) -> Iterator[_Match]:
    """Yield matches by aligning each window that starts with a template word and contains enough template words.

    A window is extended into its slack one template word at a time, since words from the next notice can displace
    the anchors.
    """
    template = template_words.tolist()
    min_window = int(_WINDOW_LENGTH_FACTOR * len(template_words))
    max_window = max(
        min_window, len(template) + min(len(template), _WINDOW_SLACK_WORDS)
    )
    hit_positions = np.flatnonzero(np.isin(text, template_words))
    slack_starts, slack_stops = np.searchsorted(
        hit_positions, [hit_positions + min_window, hit_positions + max_window]
    )
    for i in np.flatnonzero(slack_stops - np.arange(len(hit_positions)) >= min_aligned):
        start = int(hit_positions[i])
        slack_positions = hit_positions[slack_starts[i] : slack_stops[i]]
        for stop in (start + min_window, *(slack_positions + 1)):
            pairs = patience_align(text[start:stop].tolist(), template)
            if len(pairs) >= min_aligned and required <= {
                template[pos] for _, pos in pairs
            }:
                offset = pairs[0][0]
                span = pairs[-1][0] - pairs[0][0] + 1
                n_aligned = len(pairs)
                yield _Match(
                    len(template) - 2 * n_aligned,
                    span,
                    start + offset,
                    spdx_id,
                    n_aligned / len(template),
                )


def _drop_overlapping_matches(matches: list[_Match]) -> list[tuple]:
    notices, covered_positions = [], set()
    for match in sorted(matches):
        positions = range(match.start, match.start + match.span)
        if covered_positions.isdisjoint(positions):
            covered_positions.update(positions)
            notices.append(
                (match.license, match.coverage, positions.start, positions.stop)
            )
    return notices
