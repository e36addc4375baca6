"""Synthetic corpora and brute-force reference implementations of the operators."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cadinho.session import create_small_dataframe

# Column names that could collide with the operators' temporary columns.
CONFLICTING_COLUMNS = (
    "key note count group place block blocks size tokens digest variant start stop verdict features statistics leaks "
    "wanted epoch _key _note _group _place _before _blocks _visit _spans _sums _coded _statistics _verdict _leaks "
    "_features _rule _draw _earlier a.b"
).split()

_ASCII_LOWERCASE_MAP = str.maketrans(ascii_uppercase, ascii_lowercase)


def documents(spark: SparkSession, rows: Mapping | Iterable[tuple]) -> DataFrame:
    rows = rows.items() if isinstance(rows, Mapping) else rows
    return create_small_dataframe(spark, rows, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame, *exclude: str) -> DataFrame:
    return df.select(
        "*",
        *(lit(name).alias(name) for name in CONFLICTING_COLUMNS if name not in exclude),
    )


def assert_conflicting_columns_preserved(df: DataFrame, *exclude: str) -> None:
    names = [name for name in CONFLICTING_COLUMNS if name not in exclude]
    assert {
        tuple(row) for row in df.select(*(f"`{name}`" for name in names)).collect()
    } == {tuple(names)}


def prose(rng: random.Random, length: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    positions = set(rng.sample(range(len(words)), num_edits))
    return [
        f"x{rng.randrange(10**9)}" if pos in positions else word
        for pos, word in enumerate(words)
    ]


def tokenize_text(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_MAP) if lower else text or "",
    )


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def build_shingles(text: str | None) -> set[tuple]:
    words = tokenize_text(text, lower=True)
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_duplicate_clusters(
    texts: Mapping[int, str | None], threshold_pct: int
) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, kept) per document, using exact all-pairs Jaccard similarity."""
    shingle_sets = {doc_id: build_shingles(text) for doc_id, text in texts.items()}
    clusters = {doc_id: {doc_id} for doc_id in texts}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        ).items():
            if other_id not in clusters[doc_id] and 100 * overlap >= threshold_pct * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                merged = clusters[doc_id] | clusters[other_id]
                clusters.update(dict.fromkeys(merged, merged))
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(cluster), doc_id == min(cluster))
        for doc_id, cluster in clusters.items()
    ]


def remove_duplicate_ngrams(rows: list[tuple], ngram_size: int) -> list[list[str]]:
    """For each (doc_id, text), return the words not covered by an n-gram that also occurs under a lower doc_id."""

    def build_ngrams(text: str | None) -> list[str]:
        words = tokenize_text(text)
        return [
            " ".join(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids.update(dict.fromkeys(build_ngrams(text), doc_id))
    remaining_words = []
    for doc_id, text in rows:
        starts = [
            n
            for n, ngram in enumerate(build_ngrams(text))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        covered = {pos for start in starts for pos in range(start, start + ngram_size)}
        remaining_words.append(
            [word for pos, word in enumerate(tokenize_text(text)) if pos not in covered]
        )
    return remaining_words


def compute_laplace_scores(
    train_texts: Iterable[str | None], texts: Iterable[str | None]
) -> list[tuple]:
    """Return (n_tokens, n_known, train_tokens, base_score) for each text. `None` is the end-of-text token."""
    counts = Counter(
        token
        for text in train_texts
        for token in (*tokenize_text(text, lower=True), None)
    )
    total, scores = counts.total(), []
    for text in texts:
        token_counts = [
            counts[token] for token in (*tokenize_text(text, lower=True), None)
        ]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        scores.append(
            (len(token_counts), sum(count > 0 for count in token_counts), total, score)
        )
    return scores
