"""An interpretable text quality classifier: a sparse rule ensemble over text statistics (Friedman and Popescu, 2008)."""

from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, xxhash64

from cadinho.llm.batches import map_texts, struct_array
from cadinho.llm.boosting import BoostingConfig, Path, fit_boosted_trees, logistic
from cadinho.llm.frames import number_sql, unused_column_name
from cadinho.llm.words import TokenizedTexts, utf8_bytes_and_offsets, counts_to_offsets
from cadinho.session import stage

MAX_EXAMPLES = 20_000
MIN_SCORE = 0.7

_PROSE_PUNCTUATION = ".,;:?'\"()-"
_BYTE_CLASSES = {
    "capital_share": ascii_uppercase,
    "digit_share": digits,
    "punctuation_share": _PROSE_PUNCTUATION,
    "symbol_share": "".join(
        char for char in punctuation if char not in _PROSE_PUNCTUATION
    ),
}
_SHORT_WORD_BYTES = 3
STATISTICS = (
    "words",
    "words_per_line",
    "word_bytes",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "distinct_pair_share",
    *_BYTE_CLASSES,
)


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as the intercept plus the weights of all matching rules."""

    intercept: float
    rules: tuple[tuple[Path, float], ...] = ()

    def score(self, stats_col: str) -> Column:
        """Compile the rules into a single scoring expression over the struct column `stats_col`."""
        terms = (
            f"if({_rule_to_sql(rule, stats_col)}, {number_sql(weight)}, 0D)"
            for rule, weight in self.rules
        )
        return logistic([number_sql(self.intercept), *terms])


def fit_rule_ensemble(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    l1_penalty: float = 0.0005,
    boosting: BoostingConfig = BoostingConfig(trees=8),
) -> RuleEnsemble:
    """Fit a rule ensemble on the documents in `labels` (doc_id, quality 0 or 1), hash-sampled down to `max_examples`.

    Every root-to-node path in a boosted tree is a candidate rule, and L1 regularization zeroes out most of their
    weights. Null labels and ids are ignored, and a document with conflicting labels counts as bad. If either class is
    missing, there are no rules and every text scores the smoothed positive rate (0.5 if there are no examples).
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("double(min(quality)) AS label"))
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sample = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = documents.select("doc_id", "text").join(broadcast(sample), "doc_id")
    with_stats = texts.select("doc_id", "label", text_statistics().alias("features"))
    examples = stage(
        with_stats.groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .coalesce(1)
    )
    tree_model = fit_boosted_trees(examples, boosting)
    rules = sorted(
        {
            path[: depth + 1]
            for tree in tree_model.trees
            for path in tree
            for depth in range(len(path))
        }
    )
    if not rules:
        return RuleEnsemble(tree_model.prior)
    indicators = expr(
        f"array({', '.join('double(' + _rule_to_sql(rule, 'features') + ')' for rule in rules)})"
    )
    # Fix the row order so that the same sample always produces the same weights.
    training = (
        examples.coalesce(1)
        .sortWithinPartitions("doc_id")
        .withColumn("features", array_to_vector(indicators))
    )
    model = LogisticRegression(
        regParam=l1_penalty, elasticNetParam=1, standardization=False, maxIter=50
    ).fit(training)
    weighted_rules = zip(rules, model.coefficients.toArray().tolist())
    return RuleEnsemble(
        model.intercept,
        tuple((rule, weight) for rule, weight in weighted_rules if weight),
    )


def score_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add a quality `score` from 0 to 1 without a shuffle. All statistics are 0 for a null or empty text."""
    stats_col = unused_column_name(documents, "statistics")
    with_stats = documents.withColumn(stats_col, text_statistics())
    return with_stats.withColumn("score", model.score(stats_col)).drop(stats_col)


def drop_low_quality(
    documents: DataFrame, model: RuleEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of `documents` that score at least `min_score`, unchanged."""
    stats_col = unused_column_name(documents, "statistics")
    with_stats = documents.withColumn(stats_col, text_statistics())
    return with_stats.filter(model.score(stats_col) >= min_score).drop(stats_col)


def text_statistics() -> Column:
    """Compute a `STATISTICS` struct from `text`. No word list is used, so any space-delimited language works."""
    return map_texts(
        _compute_statistics, ", ".join(f"{name} double" for name in STATISTICS)
    )


def _rule_to_sql(rule: Path, stats_col: str) -> str:
    return " AND ".join(condition.sql(stats_col) for condition in rule)


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words = TokenizedTexts.of(texts)
    text_indices = words.owners()
    codes = words.codes
    vocab_size = max(len(words.vocabulary), 1)
    vocab_bytes, vocab_offsets = utf8_bytes_and_offsets(words.vocabulary)
    word_sizes = np.diff(vocab_offsets)

    def sum_by_text(vocab_values: np.ndarray) -> np.ndarray:
        return np.diff(counts_to_offsets(vocab_values[codes])[words.offsets])

    def count_class_bytes(chars: str) -> np.ndarray:
        in_class = np.isin(np.arange(256), list(chars.encode()))
        return sum_by_text(
            np.diff(counts_to_offsets(in_class[vocab_bytes])[vocab_offsets])
        )

    def count_by_text(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(texts))

    word_keys, inverse, counts = np.unique(
        text_indices * vocab_size + codes, return_inverse=True, return_counts=True
    )
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, word_keys // vocab_size, counts)
    starts = words.window_starts(2)
    pair_keys, _ = np.unique(
        inverse[starts] * vocab_size + codes[starts + 1], return_counts=True
    )
    n_words = np.maximum(words.lengths, 1)
    n_pairs = np.maximum(words.lengths - 1, 1)
    n_bytes = sum_by_text(word_sizes)
    return struct_array(
        words=words.lengths.astype(float),
        words_per_line=words.lengths / (pc.count_substring(texts, "\n").to_numpy() + 1),
        word_bytes=n_bytes / n_words,
        short_word_share=sum_by_text(word_sizes <= _SHORT_WORD_BYTES) / n_words,
        distinct_word_share=count_by_text(word_keys // vocab_size) / n_words,
        top_word_share=top_word_counts / n_words,
        doubled_word_share=count_by_text(
            text_indices[starts[codes[starts] == codes[starts + 1]]]
        )
        / n_pairs,
        distinct_pair_share=count_by_text(
            word_keys[pair_keys // vocab_size] // vocab_size
        )
        / n_pairs,
        **{
            name: count_class_bytes(chars) / np.maximum(n_bytes, 1)
            for name, chars in _BYTE_CLASSES.items()
        },
    )
