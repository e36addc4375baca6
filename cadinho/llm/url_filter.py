"""Allow or block URLs using host and path rules, falling back to boosted trees on lexical features.

Parsing, feature extraction, training and scoring all use DataFrame functions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from cadinho.llm.boosting import BoostedTrees, BoostingConfig, fit_boosted_trees
from cadinho.llm.frames import unused_column_name
from cadinho.session import stage

MAX_EXAMPLES = 20_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Smooth block rates towards the prior with this many pseudo-examples, so a rare affix does not leak its label.
_PRIOR_EXAMPLES = 20
_PRIOR_BLOCK_RATE = 0.5


class UrlRule(NamedTuple):
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees and a block rate lookup table per affix type (at most one row per example, so safe to broadcast)."""

    trees: BoostedTrees
    affixes: Mapping[str, DataFrame]


def match_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the `host` and `path` parsed from `url`, the longest matching `rule`, and its `verdict`.

    The host follows the first `://` and is ASCII-lowercased. A null URL or one without `://` has an empty host and
    path. Block rules win ties on length. If no rule matches, `rule` and `verdict` are null.
    """
    host = col("host")
    path = col("path")
    match_col = unused_column_name(pages, "rule")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (
                -len(rule.host + rule.path),
                rule.verdict != "block",
                rule,
            ),
        )
    ]
    return (
        pages.withColumns({"host": _host(), "path": _path()})
        .withColumn(match_col, coalesce(*rule_matches, lit(None).cast("array<string>")))
        .withColumns({"rule": col(match_col)[0], "verdict": col(match_col)[1]})
        .drop(match_col)
    )


def fit_url_model(
    labelled: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    boosting: BoostingConfig = BoostingConfig(),
) -> UrlModel:
    """Fit a model on distinct (url, verdict) rows, hash-sampled down to `max_examples`. Null verdicts are ignored."""
    examples = labelled.filter("verdict IS NOT NULL").select(
        _url().alias("url"), expr("int(verdict = 'block') label")
    )
    sample = stage(
        examples.distinct().orderBy(xxhash64("url"), "url", "label").limit(max_examples)
    )
    block_rate = (F.sum("label") + _PRIOR_EXAMPLES * _PRIOR_BLOCK_RATE) / (
        count("*") + _PRIOR_EXAMPLES
    )
    affix_rates = {
        kind: stage(
            sample.groupBy(xxhash64(affix).alias("affix"))
            .agg(block_rate.alias("block_rate"))
            .coalesce(1)
        )
        for kind, affix in _affixes().items()
    }
    return UrlModel(
        fit_boosted_trees(
            stage(_with_features(sample, affix_rates, "features")), boosting
        ),
        affix_rates,
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Apply `match_rules`, add a `block_score` for every URL, and block unmatched URLs that score above `threshold`.

    A null URL is scored as an empty string. A model with no training examples scores 0.5, which is allowed by default.
    Pages are never shuffled, regardless of host skew.
    """
    features_col = unused_column_name(pages, "features")
    model_verdict = when(col("block_score") > threshold, "block").otherwise("allow")
    return (
        _with_features(match_rules(pages, rules), model.affixes, features_col)
        .withColumn("block_score", model.trees.probability(features_col))
        .withColumn("verdict", coalesce("verdict", model_verdict))
        .drop(features_col)
    )


def lexical_features() -> dict[str, Column]:
    """Return the feature expressions that depend only on the `url` column."""
    url, host, path = _url(), _host(), _path()
    length = greatest(F.length(url), lit(1))
    distinct_chars = array_remove(array_distinct(split(url, "")), "")
    char_frequencies = transform(
        distinct_chars, lambda char: 1 - F.length(replace(url, char)) / length
    )
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "host_depth": regexp_count(host, lit(r"[^.]+")),
        "host_hyphens": regexp_count(host, lit("-")),
        "path_depth": regexp_count(path, lit("[^/]+")),
        "digit_ratio": regexp_count(url, lit("[0-9]")) / length,
        "entropy": aggregate(
            char_frequencies, lit(0.0), lambda acc, p: acc - p * log2(p)
        ),
        "parameters": regexp_count(
            regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), lit("[^&]+")
        ),
        "suffix_length": F.length(_affixes()["suffix"]),
    }


def _with_features(
    df: DataFrame, affix_rates: Mapping[str, DataFrame], output_col: str
) -> DataFrame:
    features = lexical_features()
    joined = df
    temp_cols = []
    for kind, affix in _affixes().items():
        key_col = unused_column_name(df, kind)
        rate_col = unused_column_name(df, f"{kind}_rate")
        joined = joined.join(
            broadcast(affix_rates[kind].toDF(key_col, rate_col)),
            xxhash64(affix) == col(key_col),
            "left",
        )
        features[f"{kind}_block_rate"] = coalesce(rate_col, lit(_PRIOR_BLOCK_RATE))
        temp_cols += [key_col, rate_col]
    feature_struct = struct(
        *(value.cast("double").alias(name) for name, value in features.items())
    )
    # Wrap the struct in a generator so Spark does not inline a feature's expression into every tree split that uses it.
    return joined.withColumn(output_col, explode(array(feature_struct))).drop(
        *temp_cols
    )


def _affixes() -> dict[str, Column]:
    """Return expressions for the top-level domain, the file extension and the first path segment."""
    return {
        "suffix": substring_index(_host(), ".", -1),
        "extension": regexp_extract(_path(), r"\.([^./]*)\z", 1),
        "section": regexp_extract(_path(), r"^/([^/]*)", 1),
    }


def _url() -> Column:
    return coalesce(col("url").cast("string"), lit(""))


def _host() -> Column:
    return translate(
        regexp_extract(_url(), _HOST_AND_PATH, 1), ascii_uppercase, ascii_lowercase
    )


def _path() -> Column:
    return regexp_extract(_url(), _HOST_AND_PATH, 2)
