"""The low-quality texts are synthetic."""

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cadinho.llm.boosting import BoostingConfig, fit_boosted_trees
from cadinho.llm.quality import (
    STATISTICS,
    drop_low_quality,
    fit_rule_ensemble,
    score_quality,
    text_statistics,
)
from cadinho.session import create_small_dataframe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset

SMALL_BOOSTING_CONFIG = BoostingConfig(trees=3, depth=2)


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, quality int")


def generate_labelled_texts(seed):
    rng = random.Random(seed)
    formatters = [
        " ".join,
        " ".join,
        "### ".join,
        lambda words: " ".join(words[:1] * len(words)),
    ]
    return [
        (n, formatters[n % 4](prose(rng, rng.randrange(20, 80))), int(n % 4 < 2))
        for n in range(200)
    ]


def fit(spark, rows, **options):
    documents_df = documents(spark, [row[:2] for row in rows])
    labels_df = labels(spark, [row[::2] for row in rows])
    return fit_rule_ensemble(
        documents_df, labels_df, boosting=SMALL_BOOSTING_CONFIG, **options
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, generate_labelled_texts(1))


def test_text_statistics_match_expected_values(spark):
    df = documents(spark, [(0, "x y"), (1, "to to to\nBe, #123"), (2, None), (3, " ")])
    _, actual, *empty_stats = (
        row[1]
        for row in sorted(df.coalesce(1).select("doc_id", text_statistics()).collect())
    )
    assert actual == pytest.approx(
        (
            5,
            2.5,
            13 / 5,
            4 / 5,
            3 / 5,
            3 / 5,
            2 / 4,
            3 / 4,
            1 / 13,
            3 / 13,
            1 / 13,
            1 / 13,
        )
    )
    assert [tuple(stats) for stats in empty_stats] == [(0,) * len(STATISTICS)] * 2


def test_boosted_trees_learn_feature_interaction(spark):
    grid_df = spark.range(400).selectExpr(
        "struct(double(id % 20) AS x, double(id div 20) AS y) AS features"
    )
    train_df = grid_df.selectExpr(
        "*", "int(features.x > 4 AND features.y <= 11) AS label"
    )
    ensemble = fit_boosted_trees(train_df, SMALL_BOOSTING_CONFIG)
    assert {condition[:2] for path in ensemble.trees[0] for condition in path} == {
        ("x", 4.5),
        ("y", 11.5),
    }
    assert train_df.filter(
        F.round(ensemble.probability("features")) != col("label")
    ).isEmpty()


def test_small_rule_ensemble_classifies_unseen_texts_and_matches_reference_scores(
    spark, model
):
    test_rows = generate_labelled_texts(2)
    scored_df = score_quality(
        documents(spark, [row[:2] for row in test_rows]), model
    ).withColumn("stats", text_statistics())
    assert 0 < len(model.rules) <= 12
    for row, (_, _, label) in zip(sorted(scored_df.collect()), test_rows, strict=True):
        weights = [
            w
            for rule, w in model.rules
            if all((row.stats[c.feature] > c.threshold) == c.above for c in rule)
        ]
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-model.intercept - sum(weights)))
        )
        assert (row.score >= 0.7) == label


def test_fit_ignores_row_order_duplicates_and_invalid_labels(spark, model):
    rows = generate_labelled_texts(1)
    assert (
        fit(
            spark,
            [*rows[::-1], *rows[:50], (None, "a", 0), (900, "b", None), (901, None, 7)],
        )
        == model
    )


def test_score_falls_back_to_smoothed_prior_without_both_classes(spark):
    df = documents(spark, [(1, "a")])
    assert score_quality(df, fit(spark, [])).first().score == 0.5
    positive_only_model = fit(spark, [(n, None, 1) for n in range(9)], max_examples=4)
    assert score_quality(df, positive_only_model).first().score == pytest.approx(
        4.5 / 5
    )


def test_handles_edge_case_rows_and_empty_input(spark, model):
    good_text = " ".join(prose(random.Random(3), 50))
    df = with_conflicting_columns(
        documents(
            spark,
            [(None, good_text), (1, good_text), (1, good_text), (2, "spam " * 400_000)],
        )
    )
    filtered_df = drop_low_quality(df, model)
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        [(None,), (1,), (1,)]
    )
    assert_conflicting_columns_preserved(filtered_df)
    null_score, empty_score = (
        row.score
        for row in score_quality(
            documents(spark, [(1, None), (2, "")]), model
        ).collect()
    )
    assert 0 <= null_score == empty_score <= 1
    assert score_quality(documents(spark, []), model).collect() == []
