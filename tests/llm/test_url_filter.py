"""All URLs in these tests are synthetic."""

import math
import random

import pytest
from pyspark.sql.functions import col

from cadinho.llm.boosting import BoostingConfig
from cadinho.llm.queries import URL_RULES
from cadinho.llm.url_filter import (
    UrlRule,
    fit_url_model,
    classify_urls,
    lexical_features,
    match_rules,
)
from cadinho.session import create_small_dataframe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_query_plan


def pages(spark, urls):
    return create_small_dataframe(spark, zip(urls), "url string").repartition(2)


def test_parses_urls_and_matches_rules(spark):
    expected = [
        (None, "", "", None, None),
        ("example.com/en/", "", "", None, None),
        ("http://example.com", "example.com", "", None, None),
        ("http://COM/?x=/en/", "com", "/", "com/", "allow"),
        ("http://telecom/en/", "telecom", "/en/", None, None),
        (
            "x://É.Example.com/en/a\nb#/c",
            "É.example.com",
            "/en/a\nb",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "a?b://example.net/fr/://example.com/",
            "example.net",
            "/fr/://example.com/",
            "net/fr/",
            "block",
        ),
        ("http://example.net:80/es/", "example.net:80", "/es/", None, None),
    ]
    assert to_multiset(
        match_rules(pages(spark, [row[0] for row in expected]), URL_RULES)
    ) == to_multiset(expected)
    conflicting_rules = [UrlRule("allow", "test"), UrlRule("block", "test")]
    assert (
        match_rules(pages(spark, ["http://test/"]), conflicting_rules).first().verdict
        == "block"
    )


def test_lexical_features_match_expected_values(spark):
    url = "http://a-b.test/x/12.html?p=1&q#r&s"
    entropy = -sum(
        url.count(char) / 35 * math.log2(url.count(char) / 35) for char in set(url)
    )
    features, null_features = (
        pages(spark, [value]).select(*lexical_features().values()).first()
        for value in (url, None)
    )
    assert features == pytest.approx((35, 8, 2, 1, 2, 3 / 35, entropy, 2, 4))
    assert not any(null_features)


def test_boosted_trees_classify_unseen_urls(spark):
    rng = random.Random(8)

    def generate_labelled_url():
        name = "".join(rng.choices("abcdefgh", k=rng.randrange(4, 12)))
        number = rng.randrange(10**9, 10**10)
        return rng.choice(
            [
                (f"https://{name}.example/docs/{name}", "allow"),
                (f"https://{name}.test/docs/{name}?page=2", "allow"),
                (f"https://{name}.invalid/docs/{name}", "block"),
                (f"https://{number}.example/docs/{name}", "block"),
                (f"https://{name}.test/docs/{name}?a=b&c=d&e=f", "block"),
            ]
        )

    train_rows = [generate_labelled_url() for _ in range(600)]
    test_rows = [generate_labelled_url() for _ in range(200)]
    train_df = create_small_dataframe(
        spark, [*train_rows, (None, "block"), ("x", None)], "url string, verdict string"
    )
    model = fit_url_model(train_df, max_examples=400, boosting=BoostingConfig(trees=4))
    classified_df = classify_urls(
        pages(spark, [url for url, _ in test_rows]), [], model
    )
    assert (
        to_multiset(classified_df.select("url", "verdict")) & to_multiset(test_rows)
    ).total() >= 196
    assert "Python" not in get_query_plan(classified_df)
    overridden_df = classify_urls(
        pages(spark, ["https://abcde.invalid/docs/abcde"]),
        [UrlRule("allow", "invalid")],
        model,
    )
    assert to_multiset(
        overridden_df.select("verdict", col("block_score") > 0.5)
    ) == to_multiset([("allow", True)])


def test_handles_edge_case_rows_and_empty_input(spark):
    model = fit_url_model(
        create_small_dataframe(spark, [], "url string, verdict string")
    )
    urls = [None, "", "://", "://", "http://a.test/" + "é/" * 100_000]
    classified_df = classify_urls(
        with_conflicting_columns(pages(spark, urls)), URL_RULES, model
    )
    assert to_multiset(
        classified_df.select("url", "verdict", "block_score")
    ) == to_multiset((url, "allow", 0.5) for url in urls)
    assert_conflicting_columns_preserved(classified_df, "verdict")
    assert classify_urls(pages(spark, []), URL_RULES, model).collect() == []
