"""Test inputs are large enough to switch every sketch and sample from exact to approximate mode."""

from decimal import Decimal

import pytest

from cadinho.operators import estimates
from cadinho.session import create_small_dataframe
from tests.support import to_multiset


def test_estimates_distinct_counts_per_group_and_overall(spark):
    df = spark.range(200_000).selectExpr(
        "string(id % 2) AS day",
        "string(id % 150000) AS many",
        "'' AS blank",
        "string(NULL) AS unused",
    )
    actual = {
        (row[0], row[1]): tuple(row[2:])
        for row in estimates.estimate_distinct_counts(df, "day").collect()
    }
    assert len(actual) == 9
    assert actual["many", "0"] == (100_000, pytest.approx(75_000, rel=0.03))
    assert actual["many", "all"] == (200_000, pytest.approx(150_000, rel=0.03))
    assert actual["blank", "all"] == (200_000, 1)
    assert actual["unused", "1"] == (0, 0)


def test_quantile_rank_error_is_within_tolerance(spark):
    amounts_df = spark.range(200_000).selectExpr(
        "cast(id * 7919 % 200000 / 100 AS decimal(30,2))"
    )
    for _, percentile, count, amount in estimates.estimate_quantiles(
        {"t": amounts_df}, [1, 50, 99]
    ).collect():
        assert count == 200_000
        assert float(amount * 100 / count) == pytest.approx(percentile / 100, abs=0.001)


def test_quantiles_return_input_values_beyond_double_precision(spark):
    large_amount = Decimal("123456789012345678901234.56")
    tables = {
        "huge": create_small_dataframe(
            spark,
            [(large_amount,), (Decimal("0.07"),), (None,)],
            "amount decimal(30,2)",
        ),
        "unused": create_small_dataframe(spark, [(None,)], "amount decimal(30,2)"),
    }
    expected = [("huge", 1, 2, Decimal("0.07")), ("huge", 99, 2, large_amount)]
    assert to_multiset(estimates.estimate_quantiles(tables, [1, 99])) == to_multiset(
        expected
    )


def test_finds_hot_keys_in_high_cardinality_column(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 300 IN (1, 2, 4) THEN -2 WHEN id % 300 = 5 THEN -3 ELSE id END"
    df = (
        spark.range(300_000)
        .selectExpr(f"{key_expr} AS key")
        .union(spark.range(100_000).selectExpr("NULL"))
    )
    hot_keys = {
        key: (count, estimate)
        for key, count, estimate in estimates.find_hot_keys(df, "key", 0.01).collect()
    }
    assert hot_keys == {
        -1: (300_000, pytest.approx(100_000, abs=300)),
        -2: (300_000, pytest.approx(3000, abs=300)),
    }


def test_estimates_containment_for_small_large_and_low_cardinality_candidates(spark):
    columns = {
        "parent": spark.range(300_000),
        "large": spark.range(210_000, 510_000),
        "small": spark.range(299_990, 300_030),
        "repetitive": spark.range(50_000).selectExpr("if(id = 0, -1, 1L)"),
        "unused": spark.range(5).selectExpr("bigint(NULL)"),
    }
    containment_df = estimates.estimate_containment(
        columns, [(name, "parent") for name in columns if name != "parent"]
    )
    assert dict(containment_df.drop("parent").collect()) == {
        "large": pytest.approx(0.3, abs=0.02),
        "small": 0.25,
        "repetitive": 0.5,
        "unused": 0.0,
    }
