import pytest

from cadinho.operators import sieve
from tests.support import get_query_plan


@pytest.mark.parametrize("key", ["id", "-id", "concat('plan ', id)"])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(any_spark, key):
    df = any_spark.range(50_000).selectExpr("id", f"{key} AS key")
    filtered_df = sieve.apply_bloom_filter(
        df.union(df), df.filter("id % 10 = 0").select("key"), "key", 5000
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 > 0)"
    ).first()
    assert filtered_df.columns == df.columns
    assert true_positives == 10_000
    assert false_positives < 0.02 * 90_000


def test_underestimated_key_count_causes_no_false_negatives(spark):
    assert (
        sieve.apply_bloom_filter(spark.range(1000), spark.range(500), "id", 0)
        .filter("id < 500")
        .count()
        == 500
    )


def test_skips_broadcast_when_key_count_exceeds_filter_capacity(other_spark):
    df = other_spark.range(9)
    assert "BroadcastExchange" not in get_query_plan(
        sieve.apply_bloom_filter(df, df, "id", sieve.MAX_KEYS + 1)
    )
