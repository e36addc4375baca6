import pytest

from cadinho.operators.skew import deduplicate_rows, splittable_join, spread
from cadinho.session import create_small_dataframe
from tests.support import to_multiset, get_query_plan


@pytest.fixture(scope="module")
def scaled_down_spark(spark):
    """Return a session with the skewed partition threshold lowered to a few kilobytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    return session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_splittable_join_splits_hot_key_when_plain_join_does_not(
    scaled_down_spark, how
):
    ids_df = scaled_down_spark.range(30_000, numPartitions=4)
    skewed_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    lookup_df = (
        scaled_down_spark.range(20_000, numPartitions=2)
        .selectExpr("id DIV 2 AS key")
        .groupBy("key")
        .count()
    )

    def aggregate_and_detect_skew_join(joined_df):
        result_df = joined_df.groupBy("key").agg(
            {"text": "max", joined_df.columns[-1]: "min"}
        )
        return to_multiset(result_df.collect()), "skew=true" in get_query_plan(
            result_df
        )

    expected, plain_was_split = aggregate_and_detect_skew_join(
        skewed_df.join(lookup_df, "key", how)
    )
    assert not plain_was_split
    assert aggregate_and_detect_skew_join(
        splittable_join(skewed_df, lookup_df, "key", how)
    ) == (expected, True)


def test_rejects_join_key_types_that_hash_differently(spark):
    with pytest.raises(TypeError, match="same type"):
        splittable_join(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id"
        )


def test_deduplication_keeps_long_strings_that_differ_only_in_suffix(spark):
    texts = ["x" * 5000 + "a", "x" * 5000 + "a", "x" * 5000 + "b", "", None, None]
    assert (
        deduplicate_rows(
            create_small_dataframe(
                spark, [(1, text) for text in texts], "id int, text string"
            ),
            "id",
        ).count()
        == 4
    )


def test_spread_repartitions_only_small_scans(spark):
    partitioned_df = spark.range(100, numPartitions=3)
    assert spread(partitioned_df, "id") is partitioned_df
    assert (
        spread(partitioned_df.coalesce(1), "id").rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
