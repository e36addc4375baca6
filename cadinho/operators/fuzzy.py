"""Fuzzy name matching within an edit distance of 1, without comparing all pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, levenshtein

from cadinho.operators.skew import splittable_join


def fuzzy_match_names(query_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Match `query_df` (block, name) to `reference_df` (block, name, id) by block, within Levenshtein distance 1.

    Returns each distinct query name with the `id` and `distance` of its nearest match, and the number of distinct
    matching ids as `candidates`. Ties are broken by the smallest id.

    Two names are within one edit if and only if they share a prefix and suffix around a wildcard that covers one
    character of one name and at most one of the other. Joining on these wildcard keys produces only true matches,
    so the cost of a skewed block stays proportional to its row count.
    """
    name_hash = expr("unhex(sha2(to_json(struct(block, name)), 256))")
    query_df = (
        query_df.select("block", "name")
        .dropna()
        .distinct()
        .withColumn("wanted_id", name_hash)
    )
    reference_df = (
        reference_df.select("block", "name", "id")
        .dropna()
        .distinct()
        .withColumn("known_id", name_hash)
    )
    # Shuffle only hashes with the join keys, so shuffle size is linear rather than quadratic in name length.
    pairs = (
        query_df.select("wanted_id", _wildcard_join_keys())
        .join(
            reference_df.drop("id")
            .distinct()
            .select("known_id", _wildcard_join_keys()),
            "reading",
        )
        .select("wanted_id", "known_id")
        .distinct()
    )
    candidates = splittable_join(
        reference_df.selectExpr("known_id", "block", "name AS known_name", "id"),
        pairs,
        "known_id",
    )
    matches = (
        splittable_join(candidates, query_df, ["wanted_id", "block"])
        .withColumn("distance", levenshtein("name", "known_name", 1))
        .filter("distance >= 0")
        .groupBy("block", "name")
        .agg(
            expr("min(struct(distance, id)) AS nearest"),
            expr("count(DISTINCT id) AS candidates"),
        )
    )
    return query_df.join(matches, ["block", "name"], "left").selectExpr(
        "block",
        "name",
        "nearest.id AS id",
        "nearest.distance AS distance",
        "coalesce(candidates, 0) AS candidates",
    )


def _wildcard_join_keys() -> Column:
    """Generate one row per wildcard position and width (0 or 1) in `name`, hashing the block, prefix and suffix."""
    return expr("""
        explode(flatten(transform(sequence(0, length(name)), at -> array(
            xxhash64(block, left(name, at), substr(name, at + 1)),
            xxhash64(block, left(name, at), substr(name, at + 2))
        )))) AS reading""")
