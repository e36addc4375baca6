"""Integrity checks for keys, foreign keys and tax ids. Rows are counted per key before the shuffle to avoid skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, expr, lit, when, xxhash64

from cadinho.functions.names import column, quoted
from cadinho.functions.tax_ids import is_valid_tax_id, restore_tax_id
from cadinho.lineage import ParentLink
from cadinho.operators.combine import labelled_union, session_of
from cadinho.operators.narrowing import cast_key_to_bigint, get_join_key_types
from cadinho.operators.profiling import cast_to_strings
from cadinho.operators.sieve import MAX_KEYS, apply_bloom_filter
from cadinho.operators.skew import digest_long_texts, splittable_join
from cadinho.session import checkpoint, create_small_dataframe

# Caps the Bloom filter of duplicate keys at a million words. Additional keys only raise the false positive rate.
MAX_SIEVED_KEYS = 4_000_000

_KEY_HASH = "_key_hash"


def count_key_conflicts(rows: DataFrame, key: str) -> DataFrame:
    """Return one row counting total rows, null and distinct keys, exact duplicates, and keys with conflicting rows.

    A row with a unique key cannot be a duplicate or a conflict, so keys are counted eagerly first, and a Bloom
    filter of the duplicate keys drops most other rows before the shuffle. False positives do not affect the counts.
    """
    duplicate_keys, totals = _count_keys(rows, key)
    # Skip the filter if most keys are duplicated, as in a table delivered twice, or if they would saturate it.
    use_bloom_filter = totals["repeated_keys"] <= min(totals["single_keys"], MAX_KEYS)
    candidates = (
        _filter_duplicate_candidates(rows, key, duplicate_keys, totals["repeated_keys"])
        if use_bloom_filter
        else rows
    )
    row_counts = (
        digest_long_texts(candidates, key)
        .groupBy(*map(quoted, rows.columns))
        .agg(count("*").alias("_copies"))
    )
    key_counts = row_counts.groupBy(column(key).alias("key")).agg(
        expr("sum(_copies) AS copies"), expr("count(*) AS variants")
    )
    return key_counts.selectExpr(
        *(
            f"{totals[name]}L AS {name}"
            for name in ("table_rows", "null_keys", "distinct_keys")
        ),
        "coalesce(sum(copies - variants), 0) AS repeated_rows",
        "count_if(key IS NOT NULL AND variants > 1) AS conflicting_keys",
    )


def _count_keys(rows: DataFrame, key: str) -> tuple[DataFrame, dict[str, int]]:
    """Return the duplicate keys, including null, and the totals computed from the key column alone."""
    observation = Observation()
    key_counts = rows.groupBy(column(key).alias("key")).agg(count("*").alias("copies"))
    observed_df = key_counts.observe(
        observation,
        expr("coalesce(sum(copies), 0) AS table_rows"),
        expr("coalesce(sum(if(key IS NULL, copies, 0)), 0) AS null_keys"),
        expr("count(key) AS distinct_keys"),
        expr("count_if(copies = 1) AS single_keys"),
        expr("count_if(copies > 1) AS repeated_keys"),
    )
    duplicate_keys = checkpoint(observed_df.filter("copies > 1").select("key"))
    return duplicate_keys, observation.get


def _filter_duplicate_candidates(
    rows: DataFrame, key: str, duplicate_keys: DataFrame, key_count: int
) -> DataFrame:
    # Unlike the key, its hash is never null, so rows with a null key pass the filter like any other group.
    hashed_df = rows.withColumn(_KEY_HASH, xxhash64(column(key)))
    duplicate_hashes = duplicate_keys.select(xxhash64("key").alias(_KEY_HASH))
    return apply_bloom_filter(
        hashed_df, duplicate_hashes, _KEY_HASH, min(key_count, MAX_SIEVED_KEYS)
    ).drop(_KEY_HASH)


def check_referential_integrity(
    child: DataFrame, parent: DataFrame, link: ParentLink
) -> DataFrame:
    """Return one row counting null foreign keys, orphans, unreferenced parent keys, and the maximum children per key."""
    child_key_type, parent_key_type = get_join_key_types(child, parent, link)

    def normalize_key(rows: DataFrame, name: str) -> Column:
        return (
            column(name)
            if child_key_type == parent_key_type
            else cast_key_to_bigint(rows, name)
        ).alias("key")

    child_keys = child.select(
        normalize_key(child, link.column), expr("true AS is_child")
    )
    parent_keys = parent.select(
        normalize_key(parent, link.key), expr("false AS is_child")
    )
    grouped = child_keys.union(parent_keys).groupBy("key")
    return grouped.agg(
        expr("count_if(is_child) AS children"), expr("bool_and(is_child) AS orphan")
    ).selectExpr(
        "coalesce(sum(children), 0) AS child_rows",
        "coalesce(sum(children) FILTER (WHERE key IS NULL), 0) AS null_links",
        "coalesce(sum(children) FILTER (WHERE key IS NOT NULL AND orphan), 0) AS orphan_rows",
        "count_if(key IS NOT NULL AND orphan) AS orphan_keys",
        "count_if(key IS NOT NULL AND children = 0) AS childless_keys",
        "coalesce(max(children) FILTER (WHERE key IS NOT NULL), 0) AS max_children",
    )


def link_types(
    child: DataFrame, parent: DataFrame, link: ParentLink, converted_key: Column
) -> DataFrame:
    """Return one row with both join key types, and counts of foreign keys that are null or fail to convert.

    `converted_key` is the foreign key cast to the parent key's type.
    """
    child_key_type, parent_key_type = get_join_key_types(child, parent, link)
    child_key = column(link.column)
    return child.agg(
        lit(link.table).alias("table_name"),
        lit(child_key_type.simpleString()).alias("link_type"),
        lit(parent_key_type.simpleString()).alias("key_type"),
        lit(child_key_type != parent_key_type).alias("mismatch"),
        count_if(child_key.isNull()).alias("null_links"),
        count_if(child_key.isNotNull() & converted_key.isNull()).alias(
            "unusable_links"
        ),
    )


def trace_to_root(
    root: DataFrame, is_member: Column, chain: Sequence[tuple[ParentLink, DataFrame]]
) -> DataFrame:
    """Return the last table in a foreign key chain, with each row's number of resolved links as `links_followed`.

    0 means the row has no matching parent, `len(chain)` that it reaches the root table, and `len(chain) + 1` that it
    reaches a member of the root table. For duplicate keys, the maximum is used.
    """
    parent = root.withColumn("links_followed", when(is_member, 1).otherwise(0))
    for link, child in chain:
        depth_by_key = parent.groupBy(column(link.key).alias(link.column)).agg(
            expr("max(links_followed) + 1 AS links_followed")
        )
        parent = splittable_join(child, depth_by_key, link.column, "left").fillna(
            {"links_followed": 0}
        )
    return parent


def compare_tables(
    stored: Mapping[str, DataFrame], expected: Mapping[str, DataFrame]
) -> DataFrame:
    """Count `stored_rows`, `stale_rows` (stored but not expected) and `missing_rows` for each `table_name`.

    Duplicates are counted. Rows are compared by a hash of their column names and values, so only hashes are shuffled.
    """

    def hash_rows(tables: Mapping[str, DataFrame], weight: int) -> DataFrame:
        hash_expr = "unhex(sha2(to_json(struct(*)), 256)) AS digest"
        string_tables = {
            name: cast_to_strings(df.select(*map(quoted, sorted(df.columns))))
            for name, df in tables.items()
        }
        return labelled_union(
            {
                name: df.selectExpr(hash_expr, f"{weight} AS weight")
                for name, df in string_tables.items()
            }
        )

    row_hashes = hash_rows(stored, 1).union(hash_rows(expected, -1))
    # Add a zero-weight row per table so tables that are empty on both sides still appear in the result.
    return (
        row_hashes.union(
            create_small_dataframe(
                session_of(expected),
                ((name, b"", 0) for name in expected),
                row_hashes.schema,
            )
        )
        .groupBy("table_name", "digest")
        .agg(expr("count_if(weight > 0) AS copies"), expr("sum(weight) AS excess"))
        .groupBy("table_name")
        .agg(
            expr("sum(copies) AS stored_rows"),
            expr("sum(greatest(excess, 0)) AS stale_rows"),
            expr("sum(greatest(-excess, 0)) AS missing_rows"),
        )
    )


def check_tax_ids(rows: DataFrame, name: str) -> DataFrame:
    """Return each distinct raw value with its restored `tax_id` and `verdict`: valid, repaired, invalid or malformed."""
    raw_value = col("raw_value")
    tax_id = col("tax_id")
    status = (
        when(tax_id.isNull(), "malformed")
        .when(~is_valid_tax_id(tax_id), "invalid")
        .when(tax_id == raw_value, "valid")
        .otherwise("repaired")
    )
    return (
        rows.filter(column(name).isNotNull())
        .groupBy(column(name).alias("raw_value"))
        .agg(count("*").alias("source_rows"))
        .withColumn("tax_id", restore_tax_id(raw_value))
        .select("raw_value", "tax_id", status.alias("verdict"), "source_rows")
    )
