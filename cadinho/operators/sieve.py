"""A Bloom filter applied before a semi-join, for key sets that are too large to broadcast.

Gold keeps a small part of a child table, but a shuffle join would move all of it. The filter drops most non-matching
rows before the shuffle. Each key sets three bits of one 64-bit word (Putze et al., "Cache-, Hash- and Space-Efficient
Bloom Filters", 2007), so the filter is an ordinary two-column table and a probe is one lookup.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, xxhash64

# Maximum number of rows in the filter table, regardless of the key count.
MAX_WORDS = 4_000_000
# The false positive rate is 1% at four keys per word and 16% at sixteen; beyond that, filtering is not worth the cost.
KEYS_PER_WORD = 4
MAX_KEYS = 16 * MAX_WORDS

_BIT_SHIFTS = (0, 6, 12)
_WORD_SHIFT = 18


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, join_key: str, key_count: int
) -> DataFrame:
    """Keep the rows whose `join_key` is in `keys_df`, plus false positives. The key type must match on both sides."""
    if key_count > MAX_KEYS:
        return df
    word_count = min(key_count // KEYS_PER_WORD + 1, MAX_WORDS)
    # Give temporary columns more leading underscores than any column of `df` to avoid name collisions.
    prefix = "_" * (1 + max(len(name) - len(name.lstrip("_")) for name in df.columns))
    hash_column, word_column, mask_column, bitset_column = (
        prefix + suffix for suffix in ("hash", "word", "bits", "set")
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_column}, {shift}) & 63))"
        for shift in _BIT_SHIFTS
    )
    word_index_sql = f"pmod(shiftright({hash_column}, {_WORD_SHIFT}), {word_count})"

    def with_bloom_columns(input_df: DataFrame) -> DataFrame:
        hashed = input_df.filter(col(join_key).isNotNull()).withColumn(
            hash_column, xxhash64(join_key)
        )
        return hashed.selectExpr(
            "*", f"{word_index_sql} AS {word_column}", f"{mask_sql} AS {mask_column}"
        )

    bloom_filter = (
        with_bloom_columns(keys_df.select(join_key))
        .groupBy(word_column)
        .agg(bit_or(mask_column).alias(bitset_column))
    )
    candidates = (
        with_bloom_columns(df)
        .join(broadcast(bloom_filter), word_column)
        .filter(f"{bitset_column} & {mask_column} = {mask_column}")
    )
    return candidates.drop(hash_column, word_column, mask_column, bitset_column)
