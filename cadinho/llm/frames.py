"""Column and DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    expr,
    get,
    lit,
    octet_length,
    regexp_count,
    sha2,
    struct,
    transform,
    unhex,
    when,
)

from cadinho.operators.sieve import apply_bloom_filter
from cadinho.session import stage, staging_folder

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BROADCAST_BYTES = 32 << 20
_HASH_ENTRY_BYTES = 48

Materializer = Callable[[DataFrame], DataFrame]


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_digest() -> Column:
    """Return the SHA-256 digest of `text`, a compact content key that also gives a pseudorandom sort order."""
    return unhex(sha2(text_or_empty(), 256))


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def unused_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `rows`."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark otherwise re-evaluates expressions used inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def number_sql(value: int | float) -> str:
    """Format `value` as a SQL bigint or double literal."""
    return f"{value}L" if isinstance(value, int) else f"{float(value)!r}D"


def bucketize(boundaries: Sequence[int | float], value: Column) -> Column:
    """Return the bucket index of `value`: the number of ascending `boundaries` at or below it, by binary search."""
    if not boundaries:
        return lit(0)
    boundary_array = expr(f"array({', '.join(map(number_sql, boundaries))})")
    steps = lit([1 << power for power in reversed(range(len(boundaries).bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda n, step: when(
            get(boundary_array, n + step - 1) <= value, n + step
        ).otherwise(n),
    )


@contextmanager
def scratch(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in a shared staging folder, which is removed on exit."""
    with staging_folder(spark, label) as folder:
        yield lambda rows: stage(rows, folder.new_child("step"))


def join_lookup(
    rows: DataFrame, key: Column, lookup_df: DataFrame, name: str, how: str = "left"
) -> DataFrame:
    """Join `rows` on `key` to the (key, value) table `lookup_df`, adding the matched value as column `name`.

    The lookup table is staged and its size estimated first. Up to `BROADCAST_BYTES` it is broadcast, which avoids
    shuffling the texts in `rows`. Above that, both sides are shuffled and adaptive query execution splits skewed keys.
    Even then, texts are shuffled only if they are used downstream, and an inner join first applies a Bloom filter to
    drop most unmatched rows.
    """
    key_col = unused_column_name(rows, "key")
    value_col = unused_column_name(rows, "note")
    lookup_df = stage(lookup_df.toDF("key", "note")).toDF(key_col, value_col)
    row_count, size_bytes = lookup_df.agg(
        count("*"), F.sum(octet_length(struct("*").cast("string")))
    ).first()
    keyed_df = rows.withColumn(key_col, key.cast(lookup_df.schema[key_col].dataType))
    if (size_bytes or 0) + row_count * _HASH_ENTRY_BYTES <= BROADCAST_BYTES:
        lookup_df = broadcast(lookup_df)
    elif how == "inner":
        keyed_df = apply_bloom_filter(keyed_df, lookup_df, key_col, row_count)
    return (
        keyed_df.join(lookup_df, key_col, how)
        .withColumn(name, col(value_col))
        .drop(key_col, value_col)
    )
