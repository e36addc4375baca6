"""Utilities for skewed data, where a single key may account for a third of all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import octet_length, sha2, when
from pyspark.sql.types import StringType

from cadinho.functions.names import column, quoted

_KEY_HASH = "_key_hash"
_DIGEST_LENGTH = 64
_FEW_SPLITS = 2


def splittable_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join whose skewed partitions adaptive query execution (AQE) can always split.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no later step relies on
    the join's partitioning. A side that was just aggregated by the key, or a subsequent `groupBy` on it, silently
    disables splitting. Also joining on a hash of the key matches the same rows but prevents both cases. Small sides
    are still broadcast, subject to Spark's broadcast threshold.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    for key in join_keys:
        if left.schema[key].dataType != right.schema[key].dataType:
            raise TypeError(f"{key} must have the same type on both sides")
    hash_sql = f"xxhash64({', '.join(map(quoted, join_keys))}) AS {_KEY_HASH}"
    return (
        left.selectExpr("*", hash_sql)
        .join(right.selectExpr("*", hash_sql), [*join_keys, _KEY_HASH], how)
        .drop(_KEY_HASH)
    )


def spread(df: DataFrame, *partition_by: str) -> DataFrame:
    """Repartition an input of at most two partitions across all cores before heavy parsing; leave others unchanged."""
    if df.rdd.getNumPartitions() > _FEW_SPLITS:
        return df
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *partition_by
    )


def deduplicate_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate whole rows, then select `columns`. Rows that differ only in other columns are all kept."""
    return digest_long_texts(df, *columns).distinct().select(*columns)


def digest_long_texts(df: DataFrame, *keep_columns: str) -> DataFrame:
    """Replace long strings needed only for row comparison with their SHA-256 hash to reduce shuffle size."""

    def hash_if_long(name: str) -> Column:
        value = column(name)
        return when(octet_length(value) >= _DIGEST_LENGTH, sha2(value, 256)).otherwise(
            value
        )

    string_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType) and field.name not in keep_columns
    ]
    return df.withColumns({name: hash_if_long(name) for name in string_columns})
