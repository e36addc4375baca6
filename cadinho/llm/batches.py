"""Apply vectorised functions to a text column in chunks to bound Python worker memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    floor,
    lit,
    log2,
    make_valid_utf8,
)

from cadinho.llm.frames import text_or_empty
from cadinho.llm.words import run_starts

Value = TypeVar("Value")

CHUNK_BYTES = 1 << 20
# Per-row overhead: even an empty string needs memory for its results.
_ROW_BYTES = 512
_MAX_PREAGGREGATED_KEYS = 1 << 21
_LEVELS_PER_DOUBLING = 8


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 bytes replaced, since Arrow's string functions reject them."""
    return make_valid_utf8(text_or_empty())


def share(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast a value of bounded size along with its class definitions, and return a getter for tasks to call."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    cache = []

    def get_value() -> Value:
        if not cache:
            cache.append(cloudpickle.loads(broadcast.value))
        return cache[0]

    return get_value


def iter_chunks(texts: pa.Array) -> Iterator[slice]:
    """Yield contiguous slices of `texts`, each with a first text of any size plus up to `CHUNK_BYTES` of others."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    return (
        slice(*bounds)
        for bounds in pairwise(
            [*run_starts(end_offsets // CHUNK_BYTES).tolist(), len(texts)]
        )
    )


def map_texts(transform_fn: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply `transform_fn` to the `text` column as an Arrow UDF. It must return one value per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [transform_fn(texts[chunk]) for chunk in iter_chunks(texts)]
        )

    # Mark the UDF nondeterministic so that Spark does not duplicate it in downstream filters and projections.
    return arrow_udf(apply_in_chunks, result_type).asNondeterministic()(
        valid_utf8_text()
    )


def map_chunks(
    rows: DataFrame,
    transform_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `transform_fn` to each chunk of `rows`. The `text` values it receives are never null."""

    def apply_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            transform_fn(batch[chunk])
            for batch in batches
            for chunk in iter_chunks(batch["text"])
        )

    return rows.withColumn("text", valid_utf8_text()).mapInArrow(
        apply_in_chunks, schema
    )


def count_keys(
    documents_df: DataFrame, extract_keys: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the `count` of each 64-bit `key` found by `extract_keys`, pre-aggregating before the shuffle."""

    def merge_counts(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(partial_counts)
            .group_by("key", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return (
            totals.select(["key", "count_sum"])
            .rename_columns(["key", "count"])
            .to_batches()
        )

    def count_partition_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for texts in (
            batch["text"][chunk]
            for batch in batches
            for chunk in iter_chunks(batch["text"])
        ):
            keys, counts = np.unique(
                extract_keys(texts).astype(np.int64), return_counts=True
            )
            partial_counts.append(pa.table({"key": keys, "count": counts}))
            if sum(map(len, partial_counts)) >= _MAX_PREAGGREGATED_KEYS:
                yield from merge_counts(partial_counts)
                partial_counts = []
        if partial_counts:
            yield from merge_counts(partial_counts)

    partial_counts_df = documents_df.select(valid_utf8_text().alias("text")).mapInArrow(
        count_partition_keys, "key long, count long"
    )
    return partial_counts_df.groupBy("key").agg(F.sum("count").alias("count"))


def collect_top_keys(counts: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Collect up to `limit` of the most frequent keys and their counts, in ascending key order.

    `counts` should be a materialised `count_keys` result. A log-scale histogram of the counts gives the lowest
    threshold that stays within `limit`, so no task has to sort the whole table.
    """
    histogram_df = counts.groupBy(floor(_LEVELS_PER_DOUBLING * log2("count"))).agg(
        F.min("count"), count("*")
    )
    threshold, total_keys = None, 0
    for _, min_count, num_keys in sorted(histogram_df.collect(), reverse=True):
        if (total_keys := total_keys + num_keys) > limit:
            break
        threshold = min_count
    top_counts = counts.filter(col("count") >= lit(threshold)).toArrow().sort_by("key")
    return top_counts["key"].to_numpy(), top_counts["count"].to_numpy()


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()
