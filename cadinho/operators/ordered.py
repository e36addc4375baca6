"""Order-dependent operations for groups too large for one task: previous values, as-of joins and medians."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    last,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from cadinho.operators.skew import splittable_join
from cadinho.session import stage

# Bit shifts for three radix selection passes. The first spans the value range; the others at most 2**18 buckets.
_MEDIAN_SHIFTS = (36, 18, 0)


def with_previous_value(
    df: DataFrame, key: str, order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add `previous`: the last non-null `value` among the key's preceding rows, sorted by `order_by`, nulls first.

    A window partitioned by key would send a hot key to one task. Instead, rows are range-partitioned on the full
    sort order, the window runs within each partition, and the last value is carried across partition boundaries.
    """
    # Range boundaries are sampled, so materialise the partition IDs before using them twice.
    partitioned = df.repartitionByRange(key, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    staged = stage(partitioned).withColumn("_value", value)
    preceding = (Window.unboundedPreceding, -1)
    last_in_partition = F.max(
        when(col("_value").isNotNull(), struct(key, *order_by, "_value"))
    )
    # One row per shuffle partition regardless of data size, so it is safe to sort in one task and broadcast.
    boundaries = (
        staged.groupBy("_range")
        .agg(last_in_partition.alias("_last"))
        .select(
            "_range",
            F.max("_last")
            .over(Window.orderBy("_range").rowsBetween(*preceding))
            .alias("_carried"),
        )
    )
    partition_window = (
        Window.partitionBy("_range", key).orderBy(*order_by).rowsBetween(*preceding)
    )
    carried_value = when(col("_carried")[key] == col(key), col("_carried._value"))
    return (
        staged.withColumn(
            "_local", last("_value", ignorenulls=True).over(partition_window)
        )
        .join(broadcast(boundaries), "_range")
        .select(*df.columns, coalesce("_local", carried_value).alias("previous"))
    )


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    probe_time: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Add `event` to `probes`: the `order_by` columns of the key's last event at or before `probe_time`, or null.

    The first `order_by` column is the event time and the rest break ties. Both sides are sorted together, so a probe
    row never matches more than one event.
    """
    # On equal timestamps a null `_probe` sorts first, so events precede the probe rows that must match them.
    timeline = events.select(
        key, col(order_by[0]).alias("_time"), struct(*order_by).alias("_event")
    ).unionByName(
        probes.select(
            key, col(probe_time).alias("_time"), struct(*probes.columns).alias("_probe")
        ),
        allowMissingColumns=True,
    )
    valid_df = timeline.filter(
        f"_probe IS NOT NULL OR ({key} IS NOT NULL AND _time IS NOT NULL)"
    )
    matched = with_previous_value(
        valid_df, key, ["_time", "_probe", "_event"], col("_event")
    )
    return matched.filter("_probe IS NOT NULL").select(
        "_probe.*", col("previous").alias("event")
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Compute the exact `median` of a bigint column for each group with non-null keys.

    For an even count, the two middle values are averaged. Spark's `median` holds a group's values in one task's
    memory. This uses radix selection instead, locating the middle ranks with histograms of the values' leading bits,
    so only counts are shuffled. It reads `df` once per pass.
    """
    values = df.select(*keys, value_column).dropna()
    group_window = Window.partitionBy(*keys, "_middle")
    median_buckets, previous_shift = None, None
    for shift in _MEDIAN_SHIFTS:
        bucketed = values.withColumn("_digits", shiftright(value_column, shift))
        if median_buckets is None:
            counts = (
                bucketed.groupBy(*keys, "_digits")
                .count()
                .selectExpr("*", "explode(array(1, 2)) AS _middle")
            )
            counts = counts.withColumn(
                "_rank",
                shiftright(F.sum("count").over(group_window) + col("_middle"), 1),
            )
        else:
            candidates = bucketed.withColumn(
                "_settled", shiftright(value_column, previous_shift)
            )
            # Staging gives the buckets a known size, so with few groups the join avoids shuffling the values.
            candidates = splittable_join(
                candidates, stage(median_buckets), [*keys, "_settled"]
            )
            counts = candidates.groupBy(*keys, "_middle", "_rank", "_digits").count()
        median_buckets = (
            counts.withColumn(
                "_below",
                F.sum("count").over(group_window.orderBy("_digits")) - col("count"),
            )
            .filter("_rank > _below AND _rank <= _below + count")
            .selectExpr(
                *keys, "_middle", "_digits AS _settled", "_rank - _below AS _rank"
            )
        )
        previous_shift = shift
    return median_buckets.groupBy(*keys).agg(avg("_settled").alias("median"))
