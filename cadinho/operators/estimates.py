"""Approximate statistics for large columns. Only sketches and bounded samples are sent over the network."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    percentile_approx,
)

from cadinho.functions.names import quoted
from cadinho.operators.combine import labelled_union, session_of
from cadinho.operators.profiling import get_string_columns
from cadinho.session import checkpoint, create_small_dataframe, stage

OVERALL = "all"

# Cap the number of scan tasks, since each one sends a sketch to a single final task.
_MAX_SKETCHES = 8192
# 2**14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# Decimals with up to 15 digits round-trip through a double.
_DOUBLE_DIGITS = 15
# Keeps the count error below 0.05% of the total number of values.
_TRACKED_KEYS = 10_000
# A proportion estimated from this sample size has a standard error below 0.6%.
_CONTAINMENT_SAMPLE = 8192


def estimate_distinct_counts(df: DataFrame, group_column: str) -> DataFrame:
    """Return the exact `filled_rows` and a `distinct_estimate` for each string column, per group and overall (`all`).

    `group_column` must be a string column. The overall estimate merges the groups' HyperLogLog sketches, so the
    table is scanned once.
    """
    columns = [quoted(name) for name in get_string_columns(df) if name != group_column]
    # Hash the values first, because the sketch would otherwise ignore empty strings.
    sketch_exprs = (
        f"struct(count({name}) AS filled, hll_sketch_agg(nvl2({name}, xxhash64({name}), NULL), {_HLL_BITS}) AS sketch)"
        f" AS {name}"
        for name in columns
    )
    # Add an all-null row that belongs to no group, so an empty table still produces overall counts.
    return (
        df.coalesce(_MAX_SKETCHES)
        .unionByName(
            create_small_dataframe(df.sparkSession, [[None]], f"{group_column} string"),
            allowMissingColumns=True,
        )
        .groupBy(group_column)
        .agg(*map(expr, sketch_exprs))
        .unpivot(group_column, columns, "column_name", "summary")
        .selectExpr(
            "column_name",
            f"explode(array_compact(array({group_column}, '{OVERALL}'))) AS {group_column}",
            "summary.*",
        )
        .groupBy("column_name", group_column)
        .agg(
            expr("sum(filled) AS filled_rows"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_estimate"),
        )
    )


def estimate_quantiles(
    tables: Mapping[str, DataFrame], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of named single-column decimal tables.

    Returns one row per table and `pct`, with the exact `value_count` and an `amount` that occurs in the data.
    """
    values = labelled_union(
        {name: df.toDF("amount") for name, df in tables.items()}
    ).dropna()
    decimal_type = values.schema["amount"].dataType
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = checkpoint(
        values.coalesce(_MAX_SKETCHES)
        .groupBy("table_name")
        .agg(
            count("*").alias("value_count"),
            percentile_approx(
                col("amount").cast("double"), probabilities, _QUANTILE_ACCURACY
            ).alias("estimate"),
            lit(list(percentiles)).alias("pct"),
        )
        .selectExpr("table_name", "value_count", "inline(arrays_zip(pct, estimate))")
    )
    # The sketch uses doubles, so replace any estimate beyond double precision with an original amount that rounds to
    # it. If there are none, the broadcast (one row per table and percentile) is empty and the second pass is skipped.
    inexact_estimates = estimates.filter(
        F.abs("estimate") >= 10.0 ** (_DOUBLE_DIGITS - decimal_type.scale)
    )
    original_amounts = (
        values.withColumn("estimate", col("amount").cast("double"))
        .join(broadcast(inexact_estimates), ["table_name", "estimate"], "left_semi")
        .groupBy("table_name", "estimate")
        .agg(F.min("amount").alias("original"))
    )
    amount = coalesce("original", col("estimate").try_cast(decimal_type)).alias(
        "amount"
    )
    quantiles = estimates.join(original_amounts, ["table_name", "estimate"], "left")
    return quantiles.select("table_name", "pct", "value_count", amount)


def find_hot_keys(df: DataFrame, column_name: str, min_fraction: float) -> DataFrame:
    """Find values that account for at least `min_fraction` of a column's non-null rows, using a frequent-items sketch.

    There are no false negatives, but values down to 75% of the threshold may also be returned.
    """
    threshold = 0.75 * min_fraction
    top_k = int(1 / threshold) + 1
    non_null_df = df.filter(f"{quoted(column_name)} IS NOT NULL").coalesce(
        _MAX_SKETCHES
    )
    summary = non_null_df.selectExpr(
        "count(*) AS value_count",
        f"approx_top_k({quoted(column_name)}, {top_k}, {max(_TRACKED_KEYS, 20 * top_k)}) AS top",
    )
    return (
        summary.selectExpr("inline(top) AS (key_value, rows_estimate)", "value_count")
        .filter(col("rows_estimate") >= threshold * col("value_count"))
        .select("key_value", "value_count", "rows_estimate")
    )


def estimate_containment(
    tables: Mapping[str, DataFrame], pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Estimate the fraction of distinct `candidate` values found in `parent`, for pairs of named single-column tables.

    Each candidate is sampled by value hash, so every distinct value is equally likely to be selected, and the
    sample is looked up exactly. Unlike intersecting two sketches, this stays accurate when cardinalities differ widely.
    """
    spark = session_of(tables)

    def union_values(table_names: set[str], label_column: str) -> DataFrame:
        return labelled_union(
            {name: tables[name].toDF("value") for name in sorted(table_names)},
            label_column,
        ).dropna()

    candidates = union_values({candidate for candidate, _ in pairs}, "candidate")
    parents = union_values({parent for _, parent in pairs}, "parent")
    distinct_counts = candidates.groupBy("candidate").agg(
        approx_count_distinct("value").alias("size")
    )
    # The counts have one row per column. Stage the sample so Spark knows whether it is small enough to broadcast.
    sample = stage(
        candidates.join(broadcast(distinct_counts), "candidate")
        .filter(
            f"abs(double(xxhash64(candidate, value))) / pow(2, 63) <= {_CONTAINMENT_SAMPLE} / size"
        )
        .select("candidate", "value")
        .distinct()
    )
    match_counts = (
        parents.join(sample, "value")
        .groupBy("candidate", "parent")
        .agg(count_distinct("value").alias("found"))
    )
    return (
        create_small_dataframe(spark, pairs, "candidate string, parent string")
        .join(match_counts, ["candidate", "parent"], "left")
        .join(sample.groupBy("candidate").count(), "candidate", "left")
        .selectExpr("candidate", "parent", "coalesce(found / count, 0) AS containment")
    )
