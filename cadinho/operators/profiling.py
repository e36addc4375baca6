"""Single-pass column profiling.

Tables are unpivoted to *cells*, (column_name, value), and aggregated by column. This takes one pass regardless of
table width, and generates less code than a set of aggregates per column. Tables are unioned only after aggregation:
an earlier union would split whole-stage code generation and double the cost per cell.
"""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, unix_micros
from pyspark.sql.types import StringType, TimestampType

from cadinho.functions.names import column, quoted
from cadinho.functions.shapes import TYPE_PATTERNS, TEXT, cast_status, shape_of
from cadinho.operators.combine import labelled_union
from cadinho.session import create_small_dataframe

PROFILE_KEY_COLUMNS = ("table_name", "column_name")
CONVERSION_RESULTS = ("wrong_shape", "impossible", "altered", "intact")


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, the only ones that are profiled and typed."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def cells(df: DataFrame, id_columns: Sequence[str] = ()) -> DataFrame:
    """Unpivot the string columns into rows of `id_columns`, `column_name` and a nullable `value`."""
    value_columns = [
        quoted(name) for name in get_string_columns(df) if name not in id_columns
    ]
    if not value_columns:
        return df.limit(0).selectExpr(
            *id_columns, "string(NULL) AS column_name", "string(NULL) AS value"
        )
    return df.unpivot(list(id_columns), value_columns, "column_name", "value")


def count_type_patterns(
    cells_df: DataFrame, group_by: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Count cells per group: non-null (`filled_rows`), per type pattern (`n_<type name>`) and unmatched (`n_other`).

    Integers also count as decimals. `zero_led` and `too_large` count the numbers that would lose leading zeros or
    overflow when cast to a numeric type.
    """
    patterns_by_type = {name: f"'{name}'" for name in TYPE_PATTERNS} | {
        "decimal": "'bigint', 'decimal'",
        "other": f"'{TEXT}'",
    }
    has_leading_zero = "shape IN ('bigint', 'decimal') AND startswith(value, '0') AND value RLIKE '^0[0-9]'"
    overflows_bigint = "shape = 'bigint' AND octet_length(value) > 18 AND try_cast(value AS bigint) IS NULL"
    return (
        cells_df.withColumn("shape", _type_pattern_expr())
        .groupBy(*group_by)
        .agg(
            expr("count(value) AS filled_rows"),
            *(
                expr(f"count_if(shape IN ({patterns})) AS n_{name}")
                for name, patterns in patterns_by_type.items()
            ),
            expr(f"count_if({has_leading_zero}) AS zero_led"),
            expr(f"count_if({overflows_bigint}) AS too_large"),
            *extra_aggregates,
        )
    )


def profile_type_patterns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run `count_type_patterns` on every string column of every table, including empty tables."""
    counts = labelled_union(
        {
            name: count_type_patterns(cells(df), ["column_name"])
            for name, df in tables.items()
        }
    )
    totals = (
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in counts.columns
        if name not in PROFILE_KEY_COLUMNS
    )
    return (
        _add_placeholder_rows(counts, tables).groupBy(*PROFILE_KEY_COLUMNS).agg(*totals)
    )


def compute_column_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null, blank and exact distinct counts, maximum length and most frequent value per string column."""

    def count_values(df: DataFrame) -> DataFrame:
        return cells(df).groupBy("column_name", "value").agg(count("*").alias("n"))

    counts = labelled_union({name: count_values(df) for name, df in tables.items()})
    return (
        _add_placeholder_rows(counts, tables)
        .fillna({"n": 0})
        .groupBy(*PROFILE_KEY_COLUMNS)
        .agg(
            expr("sum(n) AS table_rows"),
            expr("sum(if(value IS NULL, 0, n)) AS filled_rows"),
            expr("sum(if(value IS NULL, n, 0)) AS null_rows"),
            expr("sum(if(trim(value) = '', n, 0)) AS blank_rows"),
            expr("count(value) AS distinct_values"),
            expr("max(length(value)) AS max_length"),
            expr(
                "min(struct(-n AS rank, value)) FILTER (WHERE value IS NOT NULL).value AS top_value"
            ),
            expr("max(if(value IS NULL, 0, n)) AS top_rows"),
        )
    )


def cast_to_strings(df: DataFrame) -> DataFrame:
    """Cast all columns to strings for profiling. Distinct values stay distinct, even across DST transitions."""
    timestamp_columns = {
        field.name for field in df.schema if field.dataType == TimestampType()
    }
    values = (
        unix_micros(quoted(name)) if name in timestamp_columns else column(name)
        for name in df.columns
    )
    return df.select(*(value.cast("string") for value in values)).toDF(*df.columns)


def count_conversion_losses(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Count the values that are lost, altered or preserved when each column is cast to its declared type."""
    cast_results = df.select(
        *(
            cast_status(column(name), type_name).alias(name)
            for name, type_name in types.items()
        )
    )
    declared_types = create_small_dataframe(
        df.sparkSession, types.items(), "column_name string, type_name string"
    )
    return (
        cells(cast_results)
        .groupBy("column_name", "value")
        .count()
        .unionByName(declared_types, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.max("type_name").alias("type_name"),
            *(
                expr(f"sum(if(value = '{result}', count, 0)) AS {result}")
                for result in CONVERSION_RESULTS
            ),
        )
    )


@cache
def _type_pattern_expr() -> Column:
    """Build the type pattern expression. Cached across tables because each construction step is a JVM call."""
    return shape_of(col("value"))


def _add_placeholder_rows(
    counts: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a row of nulls per string column so that the columns of empty tables still appear in the profile."""
    profile_keys = [
        (table, name) for table, df in tables.items() for name in get_string_columns(df)
    ]
    placeholders = create_small_dataframe(
        counts.sparkSession, profile_keys, "table_name string, column_name string"
    )
    return counts.unionByName(placeholders.coalesce(1), allowMissingColumns=True)
