"""Metadata and statistics for stored tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, count_if

from cadinho.functions.names import source_key, source_keys
from cadinho.functions.shapes import matches_type_pattern
from cadinho.operators.combine import labelled_union
from cadinho.operators.profiling import PROFILE_KEY_COLUMNS, cells
from cadinho.plans.bronze import get_stored_run_time
from cadinho.session import (
    run_concurrently,
    case_sensitive_names,
    create_small_dataframe,
)
from cadinho.sources.tables import TableSource, TableStore
from cadinho.transfers import AUDIT_COLUMN


def describe_bronze_tables(bronze: TableStore, tables: Sequence[str]) -> DataFrame:
    """Return the run timestamp, row count and source key count of each table."""

    def describe(table: str) -> tuple:
        keys = source_keys(bronze.columns(table))
        return (
            table,
            get_stored_run_time(bronze, table),
            bronze.row_count(table),
            len(keys),
        )

    schema = f"endpoint string, {AUDIT_COLUMN} timestamp, table_rows bigint, key_count bigint"
    return create_small_dataframe(bronze.spark, map(describe, tables), schema)


def describe_bronze_columns(bronze: TableStore, tables: Sequence[str]) -> DataFrame:
    """Return the run timestamp and the total, non-null and all-digit value counts per table and source key."""
    with case_sensitive_names(bronze.spark):
        counts = _count_values(bronze.read_all(*tables)) if tables else []
    runs = {table: get_stored_run_time(bronze, table) for table in tables}
    return create_small_dataframe(
        bronze.spark,
        (
            (table, source_key(name), runs[table], *stats)
            for table, name, *stats in counts
        ),
        f"endpoint string, column_name string, {AUDIT_COLUMN} timestamp, "
        "table_rows bigint, filled_rows bigint, digit_rows bigint",
    )


def describe_silver_columns(silver: TableStore, tables: Sequence[str]) -> DataFrame:
    """Return the assigned type name and the table's row count for each column that was ingested as a string."""

    def describe(table: str) -> list[tuple]:
        row_count = silver.row_count(table)
        return [
            (table, source_key(name), type_name, row_count)
            for name, type_name in silver.properties(table)["types"].items()
        ]

    return create_small_dataframe(
        silver.spark,
        (row for table in tables for row in describe(table)),
        "endpoint string, column_name string, type_name string, table_rows bigint",
    )


def describe_tables(
    tiers: Mapping[str, TableSource], tables: Sequence[str]
) -> list[tuple]:
    """Read each tier's existing tables and return (tier, table, row count, sorted source keys, run timestamp) tuples."""

    def describe(tier_and_table: tuple[str, str]) -> tuple:
        df = tiers[tier_and_table[0]].read(tier_and_table[1])
        (stats,) = (
            df.selectExpr("count(*) AS size", f"max({AUDIT_COLUMN}) AS run_at")
            .toArrow()
            .to_pylist()
        )
        return (
            *tier_and_table,
            stats["size"],
            sorted(source_keys(df.columns)),
            stats["run_at"],
        )

    spark = next(iter(tiers.values())).spark
    existing_tables = [
        (tier, table)
        for tier, source in tiers.items()
        for table in tables
        if source.exists(table)
    ]
    with case_sensitive_names(spark):
        return run_concurrently(spark, describe, existing_tables)


def _count_values(tables: Mapping[str, DataFrame]) -> list[Row]:
    """Count values per column in a single job, since there may be many tables and most are small."""
    value = col("value")
    per_column = labelled_union(
        {name: cells(df) for name, df in tables.items()}
    ).groupBy(*PROFILE_KEY_COLUMNS)
    return per_column.agg(
        count("*"), count(value), count_if(matches_type_pattern(value, "bigint"))
    ).collect()
