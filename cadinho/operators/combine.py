"""Helpers for combining multiple DataFrames."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("nothing to combine")
    if len(dfs) == 1:
        return dfs[0]
    # Each union re-analyses its whole query plan, so a balanced tree of unions is cheaper than a linear chain.
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(
        union_all(dfs[middle:]), allowMissingColumns=True
    )


def labelled_union(
    dfs: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union DataFrames with `union_all`, adding each one's name as a leading `label_col` column."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def row_counts(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each table in a single job, without reading any columns."""
    if not tables:
        return {}
    counts = (
        labelled_union({table: df.select() for table, df in tables.items()})
        .groupBy("table_name")
        .count()
    )
    return dict.fromkeys(tables, 0) | dict(counts.collect())


def session_of(tables: Mapping[str, DataFrame]) -> SparkSession:
    """Return the SparkSession that the tables belong to. `tables` must not be empty."""
    return next(iter(tables.values())).sparkSession
