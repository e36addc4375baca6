"""Type inference and casting for string columns."""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, concat_ws, explode, expr, lag, size, when

from cadinho.functions.names import column, quoted, require_columns
from cadinho.functions.shapes import TYPE_PATTERNS, TEXT, cast_to_type
from cadinho.operators.combine import session_of
from cadinho.operators.profiling import (
    PROFILE_KEY_COLUMNS,
    cells,
    profile_type_patterns,
    count_type_patterns,
    get_string_columns,
)
from cadinho.session import run_concurrently, create_small_dataframe

_INITIAL_SAMPLE_ROWS = 200
_ROWS_PER_SAMPLED_VALUE = 4


@dataclass(frozen=True)
class InferenceConfig:
    """Type inference settings. By default a column gets the first type whose pattern matches all of its values.

    min_percent: the percentage of values that must match the pattern; the rest become null.
    sample_size: inspect only this many values per column. Saves a scan, but unsampled values may become null.
    protect_identifiers: keep numbers as strings if a numeric type would drop leading zeros or overflow.
    """

    min_percent: int = 100
    sample_size: int | None = None
    protect_identifiers: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be above 0 and at most 100")
        if self.sample_size is not None and self.sample_size < 1:
            raise ValueError("sample_size must be positive")


def inferred_type_expr(min_percent: int = 100) -> Column:
    """Select the first type that meets `min_percent` in `count_type_patterns` output, defaulting to `string`."""
    when_clauses = (
        f"WHEN n_{name} * 100 >= filled_rows * {min_percent} THEN '{name}'"
        for name in TYPE_PATTERNS
    )
    return expr(
        f"CASE WHEN filled_rows = 0 THEN '{TEXT}' {' '.join(when_clauses)} ELSE '{TEXT}' END"
    )


def identifier_safe_type_expr(type_name: Column) -> Column:
    """Return `type_name`, or `string` if `count_type_patterns` output shows it would drop leading zeros or overflow."""
    drops_zeros = type_name.isin("bigint", "decimal") & expr("zero_led > 0")
    overflows = (type_name == "bigint") & expr("too_large > 0")
    return when(drops_zeros | overflows, TEXT).otherwise(type_name)


def mismatch_count_expr() -> Column:
    """Count the values that do not match their type, given `count_type_patterns` output with a `type_name` column."""
    when_clauses = (
        f"WHEN '{name}' THEN filled_rows - n_{name}" for name in TYPE_PATTERNS
    )
    return expr(f"CASE type_name {' '.join(when_clauses)} ELSE 0 END")


def infer_types(
    df: DataFrame, config: InferenceConfig = InferenceConfig()
) -> dict[str, str]:
    """Infer the type name of each string column with a single aggregation over the table.

    For multi-file tables, it is worth sampling the first rows to prune columns before the full scan.
    """
    string_columns = get_string_columns(df)
    if not string_columns:
        return {}
    if config.sample_size:
        samples = sample_values({"sample": df}, config.sample_size)
        values = samples.select("column_name", explode("sample_values").alias("value"))
    elif config.min_percent == 100 and len(df.inputFiles()) > 1:
        values = cells(df.select(*map(quoted, find_candidate_columns(df))))
    else:
        values = cells(df)
    type_name = inferred_type_expr(config.min_percent)
    if config.protect_identifiers:
        type_name = identifier_safe_type_expr(type_name)
    inferred_types = dict(
        count_type_patterns(values, ["column_name"])
        .select("column_name", type_name)
        .collect()
    )
    return {name: inferred_types.get(name, TEXT) for name in string_columns}


def find_candidate_columns(df: DataFrame) -> list[str]:
    """Return the string columns whose first values match a common type pattern. The rest can only be strings.

    Free text makes up most of a table's bytes and is ruled out by the first rows, so it need not be scanned.
    """
    string_columns = get_string_columns(df)
    head = df.select(*map(quoted, string_columns)).take(_INITIAL_SAMPLE_ROWS)

    def all_match(index: int, pattern: str) -> bool:
        return all(
            row[index] is None or re.fullmatch(pattern, row[index]) for row in head
        )

    return [
        name
        for index, name in enumerate(string_columns)
        if any(all_match(index, pattern) for pattern in TYPE_PATTERNS.values())
    ]


def profile_identifier_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each string column's `plain_type` and `safe_type`, with its leading-zero and overflow counts."""
    return (
        profile_type_patterns(tables)
        .withColumn("plain_type", inferred_type_expr())
        .select(
            *PROFILE_KEY_COLUMNS,
            "plain_type",
            identifier_safe_type_expr(col("plain_type")).alias("safe_type"),
            "zero_led",
            "too_large",
        )
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the string columns listed in `types`, leaving the other columns and the row count unchanged."""
    require_columns(df.columns, types)
    cast_exprs = {
        name: cast_to_type(column(name), type_name).alias(name)
        for name, type_name in types.items()
        if type_name != TEXT
    }
    return df.select(*(cast_exprs.get(name, quoted(name)) for name in df.columns))


def split_by_cast_validity(
    df: DataFrame, types: Mapping[str, str], required: Collection[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows, cast to `types`, and invalid rows with their raw values and `failed_columns`.

    A column fails if its value cannot be cast, or if it is null and `required`.
    """
    require_columns(df.columns, types)

    def is_invalid(name: str) -> Column:
        cast_is_null = cast_to_type(column(name), types[name]).isNull()
        return (
            cast_is_null
            if name in required
            else column(name).isNotNull() & cast_is_null
        )

    checked_df = df.withColumn(
        "failed_columns",
        concat_ws(",", *(when(is_invalid(name), name) for name in types)),
    )
    valid_df = checked_df.filter("failed_columns = ''").drop("failed_columns")
    return cast_columns(valid_df, types), checked_df.filter("failed_columns <> ''")


def sample_values(tables: Mapping[str, DataFrame], sample_size: int) -> DataFrame:
    """Return each string column's first `sample_size` non-null values (or all, if fewer) as `sample_values`.

    Most samples are filled from a table's first rows. Sparse columns are queried separately, where Parquet
    statistics allow all-null row groups to be skipped.
    """
    spark = session_of(tables)

    def sample_table(table_name: str) -> list[tuple[str, str, list[str]]]:
        df = tables[table_name]
        string_columns = get_string_columns(tables[table_name])
        head = df.select(*map(quoted, string_columns)).take(
            sample_size * _ROWS_PER_SAMPLED_VALUE
        )

        def sample_column(index: int) -> list[str]:
            values = [row[index] for row in head if row[index] is not None][
                :sample_size
            ]
            if (
                len(values) == sample_size
                or len(head) < sample_size * _ROWS_PER_SAMPLED_VALUE
            ):
                return values
            name = quoted(string_columns[index])
            return [
                value
                for (value,) in df.select(name)
                .filter(f"{name} IS NOT NULL")
                .take(sample_size)
            ]

        return [
            (table_name, name, sample_column(index))
            for index, name in enumerate(string_columns)
        ]

    samples = [
        sample
        for table_samples in run_concurrently(spark, sample_table, tables)
        for sample in table_samples
    ]
    return create_small_dataframe(
        spark,
        samples,
        "table_name string, column_name string, sample_values array<string>",
    )


def check_sampled_types(tables: Mapping[str, DataFrame], sample_size: int) -> DataFrame:
    """Return each string column's sample, the type inferred from it, and the mismatch count over the full column."""
    samples = sample_values(tables, sample_size).selectExpr(
        "*", "explode_outer(sample_values) AS value"
    )
    inferred_types = count_type_patterns(
        samples, [*PROFILE_KEY_COLUMNS, "sample_values"]
    ).select(
        *PROFILE_KEY_COLUMNS,
        size("sample_values").alias("sample_size"),
        "sample_values",
        inferred_type_expr().alias("type_name"),
    )
    return inferred_types.join(
        profile_type_patterns(tables), list(PROFILE_KEY_COLUMNS)
    ).select(*inferred_types.columns, mismatch_count_expr().alias("unmatched"))


def detect_type_drift(df: DataFrame, load_column: str) -> DataFrame:
    """Infer each string column's type separately for each load, and flag changes from the previous load."""
    previous_type = lag("type_name").over(
        Window.partitionBy("column_name").orderBy(load_column)
    )
    return (
        count_type_patterns(cells(df, [load_column]), [load_column, "column_name"])
        .select(load_column, "column_name", inferred_type_expr().alias("type_name"))
        .withColumn("previous_type", previous_type)
        .withColumn("changed", expr("coalesce(previous_type <> type_name, false)"))
    )
