"""Schema discovery for each endpoint's records: keys, value types, nested paths, and drift between runs.

Every operator first aggregates the records to one row per key, so window functions run over an endpoint's schema.
"""

import json
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, lag

from cadinho.functions import json_text
from cadinho.functions.names import silver_name_of
from cadinho.functions.shapes import matches_type_pattern
from cadinho.lineage import ParentLink
from cadinho.operators.records import explode_record_fields
from cadinho.session import checkpoint, create_small_dataframe

JSON_VALUE_TYPES = ("null", "string", "number", "boolean", "nested")


def key_inventory(records: DataFrame) -> DataFrame:
    """Count total `records`, records where the key is `present`, and values by JSON type, per endpoint and key."""
    type_count_columns = [f"{value_type}_values" for value_type in JSON_VALUE_TYPES]
    key_counts = (
        explode_record_fields(records)
        .withColumn("kind", json_text.kind_of(col("value")))
        .groupBy("endpoint", "key_name")
        .agg(
            expr("count_if(first_field) AS first_fields"),
            expr("count(*) AS present"),
            *(
                expr(f"count_if(kind = '{value_type}') AS {value_type}_values")
                for value_type in JSON_VALUE_TYPES
            ),
        )
    )
    record_count = (
        F.sum("first_fields").over(Window.partitionBy("endpoint")).alias("records")
    )
    return key_counts.select(
        "endpoint", "key_name", record_count, "present", *type_count_columns
    ).filter("key_name IS NOT NULL")


def column_names(keys: DataFrame) -> DataFrame:
    """Map each key from `explode_response_keys` to its Silver `column_name` and flag collisions within an endpoint."""
    distinct_keys = keys.select("endpoint", "key_name").dropna().distinct()
    name_mapping = distinct_keys.withColumn(
        "column_name", silver_name_of(col("key_name"))
    )
    return name_mapping.withColumn(
        "collides", F.count("*").over(Window.partitionBy("endpoint", "column_name")) > 1
    )


def detect_schema_drift(keys: DataFrame) -> DataFrame:
    """Return keys from `explode_response_keys` added or removed between an endpoint's consecutive non-empty runs."""
    schemas = checkpoint(
        keys.groupBy("endpoint", "run_at", "key_name").agg(
            F.count("*").alias("records")
        )
    )
    comparisons = (
        schemas.select("endpoint", "run_at")
        .distinct()
        .withColumn(
            "previous_run_at",
            lag("run_at").over(Window.partitionBy("endpoint").orderBy("run_at")),
        )
        .filter("previous_run_at IS NOT NULL")
        .selectExpr(
            "*",
            "stack(2, run_at, 'added', previous_run_at, 'removed') AS (side, change)",
        )
    )
    return (
        schemas.filter("key_name IS NOT NULL")
        .withColumnRenamed("run_at", "side")
        .join(comparisons, ["endpoint", "side"])
        .groupBy("endpoint", "run_at", "key_name", "previous_run_at")
        .agg(
            expr("max(change) AS change"),
            expr("max(records) AS records"),
            expr("count(*) AS sides"),
        )
        .filter("sides = 1")
        .drop("sides")
    )


def nested_paths(records: DataFrame) -> DataFrame:
    """Return every JSON path, such as `$.etapas[].ordem`, with its depth, occurrence count and scalar leaf count.

    Spark first counts values by structure. Traversing to an arbitrary depth requires Python, which processes each
    distinct structure once.
    """
    schema = (
        "endpoint string, path string, depth int, occurrences bigint, leaves bigint"
    )
    arrow_types = (pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64())
    field_names = ["endpoint", "path", "depth", "occurrences", "leaves"]

    def count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path_counts, leaf_counts = Counter(), Counter()
            for row in batch.to_pylist():
                stack = [(f"$.{row['key_name']}", 1, json.loads(row["outline"]))]
                while stack:
                    path, depth, value = stack.pop()
                    path_counts[row["endpoint"], path, depth] += row["count"]
                    if isinstance(value, dict):
                        stack += [
                            (f"{path}.{key}", depth + 1, child)
                            for key, child in value.items()
                        ]
                    elif isinstance(value, list):
                        stack += [
                            (f"{path}[]", depth + 1, element) for element in value
                        ]
                    else:
                        leaf_counts[row["endpoint"], path, depth] += row["count"]
            if path_counts:
                columns = zip(
                    *(
                        (*path_key, count, leaf_counts[path_key])
                        for path_key, count in path_counts.items()
                    ),
                    strict=True,
                )
                yield pa.record_batch(
                    [
                        pa.array(*pair)
                        for pair in zip(columns, arrow_types, strict=True)
                    ],
                    field_names,
                )

    return (
        records.select("endpoint", explode("record").alias("key_name", "value"))
        .groupBy(
            "endpoint",
            "key_name",
            json_text.json_structure(col("value")).alias("outline"),
        )
        .count()
        .mapInArrow(count_paths, schema)
        .groupBy("endpoint", "path", "depth")
        .agg(F.sum("occurrences").alias("occurrences"), F.sum("leaves").alias("leaves"))
    )


def check_join_key_types(records: DataFrame, links: Sequence[ParentLink]) -> DataFrame:
    """Count total and non-integer join key values on each side of a link, and flag links where only one is bigint."""
    join_sides = create_small_dataframe(
        records.sparkSession,
        [(link.table, link.parent, "child", link.table, link.column) for link in links]
        + [
            (link.table, link.parent, "parent", link.parent, link.key) for link in links
        ],
        "child string, parent string, side string, endpoint string, key_name string",
    )
    is_non_integer = ~matches_type_pattern(
        json_text.marked_value_to_text(col("value")), "bigint"
    )
    key_counts = (
        records.select("endpoint", explode("record").alias("key_name", "value"))
        .filter(
            col("key_name").isin(
                sorted({name for link in links for name in (link.column, link.key)})
            )
        )
        .groupBy("endpoint", "key_name")
        .agg(F.count("value").alias("values"), count_if(is_non_integer).alias("strays"))
    )
    agg_exprs = [
        expr(
            f"coalesce(sum({metric}) FILTER (WHERE side = '{side}'), 0) AS {side}_{metric}"
        )
        for side in ("child", "parent")
        for metric in ("values", "strays")
    ]
    mismatch_expr = "(child_values > 0 AND child_strays = 0) <> (parent_values > 0 AND parent_strays = 0)"
    return (
        join_sides.join(key_counts, ["endpoint", "key_name"], "left")
        .groupBy(col("child").alias("endpoint"), "parent")
        .agg(*agg_exprs)
        .withColumn("mismatch", expr(mismatch_expr))
    )
