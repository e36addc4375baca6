"""Parse pages into records, fields and string columns.

`record` is a map from top-level key to marked value, as described in `cadinho.functions.json_text`.
"""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    expr,
    inline,
    lit,
    map_entries,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    xxhash64,
)

from cadinho.functions import json_text
from cadinho.operators.paging import RUN_KEY_COLUMNS


def explode_records(df: DataFrame, json_column: str) -> DataFrame:
    """Explode `json_column` into `position` and `record`. Anything other than an array of objects yields no rows."""
    elements = posexplode(json_text.parse_records(col(json_column))).alias(
        "position", "record"
    )
    record = json_text.deduplicate_keys(col("record"))
    return df.select("*", elements).withColumn("record", record).drop(json_column)


def explode_response_records(responses: DataFrame) -> DataFrame:
    """Explode all usable responses into one row per record."""
    return explode_records(responses.filter("http_status = 200"), "body")


def explode_response_keys(responses: DataFrame) -> DataFrame:
    """Explode usable responses into one row per record and distinct `key_name`, which is null for an empty record."""
    keys = explode(json_text.keys_per_record(col("body"))).alias("keys")
    records = responses.filter("http_status = 200").select(*RUN_KEY_COLUMNS, keys)
    return records.selectExpr(
        *RUN_KEY_COLUMNS, "explode_outer(array_distinct(keys)) AS key_name"
    )


def explode_record_fields(records: DataFrame) -> DataFrame:
    """Explode records into one row per key, with `key_name`, the marked `value` and a `first_field` flag.

    An empty record keeps one row, with a null `key_name`, so that records and keys can be counted together.
    `first_field` is true exactly once per record.
    """
    fields = records.select(
        "*", posexplode_outer("record").alias("field_no", "key_name", "value")
    )
    return fields.withColumn("first_field", expr("coalesce(field_no, 0) = 0")).drop(
        "record", "field_no"
    )


def parse_pages_as_strings(
    pages: DataFrame, json_column: str, keys: Sequence[str]
) -> DataFrame:
    """Parse already validated pages into one row per record, with a string column for each of `keys`."""
    records = json_text.parse_rows(col(json_column), keys)
    if not keys:
        return pages.select(explode(records)).select()
    positional_names = [f"_{index}" for index in range(len(keys))]
    # A single expression converts all values, keeping the query plan small even with thousands of keys.
    strings_df = (
        pages.select(inline(records))
        .toDF(*positional_names)
        .select(_values_as_strings_expr())
    )
    return strings_df.selectExpr(
        *(f"texts[{index}]" for index in range(len(keys)))
    ).toDF(*keys)


def extract_raw_records(responses: DataFrame, audit_column: str) -> DataFrame:
    """Extract each record of the usable responses as raw JSON, with its source run and position in the scan."""
    elements = posexplode(json_text.split_records(col("body"))).alias(
        "position", "raw_json"
    )
    return (
        responses.filter("http_status = 200")
        .select("*", elements)
        .selectExpr(
            "response_id",
            "position",
            "endpoint",
            "slice_id",
            "page_no",
            "page_limit",
            "bigint(page_no) * page_limit + position AS record_offset",
            f"run_at AS {audit_column}",
            "size(array_distinct(json_object_keys(raw_json))) AS key_count",
            "raw_json",
        )
    )


def flatten_json_array(
    df: DataFrame,
    json_column: str,
    keep_columns: Sequence[str],
    paths: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Flatten JSON arrays into a child table with `keep_columns`, `position` and a string column per key path."""

    def extract_path(path: Sequence[str]) -> Column:
        value = col("record")[path[0]]
        for key in path[1:]:
            value = json_text.get_json_field(value, key)
        return value

    elements = explode_records(df.select(*keep_columns, json_column), json_column)
    extracted = elements.select(
        *keep_columns,
        "position",
        *(extract_path(path).alias(name) for name, path in paths.items()),
    )
    return extracted.withColumns(
        {name: json_text.marked_value_to_text(col(name)) for name in paths}
    )


def find_invalid_json_arrays(df: DataFrame, json_column: str) -> DataFrame:
    """Return the rows whose value is neither null nor an array of objects, which `flatten_json_array` drops."""
    value = col(json_column)
    return df.filter(value.isNotNull() & json_text.count_records(value).isNull())


def find_duplicate_records(
    records: DataFrame, primary_keys: Mapping[str, str | None]
) -> DataFrame:
    """Return the IDs duplicated within a run of an endpoint, with the range of pages they appear on."""
    return (
        _extract_record_ids(records, primary_keys)
        .groupBy(*RUN_KEY_COLUMNS, "record_id")
        .agg(
            expr("count(*) AS copies"),
            expr("min(page_no) AS first_page"),
            expr("max(page_no) AS last_page"),
        )
        .filter("copies > 1")
    )


def diff_records(
    records: DataFrame, is_new: Column, primary_keys: Mapping[str, str | None]
) -> DataFrame:
    """Return the IDs that differ between an old and a new run of each endpoint, with `change` and `changed_keys`.

    Values are compared as Bronze stores them, so a null equals a missing key. For duplicate IDs, the last record
    received is used. Only a hash of each value is shuffled.
    """
    non_null_fields = F.filter(
        map_entries("record"), lambda field: field["value"].isNotNull()
    )
    hashed_fields = transform(
        non_null_fields,
        lambda field: struct(field["key"], xxhash64(json_text.text_of(field["value"]))),
    )
    latest_fields = "max_by(fields, struct(response_id, position))"
    return (
        _extract_record_ids(records, primary_keys)
        .withColumns(
            {
                "fields": hashed_fields.cast("array<struct<name:string,hash:bigint>>"),
                "is_new": is_new,
            }
        )
        .groupBy("endpoint", "record_id")
        .agg(
            expr(f"{latest_fields} FILTER (WHERE NOT is_new) AS old"),
            expr(f"{latest_fields} FILTER (WHERE is_new) AS new"),
        )
        .selectExpr(
            "endpoint",
            "record_id",
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change",
            "sort_array(array_union(array_except(old, new).name, array_except(new, old).name)) AS changed_keys",
        )
        .filter("change <> 'update' OR size(changed_keys) > 0")
    )


def _extract_record_ids(
    records: DataFrame, primary_keys: Mapping[str, str | None]
) -> DataFrame:
    """Keep the records whose endpoint's primary key holds a string or number, and add its text as `record_id`."""
    key_by_endpoint = create_map(
        *(lit(name) for pair in primary_keys.items() if pair[1] for name in pair)
    )
    marked_id = col("record_id")
    return (
        records.withColumn("record_id", col("record")[key_by_endpoint[col("endpoint")]])
        .filter(json_text.kind_of(marked_id).isin("string", "number"))
        .withColumn("record_id", json_text.marked_value_to_text(marked_id))
    )


@cache
def _values_as_strings_expr() -> Column:
    """Build the string conversion expression. Cached across tables because each construction step is a JVM call."""
    return transform(expr("array(*)"), json_text.text_of).alias("texts")
