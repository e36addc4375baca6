"""Filter tables to the rows that belong to members, directly or through a parent table's keys.

Child tables are semi-joined, so duplicate parent keys never multiply rows, duplicate child rows are preserved, and
null keys never match.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, floor, lit, trim, when
from pyspark.sql.types import DataType, IntegralType, NumericType, StringType

from cadinho.functions.names import column, quoted, require_columns
from cadinho.functions.shapes import cast_to_type
from cadinho.lineage import ParentLink
from cadinho.operators.sieve import apply_bloom_filter
from cadinho.operators.skew import splittable_join

# Maximum number of 8-byte keys to broadcast; their hash table takes tens of megabytes.
MAX_BROADCAST_KEYS = 2_000_000

Members = Sequence[str] | DataFrame
"""A short list of members, or a one-column table for a list of any length."""

_JOIN_KEY = "_match"
_MAX_BIGINT = 2**63 - 1


def cast_key_to_bigint(df: DataFrame, column_name: str) -> Column:
    """Cast a key column to bigint. Strings must be ASCII digits; values that are not valid integers become null."""
    data_type = df.schema[column_name].dataType
    value = column(column_name)
    if isinstance(data_type, IntegralType):
        return value.cast("bigint")
    if isinstance(data_type, NumericType):
        return when(value == floor(value), value.try_cast("bigint"))
    return cast_to_type(value.cast("string"), "bigint")


def parse_padded_integer(text: Column) -> Column:
    """Parse a string foreign key as bigint, allowing surrounding spaces and leading zeros."""
    return cast_to_type(trim(text), "bigint")


def is_member(
    df: DataFrame, column_name: str, members: Iterable[str], integer_keys: bool = False
) -> Column:
    """Return a predicate that checks whether the column's value is in `members`.

    String columns match exactly unless `integer_keys` is set. Numeric columns have lost their leading zeros, so they
    match by value. The members are converted rather than the column, which allows Parquet predicate pushdown.
    """
    require_columns(df.columns, [column_name])
    data_type = df.schema[column_name].dataType
    if isinstance(data_type, StringType) and not integer_keys:
        return column(column_name).isin(list(members))
    numeric_ids = [
        int(member)
        for member in members
        if re.fullmatch("[0-9]+", member) and int(member) <= _MAX_BIGINT
    ]
    return (
        column(column_name)
        if isinstance(data_type, NumericType)
        else cast_key_to_bigint(df, column_name)
    ).isin(numeric_ids)


def filter_members(
    df: DataFrame, column_name: str, members: Members, integer_keys: bool = False
) -> DataFrame:
    """Return the rows whose `column_name` value is in `members`."""
    if not isinstance(members, DataFrame):
        return df.filter(is_member(df, column_name, members, integer_keys))
    matched_df = semi_join_parent(
        df, members, _build_member_link(column_name, members), integer_keys=integer_keys
    )
    return matched_df.select(*map(quoted, df.columns))


def flag_members(
    df: DataFrame,
    column_name: str,
    members: Members,
    flag_column: str,
    integer_keys: bool = False,
) -> DataFrame:
    """Add a boolean `flag_column` that is true for the rows `filter_members` would keep."""
    if not isinstance(members, DataFrame):
        return df.withColumn(
            flag_column,
            is_member(df, column_name, members, integer_keys).eqNullSafe(True),
        )
    return flag_parent_matches(
        df,
        members,
        _build_member_link(column_name, members),
        flag_column,
        integer_keys=integer_keys,
    )


def get_parent_keys(parent: DataFrame, link: ParentLink) -> DataFrame:
    """Return the parent's distinct non-null keys, aliased to the child's foreign key column name."""
    require_columns(parent.columns, [link.key], link.parent)
    return (
        parent.filter(column(link.key).isNotNull())
        .select(column(link.key).alias(link.column))
        .distinct()
    )


def semi_join_parent(
    child: DataFrame,
    parent: DataFrame,
    link: ParentLink,
    *,
    integer_keys: bool = False,
    parent_rows: int | None = None,
) -> DataFrame:
    """Return the child rows that match a parent key, with values unchanged and the foreign key column first.

    If `parent_rows` shows the parent is small, its keys are broadcast to avoid shuffling the child. Otherwise a
    skew-aware join is used, and the child is prefiltered with a Bloom filter when `parent_rows` is known.
    """
    keyed_child, parent_keys = _prepare_join_inputs(child, parent, link, integer_keys)
    if _can_broadcast(parent_keys, parent_rows):
        matched_df = keyed_child.join(broadcast(parent_keys), _JOIN_KEY, "left_semi")
    else:
        candidates = (
            keyed_child
            if parent_rows is None
            else apply_bloom_filter(keyed_child, parent_keys, _JOIN_KEY, parent_rows)
        )
        matched_df = splittable_join(
            candidates, parent_keys.distinct(), _JOIN_KEY, "left_semi"
        )
    return matched_df.select(
        *map(quoted, sorted(child.columns, key=lambda name: name != link.column))
    )


def anti_join_parent(
    child: DataFrame,
    parent: DataFrame,
    link: ParentLink,
    *,
    integer_keys: bool = False,
    parent_rows: int | None = None,
) -> DataFrame:
    """Return the child rows that `semi_join_parent` would drop, including those with a null foreign key."""
    keyed_child, parent_keys = _prepare_join_inputs(child, parent, link, integer_keys)
    return _join_parent_keys(
        keyed_child, parent_keys.distinct(), "left_anti", parent_rows
    ).drop(_JOIN_KEY)


def flag_parent_matches(
    child: DataFrame,
    parent: DataFrame,
    link: ParentLink,
    flag_column: str,
    *,
    integer_keys: bool = False,
    parent_rows: int | None = None,
) -> DataFrame:
    """Add a boolean `flag_column` that is true for the child rows `semi_join_parent` would keep."""
    keyed_child, parent_keys = _prepare_join_inputs(child, parent, link, integer_keys)
    joined_df = _join_parent_keys(
        keyed_child,
        parent_keys.distinct().withColumn(flag_column, lit(True)),
        "left",
        parent_rows,
    )
    return joined_df.select(
        *map(quoted, child.columns), col(flag_column).isNotNull().alias(flag_column)
    )


def propagate_parent_labels(
    child: DataFrame, parent: DataFrame, link: ParentLink, label_column: str
) -> DataFrame:
    """Return each child row once per distinct `label_column` value among its matching parent rows."""
    labels = parent.select(column(link.key).alias(link.column), label_column).distinct()
    return splittable_join(child, labels, link.column)


def get_join_key_types(
    child: DataFrame, parent: DataFrame, link: ParentLink
) -> tuple[DataType, DataType]:
    """Return the child and parent join key types. Raises an error naming the column if either is missing."""
    require_columns(child.columns, [link.column], link.table)
    require_columns(parent.columns, [link.key], link.parent)
    return child.schema[link.column].dataType, parent.schema[link.key].dataType


def normalize_join_keys(
    child: DataFrame, parent: DataFrame, link: ParentLink, integer_keys: bool
) -> tuple[Column, Column]:
    """Return the child and parent join keys with a common type. Values that cannot be cast become null."""
    child_key_type, parent_key_type = get_join_key_types(child, parent, link)
    if child_key_type == parent_key_type and not integer_keys:
        return column(link.column), column(link.key)
    return cast_key_to_bigint(child, link.column), cast_key_to_bigint(parent, link.key)


def _prepare_join_inputs(
    child: DataFrame, parent: DataFrame, link: ParentLink, integer_keys: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the child with a join key column added, and the parent's keys in a column of the same name and type."""
    child_key, parent_key = normalize_join_keys(child, parent, link, integer_keys)
    return child.withColumn(_JOIN_KEY, child_key), parent.select(
        parent_key.alias(_JOIN_KEY)
    )


def _build_member_link(column_name: str, members: DataFrame) -> ParentLink:
    return ParentLink("the table", column_name, "the member list", members.columns[0])


def _can_broadcast(keys: DataFrame, row_count: int | None) -> bool:
    return (
        isinstance(keys.schema[_JOIN_KEY].dataType, IntegralType)
        and row_count is not None
        and row_count <= MAX_BROADCAST_KEYS
    )


def _join_parent_keys(
    keyed_child: DataFrame, parent_keys: DataFrame, how: str, key_count: int | None
) -> DataFrame:
    if _can_broadcast(parent_keys, key_count):
        return keyed_child.join(broadcast(parent_keys), _JOIN_KEY, how)
    return splittable_join(keyed_child, parent_keys, _JOIN_KEY, how)
