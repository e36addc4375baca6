"""Strict, lossless parsing of JSON pages inside the JVM.

`from_json` alone is unsuitable for a string-typed layer: it reformats numbers (`14028003.57` becomes
`1.402800357E7`), cannot distinguish `true` from `"true"`, and ignores content after the first value. A single
regex therefore first encodes every scalar as a *marked* string, which the parser passes through unchanged:

    "text"  ->  ":text"        1.50  ->  "1.50:"        true  ->  "true:"

Keys and nulls are not marked. Each record is then a `map<string,string>` in which a value's first character
identifies its JSON type. `text_of` and `marked_value_to_text` remove the markers.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    concat,
    flatten,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_replace,
    size,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Groups use possessive quantifiers, so matching takes linear time and constant stack space. Single characters use
# greedy quantifiers, which Java runs in a tighter loop. Outside strings, the characters `nul` can only spell null.
_SPACE = r"[ \t\r\n]*"
_STRUCTURAL_CHARS = r"[ \t\r\n,:{}\[\]nul]*"
_STRING_BODY = r'(?>[^"\\]*)(?:\\.[^"\\]*)*+'
_BEFORE_SCALAR = (
    rf'\G((?>{_STRUCTURAL_CHARS})(?:"{_STRING_BODY}"{_SPACE}:{_STRUCTURAL_CHARS})*+)'
)
_LITERAL = r"(?>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)|true|false"
_NEXT_SCALAR = rf'{_BEFORE_SCALAR}(?:"({_STRING_BODY})"|({_LITERAL})(?!{_SPACE}:))'
_NEXT_MARKED = rf'{_BEFORE_SCALAR}(?:("):({_STRING_BODY}")|"([^":]+):")'

_END_MARKER = "end-of-text-5b1e0c7d9a42"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_records(page: Column) -> Column:
    """A JSON array of objects as an array of maps with marked values; null for any other text."""
    return _parse_strict(
        _mark_scalars(page), "array<map<string,string>>", _has_no_nulls
    )


def parse_rows(page: Column, keys: Sequence[str]) -> Column:
    """Parse an already validated page into an array of structs with a marked value for each of `keys`.

    Cheaper than `parse_records` because values are parsed directly into fields. Duplicate keys keep the last value.
    """
    return from_json(
        _mark_scalars(page),
        ArrayType(StructType([StructField(key, StringType()) for key in keys])),
    )


def split_records(page: Column) -> Column:
    """A JSON array of objects as an array of their JSON texts; null for any other text."""

    def has_only_objects(elements: Column) -> Column:
        return forall(elements, lambda element: element.startswith("{"))

    return transform(
        _parse_strict(_mark_scalars(page), "array<string>", has_only_objects),
        _unmark_scalars,
    )


def count_records(page: Column) -> Column:
    """The length of a JSON array of objects; null for any other text. Validates without building the records."""
    records = _parse_strict(
        page, f"array<struct<`{_END_MARKER}`:string>>", _has_no_nulls
    )
    return array_size(records)


def keys_per_record(page: Column) -> Column:
    """A JSON array of objects as an array of each one's keys; null for any other text. Keys need no marking."""
    records = _parse_strict(page, "array<map<string,string>>", _has_no_nulls)
    return transform(records, lambda record: map_keys(record))


def summarise_records(page: Column) -> Column:
    """A JSON array of objects as the number of its `records` and their distinct `keys`; null for any other text."""

    def build_summary(keys: Column) -> Column:
        fields = array_size(keys).alias("records"), array_distinct(flatten(keys)).alias(
            "keys"
        )
        return when(keys.isNotNull(), struct(*fields))

    return _evaluate_once(keys_per_record(page), build_summary)


def is_json(text: Column) -> Column:
    """Check whether `text` is exactly one standard JSON value."""
    return _parse_with_end_marker(text, "string", lambda value: lit(True)).isNotNull()


def is_blank(text: Column) -> Column:
    """Check whether `text` is null, empty or only JSON whitespace."""
    return text.isNull() | text.rlike(rf"\A{_SPACE}\z")


def deduplicate_keys(record: Column) -> Column:
    """Deduplicate the keys of `record`, keeping the last value for each."""
    keys = map_keys(record)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(
        has_duplicates,
        map_from_entries(F.filter(map_entries(record), is_last_occurrence)),
    ).otherwise(record)


def kind_of(value: Column) -> Column:
    """Return the JSON type of a marked value: null, string, number, boolean or nested."""
    first_char = substring(value, 1, 1)
    return (
        when(value.isNull(), "null")
        .when(first_char == ":", "string")
        .when(first_char.isin("{", "["), "nested")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def marked_value_to_text(value: Column) -> Column:
    """Decode a marked value. Strings are returned unescaped, other values as JSON with number formatting preserved."""
    return (
        when(value.startswith(":"), substr(value, lit(2)))
        .when(value.endswith(":"), substring_index(value, ":", 1))
        .otherwise(_unmark_scalars(value))
    )


def text_of(value: Column) -> Column:
    """Decode a marked value for Bronze. Like `marked_value_to_text`, but booleans become `True` and `False`."""
    return (
        when(value == "true:", "True")
        .when(value == "false:", "False")
        .otherwise(marked_value_to_text(value))
    )


def get_json_field(value: Column, key: str) -> Column:
    """Return the marked value for `key` in a marked object, or null if `value` is not an object."""
    fields = when(value.startswith("{"), from_json(value, "map<string,string>"))
    return _evaluate_once(fields, lambda parsed: deduplicate_keys(parsed)[key])


def json_structure(value: Column) -> Column:
    """Return a marked value as JSON with every scalar replaced by 0, so that identical structures compare equal."""
    return when(
        kind_of(value) == "nested", regexp_replace(value, _NEXT_MARKED, r"$1\0")
    ).otherwise("0")


def _mark_scalars(text: Column) -> Column:
    return regexp_replace(text, _NEXT_SCALAR, '$1"$3:$2"')


def _unmark_scalars(text: Column) -> Column:
    return regexp_replace(text, _NEXT_MARKED, "$1$2$3$4")


def _has_no_nulls(elements: Column) -> Column:
    return forall(elements, isnotnull)


def _parse_strict(
    text: Column, data_type: str, predicate: Callable[[Column], Column]
) -> Column:
    return _parse_with_end_marker(
        text, data_type, lambda value: when(predicate(value), value)
    )


def _parse_with_end_marker(
    text: Column, data_type: str, transform_fn: Callable[[Column], Column]
) -> Column:
    """Parse `text` and apply `transform_fn`. Return null unless `text` is exactly one value of `data_type`.

    The text is wrapped in an array and followed by an end marker. The marker is parsed as the second element
    only if the text is a single complete value.
    """
    wrapped = concat(
        lit(f'{{"{_END_MARKER}":['),
        text,
        lit(f',[{{"{_END_MARKER}":"{_END_MARKER}"}}]]}}'),
    )

    def unwrap(parsed: Column) -> Column:
        values = parsed[_END_MARKER]
        is_single_value = (
            parsed["corrupt"].isNull()
            & (size(values) == 2)
            & get(values, 1).cast("string").contains(_END_MARKER)
        )
        return when(is_single_value, transform_fn(get(values, 0)))

    return _evaluate_once(
        from_json(
            wrapped,
            f"`{_END_MARKER}` array<{data_type}>, corrupt string",
            _STRICT_JSON_OPTIONS,
        ),
        unwrap,
    )


def _evaluate_once(value: Column, transform_fn: Callable[[Column], Column]) -> Column:
    """Return `transform_fn(value)`, evaluating `value` only once even if it is referenced multiple times."""
    return transform(array(value), transform_fn)[0]
