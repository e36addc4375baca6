"""String patterns for Silver type inference, and the corresponding casts.

A value is cast only if it fully matches the pattern, without trimming and using ASCII digits. Mismatches, overflows
and invalid dates yield null. Results are independent of ANSI mode and the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, replace, substring, when

TEXT = "string"
MONEY = "decimal(30,2)"

# The pattern for each type name, in the order in which inference tries them.
TYPE_PATTERNS = {
    "bigint": r"[0-9]+",
    "decimal": r"[0-9]+([.,][0-9]+)?",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp": r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?",
    "timestamp_iso": r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]+[+-][0-9]{2}:[0-9]{2}",
}

# Detect values that cast successfully but lose information (leading zeros or precision).
_LOSSY_CAST_PATTERNS = {
    "bigint": r"\A0[0-9]",
    "decimal": r"[.,][0-9]{2}0*[1-9]",
    "timestamp": r"\.[0-9]{6}0*[1-9]",
    "timestamp_iso": r"\.[0-9]{6}0*[1-9]",
}


def matches(value: Column, pattern: str) -> Column:
    """Check whether `value` fully matches `pattern`. Unlike a `$` anchor, this rejects a trailing newline."""
    return value.rlike(rf"\A(?:{pattern})\z")


def matches_type_pattern(value: Column, type_name: str) -> Column:
    """Check whether `value` matches the pattern for `type_name`, even if it overflows or is an invalid date."""
    return matches(value, TYPE_PATTERNS[type_name])


def shape_of(value: Column) -> Column:
    """Return the first type name whose pattern matches `value`, `string` if none does, or null for null input.

    Cheap character checks limit each value to at most two regex matches: all patterns start with a digit, and only
    dates and timestamps have a hyphen as the fifth character.
    """

    def first_matching_type(*type_names: str) -> Column:
        return coalesce(
            *(when(matches_type_pattern(value, name), name) for name in type_names),
            lit(TEXT),
        )

    return (
        when(value.isNull(), None)
        .when(~substring(value, 1, 1).between("0", "9"), TEXT)
        .when(substring(value, 5, 1) != "-", first_matching_type("bigint", "decimal"))
        .when(value.contains("T"), first_matching_type("timestamp_iso"))
        .when(value.contains(":"), first_matching_type("timestamp"))
        .otherwise(first_matching_type("date"))
    )


def cast_to_type(value: Column, type_name: str) -> Column:
    """Cast `value` to the type named by `type_name`. Decimals round half up; timestamps without an offset are UTC."""
    match type_name:
        case "string":
            return value
        case "bigint" | "date":
            cast_value = value.try_cast(type_name)
        case "decimal":
            cast_value = replace(value, lit(","), lit(".")).try_cast(MONEY)
        case "timestamp":
            cast_value = concat(value, lit("Z")).try_cast("timestamp")
        case "timestamp_iso":
            cast_value = value.try_cast("timestamp")
        case _:
            raise ValueError(
                f"unknown type {type_name!r}; use one of {', '.join([*TYPE_PATTERNS, TEXT])}"
            )
    # Reject year zero, which exists in Spark's calendar but not in the civil calendar.
    year_zero_guard = "" if type_name in ("bigint", "decimal") else "(?!0000)"
    return when(matches(value, year_zero_guard + TYPE_PATTERNS[type_name]), cast_value)


def cast_status(value: Column, type_name: str) -> Column:
    """Classify the result of `cast_to_type` as wrong_shape, impossible, altered or intact. Nulls stay null."""
    status = when(value.isNull(), None)
    if type_name != TEXT:
        status = status.when(~matches_type_pattern(value, type_name), "wrong_shape")
        status = status.when(cast_to_type(value, type_name).isNull(), "impossible")
    if type_name in _LOSSY_CAST_PATTERNS:
        status = status.when(value.rlike(_LOSSY_CAST_PATTERNS[type_name]), "altered")
    return status.otherwise("intact")
