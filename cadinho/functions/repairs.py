"""Clean and parse locale-specific or inconsistently formatted values from manual entry and legacy systems."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, translate, trim, upper, when

from cadinho.functions.shapes import MONEY, TYPE_PATTERNS, cast_to_type, matches

# Uppercase placeholder strings that are treated as null.
NULL_PLACEHOLDERS = ("", "-", "N/A", "NULL", "NONE")
UNKNOWN_STATE = "ND"

_CURRENCY_AND_SIGN = r"(R\$ )?-?"
_GROUPED_AMOUNT = r"[0-9]{1,3}(?:\.[0-9]{3})++,[0-9]+"
_DAY_FIRST_DATE = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
_ZONED_TIMESTAMP = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})"


def repair_code(value: Column) -> Column:
    """Trim and uppercase a status or code. Return null for placeholders."""
    code = upper(trim(value))
    return when(~code.isin(*NULL_PLACEHOLDERS), code)


def repair_amount(value: Column) -> Column:
    """Parse an amount such as `1234.5`, `-1234,50` or `R$ 1.234,56`. Dots separate thousands only before a comma."""
    text = trim(value)
    is_plain_decimal = matches(text, _CURRENCY_AND_SIGN + TYPE_PATTERNS["decimal"])
    has_thousands_separator = matches(text, _CURRENCY_AND_SIGN + _GROUPED_AMOUNT)
    # translate() maps the comma to a dot and drops the characters listed after it.
    number = when(is_plain_decimal, translate(text, ",R$ ", ".")).when(
        has_thousands_separator, translate(text, ",R$ .", ".")
    )
    return number.try_cast(MONEY)


def repair_date(value: Column) -> Column:
    """Parse a date in yyyy-MM-dd or dd/MM/yyyy format."""
    return cast_to_type(
        regexp_replace(trim(value), _DAY_FIRST_DATE, "$3-$2-$1"), "date"
    )


def repair_instant(value: Column) -> Column:
    """Parse an ISO 8601 timestamp with `Z` or a UTC offset and optional fractional seconds."""
    text = trim(value)
    return when(matches(text, _ZONED_TIMESTAMP), text.try_cast("timestamp"))


def comparable_name(value: Column) -> Column:
    """Trim and lowercase a name and collapse repeated spaces, preserving accents. Return null if it is blank."""
    return when(trim(value) != "", lower(regexp_replace(trim(value), " {2,}", " ")))


def state_code(value: Column) -> Column:
    """Trim and uppercase a state code, defaulting to `ND` if it is missing."""
    return when(trim(value) != "", upper(trim(value))).otherwise(UNKNOWN_STATE)
