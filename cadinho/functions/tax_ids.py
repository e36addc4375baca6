"""Normalise and validate company tax IDs (CNPJ): 14 digits, the last two of which are check digits."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    lit,
    lpad,
    repeat,
    sequence,
    substr,
    substring,
    translate,
    when,
)

from cadinho.functions.shapes import matches

TAX_ID_LENGTH = 14
PUNCTUATION = " ./-"


def pad_tax_id(value: Column) -> Column:
    """Left-pad a number or digit string with zeros to 14 digits."""
    return lpad(value.cast("string"), TAX_ID_LENGTH, "0")


def restore_tax_id(text: Column) -> Column:
    """Normalise a punctuated or unpadded tax ID to 14 digits. Return null for any other input."""
    digits = translate(text, PUNCTUATION, "")
    return when(matches(digits, f"[0-9]{{1,{TAX_ID_LENGTH}}}"), pad_tax_id(digits))


def is_valid_tax_id(tax_id: Column) -> Column:
    """Check whether a normalised tax ID has two valid check digits and is not a single repeated digit."""
    is_repeated_digit = tax_id == repeat(substring(tax_id, 1, 1), TAX_ID_LENGTH)
    return (
        ~is_repeated_digit
        & _is_check_digit_valid(tax_id, TAX_ID_LENGTH - 1)
        & _is_check_digit_valid(tax_id, TAX_ID_LENGTH)
    )


def _is_check_digit_valid(tax_id: Column, position: int) -> Column:
    """Validate the modulo 11 check digit at `position`. Weights cycle from 2 to 9 over earlier digits, right to left."""

    def digit_at(digit_position: Column) -> Column:
        return F.ascii(substr(tax_id, digit_position, lit(1))) - ord("0")

    def add_weighted_digit(acc: Column, offset: Column) -> Column:
        return acc + digit_at(position - 1 - offset) * (offset % 8 + 2)

    remainder = (
        aggregate(sequence(lit(0), lit(position - 2)), lit(0), add_weighted_digit) % 11
    )
    # Remainders 0 and 1 both map to check digit 0.
    return digit_at(lit(position)) == (11 - remainder) % 11 % 10
