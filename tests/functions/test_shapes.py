from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, struct

from cadinho.functions.shapes import cast_status, cast_to_type, shape_of
from tests.support import evaluate_expression

NEW_YEAR = datetime(2024, 1, 1, 2, 3, 4, tzinfo=UTC)

# Per type name: (input text, expected value, expected cast status).
CASES = {
    "bigint": [
        ("0", 0, "intact"),
        ("007", 7, "altered"),
        ("0" * 40 + "1", 1, "altered"),
        ("9223372036854775807", 2**63 - 1, "intact"),
        ("9223372036854775808", None, "impossible"),
        *(
            (text, None, "wrong_shape")
            for text in ("", " 4", "5\n", "+1", "-2", "3.0", "٣")
        ),
    ],
    "decimal": [
        ("1,5", Decimal("1.50"), "intact"),
        ("01.500", Decimal("1.50"), "intact"),
        ("1.005", Decimal("1.01"), "altered"),
        ("2.344" + "9" * 50, Decimal("2.34"), "altered"),
        ("9" * 28 + ".994", Decimal("9" * 28 + ".99"), "altered"),
        ("9" * 28 + ".995", None, "impossible"),
        ("9" * 60, None, "impossible"),
        *(
            (text, None, "wrong_shape")
            for text in ("1.", ".5", "1.234,56", "1e+20", "-1")
        ),
    ],
    "date": [
        ("2024-02-29", date(2024, 2, 29), "intact"),
        ("0001-01-01", date(1, 1, 1), "intact"),
        *(
            (text, None, "impossible")
            for text in ("2023-02-29", "2024-13-45", "0000-00-00", "0000-01-01")
        ),
        *(
            (text, None, "wrong_shape")
            for text in ("2024-1-01", "31/12/2024", "2024-01-01 ")
        ),
    ],
    "timestamp": [
        ("2024-01-01 02:03:04", NEW_YEAR, "intact"),
        (
            "2024-01-01 02:03:04.500000000000",
            NEW_YEAR.replace(microsecond=500000),
            "intact",
        ),
        (
            "2024-01-01 02:03:04.9999999",
            NEW_YEAR.replace(microsecond=999999),
            "altered",
        ),
        *(
            (f"2024-01-01 {time}", None, "impossible")
            for time in ("24:00:00", "25:61:00", "23:59:60")
        ),
        ("2024-01-01T02:03:04", None, "wrong_shape"),
    ],
    "timestamp_iso": [
        ("2023-12-31T23:03:04.0-03:00", NEW_YEAR, "intact"),
        ("2024-01-01T07:33:04.0000001+05:30", NEW_YEAR, "altered"),
        *(
            (text, None, "impossible")
            for text in ("2023-02-30T00:00:00.0-03:00", "2024-01-01T00:00:00.0+03:60")
        ),
        *(
            (text, None, "wrong_shape")
            for text in ("2024-01-01T02:03:04+00:00", "2024-01-01T02:03:04.0Z")
        ),
    ],
    "string": [(" 007", " 007", "intact")],
}


@pytest.mark.parametrize("type_name", CASES)
def test_casts_never_raise_and_report_data_loss(any_spark, type_name):
    def cast_with_status(text):
        return struct(
            cast_to_type(text, type_name).alias("value"),
            cast_status(text, type_name).alias("result"),
        )

    cases = [*CASES[type_name], (None, None, None)]
    actual = evaluate_expression(
        any_spark, cast_with_status, [text for text, _, _ in cases]
    )
    assert actual == [{"value": value, "result": status} for _, value, status in cases]


def test_shape_of_infers_first_matching_type(spark):
    expected_types = {
        "12": "bigint",
        "1,2": "decimal",
        "2024-13-45": "date",
        "2024-01-01 00:00:00.5": "timestamp",
        "2024-01-01T00:00:00.5+01:00": "timestamp_iso",
        "2024-01-01T00:00:00Z": "string",
        "12\n": "string",
        "1234-": "string",
        "x": "string",
        "": "string",
        None: None,
    }
    assert evaluate_expression(spark, shape_of, list(expected_types)) == list(
        expected_types.values()
    )


def test_rejects_unknown_type_name(spark):
    with pytest.raises(ValueError, match="unknown type 'double'"):
        cast_to_type(col("text"), "double")
