from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from cadinho.functions import repairs
from cadinho.functions.calendar import utc_date
from cadinho.functions.tax_ids import is_valid_tax_id, restore_tax_id
from cadinho.transfers import MEMBER_TAX_IDS
from tests.support import evaluate_expression

NOON = datetime(2024, 6, 1, 12, tzinfo=UTC)

CASES = {
    repairs.repair_code: {
        " em_revisão ": "EM_REVISÃO",
        "n/a": None,
        "None": None,
        " ": None,
        "-": None,
        "\t": "\t",
    },
    repairs.repair_amount: {
        " R$ -1.234.567,895 ": Decimal("-1234567.90"),
        "1.234": Decimal("1.23"),
        "-0,005": Decimal("-0.01"),
        "R$ 12": Decimal("12.00"),
        **dict.fromkeys(
            ["1.234.567", "1234.567,8", "R$12", "-R$ 1", "1e+20", "a definir", "9" * 29]
        ),
    },
    repairs.repair_date: {
        "01/06/2024 ": date(2024, 6, 1),
        "2024-06-01": date(2024, 6, 1),
        **dict.fromkeys(["1/6/2024", "30/02/2024", "01/06/2024\n"]),
    },
    repairs.repair_instant: {
        "2024-06-01T12:00:00Z": NOON,
        " 2024-06-01T09:00:00.0000009-03:00": NOON,
        **dict.fromkeys(
            ["2024-06-01T12:00:00", "2024-06-31T12:00:00Z", "2024-06-01 12:00:00Z"]
        ),
    },
    repairs.comparable_name: {"  JOSÉ   da Luz ": "josé da luz", "   ": None},
    restore_tax_id: {
        "04.718.203/9001-61": "04718203900161",
        " 4718203900161": "04718203900161",
        **dict.fromkeys(["", "./-", "04***203900161", "1" * 15, "12\n"]),
    },
}


@pytest.mark.parametrize("repair", CASES, ids=lambda repair: repair.__name__)
def test_repairs(any_spark, repair):
    cases = {**CASES[repair], None: None}
    assert evaluate_expression(any_spark, repair, list(cases)) == list(cases.values())


def test_missing_state_gets_default_code(spark):
    assert evaluate_expression(spark, repairs.state_code, [" pe ", " ", None]) == [
        "PE",
        "ND",
        "ND",
    ]


def test_only_one_pair_of_check_digits_is_valid(spark):
    tax_ids = [
        f"{member[:12]}{digits:02d}"
        for member in MEMBER_TAX_IDS
        for digits in range(100)
    ] + ["0" * 14]
    results = evaluate_expression(spark, is_valid_tax_id, tax_ids)
    assert [
        tax_id for tax_id, valid in zip(tax_ids, results, strict=True) if valid
    ] == list(MEMBER_TAX_IDS)


def test_utc_date_uses_utc_day_boundaries(any_spark):
    timestamps = [
        "2024-06-01T00:00:00Z",
        "2024-05-31T23:59:59.999999Z",
        "1969-12-31T23:59:59.5Z",
    ]
    dates = evaluate_expression(
        any_spark, lambda text: utc_date(text.cast("timestamp")), timestamps
    )
    assert dates == [date(2024, 6, 1), date(2024, 5, 31), date(1969, 12, 31)]
