import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cadinho.functions.names import (
    MissingColumnsError,
    NameCollisionError,
    numbered_silver_names,
    require_columns,
    silver_name,
    silver_name_of,
    silver_names,
)
from tests.support import evaluate_expression

NAMES = {
    "Valor Total": "valor_total",
    "Natureza.Codigo": "natureza_codigo",
    "data/hora": "data_hora",
    "a-:b": "a__b",
    "taxa(r$)": "taxa(r$)",
    "SITUAÇÃO": "situação",
    "\tfonte ": "fonte_",
    "ΟΔΟΣ": "οδος",
    "": "",
}


def test_silver_names():
    assert silver_names(NAMES) == list(NAMES.values())


def test_column_expression_matches_python_for_all_whitespace(spark):
    spaces = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    keys = [*NAMES, "İx", "​x", *(f"{space}A{space}b{space}" for space in spaces)]
    assert evaluate_expression(spark, silver_name_of, keys) == [
        silver_name(key) for key in keys
    ]


@settings(max_examples=300)
@given(st.text())
def test_silver_name_is_idempotent(key):
    assert silver_name(silver_name(key)) == silver_name(key)


def test_collision_error_lists_conflicting_keys():
    with pytest.raises(
        NameCollisionError,
        match=r"\['Valor Total', 'valor-total'\] all become 'valor_total'",
    ):
        silver_names(["id", "Valor Total", "valor-total"])


def test_require_columns_reports_missing_columns():
    with pytest.raises(MissingColumnsError, match="plans has no column b, c"):
        require_columns(["a"], ["c", "a", "b"], "plans")


def test_numbering_preserves_normalized_keys_and_skips_used_suffixes():
    assert numbered_silver_names(["A B", "a b", "a_b", "a_b_2"]) == [
        "a_b_3",
        "a_b_4",
        "a_b",
        "a_b_2",
    ]
