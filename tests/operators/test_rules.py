from cadinho.lineage import ParentLink
from cadinho.operators.rules import ValidationRules, find_violations
from cadinho.session import create_small_dataframe
from tests.support import to_multiset


def test_reports_row_once_per_violated_rule_and_ignores_null_conditions(any_spark):
    rules = ValidationRules(
        {"odd": "amount % 2 = 1", "too_much": "amount > most"},
        ParentLink("child", "parent_fk", "parent", "id"),
        {"most": "max(budget)"},
    )
    parent_df = create_small_dataframe(
        any_spark, [(1, 5), (1, 10), (2, None), (None, 0)], "id bigint, budget int"
    )
    rows = [(1, 8), (1, 11), (1, 12), (1, 12), (1, None), (2, 50), (3, 51), (None, 50)]
    violations_df = find_violations(
        create_small_dataframe(any_spark, rows, "parent_fk bigint, amount int"),
        rules,
        parent_df,
    )
    assert to_multiset(violations_df) == to_multiset(
        [
            ("odd", 1, 11),
            ("too_much", 1, 11),
            *[("too_much", 1, 12)] * 2,
            ("odd", 3, 51),
        ]
    )
