from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cadinho.functions.names import MissingColumnsError
from cadinho.lineage import ParentLink
from cadinho.operators import narrowing, sieve
from cadinho.session import create_small_dataframe
from tests.support import to_multiset, get_query_plan

LINK = ParentLink("child", "parent_fk", "parent", "id")


def make_single_column_df(spark, schema, *values):
    return create_small_dataframe(spark, ([value] for value in values), schema)


keys = st.lists(st.none() | st.integers(0, 6), max_size=12)


@given(links=keys, parent_keys=keys, size_known=st.booleans())
def test_parent_joins_split_matched_and_unmatched_rows_without_fan_out(
    spark, links, parent_keys, size_known
):
    child_df = create_small_dataframe(
        spark, [("x", fk) for fk in links], "note string, parent_fk bigint"
    )
    parent_df = make_single_column_df(spark, "id bigint", *parent_keys)
    matched_keys = [fk for fk in links if fk is not None and fk in parent_keys]

    matched_df = narrowing.semi_join_parent(
        child_df, parent_df, LINK, parent_rows=len(parent_keys) if size_known else None
    )
    assert to_multiset(matched_df) == to_multiset((fk, "x") for fk in matched_keys)
    assert to_multiset(
        narrowing.semi_join_parent(matched_df, parent_df, LINK)
    ) == to_multiset(matched_df)
    assert to_multiset(
        narrowing.anti_join_parent(child_df, parent_df, LINK)
    ) == to_multiset(child_df) - to_multiset(("x", fk) for fk in matched_keys)
    assert to_multiset(
        narrowing.flag_parent_matches(child_df, parent_df, LINK, "kept")
    ) == to_multiset(("x", fk, fk in matched_keys) for fk in links)


def test_string_foreign_keys_match_integer_keys_by_value_unless_malformed(any_spark):
    child_df = make_single_column_df(
        any_spark,
        "parent_fk string",
        "2",
        "02",
        "2.0",
        " 2",
        "+2",
        "x",
        "",
        "9" * 30,
        None,
    )
    assert to_multiset(
        narrowing.semi_join_parent(
            child_df, make_single_column_df(any_spark, "id int", 2), LINK
        )
    ) == to_multiset([("2",), ("02",)])


def test_fractional_decimal_does_not_match_integer_key(spark):
    child_df = make_single_column_df(
        spark,
        "parent_fk decimal(30,2)",
        Decimal("2.00"),
        Decimal("2.40"),
        Decimal("9" * 25),
    )
    assert to_multiset(
        narrowing.semi_join_parent(
            child_df, make_single_column_df(spark, "id bigint", 2), LINK
        )
    ) == to_multiset([(Decimal("2.00"),)])


@pytest.mark.parametrize("parent_rows", [None, 2])
@pytest.mark.parametrize(
    ("integer_keys", "expected"), [(False, ["s/n", "2"]), (True, ["02", "2"])]
)
def test_semi_join_with_string_keys_on_both_sides(
    spark, integer_keys, expected, parent_rows
):
    child_df = make_single_column_df(spark, "parent_fk string", "02", "2", "s/n")
    parent_df = make_single_column_df(spark, "id string", "2", "s/n")
    matched_df = narrowing.semi_join_parent(
        child_df, parent_df, LINK, integer_keys=integer_keys, parent_rows=parent_rows
    )
    assert to_multiset(matched_df) == to_multiset(zip(expected))


def test_member_filter_matches_ids_without_leading_zeros(any_spark):
    member_ids = ["04718203900161", "not a number", "9" * 20]
    numeric_df = make_single_column_df(
        any_spark, "tax_id bigint", 4718203900161, 5, None
    )
    string_df = make_single_column_df(
        any_spark, "tax_id string", "04718203900161", "4718203900161", None
    )
    assert to_multiset(
        narrowing.filter_members(numeric_df, "tax_id", member_ids)
    ) == to_multiset([(4718203900161,)])
    assert to_multiset(
        narrowing.filter_members(string_df, "tax_id", member_ids)
    ) == to_multiset([("04718203900161",)])
    assert (
        narrowing.filter_members(
            string_df, "tax_id", member_ids, integer_keys=True
        ).count()
        == 2
    )
    assert narrowing.filter_members(numeric_df, "tax_id", []).isEmpty()


def test_member_filter_is_pushed_down_to_parquet_scan(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "t"))
    filtered_df = narrowing.filter_members(
        spark.read.parquet(str(tmp_path / "t")), "id", ["01", "2"]
    )
    assert "PushedFilters: [In(id, [1,2])]" in get_query_plan(filtered_df)


@pytest.mark.parametrize(
    ("parent_rows", "broadcast"),
    [
        (10, "keys"),
        (narrowing.MAX_BROADCAST_KEYS + 1, "filter"),
        (sieve.MAX_KEYS + 1, None),
        (None, None),
    ],
)
def test_keys_are_broadcast_only_when_parent_is_known_to_be_small(
    other_spark, parent_rows, broadcast
):
    child_df = other_spark.range(9).toDF("parent_fk")
    parent_df = other_spark.range(7, 20)
    matched_df = narrowing.semi_join_parent(
        child_df, parent_df, LINK, parent_rows=parent_rows
    )
    plan = get_query_plan(matched_df)
    assert ("BroadcastHashJoin LeftSemi" in plan) == (broadcast == "keys")
    assert ("bit_or" in plan) == (broadcast == "filter")
    assert ("BroadcastExchange" in plan) == (broadcast is not None)
    assert to_multiset(matched_df) == to_multiset([(7,), (8,)])


def test_parent_keys_use_foreign_key_column_name(spark):
    parent_keys_df = narrowing.get_parent_keys(
        make_single_column_df(spark, "id bigint", 1, 1, None), LINK
    )
    assert parent_keys_df.columns == ["parent_fk"]
    assert to_multiset(parent_keys_df) == to_multiset([(1,)])
    with pytest.raises(MissingColumnsError, match="parent has no column id"):
        narrowing.get_parent_keys(parent_keys_df, LINK)
