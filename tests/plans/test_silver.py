from datetime import UTC, datetime
from decimal import Decimal

from cadinho.operators.inference import InferenceConfig, profile_identifier_columns
from cadinho.operators.snapshots import LoadHistory
from cadinho.plans.merge import merge_loads
from cadinho.plans.silver import TypingConfig, refresh_silver
from cadinho.session import create_small_dataframe
from tests.support import to_multiset, get_statuses_by_endpoint, week_timestamp

MIDNIGHT = datetime(2025, 6, 10, tzinfo=UTC)


def store_bronze(spark, warehouse):
    schema = (
        "`Valor Total` string, `Código` string, link string, data_atualizacao timestamp"
    )
    warehouse.bronze.replace(
        "good",
        create_small_dataframe(spark, [("1,5", "007", "7.0", MIDNIGHT)] * 2, schema),
    )
    warehouse.bronze.replace("empty", create_small_dataframe(spark, [], schema))
    warehouse.bronze.replace(
        "clash",
        create_small_dataframe(spark, [("1", "2")], "`a b` string, `a-b` string"),
    )


def test_tables_are_refreshed_independently(spark, warehouse):
    store_bronze(spark, warehouse)
    warehouse.silver.replace("empty", spark.range(4))
    outcomes = refresh_silver(
        warehouse.bronze, warehouse.silver, ["clash", "empty", "missing", "good"]
    )

    assert [outcome.status for outcome in outcomes] == [
        "failed",
        "skipped",
        "skipped",
        "written",
    ]
    assert warehouse.silver.row_count("empty") == 4
    assert warehouse.silver.columns("good") == [
        "valor_total",
        "código",
        "link",
        "data_atualizacao",
    ]
    assert to_multiset(warehouse.silver.read("good")) == to_multiset(
        [(Decimal("1.50"), 7, Decimal("7.00"), MIDNIGHT)] * 2
    )


def test_declared_types_override_inference_and_keys_are_never_decimal(spark, warehouse):
    store_bronze(spark, warehouse)
    typing_config = TypingConfig(
        declared={"good": {"valor_total": "bigint", "absent": "date"}},
        keys={"good": ["link", "código"]},
    )
    refresh_silver(warehouse.bronze, warehouse.silver, ["good"], typing_config)
    assert to_multiset(warehouse.silver.read("good")) == to_multiset(
        [(None, 7, "7.0", MIDNIGHT)] * 2
    )


def test_refresh_with_protected_identifiers_keeps_leading_zeros_and_continues_after_failures(
    spark, warehouse
):
    store_bronze(spark, warehouse)
    typing_config = TypingConfig(InferenceConfig(protect_identifiers=True))
    outcomes = refresh_silver(
        warehouse.bronze, warehouse.silver, ["clash", "missing", "good"], typing_config
    )
    assert get_statuses_by_endpoint(outcomes) == {
        "clash": ("failed", None),
        "missing": ("skipped", None),
        "good": ("written", 2),
    }
    assert ("good", "Código", "bigint", "string", 2, 0) in to_multiset(
        profile_identifier_columns(warehouse.bronze.read_all("good"))
    )
    assert warehouse.silver.read("good").first()["código"] == "007"


def test_merge_loads_is_incremental_and_idempotent(spark, any_warehouse):
    loads = [
        {"a": "1", "b": "2", "c": "3"},
        {"a": "1,0", "b": None},
        {"b": "x", "c": "3", "d": "4"},
    ]

    def merge(load_count):
        rows = [
            (id_, value, week_timestamp(week))
            for week, load in enumerate(loads[:load_count])
            for id_, value in load.items()
        ]
        history = LoadHistory(
            create_small_dataframe(spark, rows, "id string, v string, at timestamp"),
            "id",
            ["v"],
            "at",
        )
        return merge_loads(history, any_warehouse.silver, "t", {"v": "decimal"})

    assert merge(0) == []
    assert merge(1) == [(week_timestamp(0), 3, 0, 0)]
    assert merge(3) == [(week_timestamp(1), 0, 1, 1), (week_timestamp(2), 1, 1, 1)]
    assert merge(3) == []
    assert to_multiset(any_warehouse.silver.read("t")) == to_multiset(
        [
            ("a", Decimal("1.00"), week_timestamp(0), week_timestamp(1), False),
            ("b", None, week_timestamp(0), week_timestamp(2), True),
            ("c", Decimal("3.00"), week_timestamp(0), week_timestamp(2), True),
            ("d", Decimal("4.00"), week_timestamp(2), week_timestamp(2), True),
        ]
    )
