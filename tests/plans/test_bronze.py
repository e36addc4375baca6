"""Tests for the Bronze layer. The failed and truncated responses are synthetic."""

import json

from cadinho.operators import paging
from cadinho.plans import bronze, catalogue
from cadinho.plans.silver import refresh_silver
from cadinho.session import session_settings, stage
from cadinho.sources.page_files import read_page_files
from tests.support import (
    ResponseLog,
    to_multiset,
    get_query_plan,
    get_statuses_by_endpoint,
    week_timestamp,
)


def test_schema_is_union_of_json_keys_as_strings(spark, warehouse):
    pages = (
        '[{"id": 1, "a.b": 1.50}, {}]',
        [{"id": "007", "Área/m²": {"x": [True]}, "on": False}],
    )
    log = ResponseLog().scan("e", *pages)
    assert get_statuses_by_endpoint(
        bronze.refresh_bronze(log.frame(spark), warehouse.bronze, ["e"])
    ) == {"e": ("written", 3)}

    bronze_df = warehouse.bronze.read("e")
    keys = ("a.b", "id", "on", "Área/m²")
    assert bronze_df.dtypes == [
        *((key, "string") for key in keys),
        ("data_atualizacao", "timestamp"),
    ]
    expected_rows = [
        ("1.50", "1", None, None),
        (None, None, None, None),
        (None, "007", "False", '{"x":[true]}'),
    ]
    assert to_multiset(bronze_df) == to_multiset(
        (*row, week_timestamp(0)) for row in expected_rows
    )
    assert to_multiset(
        catalogue.describe_bronze_columns(warehouse.bronze, ["e"]).drop(
            "endpoint", "data_atualizacao"
        )
    ) == to_multiset(
        [("a.b", 3, 1, 0), ("id", 3, 2, 2), ("on", 3, 1, 0), ("Área/m²", 3, 1, 0)]
    )


def test_arbitrary_json_keys_become_columns(spark, warehouse):
    keys = sorted(
        [
            "",
            " ",
            "_0",
            "_1",
            "_corrupt_record",
            "`",
            "${x}",
            "a\tb",
            "body",
            "endpoint",
            "value",
            "*",
        ]
    )
    log = ResponseLog().scan("e", [{key: index for index, key in enumerate(keys)}])
    bronze.refresh_bronze(log.frame(spark), warehouse.bronze, ["e"])
    assert warehouse.bronze.columns("e") == [*keys, "data_atualizacao"]
    assert to_multiset(warehouse.bronze.read("e")) == to_multiset(
        [(*map(str, range(len(keys))), week_timestamp(0))]
    )
    assert to_multiset(
        catalogue.describe_bronze_columns(warehouse.bronze, ["e"]).select("column_name")
    ) == to_multiset(zip(keys))
    refresh_silver(warehouse.bronze, warehouse.silver, ["e"])
    assert to_multiset(warehouse.silver.read("e")) == to_multiset(
        [(*range(len(keys)), week_timestamp(0))]
    )


def test_refresh_overwrites_data_and_schema_unless_run_is_empty(spark, any_warehouse):
    store = any_warehouse.bronze
    endpoints = ["changed", "emptied", "gone"]
    first_log = ResponseLog()
    for endpoint in endpoints:
        first_log.scan(endpoint, [{"old": 1}])
    bronze.refresh_bronze(first_log.frame(spark), store, endpoints)

    second_log = (
        ResponseLog()
        .scan("changed", [{"new": 2}], run=1)
        .scan("emptied", run=1)
        .page("gone", 0, None, 404, run=1)
    )
    outcomes = bronze.refresh_bronze(second_log.frame(spark), store, endpoints)
    assert get_statuses_by_endpoint(outcomes) == {
        "changed": ("written", 1),
        "emptied": ("skipped", None),
        "gone": ("skipped", None),
    }
    assert store.columns("changed") == ["new", "data_atualizacao"]
    assert (
        to_multiset(store.read("emptied"))
        == to_multiset(store.read("gone"))
        == to_multiset([("1", week_timestamp(0))])
    )


def test_failed_endpoint_does_not_block_other_endpoints(spark, warehouse):
    log = ResponseLog().scan("../bad name", [{"a": 1}]).scan("bare", [{}])
    outcomes = bronze.refresh_bronze(
        log.frame(spark), warehouse.bronze, ["../bad name", "bare"]
    )
    assert get_statuses_by_endpoint(outcomes) == {
        "../bad name": ("failed", None),
        "bare": ("written", 1),
    }


def test_wide_record_loads_all_columns_from_responses_and_files(
    spark, warehouse, tmp_path
):
    wide_record = {f"key {index:05}": str(index) for index in range(10_001)}
    bronze.refresh_bronze(
        ResponseLog().scan("wide", [wide_record, {}]).frame(spark),
        warehouse.bronze,
        ["wide"],
    )
    bronze_df = warehouse.bronze.read("wide")
    assert bronze_df.columns == [*wide_record, "data_atualizacao"]
    assert to_multiset(bronze_df.select("key 00000", "key 10000")) == to_multiset(
        [("0", "10000"), (None, None)]
    )

    (tmp_path / "page.json").write_text(json.dumps([wide_record]))
    assert (
        read_page_files(spark, str(tmp_path / "page.json")).collect()[0].asDict()
        == wide_record
    )


def test_key_colliding_with_audit_column_is_kept_and_reported_by_source_name(
    spark, warehouse
):
    keys = ["data_atualizacao", "data_atualizacao__source", "id"]
    log = (
        ResponseLog()
        .scan("e", [dict(zip(keys, "xyz"))])
        .scan("spaced", [{"Data Atualizacao": 5}])
    )
    bronze.refresh_bronze(log.frame(spark), warehouse.bronze, ["e", "spaced"])
    assert to_multiset(warehouse.bronze.read("e")) == to_multiset(
        [("x", "y", "z", week_timestamp(0))]
    )
    assert to_multiset(
        catalogue.describe_bronze_tables(warehouse.bronze, ["e"]).select("key_count")
    ) == to_multiset([(3,)])
    assert to_multiset(
        catalogue.describe_bronze_columns(warehouse.bronze, ["e"]).select("column_name")
    ) == to_multiset(zip(keys))
    refresh_silver(warehouse.bronze, warehouse.silver, ["spaced"])
    assert to_multiset(warehouse.silver.read("spaced")) == to_multiset(
        [(5, week_timestamp(0))]
    )
    assert to_multiset(
        catalogue.describe_silver_columns(warehouse.silver, ["spaced"])
    ) == to_multiset([("spaced", keys[0], "bigint", 1)])


def test_bodies_are_not_shuffled_when_only_rejected_ids_fit_broadcast_threshold(spark):
    responses_df = spark.range(50_000, numPartitions=2).selectExpr(
        "id AS response_id", "200 http_status", "hex(id) body"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        accepted_df = paging.get_responses_for_pages(
            stage(responses_df), stage(responses_df.filter("response_id % 1000 > 0"))
        )
        assert "BroadcastHashJoin" in get_query_plan(
            accepted_df
        ) and "hashpartitioning" not in get_query_plan(accepted_df)
        assert accepted_df.count() == 49_950


def test_keys_differing_only_in_case_load_in_bronze_and_fail_in_silver(
    spark, warehouse
):
    log = ResponseLog().scan("e", [{"Total": 1, "total": 2}])
    bronze.refresh_bronze(log.frame(spark), warehouse.bronze, ["e"])
    with session_settings(spark, {"spark.sql.caseSensitive": "true"}):
        assert to_multiset(warehouse.bronze.read("e")) == to_multiset(
            [("1", "2", week_timestamp(0))]
        )
    assert to_multiset(
        catalogue.describe_bronze_columns(warehouse.bronze, ["e"]).select("column_name")
    ) == to_multiset(zip(["Total", "total"]))
    (outcome,) = refresh_silver(warehouse.bronze, warehouse.silver, ["e"])
    assert "['Total', 'total'] all become 'total'" in outcome.error


def test_incomplete_run_loads_partially_but_is_rejected_in_strict_mode(
    spark, warehouse
):
    log = ResponseLog().scan("e", [{"id": 1}, {"id": 2}], [{"id": 3}])
    log.scan("e", [{"id": 4}], run=1).page("e", 0, [{"id": 5}], run=1, slice_id=1).page(
        "e", 1, "[{", run=1, slice_id=1
    )
    responses_df = log.frame(spark)

    assert get_statuses_by_endpoint(
        bronze.refresh_bronze(responses_df, warehouse.bronze, ["e"])
    ) == {"e": ("partial", 2)}
    assert to_multiset(
        catalogue.describe_bronze_tables(warehouse.bronze, ["e"])
    ) == to_multiset([("e", week_timestamp(1), 2, 1)])
    bronze.refresh_bronze_strictly(
        responses_df, warehouse.bronze, warehouse.reports, ["e"]
    )
    assert to_multiset(
        catalogue.describe_bronze_tables(warehouse.bronze, ["e"])
    ) == to_multiset([("e", week_timestamp(0), 3, 1)])
    assert to_multiset(warehouse.reports.read(bronze.FAILED_PAGES)) == to_multiset(
        [(week_timestamp(1), "e", 1, 1, "bad_body")]
    )


def test_append_history_adds_new_runs_and_late_arriving_pages(spark, any_warehouse):
    store = any_warehouse.bronze
    log = (
        ResponseLog()
        .page("e", 3, [{"id": 0}])
        .page("e", 3, '[{}, {"id": 1.0, "id": 2}]')
        .page("e", 3, None, 500)
    )
    assert bronze.append_history(log.frame(spark), store) == {week_timestamp(0): 2}

    log.page("e", 0, [{"late": True}]).page("e", 0, [{"id": 9}], run=1)
    assert bronze.append_history(log.frame(spark), store) == {
        week_timestamp(0): 1,
        week_timestamp(1): 1,
    }
    assert bronze.append_history(log.frame(spark), store) == {}
    history_df = store.read(bronze.RECORD_HISTORY)
    assert to_multiset(
        history_df.select("data_atualizacao", "record_offset", "key_count", "raw_json")
    ) == to_multiset(
        [
            (week_timestamp(0), 0, 1, '{"late":true}'),
            (week_timestamp(0), 6, 0, "{}"),
            (week_timestamp(0), 7, 1, '{"id":1.0,"id":2}'),
            (week_timestamp(1), 0, 1, '{"id":9}'),
        ]
    )

    refetched_log = ResponseLog(50).page("e", 3, [{"id": 3}]).page("e", 0, [], run=1)
    assert bronze.append_history(refetched_log.frame(spark), store) == {
        week_timestamp(0): 1
    }
    assert to_multiset(
        store.read(bronze.RECORD_HISTORY).select("raw_json")
    ) == to_multiset([('{"late":true}',), ('{"id":3}',)])
