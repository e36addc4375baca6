from pyspark.sql.functions import col

from cadinho.operators import records
from cadinho.plans.bronze import diff_latest_runs
from tests.support import ResponseLog, collect_tuples, week_timestamp

PRIMARY_KEYS = {"e": "id", "keyless": None}


def test_diff_compares_values_as_bronze_strings(spark):
    old_body = """[{"id": 1, "a": 7, "b": null}, {"id": 2, "a": 1.0, "b": "x", "c": {"d": [1]}}, {"id": 3},
              {"id": 4, "a": "first"}, {"id": 4, "a": "last"}, {"a": "no id"}, {"id": true}]"""
    new_body = """[{"a": "7", "id": "1"}, {"id": 2, "a": 1.00, "c": { "d" : [ 1 ] }, "z": ""}, {"id": 4, "a": "last"},
              {"id": "03"}, {"id": null}]"""
    log = (
        ResponseLog()
        .scan("e", old_body)
        .scan("e", new_body, run=1)
        .scan("keyless", new_body, run=1)
    )
    changes_df = records.diff_records(
        records.explode_response_records(log.frame(spark)),
        col("run_at") == week_timestamp(1),
        PRIMARY_KEYS,
    )
    assert sorted(collect_tuples(changes_df)) == [
        ("e", "03", "insert", None),
        ("e", "2", "update", ["a", "b", "z"]),
        ("e", "3", "delete", None),
    ]


def test_incomplete_run_produces_no_deletes(spark):
    log = (
        ResponseLog()
        .scan("e", [{"id": 1}], [{"id": 2}])
        .page("e", 0, [{"id": 1}], run=1)
    )
    assert diff_latest_runs(log.frame(spark), PRIMARY_KEYS).isEmpty()
    log.scan("e", [{"id": 2}, {"id": 1}], [{"id": 3}], run=2)
    assert collect_tuples(diff_latest_runs(log.frame(spark), PRIMARY_KEYS)) == [
        ("e", "3", "insert", None)
    ]
