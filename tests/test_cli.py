"""End-to-end CLI tests against a mock service with two endpoints."""

import json
from unittest.mock import Mock

import pytest

from cadinho import cli
from cadinho.plans.report import RUN_REPORT
from cadinho.sources.warehouse import Warehouse
from tests.support import ResponseLog, to_multiset, week_timestamp

LINEAGE = {
    "roots": [{"table": "plan", "column": "tax_id"}],
    "links": [{"table": "goal", "column": "plan_fk", "parent": "plan", "key": "id"}],
    "integer_keys": True,
}


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    records = {
        "plan": [{"Id": 1, "Tax-Id": "01"}, {"Id": 2, "Tax-Id": 2}],
        "goal": [
            {"plan_fk": "001"},
            {"plan_fk": "1.0"},
            {"plan_fk": 2},
            {"plan_fk": 2},
        ],
    }

    def fetch_page(endpoint, offset, limit):
        if endpoint not in records:
            return 404, ""
        return 200, json.dumps(records[endpoint][offset : offset + limit])

    monkeypatch.setattr(cli.commands, "HttpService", Mock(return_value=fetch_page))
    (tmp_path / "lineage.json").write_text(json.dumps(LINEAGE))
    return lambda *args: cli.main([*args, "--lineage", str(tmp_path / "lineage.json")])


def test_tiers_produce_same_result_separately_or_together(run, warehouse, tmp_path):
    common_args = ("--warehouse", str(tmp_path / "warehouse"))
    assert (
        run(
            "extract",
            *common_args,
            "--base-url",
            "https://service.invalid",
            "--run-at",
            week_timestamp(0).isoformat(),
        )
        == 0
    )
    assert [
        run("bronze", *common_args),
        run("silver", *common_args),
        run("gold", *common_args, "--members", "01"),
    ] == [0, 0, 0]
    assert to_multiset(warehouse.gold.read("goal")) == to_multiset(
        [("001", week_timestamp(0))]
    )

    assert run("refresh", *common_args, "--members", "01", "--complete-runs-only") == 0
    assert to_multiset(warehouse.gold.read("goal")) == to_multiset(
        [("001", week_timestamp(0))]
    )
    assert to_multiset(
        warehouse.reports.read(RUN_REPORT).filter("endpoint = 'goal'")
    ) == to_multiset(
        (tier, "goal", "written", row_count, None)
        for tier, row_count in [("bronze", 4), ("silver", 4), ("gold", 1)]
    )

    assert run("audit", *common_args, "--members", "2") == 1
    assert run("change-members", *common_args, "--members", "2") == 0
    assert run("audit", *common_args, "--members", "2") == 0
    assert to_multiset(warehouse.gold.read("goal")) == to_multiset(
        [("2", week_timestamp(0))] * 2
    )
    assert run("gold", *common_args, "--members", "3", "--on-empty-parent", "fail") == 1
    assert cli.main(["archive", *common_args, "--since", "2025-01-01"]) == 0
    assert warehouse.bronze.row_count("record_history") == 6


def test_failed_extraction_exits_with_error(run, tmp_path):
    common_args = (
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--base-url",
        "https://service.invalid",
    )
    assert run("extract", *common_args, "--endpoints", "plan", "unknown") == 1


def test_supports_catalog_tables(spark, run):
    common_args = ("--catalog", "spark_catalog.cli_{tier}")
    run(
        "extract", *common_args, "--base-url", "https://service.invalid", "--lanes", "1"
    )
    assert run("refresh", *common_args, "--members", "2", "--protect-identifiers") == 0
    assert to_multiset(
        spark.sql("SELECT id, tax_id FROM cli_gold.plan")
    ) == to_multiset([(2, "2")])


def test_loads_page_files_without_service(run, warehouse, tmp_path):
    # The truncated JSON file is synthetic test data.
    files = {
        "plan/0.json": '[{"id": 1.50}]',
        "plan/1.json": '[{"a": true}]',
        "goal/0.json": "[]",
        "cut/0.json": "[{",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(content)
    common_args = (
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--input",
        str(tmp_path),
        "--run-at",
        week_timestamp(0).isoformat(),
    )
    assert (
        run("load-files", *common_args, "--endpoints", "plan", "goal", "cut", "absent")
        == 1
    )
    assert to_multiset(warehouse.bronze.read("plan")) == to_multiset(
        [(None, "1.50", week_timestamp(0)), ("True", None, week_timestamp(0))]
    )
    assert to_multiset(
        warehouse.reports.read(RUN_REPORT).select("endpoint", "status")
    ) == to_multiset(
        [
            ("plan", "written"),
            ("goal", "skipped"),
            ("cut", "failed"),
            ("absent", "skipped"),
        ]
    )


def test_streams_upsert_into_silver_and_cascade_to_gold(
    spark, run, warehouse, tmp_path
):
    def run_stream(job, *args):
        path_options = {
            "--warehouse": "warehouse",
            "--input": job,
            "--progress": f"{job}-progress",
        }
        return run(
            "stream",
            job,
            *(
                f"{option}={tmp_path / folder}"
                for option, folder in path_options.items()
            ),
            *args,
        )

    responses = ResponseLog().scan(
        "plan",
        [{"id": 1, "tax_id": "9"}, {"id": 2, "tax_id": "8"}],
        [{"id": 1, "tax_id": "7"}],
    )
    responses.frame(spark).write.parquet(str(tmp_path / "upsert"))
    assert (
        run_stream(
            "upsert", "--endpoint", "plan", "--key", "id", "--columns", "tax_id=bigint"
        )
        == 0
    )
    assert to_multiset(
        warehouse.silver.read("plan").select("id", "tax_id")
    ) == to_multiset([(1, 7), (2, 8)])

    warehouse.silver.replace("goal", spark.range(4).toDF("plan_fk"))
    for table in ("plan", "goal"):
        warehouse.silver.read(table).write.parquet(str(tmp_path / "cascade" / table))
    assert run_stream("cascade", "--members", "7") == 0
    assert to_multiset(warehouse.gold.read("goal").select("plan_fk")) == to_multiset(
        [(1,)]
    )


def test_stream_command_processes_only_new_input(spark, tmp_path):
    command = [
        "stream",
        "append-records",
        "--warehouse",
        str(tmp_path),
        "--input",
        str(tmp_path / "in"),
    ]
    for run_no in range(2):
        batch_df = ResponseLog(10 * run_no).scan("e", [{}], run=run_no).frame(spark)
        batch_df.write.mode("append").parquet(str(tmp_path / "in"))
        assert cli.main([*command, "--progress", str(tmp_path / "progress")]) == 0
    assert (
        Warehouse.in_folder(spark, str(tmp_path)).bronze.row_count("arrived_records")
        == 2
    )


def test_queries_run_by_name(spark, data_root, tmp_path):
    cli.main(
        [
            "query",
            "quality.tax_id_check",
            str(data_root / "sf0.001"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert "verdict" in spark.read.parquet(str(tmp_path / "out")).columns
    with pytest.raises(SystemExit, match="gold.cascade"):
        cli.main(["query", "unknown", str(tmp_path)])
