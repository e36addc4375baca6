from dataclasses import replace

import pytest
from pyspark.sql.functions import coalesce, col, lit

from cadinho.lineage import Lineage, ParentLink, RootFilter
from cadinho.plans.audit import audit_gold
from cadinho.plans.gold import (
    CascadeFilter,
    EmptyParentPolicy,
    build_gold_views,
    refresh_by_label,
)
from cadinho.plans.membership import apply_member_change
from cadinho.session import session_settings, create_small_dataframe
from tests.support import to_multiset, get_query_plan, get_statuses_by_endpoint

LINEAGE = Lineage(
    [RootFilter("plan", "owner")],
    [
        ParentLink("action", "goal_fk", "goal", "goal"),
        ParentLink("goal", "plan", "plan", "plan"),
        ParentLink("event", "plan", "plan", "plan"),
    ],
)
# Plan 2 has two owners, and goal 10 is listed under two plans.
SILVER = {
    "plan": (
        [(1, "a"), (2, "a"), (2, "b"), (3, "c"), (3, "c"), (None, "b"), (4, None)],
        "plan bigint, owner string",
    ),
    "goal": (
        [(10, 1), (10, 3), (11, 1), (20, 2), (30, 3), (None, 2), (40, None)],
        "goal bigint, plan bigint",
    ),
    "action": ([(10,), (10,), (11,), (20,), (30,), (40,), (None,)], "goal_fk bigint"),
    "event": ([(1,), (9,)], "plan bigint"),
}


@pytest.fixture
def cascade(spark, warehouse):
    for table, (rows, schema) in SILVER.items():
        warehouse.silver.replace(
            table, create_small_dataframe(spark, rows, schema).coalesce(1)
        )
    return CascadeFilter(warehouse.silver, warehouse.gold, LINEAGE, ["a", "b"])


def assert_equals_full_refresh(cascade):
    for table, expected_df in build_gold_views(
        cascade.silver, LINEAGE, cascade.members
    ).items():
        assert to_multiset(cascade.gold.read(table)) == to_multiset(expected_df), table


def test_filter_cascades_to_children_without_duplicating_rows(cascade):
    expected_counts = {"plan": 4, "goal": 4, "action": 4, "event": 1}
    assert get_statuses_by_endpoint(cascade.refresh()) == {
        table: ("written", count) for table, count in expected_counts.items()
    }
    assert to_multiset(cascade.gold.read("goal")) == to_multiset(
        [(1, 10), (1, 11), (2, 20), (2, None)]
    )
    assert to_multiset(cascade.gold.read("action")) == to_multiset(
        [(10,), (10,), (11,), (20,)]
    )


@pytest.mark.parametrize(
    ("policy", "goal_status", "action_status", "goals_left"),
    [
        ("skip", "skipped", "written", 4),
        ("clear", "written", "written", 0),
        ("fail", "failed", "blocked", 4),
    ],
)
def test_refresh_applies_empty_parent_policy(
    cascade, policy, goal_status, action_status, goals_left
):
    cascade.refresh()
    statuses = get_statuses_by_endpoint(
        replace(
            cascade, members=[], on_empty_parent=EmptyParentPolicy(policy)
        ).refresh()
    )
    assert (statuses["plan"], statuses["goal"][0], statuses["action"][0]) == (
        ("written", 0),
        goal_status,
        action_status,
    )
    assert cascade.gold.read("goal").count() == goals_left


def test_child_is_unchanged_when_parent_table_or_join_key_is_missing(spark, cascade):
    cascade.gold.replace("goal", spark.range(7))
    assert cascade.refresh(only=["goal"])[0].error == "there is no Gold table plan"
    cascade.gold.replace("plan", spark.range(1))
    assert (
        cascade.refresh(only=["goal"])[0].error == "Gold table plan has no column plan"
    )
    assert cascade.gold.row_count("goal") == 7


def test_failure_blocks_only_downstream_tables_and_retry_resumes(spark, cascade):
    goals_df = cascade.silver.read("goal")
    cascade.silver.replace("goal", goals_df.drop("plan"))
    initial_statuses = {
        table: status
        for table, (status, _) in get_statuses_by_endpoint(
            cascade.refresh(run_id="monday")
        ).items()
    }
    assert initial_statuses == {
        "plan": "written",
        "event": "written",
        "goal": "failed",
        "action": "blocked",
    }
    initial_files = cascade.gold.read("plan").inputFiles()

    cascade.silver.replace("goal", goals_df)
    retry_statuses = {
        table: status
        for table, (status, _) in get_statuses_by_endpoint(
            cascade.refresh(run_id="monday")
        ).items()
    }
    assert retry_statuses == {
        "plan": "reused",
        "event": "reused",
        "goal": "written",
        "action": "written",
    }
    assert cascade.gold.read("plan").inputFiles() == initial_files
    assert_equals_full_refresh(cascade)
    assert {outcome.status for outcome in cascade.refresh(run_id="monday")} == {
        "reused"
    }
    assert {outcome.status for outcome in cascade.refresh(run_id="tuesday")} == {
        "written"
    }


def test_child_refreshed_before_parent_is_rebuilt(cascade):
    replace(cascade, members=["c"]).refresh()
    cascade.refresh(only=["action"], run_id="monday")
    cascade.refresh(only=["plan", "goal"], run_id="monday")
    assert get_statuses_by_endpoint(cascade.refresh(run_id="monday"))["action"] == (
        "written",
        4,
    )


def test_same_run_id_rebuilds_tables_when_members_change(cascade):
    cascade.refresh(run_id="monday")
    updated_cascade = replace(cascade, members=["c"])
    assert {outcome.status for outcome in updated_cascade.refresh(run_id="monday")} == {
        "written"
    }
    assert_equals_full_refresh(updated_cascade)


def test_audit_detects_stale_missing_and_unwritten_rows(cascade):
    cascade.refresh(only=["plan", "goal", "action"])
    updated_cascade = replace(cascade, members=["c"])
    updated_cascade.refresh(only=["plan"])
    expected = [
        ("plan", 2, 0, 0),
        ("goal", 4, 4, 2),
        ("action", 4, 2, 1),
        ("event", 0, 0, 0),
    ]
    assert to_multiset(audit_gold(updated_cascade)) == to_multiset(expected)
    assert ("event", 0, 0, 1) in to_multiset(audit_gold(cascade))


def test_member_change_matches_full_refresh_and_is_idempotent(cascade):
    cascade.refresh()
    updated_cascade = replace(cascade, members=["b", "c"])
    expected = [
        ("action", 1, 1, 3),
        ("event", 0, 1, 0),
        ("goal", 2, 2, 2),
        ("plan", 2, 2, 2),
    ]
    assert sorted(apply_member_change(updated_cascade)) == expected
    assert_equals_full_refresh(updated_cascade)
    assert all(
        change.added_rows == change.deleted_rows == 0
        for change in apply_member_change(updated_cascade)
    )
    assert_equals_full_refresh(updated_cascade)


def test_member_change_writes_only_affected_tables(cascade, tmp_path):
    replace(cascade, members=["a"]).refresh()
    for members, expected_tables in (
        (["a"], set()),
        (["a", "b"], {"plan"}),
        (["a", "b"], set()),
    ):
        existing_files = set(tmp_path.rglob("*.parquet"))
        apply_member_change(replace(cascade, members=members))
        assert {
            file.parent.parent.name
            for file in set(tmp_path.rglob("*.parquet")) - existing_files
        } == expected_tables


def test_member_change_recovers_from_partially_applied_change(cascade):
    cascade.refresh()
    replace(cascade, members=["c"]).refresh(only=["plan", "goal"])
    updated_cascade = replace(cascade, members=["b", "c"])
    apply_member_change(updated_cascade)
    assert_equals_full_refresh(updated_cascade)


def test_accepts_members_dataframe_and_detects_changes(spark, cascade):
    def make_cascade(*members):
        return replace(
            cascade,
            members=create_small_dataframe(spark, zip(members), "member string"),
        )

    make_cascade("c").refresh(run_id="monday")
    assert {
        outcome.status for outcome in make_cascade("c", "c").refresh(run_id="monday")
    } == {"reused"}
    assert get_statuses_by_endpoint(make_cascade("a", "b").refresh(run_id="monday"))[
        "plan"
    ] == ("written", 4)
    assert ("plan", 2, 2, 2) in apply_member_change(make_cascade("b", "c"))
    assert_equals_full_refresh(make_cascade("b", "c"))


def test_member_change_creates_previously_skipped_tables(cascade):
    replace(cascade, members=["nobody"]).refresh()
    assert not cascade.gold.exists("goal")
    lineage_with_unloaded_child = replace(
        LINEAGE, links=[*LINEAGE.links, ParentLink("unloaded", "plan", "plan", "plan")]
    )
    assert len(
        apply_member_change(replace(cascade, lineage=lineage_with_unloaded_child))
    ) == len(SILVER)
    assert_equals_full_refresh(cascade)


def test_row_appears_once_per_parent_label(cascade):
    refresh_by_label(
        cascade.silver, cascade.gold, LINEAGE, "team", coalesce("owner", lit("none"))
    )
    actions_df = cascade.gold.read("action")
    assert to_multiset(actions_df) == to_multiset(
        [
            (10, "a"),
            (10, "a"),
            (10, "c"),
            (10, "c"),
            (11, "a"),
            (20, "a"),
            (20, "b"),
            (30, "c"),
        ]
    )
    assert {file.split("/")[-2] for file in actions_df.inputFiles()} == {
        "team=a",
        "team=b",
        "team=c",
    }


def capture_labelled_write_plans(cascade, lineage, monkeypatch):
    """Return the final adaptive query plan of each written DataFrame, keyed by table name."""
    captured_dfs = {}

    def fake_replace(table, df, **_):
        captured_dfs[table] = df
        return len(df.collect())

    monkeypatch.setattr(cascade.gold, "replace", fake_replace)
    refresh_by_label(cascade.silver, cascade.gold, lineage, "team", col("owner"))
    return {table: get_query_plan(df) for table, df in captured_dfs.items()}


def test_labelled_child_avoids_sort_and_post_join_shuffle(spark, cascade, monkeypatch):
    original_conf = spark.conf.getAll
    plans = capture_labelled_write_plans(cascade, LINEAGE, monkeypatch)
    assert [table for table, plan in plans.items() if "REBALANCE" in plan] == ["plan"]
    for link in LINEAGE.links:
        final_plan = plans[link.table].partition("== Initial Plan ==")[0]
        assert (
            "ShuffledHashJoin" in final_plan
            and "Sort" not in final_plan
            and "Broadcast" not in final_plan
        )
    assert spark.conf.getAll == original_conf


def test_label_join_splits_hot_key_across_tasks(spark, cascade, monkeypatch):
    ids_df = spark.range(30_000, numPartitions=4)
    cascade.silver.replace(
        "plan",
        ids_df.filter("id < 1000").selectExpr("id AS plan", "string(id % 3) AS owner"),
    )
    cascade.silver.replace(
        "event",
        ids_df.selectExpr(
            "if(id % 5 = 0, 0, id % 1000) AS plan", "md5(string(id)) AS note"
        ),
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    ):
        plans = capture_labelled_write_plans(
            cascade, LINEAGE.leading_to("event"), monkeypatch
        )
    assert "ShuffledHashJoin(skew=true)" in plans["event"]


def test_null_labels_are_inherited_but_null_and_unmatched_foreign_keys_are_dropped(
    spark, cascade
):
    def refresh():
        return get_statuses_by_endpoint(
            refresh_by_label(
                cascade.silver, cascade.gold, LINEAGE, "team", col("owner")
            )
        )

    cascade.silver.replace(
        "event",
        create_small_dataframe(spark, [(3,), (4,), (4,), (9,), (None,)], "plan bigint"),
    )
    assert refresh()["plan"] == ("written", 7)
    assert to_multiset(cascade.gold.read("event")) == to_multiset(
        [(3, "c"), (4, None), (4, None)]
    )

    cascade.silver.replace("plan", create_small_dataframe(spark, [], SILVER["plan"][1]))
    assert refresh() == dict.fromkeys(SILVER, ("written", 0))
    assert cascade.gold.read("action").isEmpty()
