from dataclasses import replace

import pytest

from cadinho.lineage import Lineage, ParentLink, RootFilter
from cadinho.operators.inference import InferenceConfig
from cadinho.plans.medallion import MedallionPipeline
from cadinho.plans.membership import apply_member_change
from cadinho.plans.silver import TypingConfig
from tests.support import ResponseLog, to_multiset, get_statuses_by_endpoint

LINEAGE = Lineage(
    [RootFilter("plan", "owner")], [ParentLink("goal", "plan", "plan", "id")]
)


def get_rewritten_tables(outcomes):
    assert {outcome.status for outcome in outcomes} <= {"written", "partial", "reused"}
    return {
        f"{outcome.tier}.{outcome.endpoint}"
        for outcome in outcomes
        if outcome.status != "reused"
    }


def test_same_run_id_rebuilds_only_tables_affected_by_change(spark, warehouse):
    pipeline = MedallionPipeline(warehouse, LINEAGE, members=["a"])
    log = (
        ResponseLog()
        .page("plan", 0, [{"id": 1, "owner": "a"}])
        .scan("goal", [{"plan": 1}, {"plan": 2}])
    )

    pipeline.bronze(log.frame(spark), run_id="weekly")
    pipeline.silver(only=["plan"], run_id="weekly")
    assert get_rewritten_tables(pipeline.run(log.frame(spark), run_id="weekly")) == {
        "silver.goal",
        "gold.plan",
        "gold.goal",
    }

    log.page("plan", 1, [{"id": 2, "owner": "a"}])
    affected_by_late_page = {"bronze.plan", "silver.plan", "gold.plan", "gold.goal"}
    assert (
        get_rewritten_tables(pipeline.run(log.frame(spark), run_id="weekly"))
        == affected_by_late_page
    )
    assert to_multiset(warehouse.gold.read("goal").select("plan")) == to_multiset(
        [(1,), (2,)]
    )

    assert get_rewritten_tables(pipeline.silver(run_id="weekly")) == set()
    lenient_pipeline = replace(
        pipeline, typing=TypingConfig(InferenceConfig(min_percent=99))
    )
    assert get_rewritten_tables(
        lenient_pipeline.silver(only=["goal"], run_id="weekly")
    ) == {"silver.goal"}
    assert get_rewritten_tables(pipeline.gold(run_id="weekly")) == {"gold.goal"}
    assert get_rewritten_tables(pipeline.gold()) == {"gold.plan", "gold.goal"}


@pytest.mark.parametrize(
    ("plan", "goal", "expected"),
    [
        ({"id": 1, "owner": "a"}, {}, {"plan": ("written", 1), "goal": ("written", 0)}),
        ({"owner": "a"}, {"plan": 1}, {"plan": ("written", 1), "goal": ("written", 0)}),
        ({"id": 1}, {"plan": 1}, {"plan": ("written", 0), "goal": ("skipped", None)}),
    ],
)
def test_key_missing_from_all_records_matches_no_rows(
    spark, warehouse, plan, goal, expected
):
    responses_df = ResponseLog().scan("plan", [plan]).scan("goal", [goal]).frame(spark)
    pipeline = MedallionPipeline(warehouse, LINEAGE, members=["a"])
    assert (
        get_statuses_by_endpoint(
            outcome for outcome in pipeline.run(responses_df) if outcome.tier == "gold"
        )
        == expected
    )
    assert not any(
        change.added_rows or change.deleted_rows
        for change in apply_member_change(pipeline.cascade)
    )
