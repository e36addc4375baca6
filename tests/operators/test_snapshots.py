import pytest

from cadinho.operators.snapshots import LoadHistory
from cadinho.session import create_small_dataframe
from tests.support import to_multiset, week_timestamp

# (id, value, load week). A load containing only null ids is ignored.
ROWS = [
    *[("steady", None, week) for week in range(4)],
    *[("returns", "a", week) for week in (0, 1, 3)],
    ("changes", "a", 2),
    ("changes", "b", 2),
    ("changes", None, 3),
    ("gone", None, 2),
    (None, "x", 4),
]


def make_load_history(spark, rows):
    timestamped_rows = [(id_, value, week_timestamp(week)) for id_, value, week in rows]
    df = create_small_dataframe(
        spark, timestamped_rows, "id string, v string, at timestamp"
    )
    return LoadHistory(df, "id", ["v"], "at")


@pytest.fixture
def history(any_spark):
    return make_load_history(any_spark, ROWS)


def test_missing_key_closes_version_and_reappearance_opens_new_one(history):
    assert to_multiset(history.versions()) == to_multiset(
        [
            ("steady", 1, None, week_timestamp(0), None),
            ("returns", 1, "a", week_timestamp(0), week_timestamp(2)),
            ("returns", 2, "a", week_timestamp(3), None),
            ("changes", 1, "b", week_timestamp(2), week_timestamp(3)),
            ("changes", 2, None, week_timestamp(3), None),
            ("gone", 1, None, week_timestamp(2), week_timestamp(3)),
        ]
    )


def test_last_changes_distinguishes_null_values_from_missing_rows(history):
    assert to_multiset(history.last_changes()) == to_multiset(
        [
            ("returns", "insert", None, "a"),
            ("changes", "update", "b", None),
            ("gone", "delete", None, None),
        ]
    )


def test_latest_includes_load_at_cutoff_time(history):
    assert to_multiset(history.latest(week_timestamp(2))) == to_multiset(
        [
            ("steady", None, week_timestamp(2)),
            ("returns", "a", week_timestamp(1)),
            ("changes", "b", week_timestamp(2)),
            ("gone", None, week_timestamp(2)),
        ]
    )


def test_single_load_produces_only_inserts(spark):
    history = make_load_history(spark, [("a", "x", 0)])
    assert to_multiset(history.last_changes()) == to_multiset(
        [("a", "insert", None, "x")]
    )
    assert to_multiset(history.versions()) == to_multiset(
        [("a", 1, "x", week_timestamp(0), None)]
    )
