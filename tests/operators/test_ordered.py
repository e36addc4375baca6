import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, last

from cadinho.operators.ordered import as_of_join, exact_median, with_previous_value
from cadinho.session import create_small_dataframe
from tests.support import to_multiset


def sample_skewed_key(rng):
    return 5 if rng.random() < 0.6 else rng.randrange(12)


@pytest.mark.parametrize("share_with_value", [1.0, 0.01])
def test_previous_value_carries_across_range_boundaries(split_spark, share_with_value):
    rng = random.Random(3)
    df = create_small_dataframe(
        split_spark,
        [
            (
                sample_skewed_key(rng),
                rng.choice([None, 1, 1, 1, 2]),
                id_,
                id_ if rng.random() < share_with_value else None,
            )
            for id_ in range(600)
        ],
        "key int, time int, id int, value int",
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("time", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.withColumn(
        "previous", last("value", ignorenulls=True).over(preceding_window)
    )
    assert to_multiset(
        with_previous_value(df, "key", ["time", "id"], col("value"))
    ) == to_multiset(expected_df)


def test_as_of_join_matches_brute_force_search(split_spark):
    rng = random.Random(4)
    events = [
        (sample_skewed_key(rng), rng.randrange(5, 40), id_) for id_ in range(60)
    ] + [(None, 1, 0), (5, None, 0)]
    probes = [(sample_skewed_key(rng), rng.randrange(45)) for _ in range(400)] + [
        (99, 1),
        (None, 9),
        (5, None),
    ]

    def find_latest_event(key, time):
        if key is None or time is None:
            return None, None
        return max(
            (
                event[1:]
                for event in events[:60]
                if event[0] == key and event[1] <= time
            ),
            default=(None, None),
        )

    joined_df = as_of_join(
        create_small_dataframe(split_spark, probes, "key int, asked int"),
        create_small_dataframe(split_spark, events, "key int, time int, id int"),
        "key",
        "asked",
        ["time", "id"],
    )
    assert to_multiset(joined_df.select("key", "asked", "event.*")) == to_multiset(
        (*probe, *find_latest_event(*probe)) for probe in probes
    )


def test_medians_are_exact(split_spark):
    rng = random.Random(5)
    groups = defaultdict(
        list,
        {
            -1: [7],
            -2: [0, 2**50],
            -3: [3] * 100,
            -4: [2**18 - 1, 2**18],
            -5: [-9, -(2**40), 4, 5],
        },
    )
    for group in range(40):
        groups[group] = [
            rng.randrange(2 ** rng.randint(1, 50)) for _ in range(rng.randint(1, 30))
        ]
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    medians_df = exact_median(
        create_small_dataframe(split_spark, rows, "g int, value bigint"), ["g"], "value"
    )
    assert dict(medians_df.collect()) == {
        group: statistics.median(values) for group, values in groups.items()
    }
