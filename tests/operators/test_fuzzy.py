import random

from cadinho.operators.fuzzy import fuzzy_match_names
from cadinho.session import create_small_dataframe
from tests.support import to_multiset


def levenshtein(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def test_fuzzy_matches_equal_brute_force(any_spark):
    rng = random.Random(8)

    def generate_row():
        return rng.choice(["pe", "ba"]), "".join(
            rng.choices("aé 🌱", k=rng.randint(1, 6))
        )

    query_rows = [generate_row() for _ in range(200)] + [
        ("pe", "x" * 300 + "a"),
        ("to", "a"),
    ]
    reference_rows = [(*generate_row(), rng.randrange(50)) for _ in range(300)] + [
        ("pe", "x" * 300, 7)
    ]

    def find_best_match(block, name):
        distances = [
            (levenshtein(name, ref_name), id_)
            for ref_block, ref_name, id_ in reference_rows
            if ref_block == block
        ]
        candidates = [pair for pair in distances if pair[0] <= 1]
        distance, id_ = min(candidates, default=(None, None))
        return block, name, id_, distance, len({id_ for _, id_ in candidates})

    matches_df = fuzzy_match_names(
        create_small_dataframe(
            any_spark,
            [*query_rows, (None, "a"), ("pe", None)],
            "block string, name string",
        ),
        create_small_dataframe(
            any_spark,
            [*reference_rows, ("to", "a", None)],
            "block string, name string, id bigint",
        ),
    )
    assert to_multiset(matches_df) == to_multiset(
        find_best_match(*pair) for pair in set(query_rows)
    )
