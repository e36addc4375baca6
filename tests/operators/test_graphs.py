import random
from itertools import pairwise

import pytest

from cadinho.operators import graphs
from cadinho.session import create_small_dataframe
from tests.support import to_multiset


def multi_source_bfs(edges, starts):
    """Return (node, hops, origin) for each reachable node using breadth-first search."""
    visited, frontier, hops = {}, {start: start for start in starts}, 0
    while frontier:
        visited |= {node: (hops, origin) for node, origin in frontier.items()}
        candidates = [
            (frontier[source], target)
            for source, target in edges
            if source in frontier and target is not None
        ]
        frontier, hops = {
            node: origin
            for origin, node in sorted(candidates, reverse=True)
            if node not in visited
        }, hops + 1
    return [(node, *hops_and_origin) for node, hops_and_origin in visited.items()]


def search(spark, edges, starts):
    input_dfs = create_small_dataframe(
        spark, edges, "source bigint, target bigint"
    ), create_small_dataframe(spark, zip(starts), "node bigint")
    return graphs.find_reachable_nodes(*input_dfs)


@pytest.fixture
def written(monkeypatch):
    """Record the number of rows a search writes to each output directory."""
    row_counts = {}
    original_measured = graphs._measured

    def record_row_count(df, path):
        stored_df, row_counts[path.name] = original_measured(df, path)
        return stored_df, row_counts[path.name]

    monkeypatch.setattr(graphs, "_measured", record_row_count)
    return row_counts


def test_search_returns_min_hops_and_smallest_origin(any_spark):
    rng, starts = random.Random(6), [1, 2, 2, 99]
    edges = [(rng.randrange(40), rng.randrange(40)) for _ in range(70)] + [
        (1, 1),
        (None, 3),
        (2, None),
    ]
    expected = multi_source_bfs(edges, starts)
    assert max(hops for _, hops, _ in expected) > 3
    assert to_multiset(search(any_spark, edges, starts)) == to_multiset(expected)


def test_long_cycle_with_leaves_and_bypass_converges_in_few_iterations(spark, written):
    cycle = random.Random(8).sample(range(1000), 1000)
    edges = [*pairwise([*cycle, cycle[0]]), *((node, -1 - node) for node in cycle)]
    # Shortcut edges follow the cycle, so nodes after the bypass are first reached by a suboptimal path.
    edges += [(cycle[990], 5000), (5000, cycle[996])]

    starts = [cycle[0], cycle[100]]
    assert to_multiset(search(spark, edges, starts)) == to_multiset(
        multi_source_bfs(edges, starts)
    )
    assert sum(name.startswith("found") for name in written) < 40


def test_each_iteration_writes_only_newly_reached_nodes(spark, written):
    edges = [*((0, leaf) for leaf in range(100, 600)), *pairwise(range(5)), (4, 100)]
    assert to_multiset(search(spark, edges, [0])) == to_multiset(
        multi_source_bfs(edges, [0])
    )
    assert [
        row_count for name, row_count in written.items() if name.startswith("step")
    ] == [1, 501, 1, 1, 1, 0]


@pytest.mark.parametrize(("edges", "starts"), [([], [1]), ([(1, 2)], [])])
def test_search_handles_empty_edges_or_start_nodes(spark, edges, starts):
    assert to_multiset(search(spark, edges, starts)) == to_multiset(
        multi_source_bfs(edges, starts)
    )


def test_connected_components_handle_long_chains_and_hubs(spark):
    chain = [f"c{number:03d}" for number in range(200)]
    random.Random(7).shuffle(chain)
    hub = [f"h{number:04d}" for number in range(3000)]
    holder_accounts = [
        (holder, f"link {index}")
        for index, pair in enumerate(pairwise(chain))
        for holder in pair
    ]
    holder_accounts += [(holder, "hub") for holder in hub] + [
        ("alone", "own"),
        ("alone", "own"),
        ("alone", "other"),
    ]

    groups_df = graphs.group_by_shared_values(
        create_small_dataframe(spark, holder_accounts, "holder string, account string"),
        "holder",
        ["account"],
    )
    assert to_multiset(groups_df) == to_multiset(
        (holder, min(group), len(group))
        for group in (chain, hub, ["alone"])
        for holder in group
    )
