"""Graph reachability and connected components. Both iterate until convergence, with no limit on path length.

Each iteration is staged in shared storage, which truncates the query plan and limits recomputation after an
executor failure to one step.
"""

from collections.abc import Iterator
from itertools import chain, repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, expr, lit, struct

from cadinho.operators.narrowing import MAX_BROADCAST_KEYS
from cadinho.operators.skew import splittable_join
from cadinho.session import checkpoint, stage, staging_folder
from cadinho.sources.folder import Folder
from cadinho.sources.tables import counted

# Most searches finish within this many steps and avoid the cost of building shortcut edges.
_STEPS_WITHOUT_SHORTCUTS = 16


def find_reachable_nodes(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Run a breadth-first search over `edges` (source, target) from `start_nodes` (node). Nodes are integers.

    Returns each reachable node, its minimum `hops`, and the smallest start node at that distance as `origin`.

    Long searches also use shortcut edges of doubling length (pointer jumping), which traverse a chain of n nodes in
    about log n steps. Shortcuts represent real paths, and a node is revisited whenever a better path is found, so
    they never change the result.

    Each step writes only the paths it improved; previously visited nodes are read but not rewritten.
    """
    edges = stage(
        edges.filter("source <> target")
        .selectExpr("bigint(source) node", "bigint(target) target")
        .distinct()
    )
    shortcuts = chain(
        repeat(None, _STEPS_WITHOUT_SHORTCUTS), _doubling_shortcuts(edges)
    )
    with staging_folder(edges.sparkSession, "search") as folder:
        seeds, visited_folder, step = (
            start_nodes.distinct().selectExpr("bigint(node) AS node"),
            folder / "reached",
            0,
        )
        frontier, size = _measured(
            seeds.selectExpr("node", "0L AS hops", "node AS origin"),
            visited_folder / "step=0",
        )
        visited = frontier
        while size:
            step += 1
            paths = _join_nodes(edges, frontier, size).selectExpr(
                "target AS node", "hops + 1 AS hops", "origin"
            )
            if (shortcut_edges := next(shortcuts)) is not None:
                shortcut_paths = splittable_join(visited, shortcut_edges, "node")
                paths = paths.union(
                    shortcut_paths.selectExpr("target", "hops + length", "origin")
                )
            new_paths, size = _measured(_best_paths(paths), folder / f"found-{step}")
            existing_paths = _join_nodes(visited, new_paths.select("node"), size)
            candidates = existing_paths.selectExpr("*", "false AS improved").union(
                new_paths.selectExpr("*", "true")
            )
            frontier, size = _measured(
                _best_paths(candidates).filter("improved").drop("improved"),
                visited_folder / f"step={step}",
            )
            visited = visited_folder.read_parquet(frontier.schema).select(
                *frontier.columns
            )
        return checkpoint(
            _best_paths(visited).selectExpr("node", "int(hops) AS hops", "origin")
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` of undirected `edges` (source, target) to `root`, the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which flatten a chain of n nodes in about log n iterations. Neighbourhoods are aggregated to
    their minimum and never collected, so high-degree nodes are not a bottleneck.
    """
    oriented_edge_exprs = (
        "greatest(source, target) AS node",
        "least(source, target) AS root",
    )
    links = edges.filter("source <> target").selectExpr(*oriented_edge_exprs)
    with staging_folder(edges.sparkSession, "components") as folder:
        iteration = 0
        links = stage(links.distinct(), folder / "0")
        while not _is_star_forest(links):
            iteration += 1
            links = stage(_small_star(_large_star(links)), folder / str(iteration))
        return checkpoint(links)


def group_by_shared_values(
    rows: DataFrame, member_column: str, shared_columns: list[str]
) -> DataFrame:
    """Group members connected, directly or transitively, by equal values in `shared_columns`.

    Returns each member with `group_id` (the smallest member of its group) and `group_size`. Members are linked
    only to the smallest member with the same values, so a frequent value does not generate all pairs.
    """
    member_values = stage(
        rows.select(col(member_column).alias("node"), *shared_columns).distinct()
    )
    min_members = member_values.groupBy(*shared_columns).agg(
        F.min("node").alias("target"), count("*").alias("members")
    )
    edges = splittable_join(
        member_values, min_members.filter("members > 1"), shared_columns
    ).selectExpr("node AS source", "target")
    roots = connected_components(edges)
    group_sizes = roots.groupBy(col("root").alias("group_id")).agg(
        expr("count(*) + 1 AS size")
    )
    members = member_values.select("node").distinct()
    member_groups = members.join(roots, "node", "left").withColumn(
        "group_id", coalesce("root", "node")
    )
    return splittable_join(member_groups, group_sizes, "group_id", "left").select(
        col("node").alias(member_column),
        "group_id",
        expr("coalesce(size, 1) AS group_size"),
    )


def _measured(rows: DataFrame, folder: Folder) -> tuple[DataFrame, int]:
    rows, observation = counted(rows)
    return stage(rows, folder), observation.get["rows"]


def _join_nodes(rows: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """Join with `nodes`, broadcasting them to avoid shuffling `rows` if their count (`size`) is small enough."""
    return (
        rows.join(broadcast(nodes), "node")
        if size <= MAX_BROADCAST_KEYS
        else splittable_join(rows, nodes, "node")
    )


def _best_paths(paths: DataFrame) -> DataFrame:
    """Return the first row for each node, ordered by the remaining columns."""
    best_path = F.min(struct(*paths.drop("node").columns))
    return paths.groupBy("node").agg(best_path.alias("best")).select("node", "best.*")


def _doubling_shortcuts(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield shortcut edges (node, target, length) of length 2, 4, 8 and so on, restarting once no path can be longer.

    Shortcuts follow one edge per node, whose target has outgoing edges, so no table has more rows than there are nodes.
    """
    non_terminal_edges = splittable_join(
        edges, edges.selectExpr("node AS target").distinct(), "target", "left_semi"
    )
    successors = stage(
        non_terminal_edges.groupBy("node").agg(F.min("target").alias("target"))
    )
    max_power = max(successors.count().bit_length(), 1)
    while True:
        shortcut_edges = successors
        for power in range(1, max_power + 1):
            doubled_edges = splittable_join(
                shortcut_edges, shortcut_edges.toDF("target", "beyond"), "target"
            )
            # A checkpoint would keep Spark's size estimate, which every self-join squares until planning stalls.
            shortcut_edges = stage(doubled_edges.selectExpr("node", "beyond AS target"))
            yield shortcut_edges.withColumn("length", lit(2**power))


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("node", "root")
    joined_df = splittable_join(links, min_neighbours, "root", "left")
    return joined_df.selectExpr("node", "coalesce(lowest, root) AS root").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    joined_df = splittable_join(links, _min_neighbours(links), "node")
    return joined_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has no other edges."""
    endpoints = links.selectExpr(
        "stack(2, node, true, root, false) AS (node, links_down)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(links_down) AND count(*) > 1 AS busy"))
        .filter("busy")
        .isEmpty()
    )
