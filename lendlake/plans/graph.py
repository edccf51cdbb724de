"""Connected components of graphs represented as DataFrames of string edges `(src, dst)`.

Spark partitions and shuffles the edges, so each task processes a bounded subset. Every iteration
is staged, which truncates the lineage and limits recomputation after executor loss to one iteration.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import batched, count

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.plans.joins import lookup_join
from lendlake.plans.staging import run_concurrently, staged

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum edges in a weakly connected component for cycle detection to run in a single task.
MAX_TASK_EDGES = 500_000
# Number of Arrow batches (10,000 rows each by default) that a task contracts at a time.
_BATCHES_PER_CONTRACTION = 50


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on each chunk of a task's edges, mapping nodes to their lowest-ranked root."""
    for chunk in batched(batches, _BATCHES_PER_CONTRACTION):
        parent: dict[tuple[int, str], tuple[int, str]] = {}

        def find_root(node: tuple[int, str]) -> tuple[int, str]:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        edges = pa.Table.from_batches(chunk).to_pydict()
        for endpoints in zip(
            zip(edges["src_rank"], edges["src"]), zip(edges["dst_rank"], edges["dst"])
        ):
            low, high = sorted(map(find_root, endpoints))
            parent[high] = low
        roots = [find_root(node) for node in parent]
        yield pa.record_batch(
            {
                "node": pa.array([name for _, name in parent], pa.string()),
                "root": pa.array([name for _, name in roots], pa.string()),
                "rank": pa.array([rank for rank, _ in roots], pa.int64()),
            }
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of an undirected graph with its `component`, identified by a member node.

    In each iteration, tasks contract their edges to stars. Stars that share a node are linked, and
    the next iteration processes only those links. Roots are chosen by a reseeded hash each time, so
    even a chain shrinks by a constant factor and the number of iterations is logarithmic
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    levels = []
    for seed in count():
        ranks = {
            f"{endpoint}_rank": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in ("src", "dst")
        }
        # Rebalancing co-locates a node's edges, but splits high-degree nodes across tasks.
        ranked = edges.select("src", "dst").hint("rebalance", "dst").withColumns(ranks)
        stars = ranked.mapInArrow(
            _contract_edges, "node string, root string, rank bigint"
        )
        stars = staged(stars, "stars")
        labels = stars.groupBy("node").agg(
            F.expr("min(struct(rank, root)).root AS component")
        )
        levels.append(labels)
        links = lookup_join(stars, labels, ["node"]).filter("root != component")
        edges = staged(
            links.selectExpr("root AS src", "component AS dst").distinct(), "links"
        )
        if edges.isEmpty():
            break

    def relabel(merged: DataFrame, labels: DataFrame) -> DataFrame:
        label_mapping = merged.selectExpr(
            "node AS component", "component AS merged_into"
        )
        return lookup_join(labels, label_mapping, ["component"], "left").selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )

    return reduce(relabel, reversed(levels))


def _find_cyclic_components(edges: pa.Table) -> pa.Table:
    """Return the nodes on cycles and their components, using iterative Kosaraju's algorithm."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for src, dst in zip(edges["src"].to_pylist(), edges["dst"].to_pylist()):
        successors[src].append(dst)
        predecessors[dst].append(src)

    postorder, visited = [], set()
    stack = [(node, False) for node in successors]
    while stack:
        node, is_expanded = stack.pop()
        if is_expanded:
            postorder.append(node)
        elif node not in visited:
            visited.add(node)
            stack.append((node, True))
            stack.extend((successor, False) for successor in successors.get(node, ()))

    nodes, components = [], []
    for leader in reversed(postorder):
        members, pending = [], [leader]
        while pending:
            node = pending.pop()
            if node in visited:
                visited.remove(node)
                members.append(node)
                pending.extend(predecessors[node])
        if len(members) > 1:
            nodes += members
            components += [leader] * len(members)
    return pa.table(
        [nodes, components],
        schema=pa.schema({"node": pa.string(), "component": pa.string()}),
    )


def _find_cycles_in_small_components(edges: DataFrame, edge_count: int) -> DataFrame:
    """Find cycles per hash bucket of components, since there can be millions of tiny components."""
    num_buckets = (
        edges.sparkSession.sparkContext.defaultParallelism
        + edge_count // MAX_TASK_EDGES
    )
    return (
        edges.withColumn("pack", F.pmod(F.xxhash64("island"), F.lit(num_buckets)))
        .groupBy("pack")
        .applyInArrow(_find_cyclic_components, "node string, component string")
    )


def _trim_dangling_edges(edges: DataFrame) -> DataFrame:
    """Drop edges whose source has no incoming edges or whose destination has no outgoing edges."""
    nodes_with_incoming = edges.selectExpr("dst AS src").distinct()
    nodes_with_outgoing = edges.selectExpr("src AS dst").distinct()
    trimmed = lookup_join(edges, nodes_with_incoming, ["src"], "left_semi")
    return lookup_join(trimmed, nodes_with_outgoing, ["dst"], "left_semi")


def _find_min_ancestors(edges: DataFrame, seed: int) -> DataFrame:
    """Label each `node` with a `pivot`: its lowest-ranked ancestor, including itself.

    In addition to its edges, each node has one shortcut whose length doubles every iteration
    (pointer jumping), so a chain or cycle is traversed in a logarithmic number of iterations.
    """
    labels = (
        edges.selectExpr("explode(array(src, dst)) AS node")
        .distinct()
        .selectExpr("node", f"struct(xxhash64({seed:d}, node) AS rank, node) AS pivot")
    )
    shortcuts = edges.groupBy("src").agg(
        F.min_by("dst", F.xxhash64("dst")).alias("dst")
    )
    while True:
        shortcuts = staged(shortcuts, "shortcuts")
        all_edges = edges.union(shortcuts).withColumnRenamed("src", "node")
        candidates = lookup_join(all_edges, labels, ["node"]).selectExpr(
            "dst", "pivot", "NULL"
        )
        labels = (
            labels.selectExpr("node", "pivot", "pivot AS before")
            .union(candidates)
            .groupBy("node")
            .agg(
                F.expr("min(pivot) AS pivot"),
                F.expr("min(pivot) < min(before) AS changed"),
            )
            .transform(staged, "pivots")
        )
        if labels.filter("changed").isEmpty():
            return labels.selectExpr("node", "pivot.node AS pivot")
        next_hops = shortcuts.selectExpr("src AS dst", "dst AS beyond")
        shortcuts = lookup_join(shortcuts, next_hops, ["dst"]).selectExpr(
            "src", "beyond AS dst"
        )


def _split_at_pivots(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return the strongly connected components of random pivots and the edges left to search.

    Nodes in a component share the same ancestors and descendants. So an edge whose endpoints differ
    in their upstream or downstream pivot is on no cycle, and a node with the same pivot both ways
    is in that pivot's component. This is the forward-backward method of Fleischer, Hendrickson and
    Pinar ("On identifying strongly connected components in parallel", 2000) with multiple pivots.
    """
    upstream, downstream = run_concurrently(
        edges.sparkSession,
        lambda: _find_min_ancestors(edges, seed),
        lambda: _find_min_ancestors(edges.selectExpr("dst AS src", "src AS dst"), seed),
    )
    node_pivots = upstream.toDF("node", "up").join(
        downstream.toDF("node", "down"), "node"
    )

    # Include a pivot only if its component also contains other nodes.
    non_pivot_members = node_pivots.filter("up = down AND node != up")
    members = non_pivot_members.select("node", "up").union(
        non_pivot_members.select("down", "up").distinct()
    )
    for endpoint in ("src", "dst"):
        endpoint_pivots = node_pivots.selectExpr(
            f"node AS {endpoint}", f"struct(up, down) AS {endpoint}_side"
        )
        edges = lookup_join(edges, endpoint_pivots, [endpoint])
    remaining_edges = edges.filter(
        "src_side = dst_side AND src_side.up != src_side.down"
    )
    return members.toDF("node", "component"), remaining_edges.select("src", "dst")


def strong_components(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Label each `node` on a cycle of two or more nodes with its strongly connected `component`.

    Every cycle lies within one weakly connected component (the `island` column). Those with at most
    `max_task_edges` edges are searched within a task. Larger ones are split using joins, and the
    process repeats on the remaining edges.
    """
    edges = staged(edges.select("src", "dst").filter("src != dst").distinct(), "edges")
    results = []
    for seed in count():
        weak_components = connected_components(edges).selectExpr(
            "node AS src", "component AS island"
        )
        labelled = lookup_join(edges, weak_components, ["src"])
        sizes = labelled.groupBy("island").agg(
            (F.count("*") <= max_task_edges).alias("is_small")
        )
        labelled = staged(lookup_join(labelled, sizes, ["island"]), "islands")
        counts = dict(labelled.groupBy("is_small").count().collect())

        results.append(
            _find_cycles_in_small_components(
                labelled.filter("is_small"), counts.get(True, 0)
            )
        )
        if False not in counts:
            break
        large_component_edges = _trim_dangling_edges(
            labelled.filter("NOT is_small").select("src", "dst")
        )
        members, remaining_edges = _split_at_pivots(
            staged(large_component_edges, "large-islands"), seed
        )
        results.append(members)
        edges = staged(remaining_edges, "edges")
    return reduce(DataFrame.union, results)
