"""Algorithms on bipartite node-hub graphs, such as customers linked by shared phone numbers.

The input is always the distinct (node, hub) pairs. Nodes that share a hub are never joined pairwise,
so the row count is linear in hub size rather than quadratic. Every iteration is written to the shared
checkpoint folder, which truncates lineage and limits recomputation after executor loss to one iteration.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators.joins import is_small, push_down_key_filter
from duebook.operators.skew import salted_join, with_group_aggregates
from duebook.sources.scratch import create_scratch_folder, stage

_EDGE_DIRECTIONS = (("node", "hub"), ("hub", "node"))


def filter_shared_links(pairs: DataFrame) -> DataFrame:
    """Filter distinct (``node``, ``hub``) pairs to shared hubs, adding each hub's minimum node as ``least``."""
    links = with_group_aggregates(
        pairs, "hub", "node", F.min("node").alias("least"), F.count("*").alias("nodes")
    )
    return links.filter(F.col("nodes") > 1).drop("nodes")


def connected_components(links: DataFrame) -> DataFrame:
    """Return each linked ``node`` with the minimum node of its component as ``root``.

    Each node is first assigned a leader, the minimum node across its hubs. Only edges between leaders
    are iterated on, which keeps the many nodes of a large hub out of the loop.
    """
    labelled_links = stage(
        with_group_aggregates(
            links, "node", "hub", F.min("least").alias("leader")
        ).drop("hub")
    )
    is_leader_edge = F.col("least") != F.col("leader")
    roots = _contract_to_stars(
        labelled_links.filter(is_leader_edge)
        .select("least", "leader")
        .toDF("node", "root")
    ).toDF("leader", "root")
    members = labelled_links.filter(~is_leader_edge).select("node", "leader")
    joined_df = salted_join(
        members.distinct(), roots, ["leader"], "left", keys_from=members
    )
    return joined_df.select("node", F.coalesce("root", "leader").alias("root"))


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the minimum node of its component."""
    src, dst = map(F.col, edges.columns)
    directed_edges = stage(
        edges.select(
            F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
        )
    )
    return (
        directed_edges
        if directed_edges.isEmpty()
        else _contract_to_stars(directed_edges.filter(F.col("node") != F.col("root")))
    )


def nearest_sources(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` (the smallest on ties) and distance in ``hops``.

    This is a multi-source breadth-first search, with sources at 0 hops. The links are staged twice, sorted by node
    and by hub. Each iteration looks up only the frontier and writes only newly visited nodes.
    """
    folder = create_scratch_folder(links.sparkSession)
    sorted_links = {
        src: stage(links.select("node", "hub").orderBy(src, dst), folder / src)
        for src, dst in _EDGE_DIRECTIONS
    }

    def propagate(labels: DataFrame, src: str, dst: str) -> DataFrame:
        edges = push_down_key_filter(sorted_links[src], labels, src)
        joined_df = (
            edges.join(F.broadcast(labels), src)
            if is_small(labels)
            else salted_join(edges, labels, [src])
        )
        return joined_df.groupBy(dst).agg(F.min("source").alias("source"))

    prev_frontier = frontier = stage(
        sources.select("node", F.col("node").alias("source")), folder / "reached/hops=0"
    )
    for hops in count(1):
        if frontier.isEmpty():
            visited = links.sparkSession.read.schema(frontier.schema).parquet(
                (folder / "reached").pattern
            )
            return visited.select("node", "hops", "source")
        neighbours = propagate(
            stage(propagate(frontier, "node", "hub"), folder / f"hubs-{hops}"),
            "hub",
            "node",
        )
        # The graph is undirected, so any visited neighbour is in one of the last two frontiers.
        unvisited = neighbours.join(
            prev_frontier.union(frontier).toDF("node", "known"), "node", "left"
        ).filter("known IS NULL")
        prev_frontier = frontier
        frontier = stage(unvisited.drop("known"), folder / f"reached/hops={hops}")


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewire edges from a ``node`` to a smaller ``root`` until all point to their component's minimum node.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so the number of iterations is logarithmic in path length.
    """
    folder = create_scratch_folder(edges.sparkSession)
    for iteration in count(1):
        rewired_edges = (
            _small_star(_large_star(edges))
            .groupBy("node", "root")
            .agg(F.bool_or("moved").alias("moved"))
        )
        edges = stage(rewired_edges, folder / f"pass-{iteration}")
        if not edges.filter("moved").count():
            return edges.drop("moved")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    centre = F.col("centre")
    neighbour = F.col("neighbour")
    min_neighbour = F.col("least")
    symmetric_edges = edges.select(
        F.stack(F.lit(2), "node", "root", "root", "node").alias("centre", "neighbour")
    )
    return (
        with_group_aggregates(
            symmetric_edges, "centre", "neighbour", F.min(neighbour).alias("least")
        )
        .filter(neighbour > centre)
        .select(
            neighbour.alias("node"),
            F.least(centre, min_neighbour).alias("root"),
            (min_neighbour < centre).alias("moved"),
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    needs_rewiring = F.col("root") != F.col("least")
    return with_group_aggregates(
        edges, "node", "root", F.min("root").alias("least")
    ).select(
        F.when(needs_rewiring, F.col("root")).otherwise(F.col("node")).alias("node"),
        F.col("least").alias("root"),
        (F.col("moved") | needs_rewiring).alias("moved"),
    )
