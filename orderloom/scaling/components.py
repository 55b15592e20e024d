"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.scaling.scratch import materialize
from orderloom.scaling.skew import join_lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a `component` label for each `node` linked to another by undirected `edges` (`a`, `b`).

    Each iteration maps every node to the lowest-ranked of itself and its neighbours, then drops
    self-loops. Rehashing the ranks shrinks the graph by a constant factor per iteration, so even a
    long chain takes a logarithmic number of iterations. Each is materialized to shared storage.
    """
    edges = _normalize_edges(edges)
    merge_maps = []
    while not edges.isEmpty():
        merge_map = materialize(_find_merge_targets(edges, len(merge_maps)))
        merge_maps.append(merge_map)
        for endpoint in ("a", "b"):
            edges = join_lookup(edges, merge_map.toDF(endpoint, "target"), endpoint)
            edges = edges.withColumn(endpoint, F.col("target")).select("a", "b")
        edges = _normalize_edges(edges)
    if not merge_maps:
        return edges.toDF("node", "component")

    # Propagate labels from the final contracted graph back to the original nodes.
    labels = merge_maps.pop().toDF("node", "component")
    for merge_map in reversed(merge_maps):
        joined = join_lookup(
            merge_map, labels.toDF("target", "final"), "target", "left"
        )
        component = F.coalesce("final", "target").alias("component")
        labels = materialize(joined.select("node", component))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(ordered.where("a <> b").distinct())


def _find_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-ranked of itself and its neighbours.

    The first iteration ranks by node ID, so a star centred on its lowest ID contracts in one step.
    """
    endpoints = F.array("a", "b")
    neighbours = edges.withColumn("node", F.explode(endpoints)).withColumn(
        "near", F.explode(endpoints)
    )
    rank = F.xxhash64(F.lit(iteration), "near") if iteration else F.col("near")
    return neighbours.groupBy("node").agg(F.min_by("near", rank).alias("target"))
