"""Connected components of a graph given as an edge list."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from assaylake.operators.joins import lookup_join
from assaylake.operators.skew import HotKeys, get_hot_key_threshold
from assaylake.operators.union_find import lowest_reachable
from assaylake.scratch import Staged

_EDGE_COLUMNS = ("node", "neighbour")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every non-isolated node in ``(node, neighbour)`` edges.

    Each component is labelled with one of its nodes. Each iteration merges every node into the
    lowest-hash node reachable within any one partition, which considers at least its neighbours.
    This contracts the graph by a constant factor regardless of topology, so even a long chain takes
    a logarithmic number of progressively smaller iterations (Boegeholz, Brand and Todor,
    "In-database connected component analysis", 2020).
    """
    graph = Staged(_to_undirected(edges))
    merges: list[Staged] = []
    while graph.n_rows:
        with graph as current:
            merges.append(Staged(_choose_merge_targets(current, seed=len(merges))))
            graph = Staged(_contract_edges(current, merges[-1]))

    labels = merges.pop() if merges else graph
    while merges:
        with labels as later, merges.pop() as earlier:
            labels = Staged(_compose_merges(earlier, later))
    return labels.rows.toDF("node", "component")


def _to_undirected(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("node") != col("neighbour"))
    return (
        non_loop_edges.select(least(*_EDGE_COLUMNS), greatest(*_EDGE_COLUMNS))
        .toDF(*_EDGE_COLUMNS)
        .distinct()
    )


def _choose_merge_targets(graph: Staged, seed: int) -> DataFrame:
    """Return ``(node, into)``. Any edge partitioning works, so high-degree nodes cause no skew."""

    def hash_rank(column: str) -> Column:
        return xxhash64(lit(seed), column).alias(f"{column}_rank")

    n_partitions = math.ceil(
        graph.n_rows / get_hot_key_threshold(graph.rows.sparkSession)
    )
    ranked = graph.rows.coalesce(n_partitions).select(
        *_EDGE_COLUMNS, *map(hash_rank, _EDGE_COLUMNS)
    )
    candidates = ranked.mapInArrow(
        lowest_reachable, graph.rows.toDF("node", "into").schema
    )
    return candidates.groupBy("node").agg(
        min_by("into", hash_rank("into")).alias("into")
    )


def _contract_edges(edges: Staged, merges: Staged) -> DataFrame:
    remapped = edges.rows
    for endpoint in _EDGE_COLUMNS:
        targets = merges.rows.toDF(endpoint, f"new_{endpoint}")
        hot_keys = HotKeys(edges.rows, [endpoint], edges.n_rows)
        remapped = lookup_join(
            remapped, targets, [endpoint], hot=hot_keys, lookup_rows=merges.n_rows
        )
    return _to_undirected(
        remapped.select("new_node", "new_neighbour").toDF(*_EDGE_COLUMNS)
    )


def _compose_merges(earlier: Staged, later: Staged) -> DataFrame:
    """Map each node from an earlier iteration to its final target after the later merges."""
    hot_keys = HotKeys(earlier.rows, ["into"], earlier.n_rows)
    targets = later.rows.toDF("into", "onward")
    joined = lookup_join(
        earlier.rows, targets, ["into"], "left", hot=hot_keys, lookup_rows=later.n_rows
    )
    return joined.select("node", coalesce("onward", "into").alias("into"))
