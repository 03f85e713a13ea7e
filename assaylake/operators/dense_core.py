"""Find the bipartite k-core: the molecules and assays with enough measurements to be compared."""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, explode, lit, when

from assaylake.operators.group_totals import with_group_totals
from assaylake.operators.joins import MAX_BROADCAST_KEYS, equi_join, lookup_join
from assaylake.operators.peeling import peel_locally
from assaylake.operators.potency import filter_valid_potency
from assaylake.operators.skew import MAX_TASKS, HotKeys, get_hot_key_threshold
from assaylake.scratch import Staged

_NODE_KEYS = ["is_assay", "node"]
_LAYERS_PER_ITERATION = 3


def dense_core(
    activities: DataFrame, min_assays: int = 3, min_molecules: int = 5
) -> DataFrame:
    """Return the largest set of molecule-assay pairs in which every node meets its minimum degree.

    Low-degree nodes are peeled until none remain, alternating between two phases. Global peeling
    subtracts their edges from a degree table, which is cheap but advances one layer at a time.
    Local peeling then cascades removals within each range partition of assays, so a long chain
    does not need one iteration per edge.
    """
    peel_partition = partial(
        peel_locally, min_assays=min_assays, min_molecules=min_molecules
    )
    pairs = Staged(_get_initial_pairs(activities, min_assays))
    while True:
        core, has_converged = _peel_layers(pairs, min_assays, min_molecules)
        if has_converged:
            return core
        with pairs as previous:
            n_partitions = min(
                math.ceil(previous.n_rows / get_hot_key_threshold(core.sparkSession)),
                MAX_TASKS,
            )
            partitioned = core.repartitionByRange(
                n_partitions, "assay_id", "molecule_id"
            )
            remaining = partitioned.sortWithinPartitions("assay_id").mapInArrow(
                peel_partition, previous.rows.schema
            )
            pairs = Staged(remaining)


def _peel_layers(
    staged: Staged, min_assays: int, min_molecules: int
) -> tuple[DataFrame, bool]:
    """Peel a few layers and return the remaining pairs with node degrees and a convergence flag."""
    pairs = staged.rows
    edges = _to_bidirectional_edges(pairs)
    hot_nodes = HotKeys(edges, _NODE_KEYS, staged.n_rows)

    is_low_degree = col("partners") < when(col("is_assay"), min_molecules).otherwise(
        min_assays
    )
    pairs_to_peel = F.sum(when(is_low_degree, col("count")))
    degrees = edges.groupBy(*_NODE_KEYS).count().withColumn("partners", col("count"))
    nodes = Staged(degrees, pairs_to_peel=pairs_to_peel)
    for _ in range(_LAYERS_PER_ITERATION):
        if not (n_pairs := nodes.stats["pairs_to_peel"]):
            break
        with nodes as previous:
            pruned, retained = previous.rows.filter(
                is_low_degree
            ), previous.rows.filter(~is_low_degree)
            nodes = Staged(
                _peel(edges, hot_nodes, pruned, retained, n_pairs),
                pairs_to_peel=pairs_to_peel,
            )

    core = pairs
    for is_assay, key, degree_col in (
        (False, "molecule_id", "molecule_assays"),
        (True, "assay_id", "assay_molecules"),
    ):
        degree_lookup = nodes.rows.filter(col("is_assay") == is_assay).select(
            "node", "partners"
        )
        hot_keys = HotKeys(pairs, [key], staged.n_rows)
        core = lookup_join(
            core, degree_lookup.toDF(key, degree_col), [key], hot=hot_keys
        )
    return core, not nodes.stats["pairs_to_peel"]


def _get_initial_pairs(activities: DataFrame, min_assays: int) -> DataFrame:
    """Return distinct pairs, pre-filtering the many molecules already below ``min_assays``."""
    id_cols = ["molecule_id", "assay_id"]
    with_counts = with_group_totals(
        filter_valid_potency(activities, *id_cols).select(*id_cols),
        ["molecule_id"],
        {"n_assays": count("*")},
        lambda df: df.distinct(),
    )
    return with_counts.filter(col("n_assays") >= min_assays).select(*id_cols)


def _to_bidirectional_edges(pairs: DataFrame) -> DataFrame:
    """Explode each pair into two ``(is_assay, node, partner)`` edges, one per direction."""
    is_assay = col("is_assay")
    molecule = col("molecule_id")
    assay = col("assay_id")
    return pairs.withColumn("is_assay", explode(lit([False, True]))).select(
        is_assay,
        when(is_assay, assay).otherwise(molecule).alias("node"),
        when(is_assay, molecule).otherwise(assay).alias("partner"),
    )


def _peel(
    edges: DataFrame,
    hot_nodes: HotKeys,
    pruned: DataFrame,
    retained: DataFrame,
    n_pairs: int,
) -> DataFrame:
    """Update ``retained`` node degrees after removing the ``n_pairs`` edges of ``pruned`` nodes."""
    can_broadcast = n_pairs <= MAX_BROADCAST_KEYS
    if can_broadcast:
        removed_edges = equi_join(
            edges, broadcast(pruned.select(*_NODE_KEYS)), _NODE_KEYS, "left_semi"
        )
    else:
        removed_edges = lookup_join(
            edges, pruned.select(*_NODE_KEYS), _NODE_KEYS, "left_semi", hot=hot_nodes
        )
    decrements = (
        removed_edges.groupBy(~col("is_assay"), "partner")
        .count()
        .toDF(*_NODE_KEYS, "lost")
    )
    joined = equi_join(
        retained,
        broadcast(decrements) if can_broadcast else decrements,
        _NODE_KEYS,
        "left",
    )
    new_degree = col("partners") - coalesce("lost", lit(0))
    return joined.withColumn("partners", new_degree).drop("lost")
