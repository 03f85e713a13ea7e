"""Assign a canonical id to each connected component of near duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from assaylake.operators.components import connected_components
from assaylake.operators.joins import equi_join, lookup_join
from assaylake.operators.skew import HotKeys
from assaylake.scratch import Staged


def with_component_min(nodes: DataFrame, links: DataFrame, value_col: str) -> DataFrame:
    """Add a ``least`` column with the minimum ``value_col`` in each node's connected component.

    ``nodes`` has one row per ``node``, and ``links`` has ``(node, neighbour)`` rows. Isolated nodes
    keep their own value. A component is never gathered into one partition: its minimum is partially
    aggregated before the shuffle and attached with a salted join.
    """
    values_df = nodes.select("node", value_col).hint("merge")
    linked = Staged(equi_join(connected_components(links), values_df, ["node"]))
    min_df = Staged(
        linked.rows.groupBy("component").agg(F.min(value_col).alias("least"))
    ).rows
    hot_keys = HotKeys(linked.rows, ["component"], linked.n_rows)
    labelled_df = lookup_join(
        linked.rows, min_df, ["component"], hot=hot_keys, lookup_rows=linked.n_rows
    )
    joined_df = equi_join(
        nodes, labelled_df.select("node", "least").hint("merge"), ["node"], "left"
    )
    return joined_df.withColumn("least", coalesce("least", value_col))
