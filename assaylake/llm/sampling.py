"""Collect bounded samples for model training."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from assaylake.operators.joins import broadcast_join
from assaylake.scratch import Staged


def collect_training_sample(
    df: DataFrame,
    max_rows: int,
    balance: str | None = None,
    columns: Sequence[Column | str] = (),
) -> pa.Table:
    """Collect up to ``max_rows`` distinct rows. Partitioning does not affect content or order.

    The rows with the lowest hashes are selected, so duplicates do not increase a row's chance of
    being sampled, and only hashes are shuffled for selection. If ``balance`` names a column, its
    classes get roughly equal shares, as far as their row counts allow. If ``columns`` is given,
    only those columns are collected.
    """
    ranked = df.withColumn("_rank", xxhash64(*df.columns))
    if balance is None:
        ranks = ranked.select("_rank").distinct().orderBy("_rank")
    else:
        class_hashes = Staged(ranked.select(balance, "_rank").distinct()).rows
        with_counts = broadcast_join(
            class_hashes, class_hashes.groupBy(balance).count(), [balance]
        )
        # Hashes are uniform, so this estimates a row's rank in its class without a per-class sort.
        estimated_rank = (col("_rank") / 2.0**64 + 0.5) * col("count")
        ranks = with_counts.orderBy(estimated_rank, "_rank")
    sampled = ranked.join(
        broadcast(ranks.limit(max_rows).select("_rank")), "_rank", "left_semi"
    )
    deduped = sampled.select("_rank", *(columns or df.columns)).dropDuplicates(
        ["_rank"]
    )
    return deduped.toArrow().sort_by("_rank").drop_columns("_rank")
