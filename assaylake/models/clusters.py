"""Cluster targets by the distribution of their measurements across four potency bands."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    lit,
    posexplode,
    transform,
)

from assaylake.operators.potency import filter_valid_potency
from assaylake.scratch import Staged
from assaylake.sources.datasets import save_parquet

# Inclusive lower and exclusive upper potency bound of each band.
BANDS = {
    "weak_share": (-math.inf, 5),
    "moderate_share": (5, 6),
    "active_share": (6, 7),
    "potent_share": (7, math.inf),
}

_PROFILES_PER_TASK = 500_000
_MIN_TASKS = 4


def build_potency_profiles(activities: DataFrame, min_rows: int = 10) -> DataFrame:
    """Compute the share of each band for targets with at least ``min_rows`` valid potencies."""
    potency = col("potency_value")
    shares = [
        (count_if((potency >= low) & (potency < high)) / count("*")).alias(name)
        for name, (low, high) in BANDS.items()
    ]
    by_target = filter_valid_potency(activities, "target_id").groupBy("target_id")
    return by_target.agg(count("*").alias("n_rows"), *shares).filter(
        col("n_rows") >= min_rows
    )


def cluster_profiles(
    profiles: DataFrame, output_dir: str, k: int = 8, seed: int = 0
) -> DataFrame:
    """Assign ``cluster_no`` with k-means and overwrite ``centres`` under ``output_dir``.

    Clusters are numbered by increasing potency, from the least to the most tractable targets.
    """
    staged = Staged(profiles)
    centres = _fit_centres(staged.rows, staged.n_rows, k, seed) if staged.n_rows else []
    centres_col = lit(centres).cast("array<array<double>>")

    centres_df = profiles.sparkSession.range(1).select(
        posexplode(centres_col).alias("cluster_no", "at")
    )
    shares = [col("at")[i].alias(name) for i, name in enumerate(BANDS)]
    save_parquet(centres_df.select("cluster_no", *shares), f"{output_dir}/centres")

    distances = transform(centres_col, _squared_distance)
    nearest = array_position(distances, array_min(distances)) - 1
    return staged.rows.withColumn("cluster_no", nearest.cast("int"))


def _fit_centres(
    profiles: DataFrame, n_profiles: int, k: int, seed: int
) -> list[list[float]]:
    # K-means initialisation samples per partition, so make partitioning depend only on the data.
    n_tasks = max(_MIN_TASKS, math.ceil(n_profiles / _PROFILES_PER_TASK))
    partitioned = profiles.repartition(n_tasks, "target_id").sortWithinPartitions(
        "target_id"
    )
    features = partitioned.select(array_to_vector(array(*BANDS)).alias("features"))
    model = KMeans(k=k, seed=seed, tol=1e-3).fit(features)
    centres = [centre.round(9).tolist() for centre in model.clusterCenters()]
    return sorted(
        centres, key=lambda shares: sum(band * x for band, x in enumerate(shares))
    )


def _squared_distance(centre: Column) -> Column:
    return sum((col(name) - centre[i]) ** 2 for i, name in enumerate(BANDS))
