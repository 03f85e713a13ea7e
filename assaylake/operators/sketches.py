"""Approximate aggregates using bounded-size sketches, built before the shuffle and then merged."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from assaylake.functions.numbers import is_finite

JOIN_KEYS = ("molecule_id", "target_id", "assay_id", "document_id")
DEFAULT_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_HLL_PRECISION = 14

_MAX_TRACKED_ITEMS = 10_000
_MERGE_GROUPS = 512


def molecule_sketches(activities: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of molecule ids for each target."""
    # Hash the ids first because the sketch ignores empty strings.
    molecule_hash = when(col("molecule_id").isNotNull(), xxhash64("molecule_id"))
    return activities.groupBy("target_id").agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(molecule_hash, _HLL_PRECISION).alias("molecules"),
    )


def merge_sketches(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge the ``molecule_sketches`` of two loads without rescanning either load."""
    return (
        existing.unionByName(incoming)
        .groupBy("target_id")
        .agg(*_sketch_merge_aggregates())
    )


def estimate_distinct_molecules(sketches: DataFrame) -> DataFrame:
    """Estimate distinct molecule counts per target and overall (``total_level`` 'all')."""
    per_target = sketches.withColumn("total_level", lit("target"))
    overall = sketches.agg(*_sketch_merge_aggregates(), lit("all").alias("total_level"))
    # An unmerged sketch's estimate depends on insertion order. Merging the sketch with
    # itself makes the estimate depend only on the set of molecules.
    estimate = hll_sketch_estimate(hll_union("molecules", "molecules"))
    return per_target.unionByName(overall, allowMissingColumns=True).select(
        "total_level", "target_id", "n_rows", estimate.alias("approx_molecules")
    )


def estimate_value_quantiles(
    activities: DataFrame,
    quantiles: Mapping[str, float] = DEFAULT_QUANTILES,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate quantiles of finite values per type and units, with rank error <= 1/``accuracy``."""
    keys = ["standard_type", "standard_units"]
    percentiles = percentile_approx(
        "standard_value", list(quantiles.values()), accuracy
    )
    return (
        activities.filter(is_finite(col("standard_value")))
        .groupBy(*keys)
        .agg(
            count("*").alias("n_values"),
            *(percentiles[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str] = JOIN_KEYS, min_share: float = 0.004
) -> DataFrame:
    """Find the values, including null, estimated to occur in at least ``min_share`` of the rows.

    Counts come from frequent-items sketches, with an error of at most 0.0003 times the row count.
    Sketches are merged in two stages, so that no task receives one from every input task.
    """
    if not 10 / _MAX_TRACKED_ITEMS <= min_share <= 1:
        raise ValueError(f"min_share must be between {10 / _MAX_TRACKED_ITEMS} and 1")
    max_tracked = lit(_MAX_TRACKED_ITEMS)
    unpivoted = df.select(
        (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        *(col(name).cast("string") for name in columns),
    ).unpivot("merge_group", list(columns), "column_name", "key_value")
    partial = unpivoted.groupBy("column_name", "merge_group").agg(
        count("*").alias("n_rows"),
        call_function("approx_top_k_accumulate", col("key_value"), max_tracked).alias(
            "sketch"
        ),
    )
    merged = partial.groupBy("column_name").agg(
        F.sum("n_rows").alias("n_rows"),
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
    )
    # At most 1 / min_share values can reach the threshold; double that to allow for sketch error.
    k = lit(math.ceil(2 / min_share))
    top_k = call_function("approx_top_k_estimate", col("sketch"), k)
    return (
        merged.select(
            "column_name", "n_rows", inline(top_k).alias("key_value", "approx_rows")
        )
        .filter(col("approx_rows") >= min_share * col("n_rows"))
        .drop("n_rows")
    )


def _sketch_merge_aggregates() -> list[Column]:
    return [
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        hll_union_agg("molecules").alias("molecules"),
    ]
