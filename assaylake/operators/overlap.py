"""Exact molecule overlap between targets, using prefix filtering to avoid all-pairs joins.

A control molecule may be active on nearly every target. Pairing its targets would be quadratic
work for pairs that mostly share nothing else. But two sets that share ``m`` molecules also share
one that is not among the ``m - 1`` most frequent of the first. So only the rarer molecules
generate candidate pairs, and the frequent ones are then looked up for those candidates only.

Molecules with the same results on the same targets share a *profile*, which is joined once and
weighted by its molecule count.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    lit,
    md5,
    unhex,
    xxhash64,
)

from assaylake.functions.activities import all_present, is_active
from assaylake.operators.group_totals import with_group_totals
from assaylake.operators.joins import blocked_join, lookup_join
from assaylake.operators.ordered import top_n_per_group
from assaylake.operators.skew import HotKeys
from assaylake.scratch import Staged

_MEMBERSHIP_KEYS = ["target_id", "molecule_id"]
_TARGET_PAIR_KEYS = ["target_a", "target_b"]


def compute_target_overlap(activities: DataFrame, min_shared: int = 3) -> DataFrame:
    """Compute Jaccard similarity for targets sharing at least ``min_shared`` active molecules."""
    hits = activities.filter(is_active() & all_present(*_MEMBERSHIP_KEYS)).select(
        *_MEMBERSHIP_KEYS
    )
    active_profiles = Staged(
        compute_profile_weights(with_profiles(hits, lambda df: df.distinct()))
    ).rows
    pairs = count_shared_molecules(
        active_profiles, active_profiles, min_shared, col("target_a") < col("target_b")
    )
    active_counts = Staged(
        active_profiles.groupBy("target_id").agg(F.sum("weight").alias("n_active"))
    ).rows
    joined_df = pairs
    for target_column, count_column in zip(_TARGET_PAIR_KEYS, ("n_a", "n_b")):
        joined_df = lookup_join(
            joined_df,
            active_counts.toDF(target_column, count_column),
            [target_column],
            hot=HotKeys(pairs, [target_column]),
        )
    union_size = col("n_a") + col("n_b") - col("n_shared")
    return joined_df.withColumn("jaccard", col("n_shared") / union_size)


def with_profiles(
    results: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return one row per molecule and target, with the molecule's ``n_targets`` and ``profile``.

    The profile is an order-independent 128-bit digest of the molecule's rows.
    """
    value_columns = [name for name in results.columns if name != "molecule_id"]
    hash_halves = {
        f"_half_{n}": bit_xor(xxhash64(lit(n), *value_columns)) for n in range(2)
    }
    aggregates = {"n_targets": count("target_id"), **hash_halves}
    with_totals_df = with_group_totals(
        results, ["molecule_id"], aggregates, deduplicate
    )
    return with_totals_df.withColumn(
        "profile", unhex(md5(concat_ws(",", *aggregates)))
    ).drop(*hash_halves)


def compute_profile_weights(profiles: DataFrame) -> DataFrame:
    """Deduplicate each profile's rows and add its molecule count as ``weight``."""
    return profiles.groupBy(*profiles.drop("molecule_id").columns).agg(
        count("*").alias("weight")
    )


def count_shared_molecules(
    left: DataFrame,
    right: DataFrame,
    min_shared: int,
    pair_filter: Column,
    **sum_exprs: Column,
) -> DataFrame:
    """Return ``(target_a, target_b, n_shared)`` for pairs sharing ``min_shared`` or more molecules.

    ``left`` and ``right`` hold the profiles for ``target_a`` and ``target_b``, as returned by
    ``compute_profile_weights``. Both are read several times. Pairs must satisfy ``pair_filter``.
    ``sum_exprs`` are expressions on ``right`` to sum over the shared molecules.
    """
    sum_exprs = {
        name: value * col("weight")
        for name, value in {"n_shared": 1, **sum_exprs}.items()
    }
    is_multi_target = col("n_targets") > 1
    right = right.filter(is_multi_target).withColumnRenamed("target_id", "target_b")
    left = left.filter(is_multi_target).select(
        col("target_id").alias("target_a"), "profile", "n_targets", "weight"
    )
    low_weight_df = left.filter(col("weight") < min_shared)
    frequency_order = [desc("n_targets"), "profile"]
    top_profiles = top_n_per_group(
        low_weight_df, ["target_a"], frequency_order, min_shared - 1, "place"
    )
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("target_a").orderBy("place")
    )
    top_profiles = top_profiles.withColumn("spared", cumulative_weight).filter(
        col("spared") < min_shared
    )
    with Staged(top_profiles.select("target_a", "profile", "place")) as frequent_left:
        rare_profiles = left.drop("weight").join(
            frequent_left.rows, ["target_a", "profile"], "left_anti"
        )
        matches = blocked_join(
            rare_profiles, right, "profile", "n_targets", "target_a"
        ).filter(pair_filter)
        partial_sums = matches.groupBy(*_TARGET_PAIR_KEYS).agg(
            *(F.sum(sum_exprs[name]).alias(name) for name in sum_exprs)
        )
        frequent_profiles = frequent_left.rows.select("profile").distinct()
        weighted_df = right.withColumns(sum_exprs).select(
            "target_b", "profile", *sum_exprs
        )
        with (
            Staged(partial_sums) as candidates,
            Staged(
                lookup_join(weighted_df, frequent_profiles, ["profile"], "left_semi")
            ) as frequent_right,
        ):
            pairs = _add_frequent_profile_counts(
                candidates.rows, frequent_left.rows, frequent_right.rows, min_shared
            )
            return Staged(pairs).rows


def _add_frequent_profile_counts(
    candidates: DataFrame,
    frequent_left: DataFrame,
    frequent_right: DataFrame,
    min_shared: int,
) -> DataFrame:
    """Add frequent profiles to the candidate pairs' sums and keep pairs that reach ``min_shared``.

    Each frequent profile of ``target_a`` is looked up in turn among those of ``target_b``, so a
    pair stays one row and needs no re-aggregation. Their total weight is below ``min_shared``, so
    a pair with at most ``n`` shared molecules after ``n`` lookups can be pruned.
    """
    sum_columns = candidates.drop(*_TARGET_PAIR_KEYS).columns
    frequent_right = frequent_right.withColumnsRenamed(
        {name: f"more_{name}" for name in sum_columns}
    )
    updated_sums = {
        name: coalesce(col(name) + col(f"more_{name}"), name, f"more_{name}")
        for name in sum_columns
    }
    hot_a, hot_b = (
        HotKeys(candidates, [target_column]) for target_column in _TARGET_PAIR_KEYS
    )
    pairs = candidates
    for rank in range(1, min_shared):
        profiles = frequent_left.filter(col("place") == rank).drop("place")
        probe_df = lookup_join(pairs, profiles, ["target_a"], "left", hot=hot_a)
        joined_df = lookup_join(
            probe_df, frequent_right, ["target_b", "profile"], "left", hot=hot_b
        )
        pairs = (
            joined_df.withColumns(updated_sums)
            .select(*candidates.columns)
            .filter(col("n_shared") > rank)
        )
    return pairs
