"""Suggest the untested targets on which each molecule is most likely to be active.

Scores are based on cross-reactivity: among molecules active on one target and tested on another,
the fraction active on both. A molecule's hit probability on a target is the maximum of these rates
over its active targets, with the target's base hit rate as a lower bound. Molecules with the same
results on the same targets share a profile, and suggestions are computed once per profile.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from assaylake.functions.activities import all_present, has_plausible_potency, is_active
from assaylake.operators.joins import (
    repartition_by_row_count,
    lookup_join,
    repartition_for_fan_out,
)
from assaylake.operators.ordered import (
    first_row_per_group,
    top_n_per_group,
    add_row_numbers,
)
from assaylake.operators.overlap import (
    count_shared_molecules,
    compute_profile_weights,
    with_profiles,
)
from assaylake.operators.skew import HotKeys
from assaylake.scratch import Staged

_KEYS = ["profile", "target_id"]

# Profiles of up to this many targets are handled as arrays, and wider ones row by row.
_NARROW_TARGETS = 32


def suggest_targets(
    activities: DataFrame, n: int = 3, min_support: int = 3, prior_weight: float = 5
) -> DataFrame:
    """Return the top ``n`` untested targets for each molecule, ranked by ``hit_chance``.

    ``evidence_target_id`` is the active target the score is based on, or null for the base hit
    rate; ``n_support`` counts the supporting molecules. A link between two targets requires
    ``min_support`` molecules, and rates are smoothed with a prior worth ``prior_weight`` molecules.
    """
    profiled = Staged(
        _aggregate_measured_targets(activities),
        hit_rate=avg(when(all_present("target_id"), col("active").cast("int"))),
    )
    weighted = Staged(compute_profile_weights(profiled.rows))
    outcomes = weighted.rows.filter(all_present("target_id", "active"))
    links = _links(
        outcomes, profiled.stats["hit_rate"] or 0.0, min_support, prior_weight
    )

    is_narrow = col("n_targets") <= _NARROW_TARGETS
    narrow = repartition_by_row_count(
        weighted.rows.filter(is_narrow), ["profile"], weighted.n_rows
    )
    wide = weighted.rows.filter(~is_narrow)
    top_links = _collect_top_links(links, n)
    narrow_suggestions = _select_top_targets(
        _find_narrow_candidates(narrow, top_links, n), n
    )
    wide_suggestions = _select_top_wide_targets(wide, links, top_links, n)
    suggestions = Staged(narrow_suggestions.unionByName(wide_suggestions)).rows
    molecules = profiled.rows.select("molecule_id", "profile").distinct()
    hot_keys = HotKeys(profiled.rows, ["profile"], profiled.n_rows)
    return lookup_join(molecules, suggestions, ["profile"], hot=hot_keys).select(
        "molecule_id",
        "suggestion_rank",
        "target_id",
        "hit_chance",
        "evidence_target_id",
        "n_support",
    )


def _aggregate_measured_targets(activities: DataFrame) -> DataFrame:
    """Aggregate ``active`` (null without a potency) by molecule and target, and add profiles."""
    keys = ["molecule_id", "target_id"]
    active = when(has_plausible_potency(), is_active()).alias("active")
    return with_profiles(
        activities.filter(all_present("molecule_id")).select(*keys, active),
        lambda df: df.groupBy(*keys).agg(F.max("active").alias("active")),
    )


def _links(
    outcomes: DataFrame, hit_rate: float, min_support: int, prior_weight: float
) -> DataFrame:
    """Build links ranked by ``place`` per evidence target. Null evidence gives all base rates."""
    hits = col("active").cast("int")
    n_hits = F.sum(hits * col("weight"))
    n_tested = F.sum("weight")
    base_rates = outcomes.groupBy("target_id").agg(
        ((n_hits + prior_weight * hit_rate) / (n_tested + prior_weight)).alias(
            "hit_chance"
        ),
        n_tested.alias("n_support"),
    )
    actives = outcomes.filter("active")
    targets_differ = col("target_a") != col("target_b")
    pairs = count_shared_molecules(
        actives, outcomes, min_support, targets_differ, n_hits=hits
    )
    pairs = pairs.toDF("evidence_target_id", "target_id", "n_support", "n_hits")
    smoothed_rate = (col("n_hits") + prior_weight * col("hit_chance")) / (
        col("n_support") + prior_weight
    )
    informative_links = (
        lookup_join(pairs, base_rates.drop("n_support"), ["target_id"])
        .filter(smoothed_rate > col("hit_chance"))
        .select(
            "evidence_target_id",
            "target_id",
            "n_support",
            smoothed_rate.alias("hit_chance"),
        )
    )
    links = informative_links.unionByName(base_rates, allowMissingColumns=True)
    with_sort_key = links.withColumn("doubt", -col("hit_chance"))
    ranked = add_row_numbers(
        with_sort_key, ["evidence_target_id"], ["doubt", "target_id"], "place"
    )
    return Staged(ranked.drop("doubt")).rows


def _collect_top_links(links: DataFrame, n: int) -> DataFrame:
    """Collect each evidence target's top links into an array long enough for any narrow profile."""
    link = struct("place", "target_id", "hit_chance", "n_support")
    grouped = links.filter(col("place") <= _NARROW_TARGETS + n).groupBy(
        "evidence_target_id"
    )
    return Staged(grouped.agg(sort_array(collect_list(link)).alias("head"))).rows


def _select_top_targets(untested: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` targets per profile, keeping the highest-scoring link for each."""
    order_by = [desc("hit_chance"), "target_id", "evidence_target_id"]
    links = untested.select(*_KEYS, "hit_chance", "evidence_target_id", "n_support")
    best_links = first_row_per_group(links, _KEYS, order_by)
    return top_n_per_group(best_links, ["profile"], order_by, n, "suggestion_rank")


def _find_narrow_candidates(
    narrow: DataFrame, top_links: DataFrame, n: int
) -> DataFrame:
    """Return each narrow profile's top ``n`` untested links per active target and by base rate.

    Any lower-ranked link has ``n`` better candidates ahead of it. Tested targets are filtered
    inside the top-links array, so the row count is linear, not quadratic, in a profile's targets.
    """
    evidence_key = ["evidence_target_id"]
    active_target = when(col("active"), col("target_id"))
    profiles = narrow.groupBy("profile").agg(
        collect_list("target_id").alias("tested"),
        collect_list(active_target).alias("hits"),
    )
    evidence_ids = array_append(
        "hits", lit(None).cast(narrow.schema["target_id"].dataType)
    )
    evidence = profiles.select(
        "profile", "tested", explode(evidence_ids).alias(*evidence_key)
    )

    def is_untested(link: Column) -> Column:
        return ~array_contains("tested", link["target_id"])

    untested = F.filter(F.slice("head", 1, array_size("tested") + n), is_untested)
    joined = lookup_join(evidence, top_links, evidence_key, null_safe=True)
    return joined.select("profile", *evidence_key, inline(F.slice(untested, 1, n)))


def _select_top_wide_targets(
    wide: DataFrame, links: DataFrame, top_links: DataFrame, n: int
) -> DataFrame:
    """Return the top ``n`` targets for wide profiles, whose top links may all be tested already.

    A first pass over ``top_links`` sets a threshold: the score of the ``n``-th best target. A list
    is scanned further only if its last top link meets that threshold. A molecule tested on t
    targets has ``n`` untested ones among any list's first ``n + t`` links, so the rest are pruned.
    """

    def select_top_untested(candidates: DataFrame) -> DataFrame:
        return _select_top_targets(candidates.join(wide, _KEYS, "left_anti"), n)

    evidence_key = ["evidence_target_id"]
    profile_cols = ["profile", (col("n_targets") + n).alias("depth")]
    hits = wide.filter(col("active") & all_present("target_id"))
    evidence = hits.select(
        *profile_cols, col("target_id").alias(*evidence_key)
    ).unionByName(wide.select(*profile_cols).distinct(), allowMissingColumns=True)
    hot_keys = HotKeys(evidence, evidence_key)
    joined = lookup_join(
        evidence, top_links, evidence_key, null_safe=True, hot=hot_keys
    )
    first_pass = Staged(
        select_top_untested(joined.select("profile", *evidence_key, inline("head")))
    ).rows

    thresholds = first_pass.filter(col("suggestion_rank") == n).select(
        "profile", "hit_chance"
    )
    last_link = col("last")
    threshold = coalesce("floor", lit(0.0))
    last_links = joined.withColumn("last", element_at("head", -1)).drop("head")
    with_threshold = last_links.join(
        thresholds.toDF("profile", "floor"), "profile", "left"
    )
    link_counts = links.groupBy(*evidence_key).agg(F.max("place").alias("length"))
    lists_to_scan = lookup_join(
        with_threshold, link_counts, evidence_key, null_safe=True, hot=hot_keys
    ).filter(
        (last_link["hit_chance"] >= threshold) & (last_link["place"] < col("length"))
    )
    lookup_keys = repartition_for_fan_out(
        lists_to_scan, ["profile", *evidence_key]
    ).select(
        "profile",
        *evidence_key,
        threshold.alias("floor"),
        explode(sequence(last_link["place"] + 1, least("depth", "length"))).alias(
            "place"
        ),
    )
    tail_links = lookup_join(
        lookup_keys, links, [*evidence_key, "place"], null_safe=True, hot=hot_keys
    )
    second_pass = tail_links.filter(col("hit_chance") >= col("floor"))
    return select_top_untested(
        second_pass.unionByName(first_pass, allowMissingColumns=True)
    )
