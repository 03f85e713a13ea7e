"""Find assays with similar molecule sets using a set similarity join with prefix filtering.

Each assay's molecules are sorted by global frequency, rarest first. Two sets can only be similar
if their prefixes overlap, so control molecules, which sort last, generate no candidate pairs
(Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008).
Unlike hashing schemes, this has no false negatives. Large sets are never collected into one row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    bit_xor,
    col,
    collect_list,
    concat_ws,
    count,
    greatest,
    least,
    lit,
    md5,
    struct,
    unhex,
    when,
    xxhash64,
)

from assaylake.functions.activities import all_present
from assaylake.operators.group_totals import with_group_totals
from assaylake.operators.joins import (
    blocked_join,
    fan_out_join,
    repartition_by_row_count,
    salted_join,
)
from assaylake.operators.ordered import add_row_numbers
from assaylake.operators.skew import HotKeys
from assaylake.scratch import Staged

# Filter tolerance, so that floating-point error never prunes a true match.
_EPSILON = 1e-9

# Sets of up to this many molecules are compared as arrays; larger sets are compared with a join.
_ARRAY_MOLECULES = 1000


def find_similar_assays(
    activities: DataFrame, min_jaccard: float = 0.7, min_molecules: int = 10
) -> DataFrame:
    """Return ``(assay_a, assay_b, n_shared, jaccard)`` for all pairs at or above ``min_jaccard``.

    Molecule sets are deduplicated first, so a set shared by many assays is compared only once.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard must be above 0 and at most 1")
    with Staged(_build_molecule_sets(activities, min_molecules)) as members:
        assays = Staged(members.rows.drop("molecule_id").distinct()).rows
        tokens = Staged(_filter_shared_molecules(members.rows))

    candidates = _candidates(tokens, min_jaccard - _EPSILON)
    similar_pairs = _score_candidates(candidates, tokens).filter(
        col("jaccard") >= min_jaccard
    )
    duplicate_sets = assays.groupBy("set_id", "size").count().filter(col("count") > 1)
    self_pairs = duplicate_sets.select("set_id", "set_id", "size", lit(1.0)).toDF(
        *similar_pairs.columns
    )
    return _expand_to_assay_pairs(similar_pairs.unionByName(self_pairs), assays)


def _build_molecule_sets(activities: DataFrame, min_molecules: int) -> DataFrame:
    """Return ``(assay_id, molecule_id, size, set_id)`` for assays with at least ``min_molecules``.

    ``set_id`` is an order-independent 128-bit digest of the assay's molecules.
    """
    id_cols = ["assay_id", "molecule_id"]
    aggregates = {
        "size": count("*"),
        "first_hash": bit_xor(xxhash64(lit(1), "molecule_id")),
        "second_hash": bit_xor(xxhash64(lit(2), "molecule_id")),
    }
    members = activities.filter(all_present(*id_cols)).select(*id_cols)
    with_totals = with_group_totals(
        members, ["assay_id"], aggregates, lambda df: df.distinct()
    )
    set_id = unhex(md5(concat_ws(",", *aggregates))).alias("set_id")
    return with_totals.filter(col("size") >= min_molecules).select(
        *id_cols, "size", set_id
    )


def _filter_shared_molecules(members: DataFrame) -> DataFrame:
    """Keep the molecules that occur in more than one set, adding the set count as ``n_sets``."""
    with_counts = with_group_totals(
        members.drop("assay_id"),
        ["molecule_id"],
        {"n_sets": count("*")},
        lambda df: df.distinct(),
    )
    return with_counts.filter(col("n_sets") > 1)


def _candidates(tokens: Staged, threshold: float) -> Staged:
    """Generate candidate ``(small, large)`` set pairs using prefix and positional filtering."""
    # Rows are numbered from the most frequent molecule, so the row number is the suffix length.
    with_rarity = tokens.rows.withColumn("rarity", -col("n_sets"))
    ranked = add_row_numbers(with_rarity, ["set_id"], ["rarity", "molecule_id"], "rest")
    prefix_tokens = Staged(
        ranked.filter(col("rest") >= threshold * col("size")).drop("rarity")
    )

    def select_prefixes(side: str, min_overlap_ratio: float) -> DataFrame:
        return prefix_tokens.rows.filter(
            col("rest") >= min_overlap_ratio * col("size")
        ).select(
            "molecule_id",
            "n_sets",
            col("set_id").alias(side),
            col("size").alias(f"{side}_size"),
            col("rest").alias(f"{side}_rest"),
        )

    small = select_prefixes("small", 2 * threshold / (1 + threshold))
    large = select_prefixes("large", threshold)
    min_overlap = (col("small_size") + col("large_size")) * threshold / (1 + threshold)
    pairs = (
        blocked_join(
            large, small, "molecule_id", "n_sets", "large", 2 * prefix_tokens.n_rows
        )
        .filter(struct("small_size", "small") < struct("large_size", "large"))
        .filter(least("small_rest", "large_rest") >= min_overlap)
        .select("small", "large", "small_size", "large_size")
        .distinct()
    )
    with prefix_tokens:
        probe_size = when(col("large_size") > _ARRAY_MOLECULES, col("small_size"))
        return Staged(pairs, n_sought=F.sum(probe_size), least_sought=F.min(probe_size))


def _score_candidates(candidates: Staged, tokens: Staged) -> DataFrame:
    """Return ``(small, large, n_shared, jaccard)`` for every candidate pair."""
    overlaps = _count_shared_by_arrays(candidates, tokens)
    if candidates.stats["n_sought"]:
        overlaps = overlaps.unionByName(_count_shared_by_join(candidates, tokens))
    union_size = col("small_size") + col("large_size") - col("n_shared")
    return overlaps.select(
        "small", "large", "n_shared", (col("n_shared") / union_size).alias("jaccard")
    )


def _count_shared_by_arrays(candidates: Staged, tokens: Staged) -> DataFrame:
    """Compute ``n_shared`` by array intersection for pairs with both sets within the array limit."""
    n_rows = tokens.n_rows + candidates.n_rows
    array_tokens = tokens.rows.filter(col("size") <= _ARRAY_MOLECULES)
    by_set = repartition_by_row_count(array_tokens, ["set_id"], n_rows).groupBy(
        "set_id"
    )
    sets = by_set.agg(collect_list("molecule_id"))
    pairs = candidates.rows.filter(col("large_size") <= _ARRAY_MOLECULES)
    for side in ("small", "large"):
        hot_keys = HotKeys(candidates.rows, [side], candidates.n_rows)
        pairs = salted_join(
            pairs, sets.toDF(side, f"{side}_set"), [side], hot=hot_keys, n_rows=n_rows
        )
    n_shared = array_size(array_intersect("small_set", "large_set")).cast("long")
    return pairs.select(*candidates.rows.columns, n_shared.alias("n_shared"))


def _count_shared_by_join(candidates: Staged, tokens: Staged) -> DataFrame:
    """Compute ``n_shared`` for pairs over the array limit by joining the two sets' molecules."""
    join_keys = ["large", "molecule_id"]
    n_rows = tokens.n_rows + candidates.stats["n_sought"]
    pairs = candidates.rows.filter(col("large_size") > _ARRAY_MOLECULES)
    molecules = tokens.rows.select("set_id", "molecule_id", "size")
    large_members = (
        molecules.filter(col("size") > _ARRAY_MOLECULES).drop("size").toDF(*join_keys)
    )
    small_members = molecules.filter(col("size") >= candidates.stats["least_sought"])
    small_members = small_members.toDF("small", "molecule_id", "small_size")
    probe_rows = blocked_join(
        small_members, pairs, "small", "small_size", "molecule_id", n_rows
    )
    return (
        repartition_by_row_count(probe_rows, join_keys, n_rows)
        .join(
            repartition_by_row_count(large_members, join_keys, n_rows).hint("merge"),
            join_keys,
        )
        .groupBy(*pairs.columns)
        .agg(count("*").alias("n_shared"))
    )


def _expand_to_assay_pairs(set_pairs: DataFrame, assays: DataFrame) -> DataFrame:
    """Expand set pairs into assay pairs, joining in blocks of bounded output size."""
    left_assays = assays.select("assay_id", "set_id").toDF("one", "small")
    right_assays = assays.select("assay_id", "set_id").toDF("other", "large")
    left_expanded = Staged(
        fan_out_join(left_assays, Staged(set_pairs).rows, "small", "one")
    ).rows
    pairs = fan_out_join(left_expanded, right_assays, "large", "one")
    is_canonical_pair = (col("small") != col("large")) | (col("one") < col("other"))
    return pairs.filter(is_canonical_pair).select(
        least("one", "other").alias("assay_a"),
        greatest("one", "other").alias("assay_b"),
        "n_shared",
        "jaccard",
    )
