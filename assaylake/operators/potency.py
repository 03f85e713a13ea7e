"""Potency summaries beyond Gold: across units, types, target families and targets."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    exp,
    get,
    grouping,
    lit,
    log,
    when,
)

from assaylake.functions.activities import (
    GOLD_TYPE,
    GOLD_UNITS,
    NANOMOLAR_FACTORS,
    all_present,
    has_plausible_potency,
    is_measured_as,
    nanomolar_value,
)
from assaylake.functions.numbers import is_finite_positive
from assaylake.operators.joins import broadcast_join, equi_join
from assaylake.operators.ordered import top_n_per_group
from assaylake.operators.quantiles import exact_quantiles, interpolated, nearest_rank
from assaylake.schemas import PAIR_KEYS

MAIN_STANDARD_TYPES = ("IC50", "KI", "KD", "EC50")


def filter_valid_potency(activities: DataFrame, *required_columns: str) -> DataFrame:
    """Keep rows with a plausible potency and a value in all ``required_columns``."""
    return activities.filter(has_plausible_potency() & all_present(*required_columns))


def summarise_across_units(
    activities: DataFrame, standard_type: str = GOLD_TYPE
) -> DataFrame:
    """Compute the geometric mean and median in nM per assay and target, across all molar units.

    Concentrations span many orders of magnitude, so the highest would dominate an arithmetic mean.
    """
    molar_df = activities.filter(
        (col("standard_type") == standard_type)
        & col("standard_units").isin(*NANOMOLAR_FACTORS)
        & is_finite_positive(col("standard_value"))
    ).withColumn("value_nm", nanomolar_value())
    totals = molar_df.groupBy(*PAIR_KEYS).agg(
        count("*").alias("n_rows"),
        count_if(col("standard_units") != GOLD_UNITS).alias("n_converted"),
        count_distinct("molecule_id").alias("count_distinct_mol_id"),
        exp(avg(log("value_nm"))).alias("geometric_mean_nm"),
    )
    medians = exact_quantiles(
        molar_df, PAIR_KEYS, "value_nm", {"median_nm": interpolated(0.5)}
    )
    return equi_join(totals, medians.drop("n_rows"), PAIR_KEYS, null_safe=True)


def compute_family_totals(activities: DataFrame, targets: DataFrame) -> DataFrame:
    """Roll up row count, distinct molecules and mean potency by target family and standard type."""
    families = targets.select("target_id", "target_family")
    valid_potency = when(has_plausible_potency(), col("potency_value"))
    enriched_df = broadcast_join(activities, families, ["target_id"], "left")
    rollup_level = grouping("target_family") + grouping("standard_type")
    totals = enriched_df.rollup("target_family", "standard_type").agg(
        get(lit(["family_type", "family", "all"]), rollup_level).alias("total_level"),
        count("*").alias("n_rows"),
        count_distinct("molecule_id").alias("n_molecules"),
        avg(valid_potency).alias("mean_potency"),
    )
    # A rollup of empty input has no grand total row, so add one explicitly.
    zero = lit(0).cast("bigint")
    empty_input_total = (
        activities.limit(1)
        .agg(count("*").alias("n_rows"))
        .filter(col("n_rows") == 0)
        .withColumns({"total_level": lit("all"), "n_molecules": zero})
    )
    return totals.unionByName(empty_input_total, allowMissingColumns=True).select(
        "total_level",
        "target_family",
        "standard_type",
        "n_rows",
        "n_molecules",
        "mean_potency",
    )


def rank_top_molecules(activities: DataFrame, n: int = 10) -> DataFrame:
    """Return each target's ``n`` molecules with the lowest median IC50, using the lower median."""
    keys = ["target_id", "molecule_id"]
    valid_df = activities.filter(
        is_measured_as()
        & is_finite_positive(col("standard_value"))
        & all_present(*keys)
    )
    lower_median = {"median_nm": nearest_rank(Fraction(1, 2))}
    medians = exact_quantiles(valid_df, keys, "standard_value", lower_median)
    top_molecules = top_n_per_group(
        medians, ["target_id"], ["median_nm", "molecule_id"], n, "potency_rank"
    )
    return top_molecules.select(
        "target_id", "potency_rank", "molecule_id", "median_nm", "n_rows"
    )


def pivot_potency_by_type(
    activities: DataFrame, types: Sequence[str] = MAIN_STANDARD_TYPES
) -> DataFrame:
    """Pivot mean potency per molecule and target into one column for each of ``types``."""
    keys = ["molecule_id", "target_id"]
    standard_type = col("standard_type")
    means = [
        avg(when(standard_type == name, col("potency_value"))).alias(
            f"{name.lower()}_potency"
        )
        for name in types
    ]
    valid_df = filter_valid_potency(activities, *keys).filter(
        standard_type.isin(*types)
    )
    return valid_df.groupBy(*keys).agg(*means, count("*").alias("n_rows"))


def compute_max_potencies(activities: DataFrame) -> DataFrame:
    """Return the maximum valid ``potency`` per ``(molecule_id, target_id)``."""
    keys = ["molecule_id", "target_id"]
    valid_df = filter_valid_potency(activities, *keys)
    return valid_df.groupBy(*keys).agg(F.max("potency_value").alias("potency"))


def compute_selectivity(activities: DataFrame) -> DataFrame:
    """Compute each multi-target molecule's fold selectivity between its top two targets."""
    potencies = compute_max_potencies(activities)
    top_targets = top_n_per_group(
        potencies, ["molecule_id"], [desc("potency"), "target_id"], 2, "place"
    )

    def get_value_at_rank(rank: int, column: str) -> Column:
        return F.max(when(col("place") == rank, col(column)))

    pivoted_df = top_targets.groupBy("molecule_id").agg(
        get_value_at_rank(1, "target_id").alias("best_target_id"),
        get_value_at_rank(1, "potency").alias("best_potency"),
        get_value_at_rank(2, "target_id").alias("second_target_id"),
        get_value_at_rank(2, "potency").alias("second_potency"),
    )
    target_counts = potencies.groupBy("molecule_id").agg(
        count("potency").alias("n_targets")
    )
    fold_selectivity = F.pow(10.0, col("best_potency") - col("second_potency"))
    multi_target_df = target_counts.filter(col("n_targets") > 1)
    return multi_target_df.join(pivoted_df, "molecule_id").withColumn(
        "fold_selectivity", fold_selectivity
    )
