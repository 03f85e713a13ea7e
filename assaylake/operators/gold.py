"""Gold layer: IC50 measurements in nM, aggregated by assay and target."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    row_number,
    when,
)

from assaylake.functions.activities import GOLD_TYPE, GOLD_UNITS, is_measured_as
from assaylake.operators.molecule_lists import molecule_lists
from assaylake.schemas import PAIR_KEYS

_POTENCY_SORT_KEYS = ("avg_standard_value", *PAIR_KEYS)


def select_gold_measurements(
    activities: DataFrame, standard_type: str = GOLD_TYPE, units: str = GOLD_UNITS
) -> DataFrame:
    """Select the input rows and columns for Gold. Zero and negative values are retained."""
    filtered = activities.filter(is_measured_as(standard_type, units))
    return filtered.select(
        "activity_id", "molecule_id", "target_id", "standard_value", "assay_id"
    )


def aggregate_molecule_totals(measurements: DataFrame) -> DataFrame:
    """Count rows and sum values per pair and molecule, as a flat alternative to Gold's arrays."""
    return measurements.groupBy(*PAIR_KEYS, "molecule_id").agg(
        count("*").alias("n_activities"),
        F.sum("standard_value").alias("sum_standard_value"),
    )


def summarise_pairs(measurements: DataFrame, list_molecules: bool = False) -> DataFrame:
    """Return the row count, distinct molecule count and mean value per assay and target.

    ``list_molecules`` adds a sorted ``molecule_ids`` array, including duplicates. Spark limits a
    single value to 2 GB, so use ``aggregate_molecule_totals`` if a pair's array may exceed that.
    Without the arrays, a pair's rows are never collected into a single task.
    """
    if list_molecules:
        return molecule_lists(measurements, PAIR_KEYS).select(
            *PAIR_KEYS,
            "molecule_ids",
            col("n_rows").alias("n_activities"),
            col("n_different").alias("count_distinct_mol_id"),
            (col("value_sum") / col("n_rows")).alias("avg_standard_value"),
        )
    return measurements.groupBy(*PAIR_KEYS).agg(
        count("*").alias("n_activities"),
        count_distinct("molecule_id").alias("count_distinct_mol_id"),
        avg("standard_value").alias("avg_standard_value"),
    )


def build_gold_summary(activities: DataFrame, list_molecules: bool = True) -> DataFrame:
    """Build the Gold table from Silver activities."""
    return summarise_pairs(select_gold_measurements(activities), list_molecules).drop(
        "n_activities"
    )


def list_target_molecules(measurements: DataFrame) -> DataFrame:
    """Return each target's sorted ``molecule_ids`` array, including duplicates, and its length."""
    target_molecules = molecule_lists(measurements, ["target_id"])
    return target_molecules.select(
        "target_id", "molecule_ids", col("n_listed").alias("count_mol_id")
    )


def sort_by_potency(gold: DataFrame) -> DataFrame:
    """Sort by ascending mean value with NaN last, breaking ties by assay and target."""
    return gold.orderBy(*_POTENCY_SORT_KEYS)


def get_most_potent(gold: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` pairs by potency with their rank, avoiding a full global sort."""
    rank = row_number().over(Window.orderBy(*_POTENCY_SORT_KEYS))
    return sort_by_potency(gold).limit(n).select(rank.alias("potency_rank"), "*")


def get_measured_pairs(activities: DataFrame) -> DataFrame:
    """Return every assay-target pair, including null keys, and whether it qualifies for Gold."""
    return activities.groupBy(*PAIR_KEYS).agg(
        (count_if(is_measured_as()) > 0).alias("in_gold")
    )


def count_exclusion_reasons(activities: DataFrame) -> DataFrame:
    """Count each target's rows by their first reason for exclusion from Gold, or as 'kept'."""
    conditions = {
        "other_type": ~col("standard_type").eqNullSafe(GOLD_TYPE),
        "missing_value": col("standard_value").isNull(),
        "missing_units": col("standard_units").isNull(),
        "other_units": col("standard_units") != GOLD_UNITS,
        "kept": lit(True),
    }
    reason = coalesce(
        *(when(condition, name) for name, condition in conditions.items())
    )
    counts = [count_if(col("fate") == name).alias(name) for name in conditions]
    classified = activities.withColumn("fate", reason)
    return classified.groupBy("target_id").agg(count("*").alias("n_rows"), *counts)


def find_censored_pairs(activities: DataFrame) -> DataFrame:
    """Return pairs that contain censored values, with their mean including and excluding them.

    ``activities`` must include ``standard_relation``. Any non-null relation other than '=' marks
    a censored value, which is a bound rather than an exact measurement.
    """
    is_censored = coalesce(col("standard_relation") != "=", lit(False))
    by_pair = activities.filter(is_measured_as()).groupBy(*PAIR_KEYS)
    return by_pair.agg(
        count("*").alias("n_activities"),
        count_if(is_censored).alias("n_censored"),
        avg("standard_value").alias("avg_standard_value"),
        avg(when(~is_censored, col("standard_value"))).alias("avg_exact_value"),
    ).filter(col("n_censored") > 0)
