"""Anomaly detection for measurements that pass row-level validation but are likely incorrect."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    log,
    log10,
    sequence,
    sqrt,
)

from assaylake.functions.activities import GOLD_UNITS, all_present, is_active
from assaylake.functions.numbers import is_finite, is_finite_positive
from assaylake.operators.group_totals import with_group_totals
from assaylake.operators.joins import lookup_join
from assaylake.operators.potency import filter_valid_potency
from assaylake.operators.quantiles import exact_quantiles, interpolated
from assaylake.operators.skew import HotKeys
from assaylake.schemas import SUBJECT_KEYS

# Prevents floating-point error from flagging a value that lies exactly on an IQR fence.
_FENCE_EPSILON = 1e-9


def find_potency_mismatches(
    activities: DataFrame, tolerance: float = 0.015
) -> DataFrame:
    """Return rows whose potency differs from -log10(molar value) beyond the rounding tolerance."""
    reported_potency = col("potency_value")
    with_expected = (
        _filter_valid_nanomolar(activities)
        .filter(is_finite(reported_potency))
        .select(
            "activity_id",
            "assay_id",
            "standard_type",
            "standard_value",
            "potency_value",
            (9 - log10("standard_value")).alias("expected_potency"),
        )
    )
    return with_expected.filter(
        F.abs(reported_potency - col("expected_potency")) > tolerance
    )


def find_cross_document_duplicates(activities: DataFrame) -> DataFrame:
    """Find identical measurements reported by multiple documents under separate activity ids."""
    valid_df = activities.filter(
        is_finite(col("standard_value")) & all_present(*SUBJECT_KEYS, "document_id")
    )
    measurement_keys = [*SUBJECT_KEYS, "standard_units", "standard_value"]
    per_document = valid_df.groupBy(*measurement_keys, "document_id").count()
    per_measurement = per_document.groupBy(*measurement_keys).agg(
        F.count("*").alias("n_documents"),
        F.sum("count").alias("n_rows"),
        F.min("document_id").alias("first_document_id"),
    )
    return per_measurement.filter(col("n_documents") > 1)


def find_unit_errors(
    activities: DataFrame, factor: float = 1000, tolerance: float = 0.001
) -> DataFrame:
    """Find value pairs for the same subject whose ratio is within ``tolerance`` of ``factor``.

    Values are placed in narrow log-scale bins, and each is joined only to the one or two bins that
    could contain a match. Adding the bin to the join key also reduces skew from frequent subjects.
    """
    if not 0 <= tolerance < factor - 1:
        raise ValueError("the tolerance must leave the ratio above 1")
    min_log_ratio = math.log(factor - tolerance) - 1e-9
    max_log_ratio = math.log(factor + tolerance) + 1e-9

    def compute_bin(offset: float) -> Column:
        return floor(
            (log("standard_value") + offset) / (4 * (max_log_ratio - min_log_ratio))
        )

    def build_join_side(prefix: str, bins: Column) -> DataFrame:
        value = col("standard_value").alias(f"{prefix}_value")
        count = col("count")
        return value_counts.select(
            *SUBJECT_KEYS, bins.alias("band"), value, count.alias(f"{prefix}_rows")
        )

    valid_df = _filter_valid_nanomolar(activities).filter(all_present(*SUBJECT_KEYS))
    value_counts = valid_df.groupBy(*SUBJECT_KEYS, "standard_value").count()
    low = build_join_side(
        "low", explode(sequence(compute_bin(min_log_ratio), compute_bin(max_log_ratio)))
    )
    high = build_join_side("high", explode(array(compute_bin(0))))
    return (
        low.join(high, [*SUBJECT_KEYS, "band"])
        .filter(F.abs(col("high_value") / col("low_value") - factor) <= tolerance)
        .select(*SUBJECT_KEYS, "low_value", "high_value", "low_rows", "high_rows")
    )


def find_outliers(
    activities: DataFrame, min_rows: int = 8, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Find potencies more than ``iqr_multiplier`` IQRs outside their assay's exact quartiles."""
    valid_df = filter_valid_potency(activities, "assay_id").select(
        "activity_id", "assay_id", "molecule_id", "potency_value"
    )
    quartile_specs = {
        "lower_quartile": interpolated(0.25),
        "upper_quartile": interpolated(0.75),
    }
    hot_keys = HotKeys(valid_df, ["assay_id"])
    quartiles = exact_quantiles(
        valid_df, ["assay_id"], "potency_value", quartile_specs, hot_keys
    )
    eligible_assays = quartiles.filter(col("n_rows") >= min_rows).drop("n_rows")

    value = col("potency_value")
    lower = col("lower_quartile")
    upper = col("upper_quartile")
    margin = iqr_multiplier * (upper - lower)
    fence_distance = greatest(lower - margin - value, value - (upper + margin))
    return lookup_join(valid_df, eligible_assays, ["assay_id"], hot=hot_keys).filter(
        fence_distance > _FENCE_EPSILON
    )


def find_promiscuous_molecules(
    activities: DataFrame, min_targets: int = 5, min_z_score: float = 2
) -> DataFrame:
    """Find molecules that are active against far more of their tested targets than expected.

    The expected hit rate for a target is its leave-one-out hit rate with Laplace smoothing (one
    hit and one miss). ``z_score`` is observed minus expected hits, in standard deviations.
    """
    keys = ["molecule_id", "target_id"]
    outcomes = with_group_totals(
        filter_valid_potency(activities, *keys).select(
            *keys, is_active().cast("int").alias("hit")
        ),
        ["target_id"],
        {"n_tested": F.count("*"), "n_hits": F.sum("hit")},
        lambda df: df.groupBy(*keys).agg(F.max("hit").alias("hit")),
    )
    expected_rate = (col("n_hits") - col("hit") + 1) / (col("n_tested") + 1)
    excess_hits = F.sum(col("hit") - expected_rate)
    molecules = outcomes.groupBy("molecule_id").agg(
        F.count("*").alias("n_targets"),
        F.sum("hit").alias("n_active"),
        F.sum(expected_rate).alias("expected_active"),
        (excess_hits / sqrt(F.sum(expected_rate * (1 - expected_rate)))).alias(
            "z_score"
        ),
    )
    return molecules.filter(
        (col("n_targets") >= min_targets) & (col("z_score") >= min_z_score)
    )


def _filter_valid_nanomolar(activities: DataFrame) -> DataFrame:
    is_nanomolar = col("standard_units") == GOLD_UNITS
    return activities.filter(is_nanomolar & is_finite_positive(col("standard_value")))
