"""Compare assays through the subjects they share.

A subject is a combination of molecule, target and measurement type. These operators avoid pairwise
self-joins on subject, because a control molecule may appear in a third of all assays.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    sqrt,
    try_divide,
    var_pop,
)

from assaylake.operators.components import connected_components
from assaylake.operators.group_totals import with_group_totals
from assaylake.operators.potency import filter_valid_potency
from assaylake.schemas import SUBJECT_KEYS


def filter_comparable_rows(activities: DataFrame) -> DataFrame:
    """Return rows with a valid potency and non-null assay and subject keys."""
    required_cols = ("assay_id", *SUBJECT_KEYS)
    return filter_valid_potency(activities, *required_cols).select(
        *required_cols, "potency_value"
    )


def get_shared_readings(activities: DataFrame, **subject_aggs: Column) -> DataFrame:
    """Return ``reading`` (mean potency) and ``n_rows`` per assay and shared subject.

    Each row also has its subject's ``n_assays`` and the ``subject_aggs`` computed over readings.
    """
    aggs = {"n_assays": count("*"), **subject_aggs}
    readings = with_group_totals(
        filter_comparable_rows(activities), SUBJECT_KEYS, aggs, _aggregate_readings
    )
    return readings.filter(col("n_assays") > 1)


def compute_agreement(activities: DataFrame, threshold: float = 1.000001) -> DataFrame:
    """Compare each assay's readings with the mean of the other assays for the same subjects.

    A subject is discordant if the two differ by more than ``threshold``, by default one log unit.
    """
    reading = col("reading")
    peer_mean = (col("sum_of_readings") - reading) / (col("n_assays") - 1)
    readings = get_shared_readings(activities, sum_of_readings=F.sum("reading"))
    return readings.groupBy("assay_id").agg(
        count("*").alias("n_shared"),
        avg(reading).alias("own_mean"),
        avg(peer_mean).alias("peer_mean"),
        count_if(F.abs(reading - peer_mean) > threshold).alias("n_discordant"),
    )


def estimate_replicate_noise(activities: DataFrame) -> DataFrame:
    """Estimate the between-assay standard deviation per measurement type, pooled over subjects.

    ``between_assay_sd`` is in log units, and null if no subject of that type has multiple assays.
    """
    by_subject = _aggregate_readings(filter_comparable_rows(activities)).groupBy(
        *SUBJECT_KEYS
    )
    variances = by_subject.agg(
        count("*").alias("n_assays"), var_pop("reading").alias("variance")
    )
    n_assays = col("n_assays")
    pooled_variance = try_divide(F.sum(n_assays * col("variance")), F.sum(n_assays - 1))
    return variances.groupBy("standard_type").agg(
        count("*").alias("n_subjects"),
        count_if(n_assays > 1).alias("n_replicated"),
        sqrt(pooled_variance).alias("between_assay_sd"),
    )


def find_comparable_groups(activities: DataFrame) -> DataFrame:
    """Label each assay with the minimum assay ID and the size of its connected component.

    Assays are connected by shared subjects. Linking each of a subject's assays to the one with the
    lowest ID is enough to connect them all.
    """
    edges = get_shared_readings(activities, hub=F.min("assay_id")).select(
        "assay_id", "hub"
    )
    components = connected_components(edges.toDF("node", "neighbour")).toDF(
        "assay_id", "component"
    )
    aggs = {"group_id": F.min("assay_id"), "group_size": count("*")}
    assays = filter_comparable_rows(activities).select("assay_id").distinct()
    return assays.join(
        with_group_totals(components, ["component"], aggs), "assay_id", "left"
    ).select(
        "assay_id",
        coalesce("group_id", "assay_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def _aggregate_readings(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*SUBJECT_KEYS, "assay_id").agg(
        avg("potency_value").alias("reading"), count("*").alias("n_rows")
    )
