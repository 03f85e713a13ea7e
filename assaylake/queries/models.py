"""Queries that train and apply models on Silver data."""

from pyspark.sql import DataFrame, SparkSession

from assaylake.models.clusters import cluster_profiles, build_potency_profiles
from assaylake.models.potency import train_and_score
from assaylake.models.suggestions import suggest_targets
from assaylake.models.units import suggest_units
from assaylake.queries.workspace import load_silver
from assaylake.scratch import new_folder


def predict_potency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a potency model on 80% of the activities and score every row with the saved model.

    The model has additive target, molecule and assay effects. Its error on the ``held_out`` rows
    is logged alongside that of a per-target mean baseline.
    """
    predictions = train_and_score(
        load_silver(spark, data_dir), new_folder(spark, "potency_model")
    )
    return predictions.rows.drop("baseline_potency")


def infer_missing_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict units for every finite value using a model trained on rows with known units.

    ``row_role`` is 'fill' for rows without units, otherwise 'train' or 'test'. Test accuracy is
    logged, and Silver is not modified.
    """
    predictions = suggest_units(
        load_silver(spark, data_dir), new_folder(spark, "unit_model")
    )
    return predictions.rows.drop("baseline_units")


def cluster_targets(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Group targets into eight clusters by potency profile, from least to most tractable.

    A profile is the fraction of a target's results in each of four potency bins and requires at
    least ten results. The cluster centroids are saved.
    """
    profiles_df = build_potency_profiles(load_silver(spark, data_dir))
    return cluster_profiles(profiles_df, new_folder(spark, "clusters"), seed=seed)


def suggest_new_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the three untested targets on which each molecule is most likely to be active.

    ``hit_chance`` is based on how often molecules that hit ``evidence_target_id`` also hit the
    suggested target. Without such evidence, it falls back to that target's overall hit rate.
    """
    return suggest_targets(load_silver(spark, data_dir))
