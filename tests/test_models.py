"""Tests that the models outperform their baselines on held-out rows without data leakage."""

import math
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql.functions import col, reverse, when

from assaylake.models import holdout
from assaylake.models.clusters import BANDS, cluster_profiles, build_potency_profiles
from assaylake.models.potency import PotencyModel, train_and_score
from assaylake.models.suggestions import suggest_targets
from assaylake.models.units import suggest_units
from assaylake.queries.workspace import load_silver
from tests.expectations import group_rows, is_held_out, filter_finite_values
from tests.helpers import (
    make_activity,
    assert_same_rows,
    collect_dicts,
    silver,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def activities(spark, data_dir):
    return load_silver(spark, data_dir)


def replace_held_out_values(activities, column, value):
    updated_col = when(holdout.is_held_out(), value).otherwise(col(column))
    return activities.withColumn(column, updated_col)


def test_potency_model_beats_baseline_without_leakage(activities, folder):
    result = train_and_score(activities, f"{folder}/first")
    rows_by_held_out = group_rows(collect_dicts(result.rows), "held_out")
    global_mean = fmean(row["potency_value"] for row in rows_by_held_out[False])
    target_means = {
        target: fmean(row["potency_value"] for row in target_rows)
        for target, target_rows in group_rows(
            rows_by_held_out[False], "target_id"
        ).items()
    }

    def compute_rmse(predict):
        return math.sqrt(
            fmean(
                (predict(row) - row["potency_value"]) ** 2
                for row in rows_by_held_out[True]
            )
        )

    model_rmse = compute_rmse(lambda row: row["predicted_potency"])
    baseline_rmse = compute_rmse(
        lambda row: target_means.get(row["target_id"], global_mean)
    )
    assert model_rmse <= 0.9 * baseline_rmse
    reported_errors = result.stats["model_error"], result.stats["baseline_error"]
    assert reported_errors == pytest.approx((model_rmse, baseline_rmse))

    perturbed_df = replace_held_out_values(
        activities, "potency_value", 14 - col("potency_value")
    )
    perturbed_result = train_and_score(perturbed_df, f"{folder}/second")
    assert_same_rows(
        *(
            collect_dicts(run.rows.drop("potency_value"))
            for run in (perturbed_result, result)
        )
    )


def test_saved_potency_model_predicts_global_mean_for_unseen_ids(spark, folder):
    train_df = silver(
        spark, [make_activity(potency_value=5.0), make_activity(molecule_id="M2")]
    )
    PotencyModel.fit(train_df, folder)
    unseen_df = silver(
        spark, [make_activity(molecule_id="new", target_id="new", assay_id=None)]
    )
    assert collect_sorted_tuples(
        PotencyModel.load(spark, folder).predict(unseen_df), "predicted_potency"
    ) == [(6.5,)]
    with pytest.raises(FileExistsError):
        PotencyModel.fit(train_df, folder)


def test_unit_model_beats_baseline_without_leakage(activities, folder):
    labelled_rows = filter_finite_values(
        collect_dicts(activities.filter("standard_units IS NOT NULL"))
    )
    train_rows = [row for row in labelled_rows if not is_held_out(row)]
    most_common_units = {
        standard_type: Counter(row["standard_units"] for row in rows).most_common(1)[0][
            0
        ]
        for standard_type, rows in group_rows(train_rows, "standard_type").items()
    }
    n_baseline_errors = sum(
        most_common_units.get(row["standard_type"]) != row["standard_units"]
        for row in filter(is_held_out, labelled_rows)
    )
    result = suggest_units(activities, f"{folder}/first")
    test_rows = group_rows(collect_dicts(result.rows), "row_role")["test"]
    n_model_errors = sum(
        row["predicted_units"] != row["standard_units"] for row in test_rows
    )
    assert n_model_errors <= n_baseline_errors / 2
    assert result.stats["model_accuracy"] == pytest.approx(
        1 - n_model_errors / len(test_rows)
    )

    perturbed_df = replace_held_out_values(
        activities, "standard_units", reverse("standard_units")
    )
    perturbed_result = suggest_units(perturbed_df, f"{folder}/second")
    assert_same_rows(
        *(
            collect_dicts(run.rows.drop("standard_units"))
            for run in (perturbed_result, result)
        )
    )


def test_unit_model_is_robust_to_large_mixed_type_assay(activities, folder):
    skewed_assay_id = when(col("activity_id") % 3 == 0, "huge").otherwise(
        col("assay_id")
    )
    stats = suggest_units(
        activities.withColumn("assay_id", skewed_assay_id), folder
    ).stats
    assert 1 - stats["model_accuracy"] <= (1 - stats["baseline_accuracy"]) / 2


def test_clusters_are_independent_of_partitioning_and_match_nearest_saved_centroid(
    activities, folder
):
    clusters_df = cluster_profiles(build_potency_profiles(activities), folder)
    repartitioned_clusters_df = cluster_profiles(
        build_potency_profiles(activities).repartition(7), folder
    )
    assert collect_sorted_tuples(repartitioned_clusters_df) == collect_sorted_tuples(
        clusters_df
    )

    centroids = collect_sorted_tuples(
        activities.sparkSession.read.parquet(f"{folder}/centres")
    )
    for cluster_no, *band_fractions in collect_sorted_tuples(
        clusters_df, "cluster_no", *BANDS
    ):
        assert (
            min(
                centroids, key=lambda centroid: math.dist(centroid[1:], band_fractions)
            )[0]
            == cluster_no
        )


def test_suggestions_rank_cross_reactivity_above_baseline_hit_rate(spark):
    def make_target_activities(molecules, target, potency):
        return [
            make_activity(molecule_id=m, target_id=target, potency_value=potency)
            for m in molecules
        ]

    rows = make_target_activities("abcdefX", "kinase", 8.0) + make_target_activities(
        "abcdef", "its twin", 8.0
    )
    rows += make_target_activities("ghijkl", "its twin", 4.0) + make_target_activities(
        "mnop", "easy", 8.0
    )
    rows += make_target_activities("qr", "easy", 4.0)
    suggestions_df = suggest_targets(silver(spark, rows)).filter("molecule_id = 'X'")
    assert collect_sorted_tuples(
        suggestions_df,
        "suggestion_rank",
        "target_id",
        "evidence_target_id",
        "n_support",
    ) == [
        (1, "its twin", "kinase", 6),
        (2, "easy", None, 6),
    ]
