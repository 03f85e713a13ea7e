"""Scalability tests: task size stays bounded as input grows, with no unnecessary shuffles."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, when

from assaylake.models import suggestions
from assaylake.models.units import UnitModel
from assaylake.operators import similarity
from assaylake.operators.assay_network import compute_agreement
from assaylake.operators.calibration import estimate_assay_bias
from assaylake.operators.group_totals import with_group_totals
from assaylake.operators.profile import profile_columns
from assaylake.operators.skew import HOT_KEY_SETTING, TASK_ROWS_SETTING
from assaylake.plans.mappings import check_mappings
from assaylake.scratch import Staged
from tests.expectations import check_bias, check_target_suggestions
from tests.helpers import (
    make_activity,
    collect_dicts,
    page,
    silver,
    collect_sorted_tuples,
    work_of,
)

ROWS_PER_TASK = 500


@pytest.fixture(scope="module")
def small_tasks(spark):
    """Return a session with far too few shuffle partitions for its target rows per task."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set(HOT_KEY_SETTING, "3000")
    session.conf.set(TASK_ROWS_SETTING, str(ROWS_PER_TASK))
    return session


@pytest.fixture(scope="module")
def many_tasks(spark):
    """Return a session where 8000 rows need 250 tasks, above the shuffle bypass-merge threshold."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_SETTING, "200")
    session.conf.set(TASK_ROWS_SETTING, "32")
    return session


def generate_activities(spark, n_rows, **column_exprs):
    """Generate synthetic activities, with ``column_exprs`` as SQL expressions over ``id``."""
    columns = {name: lit(value) for name, value in make_activity().items()}
    columns |= {
        name: F.expr(expr)
        for name, expr in {"activity_id": "id", **column_exprs}.items()
    }
    return Staged(spark.range(0, n_rows, 1, 2).withColumns(columns).drop("id")).rows


def test_rows_are_shuffled_once_when_unit_model_is_too_large_to_broadcast(
    spark, folder
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    df = generate_activities(session, 5000, assay_id="md5(string(id))")
    model = UnitModel.fit(df, folder)
    with work_of(session) as metrics:
        assert (
            collect_sorted_tuples(model.predict(df), "predicted_units")
            == [("nM",)] * 5000
        )
    assert metrics.rows_shuffled <= 1.1 * 5000 + model.choices.count()


def test_unit_model_uses_most_informative_context_seen_in_training(spark, folder):
    def make_measurement(assay, potency, units=None, kind="IC50", n=1):
        return make_activity(
            n,
            assay_id=assay,
            potency_value=potency,
            standard_units=units,
            standard_type=kind,
        )

    train_rows = [
        make_measurement("A", 8.0, "nmol/L"),
        make_measurement("B", None, "%"),
    ]
    train_rows += [
        make_measurement("B", None, "s", None),
        make_measurement("B", None, "h", ""),
    ]
    train_rows += [make_measurement(None, 8.0, "nM")] * 2 + [
        make_measurement(None, None, "uM")
    ] * 3
    cases = [
        ("A", 8.0, "IC50", "nmol/L"),
        ("B", 8.0, "IC50", "nM"),
        ("B", 5.0, "IC50", "%"),
        ("B", None, None, "s"),
        ("B", None, "", "h"),
        ("A", None, "9", "uM"),
        (None, None, "IC50", "uM"),
    ]
    test_rows = [
        make_measurement(*case[:2], kind=case[2], n=n) for n, case in enumerate(cases)
    ]
    predictions_df = UnitModel.fit(silver(spark, train_rows), folder).predict(
        silver(spark, test_rows)
    )
    expected = [(n, case[3]) for n, case in enumerate(cases)]
    assert (
        collect_sorted_tuples(predictions_df, "activity_id", "predicted_units")
        == expected
    )


def test_suggestion_shuffle_is_not_quadratic_in_targets_per_molecule(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = generate_activities(
        session,
        30_000,
        molecule_id="string(id div 30)",
        target_id="string(pmod(hash(id), 60))",
        potency_value="if(id div 30 % 10 = 0, 4d, 8d)",
    )
    with work_of(session) as metrics:
        assert suggestions.suggest_targets(df).count() == 3000
    assert metrics.rows_shuffled < 15 * 30_000


@pytest.mark.parametrize("narrow_targets", [0, 5, 32])
def test_narrow_and_wide_profiles_get_top_ranked_suggestions(
    spark, monkeypatch, narrow_targets
):
    monkeypatch.setattr(suggestions, "_NARROW_TARGETS", narrow_targets)
    df = generate_activities(
        spark,
        900,
        molecule_id="string(pmod(hash(id, 1), 150))",
        target_id="string(nullif(pmod(hash(id, 2), 16), 0))",
        potency_value="double(nullif(pmod(hash(id, 3), 12), 0))",
    )
    check_target_suggestions(
        collect_dicts(suggestions.suggest_targets(df)), collect_dicts(df)
    )


@pytest.mark.parametrize("array_molecules", [0, 399, 1000])
def test_assay_similarity_has_bounded_task_size(
    small_tasks, monkeypatch, array_molecules
):
    monkeypatch.setattr(similarity, "_ARRAY_MOLECULES", array_molecules)
    full_df = generate_activities(
        small_tasks, 6000, assay_id="'A' || (id div 400)", molecule_id="string(id)"
    )
    subset_df = full_df.filter("activity_id % 400 > 0").withColumn(
        "assay_id", lower("assay_id")
    )
    with work_of(small_tasks) as metrics:
        pairs = collect_sorted_tuples(
            similarity.find_similar_assays(full_df.union(subset_df))
        )
    assert pairs == sorted((f"A{n}", f"a{n}", 399, 399 / 400) for n in range(15))
    assert metrics.task_rows <= 2 * ROWS_PER_TASK


def test_distinct_count_has_bounded_task_size(small_tasks):
    special_values = (
        "array(0d, double('-0'), double('nan'), double('inf') - double('inf'), null)"
    )
    df = generate_activities(
        small_tasks,
        12_000,
        molecule_id="CASE id % 3 WHEN 0 THEN string(id) WHEN 1 THEN 'control' END",
        standard_value=f"if(id < 5, get({special_values}, int(id)), id)",
    ).select("activity_id", "target_id", "molecule_id", "standard_value")
    with work_of(small_tasks) as metrics:
        profile = collect_sorted_tuples(
            profile_columns(df), "column_no", "n_rows", "n_nulls", "n_distinct"
        )
    assert profile == [
        (1, 12_000, 0, 12_000),
        (2, 12_000, 0, 1),
        (3, 12_000, 4000, 4001),
        (4, 12_000, 1, 11_997),
    ]
    assert metrics.task_rows <= 2 * ROWS_PER_TASK


def generate_paired_readings(spark):
    """Generate readings for 4000 molecules, each measured by two assays two log units apart."""
    return generate_activities(
        spark,
        8000,
        molecule_id="string(id div 2)",
        assay_id="string(id % 20)",
        potency_value="5d + 2 * (id % 2)",
    )


def test_assay_calibration_has_bounded_task_size(small_tasks):
    df = generate_paired_readings(small_tasks)
    with work_of(small_tasks) as metrics:
        bias_estimates = collect_dicts(estimate_assay_bias(df))
    check_bias(bias_estimates, collect_dicts(df))
    assert metrics.task_rows <= 3 * ROWS_PER_TASK


def test_mapping_check_memory_does_not_grow_with_page_size(spark):
    def measure_task_bytes(n_records):
        body = page(*[{"activity_id": 1, "comment": "made up " * 500}] * n_records)
        files_df = spark.range(0, 20, 1, 1).select(
            col("id").alias("feed_id"),
            lit("page_1.json").alias("file_name"),
            when(col("id") >= 0, body).alias("body"),
        )
        with work_of(spark) as metrics:
            report_df = check_mappings(files_df, {"default": {}}).filter(
                "verdict = 'found'"
            )
        assert (
            collect_sorted_tuples(report_df, "n_filled", "example_value")
            == [(n_records, "1")] * 20
        )
        return metrics.task_bytes

    assert measure_task_bytes(200) <= measure_task_bytes(1)


def test_agreement_has_bounded_task_size(small_tasks):
    with work_of(small_tasks) as metrics:
        actual = collect_sorted_tuples(
            compute_agreement(generate_paired_readings(small_tasks)).drop("assay_id")
        )
    assert actual == [(400, 5.0, 7.0, 400)] * 10 + [(400, 7.0, 5.0, 400)] * 10
    assert metrics.task_rows <= 2 * ROWS_PER_TASK


def test_agreement_does_not_buffer_rows_while_scanning_large_file(many_tasks):
    agreement_df = compute_agreement(generate_paired_readings(many_tasks)).drop(
        "assay_id"
    )
    with work_of(many_tasks) as metrics:
        actual = collect_sorted_tuples(agreement_df)
    assert actual == [(400, 5.0, 7.0, 400)] * 10 + [(400, 7.0, 5.0, 400)] * 10
    assert (metrics.rows_read, metrics.scan_bytes) == (8000, 0)


@pytest.mark.parametrize(("n_partitions", "min_tasks"), [(2, 200), (60, 250)])
def test_group_totals_keep_high_parallelism_for_large_input(
    many_tasks, n_partitions, min_tasks
):
    df = many_tasks.range(0, 8000, 1, n_partitions)
    assert (
        with_group_totals(df, ["id"], {"n": count("*")}).rdd.getNumPartitions()
        >= min_tasks
    )
