"""Test Silver table cleaning: edge-case handling, row count reconciliation, and read volume."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from assaylake.operators.group_totals import with_group_totals
from assaylake.plans import cleaning
from assaylake.plans.cleaning import clean_silver
from assaylake.plans.reporting import DataQualityError
from assaylake.scratch import Staged
from tests.helpers import NAN, make_activity, silver, collect_sorted_tuples, work_of


def stored(spark, rows):
    return Staged(silver(spark, rows)).rows


def test_cleaning_scans_data_at_most_four_times(spark, folder):
    """Allow one scan each to find hot keys, classify rows, write them, and validate the output."""
    rows = [make_activity(n, target_id="T1" if n % 50 else None) for n in range(5000)]
    source_df = stored(spark, rows)
    with work_of(spark) as metrics:
        cleaned = clean_silver(source_df, folder)
    assert (cleaned.kept.count(), cleaned.quarantined.count()) == (4900, 100)
    assert metrics.rows_read <= 4 * len(rows)


@pytest.mark.parametrize("session", ["spark", "crowded_spark"])
def test_edge_case_rows_are_accounted_for_and_rerun_overwrites_both_tables(
    request, session, folder
):
    def clean(rows):
        cleaned = clean_silver(stored(request.getfixturevalue(session), rows), folder)
        quarantined = collect_sorted_tuples(
            cleaned.quarantined, "activity_id", "n_copies", "disposition"
        )
        return (
            collect_sorted_tuples(cleaned.kept, "activity_id", "n_copies"),
            quarantined,
        )

    rows = [
        *[make_activity(None)] * 7,
        *[make_activity(1, standard_value=NAN)] * 2,
        *(
            make_activity(2, molecule_id="", standard_value=zero)
            for zero in (0.0, -0.0)
        ),
        *[make_activity(3)] * 8,
        make_activity(3, assay_id=None),
        make_activity(4),
        make_activity(4, target_id=None),
    ]
    assert clean(rows) == (
        [(1, 2), (2, 2), (4, 1)],
        [
            (None, 7, "missing_required"),
            (3, 1, "conflicting_id"),
            (3, 8, "conflicting_id"),
            (4, 1, "missing_required"),
        ],
    )
    assert clean([make_activity(1)] * 9) == ([(1, 9)], [])
    assert clean([make_activity(None)]) == ([], [(None, 1, "missing_required")])
    assert clean([]) == ([], [])


@pytest.mark.parametrize("n_lost", [1, 3])
def test_lost_rows_raise_data_quality_error(spark, folder, monkeypatch, n_lost):
    def with_lossy_group_totals(df, *args, **kwargs):
        return with_group_totals(
            df.filter(col("activity_id") >= n_lost), *args, **kwargs
        )

    monkeypatch.setattr(cleaning, "with_group_totals", with_lossy_group_totals)
    with pytest.raises(DataQualityError, match=f"'unaccounted_rows': {n_lost}"):
        clean_silver(stored(spark, [make_activity(n) for n in range(3)]), folder)


def test_partitioned_staging_avoids_sort_and_restores_session_config(spark):
    df = spark.range(1000).withColumn("odd", col("id") % 2)
    with work_of(spark) as metrics:
        assert (
            len(
                collect_sorted_tuples(Staged(df, split_by="odd").rows.filter("odd = 1"))
            )
            == 500
        )
    assert (metrics.rows_read, metrics.rows_shuffled, metrics.task_bytes) == (
        1000 + 500,
        0,
        0,
    )
    with pytest.raises(PySparkException):
        Staged(df.withColumn("id", col("id") / col("odd")), split_by="odd")
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
