"""Test per-group sampling and sketch-based estimates."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, expr, when

from assaylake.operators import sketches
from assaylake.operators.sampling import sample_per_group
from tests.helpers import NAN, collect_dicts, make_df, collect_sorted_tuples


def test_sample_depends_only_on_data_and_seed(spark):
    df = spark.range(500).selectExpr("id % 3 AS kind", "id % 200 AS value")
    sampled = collect_sorted_tuples(sample_per_group(df, "kind"))
    assert (
        collect_sorted_tuples(
            sample_per_group(df.orderBy(desc("value")).repartition(3), "kind")
        )
        == sampled
    )
    assert collect_sorted_tuples(sample_per_group(df, "kind", seed=1)) != sampled


def test_duplicate_and_unique_rows_are_sampled_at_same_rate(spark):
    n_groups, position = 400, col("id") % 60
    value = (
        when(position < 20, -1).when(position < 40, position % 10).otherwise(position)
    )
    df = spark.range(60 * n_groups).select(
        expr("id DIV 60 AS kind"), value.alias("value")
    )
    sample_counts = Counter(
        (
            "many copies"
            if row["value"] < 0
            else "two copies" if row["value"] < 10 else "single"
        )
        for row in collect_dicts(sample_per_group(df, "kind"))
    )
    assert list(sample_counts.values()) == pytest.approx(
        [10 * n_groups / 3] * 3, rel=0.07
    )


def test_sampling_preserves_values_including_signed_zero(spark):
    values = [-0.0, -0.0, 0.0, NAN, None]
    df = make_df(spark, "kind int, value double", [(None, value) for value in values])
    sampled = [row["value"] for row in collect_dicts(sample_per_group(df, "kind"))]
    assert sorted(map(repr, sampled)) == sorted(map(repr, values))


def test_merged_sketches_match_sketch_of_union(spark):
    def make_batch(start, end):
        id_exprs = "string(id % 2) AS target_id", "string(id) AS molecule_id"
        return spark.range(start, end).selectExpr(*id_exprs)

    first_df = make_batch(0, 150_000)
    second_df = make_batch(100_000, 200_000)
    merged_sketches = sketches.merge_sketches(
        *map(sketches.molecule_sketches, (first_df, second_df))
    )
    estimates = collect_sorted_tuples(
        sketches.estimate_distinct_molecules(merged_sketches)
    )
    union_sketches = sketches.molecule_sketches(first_df.unionByName(second_df))
    assert estimates == collect_sorted_tuples(
        sketches.estimate_distinct_molecules(union_sketches)
    )
    assert [row[-1] for row in estimates] == pytest.approx(
        [200_000, 100_000, 100_000], rel=0.03
    )
    assert all(len(row["molecules"]) < 17_000 for row in collect_dicts(merged_sketches))


def test_hot_keys_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    n_rows = 200_000
    bucket = col("id") % 1000
    unique_key = col("id").cast("string")
    key = (
        when(bucket < 5, "hot").when(bucket < 7, "warm").when(bucket >= 307, unique_key)
    )
    frequent_df = sketches.estimate_frequent_values(
        spark.range(n_rows).select(key.alias("key")), ["key"]
    )
    counts = dict(collect_sorted_tuples(frequent_df, "key_value", "approx_rows"))
    assert counts == pytest.approx({None: 60_000, "hot": 1000}, abs=0.001 * n_rows)
