"""Test that skew handling distributes hot keys across tasks without changing results."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    nullif,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from assaylake.operators import skew
from assaylake.operators.group_totals import with_group_totals
from assaylake.operators.joins import (
    blocked_join,
    broadcast_join,
    equi_join,
    lookup_join,
    salted_join,
)
from assaylake.operators.ordered import (
    GroupWindows,
    add_row_numbers,
    apply_group_windows,
)
from assaylake.operators.quantiles import exact_quantiles, interpolated, nearest_rank
from assaylake.operators.skew import HOT_KEY_SETTING, HotKeys
from assaylake.queries.profile import join_assay_descriptions
from assaylake.sources.datasets import save_parquet
from tests.expectations import group_rows
from tests.helpers import (
    make_activity,
    collect_dicts,
    make_df,
    get_query_plan,
    silver,
    collect_sorted_tuples,
)

N_ROWS = 1200


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed rows (1/2 'hot' keys, 1/6 null keys) with partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_SETTING, "50")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    row_id = col("id")
    key = when(row_id % 2 == 0, "hot").when(
        row_id % 3 != 0, (row_id % 97).cast("string")
    )
    value = (pmod(xxhash64(row_id), lit(40)) / 4).alias("value")
    return session.range(0, N_ROWS, 1, 16).select("id", key.alias("key"), value)


@pytest.fixture(scope="module")
def lookup(rows):
    entries = [("hot", "a"), ("hot", "b"), (None, "c"), ("1", None), ("unused", "d")]
    return make_df(rows.sparkSession, "key string, description string", entries)


def max_hot_key_task_share(df):
    with_partition_id = df.withColumn("task", spark_partition_id())
    hot_rows = [row for row in collect_dicts(with_partition_id) if row["key"] == "hot"]
    return max(map(len, group_rows(hot_rows, "task").values())) / len(hot_rows)


def test_detects_only_frequent_keys_as_hot(rows):
    hot_keys = HotKeys(rows, ["key"])
    regular_df, hot_df = hot_keys.separate(rows)
    assert collect_sorted_tuples(hot_df.select("key").distinct()) == [(None,), ("hot",)]
    assert collect_sorted_tuples(regular_df.union(hot_df)) == collect_sorted_tuples(
        rows
    )
    assert not HotKeys(rows, ["id"])


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_equi_join(rows, lookup, how, null_safe):
    salted_df = salted_join(rows, lookup, ["key"], how, null_safe=null_safe)
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        equi_join(rows, lookup, ["key"], how, null_safe=null_safe)
    )


def test_hot_key_is_distributed_across_tasks(rows, lookup):
    assert max_hot_key_task_share(equi_join(rows, lookup, ["key"])) == 1
    for result_df in (
        salted_join(rows, lookup, ["key"]),
        add_row_numbers(rows, ["key"], ["id"], "place"),
        with_group_totals(rows, ["key"], {"size": count("*")}),
    ):
        assert max_hot_key_task_share(result_df) <= 0.4


def test_lookup_is_broadcast_only_within_size_threshold(rows, lookup):
    broadcast_df = broadcast_join(rows, lookup, ["key"])
    shuffled_df = broadcast_join(rows, lookup, ["key"], max_bytes=100)
    assert "BroadcastHashJoin" in get_query_plan(broadcast_df)
    assert "Broadcast" not in get_query_plan(shuffled_df)
    assert (
        collect_sorted_tuples(broadcast_df)
        == collect_sorted_tuples(shuffled_df)
        == collect_sorted_tuples(rows.join(lookup, "key"), *broadcast_df.columns)
    )


def test_large_highly_compressed_lookup_is_not_broadcast(spark, folder):
    assay_id = concat(lit("A"), "id").alias("assay_id")
    assays_df = spark.range(20_000).select(
        assay_id, lit("x" * 20_000).alias("description")
    )
    assays_df.write.parquet(f"{folder}/assays.parquet")
    silver(spark, [make_activity(1), make_activity(2)]).write.parquet(
        f"{folder}/silver_activities.parquet"
    )

    joined_df = join_assay_descriptions(spark, folder)
    assert len(collect_dicts(joined_df)) == 2
    assert "Broadcast" not in get_query_plan(joined_df)


def test_lookup_join_chooses_strategy_from_known_row_count(spark):
    ids = spark.range(10)
    assert "Broadcast" in get_query_plan(lookup_join(ids, ids, ["id"], lookup_rows=10))
    assert "Broadcast" not in get_query_plan(
        lookup_join(ids, ids, ["id"], lookup_rows=10**9)
    )


def test_hot_key_from_single_file_is_distributed_across_tasks(rows, lookup, folder):
    single_file_df = save_parquet(rows.coalesce(1), folder).rows
    assert max_hot_key_task_share(salted_join(single_file_df, lookup, ["key"])) <= 0.4


def test_detects_hot_key_in_highly_compressed_data(spark, folder):
    dataset = save_parquet(
        spark.range(0, 500_000, 1, 1).select(lit("hot").alias("key")), folder
    )
    assert HotKeys(dataset.rows, ["key"])


def test_splits_all_hot_keys_when_max_listed_keys_is_exceeded(
    rows, lookup, monkeypatch
):
    def run_operators():
        return [
            salted_join(rows, lookup, ["key"], "left", null_safe=True),
            add_row_numbers(rows, ["key"], ["id"], "place"),
            with_group_totals(rows, ["key"], {"size": count("*")}),
        ]

    baseline_results = [
        collect_sorted_tuples(result_df) for result_df in run_operators()
    ]
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 0)
    _, hot_df = HotKeys(rows, ["key"]).separate(rows)
    assert collect_sorted_tuples(hot_df.select("key").distinct()) == [(None,), ("hot",)]
    for result_df, expected in zip(run_operators(), baseline_results):
        assert collect_sorted_tuples(result_df) == expected
        assert max_hot_key_task_share(result_df) <= 0.4


def test_blocked_join_matches_equi_join(rows, lookup):
    bound = {"bound": lit(N_ROWS)}
    blocked_df = blocked_join(
        rows.withColumns(bound), lookup.withColumns(bound), "key", "bound", "id"
    )
    assert collect_sorted_tuples(blocked_df.drop("bound")) == collect_sorted_tuples(
        equi_join(rows, lookup, ["key"])
    )


def test_sliced_windows_match_unsliced_when_filter_empties_slices(rows):
    def add_window_columns(df, windows):
        df = windows.previous(df, nullif("value", lit(1)), "before")
        df = windows.total(df, col("value"), "total").filter(
            ~col("id").between(200, 700)
        )
        df = windows.following(df, col("id"), "after")
        return windows.running_sum(df, col("value"), "so_far")

    sliced_df = apply_group_windows(rows, ["key"], ["id"], add_window_columns)
    assert collect_sorted_tuples(sliced_df) == collect_sorted_tuples(
        add_window_columns(rows, GroupWindows(["key"], ["id"]))
    )


def test_group_totals_match_window_aggregates(rows):
    values_df = rows.drop("id")
    aggs = {"size": count("*"), "lowest": F.min("value")}
    window_aggs = {
        name: agg.over(Window.partitionBy("key")) for name, agg in aggs.items()
    }
    result_df = with_group_totals(values_df, ["key"], aggs, lambda df: df.distinct())
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        values_df.distinct().withColumns(window_aggs)
    )


def test_quantiles_are_exact(rows):
    quantiles = {"quartile": interpolated(0.25), "p95": nearest_rank(Fraction(95, 100))}
    groups = group_rows(collect_dicts(rows), "key")
    actual = collect_dicts(exact_quantiles(rows, ["key"], "value", quantiles))
    assert len(actual) == len(groups)
    for row in actual:
        values = sorted(record["value"] for record in groups[row["key"]])
        assert row["quartile"] == pytest.approx(np.quantile(values, 0.25))
        assert row["p95"] == values[(95 * len(values) - 1) // 100]
