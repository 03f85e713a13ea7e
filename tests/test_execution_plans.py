"""Test Spark execution plans for predicate pushdown, pruning, join strategies, and shuffle counts."""

import re

import pytest

from assaylake.queries import gold, ingest, pages, potency, profile, quality, tables
from assaylake.streaming.runner import VersionedStateTable
from tests.helpers import get_query_plan, collect_sorted_tuples


def find_nodes(plan, pattern):
    return re.findall(rf"^\(\d+\) ({pattern})", plan, re.MULTILINE)


def count_nodes(plan, name):
    return len(find_nodes(plan, name))


def test_type_filter_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_query_plan(tables.filter_by_type(spark, data_dir))
    assert "EqualTo(standard_type,KI)" in plan
    assert (
        "struct<activity_id:bigint,standard_type:string,standard_value:double>" in plan
    )


def test_partitioned_read_uses_partition_pruning(spark, data_dir):
    df = tables.read_type_partition(spark, data_dir, "T1/2")
    assert re.search(
        r"PartitionFilters: .*standard_type#\d+ = T1/2", get_query_plan(df)
    )
    assert df.count() == tables.filter_by_type(spark, data_dir, "T1/2").count() > 0
    with pytest.raises(ValueError, match="empty type"):
        tables.read_type_partition(spark, data_dir, "")


def test_gold_pushes_down_filters_and_takes_top_n_without_global_sort(spark, data_dir):
    plan = get_query_plan(gold.most_potent_pairs(spark, data_dir))
    assert (
        "EqualTo(standard_type,IC50)" in plan and "EqualTo(standard_units,nM)" in plan
    )
    assert "document_id" not in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_small_lookup_uses_broadcast_join_without_shuffle(spark, data_dir):
    plan = get_query_plan(profile.join_target_descriptions(spark, data_dir))
    assert (count_nodes(plan, "BroadcastHashJoin"), count_nodes(plan, "Exchange")) == (
        1,
        0,
    )


def test_micro_batch_state_lookup_filters_before_shuffle(crowded_spark, folder):
    table = VersionedStateTable(crowded_spark, folder, "id bigint", ["id"])
    table.update(0, lambda: crowded_spark.range(100))
    table.update(1, lambda: crowded_spark.range(99, 102))
    matched_df = table.touched_by(crowded_spark.range(98, 101).hint("broadcast"))

    # The first scan reads the snapshot, which must be semi-joined before it is shuffled.
    nodes = find_nodes(
        get_query_plan(matched_df), "Scan parquet|BroadcastHashJoin|Exchange"
    )
    assert nodes[:2] == ["Scan parquet", "BroadcastHashJoin"]
    assert collect_sorted_tuples(matched_df) == [(98,), (99,), (100,)]


def test_unused_body_column_is_pruned(spark, data_dir):
    assert "body" not in get_query_plan(ingest.pending_page_requests(spark, data_dir))


def test_recorded_bodies_are_never_broadcast(spark, data_dir):
    plan = get_query_plan(ingest.fetch_with_retry(spark, data_dir))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (pages.silver_gate_report, 2),
        (quality.silver_quality_report, 2),
        (quality.potency_value_mismatches, 0),
        (profile.table_profile, 2),
        (gold.gold_exclusion_reasons, 1),
        (potency.potency_by_type_matrix, 1),
    ],
)
def test_reports_have_expected_shuffle_count_and_no_python_udfs(
    spark, data_dir, query, n_shuffles
):
    plan = get_query_plan(query(spark, data_dir))
    assert count_nodes(plan, "Exchange") == n_shuffles
    assert not re.search("Python|InArrow|InPandas", plan)
