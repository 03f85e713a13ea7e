"""Tests for molecule, assay and target graph operators on worst-case topologies."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from assaylake.models.suggestions import suggest_targets
from assaylake.operators.components import connected_components
from assaylake.operators.dense_core import dense_core
from assaylake.operators.joins import blocked_join
from assaylake.operators.overlap import compute_target_overlap
from assaylake.operators.similarity import find_similar_assays
from assaylake.operators.skew import HOT_KEY_SETTING
from assaylake.operators.union_find import lowest_reachable
from tests.expectations import group_rows
from tests.helpers import (
    NAN,
    make_activity,
    collect_dicts,
    make_df,
    silver,
    collect_sorted_tuples,
    work_of,
)

NODES = st.integers(0, 30)


def find_connected_components(edges):
    components = set()
    for edge in edges:
        incident_components = {
            nodes for nodes in components if nodes.intersection(edge)
        }
        components = components - incident_components | {
            frozenset(edge).union(*incident_components)
        }
    return components


def make_activities_from_sets(spark, column, molecule_sets):
    """Create one activity per molecule in each set, with the set's name in ``column``."""
    rows = [
        make_activity(molecule_id=m, **{column: name})
        for name in molecule_sets
        for m in molecule_sets[name]
    ]
    return silver(spark, rows)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(NODES, NODES), min_size=1), st.permutations(range(31)))
def test_union_find_returns_lowest_ranked_node_of_each_component(edges, rank):
    rows = [
        {"node": a, "neighbour": b, "node_rank": rank[a], "neighbour_rank": rank[b]}
        for a, b in edges
    ]
    (label_batch,) = lowest_reachable(iter(pa.Table.from_pylist(rows).to_batches(10)))
    assert dict(zip(*label_batch.to_pydict().values())) == {
        node: min(nodes, key=rank.__getitem__)
        for nodes in find_connected_components(edges)
        for node in nodes
    }


def test_connected_components_of_long_chain_and_hub_across_partitions(spark):
    session = spark.newSession()
    session.conf.set(HOT_KEY_SETTING, "100")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    edges = (
        [(n, n + 1) for n in range(1000)]
        + [(-1, -n) for n in range(2, 500)]
        + [(2000, 2001)]
    )
    labels_df = connected_components(
        make_df(session, "node int, neighbour int", [*edges, (3000, 3000)])
    )
    components = [
        [row["node"] for row in rows]
        for rows in group_rows(collect_dicts(labels_df), "component").values()
    ]
    assert sorted(map(sorted, components)) == sorted(
        map(sorted, find_connected_components(edges))
    )


def test_dense_core_prunes_until_convergence_without_broadcasts(
    crowded_spark, monkeypatch
):
    monkeypatch.setattr("assaylake.operators.dense_core.MAX_BROADCAST_KEYS", 0)
    ring = {f"ring {n}": [f"M{n}", f"M{(n + 1) % 3}"] for n in range(3)}
    tail = {f"tail {n}": [f"M{n}", f"M{n + 1}"] for n in range(2, 6)}
    star = {f"star {n}": ["M6"] for n in range(10)}
    activities_df = make_activities_from_sets(
        crowded_spark, "assay_id", ring | tail | star
    )
    core_df = dense_core(activities_df, min_assays=2, min_molecules=2)
    assert collect_sorted_tuples(core_df) == sorted(
        (m, assay, 2, 2) for assay in ring for m in ring[assay]
    )


def test_similar_assays_match_brute_force(spark):
    rng = random.Random(3)
    panels = [[f"M{n}" for n in range(start, start + 16)] for start in (0, 8, 100)]
    molecule_sets = {
        f"A{n}": {"control", *rng.sample(rng.choice(panels), rng.randrange(8, 17))}
        | {f"only in A{n} {k}" for k in range(rng.choice([0, 0, 1, 4]))}
        for n in range(90)
    }
    expected = [
        (a, b, len(molecule_sets[a] & molecule_sets[b]), jaccard)
        for a, b in combinations(
            sorted(name for name in molecule_sets if len(molecule_sets[name]) >= 10), 2
        )
        if (
            jaccard := len(molecule_sets[a] & molecule_sets[b])
            / len(molecule_sets[a] | molecule_sets[b])
        )
        >= 0.7
    ]
    assert {0.7, 1.0} <= {jaccard for *_, jaccard in expected}
    assert (
        collect_sorted_tuples(
            find_similar_assays(
                make_activities_from_sets(spark, "assay_id", molecule_sets)
            )
        )
        == expected
    )


def test_control_molecules_count_towards_overlap_but_are_insufficient_alone(spark):
    molecule_sets = {
        f"T{n:03d}": ["control 1", "control 2", f"M{n}"] for n in range(300)
    }
    molecule_sets["T299"].append("M0")
    overlaps_df = compute_target_overlap(
        make_activities_from_sets(spark, "target_id", molecule_sets)
    )
    assert collect_sorted_tuples(overlaps_df) == [("T000", "T299", 3, 3, 4, 0.75)]


def compute_set_overlaps(sets, min_shared):
    return [
        (a, b, n_shared, len(sets[a]), len(sets[b]), n_shared / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if (n_shared := len(sets[a] & sets[b])) >= min_shared
    ]


@pytest.mark.parametrize(
    ("session", "min_shared"),
    [("spark", 1), ("spark", 3), ("spark", 12), ("crowded_spark", 3)],
)
def test_overlaps_of_edge_case_rows_match_brute_force(request, session, min_shared):
    rng = random.Random(5)
    molecules = ["", *(f"M{n}" for n in range(24))]
    targets = ["", *(f"T{n}" for n in range(20))]
    molecule_sets = {
        name: set(rng.sample(molecules, size)) for size, name in enumerate(targets, 1)
    }
    for name in targets[::3] + targets[1::3]:
        molecule_sets[name] |= {"twin 1", "twin 2", f"only on {name}"}
    rows = [
        make_activity(target_id=name, molecule_id=m)
        for name in molecule_sets
        for m in sorted(molecule_sets[name])
    ]
    ignored_rows = [
        *(make_activity(target_id=None, molecule_id=name) for name in molecules),
        *(make_activity(target_id=name, molecule_id=None) for name in targets),
        *(
            make_activity(target_id=name, potency_value=v)
            for name in targets
            for v in (None, NAN, 5.9)
        ),
    ]
    activities_df = silver(
        request.getfixturevalue(session), rows + rows[::2] + ignored_rows
    )
    assert (
        collect_sorted_tuples(compute_target_overlap(activities_df, min_shared))
        == compute_set_overlaps(molecule_sets, min_shared)
        != []
    )


def test_target_pairs_are_shuffled_once_when_lookup_tables_are_small(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    rng = random.Random(5)
    molecules = [f"M{n}" for n in range(12)]
    molecule_sets = {f"T{n}": set(rng.sample(molecules, 8)) for n in range(200)}
    with work_of(session) as metrics:
        overlaps = collect_sorted_tuples(
            compute_target_overlap(
                make_activities_from_sets(session, "target_id", molecule_sets)
            )
        )
    assert overlaps == compute_set_overlaps(molecule_sets, 3)
    assert metrics.rows_shuffled < 1.5 * len(overlaps)


def test_identical_assay_pairs_are_distributed_across_partitions(spark):
    rows = [
        make_activity(assay_id=f"A{n}", molecule_id=f"M{m}")
        for n in range(1500)
        for m in range(10)
    ]
    partition_ids_df = find_similar_assays(silver(spark, rows)).select(
        spark_partition_id().alias("task")
    )
    partition_sizes = [
        size
        for _, size in collect_sorted_tuples(partition_ids_df.groupBy("task").count())
    ]
    assert sum(partition_sizes) == 1500 * 1499 // 2
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


def test_control_molecules_with_identical_targets_are_joined_once(spark, monkeypatch):
    def blocked_join_spy(*args):
        joined_df = blocked_join(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    join_row_counts = []
    monkeypatch.setattr("assaylake.operators.overlap.blocked_join", blocked_join_spy)
    rows = [
        make_activity(target_id=f"T{n}", molecule_id=f"M{m}")
        for n in range(30)
        for m in range(10)
    ]
    assert suggest_targets(silver(spark, rows)).isEmpty()
    assert collect_sorted_tuples(
        compute_target_overlap(silver(spark, rows)), "n_shared"
    ) == [(10,)] * (30 * 29 // 2)
    assert join_row_counts == [30 * 30] * 2


def test_dense_core_job_count_does_not_scale_with_chain_length(spark):
    def count_jobs(chain_length):
        edges = [
            (f"M{n}", f"A{n + step}") for n in range(chain_length) for step in (0, 1)
        ]
        df = silver(
            spark,
            [
                make_activity(molecule_id=molecule, assay_id=assay)
                for molecule, assay in edges
            ],
        )
        with work_of(spark) as metrics:
            assert dense_core(df, 2, 2).count() == 0
        return metrics.n_jobs

    assert count_jobs(400) <= count_jobs(20) + 3
