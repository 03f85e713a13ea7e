"""Tests that SimHash and embedding deduplication match brute-force pairwise comparison."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from assaylake.llm.embedding_dedup import find_near_duplicate_vectors
from assaylake.llm.simhash import find_close_pairs, drop_near_duplicates, simhash
from tests.helpers import make_df, collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpus import DOCS_SCHEMA, prose

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


@pytest.mark.parametrize("size", [1, 5])
def test_fingerprints_cover_full_text_for_any_shingle_size(spark, size):
    texts = [None, "", "a", "A b\x0cÉ", prose(1, 90_000), "x" + " " * 600_000 + "y"]
    docs_df = make_df(spark, DOCS_SCHEMA, list(enumerate(texts)))
    actual = collect_sorted_tuples(
        docs_df.select("doc_id", simhash(col("text"), size).alias("bits"))
    )
    assert [bits % 2**64 for _, bits in actual] == [
        brute_force.fingerprint(t, size) for t in texts
    ]


@pytest.mark.parametrize("distance", range(5))
def test_finds_exactly_the_pairs_within_hamming_distance(spark, distance):
    rng = random.Random(distance)
    fingerprints = {0, -1, -(2**63), 2**63 - 1}
    while len(fingerprints) < 80:
        fingerprints.add(rng.choice(sorted(fingerprints)) ^ 1 << rng.randrange(63))
    expected_pairs = [
        (left, right)
        for left in fingerprints
        for right in fingerprints
        if left < right and ((left ^ right) % 2**64).bit_count() <= distance
    ]
    nodes_df = make_df(spark, "node bigint", [(bits,) for bits in fingerprints])
    assert collect_sorted_tuples(find_close_pairs(nodes_df, distance)) == sorted(
        expected_pairs
    )


def test_keeps_one_row_per_near_duplicate_group(crowded_spark):
    text_a, text_b, text_c, text_d = (prose(seed, 3000) for seed in range(4))
    near_duplicate = text_a + " more"
    assert (
        brute_force.fingerprint(text_a) ^ brute_force.fingerprint(near_duplicate)
    ).bit_count() <= 2
    rows = [
        (5, text_a),
        (2, near_duplicate),
        (None, text_a),
        *[(7, text_b)] * 9,
        (7, text_c),
    ]
    rows += [(None, text_d), (None, text_d), (9, None), (8, "")]
    deduped_df = drop_near_duplicates(make_df(crowded_spark, DOCS_SCHEMA, rows))
    assert collect_sorted_tuples(deduped_df) == [
        (None, text_d),
        (2, near_duplicate),
        *sorted([(7, text_b), (7, text_c)]),
        (8, ""),
    ]


def make_clustered_vectors(dimension):
    """Return clustered vector rows and their near-duplicate adjacency matrix.

    One cluster holds about a third of the rows. The rest form small clusters with cosine
    similarities close to the threshold.
    """
    rng = np.random.default_rng(dimension)
    centroids = rng.standard_normal((150, dimension))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    cluster_ids = np.where(rng.random(900) < 1 / 3, 0, rng.integers(0, 150, 900))
    vectors = centroids[cluster_ids] + rng.normal(
        0, 0.135 / np.sqrt(dimension), (900, dimension)
    )
    vectors[::10] = vectors[5::10]
    labels = rng.integers(0, 2, 900)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels == labels[:, None])
        & ~np.eye(900, dtype=bool)
    )
    return list(zip(range(900), vectors.tolist(), labels.tolist())), adjacency


@pytest.mark.parametrize("dimension", [3, 64])
def test_small_cells_and_blocks_count_each_edge_exactly_once(spark, dimension):
    rows, adjacency = make_clustered_vectors(dimension)
    min_ids = brute_force.min_component_ids(range(len(rows)), adjacency)
    expected = [
        (i, adjacency[i].sum(), min_ids[i], i == min_ids[i]) for i in range(len(rows))
    ]
    result_df = find_near_duplicate_vectors(
        make_df(spark, VECTORS_SCHEMA, rows), cell_rows=20, block_rows=50
    )
    assert collect_sorted_tuples(result_df) == expected


def test_reduced_search_radius_maintains_high_recall(spark):
    rows, adjacency = make_clustered_vectors(64)
    result_df = find_near_duplicate_vectors(
        make_df(spark, VECTORS_SCHEMA, rows), cell_rows=20, reach=0.25
    )
    n_links = np.array(
        [count for _, count in collect_sorted_tuples(result_df, "vec_id", "n_links")]
    )
    assert (n_links <= adjacency.sum(axis=1)).all()
    assert n_links.sum() >= 0.9 * adjacency.sum()


def test_cosine_threshold_is_inclusive_and_scale_invariant(spark):
    rows = [
        (1, [1e200, 0], 1),
        (2, [4e-200, 0], 2),
        (3, [0, -1], None),
        (4, [3, -4], 3),
    ]
    result_df = find_near_duplicate_vectors(
        make_df(spark, VECTORS_SCHEMA, rows), min_cosine=0.8, within=None
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 1, 3, True),
        (4, 1, 3, False),
    ]
