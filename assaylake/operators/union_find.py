"""Partition-local union-find for a connected-components pass, implemented in NumPy.

This module imports nothing from the package and is pickled by value, so the library does not need
to be installed on executors.
"""

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Limits a chunk to about a million edges at Spark's default batch size, regardless of partition size.
_BATCHES_PER_CHUNK = 100


def lowest_reachable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node in its component within each chunk of edges.

    Takes ``(node, neighbour, node_rank, neighbour_rank)`` batches and yields ``(node, into)``.
    """
    while edge_batches := list(islice(batches, _BATCHES_PER_CHUNK)):
        endpoints = _concat_columns(
            edge_batches, "node", "neighbour"
        ).dictionary_encode()
        node_indices = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[node_indices] = _concat_columns(
            edge_batches, "node_rank", "neighbour_rank"
        ).to_numpy()

        rank_order = np.argsort(ranks)
        nodes = endpoints.dictionary.take(rank_order)
        left, right = np.argsort(rank_order)[node_indices].reshape(2, -1)
        yield pa.record_batch(
            {"node": nodes, "into": nodes.take(find_roots(left, right, len(nodes)))}
        )


def _concat_columns(batches: list[pa.RecordBatch], *columns: str) -> pa.Array:
    return pa.concat_arrays([batch[column] for column in columns for batch in batches])


def find_roots(left: np.ndarray, right: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the lowest index in each node's component, using union-find with path compression."""
    root = np.arange(n_nodes)
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
    return root
