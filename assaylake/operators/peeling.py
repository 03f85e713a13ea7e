"""Partition-local k-core peeling of low-degree nodes from the bipartite molecule-assay graph.

The module imports nothing from the package and is pickled by value, so executors do not need the
library installed.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCHES_PER_CHUNK = 50


def peel_locally(
    batches: Iterator[pa.RecordBatch], min_assays: int, min_molecules: int
) -> Iterator[pa.RecordBatch]:
    """Iteratively remove low-degree nodes within each chunk and yield the remaining edges.

    Takes ``(molecule_id, assay_id, molecule_assays, assay_molecules)``. The counts are global
    degrees, which other tasks can only lower, so a node below its minimum here is safe to remove.
    """
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        table = pa.Table.from_batches(chunk)
        excess_degree, edge_ids_by_node, edges = {}, defaultdict(list), []
        for molecule, assay, n_assays, n_molecules in zip(*table.to_pydict().values()):
            endpoints = ("molecule", molecule), ("assay", assay)
            excess_degree.update(
                zip(endpoints, (n_assays - min_assays, n_molecules - min_molecules))
            )
            for node in endpoints:
                edge_ids_by_node[node].append(len(edges))
            edges.append(endpoints)

        keep_mask = [True] * len(edges)
        nodes_to_remove = [node for node, excess in excess_degree.items() if excess < 0]
        while nodes_to_remove:
            for edge_id in filter(
                keep_mask.__getitem__, edge_ids_by_node[nodes_to_remove.pop()]
            ):
                keep_mask[edge_id] = False
                for node in edges[edge_id]:
                    excess_degree[node] -= 1
                    if excess_degree[node] == -1:
                        nodes_to_remove.append(node)
        yield from table.select(["molecule_id", "assay_id"]).filter(
            keep_mask
        ).to_batches()
