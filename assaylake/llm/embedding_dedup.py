"""Find near-duplicate embeddings by cosine similarity within spherical k-means cells.

Identical vectors are deduplicated before comparison. Each distinct vector is assigned to its
nearest (primary) cell and replicated to cells with a nearby boundary, so links across boundaries
are not missed. Each cell is split into tiles of bounded size, each one matrix product in a task,
which distributes skewed cells across the cluster. A tile returns a count and one edge per vector
rather than every matching pair.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    array_union,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    forall,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from assaylake.llm.groups import with_component_min
from assaylake.llm.rows import digest
from assaylake.llm.sampling import collect_training_sample
from assaylake.llm.spherical_cells import (
    ROWS_PER_CHUNK,
    assign_cells,
    l2_normalise,
    spherical_kmeans,
    to_matrix,
)
from assaylake.operators.joins import (
    equi_join,
    lookup_join,
    salted_join,
    repartition_for_fan_out,
)
from assaylake.operators.skew import HotKeys
from assaylake.operators.union_find import find_roots
from assaylake.scratch import Staged

_SAMPLE_ROWS_PER_CELL = 64
_CELL_KEYS = ["scope", "cell"]
_TILE_KEYS = [*_CELL_KEYS, "tile_row", "tile_column"]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    within: str | None = "label",
    *,
    reach: float = 1.0,
    cell_rows: int = 2048,
    block_rows: int = 4096,
    max_cells: int = 4096,
    max_sample: int = 65_536,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding)`` row.

    Two rows are linked if they have the same non-null value in the ``within`` column, the same
    vector dimension, and a double-precision cosine similarity of at least ``min_cosine``.
    ``component_id`` is the smallest id in the connected component, and rows with that id are marked
    ``kept``. Vectors that are null, empty or zero, or contain a null or non-finite value, have no
    links. Duplicate rows are linked to each other. A null id never identifies a component, and its
    row is kept only if every id in the component is null. Other columns are ignored.

    Up to ``max_cells`` cells of about ``cell_rows`` are fitted on at most ``max_sample`` vectors.
    These settings and ``block_rows`` affect only performance. A ``reach`` of 1 finds every link;
    lower values probe fewer cells and may miss links, and 0 probes only primary cells.
    """
    if not -1 <= min_cosine <= 1 or reach < 0:
        raise ValueError("min_cosine must be from -1 to 1, and reach not negative")
    vector = col("embedding")
    label = col(within) if within else lit(True)
    is_valid = label.isNotNull() & _is_finite_nonzero(vector)
    keyed_df = vectors.select(
        "vec_id",
        when(is_valid, digest(label, vector)).alias("node"),
        digest(label, array_size(vector)).alias("scope"),
        vector,
    )
    members = Staged(keyed_df.select("vec_id", "node"))
    grouped = keyed_df.filter(col("node").isNotNull()).groupBy(
        "node", "scope", "embedding"
    )
    with Staged(
        grouped.agg(count("*").alias("weight"), F.min("vec_id").alias("first"))
    ) as points:
        margin = reach * math.sqrt(2 - 2 * min_cosine) / 2
        assigned = _assign_points_to_cells(
            points, margin, cell_rows, max_cells, max_sample
        )

    def find_links(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, min_cosine)

    tiles = repartition_for_fan_out(
        _explode_tiles(assigned, block_rows), _TILE_KEYS
    ).groupBy(*_TILE_KEYS)
    links_df = Staged(
        tiles.applyInArrow(find_links, "node binary, neighbour binary, n long")
    ).rows
    nodes_df = assigned.rows.select("node", "weight", "first")
    labelled_df = with_component_min(
        nodes_df, links_df.select("node", "neighbour"), "first"
    )
    counts_df = links_df.groupBy("node").agg(F.sum("n").alias("n"))
    components_df = equi_join(labelled_df, counts_df.hint("merge"), ["node"], "left")
    hot_nodes = HotKeys(members.rows, ["node"], members.n_rows)
    component_id = coalesce("least", "vec_id")
    return salted_join(
        members.rows, components_df, ["node"], "left", hot=hot_nodes
    ).select(
        "vec_id",
        (coalesce("n", lit(0)) + coalesce("weight", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return coalesce(is_finite & exists(vector, lambda value: value != 0), lit(False))


def _assign_points_to_cells(
    points: Staged, margin: float, cell_rows: int, max_cells: int, max_sample: int
) -> Staged:
    """Add a ``cells`` column to the points. Scopes share centroids; small scopes use a subset."""
    cell_count = least(ceil(count("*") / cell_rows), lit(max_cells)).alias("n_cells")
    with Staged(
        points.rows.groupBy("scope").agg(cell_count), k=F.max("n_cells")
    ) as scopes:
        k, centroids = scopes.stats["k"] or 1, np.ones((1, 1))
        if k > 1:
            size = min(max_sample, k * _SAMPLE_ROWS_PER_CELL)
            sample = collect_training_sample(points.rows.select("embedding"), size)[
                "embedding"
            ]
            centroids = spherical_kmeans(
                l2_normalise(to_matrix(sample.combine_chunks())), k
            )

        def assign_batch(vectors: pa.Array, n_cells: pa.Array) -> pa.Array:
            limits = n_cells.to_numpy()
            starts = range(0, len(vectors), ROWS_PER_CHUNK)
            chunks = (slice(start, start + ROWS_PER_CHUNK) for start in starts)
            return pa.concat_arrays(
                [
                    assign_cells(vectors[chunk], limits[chunk], centroids, margin)
                    for chunk in chunks
                ]
            )

        hot_scopes = HotKeys(points.rows, ["scope"], points.n_rows)
        joined_df = lookup_join(points.rows, scopes.rows, ["scope"], hot=hot_scopes)
        cells = arrow_udf(assign_batch, "array<int>")("embedding", "n_cells")
        assigned_df = joined_df.withColumn("cells", cells).drop("n_cells")
        return Staged(assigned_df, n_members=F.sum(array_size("cells")))


def _explode_tiles(assigned: Staged, block_rows: int) -> DataFrame:
    """Emit each point once per tile of its cells' grids (primary members by all members)."""
    members_df = assigned.rows.select("*", posexplode("cells").alias("place", "cell"))
    is_primary = col("place") == 0
    grids_df = members_df.groupBy(*_CELL_KEYS).agg(
        ceil(count_if(is_primary) / block_rows).alias("height"),
        ceil(count("*") / block_rows).alias("width"),
        count("*").alias("size"),
    )
    grids_df = grids_df.filter((col("height") > 0) & (col("size") > 1))
    hot_cells = HotKeys(members_df, _CELL_KEYS, assigned.stats["n_members"] or 0)
    row = when(is_primary, pmod(xxhash64(lit(0), "node"), col("height")))
    column = pmod(xxhash64(lit(1), "node"), col("width"))
    bucketed_df = lookup_join(
        members_df, grids_df, _CELL_KEYS, hot=hot_cells
    ).withColumns({"i": row, "j": column})

    def list_tiles(
        length_col: str, tile_row: Column | None, tile_column: Column | None
    ) -> Column:
        def build_tile(index: Column) -> Column:
            coords = (
                index if fixed is None else fixed for fixed in (tile_row, tile_column)
            )
            return struct(
                *(value.alias(name) for value, name in zip(coords, _TILE_KEYS[2:]))
            )

        return transform(sequence(lit(0), col(length_col) - 1), build_tile)

    column_tiles = list_tiles("height", None, col("j"))
    row_tiles = list_tiles("width", col("i"), None)
    tiles = when(is_primary, array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    return bucketed_df.select("*", inline(tiles)).select(
        *_TILE_KEYS,
        *("node", "weight", "cells", "embedding"),
        col("i").eqNullSafe(col("tile_row")).alias("is_row"),
        (col("j") == col("tile_column")).alias("is_column"),
    )


def _find_tile_links(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each linked point's count of linked rows and its component root within this tile."""
    tile = tile.sort_by("node")
    vectors = to_matrix(tile["embedding"].combine_chunks())
    norms = np.linalg.norm(vectors, axis=1)
    weights = tile["weight"].to_numpy()
    rows, columns = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_row", "is_column")
    )
    cell = tile["cell"][0].as_py()
    cells = tile["cells"].combine_chunks()
    primary = pc.list_element(cells, 0).to_numpy()
    memberships = (
        pc.list_parent_indices(cells).to_numpy() << 32 | cells.flatten().to_numpy()
    )

    indices = roots = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    column_vectors = vectors[columns].T
    for chunk in np.array_split(rows, len(rows) // ROWS_PER_CHUNK + 1):
        cosines = (
            vectors[chunk] @ column_vectors / np.outer(norms[chunk], norms[columns])
        )
        left, right = np.nonzero(cosines >= min_cosine)
        left, right = chunk[left], columns[right]
        # Deduplicate pairs: primary members are paired twice in this cell, and two points
        # replicated to each other's primary cell are paired in both cells.
        in_lower_cell = (primary[right] < cell) & np.isin(
            left << 32 | primary[right], memberships
        )
        is_canonical = np.where(primary[right] == cell, left < right, ~in_lower_cell)
        left = left[is_canonical]
        right = right[is_canonical]
        np.add.at(n_links, left, weights[right])
        np.add.at(n_links, right, weights[left])
        roots = find_roots(np.append(left, indices), np.append(right, roots), len(tile))
    linked = np.flatnonzero(n_links)
    edges = {
        "node": tile["node"].take(linked),
        "neighbour": tile["node"].take(roots[linked]),
    }
    return pa.table(edges | {"n": n_links[linked]})
