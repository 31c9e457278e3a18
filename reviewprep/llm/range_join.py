"""Group near-duplicate embeddings with an exact metric range join.

For unit vectors, a cosine threshold is equivalent to a Euclidean radius r. Each label's vectors are
partitioned into cells, and a vector's home cell is that of its nearest pivot. The vector is
replicated only to the cells that may contain a neighbour according to the triangle inequality (see
``pivot_cells``). Each cell is then joined independently.

Pruning is effective for clustered vectors. For vectors spread uniformly over many dimensions it
prunes little, and the join costs as much as a blocked all-pairs comparison within each label.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewprep.functions.names import named
from reviewprep.llm.arrays import to_matrix
from reviewprep.llm.columns import is_finite_vector
from reviewprep.llm.linking import UnionFind, min_per_component
from reviewprep.llm.pivot_cells import Cells
from reviewprep.llm.tiles import split_tile_sides, group_into_tiles
from reviewprep.scratch import stage

_MIN_PIVOTS = 32
_MAX_PIVOT_BYTES = 32 * 1024 * 1024
_PAIRS_PER_BATCH = 1 << 20


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
    cell_size: int = 8192,
) -> DataFrame:
    """Return one row per vector with ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their double-precision cosine similarity is at least ``min_cosine``.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest id in the
    connected component, and ``kept`` is true if the row has that id. Exact duplicates are compared
    once, and pairs are counted without materializing the full list. One pivot is sampled per
    ``cell_size`` vectors, up to 32 MiB of pivots, and a cell of more than twice that size is split
    across several tasks.

    Only vectors with the same dimension and, if ``label_column`` is set, the same label are
    compared. A row has no links if its label is null or its vector is null, empty or zero, or
    contains a null or non-finite value. Duplicate rows are linked to each other. Rows with a null
    id can be linked, but never supply a component id and are never kept. Other columns are ignored.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be between -1 and 1")
    label = named(label_column) if label_column else F.lit(0)
    vector = named(vector_column)
    is_valid = (
        label.isNotNull()
        & is_finite_vector(vector)
        & F.exists(vector, lambda x: x != 0)
    )
    vectors_df = embeddings.select(named(id_column), label, F.when(is_valid, vector))
    vectors_df = vectors_df.toDF("vec_id", "label", "vector")
    distinct = (
        vectors_df.filter(F.col("vector").isNotNull())
        .groupBy("label", "vector")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"))
        .withColumns(
            {"node": F.monotonically_increasing_id(), "length": F.size("vector")}
        )
    )
    nodes = stage(
        distinct.withColumn("space_hash", F.xxhash64("label", "length")), "vectors"
    )
    radius = math.sqrt(2 - 2 * min_cosine)
    pivots_by_space = _sample_pivots(nodes, cell_size)
    cells = {
        space: Cells.around(pivots, radius) for space, pivots in pivots_by_space.items()
    }
    cells = nodes.sparkSession.sparkContext.broadcast(cells)

    def join_cell(tile: pa.Table) -> pa.Table:
        return _join_cell(
            tile, cells.value.get(tile["space_hash"][0].as_py()), min_cosine
        )

    tiles = group_into_tiles(
        _assign_to_cells(nodes, cells),
        ["space", "cell"],
        "node",
        2 * cell_size,
        2 * cell_size,
    )
    edges = stage(
        tiles.applyInArrow(join_cell, "node long, root long, links long"), "neighbours"
    )
    components = min_per_component(
        nodes.select("node", "least"), edges.select("node", "root")
    )
    node_stats = (
        nodes.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(components.toDF("node", "lowest"), "node", "left")
        .select(
            "label",
            "vector",
            (F.zeroifnull("links") + F.col("copies") - 1).alias("links"),
            F.coalesce("lowest", "least").alias("least"),
        )
    )
    component_id = F.coalesce("least", "vec_id")
    return vectors_df.join(
        stage(node_stats, "outcomes"), ["label", "vector"], "left"
    ).select(
        "vec_id",
        F.zeroifnull("links").alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def _assign_to_cells(nodes: DataFrame, cells: Broadcast) -> DataFrame:
    """Emit a build row for each vector's home ``cell`` and a probe row per candidate cell."""

    @F.arrow_udf("array<int>")
    def route_to_cells(spaces: pa.Array, vectors: pa.Array) -> pa.Array:
        spaces, routes = spaces.to_numpy(), [[0, 0]] * len(spaces)
        for space in cells.value.keys() & set(spaces.tolist()):
            rows = np.flatnonzero(spaces == space)
            for row, cell_ids in zip(
                rows,
                cells.value[space].routes(_l2_normalize(to_matrix(vectors.take(rows)))),
            ):
                routes[row] = cell_ids
        return pa.array(routes, pa.list_(pa.int32()))

    routed = nodes.select(
        F.struct("label", "length").alias("space"),
        "space_hash",
        "node",
        "copies",
        "vector",
        route_to_cells("space_hash", "vector").alias("route"),
    )
    routed = stage(routed, "routes").withColumn("home", F.col("route")[0])
    assignments = routed.select("*", F.posexplode("route").alias("turn", "cell"))
    return assignments.withColumn("is_home", F.col("turn") == 0).drop("route", "turn")


def _sample_pivots(nodes: DataFrame, cell_size: int) -> dict[int, np.ndarray]:
    """Sample unit pivots in proportion to each space's size. A space with none is a single cell."""
    count, max_dim = nodes.agg(F.count("*"), F.max("length")).first()
    n_pivots = min(
        max(_MIN_PIVOTS, count // cell_size), _MAX_PIVOT_BYTES // (8 * (max_dim or 1))
    )
    sample_key = F.pmod(F.xxhash64("label", "vector"), F.lit(max(count, 1)))
    sample = (
        nodes.filter(sample_key < n_pivots)
        .orderBy(sample_key)
        .limit(n_pivots)
        .select("space_hash", "vector")
    )
    sample, rows_by_space = sample.toArrow(), defaultdict(list)
    for row, space in enumerate(sample["space_hash"].to_pylist()):
        rows_by_space[space].append(row)
    return {
        space: _l2_normalize(to_matrix(sample["vector"].take(rows)))
        for space, rows in rows_by_space.items()
    }


def _join_cell(tile: pa.Table, cells: Cells | None, min_cosine: float) -> pa.Table:
    """Return the link count and union-find root of each linked vector in a tile."""
    build_side, probe_side = split_tile_sides(tile)
    combined = pa.concat_tables([build_side, probe_side])
    node_ids, row_counts, home_cells = (
        combined[name].to_numpy() for name in ("node", "copies", "home")
    )
    vectors = _l2_normalize(to_matrix(combined["vector"]))
    n_build = len(build_side)
    cell = tile["cell"][0].as_py()
    link_counts = np.zeros(len(node_ids), np.int64)
    union_find = UnionFind(len(node_ids))
    batch_size = max(1, _PAIRS_PER_BATCH // max(n_build, 1))
    for start in range(n_build, len(node_ids), batch_size):
        is_match = (
            vectors[:n_build] @ vectors[start : start + batch_size].T >= min_cosine
        )
        build_rows = np.flatnonzero(is_match.any(axis=1))
        probe_rows = np.flatnonzero(is_match.any(axis=0))
        is_match = is_match[build_rows][:, probe_rows]
        probe_rows = probe_rows + start
        # Vectors replicated to each other's cells are compared twice, so count the pair only once.
        should_count = node_ids[build_rows, None] < node_ids[probe_rows]
        if (is_cross_cell := home_cells[probe_rows] != cell).any():
            should_count[:, is_cross_cell] |= ~cells.visits(
                vectors[build_rows], cell, home_cells[probe_rows[is_cross_cell]]
            )
        build_idx, probe_idx = np.nonzero(is_match & should_count)
        build_matches = build_rows[build_idx]
        probe_matches = probe_rows[probe_idx]
        np.add.at(link_counts, probe_matches, row_counts[build_matches])
        np.add.at(link_counts, build_matches, row_counts[probe_matches])
        union_find.link(probe_matches, build_matches)
    return pa.table(
        {"node": node_ids, "root": node_ids[union_find.roots], "links": link_counts}
    ).filter(link_counts > 0)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize to unit length, prescaling by a power of two to avoid overflow and underflow."""
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
