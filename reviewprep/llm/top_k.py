"""Exact top-k search by inner product, with columnar branch-and-bound.

The search follows de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data" (2002).
Spark pairs blocks of queries with blocks of candidates. Each task stores its candidates in columnar
layout and accumulates partial scores a few dimensions at a time. The contribution of the remaining
dimensions is bounded by the product of the two residual norms, and candidates whose upper bound is
below the k-th best score are pruned.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewprep.functions.names import named
from reviewprep.llm.arrays import to_matrix
from reviewprep.llm.columns import is_finite_vector
from reviewprep.llm.tiles import split_tile_sides, group_into_tiles

_DIMENSIONS_PER_BLOCK = 16
_QUERIES_PER_BATCH = 32
# Above this fraction of unpruned pairs, a dense matrix product is cheaper than sparse scoring.
_SPARSE_THRESHOLD = 1 / 8
_MAX_SQUARED_NORM = 2.0**62
_HITS_SCHEMA = pa.schema(
    dict.fromkeys(["query_id", "variant", "vec_id", "score"], pa.int64())
)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    scale: float = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    block_size: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Each component x is quantized to floor(``scale`` * x), and the score is the exact inner product
    of the quantized vectors. Ties go to the smaller id. ``skip_own_id`` excludes candidates with
    the same integer id as the query. Each task holds about ``block_size`` rows from each side.

    Only vectors of equal length are compared, and a query with fewer than ``k`` candidates returns
    all of them. A row is skipped if its id or vector is null, a component is null or not finite,
    or its quantized norm exceeds 2**31, since a score could then overflow a long. Duplicate
    candidates are ranked separately, identical queries are deduplicated, and different queries
    that share an id are searched separately. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def prepare_side(df: DataFrame, is_candidate: bool) -> DataFrame:
        row_id = named(id_column).cast("long")
        vector = named(vector_column)
        return df.filter(row_id.isNotNull() & _is_valid_vector(vector, scale)).select(
            row_id.alias("id"),
            F.xxhash64(vector).alias("variant"),
            vector.alias("vector"),
            F.size(vector).alias("length"),
            F.lit(is_candidate).alias("is_home"),
        )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k, scale, skip_own_id)

    rows = prepare_side(candidates, True).unionByName(
        prepare_side(queries, False).distinct()
    )
    hits = group_into_tiles(
        rows, ["length"], "id", block_size, block_size
    ).applyInArrow(search, "query_id long, variant long, vec_id long, score long")
    rank_window = Window.partitionBy("query_id", "variant").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = hits.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


class ColumnarVectors:
    """Integer vectors in columnar layout, with the residual norm after each block of dimensions."""

    def __init__(self, vectors: np.ndarray):
        starts = range(0, max(vectors.shape[1], 1), _DIMENSIONS_PER_BLOCK)
        self.blocks = [
            vectors[:, n : n + _DIMENSIONS_PER_BLOCK].T.copy() for n in starts
        ]
        squared_norms = [
            np.square(block, dtype=np.float64).sum(axis=0) for block in self.blocks
        ]
        squared_norms = np.cumsum(
            [np.zeros(len(vectors)), *squared_norms[::-1]], axis=0
        )
        self.norms, *self.remaining = np.sqrt(squared_norms[::-1])


def branch_and_bound(
    queries: ColumnarVectors, candidates: ColumnarVectors, mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, candidate indices and scores of the unpruned pairs in ``mask``."""

    def score_block(
        block: int, query_idx: np.ndarray, cand_idx: np.ndarray
    ) -> np.ndarray:
        terms = (
            queries.blocks[block][:, query_idx] * candidates.blocks[block][:, cand_idx]
        )
        return terms.sum(axis=0)

    n_blocks = len(queries.blocks)
    n_top = min(k, mask.shape[1])
    row_idx = np.arange(len(mask))[:, None]
    tolerance = 1e-12 * queries.norms * candidates.norms.max()
    threshold, scores = np.full(len(mask), -np.inf), 0
    for block in range(n_blocks):
        scores += queries.blocks[block].T @ candidates.blocks[block]
        # Fully scoring the current top k gives a lower bound on the k-th best score.
        top_idx = np.argpartition(np.where(mask, scores, -np.inf), -n_top)[:, -n_top:]
        residual = sum(
            score_block(i, row_idx, top_idx) for i in range(block + 1, n_blocks)
        )
        full_scores = np.where(
            mask[row_idx, top_idx], scores[row_idx, top_idx] + residual, -np.inf
        )
        threshold = np.maximum(threshold, full_scores.min(axis=1) - tolerance)
        upper_bound = scores + np.outer(
            queries.remaining[block], candidates.remaining[block]
        )
        mask = mask & (upper_bound >= threshold[:, None])
        if np.count_nonzero(mask) < _SPARSE_THRESHOLD * mask.size:
            break

    query_idx, cand_idx = np.nonzero(mask)
    scores = scores[query_idx, cand_idx]
    for i in range(block + 1, n_blocks):
        scores += score_block(i, query_idx, cand_idx)
        upper_bound = (
            scores + queries.remaining[i][query_idx] * candidates.remaining[i][cand_idx]
        )
        keep = upper_bound >= threshold[query_idx]
        query_idx, cand_idx, scores = query_idx[keep], cand_idx[keep], scores[keep]
    return query_idx, cand_idx, scores.astype(np.int64)


def _is_valid_vector(vector: Column, scale: float) -> Column:
    squared_norm = F.aggregate(
        vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return is_finite_vector(vector) & (squared_norm * scale**2 <= _MAX_SQUARED_NORM)


def _search_tile(tile: pa.Table, k: int, scale: float, skip_own_id: bool) -> pa.Table:
    cand_rows, query_rows = split_tile_sides(tile)
    if not len(cand_rows) or not len(query_rows):
        return _HITS_SCHEMA.empty_table()
    cand_ids = cand_rows["id"].to_numpy()
    query_ids = query_rows["id"].to_numpy()
    variants = query_rows["variant"].to_numpy()
    cand_vecs, query_vecs = (
        np.floor(scale * to_matrix(side["vector"])) for side in (cand_rows, query_rows)
    )
    # Process high-magnitude dimensions first so that the residual norms shrink quickly.
    order = np.argsort(
        -np.square(query_vecs).sum(axis=0) * np.square(cand_vecs).sum(axis=0)
    )
    # float64 multiplication is much faster, and is exact as long as no sum can exceed 53 bits.
    score_bound = (
        np.linalg.norm(cand_vecs, axis=1).max()
        * np.linalg.norm(query_vecs, axis=1).max()
    )
    dtype = np.float64 if score_bound < 2**52 else np.int64
    candidates = ColumnarVectors(cand_vecs[:, order].astype(dtype))
    query_vecs = query_vecs[:, order].astype(dtype)

    hits = []
    for start in range(0, len(query_vecs), _QUERIES_PER_BATCH):
        batch = slice(start, start + _QUERIES_PER_BATCH)
        mask = (query_ids[batch, None] != cand_ids) | (not skip_own_id)
        query_idx, cand_idx, scores = branch_and_bound(
            ColumnarVectors(query_vecs[batch]), candidates, mask, k
        )
        ranked = np.lexsort((cand_ids[cand_idx], -scores, query_idx))
        top_k = ranked[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        row_idx = start + query_idx[top_k]
        columns = [
            query_ids[row_idx],
            variants[row_idx],
            cand_ids[cand_idx[top_k]],
            scores[top_k],
        ]
        hits.append(pa.record_batch(columns, schema=_HITS_SCHEMA))
    return pa.Table.from_batches(hits).combine_chunks()
