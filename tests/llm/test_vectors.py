import math

import numpy as np
import pytest

from reviewprep.llm import queries, queries_sql
from reviewprep.llm.pivot_cells import Cells
from reviewprep.llm.range_join import find_near_duplicate_vectors
from reviewprep.llm.top_k import ColumnarVectors, branch_and_bound, top_inner_products
from tests.llm.support import min_connected_ids
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_dir,
    frame,
    read_rows,
)

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"
INVALID_VECTORS = [
    None,
    [1.0, None, 0.0],
    [1.0, math.nan, 0.0],
    [math.inf, 0.0, 0.0],
    [-math.inf] * 3,
]


def _is_finite(vector):
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )


def _make_rows(vectors, labels):
    return list(zip(range(len(vectors)), vectors, labels))


def _l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _expected_groups(rows, min_cosine):
    valid_rows = [
        (n, np.array(vector), label)
        for n, (_, vector, label) in enumerate(rows)
        if label is not None and _is_finite(vector) and any(vector)
    ]
    edges = [
        (i, j)
        for i, left, left_label in valid_rows
        for j, right, right_label in valid_rows
        if i != j and left_label == right_label and len(left) == len(right)
        if left @ right / math.sqrt((left @ left) * (right @ right)) >= min_cosine
    ]
    ids = [row[0] for row in rows]
    counts = np.bincount([i for i, _ in edges], minlength=len(rows))
    groups = min_connected_ids(ids, edges)
    return [
        (vec_id, int(n), group, vec_id == group)
        for vec_id, n, group in zip(ids, counts, groups)
    ]


def _best(query_rows, candidate_rows, k):
    def quantize(rows):
        return [
            (n, [math.floor(256 * x) for x in v]) for n, v, _ in rows if _is_finite(v)
        ]

    result, candidates = [], quantize(candidate_rows)
    for query_id, query in quantize(query_rows):
        eligible = [
            (n, v) for n, v in candidates if n != query_id and len(v) == len(query)
        ]
        scores = sorted((-sum(map(int.__mul__, query, v)), n) for n, v in eligible)
        result += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(scores[:k], 1)
        ]
    return result


@pytest.mark.parametrize("min_cosine, cell_size", [(0.995, 8192), (0.93, 12)])
def test_range_join_matches_brute_force(spark, min_cosine, cell_size):
    rng = np.random.default_rng(1)
    dense_cluster = [1, 2, 3] + rng.normal(0, 0.2, (150, 3))
    vectors = (
        np.concatenate([rng.normal(size=(350, 3)), dense_cluster])
        .astype(np.float32)
        .tolist()
    )
    vectors += [vectors[0]] * 40 + [
        [0.0] * 3,
        [],
        [1.0, 0.0],
        [2.0, -0.0],
        *INVALID_VECTORS,
    ] * 2
    vectors += [[2.0**-140, 0.0, 0.0], [2.0**120, 0.0, 0.0]]
    labels = [
        None if n % 17 == 1 else int(n % 5 == 4 and n < 500)
        for n in range(len(vectors))
    ]
    rows = _make_rows(vectors, labels)
    actual = find_near_duplicate_vectors(
        frame(spark, EMBEDDING_SCHEMA, rows),
        min_cosine,
        label_column="label",
        cell_size=cell_size,
    )
    assert_same_rows(actual, _expected_groups(rows, min_cosine))


def test_only_vectors_near_a_cell_boundary_are_replicated():
    pivots = np.array([[1.0, 0.0], [0.0, 1.0], [-1.0, 0.0]])
    points = np.array(
        [[math.cos(angle), math.sin(angle)] for angle in (0.1, 0.77, 0.8)]
    )
    one_way, both_ways = (
        Cells(pivots, 0.05, rule).routes(points) for rule in (False, True)
    )
    assert [route[1:].tolist() for route in one_way] == [[0], [0, 1], [1]]
    assert [route[1:].tolist() for route in both_ways] == [[0], [0, 1], [0, 1]]


@pytest.mark.parametrize("both_ways", [False, True])
def test_each_replication_rule_covers_all_neighbour_pairs(both_ways):
    points = _l2_normalize(np.random.default_rng(3).normal(size=(1500, 4)))
    cells = Cells(points[:40], 0.3, both_ways)
    routes = list(cells.routes(points))
    home_cells = np.array([route[0] for route in routes])
    probe_mask = np.array([np.isin(home_cells, route[1:]) for route in routes])
    assert (probe_mask | probe_mask.T)[2 - 2 * points @ points.T <= 0.3**2].all()
    assert np.array_equal(
        cells.visits(points[home_cells == 7], 7, home_cells),
        probe_mask[home_cells == 7],
    )


@pytest.mark.parametrize("both_ways", [False, True])
def test_each_replication_rule_counts_edges_once(spark, monkeypatch, both_ways):
    def build_with_fixed_rule(cls, pivots, radius):
        return cls(pivots, radius, both_ways)

    monkeypatch.setattr(Cells, "around", classmethod(build_with_fixed_rule))
    vectors = np.random.default_rng(4).integers(-4, 5, (400, 3)).astype(float).tolist()
    rows = _make_rows(vectors, [0] * len(vectors))
    actual = find_near_duplicate_vectors(
        frame(spark, EMBEDDING_SCHEMA, rows), 0.97, cell_size=6
    )
    assert_same_rows(actual, _expected_groups(rows, 0.97))


def test_selects_rule_with_lower_replication_factor():
    rng = np.random.default_rng(5)
    centroids = rng.normal(size=(20, 64))
    noise = rng.normal(size=(2000, 64))
    clustered = _l2_normalize(centroids[rng.integers(20, size=2000)] + 0.7 * noise)
    selected = Cells.around(clustered[:100], 0.37)
    one_way = Cells(clustered[:100], 0.37, False)
    assert 3 * sum(map(len, selected.routes(clustered))) < sum(
        map(len, one_way.routes(clustered))
    )
    assert not Cells.around(_l2_normalize(noise)[:100], 0.37).both_ways


def test_range_join_handles_duplicate_rows_and_null_ids(spark):
    rows = [(2, [1.0], 0), (2, [1.0], 0), (None, [3.0], 0), (None, [-1.0], 0)]
    embeddings = frame(spark, "vec_id long, embedding array<float>, node int", rows)
    expected = [
        (2, 2, 2, True),
        (2, 2, 2, True),
        (None, 2, 2, False),
        (None, 0, None, False),
    ]
    assert_same_rows(find_near_duplicate_vectors(embeddings, 0.9), expected)


@pytest.mark.parametrize("block_size", [16_384, 50])
def test_top_k_matches_brute_force_with_ties_and_edge_case_vectors(spark, block_size):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 40)) * np.linspace(1, 0.01, 40)
    vectors = np.concatenate([vectors, rng.integers(-1, 2, (100, 40))]).astype(
        np.float32
    )
    large_vectors = [[2.0**21, 2.0**21, float(n % 4) / 256, 1 / 256] for n in range(9)]
    vectors = [
        *vectors.tolist(),
        *[vectors[0].tolist()] * 30,
        *[[0.0] * 40] * 3,
        *large_vectors,
    ]
    vectors += [*INVALID_VECTORS, [1.0], [-2.0], [0.5], [], [], []]
    rows = _make_rows(vectors, [None] * len(vectors))
    candidate_df = frame(spark, EMBEDDING_SCHEMA, rows)
    query_df = frame(spark, EMBEDDING_SCHEMA, rows[::3])
    actual = top_inner_products(query_df, candidate_df, 5, block_size=block_size)
    assert_same_rows(actual, _best(rows[::3], rows, 5))


def test_branch_and_bound_prunes_candidates_before_reading_last_dimensions():
    vectors = np.floor(
        np.random.default_rng(3).normal(size=(2000, 64)) * np.geomspace(256, 2, 64)
    )
    candidates = ColumnarVectors(vectors)
    allowed = np.ones((1, 2000), bool)
    scores = vectors @ vectors[0]
    candidates.blocks[-1][:, scores < np.quantile(scores, 0.9)] = (
        1e9 * vectors[0, 48:, None]
    )
    _, top_indices, _ = branch_and_bound(
        ColumnarVectors(vectors[:1]), candidates, allowed, 5
    )
    assert set(top_indices) == set(np.argsort(-scores)[:5])


def test_top_k_handles_duplicate_and_null_ids(spark):
    rows = [
        (1, [1.0], 0),
        (1, [1.0], 0),
        (2, [2.0], 0),
        (2, [2.0], 0),
        (None, [9.0], 0),
    ]
    embeddings = frame(spark, "vec_id long, embedding array<float>, score int", rows)
    query_df = embeddings.filter("vec_id IS DISTINCT FROM 2")
    actual = top_inner_products(query_df, embeddings, 5, scale=1)
    assert_same_rows(actual, [(1, 1, 2, 2), (1, 2, 2, 2)])


def test_empty_input_returns_no_rows(spark):
    empty = frame(spark, EMBEDDING_SCHEMA, [])
    assert find_near_duplicate_vectors(empty, 0.9).count() == 0
    assert top_inner_products(empty, empty, 5).count() == 0


def test_queries_match_brute_force(spark):
    tables = data_dir("sf0.01")
    rows = [tuple(row.values()) for row in read_rows(tables, "embeddings")]
    assert_same_rows(
        queries.embedding_groups(spark, tables), _expected_groups(rows, 0.93)
    )
    query_rows = [r for r in rows if r[0] % 50 == 0]
    nearest = queries.nearest_embeddings(spark, tables)
    assert_same_rows(nearest, _best(query_rows, rows, 5))
    assert_matches_sql(nearest, queries_sql.NEAREST_EMBEDDINGS_SQL, tables)
