"""Tests for connected components and iterative imputation to a fixed point."""

import random
from pathlib import Path

import pytest

from reviewprep.operators import propagation
from reviewprep.operators.components import component_roots
from reviewprep.operators.propagation import fill_until_stable
from reviewprep.queries.products import impute_until_stable
from reviewprep.scratch import shared_folder
from tests import brute_force
from tests.support import assert_same_rows, frame, physical_plan, read_rows


def test_components_of_long_chains_hubs_and_cycles(spark):
    shuffled_nodes = random.Random(4).sample(range(1000, 1300), 300)
    edges = [
        *zip(range(200), range(1, 201)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *[(2250, leaf) for leaf in range(2000, 2500)],
        *[(-1, -2), (-2, -3), (-3, -1), (-2, -1), (5000, 5000)],
    ]
    expected = [
        pair
        for pair in brute_force.connected_components(edges).items()
        if pair[0] != pair[1]
    ]
    assert_same_rows(
        component_roots(frame(spark, "a long, b long", [*edges, (7, None)])), expected
    )


def _assert_fills_match_brute_force(spark, rows):
    df = frame(spark, "a int, b int, value int", rows)
    filled_df = fill_until_stable(df, "value", "a", "b", "marker")
    expected_fills = brute_force.fill_until_stable(rows)
    assert_same_rows(
        filled_df, [(*row[:2], *fill) for row, fill in zip(rows, expected_fills)]
    )
    return filled_df


def test_values_propagate_from_both_ends_of_chain(spark):
    chain = [(i + offset, i, None) for i in range(24) for offset in (0, 1)]
    _assert_fills_match_brute_force(spark, [(0, None, 7), *chain, (None, 23, 3)])


def test_long_chain_truncates_lineage_and_leaves_one_scratch_table(spark):
    rows = [
        (0, None, 7),
        *[(i + offset, i, None) for i in range(120) for offset in (0, 1)],
    ]
    scratch_dir = Path(shared_folder(spark).removeprefix("file:"))
    existing_paths = set(scratch_dir.glob("gaps-*"))
    filled_df = _assert_fills_match_brute_force(spark, rows)
    assert "Union" not in physical_plan(filled_df)
    assert len(set(scratch_dir.glob("gaps-*")) - existing_paths) == 1


def test_iterations_above_single_task_limit_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(propagation, "_GAPS_PER_TASK", 0)
    chain = [(i + offset, i, None) for i in range(5) for offset in (0, 1)]
    _assert_fills_match_brute_force(
        spark, [(0, None, 7), *chain, *chain[:4], (None, 4, 3)]
    )


def test_imputed_values_count_towards_mode_in_later_iterations(spark, either_join):
    rows = [
        (1, None, 9),
        (1, 5, None),
        (1, 5, None),
        (2, 5, 4),
        (3, 5, None),
        (3, 6, None),
    ]
    _assert_fills_match_brute_force(spark, [*rows, (None, 6, None), (None, None, None)])


def test_random_sparse_table_matches_brute_force(spark):
    choice = random.Random(5).choice
    keys = [None, *range(70)]
    values = [*[None] * 40, 1, 2, 3]
    rows = [(choice(keys), choice(keys), choice(values)) for _ in range(160)]
    _assert_fills_match_brute_force(spark, rows + rows[:40])


@pytest.mark.parametrize("rows", [[], [(1, 1, None)], [(1, 1, 2)]])
def test_handles_input_with_nothing_to_impute(spark, rows):
    _assert_fills_match_brute_force(spark, rows)


def test_categories_propagate_through_products_and_parents(spark, tables):
    reviews = read_rows(tables, "reviews")
    expected_fills = brute_force.fill_until_stable(
        (row["product_id"] or None, row["product_parent"], row["product_category_id"])
        for row in reviews
    )
    expected = [
        (row["split"], row["_c0"], row["product_id"], row["product_parent"], *fill)
        for row, fill in zip(reviews, expected_fills)
    ]
    assert_same_rows(impute_until_stable(spark, tables), expected)
