import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from reviewprep.llm import queries
from reviewprep.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from reviewprep.llm.tiles import group_into_tiles
from tests.llm.support import DOCUMENT_SCHEMA, generate_text, simhash, min_connected_ids
from tests.support import assert_same_rows, data_dir, frame, read_rows, collect_tuples


def _pairs_within_hamming_distance(fingerprints, distance):
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (i, j)
        for i, j in pairs
        if ((fingerprints[i] ^ fingerprints[j]) % 2**64).bit_count() <= distance
    ]


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one\x0bTWO",
        "a b c d",
        "É é\xa0x\x1cy z w",
        "go " * 50,
    ]
    texts += [
        generate_text(1, 90_000),
        "a" + " " * 600_000 + "b" + " " * 600_000 + "c d",
        "x" * 600_000,
    ]
    actual = frame(spark, DOCUMENT_SCHEMA, enumerate(texts)).select(
        "doc_id", fingerprint(F.col("text"))
    )
    assert [bits % 2**64 for _, bits in sorted(collect_tuples(actual))] == list(
        map(simhash, texts)
    )


@pytest.mark.parametrize(
    "distance, tile_size", [(3, 4096), (3, 40), (1, 4096), (6, 200), (9, 500)]
)
def test_spanning_edges_connect_all_fingerprints_within_distance(
    spark, distance, tile_size
):
    rng = random.Random(distance)

    def flip_bits(bits, count):
        return bits ^ sum(1 << position for position in rng.sample(range(64), count))

    fingerprints = {flip_bits(0, rng.randint(0, 4)) for _ in range(200)}
    for _ in range(300):
        centre = rng.getrandbits(64)
        fingerprints |= {
            centre,
            flip_bits(centre, distance),
            flip_bits(centre, distance + 1),
        }
    fingerprints = [(bits + 2**63) % 2**64 - 2**63 for bits in fingerprints]
    edges = find_spanning_edges(
        frame(spark, "node long", zip(fingerprints)), distance, tile_size
    )
    actual = [
        (fingerprints.index(node), fingerprints.index(root))
        for node, root in set(collect_tuples(edges))
    ]
    expected = _pairs_within_hamming_distance(fingerprints, distance)
    assert min_connected_ids(fingerprints, actual) == min_connected_ids(
        fingerprints, expected
    )


def test_skewed_cell_is_split_into_bounded_tiles_covering_each_pair_once(
    spark, either_join
):
    df = spark.range(3000).selectExpr(
        "id", "least(id, 5) AS cell", "id % 3 = 0 AS is_home"
    )
    sizes = group_into_tiles(df.filter("cell = 5"), ["cell"], "id", 100, 200).agg(
        F.count_if("is_home"), F.count_if(~F.col("is_home"))
    )
    sizes = [row[2:] for row in collect_tuples(sizes)]
    assert all(n_home < 150 and n_replicas < 300 for n_home, n_replicas in sizes)
    assert sum(n_home * n_replicas for n_home, n_replicas in sizes) == 998 * 1997


def test_edge_case_rows_are_deduplicated_to_one_per_group(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    text_c = generate_text(3, 50)
    rows = [
        (5, text_a),
        (5, text_a),
        (5, f" {text_a}"),
        (None, text_a),
        (8, text_a),
        (3, None),
        (4, ""),
        (6, text_b),
    ]
    rows += [(None, text_c), (None, text_c)]
    schema = f"{DOCUMENT_SCHEMA}, doc int, variant int, node int"
    documents = frame(spark, schema, [(*row, 1, 2, 3) for row in rows])
    groups = find_near_duplicate_groups(documents).select("doc_id", "component_id")
    component_ids = [5, 5, 5, 5, 5, 3, 3, 6, None, None]
    assert_same_rows(
        groups,
        [
            (doc_id, component_id)
            for (doc_id, _), component_id in zip(rows, component_ids)
        ],
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert_same_rows(
        deduplicated.drop("text"), [(doc_id, 1, 2, 3) for doc_id in (5, 3, 6, None)]
    )


def test_tie_break_for_same_id_and_text_is_independent_of_input_order(spark):
    rows = [(1, generate_text(1, 50), source) for source in ("web", None, "books")]
    results = []
    for ordered in (rows, rows[::-1]):
        documents = frame(spark, f"{DOCUMENT_SCHEMA}, row string", ordered).coalesce(1)
        documents = documents.withColumn("by.id", F.create_map("doc_id", "row"))
        results.append(drop_near_duplicates(documents))
        assert results[-1].dtypes == documents.dtypes
    assert results[0].count() == 1
    assert_same_rows(*results)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(frame(spark, DOCUMENT_SCHEMA, [])).count() == 0


def test_query_matches_brute_force(spark):
    rows = read_rows(data_dir("sf0.001"), "documents")
    ids = [row["doc_id"] for row in rows]
    fingerprints = [simhash(row["text"]) for row in rows]
    groups = min_connected_ids(ids, _pairs_within_hamming_distance(fingerprints, 3))
    expected = zip(ids, [f"{bits:016x}" for bits in fingerprints], groups)
    assert_same_rows(queries.simhash_groups(spark, data_dir("sf0.001")), expected)
