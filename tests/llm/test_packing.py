import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewprep.llm import queries
from reviewprep.llm.encoders import Vocabulary
from reviewprep.llm.linear_grouping import assign_bins, round_up_lengths
from reviewprep.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from reviewprep.llm.spare_bins import eliminate_spare_bins
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_contiguous_packing,
    library_encoder,
    generate_text,
)
from tests.support import assert_same_rows, data_dir, frame, read_rows, collect_tuples

WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def _count_bins_used(lengths, capacity, n_groups=48):
    bins, offsets = assign_bins(np.array(lengths, np.int64), capacity, n_groups)
    return assert_contiguous_packing(zip(bins, offsets, lengths), capacity)


def _chunk_tokens(text, capacity):
    ids = [*library_encoder(WORD_TOKENIZER_FILE)(text or ""), 0]
    return [ids[start : start + capacity] for start in range(0, len(ids), capacity)]


def test_groups_have_equal_cardinality_and_round_up_to_max_length():
    sizes, counts = round_up_lengths(np.arange(1, 13), 3)
    assert (sizes.tolist(), counts.tolist()) == ([4, 8, 12], [4, 4, 4])


@settings(deadline=None)
@given(st.lists(st.integers(0, 64), max_size=120), st.integers(1, 20))
def test_assigns_all_items_without_exceeding_bin_capacity(lengths, n_groups):
    assert (
        _count_bins_used(lengths, 64, n_groups)
        <= 2 * sum(lengths) / 64 + len(lengths) / n_groups + 1
    )


def test_bin_configurations_are_optimal_where_best_fit_is_suboptimal():
    assert _count_bins_used([40] * 96 + [30] * 192, 100) == 96


def test_packing_is_near_optimal_for_realistic_document_lengths():
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 20_000).astype(int) % 2048 + 1
    assert _count_bins_used(lengths.tolist(), 2048) < 1.002 * lengths.sum() / 2048


def test_swaps_offset_rounding_overhead_for_large_items():
    lengths = np.random.default_rng(0).integers(1, 2049, 30_000)
    assert _count_bins_used(lengths.tolist(), 2048) < 1.005 * lengths.sum() / 2048


def test_consolidates_fragmented_capacity_to_fit_last_item():
    lengths = np.array([60, 39, 61, 38, 2])
    bins = np.array([0, 0, 1, 1, 2])
    assert np.bincount(eliminate_spare_bins(lengths, bins, 100), lengths).tolist() == [
        100,
        100,
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 64), min_size=1, max_size=60))
def test_bin_elimination_never_adds_bins_or_exceeds_capacity(lengths):
    bins = eliminate_spare_bins(np.array(lengths), np.arange(len(lengths)), 64)
    assert bins.max() < len(lengths) and np.bincount(bins, lengths).max() <= 64


def test_sequences_preserve_token_ids_of_all_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 63),
        (4, "a " * 64),
        (None, "b"),
        (5, generate_text(0, 45_000)),
    ]
    rows += [(6, generate_text(1, 9))] * 40 + [
        (n, generate_text(n, n % 40)) for n in range(10, 200)
    ]
    documents = frame(
        spark, f"{DOCUMENT_SCHEMA}, length int", [(*row, -1) for row in rows]
    )
    packed_df = pack_pieces(
        split_into_pieces(documents, Vocabulary.read(WORD_TOKENIZER_FILE), 64, 0),
        64,
        shard_size=500,
    )
    actual = []
    for _, ids, doc_ids, lengths in collect_tuples(assemble_sequences(packed_df)):
        assert len(ids) == sum(lengths) <= 64
        pieces = np.split(np.array(ids), np.cumsum(lengths))
        actual += zip(doc_ids, (piece.tolist() for piece in pieces))
    assert_same_rows(
        actual,
        [(doc_id, ids) for doc_id, text in rows for ids in _chunk_tokens(text, 64)],
    )


def test_distributes_duplicates_across_shards_and_leaves_invalid_lengths_unassigned(
    spark,
):
    rows = [(5, "kept", "old")] * 900 + [
        (length, "kept", "old") for length in (None, -1, 11)
    ]
    pieces = frame(spark, "length int, serial string, offset string", rows)
    packed_df = pack_pieces(pieces, 10, shard_size=301)
    assert packed_df.columns == ["length", "serial", "sequence_id", "offset"]
    assignments = collect_tuples(packed_df.select("sequence_id", "offset", "length"))
    assert {row for row in assignments if row[2] != 5} == {
        (None, None, n) for n in (None, -1, 11)
    }
    assignments = [row for row in assignments if row[2] == 5]
    assert assert_contiguous_packing(assignments, 10) <= 451
    assert (
        np.bincount([sequence_id % 3 for sequence_id, _, _ in assignments]).max() < 400
    )


def test_empty_corpus_produces_no_sequences(spark):
    pieces = split_into_pieces(
        frame(spark, DOCUMENT_SCHEMA, []), Vocabulary.read(WORD_TOKENIZER_FILE), 64, 0
    )
    assert collect_tuples(assemble_sequences(pack_pieces(pieces, 64))) == []


def test_query_packs_all_pieces_with_high_utilization(spark):
    expected = [
        (
            row["doc_id"],
            n,
            2048 * n,
            len(ids),
            zlib.crc32(np.array(ids, "<u4").tobytes()),
        )
        for row in read_rows(data_dir("sf0.01"), "documents")
        for n, ids in enumerate(_chunk_tokens(row["text"], 2048))
    ]
    actual = collect_tuples(queries.packed_pieces(spark, data_dir("sf0.01")))
    assert_same_rows([row[:5] for row in actual], expected)
    n_sequences = assert_contiguous_packing(
        [(*row[5:], row[3]) for row in actual], 2048
    )
    assert n_sequences <= 1.01 * sum(row[3] for row in actual) / 2048
