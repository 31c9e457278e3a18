import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewprep.llm import queries, repeats
from reviewprep.llm.phrases import Parsing, Phrases, Spans
from reviewprep.llm.repeats import mark_repeats, remove_repeats
from reviewprep.llm.suffix_order import find_repeated_windows, suffix_ranks
from tests.llm.support import DOCUMENT_SCHEMA, generate_text, repeated_ranges
from tests.support import assert_same_rows, data_dir, frame, read_rows


def _parse_texts(texts, parsing):
    doc_ids = pa.array(range(len(texts)), pa.int64())
    data = pa.array([text.encode() for text in texts], pa.binary())
    return list(
        parsing.parse(
            pa.record_batch({"doc": doc_ids, "variant": doc_ids, "text": data})
        )
    )


def _collect_repeat_spans(documents, *args, **kwargs):
    rows = mark_repeats(documents, *args, **kwargs).collect()
    return [
        (row.doc_id, row.text, [tuple(span) for span in row.repeats]) for row in rows
    ]


@given(
    st.lists(
        st.binary(min_size=1, max_size=12) | st.just(b"\0" * 20), min_size=1, max_size=6
    )
)
def test_suffix_ranks_match_lexicographic_order(strings):
    suffixes = [string[n:] for string in strings for n in range(len(string))]
    suffix_lengths = np.array([len(suffix) for suffix in suffixes])
    ranks = suffix_ranks(np.frombuffer(b"".join(strings), np.uint8), suffix_lengths)
    distinct = sorted(set(suffixes))
    assert np.unique(ranks, return_inverse=True)[1].tolist() == list(
        map(distinct.index, suffixes)
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab\0", max_size=90), max_size=6),
    st.sampled_from([2, 5, 9, 13, 20]),
)
def test_find_repeated_windows_matches_brute_force(texts, depth):
    expected = [
        (n, *span)
        for n, doc_spans in enumerate(repeated_ranges(texts, depth))
        for span in doc_spans
    ]
    if not (parts := _parse_texts(texts, Parsing.for_depth(depth))):
        assert expected == []
        return
    phrases = Phrases.concat(parts)
    unique_phrases, duplicate_spans = phrases.without_copies()
    combined = Spans(
        *map(
            np.concatenate,
            zip(duplicate_spans, find_repeated_windows(unique_phrases, depth)),
        )
    )
    for spans in (find_repeated_windows(phrases, depth), combined.merged()):
        assert list(zip(spans.doc, spans.start, spans.stop)) == expected


@pytest.mark.parametrize("passes, bucket_size", [(3, 32_768), (1, 60)])
def test_repeats_match_brute_force(spark, passes, bucket_size):
    line = generate_text(1, 11)
    passage = generate_text(2, 60)
    long_text = generate_text(3, 40_000)
    texts = [None, "", "short", "a" * 100, "a" * 99, "ab" * 700, "é" * 300, "\0" * 150]
    texts += [
        long_text,
        f"{generate_text(4, 30)} {long_text[-70_000:]}",
        long_text + long_text[:100],
    ]
    texts += [passage[:70], passage[70:], passage[1:100], passage[2:102]]
    texts += [
        f"{generate_text(n, n % 20)} {line} {generate_text(-n - 1000, 20)}"
        for n in range(10, 700)
    ]
    texts += [f"{generate_text(n, 5)} {passage} {n}" for n in range(700, 760)] + [
        passage
    ] * 200
    expected = list(zip(range(len(texts)), texts, repeated_ranges(texts, 100)))
    documents = frame(
        spark, DOCUMENT_SCHEMA, reversed(list(enumerate(texts)))
    ).repartition(5)
    assert_same_rows(
        _collect_repeat_spans(documents, passes=passes, bucket_size=bucket_size),
        expected,
    )


def test_boilerplate_line_does_not_cause_bucket_skew(spark):
    line = generate_text(0, 14)
    parsing = Parsing.for_depth(100)
    texts = [
        f"{generate_text(n, 16)} {line} {generate_text(n + 10_000, 16)}"
        for n in range(1, 6000)
    ]
    rows = [(n, 0, text.encode()) for n, text in enumerate(texts)]
    documents = frame(spark, "doc long, variant long, text binary", rows)
    layout = repeats._plan_layout(documents, parsing, 1, 1024)
    phrases = Phrases.concat(_parse_texts(texts, parsing))
    assert (
        np.unique(parsing.trigger_hashes(phrases), return_counts=True)[1].max() > 4000
    )
    unique_phrases, _ = Phrases.concat(layout.of_pass(phrases, 0)).without_copies()
    assert np.bincount(layout.bucket_of(unique_phrases)).max() < 2.5 * 1024


def test_null_and_duplicate_ids_are_ordered_deterministically(spark):
    first = "x" + generate_text(1, 30)
    second = generate_text(2, 30)
    full_span = [(0, len(first.encode()))]
    rows = [
        (None, first),
        (7, first),
        (7, first),
        (9, first),
        (9, first),
        (None, second),
    ]
    expected = [full_span, [], [], full_span, full_span, []]
    marked = _collect_repeat_spans(frame(spark, DOCUMENT_SCHEMA, rows), passes=1)
    assert_same_rows(marked, [(*row, spans) for row, spans in zip(rows, expected)])


def test_remove_repeats_preserves_other_columns_and_utf8_boundaries(spark):
    shared = "s" + generate_text(1, 40)
    rows = [
        (1, f"{shared}é"),
        (2, f"own {shared}è end"),
        (3, shared),
        (4, None),
        (5, ""),
    ]
    schema = f"{DOCUMENT_SCHEMA}, repeats int, _doc int, `a.b` int"
    result = remove_repeats(frame(spark, schema, [(*row, 1, 2, 3) for row in rows]))
    expected = [rows[0], (2, "own  end"), *rows[3:]]
    assert result.columns == ["doc_id", "text", "repeats", "_doc", "a.b"]
    assert_same_rows(result, [(*row, 1, 2, 3) for row in expected])


def test_empty_input_returns_no_rows(spark):
    assert _collect_repeat_spans(frame(spark, DOCUMENT_SCHEMA, []), passes=1) == []


def test_query_hashes_deduplicated_text(spark):
    rows = sorted(
        read_rows(data_dir("sf0.001"), "documents"), key=lambda row: row["doc_id"]
    )
    expected = []
    for row, spans in zip(rows, repeated_ranges([row["text"] for row in rows], 100)):
        deduplicated = bytearray(data := row["text"].encode())
        for start, stop in reversed(spans):
            del deduplicated[start:stop]
        digest = hashlib.sha256(deduplicated).hexdigest()
        expected.append(
            (
                row["doc_id"],
                len(data),
                len(data) - len(deduplicated),
                len(spans),
                digest,
            )
        )
    assert_same_rows(queries.repeated_passages(spark, data_dir("sf0.001")), expected)
