from functools import cache
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewprep.llm import encoders, queries
from reviewprep.llm.encoders import Vocabulary
from reviewprep.llm.token_counts import Chunking, count_tokens
from tests.llm.support import DOCUMENT_SCHEMA, library_encoder, generate_text
from tests.support import assert_same_rows, data_dir, frame, read_rows, collect_tuples

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
TOKENIZER_FILES = [WORD_TOKENIZER_FILE, "byte_bpe_50k.json", "piece_bpe_32k.model"]
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\xa0",
    "\x1c",
    "\0",
    "'",
    "'re",
    "'s",
    "the",
    "İ",
    "Σ",
    "12",
    "!",
    "e",
]
EDGE_CASE_FRAGMENTS += [
    "\u0301",
    "\u0323",
    "\u1100",
    "\u1161",
    "日本",
    "🙂",
    "<|endoftext|>",
    "<|",
    "w" * 70,
]
EDGE_CASE_FRAGMENTS += [" " * 50, "\u0301" * 45, " of", " a b c d "]
edge_case_texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS), min_size=30, max_size=150
).map("".join)


@cache
def _load_encoder(name):
    return Vocabulary.read(name).open()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=120, deadline=None)
@given(text=edge_case_texts, length=st.integers(40, 120), overlap=st.integers(1, 39))
def test_chunked_encoding_matches_full_text_encoding(name, text, length, overlap):
    parts = Chunking(length + overlap, overlap).splice(_load_encoder(name), text)
    assert np.concatenate(list(parts)).tolist() == library_encoder(name)(text)


@settings(max_examples=60, deadline=None)
@given(st.lists(edge_case_texts | st.text(), max_size=4))
def test_cached_word_encoding_matches_full_text_encoding(texts):
    with mock.patch.object(encoders, "_REMEMBERED_WORDS", 200):
        actual = _load_encoder(WORD_TOKENIZER_FILE).encode(pa.array(texts, pa.string()))
    assert actual.to_pylist() == list(map(library_encoder(WORD_TOKENIZER_FILE), texts))


def test_word_cache_is_enabled_only_for_tokenizers_that_drop_whitespace():
    assert _load_encoder(WORD_TOKENIZER_FILE).is_wordwise
    assert not _load_encoder("byte_bpe_50k.json").is_wordwise


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunk_size_grows_only_for_long_words(name):
    def get_max_chunk_length(text):
        encoder = mock.Mock(
            wraps=_load_encoder(name),
            longest_special=_load_encoder(name).longest_special,
        )
        ids = np.concatenate(list(Chunking(1000, 128).splice(encoder, text)))
        assert ids.tolist() == library_encoder(name)(text)
        return max(
            call.args[2] - call.args[1] for call in encoder.encode_range.call_args_list
        )

    assert get_max_chunk_length(generate_text(1, 5000)) == 1000
    assert (
        3000
        < get_max_chunk_length(
            f"{generate_text(2, 2000)} {'ab' * 1500} {generate_text(3, 4000)}"
        )
        < 8000
    )


def test_count_tokens_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        " ",
        "Same",
        "Same",
        "a<|endoftext|>b",
        generate_text(1, 60_000),
        "z" * 40_000,
    ]
    documents = frame(
        spark, f"{DOCUMENT_SCHEMA}, n_tokens string", [(None, t, "old") for t in texts]
    )
    expected = [
        (None, text, len(library_encoder(WORD_TOKENIZER_FILE)(text or "")))
        for text in texts
    ]
    vocabulary = Vocabulary.read(WORD_TOKENIZER_FILE)
    assert_same_rows(count_tokens(documents, vocabulary), expected)
    assert collect_tuples(count_tokens(documents.limit(0), vocabulary)) == []
    # These bytes are deliberately invalid UTF-8.
    invalid_utf8_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    counts = count_tokens(invalid_utf8_df, vocabulary).select("n_tokens")
    assert collect_tuples(counts) == [
        (len(library_encoder(WORD_TOKENIZER_FILE)("a\ufffdb")),)
    ]


def test_query_matches_reference_tokenizer(spark):
    expected = [
        (row["doc_id"], len(row["text"].encode()), count, count > 2048)
        for row in read_rows(data_dir("sf0.01"), "documents")
        for count in [len(library_encoder(WORD_TOKENIZER_FILE)(row["text"]))]
    ]
    assert_same_rows(queries.token_counts(spark, data_dir("sf0.01")), expected)
