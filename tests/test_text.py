"""Tests for text cleaning. All inputs are synthetic, and many are deliberately malformed."""

import itertools
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewprep.functions import text
from reviewprep.operators.cleaning import (
    clean_columns,
    clean_columns_capped,
    removed_characters,
)
from tests import brute_force
from tests.support import assert_same_rows, frame, collect_tuples

TEXT_CLEANING_CASES = {
    None: None,
    "": "",
    "<b>Great</b> book!": "Great book",
    "one<br />two": "onetwo",
    "1 < 2 and 3 > 2": "1  2",
    "<a\nb>x": "a\nbx",
    "<a\rb>x": "x",
    "Très bien 😀": "Très bien ",
    "Größe 日本語 ok": "Größe  ok",
    "hm 🤔": "hm ",
    "it's (ok); a_b, c.": "it's (ok); a_b, c.",
    "well-made: 5/5": "wellmade 55",
    "&#34;hi&#34; &amp;": "34;hi34; amp;",
    "it’s": "its",
    "$1 \\ $0": "1  0",
    "!!!": "",
    "! !": " ",
}

# Boundary code points for each range in the cleaning rules, plus samples of each character class.
ALPHABET = (
    "<>\n\r aZ9_'!$\\\x00\x07\x08\x0e\x1b\x1c\x7f\x85\xa0é½×\u0301\u2028"
    "\u24c1\u24c2日\U0001f251\U0001f260\U0001f300\U0001f64f\U0001f650\U0001f6ff🤔\U00020b9f"
)


def _assert_matches_brute_force(spark, texts):
    raw_col = F.col("raw")
    actual_df = frame(spark, "raw string", [(value,) for value in texts]).select(
        raw_col,
        text.strip_markup(raw_col),
        text.strip_emoji(raw_col),
        text.strip_symbols(raw_col),
        text.clean_text(raw_col),
        text.clean_text(raw_col, max_symbol_runs=2),
        text.is_nonempty_after_cleaning(raw_col),
    )
    expected = [
        (
            value,
            brute_force.strip_tags(value),
            brute_force.without_emoji(value),
            brute_force.without_symbols(value),
            brute_force.cleaned(value),
            brute_force.cleaned(value, 2),
            brute_force.cleaned(value) != "",
        )
        for value in texts
    ]
    assert_same_rows(actual_df, expected)


def test_cleaning_matches_known_cases_and_is_idempotent(spark):
    df = frame(
        spark, "raw string, text string", [(raw, raw) for raw in TEXT_CLEANING_CASES]
    )
    cleaned_df = clean_columns(df, ["text"])
    assert dict(collect_tuples(cleaned_df)) == TEXT_CLEANING_CASES
    assert (
        dict(collect_tuples(clean_columns(cleaned_df, ["text"]))) == TEXT_CLEANING_CASES
    )


def test_matches_brute_force_on_all_short_bracket_sequences(spark):
    combinations = [itertools.product("<>\na!", repeat=length) for length in range(7)]
    _assert_matches_brute_force(
        spark, list(map("".join, itertools.chain(*combinations)))
    )


def test_matches_brute_force_on_latin_greek_and_cyrillic_characters(spark):
    _assert_matches_brute_force(spark, [chr(code_point) for code_point in range(0x530)])


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text(ALPHABET, max_size=30), min_size=40, max_size=40))
def test_matches_brute_force_on_random_short_and_long_strings(spark, texts):
    _assert_matches_brute_force(
        spark, texts + [value + "!" * 5000 + value for value in texts]
    )


def test_cleans_long_line_of_unclosed_brackets_in_linear_time(spark):
    df = spark.range(1).select(
        F.concat(F.lit(">"), F.repeat(F.lit("<3 "), 700_000)).alias("raw")
    )
    start = time.monotonic()
    assert collect_tuples(clean_columns(df, ["raw"])) == [("3 " * 700_000,)]
    assert time.monotonic() - start < 30


def test_symbol_run_limit_preserves_excess_runs_and_flags_row(spark):
    df = frame(spark, "text string", [("a!" * 32,), ("a!" * 33,), ("!" * 99,), (None,)])
    assert_same_rows(
        clean_columns_capped(df, ["text"], 32),
        [("a" * 32, False), ("a" * 33 + "!", True), ("", False), (None, False)],
    )
    with pytest.raises(ValueError, match="at least 1"):
        clean_columns(df, ["text"], max_symbol_runs=0)


def test_removed_characters_skips_tags_and_counts_whole_code_points(spark):
    df = frame(
        spark, "text string", [("<a href='!'>😀!!",), ("!🤔",), ("fine",), (None,)]
    )
    assert_same_rows(
        removed_characters(df, "text"),
        [
            (ord("!"), "symbols", 3, 2),
            (0x1F600, "emoji", 1, 1),
            (0x1F914, "symbols", 1, 1),
        ],
    )
