"""Text cleaning: remove markup, emoji and disallowed symbols.

These functions only remove characters. Nothing is inserted, decoded, trimmed or lowercased, so
``one<br />two`` becomes ``onetwo`` and ``&#34;`` becomes ``34;``. Nulls are preserved.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cleaning rules in Java regex syntax: markup tags, the code points treated as emoji (the first
# range also covers most CJK text) and the character allowlist.
TAG_PATTERN = r"<[^>\n]*+>"
EMOJI_RANGES = r"\x{24C2}-\x{1F251}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}"
ALLOWED_CHARACTERS = r"\p{L}\p{N}\p{Z}\x08-\x0D\x1C-\x1F\x85_'.,;()"

# Java matches a class of individually listed Latin-1 characters with one table lookup, but checks
# ranges and Unicode properties sequentially. A fast path for these common characters, which are
# never removed, makes cleaning about four times as fast.
_COMMON_CHAR_CLASS = (
    "[" + "".join(filter(str.isalnum, map(chr, range(256)))) + r" \n_'.,;()]"
)

# Each unclosed '<' makes the regex scan to the end of the line. Texts longer than this have their
# tags stripped in a separate pass that runs in linear time on any input.
_ONE_PASS_BYTES = 4096

_ANY_CHAR = r"(?s:.)"
_RETAINED_CHAR_CLASS = f"[[{ALLOWED_CHARACTERS}]&&[^{EMOJI_RANGES}]]"


def strip_markup(text: Column) -> Column:
    """Remove tags, from each '<' through the next '>', unless they span a line feed."""
    unclosed_tag_pattern = r"<[^>\n]*+(?!>)"
    stripped = _concat_matches(
        text, f"([^<]*+(?:{unclosed_tag_pattern}[^<]*+)*+)(?:{TAG_PATTERN})?"
    )
    return F.when(text.contains(">"), stripped).otherwise(text)


def strip_emoji(text: Column) -> Column:
    """Remove the code points in ``EMOJI_RANGES``."""
    return _keep_characters(text, f"[^{EMOJI_RANGES}]")


def strip_symbols(text: Column, max_runs: int | None = None) -> Column:
    """Remove all characters outside ``ALLOWED_CHARACTERS``.

    If ``max_runs`` is set, only the first ``max_runs`` runs of consecutive symbols are removed.
    """
    allowed_class = f"[{ALLOWED_CHARACTERS}]"
    if max_runs is None:
        return _keep_characters(text, allowed_class)
    if max_runs < 1:
        raise ValueError(f"max_runs must be at least 1, not {max_runs}")
    return F.array_join(
        F.split(text, rf"(?![\w ])[^{allowed_class}]+", max_runs + 1), ""
    )


def clean_text(text: Column, max_symbol_runs: int | None = None) -> Column:
    """Remove markup, then emoji, then symbols."""
    if max_symbol_runs is not None:
        return strip_symbols(strip_emoji(strip_markup(text)), max_symbol_runs)
    without_brackets = F.replace(strip_markup(text), F.lit("<"))
    prepared = F.when(
        F.octet_length(text) > _ONE_PASS_BYTES, without_brackets
    ).otherwise(text)
    return _keep_characters(
        prepared, _RETAINED_CHAR_CLASS, deleted=f"{TAG_PATTERN}|{_ANY_CHAR}"
    )


def is_nonempty_after_cleaning(text: Column) -> Column:
    """Check whether ``clean_text`` would return a non-empty string; false for null.

    Short-circuits at the first retained character, so it is much cheaper than cleaning.
    """
    starts_with_letter = text.between("A", "Zz") | text.between("a", "zz")
    removed_char = f"(?!{_RETAINED_CHAR_CLASS}){_ANY_CHAR}"
    has_content = text.rlike(
        f"^(?:{TAG_PATTERN}|<(?:{removed_char})*+|{removed_char})*+{_ANY_CHAR}"
    )
    return (starts_with_letter | has_content).eqNullSafe(True)


def deleted_characters(text: Column) -> Column:
    """Return the emoji and symbols that cleaning would remove. ``text`` must be free of tags."""
    return _concat_matches(
        text, f"{_char_run_pattern(_RETAINED_CHAR_CLASS)}({_ANY_CHAR}?)"
    )


def is_emoji(character: Column) -> Column:
    """Check whether the character is in ``EMOJI_RANGES``."""
    return character.rlike(f"[{EMOJI_RANGES}]")


def _keep_characters(text: Column, char_class: str, deleted: str = _ANY_CHAR) -> Column:
    """Keep runs of ``char_class`` characters and remove each ``deleted`` match between them."""
    return _concat_matches(text, f"({_char_run_pattern(char_class)})(?:{deleted})?")


def _char_run_pattern(char_class: str) -> str:
    """Build a regex matching the longest run of zero or more ``char_class`` characters."""
    return f"{_COMMON_CHAR_CLASS}*+(?:{char_class}{_COMMON_CHAR_CLASS}*+)*+"


def _concat_matches(text: Column, pattern: str) -> Column:
    """Concatenate the first capture group of every match of ``pattern``."""
    # The lambda keeps the match loop in Spark's own code, which the JVM optimizes once. Inlining it
    # into each stage's large generated method made preprocessing 40% slower.
    return F.transform(F.array(text), lambda x: F.regexp_replace(x, pattern, "$1"))[0]
