"""Column expressions shared by the corpus operators."""

import math
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_ID = 2**63 - 1


def utf8(text: Column) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, treating null as empty."""
    # Collapse each word to one character; ``regexp_count`` would materialize a list of all matches.
    markers = F.regexp_replace(
        F.ltrim(text, F.lit(string.whitespace)), r"\S++\s*+", "w"
    )
    return F.zeroifnull(F.octet_length(markers)).cast("long")


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-null and all its elements are finite."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < math.inf), F.lit(False))


def document_key(doc_id: Column, text: Column) -> dict[str, Column]:
    """Build the composite integer key (``doc``, ``variant``) that identifies and orders documents.

    Documents sort by id, nulls last. A hash breaks ties between different texts with the same id,
    and rows with the same id and text are treated as the same document.
    """
    return {
        "doc": F.coalesce(doc_id.cast("long"), F.lit(_MAX_ID)),
        "variant": F.xxhash64(doc_id.isNull(), text),
    }
