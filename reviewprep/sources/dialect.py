"""CSV dialect for shards and outputs: comma-delimited, with double quotes escaped by doubling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Backslashes are literal. Without the last option, the parser drops NUL inside quoted fields.
QUOTING = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}

# A doubled quote ends one quoted segment and starts the next. The last segment may be unclosed.
_ANY_CELL = r'\G,((?:"[^"]*+"?+)*+[^,]*+)'
_WELL_QUOTED_CELLS = r'\A(?:,(?:(?:"[^"]*+")++|[^",]*+))++\z'


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields, with null for empty fields.

    Parsing is permissive and accepts any number of fields: an unclosed quote extends to the end of
    the line, and a quote inside an unquoted field is treated as a literal character.
    """

    def unquote(field: Column) -> Column:
        unescaped = F.regexp_replace(F.substr(field, F.lit(2)), '"("?)', "$1")
        value = F.when(field.startswith('"'), unescaped).otherwise(field)
        return F.when(~field.isin("", '"', '""'), value)

    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_ANY_CELL), 1)
    return F.transform(raw_fields, unquote)


def is_well_quoted(line: Column) -> Column:
    """Check that the line has no unclosed or misplaced quotes."""
    return F.concat(F.lit(","), line).rlike(_WELL_QUOTED_CELLS)
