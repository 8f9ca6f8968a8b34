"""Column expressions for text cleaning and text metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space plus the four separator controls U+001C to U+001F, in code point order.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches a run of non-whitespace. The Unicode property is several times faster than listing the characters.
_WORD = r"[^\p{IsWhite_Space}\x1c-\x1f]+"


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def clean_text(text: Column, max_length: int | None = None) -> Column:
    """Trim whitespace, then truncate to `max_length` code points. Empty strings become null."""
    stripped = F.btrim(text, F.lit(WHITESPACE))
    return null_if_empty(
        stripped if max_length is None else F.substring(stripped, 1, max_length)
    )


def join_paragraphs(*paragraphs: Column) -> Column:
    """Join non-null paragraphs with a blank line, returning null if the result is empty."""
    return null_if_empty(F.concat_ws("\n\n", *paragraphs))


def word_count(text: Column) -> Column:
    """Count whitespace-delimited words, returning 0 for null or blank text."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(_WORD))


def content_length(text: Column) -> Column:
    """Return the length in code points, or 0 for null."""
    return F.coalesce(F.length(text), F.lit(0))


def whole_number(text: Column) -> Column:
    """Parse a 32-bit integer, returning 0 for null or invalid input such as `1.2k`."""
    return F.coalesce(
        F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int")), F.lit(0)
    )
