"""Text expressions: edge white-space stripping, normalisation, missing tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (tab, newline, no-break space, ideographic space, ...)
# plus the four ASCII separator controls that Python's str.strip also removes.
_WS = r"[\p{IsWhite_Space}\x1c-\x1f]"
EDGE_WHITESPACE = rf"^{_WS}+|{_WS}+\z"
# The same characters listed one by one: U+0009-U+000D, U+001C-U+001F, U+0020,
# U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
                    + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000")

# Field texts that the CSV reader treats as missing values.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def strip_edges(c: Column | str) -> Column:
    """Remove all Unicode white space at both ends (Spark's ``trim`` only removes
    spaces); a character-set trim, no regular expression."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def normalize_text(c: Column | str) -> Column:
    """Strip edge white space, then lower-case. Idempotent."""
    return F.lower(strip_edges(c))


def null_if_missing_token(c: Column | str, tokens=MISSING_TOKENS) -> Column:
    """Null when the text is one of the missing-value tokens, else the text unchanged."""
    c = _col(c)
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
