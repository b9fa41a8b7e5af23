"""Column expressions for decoding and cleaning document text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() and str.isspace() treat as white
# space, as a Java character class.  Stripping with this set gives the same
# names as the text's original producers.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def decode_utf8(content: Column) -> Column:
    """Decode raw bytes as UTF-8 text the way an order reader sees it.

    Invalid bytes become U+FFFD, one leading byte-order mark is removed and
    every CRLF becomes LF.  Nothing else changes.
    """
    text = F.make_valid_utf8(content.cast("string"))
    text = F.regexp_replace(text, r"^\x{FEFF}", "")
    return F.replace(text, F.lit("\r\n"), F.lit("\n"))


def normalize_newlines(text: Column) -> Column:
    """Remove one leading byte-order mark and turn every CRLF into LF."""
    text = F.regexp_replace(text, r"^\x{FEFF}", "")
    return F.replace(text, F.lit("\r\n"), F.lit("\n"))


def strip(col: Column) -> Column:
    """Remove leading and trailing white space, newlines included."""
    return F.regexp_replace(col, rf"\A{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z", "")


def is_blank(col: Column) -> Column:
    """True when the text holds only white space or nothing (NULL counts as blank)."""
    return F.coalesce(col.rlike(rf"\A{WHITESPACE_CLASS}*\z"), F.lit(True))
