"""Text clean-up expressions for product titles and article bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-width forms U+FF01..U+FF5E map to ASCII U+0021..U+007E; the ideographic space U+3000 maps to a space.
FULL_WIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F)) + "　"
HALF_WIDTH = "".join(chr(c) for c in range(0x21, 0x7F)) + " "

# White space: ASCII controls tab to carriage return, the information separators, space, and the
# Unicode space and line/paragraph separator characters.
WHITESPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
WHITESPACE_CLASS = (r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
WHITESPACE_RUN = WHITESPACE_CLASS + "+"
SLOGAN = "【[^】]*】"
PRICE_NOTE = r"\([^()]*元\)"


def to_half_width(col: Column) -> Column:
    return F.translate(col, FULL_WIDTH, HALF_WIDTH)


def collapse_spaces(col: Column) -> Column:
    """Runs of white space become one space; leading and trailing space is removed."""
    return F.trim(F.regexp_replace(col, WHITESPACE_RUN, " "))


def normalize_title(col: Column) -> Column:
    """Half-width forms, no 【…】 slogans, no ``(…元)`` price notes, single spaces."""
    c = to_half_width(col)
    c = F.regexp_replace(c, SLOGAN, "")
    c = F.regexp_replace(c, PRICE_NOTE, "")
    return collapse_spaces(c)
