"""Text expressions: Unicode-aware trimming and title tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, as a Java regex class.
# Spark's trim() removes only ASCII spaces, and feeds carry tabs, no-break
# spaces (U+00A0) and ideographic spaces (U+3000).
WHITE_SPACE_CLASS = (
    r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# The same characters as a plain set, for ``btrim`` (no regex per row).
WHITE_SPACE_CHARS = "".join(
    [chr(c) for c in range(0x9, 0xE)] + [" ", "\x85", "\xa0", "\u1680"]
    + [chr(c) for c in range(0x2000, 0x200B)]
    + ["\u2028", "\u2029", "\u202f", "\u205f", "\u3000"])


def strip_ws(col: Column | str) -> Column:
    """Remove Unicode white space at both ends; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITE_SPACE_CHARS))


def title_suffix_label(title: Column | str) -> Column:
    """The last two tokens of a title split on each single ASCII space.

    Empty tokens count, so doubled or trailing spaces give empty tokens.  A
    title with fewer than two tokens yields the text ``'null'``.
    """
    t = F.col(title) if isinstance(title, str) else title
    parts = F.split(t, " ", -1)
    return F.when(F.size(parts) < 2, F.lit("null")).otherwise(
        F.array_join(F.slice(parts, -2, 2), " "))


def title_terms(title: Column | str) -> Column:
    """Split a title on runs of Unicode white space, dropping edge empties.

    Case and all other characters are kept.
    """
    t = F.col(title) if isinstance(title, str) else title
    stripped = strip_ws(t)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, WHITE_SPACE_CLASS + "+", -1))
