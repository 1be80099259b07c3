"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space: tab to carriage return (U+0009-U+000D), space, next line (U+0085),
# no-break space (U+00A0), ogham space (U+1680), en quad to hair space (U+2000-U+200A),
# line and paragraph separators (U+2028, U+2029), narrow no-break space (U+202F),
# medium mathematical space (U+205F) and ideographic space (U+3000).
WHITE_SPACE_CHARS = (
    [chr(c) for c in range(0x09, 0x0E)]
    + ["\u0020", "\u0085", "\u00a0", "\u1680"]
    + [chr(c) for c in range(0x2000, 0x200B)]
    + ["\u2028", "\u2029", "\u202f", "\u205f", "\u3000"]
)
WHITE_SPACE_CLASS = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]"
_EDGE_SPACE = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+\z"


def strip_blank(c: Column) -> Column:
    """Removes Unicode white space at both ends; null when nothing is left.

    Spark's ``trim`` only removes the ASCII space, so tabs, newlines and no-break spaces
    are stripped with a regular expression, which only runs when the first or last
    character is white space (a set lookup, cheap for the common clean value).
    """
    edges = F.substring(c, 1, 1).isin(WHITE_SPACE_CHARS) | F.substring(c, -1, 1).isin(WHITE_SPACE_CHARS)
    stripped = F.when(edges, F.regexp_replace(c, _EDGE_SPACE, "")).otherwise(c)
    return F.when(stripped != "", stripped)
