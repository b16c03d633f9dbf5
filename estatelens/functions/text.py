"""Text column expressions: Unicode-aware trimming, URLs and title case.

All are native Spark expressions, so they stay inside whole-stage code
generation.  Spark's ``trim`` removes only ASCII spaces, which would leave the
tabs and no-break spaces that listing labels carry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters, as a regular-expression class that both
# Java and RE2 read the same way (the SQL restatements use it) ...
WHITE_SPACE = (r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
               r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
# ... and the same characters as a plain set for ``trim(BOTH chars FROM s)``,
# which strips them without a regular expression, several times faster.
WHITE_SPACE_CHARS = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
                     + "".join(chr(c) for c in range(0x2000, 0x200B))
                     + "\u2028\u2029\u202f\u205f\u3000")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Remove Unicode white space at both ends."""
    return F.trim(_col(c), F.lit(WHITE_SPACE_CHARS))


def clean_label(c) -> Column:
    """Trimmed label, with blank text as null; case is kept."""
    t = trim_ws(c)
    return F.when(t != "", t)


def canonical_url(c) -> Column:
    """Trimmed URL with a trailing slash; null when blank.  Idempotent."""
    t = trim_ws(c)
    return (F.when(t == "", F.lit(None).cast("string"))
            .when(t.endswith("/"), t)
            .otherwise(F.concat(t, F.lit("/"))))


def trimmed_url(c) -> Column:
    """Trimmed URL used as a match key; blank never matches anything."""
    t = trim_ws(c)
    return F.when(t != "", t)


def title_case(c) -> Column:
    """Python-style title case: a letter after a non-letter is upper-cased,
    every other letter lower-cased.  Spark's ``initcap`` only looks at spaces,
    so the text is cut after each non-letter and each piece is capitalised."""
    pieces = F.split(_col(c), r"(?<=\P{L})", -1)
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def location_from_title(c) -> Column:
    """The part of a title before its first comma, trimmed and title-cased."""
    head = trim_ws(F.substring_index(_col(c), ",", 1))
    return F.when(head != "", title_case(head))
