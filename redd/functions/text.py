"""String expressions (Column -> Column), all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word starts after any character that is not a letter, digit, apostrophe
# or period. Splitting after each such character (zero-width look-behind)
# leaves one piece per word start.
_WORD_START_SPLIT = r"(?<=[^\p{L}\p{N}'.])"


def squish(c: Column) -> Column:
    """Trim white space at both ends and make every inner run one blank."""
    return F.trim(F.regexp_replace(c, r"(?U)\s+", " "))


def squish_upper(c: Column) -> Column:
    """Stream key: squished and upper-cased (Unicode upper)."""
    return F.upper(squish(c))


def title_case(c: Column) -> Column:
    """Title case by the word rule.

    Lower-case everything, then upper-case the first character of the text
    and every character that follows one that is neither letter nor digit
    nor apostrophe nor period: ``LA-TESH`` gives ``La-Tesh`` and ``O'KALO``
    gives ``O'kalo``.
    """
    pieces = F.split(F.lower(c), _WORD_START_SPLIT, -1)
    capped = F.transform(pieces, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30)))
    return F.array_join(capped, "")


def slug(c: Column) -> Column:
    """Folder slug: parentheses removed, each white-space character '_', lower."""
    return F.lower(F.regexp_replace(F.regexp_replace(c, r"[()]", ""), r"\s", "_"))


def text_or_na(c: Column) -> Column:
    """Text of a value with NULL written ``NA``."""
    return F.coalesce(c.cast("string"), F.lit("NA"))


def is_plain_number(c: Column) -> Column:
    """True when the text is a plain decimal number: sign, digits, point."""
    return c.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z")
