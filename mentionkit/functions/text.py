"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mentionkit.functions import _col

# Java regular expressions; (?U) makes \s match every Unicode white-space character.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"
# A word is a run of Unicode letters and digits.
WORD_CHARACTER = r"[\p{L}\p{N}]"
_WORD = WORD_CHARACTER + "+"


def strip_space(c) -> Column:
    """Remove surrounding white space (any Unicode white space, not only ' ')."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def squeeze_space(c) -> Column:
    """Strip surrounding white space and collapse inner runs to one space."""
    return F.regexp_replace(strip_space(c), _INNER_SPACE, " ")


def match_key(c) -> Column:
    """Full Unicode upper case, as used by the mention rule (ß becomes SS)."""
    return F.upper(_col(c))


def journal_key(c) -> Column:
    """Normalised journal name: squeezed white space, Unicode lower case; accents kept."""
    return F.lower(squeeze_space(c))


def word_set(c) -> Column:
    """Distinct lower-cased runs of letters and digits of a text."""
    return F.array_distinct(words(F.lower(_col(c))))


def words(c) -> Column:
    """All runs of letters and digits of a text, in order."""
    return F.regexp_extract_all(_col(c), F.lit(_WORD), 0)
