"""Text measures on Unicode white space (no-break and ideographic spaces included)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"(?U)^\s+|\s+$"
_SPACE_RUN = r"(?U)\s+"


def strip_unicode(text: Column) -> Column:
    """Remove Unicode white space at both ends."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def stripped_length(text: Column) -> Column:
    """Code points of the text stripped at both ends."""
    return F.length(strip_unicode(text))


def word_count(text: Column) -> Column:
    """Number of white-space separated tokens."""
    return F.size(F.filter(F.split(strip_unicode(text), _SPACE_RUN), lambda x: x != ""))
