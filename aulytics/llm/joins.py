"""Joins whose small side is broadcast only after counting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers, or entries of a list, that every executor can hold (about 50 MB as a hash table).
BROADCAST_ROWS = 500_000


def broadcast_if_small(stored: DataFrame, list_column: str | None = None) -> DataFrame:
    """Hint a broadcast when a stored table has at most ``BROADCAST_ROWS`` rows; else leave the join to a shuffle.

    With ``list_column`` the entries of that list count as well as the rows.
    """
    entries = F.sum(F.size(list_column) + 1) if list_column else F.count(F.lit(1))
    return F.broadcast(stored) if (stored.agg(entries).first()[0] or 0) <= BROADCAST_ROWS else stored
