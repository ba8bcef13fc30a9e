"""Choosing a join by the checked size of one side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tables of at most this many small rows are sent to every task; larger ones are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df``, marked for sending to every task if counting shows that it is small."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
