"""Joins with a side that is small as a rule, but may grow with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_root

#: Rows of short columns (keys, numbers) that every executor can hold.
BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, computed once, to be sent to every executor if it has at most ``rows`` rows.

    Beyond that Spark chooses the join, as a rule by shuffling both sides.
    """
    shared_root(df.sparkSession)
    df = df.checkpoint()
    return F.broadcast(df) if df.count() <= rows else df
