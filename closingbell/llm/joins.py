"""Joins with tables that are usually, but not surely, small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 20_000


def counted(table: DataFrame) -> DataFrame:
    """Mark ``table``, which is stored and narrow, for broadcasting if it has few rows; else leave the join to Spark."""
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table
