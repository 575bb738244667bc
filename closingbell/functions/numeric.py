"""Exact decimal arithmetic helpers.

Prices stay decimal end to end. Percentages are computed exactly and rounded
half away from zero (Spark's ``round``), then fitted to the target column
type; a value that does not fit becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType


def fit(col: Column, precision: int, scale: int) -> Column:
    """Round half away from zero to ``scale`` places and fit ``decimal(precision, scale)``."""
    return F.round(col, scale).try_cast(DecimalType(precision, scale))


def pct_change(new: Column, base: Column) -> Column:
    """Exact ``(new - base) / base * 100``; NULL when ``base`` is NULL or zero."""
    return F.try_divide(new - base, F.nullif(base, F.lit(0))) * F.lit(100)


def round_to_double(col: Column, scale: int) -> Column:
    """Round an exact value half away from zero, then report it as a double."""
    return F.round(col, scale).cast(DoubleType())
