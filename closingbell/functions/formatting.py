"""Text formatting for dashboard payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def fixed(col: Column, places: int) -> Column:
    """Exact value as plain text with a fixed number of places, rounded half away from zero."""
    return F.round(col, places).cast(DecimalType(38, places)).cast("string")


def signed_fixed(col: Column, places: int, positive: Column) -> Column:
    """Fixed-point text, prefixed ``+`` where ``positive`` holds."""
    text = fixed(col, places)
    return F.when(positive, F.concat(F.lit("+"), text)).otherwise(text)


def indian_grouped(col: Column, places: int = 2) -> Column:
    """Indian digit grouping: last three integer digits, then pairs (``1,23,45,678.50``)."""
    text = fixed(F.abs(col), places)
    parts = F.split(text, r"\.")
    int_part = parts.getItem(0)
    n = F.length(int_part)
    grouped = F.when(
        n > 3,
        F.concat(
            F.regexp_replace(int_part.substr(F.lit(1), n - 3), r"(\d)(?=(\d{2})+$)", "$1,"),
            F.lit(","),
            int_part.substr(n - 2, F.lit(3)),
        ),
    ).otherwise(int_part)
    body = grouped if places == 0 else F.concat(grouped, F.lit("."), parts.getItem(1))
    return F.when(col < 0, F.concat(F.lit("-"), body)).otherwise(body)
