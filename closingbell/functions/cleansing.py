"""Cleaning of the text fields found in daily price files.

Price files carry every value as text. Placeholders such as ``-``, ``null``,
``N.A.``, ``#VALUE!``, ``nan``, blanks and thousands separators all mean
"no value"; a value that does not parse as a plain number becomes NULL
rather than failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType


def clean_text(col: Column | str) -> Column:
    """Trim white space at both ends; keep case."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def clean_decimal(col: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Trimmed text as ``decimal(precision, scale)``; unreadable or too large is NULL.

    Extra fraction digits round half away from zero, as a SQL decimal column
    stores them.
    """
    return clean_text(col).try_cast(DecimalType(precision, scale))


def clean_integer(col: Column | str, kind: str = "bigint") -> Column:
    """Trimmed text as an integer, truncating any fraction (``12.9`` gives 12)."""
    target = LongType() if kind == "bigint" else IntegerType()
    return clean_text(col).try_cast(DecimalType(38, 9)).try_cast(target)
