"""JSON documents for dashboards: numbers stay numbers and NULL fields are kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}


def json_documents(df: DataFrame) -> DataFrame:
    """One JSON object per row, in a single ``document`` column."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns]), _OPTIONS).alias("document"))


def export_json(df: DataFrame, path: str) -> None:
    """Write the rows as JSON lines files under ``path``."""
    writer = df.write.mode("overwrite")
    for key, value in _OPTIONS.items():
        writer = writer.option(key, value)
    writer.json(path)
