"""Shared derived datasets of a data folder, built lazily from its raw tables.

Every job starts from the raw line tables and builds the daily bars with the
same plan, so results never depend on a previously written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closingbell.operators import bars as bar_ops
from closingbell.operators import dimensions as dims
from closingbell.sources import price_lines as pl
from closingbell.sources.profiles import parse_profiles
from closingbell.sources.tables import InputTables


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed price lines of both layouts, stated date text included."""
    t = InputTables(spark, data_dir)
    return pl.all_lines(t.legacy_lines, t.current_lines)


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean daily bars, one per symbol and session."""
    return bar_ops.daily_bars(lines(spark, data_dir))


def bars_with_thin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars, those of thinly traded securities included."""
    t = InputTables(spark, data_dir)
    return bar_ops.daily_bars(pl.all_lines(t.legacy_lines.unionByName(t.thin_lines), t.current_lines))


def securities(spark: SparkSession, data_dir: str, daily: DataFrame | None = None) -> DataFrame:
    """Security dimension after registering traded symbols."""
    daily = bars(spark, data_dir) if daily is None else daily
    return dims.register_securities(InputTables(spark, data_dir).security_master, daily)


def series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series dimension after registering unseen codes."""
    t = InputTables(spark, data_dir)
    return dims.register_series(t.series_master, bar_ops.kept_lines(lines(spark, data_dir)))


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One parsed company profile per symbol."""
    return parse_profiles(InputTables(spark, data_dir).profile_responses)
