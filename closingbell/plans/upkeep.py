"""Table upkeep and refresh-queue jobs over a data folder.

Jobs that take a parameter accept it as a keyword argument. Where
no value is given, the default is derived from the data itself so the job
always reads the whole input: the latest session for ``as_of``, the last
file arrival date for ``today``, and the delisted securities of the master
for the symbols to delete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.functions.dates import date_param
from closingbell.operators import maintenance as mt
from closingbell.operators import returns as rt
from closingbell.operators import rollups as ru
from closingbell.plans import datasets as ds
from closingbell.plans.analytics import latest_session
from closingbell.sources.tables import InputTables


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the daily, weekly, monthly, returns, security and series tables."""
    daily = ds.bars(spark, data_dir)
    return mt.table_counts({
        "daily": daily,
        "weekly": ru.weekly_bars(daily),
        "monthly": ru.monthly_bars(daily),
        "returns": rt.returns_history(daily),
        "security": ds.securities(spark, data_dir, daily),
        "series": ds.series(spark, data_dir),
    })


def freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's first and latest session and bar count."""
    return mt.freshness(ds.bars(spark, data_dir))


def apply_retention(spark: SparkSession, data_dir: str, as_of=None, years: int = 3) -> DataFrame:
    """Daily bars kept by the retention rule (default cutoff: three years before the latest session)."""
    daily = ds.bars(spark, data_dir)
    day = latest_session(daily) if as_of is None else date_param(as_of)
    kept = mt.retain_bars(daily, mt.retention_cutoff(day, years))
    return kept.select("symbol", "trading_date", "code", "close_price")


def delete_securities(spark: SparkSession, data_dir: str, symbols: list[str] | None = None) -> DataFrame:
    """Daily bars left after removing the given securities (default: those listed as delisted)."""
    daily = ds.bars(spark, data_dir)
    if symbols is None:
        gone = InputTables(spark, data_dir).security_master.filter(F.col("status") == "DELISTED").select("symbol")
    else:
        gone = spark.createDataFrame([(s,) for s in symbols], "symbol string")
    return mt.without_symbols(daily, gone).select("symbol", "trading_date", "code", "close_price")


def pending_dates(spark: SparkSession, data_dir: str, today=None) -> DataFrame:
    """Calendar dates still to fetch, up to ``today`` (default: the date of the last file arrival)."""
    t = InputTables(spark, data_dir)
    if today is None:
        arrivals = t.legacy_lines.select("landed_at").unionByName(t.current_lines.select("landed_at"))
        day = arrivals.select(F.max("landed_at").cast("date")).scalar()
    else:
        day = date_param(today)
    return mt.pending_dates(ds.bars(spark, data_dir), day)


def ingest_report(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Per calendar date: inserted, skipped or error, with bar and line counts."""
    lines = ds.lines(spark, data_dir)
    lo = None if start is None else date_param(start)
    hi = None if end is None else date_param(end)
    return mt.ingest_report(lines, ds.bars(spark, data_dir), lo, hi)


def refresh_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current refresh status: date count, earliest and latest date."""
    return mt.refresh_status(InputTables(spark, data_dir).refresh_log)


def affected_periods(spark: SparkSession, data_dir: str, batch_size: int = 500) -> DataFrame:
    """Weeks and months touched by the oldest pending refresh dates."""
    return mt.affected_periods(mt.pending_batch(InputTables(spark, data_dir).refresh_log, batch_size))
