"""Reporting views: facts joined to the dimensions, in report order.

Descending sorts put NULLs first and break ties on the lowest symbol, so the
order is total and repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.functions.numeric import fit, pct_change
from closingbell.operators.returns import on_latest_date


def equity_latest(bars: DataFrame, security: DataFrame, series: DataFrame) -> DataFrame:
    """Latest session's own-``EQ`` bars with company, sector and series name, largest turnover first."""
    latest = on_latest_date(bars, "trading_date").filter(F.col("code") == "EQ")
    sec = security.select("symbol", "company_name", "sector")
    ser = series.select("code", F.col("name").alias("series_name"))
    joined = latest.join(sec, "symbol", "inner").join(ser, "code", "inner")
    return joined.select(
        "symbol", "company_name", "sector", "series_name", "trading_date", "open_price",
        "high_price", "low_price", "close_price", "prev_close",
        (F.col("close_price") - F.col("prev_close")).alias("change"),
        fit(pct_change(F.col("close_price"), F.col("prev_close")), 10, 2).alias("change_pct"),
        "total_traded_qty", "turnover_lacs", "delivery_percent",
    ).orderBy(F.desc_nulls_first("turnover_lacs"), F.asc("symbol"))


def weekly_performance(weekly: DataFrame, security: DataFrame) -> DataFrame:
    """Weekly bars with company and sector, newest week first, best change first."""
    sec = security.select("symbol", "company_name", "sector")
    return weekly.join(sec, "symbol", "inner").select(
        "symbol", "company_name", "sector", "year", "week_number", "open_price", "high_price",
        "low_price", "close_price", "week_over_week_change", "week_over_week_change_pct",
        "total_traded_qty", "total_turnover_lacs", "avg_delivery_percent",
    ).orderBy(F.desc_nulls_first("year"), F.desc_nulls_first("week_number"),
              F.desc_nulls_first("week_over_week_change_pct"), F.asc("symbol"))


def monthly_performance(monthly: DataFrame, security: DataFrame) -> DataFrame:
    """Monthly bars with company and sector, newest month first, best change first."""
    sec = security.select("symbol", "company_name", "sector")
    return monthly.join(sec, "symbol", "inner").select(
        "symbol", "company_name", "sector", "year", "month", "month_name", "open_price",
        "high_price", "low_price", "close_price", "month_over_month_change",
        "month_over_month_change_pct", "total_traded_qty", "total_turnover_lacs", "volatility",
    ).orderBy(F.desc_nulls_first("year"), F.desc_nulls_first("month"),
              F.desc_nulls_first("month_over_month_change_pct"), F.asc("symbol"))


def returns_performance(history: DataFrame, security: DataFrame) -> DataFrame:
    """Latest medium-horizon returns and volatilities of all securities, best 1-year return first."""
    latest = on_latest_date(history, "calculation_date")
    sec = security.select("symbol", "company_name", "sector")
    return latest.join(sec, "symbol", "inner").select(
        "symbol", "company_name", "sector", "calculation_date", "current_price", "return_3m",
        "return_6m", "return_9m", "return_1y", "volatility_30d", "volatility_90d", "volatility_1y",
    ).orderBy(F.desc_nulls_first("return_1y"), F.asc("symbol"))
