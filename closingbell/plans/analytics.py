"""Rollup, returns, market and reporting jobs over a data folder.

Each job takes ``(spark, data_dir)`` plus optional parameters and returns a
lazy DataFrame. A date parameter left as None means the latest session of
the daily bars, resolved inside the plan as a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.functions.dates import date_param
from closingbell.operators import long_term
from closingbell.operators import market as mk
from closingbell.operators import returns as rt
from closingbell.operators import rollups as ru
from closingbell.operators import studies
from closingbell.operators import views as vw
from closingbell.operators import windowed_risk
from closingbell.plans import datasets as ds


def latest_session(daily: DataFrame) -> Column:
    """The latest trading date of ``daily`` as a scalar subquery."""
    return daily.select(F.max("trading_date")).scalar()


def _date(daily: DataFrame, as_of) -> Column:
    return latest_session(daily) if as_of is None else date_param(as_of)


# Rollups ---------------------------------------------------------------------------------------

def weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar per symbol and ISO week, linked to the adjacent previous week."""
    return ru.weekly_bars(ds.bars(spark, data_dir))


def weekly_bars_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly bars keyed by calendar year and ISO week number."""
    return ru.weekly_bars_calendar(ds.bars(spark, data_dir))


def weekly_bars_queue_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rows and links as one pass of a refresh queue leaves them."""
    return ru.weekly_bars_queue_pass(ds.bars(spark, data_dir))


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar per symbol and calendar month, with turnover, volatility and monthly change."""
    return ru.monthly_bars(ds.bars(spark, data_dir))


def monthly_volatility_carry_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volatility with each month's first return taken from the previous bar."""
    return ru.monthly_volatility_carry_in(ds.bars(spark, data_dir))


# Returns ---------------------------------------------------------------------------------------

def returns_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing returns and risk for every daily bar."""
    return rt.returns_history(ds.bars(spark, data_dir))


def returns_slim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slim returns profile for every daily bar."""
    return rt.returns_slim(ds.bars(spark, data_dir))


def returns_slim_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slim returns from all history, beside those that a scan of the last 15 months gives."""
    return windowed_risk.returns_slim_window(ds.bars_with_thin(spark, data_dir))


def returns_snapshot(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Returns and calendar-window risk of every symbol trading on ``as_of``."""
    daily = ds.bars(spark, data_dir)
    return rt.returns_snapshot(daily, _date(daily, as_of))


def _latest_returns(spark, data_dir):
    daily = ds.bars(spark, data_dir)
    history = rt.returns_history(daily)
    security = ds.securities(spark, data_dir, daily)
    return daily, rt.latest_returns(history, security)


def latest_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest returns of every equity-series security."""
    return _latest_returns(spark, data_dir)[1].select(*rt.LATEST_COLUMNS)


def returns_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and non-NULL counts of the latest returns, all series."""
    return rt.returns_coverage(rt.returns_history(ds.bars(spark, data_dir)))


def breakout_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equities within 2% of, or above, their price one year back."""
    return rt.breakout_count(_latest_returns(spark, data_dir)[1])


def breakout_count_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equities within 2% of, or above, their highest close of the last 252 sessions."""
    daily, latest = _latest_returns(spark, data_dir)
    return rt.breakout_count_high(latest, daily)


def top_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best one-week returns among latest equities priced above 10."""
    return rt.top_weekly(latest_returns(spark, data_dir))


def trading_day_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct trading sessions in the history."""
    return ds.bars(spark, data_dir).agg(F.count_distinct("trading_date").alias("trading_days"))


def highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breakout count, trading-day count and the top weekly symbols, as one row."""
    daily, latest = _latest_returns(spark, data_dir)
    return rt.highlights(latest, daily.select(F.count_distinct("trading_date")).scalar())


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best gainers and worst losers for the 1-day, 1-week, 1-month and 3-month returns."""
    return rt.top_movers(latest_returns(spark, data_dir))


def refresh_returns(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Returns of a date range computed from all history (default: the latest month)."""
    daily = ds.bars(spark, data_dir)
    last = latest_session(daily)
    lo = F.trunc(last, "month") if start is None else date_param(start)
    hi = last if end is None else date_param(end)
    history = rt.returns_history(daily)
    return history.filter(F.col("calculation_date").between(lo, hi)).select(
        "symbol", "calculation_date", "current_price", "return_1d", "return_1y",
        "volatility_1y", "sharpe_ratio_1y")


# Market ----------------------------------------------------------------------------------------

def _universe(spark, data_dir):
    daily = ds.bars(spark, data_dir)
    security = ds.securities(spark, data_dir, daily)
    return daily, security, mk.equity_universe(daily, security)


def market_breadth(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Breadth of one session (default the latest)."""
    daily, _, universe = _universe(spark, data_dir)
    return mk.market_breadth(universe, _date(daily, as_of))


def market_breadth_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breadth of every session."""
    return mk.market_breadth_history(_universe(spark, data_dir)[2])


def sector_heatmap(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Sector tiles of one session."""
    daily, security, universe = _universe(spark, data_dir)
    return mk.sector_heatmap(universe, security, _date(daily, as_of))


def band_heatmap(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Return-band tiles of one session."""
    daily, _, universe = _universe(spark, data_dir)
    return mk.band_heatmap(universe, _date(daily, as_of))


def heatmap(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Dashboard heatmap: sector tiles, or return bands when sectors are too few."""
    daily, security, universe = _universe(spark, data_dir)
    day = _date(daily, as_of)
    return mk.heatmap(mk.sector_heatmap(universe, security, day), mk.band_heatmap(universe, day))


def market_trend(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Mean equity move of the latest 30 sessions of the 45-day window."""
    daily, _, universe = _universe(spark, data_dir)
    return mk.market_trend(universe, _date(daily, as_of), keep="latest")


def market_trend_earliest(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Mean equity move of the earliest 30 sessions of the 45-day window."""
    daily, _, universe = _universe(spark, data_dir)
    return mk.market_trend(universe, _date(daily, as_of), keep="earliest")


def distribution_candles(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Percentile candles of the latest 30 sessions of the 45-day window."""
    daily, _, universe = _universe(spark, data_dir)
    return mk.distribution_candles(universe, _date(daily, as_of))


def return_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of equity moves for every session."""
    return mk.return_percentiles(_universe(spark, data_dir)[2])


def most_traded(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The 20 equity bars of the latest session with the highest turnover."""
    daily = ds.bars(spark, data_dir)
    return mk.most_traded(daily, _date(daily, as_of))


def ticker_tape(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Ticker items for the most traded equities."""
    return mk.ticker_tape(most_traded(spark, data_dir, as_of))


# Long-term series ------------------------------------------------------------------------------

def adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices of every bar adjusted for splits, bonuses and other corporate actions."""
    return long_term.adjusted_bars(ds.bars(spark, data_dir))


def sector_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weight index of every sector with its fall from the peak."""
    _, security, universe = _universe(spark, data_dir)
    return long_term.sector_indices(universe, security)


# Reporting views -------------------------------------------------------------------------------

def equity_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest session's equity bars with company, sector and series name."""
    daily = ds.bars(spark, data_dir)
    return vw.equity_latest(daily, ds.securities(spark, data_dir, daily), ds.series(spark, data_dir))


def weekly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly bars with company and sector, in report order."""
    daily = ds.bars(spark, data_dir)
    return vw.weekly_performance(ru.weekly_bars(daily), ds.securities(spark, data_dir, daily))


def monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly bars with company and sector, in report order."""
    daily = ds.bars(spark, data_dir)
    return vw.monthly_performance(ru.monthly_bars(daily), ds.securities(spark, data_dir, daily))


def returns_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest medium-horizon returns of all securities, in report order."""
    daily = ds.bars(spark, data_dir)
    return vw.returns_performance(rt.returns_history(daily), ds.securities(spark, data_dir, daily))


# Export ----------------------------------------------------------------------------------------

def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market breadth of every session as dashboard JSON documents."""
    from closingbell.sources.json_export import json_documents

    return json_documents(market_breadth_history(spark, data_dir).orderBy("trading_date"))


# Studies ---------------------------------------------------------------------------------------

def series_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated history of the series each symbol traded in."""
    return studies.series_periods(ds.bars(spark, data_dir))


def screen_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the weekly screen's picks of every session earned, against all its candidates."""
    bars = ds.bars(spark, data_dir)
    return studies.screen_backtest(rt.returns_history(bars), ds.securities(spark, data_dir, bars))


def market_betas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beta and correlation of every equity with the market at each month's end."""
    bars, _, universe = _universe(spark, data_dir)
    return studies.market_betas(universe, bars.select("trading_date"))
