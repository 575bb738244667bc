"""The dashboard's answers, read from stored tables.

``plans.analytics`` answers the same questions from raw price lines. Here the
bars, returns and securities of a ``TableStore`` serve, and a question about
one session or a few weeks reads only the months that hold them. ``as_of``
defaults to the latest stored session.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell.operators import market as mk
from closingbell.operators import returns as rt
from closingbell.operators import views as vw
from closingbell.sources.store import DAILY, RETURNS, RETURNS_STATE, SECURITY, SERIES, TableStore


def _bars(store: TableStore, as_of: datetime.date | None, days: int = 0) -> tuple[DataFrame, Column]:
    """Bars of the ``days`` up to ``as_of`` and that date as a literal."""
    last = as_of or store.latest_date(DAILY.name, "trading_date")
    first = last and last - datetime.timedelta(days=days)
    return store.read_range(DAILY.name, "trading_date", first, last), F.lit(last).cast("date")


def _universe(store: TableStore, as_of: datetime.date | None, days: int = 0) -> tuple[DataFrame, Column]:
    bars, day = _bars(store, as_of, days)
    return mk.equity_universe(bars, store.read(SECURITY.name)), day


def market_breadth(store: TableStore, as_of: datetime.date | None = None) -> DataFrame:
    """Breadth of one session."""
    return mk.market_breadth(*_universe(store, as_of))


def heatmap(store: TableStore, as_of: datetime.date | None = None) -> DataFrame:
    """Sector tiles of one session, or return bands when sectors are too few."""
    universe, day = _universe(store, as_of)
    return mk.heatmap(mk.sector_heatmap(universe, store.read(SECURITY.name), day), mk.band_heatmap(universe, day))


def market_trend(store: TableStore, as_of: datetime.date | None = None) -> DataFrame:
    """Mean equity move of the latest 30 sessions of the 45-day window."""
    return mk.market_trend(*_universe(store, as_of, mk.TREND_WINDOW_DAYS))


def distribution_candles(store: TableStore, as_of: datetime.date | None = None) -> DataFrame:
    """Percentile candles of the latest 30 sessions of the 45-day window."""
    return mk.distribution_candles(*_universe(store, as_of, mk.TREND_WINDOW_DAYS))


def ticker_tape(store: TableStore, as_of: datetime.date | None = None) -> DataFrame:
    """Ticker items for the most traded equities."""
    return mk.ticker_tape(mk.most_traded(*_bars(store, as_of)))


def equity_latest(store: TableStore, as_of: datetime.date | None = None) -> DataFrame:
    """One session's equity bars with company, sector and series name."""
    return vw.equity_latest(_bars(store, as_of)[0], store.read(SECURITY.name), store.read(SERIES.name))


def _returns(store: TableStore, as_of: datetime.date | None) -> DataFrame:
    day = as_of or store.latest_date(RETURNS.name, "calculation_date")
    return store.read_range(RETURNS.name, "calculation_date", day, day)


def latest_returns(store: TableStore, as_of: datetime.date | None = None) -> DataFrame:
    """Returns of every equity-series security on one session, with the price one year back."""
    return rt.latest_returns(_returns(store, as_of), store.read(SECURITY.name))


def breakout_count(store: TableStore, as_of: datetime.date | None = None) -> DataFrame:
    """Equities within 2% of, or above, their price one year back."""
    return rt.breakout_count(latest_returns(store, as_of))


def breakout_count_high(store: TableStore) -> DataFrame:
    """Equities within 2% of, or above, their highest close of the last 252 sessions, from the state of the latest returns."""
    peak = F.array_max(F.slice("closes", F.greatest(F.size("closes") - rt.PEAK_BARS + 1, F.lit(1)), rt.PEAK_BARS))
    peaks = store.read(RETURNS_STATE.name).select("symbol", F.col("last_date").alias("calculation_date"), peak.alias("peak"))
    return rt.count_near_peak(latest_returns(store), peaks)


def returns_coverage(store: TableStore, as_of: datetime.date | None = None) -> DataFrame:
    """How complete the returns of one session are."""
    return rt.returns_coverage(_returns(store, as_of))


def returns_snapshot(store: TableStore, as_of: datetime.date | None = None) -> DataFrame:
    """Returns of one session with risk over calendar windows, read from the returns rows of the past year."""
    day = as_of or store.latest_date(RETURNS.name, "calculation_date")
    year = store.read_range(RETURNS.name, "calculation_date", day - datetime.timedelta(days=366), day)
    return rt.snapshot_of_stored(year, F.lit(day))


def highlights(store: TableStore, as_of: datetime.date | None = None) -> DataFrame:
    """Breakouts, best weekly stocks and the number of stored sessions, of which only the dates are read."""
    dates = store.read(DAILY.name).select("trading_date")
    if as_of:
        dates = dates.filter(F.col("trading_date") <= F.lit(as_of))
    return rt.highlights(latest_returns(store, as_of), dates.select(F.count_distinct("trading_date")).scalar())


def top_weekly(store: TableStore, as_of: datetime.date | None = None) -> DataFrame:
    """The five best one-week returns among equities priced above 10."""
    return rt.top_weekly(latest_returns(store, as_of))


def top_movers(store: TableStore, as_of: datetime.date | None = None) -> DataFrame:
    """Best gainers and worst losers of the short horizons."""
    return rt.top_movers(latest_returns(store, as_of))


def returns_performance(store: TableStore, as_of: datetime.date | None = None) -> DataFrame:
    """Medium-horizon returns of all securities, in report order."""
    return vw.returns_performance(_returns(store, as_of), store.read(SECURITY.name))


def every_session(store: TableStore) -> DataFrame:
    """What the dashboard showed on each session: breadth, leading tile, breakouts and best weekly stock."""
    bars, security = store.read(DAILY.name), store.read(SECURITY.name)
    universe = mk.equity_universe(bars, security)
    breadth = mk.market_breadth_history(universe).select("trading_date", "total", "gainers", "losers", "avg_return_1d")
    leaders = rt.session_leaders(store.read(RETURNS.name), security)
    joined = (bars.select("trading_date").distinct().join(breadth, "trading_date", "left")
              .join(mk.leading_tiles(universe, security), "trading_date", "left").join(leaders, "trading_date", "left"))
    return (joined.na.fill(0, ["total", "gainers", "losers", "breakout_count"])
            .select("trading_date", "total", "gainers", "losers", "avg_return_1d", "heatmap_mode", "top_tile",
                    "breakout_count", "top_symbol", "top_return_1w"))
