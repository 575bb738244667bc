"""Trailing returns and risk measures per symbol and session.

Horizons count a symbol's own bars ("back" = rows, not calendar days), so a
paused symbol's 1-week return compares against its fifth previous bar. All
lags, rolling deviations, the year-to-date base and the one-year peak are
window functions over one hash partitioning by symbol: the whole history
costs one shuffle of the daily bars plus in-partition sorts. A symbol holds
at most one bar per session, so partitions stay bounded however large the
market grows.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from closingbell.functions.numeric import fit, pct_change
from closingbell.operators.rollups import by_symbol

# Bars back for each simple-return horizon.
HORIZONS = {"1d": 1, "1w": 5, "1m": 22, "3m": 63, "6m": 126, "9m": 190,
            "1y": 252, "2y": 504, "3y": 756, "5y": 1260}
# Horizons that also get a log return.
LOG_HORIZONS = ["1d", "1w", "1m", "3m", "1y"]
# Horizons whose past price is stored.
PRICE_HORIZONS = ["1d", "1w", "1m", "1y"]
# Rolling volatility frames, in non-NULL daily log returns.
VOL_FRAMES = {"30d": 30, "90d": 90, "1y": 252}
TRADING_DAYS_PER_YEAR = 252
RISK_FREE_PCT = 6.5
PEAK_BARS = 252
# The peak of 252 bars comes from those of 6 bars, then 7 such spans, then 6 of these.
PEAK_STEPS = (6, 7, 6)

HISTORY_COLUMNS = (
    ["symbol", "calculation_date", "current_price"]
    + [f"return_{h}" for h in HORIZONS] + ["return_ytd"]
    + [f"log_return_{h}" for h in LOG_HORIZONS]
    + [f"volatility_{f}" for f in VOL_FRAMES] + ["sharpe_ratio_1y", "drawdown_1y"]
    + [f"price_{h}_ago" for h in PRICE_HORIZONS]
)

SLIM_COLUMNS = ["symbol", "calculation_date", "current_price", "return_3m", "return_6m",
                "return_9m", "return_1y", "volatility_30d", "volatility_90d", "volatility_1y"]

SNAPSHOT_COLUMNS = [c if c != "drawdown_1y" else "max_drawdown_1y"
                    for c in HISTORY_COLUMNS if c != "return_9m"]


def log_ratio(close: Column, base: Column) -> Column:
    """Natural log of ``close / base``; NULL unless both are positive."""
    ratio = F.try_divide(close.cast("double"), F.nullif(base, F.lit(0)).cast("double"))
    return F.when((close > 0) & (base > 0), F.ln(ratio))


def annualised_pct(stddev: Column) -> Column:
    return stddev * F.lit(math.sqrt(TRADING_DAYS_PER_YEAR) * 100.0)


# Exact fixed-point types for rolling moments of daily log returns. A log ratio
# of two 2-place prices lies within +-28, so 18 places keep it to 1e-18; its
# square is rounded to 28 places. Running sums over a whole history fit 12 and
# 10 integer digits, a frame's sum 4.
LOG_RETURN = DecimalType(20, 18)
SQUARE = DecimalType(38, 28)
FRAME_SUM = DecimalType(22, 18)
FRAME_SUM_SQ = DecimalType(34, 28)
# Largest rounding error of n * sum(x^2) - sum(x)^2 over a 252-row frame; a
# smaller result is a frame of identical values and counts as zero.
_MOMENT_NOISE = "1e-22"


def with_deviation(df: DataFrame, name: str, moved: Column, n: Column, total: Column, squares: Column) -> DataFrame:
    """Add the sample deviation of ``n`` values, given their exact sum and that of their squares, where ``moved`` holds."""
    df = df.withColumn("_m_spread", n.cast(DecimalType(3, 0)) * squares - total * total)
    spread, noise = F.col("_m_spread"), F.lit(_MOMENT_NOISE).cast(DecimalType(23, 22))
    var = F.when(spread > noise, spread.cast("double") / (n * (n - 1)).cast("double")).otherwise(F.lit(0.0))
    return df.withColumn(name, F.when(moved & (n >= 2), F.sqrt(var))).drop("_m_spread")


def with_rolling_stddev(df: DataFrame, x: str, frames: dict[str, int], keys: list[str], order: str,
                        prefix: str = "_sd_") -> DataFrame:
    """Add ``prefix + name``: sample deviation of the last ``n`` non-NULL ``x`` up to each row.

    Rows are grouped by ``keys`` and ordered by ``order``. Running sums of
    ``x`` and ``x^2`` are exact decimals, so each frame's moments are
    differences of two running sums: O(1) per row, where a sliding frame
    re-aggregates ``n`` rows, and free of floating-point cancellation (flat
    prices give exactly zero). A frame shorter than ``n`` (a symbol's first
    rows) uses what it has; a single value gives NULL, as does a NULL ``x``.
    Every window value is computed once into its own column.
    """
    w = Window.partitionBy(*keys, "_m_null").orderBy(order)
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    q = F.col(x).cast(LOG_RETURN)
    out = df.withColumn("_m_null", F.col(x).isNull())
    out = out.select("*", F.sum(q).over(run).alias("_m_s1"),
                    F.sum((q * q).cast(SQUARE)).over(run).alias("_m_s2"),
                    F.count(q).over(run).alias("_m_k"))
    lags = [F.lag(f"_m_s{i}", n).over(w).alias(f"_m_s{i}_{name}") for name, n in frames.items() for i in (1, 2)]
    out = out.select("*", *lags)
    for name, n in frames.items():
        m = F.least(F.col("_m_k"), F.lit(n))
        f1 = (F.col("_m_s1") - F.coalesce(F.col(f"_m_s1_{name}"), F.lit(0))).cast(FRAME_SUM)
        f2 = (F.col("_m_s2") - F.coalesce(F.col(f"_m_s2_{name}"), F.lit(0))).cast(FRAME_SUM_SQ)
        out = with_deviation(out, f"{prefix}{name}", F.col(x).isNotNull(), m, f1, f2)
    return out.drop("_m_null", "_m_s1", "_m_s2", "_m_k",
                    *[f"_m_s{i}_{name}" for name in frames for i in (1, 2)])


def sharpe(return_pct: Column, vol_pct: Column, risk_free: float = RISK_FREE_PCT) -> Column:
    """``(return - risk_free) / volatility`` on unrounded inputs; NULL at zero volatility."""
    return F.try_divide(return_pct.cast("double") - F.lit(risk_free), F.nullif(vol_pct, F.lit(0.0)))


def with_peak(df: DataFrame, name: str = "_peak") -> DataFrame:
    """Add the highest close of the symbol's last ``PEAK_BARS`` bars.

    Each step takes the highest of a few adjoining spans, so a row costs some
    twenty comparisons, where a sliding frame goes through all its bars.
    """
    w, span, highest = Window.partitionBy("symbol").orderBy("trading_date"), 1, F.col("close_price")
    for n in PEAK_STEPS:
        earlier = {f"_h_{k}": F.lag(name if span > 1 else "close_price", k * span).over(w) for k in range(1, n)}
        df = df.select("*", *[c.alias(k) for k, c in earlier.items()])
        df = df.withColumn(name, F.greatest(highest, *earlier)).drop(*earlier)
        span, highest = span * n, F.col(name)
    return df


def history_frame(bars: DataFrame) -> DataFrame:
    """Bars partitioned by symbol with every windowed input of the return measures.

    All columns come from windows over one ordering (symbol, date), so the
    plan sorts the shuffled bars once: lagged closes, the one-year peak, and
    the year-to-date base, which is the close of the symbol's first session
    of the year carried forward (NULL on that first session itself).
    """
    w = Window.partitionBy("symbol").orderBy("trading_date")
    close = F.col("close_price")
    prev_date = F.lag("trading_date").over(w)
    df = by_symbol(bars).select(
        "symbol", "trading_date", "close_price",
        *[F.lag(close, n).over(w).alias(f"_c_{h}") for h, n in HORIZONS.items()],
        (prev_date.isNull() | (F.year(prev_date) != F.year("trading_date"))).alias("_year_start"))
    carried = F.last(F.when(F.col("_year_start"), close), ignorenulls=True) \
        .over(w.rowsBetween(Window.unboundedPreceding, 0))
    df = with_peak(df.withColumn("_ytd_base", F.when(~F.col("_year_start"), carried)))
    return df.withColumn("_lr1", log_ratio(close, F.col("_c_1d")))


def returns_history(bars: DataFrame, since: DataFrame | None = None) -> DataFrame:
    """For every bar: trailing returns, log returns, YTD, rolling volatility, drawdown, Sharpe.

    With ``since`` (a date ``_from`` per symbol), only for the bars from that date on; earlier ones just serve them.
    """
    frame = with_rolling_stddev(history_frame(bars), "_lr1", VOL_FRAMES, ["symbol"], "trading_date")
    if since is not None:
        frame = frame.join(since, "symbol").filter(F.col("trading_date") >= F.col("_from")).drop("_from")
    return measured(frame)


def _fitted(scaled: Column, exact: Column, precision: int, scale: int) -> Column:
    """``fit(exact, precision, scale)``, given also the double ``exact * 10**scale``.

    The double decides, as that is far cheaper than dividing and rounding
    decimals. Only where it lies so close to a half that its own error could
    matter, the exact value is rounded.
    """
    whole = F.rint(scaled)
    unit = F.lit(Decimal(1).scaleb(-scale)).cast(DecimalType(scale + 1, scale))
    near = F.abs(scaled - whole) > F.lit(0.4999)
    quick = (whole.cast("bigint").cast(DecimalType(precision + 1, 0)) * unit).try_cast(DecimalType(precision, scale))
    return F.when(F.abs(scaled) < F.lit(float(10 ** precision + 1)), F.when(near, fit(exact, precision, scale)).otherwise(quick))


def returns_from(close: Column, bases: list[str]) -> Column:
    """The rounded returns of ``close`` against each of the columns ``bases``, as an array."""
    bases = F.array(*bases)
    scaled = F.transform(bases, lambda base: F.try_divide((close - base).cast("double"), base.cast("double")) * F.lit(1e6))
    return F.transform(scaled, lambda x, i: _fitted(x, pct_change(close, F.get(bases, i)), 10, 4))


def log_returns_from(close: Column, bases: list[str]) -> Column:
    """The rounded log returns of ``close`` in percent against each of the columns ``bases``, as an array."""
    percents = F.transform(F.array(*bases), lambda base: log_ratio(close, base) * F.lit(100.0))
    return F.transform(percents, lambda x: _fitted(x * F.lit(1e6), x, 10, 6))


def measured(df: DataFrame) -> DataFrame:
    """The returns row of every bar, from its earlier closes, its peak, the year's first close and the deviations.

    One formula over an array of earlier closes serves all horizons. Written
    out for each, it makes code too long for the JVM to compile.
    """
    close = F.col("close_price")
    bases = {f"return_{h}": f"_c_{h}" for h in HORIZONS} | {"return_ytd": "_ytd_base", "drawdown_1y": "_peak"}
    log_bases = {f"log_return_{h}": f"_c_{h}" for h in LOG_HORIZONS}
    df = df.select(
        "*", returns_from(close, list(bases.values())).alias("_returns"),
        log_returns_from(close, list(log_bases.values())).alias("_log_returns"),
        *[annualised_pct(F.col(f"_sd_{f}")).alias(f"_vol_{f}") for f in VOL_FRAMES])
    vols = F.transform(F.array(*[f"_vol_{f}" for f in VOL_FRAMES]), lambda x: _fitted(x * F.lit(1e4), x, 8, 4))
    df = df.withColumn("_volatilities", vols)
    value = {name: F.get("_returns", F.lit(i)).alias(name) for i, name in enumerate(bases)}
    value |= {name: F.get("_log_returns", F.lit(i)).alias(name) for i, name in enumerate(log_bases)}
    value |= {f"volatility_{f}": F.get("_volatilities", F.lit(i)).alias(f"volatility_{f}") for i, f in enumerate(VOL_FRAMES)}
    ret_1y = pct_change(close, F.col("_c_1y"))
    out = df.select(
        "symbol",
        F.col("trading_date").alias("calculation_date"),
        close.alias("current_price"),
        *value.values(),
        fit(sharpe(ret_1y, F.col("_vol_1y")), 8, 4).alias("sharpe_ratio_1y"),
        *[F.col(f"_c_{h}").alias(f"price_{h}_ago") for h in PRICE_HORIZONS],
    )
    return out.select(*HISTORY_COLUMNS)


def returns_slim(bars: DataFrame) -> DataFrame:
    """The slim profile: medium-horizon returns and the three volatilities."""
    return returns_history(bars).select(*SLIM_COLUMNS)


def calendar_risk(bars: DataFrame, as_of: Column) -> DataFrame:
    """Per symbol trading on ``as_of``: calendar-window volatilities and the past year's max drawdown.

    Volatility windows run from ``as_of`` minus 30 days, 90 days or one year
    to ``as_of``; each bar's log return uses the symbol's previous bar, which
    may fall before the window. The drawdown peak restarts at the window start.
    """
    w = Window.partitionBy("symbol").orderBy("trading_date")
    close = F.col("close_price")
    prev = F.lag(close).over(w)
    return past_year_risk(by_symbol(bars).select("symbol", "trading_date", "close_price").withColumn("_prev", prev), as_of)


def past_year_risk(closes: DataFrame, as_of: Column) -> DataFrame:
    """``calendar_risk`` of bars that come with the symbol's preceding close as ``_prev``; older ones aren't needed."""
    w = Window.partitionBy("symbol").orderBy("trading_date")
    close = F.col("close_price")
    start_1y = F.add_months(as_of, -12)
    df = closes.filter((F.col("trading_date") >= start_1y) & (F.col("trading_date") <= as_of))
    df = df.withColumn("_lr", log_ratio(close, F.col("_prev")))
    df = df.withColumn("_bad", (close <= 0) | (F.col("_prev") <= 0))
    run_peak = F.max(close).over(w.rowsBetween(Window.unboundedPreceding, 0))
    df = df.withColumn("_dd", fit(pct_change(close, run_peak), 10, 4))
    starts = {"30d": F.date_sub(as_of, 30), "90d": F.date_sub(as_of, 90), "1y": start_1y}
    aggs = []
    for f, start in starts.items():
        inside = F.col("trading_date") >= start
        dev = F.stddev_samp(F.when(inside, F.col("_lr")))
        broken = F.max(F.when(inside, F.col("_bad"))).eqNullSafe(F.lit(True))
        aggs.append(F.when(~broken, annualised_pct(dev)).alias(f"_vol_{f}"))
    aggs.append(F.min("_dd").alias("max_drawdown_1y"))
    aggs.append(F.max("trading_date").alias("_last"))
    risk = df.groupBy("symbol").agg(*aggs)
    return risk.filter(F.col("_last") == as_of).drop("_last")


def returns_snapshot(bars: DataFrame, as_of: Column) -> DataFrame:
    """Returns and risk for one date, one row per symbol with a bar on ``as_of``."""
    hist = history_frame(bars).filter(F.col("trading_date") == as_of)
    close = F.col("close_price")
    base = hist.select(
        "symbol",
        F.col("trading_date").alias("calculation_date"),
        close.alias("current_price"),
        *[fit(pct_change(close, F.col(f"_c_{h}")), 10, 4).alias(f"return_{h}")
          for h in HORIZONS if h != "9m"],
        fit(pct_change(close, F.col("_ytd_base")), 10, 4).alias("return_ytd"),
        *[fit(log_ratio(close, F.col(f"_c_{h}")) * F.lit(100.0), 10, 6).alias(f"log_return_{h}")
          for h in LOG_HORIZONS],
        pct_change(close, F.col("_c_1y")).alias("_ret_1y"),
        *[F.col(f"_c_{h}").alias(f"price_{h}_ago") for h in PRICE_HORIZONS],
    )
    return _with_risk(base, calendar_risk(bars, as_of))


def snapshot_of_stored(rows: DataFrame, as_of: Column) -> DataFrame:
    """``returns_snapshot`` from stored returns rows of the year up to ``as_of``, which name the preceding closes."""
    closes = rows.select("symbol", F.col("calculation_date").alias("trading_date"), F.col("current_price").alias("close_price"),
                         F.col("price_1d_ago").alias("_prev"))
    stated = [c for c in SNAPSHOT_COLUMNS if c in rows.columns and not c.startswith(("volatility_", "sharpe_"))]
    base = rows.filter(F.col("calculation_date") == as_of).select(
        *stated, pct_change(F.col("current_price"), F.col("price_1y_ago")).alias("_ret_1y"))
    return _with_risk(base, past_year_risk(closes, as_of))


def _with_risk(base: DataFrame, risk: DataFrame) -> DataFrame:
    """Snapshot rows completed by their calendar-window volatilities, the Sharpe ratio and the maximum drawdown."""
    out = base.join(risk, "symbol", "inner").select(
        "*",
        *[fit(F.col(f"_vol_{f}"), 8, 4).alias(f"volatility_{f}") for f in VOL_FRAMES],
        fit(sharpe(F.col("_ret_1y"), F.col("_vol_1y")), 8, 4).alias("sharpe_ratio_1y"),
    )
    return out.select(*SNAPSHOT_COLUMNS)


def on_latest_date(df: DataFrame, date_col: str) -> DataFrame:
    """Rows on the table-wide latest ``date_col`` (a scalar subquery, no join)."""
    latest = df.select(F.max(date_col)).scalar()
    return df.filter(F.col(date_col) == latest)


def equity_symbols(security: DataFrame, code: str = "EQ") -> DataFrame:
    """Symbols whose current series in the security dimension is ``code``."""
    return security.filter(F.col("code") == F.lit(code)).select("symbol")


LATEST_COLUMNS = ["symbol", "calculation_date", "current_price", "return_1d", "return_1w",
                  "return_1m", "return_3m", "return_6m", "return_1y"]


def latest_returns(history: DataFrame, security: DataFrame) -> DataFrame:
    """Latest-date returns of equity-series securities, with the price one year back."""
    latest = on_latest_date(history, "calculation_date")
    return latest.join(equity_symbols(security), "symbol", "left_semi").select(*LATEST_COLUMNS, "price_1y_ago")


def returns_coverage(history: DataFrame) -> DataFrame:
    """One row: latest date, its row count and non-NULL counts of the short horizons."""
    latest = on_latest_date(history, "calculation_date")
    return latest.agg(
        F.max("calculation_date").alias("calculation_date"),
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count(f"return_{h}").alias(f"with_{h}") for h in ["1d", "1w", "1m", "3m"]],
    )


def breaks_out(threshold: str = "0.98") -> Column:
    """Whether the price is at or above ``threshold`` times that of one year back."""
    return F.col("price_1y_ago").isNotNull() & (
        F.col("current_price") >= F.lit(threshold).cast("decimal(3,2)") * F.col("price_1y_ago"))


def breakout_count(latest: DataFrame, threshold: str = "0.98") -> DataFrame:
    """Latest equities at or above ``threshold`` times their price one year back."""
    return latest.agg(F.count_if(breaks_out(threshold)).alias("breakout_count"))


def session_leaders(history: DataFrame, security: DataFrame, min_price: int = 10) -> DataFrame:
    """For every session, the number of equities that break out and the one with the best one-week return."""
    ranked = (F.col("current_price") > F.lit(min_price)) & F.col("return_1w").isNotNull()
    order = F.when(ranked, F.struct((-F.col("return_1w")).alias("fall"), F.col("symbol")))
    equities = history.join(equity_symbols(security), "symbol", "left_semi")
    return equities.groupBy(F.col("calculation_date").alias("trading_date")).agg(
        F.count_if(breaks_out()).alias("breakout_count"),
        F.min_by("symbol", order).alias("top_symbol"), F.min_by("return_1w", order).alias("top_return_1w"))


def trailing_peak(bars: DataFrame) -> DataFrame:
    """Each bar with the highest close of the symbol's last ``PEAK_BARS`` bars."""
    closes = by_symbol(bars).select("symbol", "trading_date", "close_price")
    return with_peak(closes, "peak").select("symbol", F.col("trading_date").alias("calculation_date"), "peak")


def breakout_count_high(latest: DataFrame, bars: DataFrame, threshold: str = "0.98") -> DataFrame:
    """Latest equities at or above ``threshold`` times their highest close of the last 252 bars."""
    return count_near_peak(latest, trailing_peak(bars), threshold)


def count_near_peak(latest: DataFrame, peaks: DataFrame, threshold: str = "0.98") -> DataFrame:
    """Latest equities at or above ``threshold`` times their ``peak``."""
    rows = latest.join(peaks, ["symbol", "calculation_date"], "inner")
    hit = F.col("current_price") >= F.lit(threshold).cast("decimal(3,2)") * F.col("peak")
    return rows.agg(F.count_if(hit).alias("breakout_count"))


def top_weekly(latest: DataFrame, k: int = 5, min_price: int = 10) -> DataFrame:
    """The ``k`` best one-week returns among latest equities priced above ``min_price``."""
    pool = latest.filter((F.col("current_price") > F.lit(min_price)) & F.col("return_1w").isNotNull())
    top = pool.orderBy(F.desc("return_1w"), F.asc("symbol")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("return_1w"), F.asc("symbol")))
    return top.select(rank.alias("rank"), "symbol", "current_price", "return_1w")


def highlights(latest: DataFrame, trading_days: Column) -> DataFrame:
    """Breakout count, number of trading days and the best weekly symbols, as one row."""
    count = breakout_count(latest).select("breakout_count").scalar()
    symbols = F.transform(F.array_sort(F.collect_list(F.struct("rank", "symbol"))), lambda x: x["symbol"])
    return top_weekly(latest).agg(symbols.alias("top_symbols")).select(
        count.alias("breakout_count"), trading_days.alias("trading_days"), "top_symbols")


MOVER_PERIODS = ["1d", "1w", "1m", "3m"]


def top_movers(latest: DataFrame, k: int = 5) -> DataFrame:
    """Per period, the ``k`` best returns >= 0 and the ``k`` worst returns < 0."""
    long = latest.unpivot(["symbol"], [f"return_{p}" for p in MOVER_PERIODS], "period", "return_pct")
    long = (long.filter(F.col("return_pct").isNotNull())
            .withColumn("period", F.regexp_replace("period", "^return_", ""))
            .withColumn("side", F.when(F.col("return_pct") >= 0, F.lit("gainer")).otherwise(F.lit("loser"))))
    signed = F.when(F.col("side") == "gainer", -F.col("return_pct")).otherwise(F.col("return_pct"))
    w = Window.partitionBy("period", "side").orderBy(signed, F.asc("symbol"))
    ranked = long.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("period", "side", "rank", "symbol", "return_pct")
