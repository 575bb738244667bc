"""Market-wide analytics over the equity universe of each session.

The universe of a session is its bars whose symbol's current series is
``EQ``, with a close and a positive previous close. Every measure is a
``groupBy(trading_date)`` aggregate, so one plan answers a single session
(the date filter is pushed below the aggregate) or the whole history. The
per-session cross-section is bounded by the number of listed equities, which
keeps exact percentiles and arg-max selections inside one task cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType

from closingbell.functions.formatting import fixed, indian_grouped, signed_fixed
from closingbell.functions.numeric import pct_change, round_to_double
from closingbell.operators.returns import equity_symbols

BREADTH_COLUMNS = ["trading_date", "total", "gainers", "losers", "unchanged", "avg_return_1d",
                   "advances_pct", "total_turnover_cr", "top_gainer", "top_gainer_pct",
                   "top_loser", "top_loser_pct"]

# Return bands: inclusive lower bounds of bands 1 to 8; anything lower is band 9.
BAND_LOWER_BOUNDS = [10, 5, 2, 0.5, -0.5, -2, -5, -10]
SECTOR_MIN_STOCKS = 3
BAND_MIN_STOCKS = 2
SECTOR_TILES = 16
MIN_SECTOR_TILES = 4
TREND_WINDOW_DAYS = 45
TREND_SESSIONS = 30
PERCENTILES = [0.1, 0.25, 0.75, 0.9]
LAKHS_PER_CRORE = 100


def equity_universe(bars: DataFrame, security: DataFrame) -> DataFrame:
    """Bars of current-``EQ`` securities with a close and a positive previous close."""
    eq = equity_symbols(security)
    return (bars.filter(F.col("close_price").isNotNull() & (F.col("prev_close") > 0))
            .join(eq, "symbol", "left_semi"))


def exact_mean(col: Column) -> Column:
    """Exact mean of a decimal column (sum over count, no intermediate rounding)."""
    return F.try_divide(F.sum(col), F.count(col).cast(DecimalType(20, 0)))


def _best(symbol: Column, value: Column) -> Column:
    """Symbol with the highest value, ties to the lower symbol."""
    return F.min_by(symbol, F.struct((-value).alias("v"), symbol.alias("s")))


def _worst(symbol: Column, value: Column) -> Column:
    """Symbol with the lowest value, ties to the lower symbol."""
    return F.min_by(symbol, F.struct(value.alias("v"), symbol.alias("s")))


def market_breadth_history(universe: DataFrame) -> DataFrame:
    """Breadth of every session: advancers, decliners, mean move, turnover and extremes."""
    ret = F.round(pct_change(F.col("close_price"), F.col("prev_close")), 4)
    df = universe.select("trading_date", "symbol", "turnover_lacs", ret.alias("r"))
    total = F.count(F.lit(1))
    gainers = F.count_if(F.col("r") > 0)
    agg = df.groupBy("trading_date").agg(
        total.alias("total"),
        gainers.alias("gainers"),
        F.count_if(F.col("r") < 0).alias("losers"),
        F.count_if(F.col("r") == 0).alias("unchanged"),
        round_to_double(exact_mean(F.col("r")), 4).alias("avg_return_1d"),
        round_to_double(F.try_divide((gainers * 100).cast(DecimalType(20, 0)),
                                     total.cast(DecimalType(20, 0))), 1).alias("advances_pct"),
        F.round(F.sum("turnover_lacs") / F.lit(LAKHS_PER_CRORE), 0).cast(LongType()).alias("total_turnover_cr"),
        _best(F.col("symbol"), F.col("r")).alias("top_gainer"),
        F.max("r").cast("double").alias("top_gainer_pct"),
        _worst(F.col("symbol"), F.col("r")).alias("top_loser"),
        F.min("r").cast("double").alias("top_loser_pct"),
    )
    return agg.select(*BREADTH_COLUMNS)


def market_breadth(universe: DataFrame, as_of: Column) -> DataFrame:
    """Breadth of the session ``as_of``; no row when its universe is empty."""
    return market_breadth_history(universe.filter(F.col("trading_date") == as_of))


def tile_measures(df: DataFrame, key: str) -> DataFrame:
    """Per ``key``: stock count, mean move, best symbol, best and worst move."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("stock_count"),
        round_to_double(exact_mean(F.col("ret")), 3).alias("avg_return"),
        _best(F.col("symbol"), F.col("ret")).alias("best_symbol"),
        F.max("ret").cast("double").alias("best_return"),
        F.min("ret").cast("double").alias("worst_return"),
    )


def _session_moves(universe: DataFrame, as_of: Column) -> DataFrame:
    ret = F.round(pct_change(F.col("close_price"), F.col("prev_close")), 3)
    return universe.filter(F.col("trading_date") == as_of).select("symbol", ret.alias("ret"))


def _sector_labels(security: DataFrame) -> DataFrame:
    named = security.filter(F.col("sector").isNotNull() & (F.col("sector") != ""))
    return named.select("symbol", F.col("sector").alias("label"))


def sector_heatmap(universe: DataFrame, security: DataFrame, as_of: Column) -> DataFrame:
    """Sector tiles of one session: sectors of at least three equities, top 16 by mean move."""
    moves = _session_moves(universe, as_of).join(_sector_labels(security), "symbol", "inner")
    tiles = tile_measures(moves, "label").filter(F.col("stock_count") >= SECTOR_MIN_STOCKS)
    order = [F.desc("avg_return"), F.asc("label")]
    top = tiles.orderBy(*order).limit(SECTOR_TILES)
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(rank.alias("rank"), "label", "stock_count", "avg_return", "best_symbol",
                      "best_return", "worst_return")


def return_band(ret: Column) -> Column:
    """Band 1 to 8 by the first inclusive lower bound the move reaches, else 9."""
    expr = None
    for i, bound in enumerate(BAND_LOWER_BOUNDS, start=1):
        cond = ret >= F.lit(bound)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(BAND_LOWER_BOUNDS) + 1))


def band_heatmap(universe: DataFrame, as_of: Column) -> DataFrame:
    """Return-band tiles of one session: bands of at least two equities, in band order."""
    moves = _session_moves(universe, as_of).withColumn("band", return_band(F.col("ret")))
    tiles = tile_measures(moves, "band").filter(F.col("stock_count") >= BAND_MIN_STOCKS)
    return tiles.select(F.col("band").cast(IntegerType()).alias("band"), "stock_count", "avg_return",
                        "best_symbol", "best_return", "worst_return").orderBy("band")


def heatmap(sector_tiles: DataFrame, band_tiles: DataFrame) -> DataFrame:
    """Sector tiles when there are at least four, otherwise return-band tiles."""
    n_sectors = sector_tiles.select(F.count(F.lit(1))).scalar()
    measures = ["stock_count", "avg_return", "best_symbol", "best_return", "worst_return"]
    sector = sector_tiles.select(F.lit("sector").alias("mode"), F.col("label").alias("tile"), *measures,
                                 F.col("rank").alias("_order"))
    band = band_tiles.select(F.lit("bucket").alias("mode"), F.col("band").cast("string").alias("tile"),
                             *measures, F.col("band").alias("_order"))
    use_sector = n_sectors >= F.lit(MIN_SECTOR_TILES)
    both = sector.filter(use_sector).unionByName(band.filter(~use_sector))
    return both.orderBy("_order").drop("_order")


def leading_tiles(universe: DataFrame, security: DataFrame) -> DataFrame:
    """For every session, the heatmap's mode and its tile with the highest mean move, ties to the lower tile."""
    moves = universe.select("trading_date", "symbol",
                            F.round(pct_change(F.col("close_price"), F.col("prev_close")), 3).alias("ret"))

    def leading(tiled: DataFrame, mode: str, least_stocks: int) -> DataFrame:
        tiles = (tiled.groupBy("trading_date", "label")
                 .agg(F.count(F.lit(1)).alias("stocks"), round_to_double(exact_mean(F.col("ret")), 3).alias("mean"))
                 .filter(F.col("stocks") >= least_stocks))
        return tiles.groupBy("trading_date").agg(F.count(F.lit(1)).alias(f"{mode}_tiles"),
                                                 _best(F.col("label"), F.col("mean")).alias(mode))

    sectors = leading(moves.join(_sector_labels(security), "symbol", "inner"), "sector", SECTOR_MIN_STOCKS)
    bands = leading(moves.withColumn("label", return_band(F.col("ret")).cast("string")), "bucket", BAND_MIN_STOCKS)
    by_sector = F.col("sector_tiles") >= MIN_SECTOR_TILES
    mode = F.when(by_sector, F.lit("sector")).when(F.col("bucket").isNotNull(), F.lit("bucket"))
    return sectors.join(bands, "trading_date", "full_outer").select(
        "trading_date", mode.alias("heatmap_mode"),
        F.when(by_sector, F.col("sector")).otherwise(F.col("bucket")).alias("top_tile"))


def trend_sessions(universe: DataFrame, as_of: Column, days: int = TREND_WINDOW_DAYS) -> DataFrame:
    """Universe bars dated from ``as_of`` minus ``days`` to ``as_of``, with unrounded move."""
    inside = (F.col("trading_date") >= F.date_sub(as_of, days)) & (F.col("trading_date") <= as_of)
    return universe.filter(inside).withColumn(
        "x", pct_change(F.col("close_price"), F.col("prev_close")))


def _keep_sessions(df: DataFrame, keep: str, n: int) -> DataFrame:
    order = F.desc("trading_date") if keep == "latest" else F.asc("trading_date")
    return df.orderBy(order).limit(n).orderBy("trading_date")


def market_trend(universe: DataFrame, as_of: Column, keep: str = "latest",
                 sessions: int = TREND_SESSIONS) -> DataFrame:
    """Equal-weight mean move per session of the 45-day window; ``keep`` latest or earliest 30."""
    daily = trend_sessions(universe, as_of).groupBy("trading_date").agg(
        round_to_double(exact_mean(F.col("x")), 4).alias("avg_return"),
        F.count(F.lit(1)).alias("stock_count"))
    return _keep_sessions(daily, keep, sessions)


def percentile_measures(x: Column) -> list[Column]:
    q = F.percentile(x.cast("double"), PERCENTILES)
    return [round_to_double(q.getItem(i), 3).alias(f"p{int(p * 100)}") for i, p in enumerate(PERCENTILES)]


def return_percentiles(universe: DataFrame) -> DataFrame:
    """Interpolated 10th, 25th, 75th and 90th percentile moves of every session."""
    x = pct_change(F.col("close_price"), F.col("prev_close"))
    return universe.withColumn("x", x).groupBy("trading_date").agg(
        *percentile_measures(F.col("x")), F.count(F.lit(1)).alias("stock_count"))


def distribution_candles(universe: DataFrame, as_of: Column, keep: str = "latest",
                         sessions: int = TREND_SESSIONS) -> DataFrame:
    """Per session of the trend window, a candle of the cross-section of moves."""
    daily = trend_sessions(universe, as_of).groupBy("trading_date").agg(
        *percentile_measures(F.col("x")), round_to_double(exact_mean(F.col("x")), 3).alias("close"))
    candles = daily.select(
        "trading_date", F.col("p25").alias("open"), F.col("p90").alias("high"),
        F.col("p10").alias("low"), "close", (F.col("close") >= F.col("p25")).alias("positive"))
    return _keep_sessions(candles, keep, sessions)


def most_traded(bars: DataFrame, as_of: Column, k: int = 20) -> DataFrame:
    """The ``k`` equity-series bars of ``as_of`` with the highest turnover."""
    pool = bars.filter((F.col("trading_date") == as_of) & (F.col("code") == "EQ")
                       & F.col("turnover_lacs").isNotNull() & F.col("close_price").isNotNull()
                       & (F.col("prev_close") > 0))
    order = [F.desc("turnover_lacs"), F.asc("symbol")]
    top = pool.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(rank.alias("rank"), "symbol", "close_price", "prev_close", "turnover_lacs")


def ticker_tape(top: DataFrame) -> DataFrame:
    """Ticker items: grouped price, signed change and percent, direction, turnover in crores."""
    change = F.col("close_price") - F.col("prev_close")
    pct = pct_change(F.col("close_price"), F.col("prev_close"))
    up = change >= 0
    return top.select(
        "rank", "symbol",
        indian_grouped(F.col("close_price"), 2).alias("price"),
        signed_fixed(change, 2, up).alias("ch"),
        F.concat(signed_fixed(pct, 2, up), F.lit("%")).alias("pct_text"),
        up.alias("up"),
        fixed(F.col("turnover_lacs") / F.lit(LAKHS_PER_CRORE), 0).alias("turnover"),
    ).orderBy("rank")
