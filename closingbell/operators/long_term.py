"""Series made to be compared over years: prices adjusted for corporate actions, and sector indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.functions.numeric import pct_change, round_to_double
from closingbell.operators.market import exact_mean
from closingbell.operators.rollups import by_symbol

INDEX_START = 100.0


def adjusted_bars(bars: DataFrame) -> DataFrame:
    """Bars with their prices put on the footing of the symbol's latest bar.

    After a split or bonus, a file states a previous close that differs from
    the close of the bar before. That ratio is the bar's step, and a bar's
    adjustment is the product of all later steps. A step without two positive
    prices is 1. Nothing is rounded.
    """
    latest_first = Window.partitionBy("symbol").orderBy(F.desc("trading_date"))
    close_before = F.lead("close_price").over(latest_first)
    priced = by_symbol(bars).select("symbol", "trading_date", "prev_close", "open_price", "high_price", "low_price",
                                    "close_price", close_before.alias("close_before"))
    stated = F.when((F.col("prev_close") > 0) & (F.col("close_before") > 0),
                    F.col("prev_close").cast("double") / F.col("close_before").cast("double")).otherwise(1.0)
    later = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    adjusted = priced.withColumn("step", stated).withColumn("adjustment", F.coalesce(F.product("step").over(later), F.lit(1.0)))
    return adjusted.select("symbol", "trading_date", "close_price", "adjustment", *[
        (F.col(f"{price}_price").cast("double") * F.col("adjustment")).alias(f"adj_{price}")
        for price in ("open", "high", "low", "close")])


def sector_indices(universe: DataFrame, security: DataFrame) -> DataFrame:
    """Equal-weight index of each sector's equities, starting from 100, with its fall from the peak so far.

    A sector has a row for every session on which one of its equities traded;
    the level moves by their mean percent change and is never rounded.
    """
    sectors = security.filter(F.col("sector") != "").select("symbol", "sector")
    move = pct_change(F.col("close_price"), F.col("prev_close"))
    daily = (universe.select("symbol", "trading_date", move.alias("move")).join(sectors, "symbol")
             .groupBy("sector", "trading_date").agg(F.count("*").alias("stock_count"), exact_mean(F.col("move")).alias("mean")))
    so_far = Window.partitionBy("sector").orderBy("trading_date").rowsBetween(Window.unboundedPreceding, 0)
    growth = 1 + F.col("mean").cast("double") / 100
    levels = daily.withColumn("index_level", INDEX_START * F.product(growth).over(so_far))
    peak = F.greatest(F.max("index_level").over(so_far), F.lit(INDEX_START))
    return levels.select("sector", "trading_date", "stock_count", round_to_double(F.col("mean"), 4).alias("avg_return"),
                         "index_level", F.round((F.col("index_level") - peak) / peak * 100, 4).alias("drawdown"))
