"""Weekly and monthly bars rolled up from daily bars.

A period bar takes the first open, highest high, lowest low and last close of
its sessions, sums volumes and turnover, and links to the adjacent previous
period for a change figure. All work is keyed by symbol: daily bars are
hash-partitioned by symbol once, and the period aggregate, the within-month
return window and the previous-period lag all reuse that partitioning, so a
rollup costs a single shuffle of the daily bars. A symbol has at most one bar
per session, so no symbol's partition grows with the size of the market.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from closingbell.functions.dates import month_start, week_start
from closingbell.functions.numeric import fit, pct_change
from closingbell.session import checkpoint_root

WEEKLY_COLUMNS = [
    "symbol", "year", "week_number", "week_start_date", "code", "open_price", "high_price",
    "low_price", "close_price", "total_traded_qty", "total_turnover_lacs", "no_of_trading_days",
    "total_trades", "total_delivery_qty", "avg_delivery_percent", "prev_week_close",
    "week_over_week_change", "week_over_week_change_pct",
]

QUEUE_MEASURES = ["open_price", "high_price", "low_price", "close_price", "total_traded_qty", "no_of_trading_days"]
QUEUE_LINKS = ["prev_week_close", "week_over_week_change", "week_over_week_change_pct"]

MONTHLY_COLUMNS = [
    "symbol", "year", "month", "month_name", "month_start_date", "month_end_date", "code",
    "open_price", "high_price", "low_price", "close_price", "total_traded_qty",
    "total_turnover_lacs", "no_of_trading_days", "total_trades", "total_delivery_qty",
    "avg_delivery_percent", "avg_daily_turnover", "volatility", "prev_month_close",
    "month_over_month_change", "month_over_month_change_pct",
]


def by_symbol(bars: DataFrame) -> DataFrame:
    """Hash-partition bars by symbol so every per-symbol step shares one shuffle.

    There are as many partitions as the session's shuffles have. Few bytes of
    bars become wide rows under the windows that follow, so partitions merged
    by their bytes would take too much memory and leave cores idle.
    """
    return bars.repartition(int(bars.sparkSession.conf.get("spark.sql.shuffle.partitions")), "symbol")


def exact_ratio_pct(part: Column, whole: Column) -> Column:
    """Exact ``part / whole * 100`` for integer columns; NULL unless ``whole`` > 0."""
    num = part.cast(DecimalType(20, 0)) * F.lit(100).cast(DecimalType(3, 0))
    den = whole.cast(DecimalType(20, 0))
    return F.when(whole > 0, F.try_divide(num, den))


def period_measures(trades_type: str = "int") -> list[Column]:
    """Aggregate expressions shared by weekly and monthly bars."""
    trades = F.try_sum("no_of_trades")
    if trades_type == "int":
        trades = trades.try_cast(IntegerType())
    qty = F.try_sum("total_traded_qty")
    delivered = F.try_sum("delivery_qty")
    return [
        F.max("code").alias("code"),
        F.min_by("open_price", "trading_date").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "trading_date").alias("close_price"),
        qty.alias("total_traded_qty"),
        F.sum("turnover_lacs").try_cast(DecimalType(18, 2)).alias("total_turnover_lacs"),
        F.count(F.lit(1)).cast(IntegerType()).alias("no_of_trading_days"),
        trades.alias("total_trades"),
        delivered.alias("total_delivery_qty"),
        fit(exact_ratio_pct(delivered, qty), 5, 2).alias("avg_delivery_percent"),
    ]


def _link(close: Column, prev_close: Column, linked: Column, prefix: str, pct_precision=(8, 2)):
    prev = F.when(linked, prev_close)
    return [
        prev.alias(f"prev_{prefix}_close"),
        (close - prev).try_cast(DecimalType(12, 2)).alias(f"{prefix}_over_{prefix}_change"),
        fit(pct_change(close, prev), *pct_precision).alias(f"{prefix}_over_{prefix}_change_pct"),
    ]


def weekly_bars(bars: DataFrame) -> DataFrame:
    """One bar per symbol and Monday-to-Sunday (ISO) week, linked to the week 7 days earlier."""
    wk = (by_symbol(bars)
          .withColumn("week_start_date", week_start(F.col("trading_date")))
          .groupBy("symbol", "week_start_date")
          .agg(*period_measures("int")))
    w = Window.partitionBy("symbol").orderBy("week_start_date")
    prev_start = F.lag("week_start_date").over(w)
    prev_close = F.lag("close_price").over(w)
    linked = prev_start == F.date_sub(F.col("week_start_date"), 7)
    out = wk.select(
        "*",
        F.extract(F.lit("YEAROFWEEK"), F.col("week_start_date")).cast(IntegerType()).alias("year"),
        F.weekofyear("week_start_date").alias("week_number"),
        *_link(F.col("close_price"), prev_close, linked, "week"),
    )
    return out.select(*WEEKLY_COLUMNS)


def weekly_bars_calendar(bars: DataFrame) -> DataFrame:
    """Weekly bars keyed by calendar year and ISO week number, as a year-long rollup groups them.

    Late-December sessions in ISO week 1 share a key with the first days of
    the same calendar year. Week 1 links to the previous year's highest week
    when that week is 52 or 53.
    """
    wk = (by_symbol(bars)
          .withColumn("year", F.year("trading_date"))
          .withColumn("week_number", F.weekofyear("trading_date"))
          .groupBy("symbol", "year", "week_number")
          .agg(*period_measures("int")))
    w = Window.partitionBy("symbol").orderBy("year", "week_number")
    p_year, p_week = F.lag("year").over(w), F.lag("week_number").over(w)
    prev_close = F.lag("close_price").over(w)
    y, n = F.col("year"), F.col("week_number")
    linked = (((p_year == y) & (p_week == n - 1))
              | ((n == 1) & (p_year == y - 1) & (p_week >= 52)))
    cols = [c for c in WEEKLY_COLUMNS if c != "week_start_date"]
    return wk.select("*", *_link(F.col("close_price"), prev_close, linked, "week")).select(*cols)


def weekly_bars_queue_pass(bars: DataFrame) -> DataFrame:
    """Weekly rows as one pass of a refresh queue leaves them, which handles each week once, oldest first.

    Rows are keyed by calendar year and ISO week number, so the last days of
    December can write the key of early January anew. Handling a week writes
    its rows and then links those whose nominal start (1 January plus whole
    weeks) lies in it, to the previous row as stored by then. A row written
    again keeps its link. In years that start on Friday to Sunday the nominal
    start comes a week too early, and most rows are never linked.

    A key is written by two weeks at most and linked in one, so what was
    stored at that time is found by joins and not by going through the weeks.
    The bars are read once: all steps start from a checkpoint of the weeks.
    """
    checkpoint_root(bars.sparkSession)
    week = week_start(F.col("trading_date"))
    writes = (by_symbol(bars)
              .groupBy("symbol", F.year("trading_date").alias("year"), week.alias("written_in"))
              .agg(*period_measures("int"))
              .select("symbol", "year", F.weekofyear("written_in").alias("week_number"), "written_in", *QUEUE_MEASURES)
              .checkpoint())
    key = ["symbol", "year", "week_number"]
    stored = writes.groupBy(*key).agg(F.max_by(F.struct(*QUEUE_MEASURES), "written_in").alias("row"))

    handled = writes.select(F.col("written_in").alias("linked_in")).distinct()
    nominal = F.date_add(F.make_date("year", F.lit(1), F.lit(1)), 7 * (F.col("week_number") - 1))
    due = writes.select(*key, "written_in", F.col("close_price").alias("close"), week_start(nominal).alias("linked_in"))
    due = due.filter(F.col("written_in") <= F.col("linked_in")).join(handled, "linked_in", "left_semi")
    due = due.groupBy(*key, "linked_in").agg(F.max_by("close", "written_in").alias("close"))
    first = F.col("week_number") == 1
    due = due.withColumns({"before_year": F.col("year") - first.cast("int"), "before_week": F.when(~first, F.col("week_number") - 1)})

    before = writes.select(F.col("symbol"), F.col("year").alias("before_year"), F.col("week_number").alias("earlier_week"),
                           F.col("written_in").alias("earlier_in"), F.col("close_price").alias("earlier_close"))
    wanted = (F.col("earlier_week") == F.col("before_week")) | (F.col("before_week").isNull() & (F.col("earlier_week") >= 52))
    linked = (due.join(before, ["symbol", "before_year"]).filter(wanted & (F.col("earlier_in") <= F.col("linked_in")))
              .groupBy(*key, "close")
              .agg(F.max_by("earlier_close", F.struct("earlier_week", "earlier_in")).alias("before_close")))
    links = linked.select(*key, *_link(F.col("close"), F.col("before_close"), F.lit(True), "week"))
    return stored.join(links, key, "left").select(*key, "row.*", *QUEUE_LINKS)


def _daily_pct_return(prev_close: Column) -> Column:
    """Unrounded ``(close / prev - 1) * 100`` as a double; NULL when ``prev`` is NULL or 0."""
    ratio = F.try_divide(F.col("close_price"), F.nullif(prev_close, F.lit(0)))
    return ((ratio - F.lit(1)) * F.lit(100)).cast("double")


def monthly_bars(bars: DataFrame, carry_in: bool = False) -> DataFrame:
    """One bar per symbol and calendar month with turnover, volatility and a link to the prior month.

    ``carry_in`` lets a month's first session take its return from the
    previous month's last close (as a multi-month run computes it); by
    default returns stay within the month.
    """
    base = by_symbol(bars).withColumn("month_start_date", month_start(F.col("trading_date")))
    scope = ["symbol"] if carry_in else ["symbol", "month_start_date"]
    prev = F.lag("close_price").over(Window.partitionBy(*scope).orderBy("trading_date"))
    base = base.withColumn("_ret", _daily_pct_return(prev))
    avg_turnover = F.try_divide(F.sum("turnover_lacs"), F.count("turnover_lacs").cast(DecimalType(20, 0)))
    mo = (base.groupBy("symbol", "month_start_date")
          .agg(*period_measures("bigint"),
               fit(avg_turnover, 18, 2).alias("avg_daily_turnover"),
               fit(F.stddev_samp("_ret"), 8, 4).alias("volatility")))
    w = Window.partitionBy("symbol").orderBy("month_start_date")
    linked = F.add_months(F.lag("month_start_date").over(w), 1) == F.col("month_start_date")
    out = mo.select(
        "*",
        F.year("month_start_date").alias("year"),
        F.month("month_start_date").alias("month"),
        F.date_format("month_start_date", "MMMM").alias("month_name"),
        F.last_day("month_start_date").alias("month_end_date"),
        *_link(F.col("close_price"), F.lag("close_price").over(w), linked, "month"),
    )
    return out.select(*MONTHLY_COLUMNS)


def monthly_volatility_carry_in(bars: DataFrame) -> DataFrame:
    """Monthly volatility where each month's first return uses the previous bar at any date."""
    return monthly_bars(bars, carry_in=True).select("symbol", "year", "month", "volatility")
