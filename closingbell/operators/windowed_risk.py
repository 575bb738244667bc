"""Risk and returns over calendar windows that end at every bar of the history.

A window holds the bars from some days or months before a bar up to that bar.
Its moments are differences of two running sums, so no window is added up
anew, and a year's worst fall is put together from two halves: the bars of the
previous calendar year from the window's start on, and those of the current
year up to the bar. Each row thus costs the same however long its windows are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbell.functions.numeric import fit, pct_change
from closingbell.operators import returns as rt

SLIM_HORIZONS = ["3m", "6m", "9m", "1y"]
RISK_WINDOWS = {"30d": "INTERVAL '30' DAY", "90d": "INTERVAL '90' DAY", "1y": "INTERVAL '1' YEAR"}


def _first_in(window: str, *columns: str) -> Column:
    """The columns of the first bar of the symbol that lies within ``window`` before the current one."""
    return F.expr(f"first(struct({', '.join(columns)})) OVER (PARTITION BY symbol ORDER BY trading_date "
                  f"RANGE BETWEEN {window} PRECEDING AND CURRENT ROW)")


def _with_running_sums(df: DataFrame) -> DataFrame:
    """Add the number and exact sums of all daily log returns up to each bar, and the bar's own share in them."""
    upto = Window.partitionBy("symbol").orderBy("trading_date").rowsBetween(Window.unboundedPreceding, 0)
    x = F.col("_lr1").cast(rt.LOG_RETURN)
    own = {"_own_1": F.coalesce(x, F.lit(0).cast(rt.LOG_RETURN)), "_own_2": F.coalesce((x * x).cast(rt.SQUARE), F.lit(0).cast(rt.SQUARE)),
           "_own_n": x.isNotNull().cast("int")}
    return df.withColumns(own).withColumns({f"_run_{i}": F.sum(f"_own_{i}").over(upto) for i in ("1", "2", "n")})


def returns_slim_window(bars: DataFrame, months: int = 15) -> DataFrame:
    """Slim returns of every bar from all history, and beside them those that its last ``months`` alone give.

    The ``cut_`` columns count the symbol's bars from ``months`` before the
    bar's own date on. A price further back is then NULL, and the first bar
    counted has no daily return.
    """
    order = Window.partitionBy("symbol").orderBy("trading_date")
    df = rt.with_rolling_stddev(rt.history_frame(bars), "_lr1", rt.VOL_FRAMES, ["symbol"], "trading_date")
    df = _with_running_sums(df).withColumns({f"_day_{h}": F.lag("trading_date", rt.HORIZONS[h]).over(order) for h in SLIM_HORIZONS})
    df = df.withColumn("_start", _first_in(f"INTERVAL '{months}' MONTH", "_run_1", "_run_2", "_run_n"))
    counted, opens = (F.col("_run_n") - F.col("_start._run_n")).cast("int"), F.add_months("trading_date", -months)
    total = (F.col("_run_1") - F.col("_start._run_1")).cast(rt.FRAME_SUM)
    squares = (F.col("_run_2") - F.col("_start._run_2")).cast(rt.FRAME_SUM_SQ)
    df = rt.with_deviation(df, "_sd_cut", F.col("_lr1").isNotNull(), counted, total, squares)
    close, returns, cut_returns, cut_deviations = F.col("close_price"), [], [], []
    df = df.withColumn("_returns", rt.returns_from(close, [f"_c_{h}" for h in SLIM_HORIZONS]))
    for i, h in enumerate(SLIM_HORIZONS):
        value = F.get("_returns", F.lit(i))
        returns.append(value.alias(f"return_{h}"))
        cut_returns.append(F.when(F.col(f"_day_{h}") >= opens, value).alias(f"cut_return_{h}"))
    for name, n in rt.VOL_FRAMES.items():
        deviation = F.when(counted >= n, F.col(f"_sd_{name}")).otherwise(F.col("_sd_cut"))
        cut_deviations.append(fit(rt.annualised_pct(deviation), 8, 4).alias(f"cut_volatility_{name}"))
    return df.select("symbol", F.col("trading_date").alias("calculation_date"), close.alias("current_price"), *returns,
                     *[fit(rt.annualised_pct(F.col(f"_sd_{f}")), 8, 4).alias(f"volatility_{f}") for f in rt.VOL_FRAMES],
                     *cut_returns, *cut_deviations)


def _with_falls(df: DataFrame) -> DataFrame:
    """Add the year's highest close and worst fall up to each bar (``_to_``), and those from it on, with the lowest (``_from_``)."""
    year = Window.partitionBy("symbol", F.year("trading_date"))
    upto = year.orderBy("trading_date").rowsBetween(Window.unboundedPreceding, 0)
    onward = year.orderBy(F.desc("trading_date")).rowsBetween(Window.unboundedPreceding, 0)
    close = F.col("close_price")
    df = df.withColumns({"_to_high": F.max(close).over(upto), "_to_low": F.min(close).over(upto),
                         "_from_high": F.max(close).over(onward), "_from_low": F.min(close).over(onward)})
    df = df.withColumns({"_fall": pct_change(close, F.col("_to_high")), "_later_fall": pct_change(F.col("_from_low"), close)})
    return df.withColumns({"_to_worst": F.min("_fall").over(upto), "_from_worst": F.min("_later_fall").over(onward)})


def _with_first_fall(df: DataFrame) -> DataFrame:
    """Add ``_worst``, the greatest fall from any close to a later one within the year up to each bar."""
    start = F.col("_start_1y")
    last_year = F.year(start["trading_date"]) < F.year("trading_date")
    # The low after last year's high may lie anywhere in this year, as all of it up to the bar is in the window.
    across = pct_change(F.col("_to_low"), start["_from_high"])
    return df.withColumn("_worst", F.when(last_year, F.least("_to_worst", start["_from_worst"], across)).otherwise(F.col("_to_worst")))


def risk_history(bars: DataFrame) -> DataFrame:
    """Volatility over 30 days, 90 days and a year, the year's maximum drawdown and the Sharpe ratio, for every bar.

    Windows are counted in calendar days and include both ends; a bar's daily
    return may come from a bar before the window. Peaks of 0 don't count.
    """
    df = _with_falls(_with_running_sums(rt.history_frame(bars)))
    sums = ["_run_1", "_run_2", "_run_n", "_own_1", "_own_2", "_own_n"]
    df = df.withColumns({f"_start_{name}": _first_in(window, "trading_date", "_from_high", "_from_worst", *sums)
                         for name, window in RISK_WINDOWS.items()})
    for name in RISK_WINDOWS:
        start = F.col(f"_start_{name}")
        within = lambda i, kind: (F.col(f"_run_{i}") - start[f"_run_{i}"] + start[f"_own_{i}"]).cast(kind)
        df = rt.with_deviation(df, f"_sd_{name}", F.lit(True), within("n", "int"), within("1", rt.FRAME_SUM), within("2", rt.FRAME_SUM_SQ))
    yearly, close = rt.annualised_pct(F.col("_sd_1y")), F.col("close_price")
    return _with_first_fall(df).select(
        "symbol", F.col("trading_date").alias("calculation_date"), close.alias("current_price"),
        *[fit(rt.annualised_pct(F.col(f"_sd_{name}")), 8, 4).alias(f"volatility_{name}") for name in RISK_WINDOWS],
        fit(F.col("_worst"), 10, 4).alias("max_drawdown_1y"),
        fit(rt.sharpe(pct_change(close, F.col("_c_1y")), yearly), 8, 4).alias("sharpe_ratio_1y"))
