"""DuckDB restatements of the rollup, returns, market and reporting jobs.

Each constant is one statement over the raw tables (registered as views
under their own names) that computes what the job of the same name in
``closingbell.plans.analytics`` returns, at its default parameters. Lags and
rolling frames are self-joins on per-symbol row numbers and arg-max picks
are row numbers, so the statements share no plan shape with the Spark jobs.
"""

from __future__ import annotations

import math

from closingbell.plans.reference_sql import SECURITIES_CTE, div_round, pct_sql

# sqrt(252) * 100: annualising factor of a daily deviation, in percent.
_ANNUAL = repr(math.sqrt(252) * 100.0)

_PERIOD_AGG = """
  max(code) AS code,
  arg_min(open_price, trading_date) AS open_price, max(high_price) AS high_price,
  min(low_price) AS low_price, arg_max(close_price, trading_date) AS close_price,
  CAST(sum(total_traded_qty) AS BIGINT) AS total_traded_qty,
  TRY_CAST(sum(turnover_lacs) AS DECIMAL(18,2)) AS total_turnover_lacs,
  CAST(count(*) AS INTEGER) AS no_of_trading_days,
  TRY_CAST(sum(no_of_trades) AS {trades}) AS total_trades,
  CAST(sum(delivery_qty) AS BIGINT) AS total_delivery_qty"""

_DELIVERY = (f"CASE WHEN a.total_traded_qty > 0 THEN TRY_CAST("
             f"{div_round('a.total_delivery_qty * 100', 'a.total_traded_qty', 2)} AS DECIMAL(5,2)) END")


def _link(prefix: str) -> str:
    return (f"p.close_price AS prev_{prefix}_close, "
            f"TRY_CAST(a.close_price - p.close_price AS DECIMAL(12,2)) AS {prefix}_over_{prefix}_change, "
            f"TRY_CAST({pct_sql('a.close_price', 'p.close_price', 2)} AS DECIMAL(8,2)) "
            f"AS {prefix}_over_{prefix}_change_pct")


_MEASURES = ("a.code, a.open_price, a.high_price, a.low_price, a.close_price, a.total_traded_qty, "
             "a.total_turnover_lacs, a.no_of_trading_days, a.total_trades, a.total_delivery_qty")

WEEKLY_BARS_SQL = "WITH " + SECURITIES_CTE + f""",
wk AS (
  SELECT symbol, CAST(date_trunc('week', trading_date) AS DATE) AS week_start_date,
  {_PERIOD_AGG.format(trades='INTEGER')}
  FROM daily_bars GROUP BY ALL
)
SELECT a.symbol, CAST(isoyear(a.week_start_date) AS INTEGER) AS year,
       CAST(week(a.week_start_date) AS INTEGER) AS week_number, a.week_start_date,
       {_MEASURES}, {_DELIVERY} AS avg_delivery_percent, {_link('week')}
FROM wk a LEFT JOIN wk p ON p.symbol = a.symbol AND p.week_start_date = a.week_start_date - 7
"""

WEEKLY_BARS_CALENDAR_SQL = "WITH " + SECURITIES_CTE + f""",
wk AS (
  SELECT symbol, CAST(year(trading_date) AS INTEGER) AS year,
         CAST(week(trading_date) AS INTEGER) AS week_number,
  {_PERIOD_AGG.format(trades='INTEGER')}
  FROM daily_bars GROUP BY ALL
),
last_week AS (SELECT symbol, year, max(week_number) AS w FROM wk GROUP BY ALL)
SELECT a.symbol, a.year, a.week_number, {_MEASURES}, {_DELIVERY} AS avg_delivery_percent, {_link('week')}
FROM wk a
LEFT JOIN last_week lw ON lw.symbol = a.symbol AND lw.year = a.year - 1 AND a.week_number = 1 AND lw.w >= 52
LEFT JOIN wk p ON p.symbol = a.symbol
  AND ((a.week_number > 1 AND p.year = a.year AND p.week_number = a.week_number - 1)
       OR (a.week_number = 1 AND p.year = lw.year AND p.week_number = lw.w))
"""


def _monthly_sql(carry_in: bool) -> str:
    scope = "symbol" if carry_in else "symbol, date_trunc('month', trading_date)"
    return "WITH " + SECURITIES_CTE + f""",
mb AS (
  SELECT *, CAST(date_trunc('month', trading_date) AS DATE) AS ms,
         lag(close_price) OVER (PARTITION BY {scope} ORDER BY trading_date) AS pc
  FROM daily_bars
),
mo AS (
  SELECT symbol, ms, {_PERIOD_AGG.format(trades='BIGINT')},
    CASE WHEN count(turnover_lacs) > 0 THEN TRY_CAST({div_round('sum(CAST(turnover_lacs * 100 AS HUGEINT))', 'count(turnover_lacs) * 100', 2)} AS DECIMAL(18,2)) END AS avg_daily_turnover,
    TRY_CAST(round(stddev_samp(CASE WHEN pc <> 0 THEN (CAST(close_price AS DOUBLE) / CAST(pc AS DOUBLE) - 1) * 100 END), 4) AS DECIMAL(8,4)) AS volatility
  FROM mb GROUP BY ALL
)"""


MONTHLY_BARS_SQL = _monthly_sql(False) + f"""
SELECT a.symbol, CAST(year(a.ms) AS INTEGER) AS year, CAST(month(a.ms) AS INTEGER) AS month,
       monthname(a.ms) AS month_name, a.ms AS month_start_date, CAST(last_day(a.ms) AS DATE) AS month_end_date,
       {_MEASURES}, {_DELIVERY} AS avg_delivery_percent, a.avg_daily_turnover, a.volatility, {_link('month')}
FROM mo a LEFT JOIN mo p ON p.symbol = a.symbol AND p.ms = CAST(a.ms - INTERVAL 1 MONTH AS DATE)
"""

MONTHLY_VOLATILITY_CARRY_IN_SQL = _monthly_sql(True) + """
SELECT symbol, CAST(year(ms) AS INTEGER) AS year, CAST(month(ms) AS INTEGER) AS month, volatility FROM mo
"""

_HORIZONS = {"1d": 1, "1w": 5, "1m": 22, "3m": 63, "6m": 126, "9m": 190,
             "1y": 252, "2y": 504, "3y": 756, "5y": 1260}
_LOGS = ["1d", "1w", "1m", "3m", "1y"]


def _log(close: str, base: str) -> str:
    return (f"CASE WHEN {close} > 0 AND {base} > 0 THEN "
            f"ln(CAST({close} AS DOUBLE) / CAST({base} AS DOUBLE)) END")


RETURNS_CTE = SECURITIES_CTE + ",\n" + f"""
rb AS (
  SELECT symbol, trading_date, close_price,
         row_number() OVER (PARTITION BY symbol ORDER BY trading_date) AS rn
  FROM daily_bars
),
lagged AS (
  SELECT r.*, {", ".join(f"c{n}.close_price AS c_{h}" for h, n in _HORIZONS.items())}
  FROM rb r
  {" ".join(f"LEFT JOIN rb c{n} ON c{n}.symbol = r.symbol AND c{n}.rn = r.rn - {n}" for n in _HORIZONS.values())}
),
lrn AS (
  SELECT symbol, trading_date, x, row_number() OVER (PARTITION BY symbol ORDER BY trading_date) AS k
  FROM (SELECT symbol, trading_date, {_log('close_price', 'c_1d')} AS x FROM lagged) WHERE x IS NOT NULL
),
vol AS (
  SELECT a.symbol, a.trading_date,
         stddev_samp(b.x) FILTER (WHERE b.k > a.k - 30) * {_ANNUAL} AS v30,
         stddev_samp(b.x) FILTER (WHERE b.k > a.k - 90) * {_ANNUAL} AS v90,
         stddev_samp(b.x) * {_ANNUAL} AS v252
  FROM lrn a JOIN lrn b ON b.symbol = a.symbol AND b.k BETWEEN a.k - 251 AND a.k
  GROUP BY ALL
),
peak AS (
  SELECT a.symbol, a.trading_date, max(b.close_price) AS pk
  FROM rb a JOIN rb b ON b.symbol = a.symbol AND b.rn BETWEEN a.rn - 251 AND a.rn
  GROUP BY ALL
),
ytd AS (
  SELECT symbol, year(trading_date) AS y, arg_min(close_price, trading_date) AS base,
         min(trading_date) AS first_day
  FROM daily_bars GROUP BY ALL
),
returns_history AS (
  SELECT l.symbol, l.trading_date AS calculation_date, l.close_price AS current_price,
    {", ".join(f"TRY_CAST({pct_sql('l.close_price', f'l.c_{h}', 4)} AS DECIMAL(10,4)) AS return_{h}" for h in _HORIZONS)},
    CASE WHEN l.trading_date <> y.first_day THEN TRY_CAST({pct_sql('l.close_price', 'y.base', 4)} AS DECIMAL(10,4)) END AS return_ytd,
    {", ".join(f"TRY_CAST(round({_log('l.close_price', f'l.c_{h}')} * 100, 6) AS DECIMAL(10,6)) AS log_return_{h}" for h in _LOGS)},
    TRY_CAST(round(v.v30, 4) AS DECIMAL(8,4)) AS volatility_30d,
    TRY_CAST(round(v.v90, 4) AS DECIMAL(8,4)) AS volatility_90d,
    TRY_CAST(round(v.v252, 4) AS DECIMAL(8,4)) AS volatility_1y,
    CASE WHEN v.v252 <> 0 AND l.c_1y <> 0 THEN TRY_CAST(round(
        (CAST(l.close_price - l.c_1y AS DOUBLE) / CAST(l.c_1y AS DOUBLE) * 100 - 6.5) / v.v252, 4) AS DECIMAL(8,4))
    END AS sharpe_ratio_1y,
    TRY_CAST({pct_sql('l.close_price', 'pk.pk', 4)} AS DECIMAL(10,4)) AS drawdown_1y,
    l.c_1d AS price_1d_ago, l.c_1w AS price_1w_ago, l.c_1m AS price_1m_ago, l.c_1y AS price_1y_ago
  FROM lagged l
  JOIN ytd y ON y.symbol = l.symbol AND y.y = year(l.trading_date)
  JOIN peak pk ON pk.symbol = l.symbol AND pk.trading_date = l.trading_date
  LEFT JOIN vol v ON v.symbol = l.symbol AND v.trading_date = l.trading_date
),
latest_returns AS (
  SELECT symbol, calculation_date, current_price, return_1d, return_1w, return_1m, return_3m,
         return_6m, return_1y
  FROM returns_history
  WHERE calculation_date = (SELECT max(calculation_date) FROM returns_history)
    AND symbol IN (SELECT symbol FROM securities WHERE code = 'EQ')
),
top_weekly AS (
  SELECT CAST(row_number() OVER (ORDER BY return_1w DESC, symbol) AS INTEGER) AS rank,
         symbol, current_price, return_1w
  FROM latest_returns WHERE current_price > 10 AND return_1w IS NOT NULL
  QUALIFY rank <= 5
),
breakouts AS (
  SELECT count(*) FILTER (WHERE h.price_1y_ago IS NOT NULL AND l.current_price >= 0.98 * h.price_1y_ago)
         AS breakout_count
  FROM latest_returns l JOIN returns_history h USING (symbol, calculation_date)
)"""


def with_returns(select: str) -> str:
    return "WITH " + RETURNS_CTE + "\n" + select


RETURNS_HISTORY_SQL = with_returns("SELECT * FROM returns_history")

RETURNS_SLIM_SQL = with_returns("""
SELECT symbol, calculation_date, current_price, return_3m, return_6m, return_9m, return_1y,
       volatility_30d, volatility_90d, volatility_1y FROM returns_history""")

LATEST_RETURNS_SQL = with_returns("SELECT * FROM latest_returns")

RETURNS_COVERAGE_SQL = with_returns("""
SELECT max(calculation_date) AS calculation_date, count(*) AS total_rows,
       count(return_1d) AS with_1d, count(return_1w) AS with_1w, count(return_1m) AS with_1m,
       count(return_3m) AS with_3m
FROM returns_history WHERE calculation_date = (SELECT max(calculation_date) FROM returns_history)""")

BREAKOUT_COUNT_SQL = with_returns("SELECT breakout_count FROM breakouts")

BREAKOUT_COUNT_HIGH_SQL = with_returns("""
SELECT count(*) FILTER (WHERE l.current_price >= 0.98 * pk.pk) AS breakout_count
FROM latest_returns l JOIN peak pk ON pk.symbol = l.symbol AND pk.trading_date = l.calculation_date""")

TOP_WEEKLY_SQL = with_returns("SELECT * FROM top_weekly")

TRADING_DAY_COUNT_SQL = "WITH " + SECURITIES_CTE + "\nSELECT count(DISTINCT trading_date) AS trading_days FROM daily_bars"

HIGHLIGHTS_SQL = with_returns("""
SELECT (SELECT breakout_count FROM breakouts) AS breakout_count,
       (SELECT count(DISTINCT trading_date) FROM daily_bars) AS trading_days,
       coalesce((SELECT list(symbol ORDER BY rank) FROM top_weekly), []) AS top_symbols""")

TOP_MOVERS_SQL = with_returns("""
, moves AS (
  SELECT '1d' AS period, symbol, return_1d AS r FROM latest_returns UNION ALL
  SELECT '1w', symbol, return_1w FROM latest_returns UNION ALL
  SELECT '1m', symbol, return_1m FROM latest_returns UNION ALL
  SELECT '3m', symbol, return_3m FROM latest_returns
)
SELECT period, 'gainer' AS side, CAST(row_number() OVER (PARTITION BY period ORDER BY r DESC, symbol) AS INTEGER) AS rank,
       symbol, r AS return_pct
FROM moves WHERE r >= 0 QUALIFY rank <= 5
UNION ALL
SELECT period, 'loser', CAST(row_number() OVER (PARTITION BY period ORDER BY r ASC, symbol) AS INTEGER),
       symbol, r
FROM moves WHERE r < 0 QUALIFY row_number() OVER (PARTITION BY period ORDER BY r ASC, symbol) <= 5""")

REFRESH_RETURNS_SQL = with_returns("""
SELECT symbol, calculation_date, current_price, return_1d, return_1y, volatility_1y, sharpe_ratio_1y
FROM returns_history
WHERE calculation_date BETWEEN (SELECT date_trunc('month', d) FROM last_day) AND (SELECT d FROM last_day)""")

RETURNS_PERFORMANCE_SQL = with_returns("""
SELECT h.symbol, s.company_name, s.sector, h.calculation_date, h.current_price, h.return_3m,
       h.return_6m, h.return_9m, h.return_1y, h.volatility_30d, h.volatility_90d, h.volatility_1y
FROM returns_history h JOIN securities s USING (symbol)
WHERE h.calculation_date = (SELECT max(calculation_date) FROM returns_history)
ORDER BY h.return_1y DESC NULLS FIRST, h.symbol""")

# Market ------------------------------------------------------------------------------------------

_R4 = pct_sql("close_price", "prev_close", 4)
_R3 = pct_sql("close_price", "prev_close", 3)
_X = "CAST(close_price - prev_close AS DOUBLE) / CAST(prev_close AS DOUBLE) * 100"

def _breadth_sql(where: str) -> str:
    return "WITH " + SECURITIES_CTE + f""",
u AS (SELECT trading_date, symbol, turnover_lacs, {_R4} AS r FROM universe {where}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trading_date ORDER BY r DESC, symbol) AS g,
            row_number() OVER (PARTITION BY trading_date ORDER BY r ASC, symbol) AS l
  FROM u
)
SELECT trading_date, count(*) AS total, count(*) FILTER (WHERE r > 0) AS gainers,
       count(*) FILTER (WHERE r < 0) AS losers, count(*) FILTER (WHERE r = 0) AS unchanged,
       CAST({div_round('sum(CAST(r * 10000 AS HUGEINT))', 'count(*) * 10000', 4)} AS DOUBLE) AS avg_return_1d,
       CAST({div_round('count(*) FILTER (WHERE r > 0) * 100', 'count(*)', 1)} AS DOUBLE) AS advances_pct,
       CAST({div_round('sum(CAST(turnover_lacs * 100 AS HUGEINT))', '10000', 0)} AS BIGINT) AS total_turnover_cr,
       max(symbol) FILTER (WHERE g = 1) AS top_gainer, CAST(max(r) AS DOUBLE) AS top_gainer_pct,
       max(symbol) FILTER (WHERE l = 1) AS top_loser, CAST(min(r) AS DOUBLE) AS top_loser_pct
FROM ranked GROUP BY trading_date
"""

MARKET_BREADTH_HISTORY_SQL = _breadth_sql("")
MARKET_BREADTH_SQL = _breadth_sql("WHERE trading_date = (SELECT d FROM last_day)")


def _tiles(key_expr: str, key: str, where: str, min_count: int) -> str:
    return f""",
m AS (
  SELECT u.symbol, {key_expr} AS {key}, {_R3.replace('close_price', 'u.close_price').replace('prev_close', 'u.prev_close')} AS ret
  FROM universe u JOIN securities s USING (symbol)
  WHERE u.trading_date = (SELECT d FROM last_day) {where}
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY ret DESC, symbol) AS b FROM m),
tiles AS (
  SELECT {key}, count(*) AS stock_count,
         CAST({div_round('sum(CAST(ret * 1000 AS HUGEINT))', 'count(*) * 1000', 3)} AS DOUBLE) AS avg_return,
         max(symbol) FILTER (WHERE b = 1) AS best_symbol,
         CAST(max(ret) AS DOUBLE) AS best_return, CAST(min(ret) AS DOUBLE) AS worst_return
  FROM ranked GROUP BY {key} HAVING count(*) >= {min_count}
)"""


_BAND = ("CASE WHEN r >= 10 THEN 1 WHEN r >= 5 THEN 2 WHEN r >= 2 THEN 3 WHEN r >= 0.5 THEN 4 "
         "WHEN r >= -0.5 THEN 5 WHEN r >= -2 THEN 6 WHEN r >= -5 THEN 7 WHEN r >= -10 THEN 8 ELSE 9 END")
_BAND_EXPR = _BAND.replace("r >=", "(" + _R3.replace("close_price", "u.close_price")
                           .replace("prev_close", "u.prev_close") + ") >=")

SECTOR_HEATMAP_SQL = "WITH " + SECURITIES_CTE + _tiles(
    "s.sector", "label", "AND s.sector IS NOT NULL AND s.sector <> ''", 3) + """
SELECT CAST(row_number() OVER (ORDER BY avg_return DESC, label) AS INTEGER) AS rank, label, stock_count,
       avg_return, best_symbol, best_return, worst_return
FROM tiles QUALIFY rank <= 16"""

BAND_HEATMAP_SQL = "WITH " + SECURITIES_CTE + _tiles(f"CAST({_BAND_EXPR} AS INTEGER)", "band", "", 2) + """
SELECT band, stock_count, avg_return, best_symbol, best_return, worst_return FROM tiles ORDER BY band"""

HEATMAP_SQL = ("WITH sector AS (" + SECTOR_HEATMAP_SQL + "), band AS (" + BAND_HEATMAP_SQL + ")\n"
               "SELECT 'sector' AS mode, label AS tile, stock_count, avg_return, best_symbol, best_return, worst_return "
               "FROM sector WHERE (SELECT count(*) FROM sector) >= 4\n"
               "UNION ALL SELECT 'bucket', CAST(band AS VARCHAR), stock_count, avg_return, best_symbol, best_return, "
               "worst_return FROM band WHERE (SELECT count(*) FROM sector) < 4")


def _trend(order: str) -> str:
    return "WITH " + SECURITIES_CTE + f""",
w AS (SELECT trading_date, {_X} AS x FROM universe
      WHERE trading_date BETWEEN (SELECT d FROM last_day) - 45 AND (SELECT d FROM last_day))
SELECT trading_date, round(avg(x), 4) AS avg_return, count(*) AS stock_count
FROM w GROUP BY trading_date ORDER BY trading_date {order} LIMIT 30"""


MARKET_TREND_SQL = _trend("DESC")
MARKET_TREND_EARLIEST_SQL = _trend("ASC")

DISTRIBUTION_CANDLES_SQL = "WITH " + SECURITIES_CTE + f""",
w AS (SELECT trading_date, {_X} AS x FROM universe
      WHERE trading_date BETWEEN (SELECT d FROM last_day) - 45 AND (SELECT d FROM last_day)),
c AS (
  SELECT trading_date, round(quantile_cont(x, 0.25), 3) AS open, round(quantile_cont(x, 0.9), 3) AS high,
         round(quantile_cont(x, 0.1), 3) AS low, round(avg(x), 3) AS close
  FROM w GROUP BY trading_date ORDER BY trading_date DESC LIMIT 30
)
SELECT *, close >= open AS positive FROM c"""

RETURN_PERCENTILES_SQL = "WITH " + SECURITIES_CTE + f""",
w AS (SELECT trading_date, {_X} AS x FROM universe)
SELECT trading_date, round(quantile_cont(x, 0.1), 3) AS p10, round(quantile_cont(x, 0.25), 3) AS p25,
       round(quantile_cont(x, 0.75), 3) AS p75, round(quantile_cont(x, 0.9), 3) AS p90,
       count(*) AS stock_count
FROM w GROUP BY trading_date"""

MOST_TRADED_SQL = "WITH " + SECURITIES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY turnover_lacs DESC, symbol) AS INTEGER) AS rank,
       symbol, close_price, prev_close, turnover_lacs
FROM daily_bars
WHERE trading_date = (SELECT d FROM last_day) AND code = 'EQ' AND turnover_lacs IS NOT NULL
  AND close_price IS NOT NULL AND prev_close > 0
QUALIFY rank <= 20"""

EQUITY_LATEST_SQL = "WITH " + SECURITIES_CTE + f""",
series AS (
  SELECT code, name FROM series_master
  UNION ALL
  SELECT DISTINCT series, 'Series ' || series FROM kept_lines
  WHERE series NOT IN (SELECT code FROM series_master)
)
SELECT b.symbol, s.company_name, s.sector, r.name AS series_name, b.trading_date, b.open_price,
       b.high_price, b.low_price, b.close_price, b.prev_close, b.close_price - b.prev_close AS change,
       TRY_CAST({pct_sql('b.close_price', 'b.prev_close', 2)} AS DECIMAL(10,2)) AS change_pct,
       b.total_traded_qty, b.turnover_lacs, b.delivery_percent
FROM daily_bars b JOIN securities s USING (symbol) JOIN series r ON r.code = b.code
WHERE b.trading_date = (SELECT d FROM last_day) AND b.code = 'EQ'
ORDER BY b.turnover_lacs DESC NULLS FIRST, b.symbol"""

WEEKLY_PERFORMANCE_SQL = f"""
SELECT w.symbol, s.company_name, s.sector, w.year, w.week_number, w.open_price, w.high_price,
       w.low_price, w.close_price, w.week_over_week_change, w.week_over_week_change_pct,
       w.total_traded_qty, w.total_turnover_lacs, w.avg_delivery_percent
FROM ({WEEKLY_BARS_SQL}) w
JOIN (WITH {SECURITIES_CTE} SELECT * FROM securities) s USING (symbol)
ORDER BY w.year DESC, w.week_number DESC, w.week_over_week_change_pct DESC NULLS FIRST, w.symbol"""

MONTHLY_PERFORMANCE_SQL = f"""
SELECT m.symbol, s.company_name, s.sector, m.year, m.month, m.month_name, m.open_price, m.high_price,
       m.low_price, m.close_price, m.month_over_month_change, m.month_over_month_change_pct,
       m.total_traded_qty, m.total_turnover_lacs, m.volatility
FROM ({MONTHLY_BARS_SQL}) m
JOIN (WITH {SECURITIES_CTE} SELECT * FROM securities) s USING (symbol)
ORDER BY m.year DESC, m.month DESC, m.month_over_month_change_pct DESC NULLS FIRST, m.symbol"""

_SNAPSHOT_STARTS = {"30d": "INTERVAL 30 DAY", "90d": "INTERVAL 90 DAY", "1y": "INTERVAL 1 YEAR"}

RETURNS_SNAPSHOT_SQL = "WITH " + RETURNS_CTE + f""",
snap_day AS (SELECT max(trading_date) AS d FROM daily_bars),
year_bars AS (
  SELECT l.symbol, l.trading_date, l.close_price, {_log('l.close_price', 'l.c_1d')} AS x,
         (l.close_price <= 0 OR l.c_1d <= 0) AS bad
  FROM lagged l, snap_day WHERE l.trading_date BETWEEN snap_day.d - INTERVAL 1 YEAR AND snap_day.d
),
calendar_vol AS (
  SELECT symbol,
    {", ".join(f"CASE WHEN NOT coalesce(bool_or(bad) FILTER (WHERE trading_date >= (SELECT d FROM snap_day) - {span}), false) "
               f"THEN stddev_samp(x) FILTER (WHERE trading_date >= (SELECT d FROM snap_day) - {span}) * {_ANNUAL} END AS v{name}"
               for name, span in _SNAPSHOT_STARTS.items())}
  FROM year_bars GROUP BY symbol
),
peaks AS (
  SELECT a.symbol, a.trading_date, a.close_price, max(b.close_price) AS pk
  FROM year_bars a JOIN year_bars b ON b.symbol = a.symbol AND b.trading_date <= a.trading_date
  GROUP BY a.symbol, a.trading_date, a.close_price
),
worst AS (
  SELECT symbol, min(TRY_CAST({pct_sql('close_price', 'pk', 4)} AS DECIMAL(10,4))) AS max_drawdown_1y
  FROM peaks GROUP BY symbol
)
SELECT h.symbol, h.calculation_date, h.current_price,
       h.return_1d, h.return_1w, h.return_1m, h.return_3m, h.return_6m, h.return_1y, h.return_2y,
       h.return_3y, h.return_5y, h.return_ytd,
       h.log_return_1d, h.log_return_1w, h.log_return_1m, h.log_return_3m, h.log_return_1y,
       TRY_CAST(round(v.v30d, 4) AS DECIMAL(8,4)) AS volatility_30d,
       TRY_CAST(round(v.v90d, 4) AS DECIMAL(8,4)) AS volatility_90d,
       TRY_CAST(round(v.v1y, 4) AS DECIMAL(8,4)) AS volatility_1y,
       CASE WHEN v.v1y <> 0 AND h.price_1y_ago <> 0 THEN TRY_CAST(round(
           (CAST(h.current_price - h.price_1y_ago AS DOUBLE) / CAST(h.price_1y_ago AS DOUBLE) * 100 - 6.5) / v.v1y, 4)
           AS DECIMAL(8,4)) END AS sharpe_ratio_1y,
       w.max_drawdown_1y, h.price_1d_ago, h.price_1w_ago, h.price_1m_ago, h.price_1y_ago
FROM returns_history h JOIN calendar_vol v USING (symbol) JOIN worst w USING (symbol)
WHERE h.calculation_date = (SELECT d FROM snap_day)"""


def _indian(price: str) -> str:
    """Indian digit grouping of a non-negative 2-place decimal: pairs of digits left of the last three."""
    whole = f"CAST(trunc({price}) AS BIGINT)::VARCHAR"
    head = f"left({whole}, length({whole}) - 3)"
    pairs = f"reverse(regexp_replace(regexp_replace(reverse({head}), '([0-9]{{2}})', '\\1,', 'g'), ',$', ''))"
    cents = f"right(CAST({price} AS DECIMAL(38,2))::VARCHAR, 2)"
    return (f"CASE WHEN length({whole}) > 3 THEN {pairs} || ',' || right({whole}, 3) ELSE {whole} END"
            f" || '.' || {cents}")


TICKER_TAPE_SQL = f"""
WITH top AS ({MOST_TRADED_SQL})
SELECT rank, symbol,
       {_indian('close_price')} AS price,
       CASE WHEN close_price >= prev_close THEN '+' ELSE '' END
         || CAST(close_price - prev_close AS DECIMAL(38,2))::VARCHAR AS ch,
       CASE WHEN close_price >= prev_close THEN '+' ELSE '' END
         || {pct_sql('close_price', 'prev_close', 2)}::VARCHAR || '%' AS pct_text,
       close_price >= prev_close AS up,
       CAST(round(turnover_lacs * CAST(0.01 AS DECIMAL(3,2)), 0) AS DECIMAL(38,0))::VARCHAR AS turnover
FROM top"""
