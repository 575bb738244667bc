"""DuckDB statements that restate the jobs' results independently.

Each statement runs over the raw tables registered as views under their own
names and computes what a job returns, written in a different shape from the
Spark plan (row numbering instead of ``max_by``, integer arithmetic instead
of decimal division) so the two cross-check each other. The tests compare
them with the Spark jobs.
"""

from __future__ import annotations

def div_round(n: str, d: str, places: int) -> str:
    """Exact ``n / d`` of integer expressions, rounded half away from zero to ``places``."""
    m = 10 ** places
    num, den = f"CAST({n} AS HUGEINT)", f"CAST({d} AS HUGEINT)"
    return (f"(CAST(sign({num}) * sign({den}) * ((2 * abs({num}) * {m} + abs({den})) // (2 * abs({den}))) "
            f"AS DECIMAL(38,0)) / {m})")


def cents(expr: str) -> str:
    """A DECIMAL(12,2) price as integer hundredths."""
    return f"CAST(({expr}) * 100 AS HUGEINT)"


def _num(col: str, p: int = 12, s: int = 2) -> str:
    return f"TRY_CAST(trim({col}) AS DECIMAL({p},{s}))"


def _int(col: str, kind: str = "BIGINT") -> str:
    return f"TRY_CAST(trunc(TRY_CAST(trim({col}) AS DECIMAL(38,9))) AS {kind})"


# Typed price lines of both layouts, as a CTE body.
PRICE_LINES_CTE = f"""
price_lines AS (
  SELECT file_path, line_no, 'legacy' AS layout,
         CAST(try_strptime(regexp_extract(file_path, 'cm([0-9]{{2}}[A-Za-z]{{3}}[0-9]{{4}})bhav', 1), '%d%b%Y') AS DATE) AS trading_date,
         trim(symbol) AS symbol, trim(series) AS series,
         {_num('prevclose')} AS prev_close, {_num('open')} AS open_price, {_num('high')} AS high_price,
         {_num('low')} AS low_price, {_num('last')} AS last_price, {_num('close')} AS close_price,
         {_int('tottrdqty')} AS total_traded_qty,
         TRY_CAST(round(round({_num('tottrdval', 24, 6)} * CAST(0.00001 AS DECIMAL(6,5)), 4), 2) AS DECIMAL(18,2)) AS turnover_lacs,
         {_int('totaltrades', 'INTEGER')} AS no_of_trades,
         CAST(NULL AS BIGINT) AS delivery_qty, CAST(NULL AS DECIMAL(5,2)) AS delivery_percent,
         landed_at, trim(timestamp) AS stated_text
  FROM bhav_legacy
  UNION ALL
  SELECT file_path, line_no, 'current' AS layout,
         CAST(try_strptime(regexp_extract(file_path, 'sec_bhavdata_full_([0-9]{{8}})', 1), '%d%m%Y') AS DATE) AS trading_date,
         trim(symbol), trim(series),
         {_num('prev_close')}, {_num('open_price')}, {_num('high_price')},
         {_num('low_price')}, {_num('last_price')}, {_num('close_price')},
         {_int('ttl_trd_qnty')},
         {_num('turnover_lacs', 18, 2)},
         {_int('no_of_trades', 'INTEGER')},
         {_int('deliv_qty')}, {_num('deliv_per', 5, 2)},
         landed_at, trim(date1)
  FROM bhav_current
)"""

KEPT_LINES_CTE = PRICE_LINES_CTE + """,
complete_lines AS (
  SELECT * FROM price_lines
  WHERE symbol IS NOT NULL AND symbol <> '' AND series IS NOT NULL AND series <> ''
    AND close_price IS NOT NULL AND trading_date IS NOT NULL
),
ranked_lines AS (
  SELECT *, row_number() OVER (
      PARTITION BY file_path, symbol
      ORDER BY CASE WHEN series = 'EQ' THEN 0 ELSE 1 END,
               CASE WHEN series = 'EQ' THEN -line_no ELSE line_no END) AS pick
  FROM complete_lines
),
kept_lines AS (SELECT * EXCLUDE (pick) FROM ranked_lines WHERE pick = 1)"""

DAILY_BARS_CTE = KEPT_LINES_CTE + """,
valid_lines AS (
  SELECT * FROM kept_lines
  WHERE open_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL
),
delivery_rank AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, trading_date
                               ORDER BY landed_at DESC, file_path DESC) AS pick
  FROM valid_lines
),
daily_bars AS (
  SELECT symbol, trading_date, series AS code, prev_close, open_price, high_price, low_price,
         last_price, close_price, total_traded_qty, turnover_lacs, no_of_trades, delivery_qty,
         delivery_percent, regexp_extract(file_path, '[^/]+$') AS file_name
  FROM delivery_rank WHERE pick = 1
)"""


def with_bars(select: str) -> str:
    """A full statement: the daily-bar CTEs followed by ``select``."""
    return "WITH " + DAILY_BARS_CTE + "\n" + select


def with_lines(select: str) -> str:
    return "WITH " + KEPT_LINES_CTE + "\n" + select


SECURITIES_CTE = DAILY_BARS_CTE + """,
latest_codes AS (
  SELECT symbol, code FROM (
    SELECT symbol, code, row_number() OVER (PARTITION BY symbol ORDER BY trading_date DESC) AS r
    FROM daily_bars) WHERE r = 1
),
securities AS (
  SELECT m.symbol, coalesce(l.code, m.code) AS code, m.company_name, m.sector, m.status
  FROM security_master m LEFT JOIN latest_codes l USING (symbol)
  UNION ALL
  SELECT l.symbol, l.code, l.symbol, NULL, 'ACTIVE'
  FROM latest_codes l WHERE l.symbol NOT IN (SELECT symbol FROM security_master)
),
universe AS (
  SELECT b.* FROM daily_bars b
  WHERE b.close_price IS NOT NULL AND b.prev_close > 0
    AND b.symbol IN (SELECT symbol FROM securities WHERE code = 'EQ')
),
last_day AS (SELECT max(trading_date) AS d FROM daily_bars)"""


def with_securities(select: str) -> str:
    """A full statement: daily bars, securities, the equity universe, then ``select``."""
    return "WITH " + SECURITIES_CTE + "\n" + select


def pct_sql(new: str, base: str, places: int) -> str:
    """Exact percent change of two 2-place decimals, rounded half away from zero."""
    n = f"(CAST(({new}) * 100 AS HUGEINT) - CAST(({base}) * 100 AS HUGEINT)) * 100"
    d = f"CAST(({base}) * 100 AS HUGEINT)"
    return f"CASE WHEN ({base}) <> 0 THEN CAST({div_round(n, d, places)} AS DECIMAL(38,{places})) END"
