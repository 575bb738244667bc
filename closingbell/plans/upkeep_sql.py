"""DuckDB restatements of the upkeep jobs in ``closingbell.plans.upkeep`` (default parameters)."""

from __future__ import annotations

from closingbell.plans.analytics_sql import MONTHLY_BARS_SQL, RETURNS_HISTORY_SQL, WEEKLY_BARS_SQL
from closingbell.plans.reference_sql import SECURITIES_CTE

_BARS = "WITH " + SECURITIES_CTE + "\n"

FRESHNESS_SQL = _BARS + """
SELECT symbol, min(trading_date) AS first_date, max(trading_date) AS latest_date, count(*) AS bar_count
FROM daily_bars GROUP BY symbol"""

APPLY_RETENTION_SQL = _BARS + """
SELECT symbol, trading_date, code, close_price FROM daily_bars
WHERE trading_date >= CAST((SELECT d FROM last_day) - INTERVAL 3 YEAR AS DATE)"""

DELETE_SECURITIES_SQL = _BARS + """
SELECT symbol, trading_date, code, close_price FROM daily_bars
WHERE symbol NOT IN (SELECT symbol FROM security_master WHERE status = 'DELISTED')"""

PENDING_DATES_SQL = _BARS + """
, span AS (
  SELECT coalesce(CAST((SELECT max(trading_date) FROM daily_bars) + 1 AS DATE), DATE '2024-01-01') AS s,
         CAST((SELECT max(landed_at) FROM (SELECT landed_at FROM bhav_legacy UNION ALL
                                           SELECT landed_at FROM bhav_current)) AS DATE) AS t
)
SELECT CAST(unnest(generate_series(s, t, INTERVAL 1 DAY)) AS DATE) AS pending_date FROM span WHERE s <= t"""

INGEST_REPORT_SQL = _BARS + """
, cal AS (
  SELECT CAST(unnest(generate_series(min(trading_date), max(trading_date), INTERVAL 1 DAY)) AS DATE) AS d
  FROM price_lines
),
lc AS (SELECT trading_date AS d, count(*) AS n FROM price_lines GROUP BY 1),
bc AS (SELECT trading_date AS d, count(*) AS n FROM daily_bars GROUP BY 1)
SELECT cal.d AS trading_date,
       CASE WHEN coalesce(bc.n, 0) > 0 THEN 'inserted' WHEN coalesce(lc.n, 0) > 0 THEN 'error' ELSE 'skipped' END AS status,
       coalesce(bc.n, 0) AS bar_count, coalesce(lc.n, 0) AS line_count
FROM cal LEFT JOIN bc USING (d) LEFT JOIN lc USING (d)"""

_CURRENT = """
WITH cur AS (
  SELECT trading_date, status FROM (
    SELECT *, row_number() OVER (PARTITION BY trading_date ORDER BY logged_at DESC, status DESC) AS r
    FROM refresh_log) WHERE r = 1
)"""

REFRESH_STATUS_SQL = _CURRENT + """
SELECT status, count(*) AS date_count, min(trading_date) AS earliest_date, max(trading_date) AS latest_date
FROM cur GROUP BY status"""

AFFECTED_PERIODS_SQL = _CURRENT + """
, batch AS (SELECT trading_date FROM cur WHERE status = 'PENDING' ORDER BY trading_date LIMIT 500)
SELECT DISTINCT 'week' AS period_type, CAST(date_trunc('week', trading_date) AS DATE) AS period_start FROM batch
UNION
SELECT DISTINCT 'month', CAST(date_trunc('month', trading_date) AS DATE) FROM batch"""

TABLE_COUNTS_SQL = f"""
SELECT 'daily' AS table_name, (SELECT count(*) FROM ({_BARS} SELECT * FROM daily_bars)) AS row_count
UNION ALL SELECT 'weekly', (SELECT count(*) FROM ({WEEKLY_BARS_SQL}))
UNION ALL SELECT 'monthly', (SELECT count(*) FROM ({MONTHLY_BARS_SQL}))
UNION ALL SELECT 'returns', (SELECT count(*) FROM ({RETURNS_HISTORY_SQL}))
UNION ALL SELECT 'security', (SELECT count(*) FROM ({_BARS} SELECT * FROM securities))
UNION ALL SELECT 'series', (SELECT count(*) FROM (
    {_BARS} SELECT code FROM series_master UNION ALL
    SELECT DISTINCT series FROM kept_lines WHERE series NOT IN (SELECT code FROM series_master)))"""
