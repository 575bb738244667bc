"""DuckDB restatements of the dimension and change-tracking jobs.

Each constant is one statement over the raw tables (registered as views
under their own names) that computes what the loading job of the same name
returns at its default parameters. Profile bodies are read with DuckDB's
JSON functions, so the statements share no parsing code with the Spark jobs.
"""

from __future__ import annotations

from closingbell.plans.reference_sql import KEPT_LINES_CTE, SECURITIES_CTE

# White space trimmed from profile text: ASCII and Unicode separators and the byte-order mark.
_EDGE = r"'^[\s\x0B\x85\p{Z}\x{FEFF}]+|[\s\x0B\x85\p{Z}\x{FEFF}]+$'"


def _text(path: str) -> str:
    return (f"CASE WHEN json_type(payload, '{path}') = 'VARCHAR' THEN "
            f"nullif(regexp_replace(json_extract_string(payload, '{path}'), {_EDGE}, '', 'g'), '') END")


PROFILES_CTE = SECURITIES_CTE + f""",
usable_profiles AS (
  SELECT symbol, fetched_at, payload,
         {_text('$.quotes[0].longname')} AS company_name,
         {_text('$.quotes[0].industryDisp')} AS sector
  FROM profile_responses
  WHERE http_status = 200 AND coalesce(json_valid(payload), false)
    AND json_type(payload, '$.quotes') = 'ARRAY' AND json_array_length(payload, '$.quotes') > 0
),
profiles AS (
  SELECT symbol, company_name, sector, fetched_at FROM usable_profiles
  WHERE company_name IS NOT NULL OR sector IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol
                             ORDER BY fetched_at DESC, payload DESC) = 1
),
candidates AS (
  SELECT symbol, CASE WHEN contains(symbol, '.') THEN symbol ELSE symbol || '.NS' END AS lookup_key
  FROM securities WHERE company_name IS NULL OR sector IS NULL
)"""

PARSE_PROFILES_SQL = "WITH " + PROFILES_CTE + "\nSELECT * FROM profiles"

ENRICHMENT_CANDIDATES_SQL = "WITH " + PROFILES_CTE + "\nSELECT * FROM candidates"

ENRICH_SECURITIES_SQL = "WITH " + PROFILES_CTE + """
SELECT s.symbol, s.code,
       CASE WHEN c.symbol IS NOT NULL THEN coalesce(p.company_name, s.company_name) ELSE s.company_name END
         AS company_name,
       CASE WHEN c.symbol IS NOT NULL THEN coalesce(p.sector, s.sector) ELSE s.sector END AS sector,
       s.status
FROM securities s LEFT JOIN candidates c USING (symbol) LEFT JOIN profiles p USING (symbol)"""

ENRICHMENT_SUMMARY_SQL = "WITH " + PROFILES_CTE + """
SELECT count(*) AS candidates, count(p.symbol) AS updated
FROM candidates c LEFT JOIN profiles p USING (symbol)"""

CHANGED_DATES_SQL = "WITH " + KEPT_LINES_CTE + """
SELECT DISTINCT trading_date FROM kept_lines
WHERE landed_at > TIMESTAMP '2025-03-01 00:00:00'
  AND open_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL"""

IMPORT_BARS_STRICT_SQL = "WITH " + KEPT_LINES_CTE + """,
strict_lines AS (
  SELECT * FROM kept_lines
  WHERE series IN (SELECT code FROM series_master)
    AND open_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, trading_date ORDER BY landed_at DESC, file_path DESC) = 1
)
SELECT symbol, trading_date, series AS code, prev_close, open_price, high_price, low_price,
       last_price, close_price, total_traded_qty, turnover_lacs, no_of_trades, delivery_qty,
       delivery_percent, regexp_extract(file_path, '[^/]+$') AS file_name
FROM strict_lines"""
