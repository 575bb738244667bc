"""Jobs that turn landed price lines into daily bars and dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.operators import audits
from closingbell.operators import bars as bar_ops
from closingbell.operators import dimensions as dims
from closingbell.plans import datasets as ds
from closingbell.sources import price_lines as pl
from closingbell.sources.tables import InputTables


def load_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed files of both layouts as one clean bar per symbol and session."""
    return ds.bars(spark, data_dir)


def load_daily_bars_from_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Daily bars straight from a folder of landed price files (CSV and zipped CSV, both layouts)."""
    from closingbell.sources.price_files import read_price_files

    legacy, current = read_price_files(spark, landing_dir)
    return bar_ops.daily_bars(pl.all_lines(legacy, current))


def price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both layouts as one typed line table, before any per-symbol choice."""
    t = InputTables(spark, data_dir)
    return pl.price_lines(t.legacy_lines, t.current_lines)


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept lines that lack an open, high or low price, with the reasons."""
    return bar_ops.quarantine_rows(ds.lines(spark, data_dir))


def session_date_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose stated trade dates disagree with the date in the file name."""
    return bar_ops.session_date_mismatches(ds.lines(spark, data_dir))


def daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar's change against the previous close stated in its own file."""
    return bar_ops.daily_changes(ds.bars(spark, data_dir))


def register_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series dimension: seeded codes plus codes first met in the files."""
    return ds.series(spark, data_dir)


def register_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Security dimension: new symbols added, every traded symbol on its latest series."""
    return ds.securities(spark, data_dir)


def parse_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company name and industry from fetched profile responses, one per symbol."""
    return ds.profiles(spark, data_dir)


def enrichment_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Securities still lacking a name or sector, with their profile lookup key."""
    return dims.enrichment_candidates(ds.securities(spark, data_dir))


def enrich_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Security dimension with parsed profiles applied to the candidates."""
    return dims.enrich_securities(ds.securities(spark, data_dir), ds.profiles(spark, data_dir))


def enrichment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of enrichment candidates and of candidates a profile updates."""
    return dims.enrichment_summary(ds.securities(spark, data_dir), ds.profiles(spark, data_dir))


def import_bars_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars imported in strict mode: lines of unknown series are rejected."""
    t = InputTables(spark, data_dir)
    imported, _ = dims.import_bars_strict(ds.lines(spark, data_dir), t.series_master)
    return imported


def strict_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept lines rejected by the strict import for an unknown series."""
    t = InputTables(spark, data_dir)
    _, rejected = dims.import_bars_strict(ds.lines(spark, data_dir), t.series_master)
    return rejected


def changed_dates(spark: SparkSession, data_dir: str, since: str = "2025-03-01 00:00:00") -> DataFrame:
    """Sessions given a bar by files landed after ``since``, to be marked for refresh."""
    return bar_ops.changed_sessions(ds.lines(spark, data_dir), F.lit(since))


def restatement_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields that later deliveries of a session changed."""
    return audits.restatement_changes(ds.lines(spark, data_dir))


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values in bars, securities and series that break the stored tables' rules."""
    t = InputTables(spark, data_dir)
    return audits.rule_violations(ds.bars(spark, data_dir), t.security_master, t.series_master)


# DuckDB restatements of the loading jobs, used by the tests.
from closingbell.plans.reference_sql import div_round as _div_round, with_bars as _with_bars, with_lines as _with_lines

DAILY_BARS_SQL = _with_bars("SELECT * FROM daily_bars")

PRICE_LINES_SQL = _with_lines(
    "SELECT * EXCLUDE (stated_text) FROM price_lines")

QUARANTINE_ROWS_SQL = _with_lines("""
SELECT file_path, line_no, symbol, trading_date,
       concat_ws(',', CASE WHEN open_price IS NULL THEN 'open_price' END,
                      CASE WHEN high_price IS NULL THEN 'high_price' END,
                      CASE WHEN low_price IS NULL THEN 'low_price' END) AS reason
FROM kept_lines
WHERE open_price IS NULL OR high_price IS NULL OR low_price IS NULL""")

SESSION_DATE_MISMATCHES_SQL = _with_lines("""
SELECT file_path, trading_date AS file_date, stated AS stated_date, count(*) AS line_count
FROM (SELECT file_path, trading_date,
             CAST(try_strptime(stated_text, '%d-%b-%Y') AS DATE) AS stated
      FROM price_lines)
WHERE stated IS NOT NULL AND stated <> trading_date
GROUP BY ALL""")

REGISTER_SERIES_SQL = _with_lines("""
SELECT code, name, description, is_delivery_applicable FROM series_master
UNION ALL
SELECT DISTINCT series, 'Series ' || series, 'Auto-created for ' || series, true
FROM kept_lines WHERE series NOT IN (SELECT code FROM series_master)""")

STRICT_REJECTS_SQL = _with_lines("""
SELECT file_path, line_no, symbol, series, trading_date
FROM kept_lines WHERE series NOT IN (SELECT code FROM series_master)""")

REGISTER_SECURITIES_SQL = _with_bars("""
, latest AS (
  SELECT symbol, code FROM (
    SELECT symbol, code, row_number() OVER (PARTITION BY symbol ORDER BY trading_date DESC) AS r
    FROM daily_bars) WHERE r = 1
)
SELECT m.symbol, coalesce(l.code, m.code) AS code, m.company_name, m.sector, m.status
FROM security_master m LEFT JOIN latest l USING (symbol)
UNION ALL
SELECT l.symbol, l.code, l.symbol, NULL, 'ACTIVE'
FROM latest l WHERE l.symbol NOT IN (SELECT symbol FROM security_master)""")

_PCT_N = "CAST((close_price - prev_close) * 100 AS HUGEINT) * 100"
_PCT_D = "CAST(prev_close * 100 AS HUGEINT)"

DAILY_CHANGES_SQL = _with_bars(f"""
SELECT symbol, trading_date, code, close_price, prev_close,
       close_price - prev_close AS change,
       CASE WHEN prev_close <> 0 THEN CAST({_div_round(_PCT_N, _PCT_D, 2)} AS DECIMAL(10,2)) END AS change_pct,
       CASE WHEN prev_close <> 0 THEN CAST({_div_round(_PCT_N, _PCT_D, 4)} AS DECIMAL(12,4)) END AS change_pct4
FROM daily_bars""")
