"""Batch jobs that write a table store, as ``(spark, data_dir)`` functions.

Each job builds a fresh store in a new folder under the session's shared
checkpoint folder (``spark.checkpoint.dir``), runs the pipeline steps on
the data folder's price lines and returns a small summary DataFrame.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.functions.dates import parse_date_param
from closingbell.operators import maintenance as mt
from closingbell.operators import windowed_risk
from closingbell.operators.bars import BAR_COLUMNS, daily_bars_with_lineage
from closingbell.operators.changes import differing_rows
from closingbell.operators.dimensions import register_securities
from closingbell.operators.returns import returns_history
from closingbell.operators.returns_state import state_of
from closingbell.plans import dashboard
from closingbell.plans import datasets as ds
from closingbell.plans import pipeline as pp
from closingbell.session import scratch_path
from closingbell.operators.dimensions import register_securities_strict as with_new_symbols
from closingbell.plans import loading
from closingbell.sources import price_lines as pl
from closingbell.sources.store import DAILY, REFRESH_LOG, RETURNS, RETURNS_STATE, RISK, SECURITY, TableStore
from closingbell.sources.tables import InputTables


def _store(spark: SparkSession) -> TableStore:
    return TableStore(spark, scratch_path(spark, "closingbell-store"))


def run_eod_refresh(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Load the files of a session range (default: all), register dimensions, then refresh rollups and returns."""
    t = InputTables(spark, data_dir)
    return pp.run_eod_refresh(_store(spark), ds.lines(spark, data_dir), start, end,
                              series_master=t.series_master, security_master=t.security_master)


def refresh_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all bars, then recompute the periods of every pending refresh-log date."""
    store = _store(spark)
    pp.load_lines(store, ds.lines(spark, data_dir), pp.new_run_id(), datetime.datetime(1970, 1, 1))
    status = mt.current_status(InputTables(spark, data_dir).refresh_log)
    pending = status.filter(F.col("status") == "PENDING").select("trading_date").checkpoint(eager=True)
    weeks, months = pp.refresh_rollups(store, pending)
    return spark.createDataFrame([("weekly", weeks), ("monthly", months)], "table_name string, rows_written bigint")


def rebuild_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all bars, then rebuild every weekly and monthly row from scratch."""
    store = _store(spark)
    pp.load_lines(store, ds.lines(spark, data_dir), pp.new_run_id(), datetime.datetime(1970, 1, 1))
    return pp.rebuild_rollups(store)


def apply_late_corrections(spark: SparkSession, data_dir: str, since: str = "2025-03-01 00:00:00") -> DataFrame:
    """Build the store from files landed by ``since``, then apply every later file incrementally.

    Later files include late deliveries of old sessions and restated files.
    Returns each stored table's rows and how many differ from a full rebuild
    (all zero when the incremental path is exact).
    """
    store = _store(spark)
    lines = ds.lines(spark, data_dir)
    cut = F.lit(since).cast("timestamp")
    pp.run_eod_refresh(store, lines.filter(F.col("landed_at") <= cut)).collect()
    pp.run_eod_refresh(store, lines.filter(F.col("landed_at") > cut)).collect()
    stored = store.read(DAILY.name).select(*BAR_COLUMNS)
    full = ds.bars(spark, data_dir)
    daily = spark.createDataFrame([("daily_bars", stored.count(), differing_rows(stored, full))],
                                  "table_name string, row_count bigint, differing_rows bigint")
    return daily.unionByName(pp.compare_with_rebuild(store))


def recover_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every session that the refresh log doesn't show as finished; one row for each, with the reason."""
    store, t = _store(spark), InputTables(spark, data_dir)
    log = t.refresh_log.withColumn("logged_at", F.col("logged_at").cast("timestamp"))
    store.append_run(REFRESH_LOG.name, log, "earlier")
    return pp.recover_refresh(store, ds.lines(spark, data_dir))


def dashboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store bars, securities and returns, then replay the dashboard for every session from them."""
    store = _store(spark)
    store.replace(DAILY.name, daily_bars_with_lineage(ds.lines(spark, data_dir)))
    bars = store.read(DAILY.name)
    store.replace(SECURITY.name, register_securities(InputTables(spark, data_dir).security_master, bars))
    store.replace(RETURNS.name, returns_history(bars))
    return dashboard.every_session(store)


def load_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load whole daily price files as they landed into stored bars that name the record they came from."""
    store, files = _store(spark), InputTables(spark, data_dir).raw_files
    pp.load_files(store, files, pp.new_run_id(), datetime.datetime(1970, 1, 1))
    columns = [c for c in BAR_COLUMNS if c != "file_name"]
    return store.read(DAILY.name).select(*columns, "file_path", F.col("line_no").alias("record_no"))


def load_whole_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the bars of faultless files only; one row per file with its status and faults."""
    t = InputTables(spark, data_dir)
    lines = pl.all_lines(t.legacy_lines, t.current_lines, oversized=True)
    return pp.load_whole_files(_store(spark), lines, pp.new_run_id(), datetime.datetime(1970, 1, 1))


def advance_returns(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Returns of the sessions from ``since`` on (default: the latest month), from the state that the bars before leave."""
    store = _store(spark)
    store.replace(DAILY.name, daily_bars_with_lineage(ds.lines(spark, data_dir)))
    since = parse_date_param(since) if since else store.latest_date(DAILY.name, "trading_date").replace(day=1)
    bars, new = store.read(DAILY.name), F.col("trading_date") >= F.lit(since)
    store.replace(RETURNS_STATE.name, state_of(bars.filter(~new)))
    pp.refresh_returns(store, bars.filter(new).select("symbol", "trading_date"))
    return store.read(RETURNS.name)


def risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store volatility, maximum drawdown and Sharpe ratio over calendar windows for every bar, by month."""
    store = _store(spark)
    store.replace(RISK.name, windowed_risk.risk_history(ds.bars_with_thin(spark, data_dir)))
    return store.read(RISK.name)


def correction_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history, apply all further restated deliveries, and list the derived rows that they change."""
    store, t = _store(spark), InputTables(spark, data_dir)
    store.replace(DAILY.name, daily_bars_with_lineage(ds.lines(spark, data_dir)))
    pp.rebuild_rollups(store)
    pp.rebuild_returns(store)
    return pp.apply_corrections(store, pl.all_lines(None, t.restated_lines), pp.new_run_id(), datetime.datetime(1970, 1, 1))


def compact_refresh_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the refresh log and compact it to one current row per session."""
    store = _store(spark)
    store.append_run(REFRESH_LOG.name, InputTables(spark, data_dir).refresh_log, "earlier")
    store.compact_runs(REFRESH_LOG.name, mt.compacted_log)
    return store.read(REFRESH_LOG.name)


def register_securities_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the security dimension as a strict import leaves it: new symbols without a name, known ones unchanged."""
    store = _store(spark)
    store.replace(SECURITY.name, with_new_symbols(InputTables(spark, data_dir).security_master,
                                                  loading.import_bars_strict(spark, data_dir)))
    return store.read(SECURITY.name)
