"""End-of-day batch jobs over a table store: load, refresh rollups, refresh returns.

``load_lines`` merges a batch of price lines into the stored daily bars (the
latest-landed delivery of a session wins, whatever the processing order),
quarantines kept lines missing a price, registers changed sessions in the
refresh log, and returns the changed (symbol, session) keys. A file delivered
again with the same values changes nothing.
``refresh_rollups`` recomputes every week and month touched by changed
sessions, plus the following period whose link to its predecessor may have
moved, from the stored bars of those months and their neighbours.
``refresh_returns`` answers new sessions from a stored state per symbol, so a
daily run reads none of the old bars. Only for symbols with a late or
corrected bar does it read the history and recompute from that bar on.
Running the steps after each batch leaves the tables equal to a rebuild.
"""

from __future__ import annotations

import datetime
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell.functions.dates import date_param, month_start, week_start
from closingbell.operators import bars as bar_ops
from closingbell.operators import dimensions as dims
from closingbell.operators import returns as rt
from closingbell.operators import returns_state as rs
from closingbell.operators import rollups as ru
from closingbell.operators.changes import changed_rows, differing_rows
from closingbell.operators.maintenance import current_status, stale_sessions
from closingbell.sources import price_files as pf
from closingbell.sources.store import (DAILY, FILE_REPORTS, MONTHLY, QUARANTINE, REFRESH_LOG, RETURNS, RETURNS_STATE, SECURITY,
                                       SERIES, WEEKLY, TableStore)


def new_run_id() -> str:
    return datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def log_dates(store: TableStore, dates: DataFrame, status: str, run_id: str, logged_at: datetime.datetime,
              error: str | None = None) -> None:
    """Log a status for each date; a later status must have a later time."""
    store.append_run("refresh_log", dates.select(
        "trading_date",
        F.lit(True).alias("needs_weekly"), F.lit(True).alias("needs_monthly"), F.lit(True).alias("needs_returns"),
        F.lit(status).alias("status"), F.lit(error).cast("string").alias("error_message"),
        F.lit(logged_at).cast("timestamp").alias("logged_at")), f"{run_id}-{status.lower()}")


def unfinished_dates(store: TableStore) -> DataFrame:
    """Dates whose bars may have changed without their weekly, monthly and returns rows following."""
    if not store.exists("refresh_log"):
        return store.spark.createDataFrame([], "trading_date date")
    status = current_status(store.read("refresh_log"))
    return status.filter(~F.col("status").eqNullSafe(F.lit("COMPLETED"))).select("trading_date").checkpoint(eager=True)


def load_lines(store: TableStore, lines: DataFrame, run_id: str, logged_at: datetime.datetime) -> DataFrame:
    """Merge typed price lines into the stored bars; returns the changed (symbol, trading_date) keys and their columns.

    All dates of the batch are logged as pending before the merge, so a load
    that breaks off leaves a trace. Those that turn out unchanged are
    completed right after it, unless an earlier run left them pending.
    """
    latest, quarantined = bar_ops.chosen_lines(lines)
    store.append_run("quarantine", quarantined.select("file_path", "line_no", "symbol", "trading_date", "reason"),
                     run_id)
    dates, open_before = latest.select("trading_date").distinct().checkpoint(), unfinished_dates(store)
    log_dates(store, dates, "PENDING", run_id, logged_at)
    _, changed = store.merge(DAILY.name, bar_ops.to_bar_columns(latest, keep=bar_ops.LINEAGE), chosen=True)
    same = dates.join(changed.select("trading_date").distinct(), "trading_date", "left_anti").join(open_before, "trading_date", "left_anti")
    log_dates(store, same, "COMPLETED", f"{run_id}-unchanged", logged_at + datetime.timedelta(milliseconds=1))
    return changed


def load_files(store: TableStore, files: DataFrame, run_id: str, logged_at: datetime.datetime) -> DataFrame:
    """Load whole daily price files into the stored bars; returns what each file gave, or why it gave nothing.

    The report is stored with the run. A bar's ``line_no`` is then the number
    of its record after the header.
    """
    records = pf.file_records(files).checkpoint()
    store.append_run(FILE_REPORTS.name, pf.file_report(records), run_id)
    load_lines(store, pf.typed_lines(records.withColumn("line_no", F.col("record_no"))), run_id, logged_at)
    return store.read_partitions(FILE_REPORTS.name, [run_id])


def load_whole_files(store: TableStore, lines: DataFrame, run_id: str, logged_at: datetime.datetime) -> DataFrame:
    """Load every file wholly or not at all; returns the status of each, with what is at fault.

    ``lines`` has the column ``oversized``. The faulty lines of rejected files
    go to the quarantine with their reasons. The bars that earlier deliveries
    gave stay as they are.
    """
    lines = lines.checkpoint()
    files, faulty = bar_ops.judge_files(lines)
    files = files.checkpoint()
    store.append_run(QUARANTINE.name, faulty, f"{run_id}-rejected")
    sound = lines.join(files.filter("status = 'loaded'"), "file_path", "left_semi").drop("oversized")
    load_lines(store, sound, run_id, logged_at)
    return files


def _bars_of(store: TableStore, dates: DataFrame) -> DataFrame:
    """The keys of all stored bars of some dates, read from their months alone."""
    months = [row[0] for row in dates.select(F.date_format("trading_date", "yyyy-MM")).distinct().collect()]
    return store.read_partitions(DAILY.name, months).select("symbol", "trading_date").join(dates, "trading_date", "left_semi")


def _closes_moved(changed: DataFrame) -> DataFrame:
    """Those of the changed bars on which returns depend: new ones, and those with another close."""
    return changed.filter(F.col("changed_columns").isNull() | F.array_contains("changed_columns", "close_price"))


def refresh_derived(store: TableStore, run_id: str, logged_at: datetime.datetime, dates: DataFrame | None = None,
                    changed: DataFrame | None = None) -> tuple[int, int, int]:
    """Refresh weekly, monthly and returns rows for all bars of ``dates``, then log those as completed.

    By default these are all unfinished dates: those of the latest load and
    of every earlier run that stopped or failed before its refresh was done.
    With the bars that a load ``changed``, ``dates`` are those left unfinished
    before it; of the load's own dates, only symbols with another close get
    new returns.
    Returns are refreshed even if the rollups fail; the dates are then logged
    as failed and the error is raised. A store that lacks one of the tables
    gets all of it. Returns the rows written to each table.
    """
    whole = unfinished_dates(store) if dates is None else dates
    dates = whole if changed is None else whole.union(changed.select("trading_date")).distinct().checkpoint(eager=True)
    if not dates.take(1):
        return 0, 0, 0
    complete = all(store.exists(table.name) for table in (WEEKLY, MONTHLY, RETURNS))
    touched = _bars_of(store, whole) if complete else store.read(DAILY.name).select("symbol", "trading_date")
    if complete and changed is not None:
        touched = touched.unionByName(_closes_moved(changed).select("symbol", "trading_date"))
    touched = touched.checkpoint(eager=True)
    written, errors = {}, []
    for refresh, changed in ((refresh_rollups, dates if complete else touched.select("trading_date").distinct()),
                             (refresh_returns, touched)):
        try:
            written[refresh] = refresh(store, changed)
        except Exception as error:
            errors.append(error)
    status, message = ("FAILED", str(errors[0])) if errors else ("COMPLETED", None)
    log_dates(store, dates, status, run_id, logged_at + datetime.timedelta(milliseconds=2), message)
    if errors:
        raise errors[0]
    return *written[refresh_rollups], written[refresh_returns]


def recover_refresh(store: TableStore, lines: DataFrame, logged_at: datetime.datetime | None = None,
                    run_id: str | None = None) -> DataFrame:
    """Find every session that an interrupted or failed run may have left stale, and refresh it.

    Bars that the run had not stored yet are stored first. Returns one row
    per stale session with its status before, the reason and its bars; a
    second run finds none. Stopped at any point, it can simply run again.
    """
    valid = bar_ops.split_kept(bar_ops.kept_lines(lines))[0].checkpoint(eager=True)
    stale = stale_sessions(valid, store.read(REFRESH_LOG.name)).checkpoint(eager=True)
    store.merge(DAILY.name, bar_ops.to_bar_columns(valid, keep=bar_ops.LINEAGE))
    logged_at = logged_at or datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    refresh_derived(store, run_id or new_run_id(), logged_at, stale.select("trading_date"))
    return stale


def _periods_with_next(dates: DataFrame) -> tuple[DataFrame, DataFrame]:
    weeks = dates.select(week_start(F.col("trading_date")).alias("p"))
    weeks = weeks.unionByName(weeks.select(F.date_add("p", 7).alias("p"))).distinct()
    months = dates.select(month_start(F.col("trading_date")).alias("p"))
    months = months.unionByName(months.select(F.add_months("p", 1).alias("p"))).distinct()
    return weeks, months


def refresh_rollups(store: TableStore, changed_dates: DataFrame) -> tuple[int, int]:
    """Recompute weeks and months touched by ``changed_dates`` (and their successors); upsert them."""
    weeks, months = _periods_with_next(changed_dates)
    # A touched week and the one after it reach into the neighbouring months at most. One row a month comes to the driver.
    near = [F.add_months("p", n) for n in (-1, 0, 1)]
    read = [row[0] for row in months.select(F.explode(F.array(*near)).alias("p")).select(F.date_format("p", "yyyy-MM")).distinct().collect()]
    if not read:
        return 0, 0
    window = store.read_partitions(DAILY.name, read).select(*bar_ops.BAR_COLUMNS)
    weekly = (ru.weekly_bars(window)
              .join(weeks.withColumnRenamed("p", "week_start_date"), "week_start_date", "left_semi")
              .select(*ru.WEEKLY_COLUMNS))
    monthly = (ru.monthly_bars(window)
               .join(months.withColumnRenamed("p", "month_start_date"), "month_start_date", "left_semi")
               .select(*ru.MONTHLY_COLUMNS))
    _, w_changed = store.merge(WEEKLY.name, weekly)
    _, m_changed = store.merge(MONTHLY.name, monthly)
    return w_changed.count(), m_changed.count()


def refresh_returns(store: TableStore, changed: DataFrame) -> int:
    """Bring the returns of changed (symbol, trading_date) keys up to date, and those of the sessions after them."""
    first = changed.groupBy("symbol").agg(F.min("trading_date").alias("_from"))
    if store.exists(RETURNS_STATE.name):
        state = store.read(RETURNS_STATE.name)
        first = first.join(state.select("symbol", "last_date"), "symbol", "left").checkpoint()
        late = first.filter(F.col("last_date") >= F.col("_from")).select("symbol", "_from")
        new = first.filter(F.col("last_date").isNull() | (F.col("last_date") < F.col("_from")))
    else:
        state, late, new = None, first.checkpoint(), None
    fresh, states = [], []
    if late.take(1):
        daily = store.read(DAILY.name).select("symbol", "trading_date", "close_price")
        history = daily.join(late.select("symbol"), "symbol", "left_semi")
        fresh.append(rt.returns_history(history, since=late))
        states.append(rs.state_of(daily if state is None else history))
    since = new.agg(F.min("_from")).first()[0] if new is not None else None
    if since:
        bars = store.read_range(DAILY.name, "trading_date", since, store.latest_date(DAILY.name, "trading_date"))
        advanced = rs.advance(state, bars.join(new.select("symbol"), "symbol", "left_semi")).checkpoint()
        fresh.append(rs.new_returns(advanced))
        states.append(advanced.select(*rs.STATE_COLUMNS))
    if not fresh:
        return 0
    _, r_changed = store.merge(RETURNS.name, reduce(DataFrame.unionByName, fresh))
    # Stored last: after a stop before this point, the next run starts from the old state and gives the same rows.
    moved = reduce(DataFrame.unionByName, states)
    if state is not None:
        moved = moved.checkpoint()
        moved = moved.unionByName(state.join(moved.select("symbol"), "symbol", "left_anti"))
    store.replace(RETURNS_STATE.name, moved)
    return r_changed.count()


def _reached(keys: DataFrame, start: Column, following: Column, name: str) -> DataFrame:
    """The periods of changed (symbol, trading_date) keys and the ones after them, whose links may move."""
    return keys.select("symbol", F.explode(F.array(start, following)).alias(name)).distinct()


def apply_corrections(store: TableStore, lines: DataFrame, run_id: str, logged_at: datetime.datetime) -> DataFrame:
    """Take late or restated lines of any age; returns the derived rows that they changed, with the columns concerned.

    Only bars whose values change count. Their weeks and months and the
    following ones are recomputed for their symbols alone, returns only where
    a close changed, from that bar on. Rows that come out as they were are
    not written.
    """
    earlier = unfinished_dates(store)
    bars = load_lines(store, lines, run_id, logged_at).checkpoint()

    day, results = F.col("trading_date"), []
    for table, rollup, date, reached in (
            (WEEKLY, ru.weekly_bars, "week_start_date", _reached(bars, week_start(day), F.date_add(week_start(day), 7), "week_start_date")),
            (MONTHLY, ru.monthly_bars, "month_start_date",
             _reached(bars, month_start(day), F.add_months(month_start(day), 1), "month_start_date"))):
        reached = reached.checkpoint()
        near = F.explode(F.array(*[F.add_months(month_start(F.col(date)), n) for n in (-1, 0, 1)]))
        read = [r[0] for r in reached.select(near.alias("m")).select(F.date_format("m", "yyyy-MM")).distinct().collect()]
        window = store.read_partitions(DAILY.name, read).join(reached.select("symbol").distinct(), "symbol", "left_semi")
        fresh = rollup(window.select(*bar_ops.BAR_COLUMNS)).join(reached, ["symbol", date], "left_semi").checkpoint()
        results.append((table, date, fresh, store.read(table.name).join(reached, ["symbol", date], "left_semi")))

    first = _closes_moved(bars).groupBy("symbol").agg(F.min("trading_date").alias("_from")).checkpoint()
    history = store.read(DAILY.name).join(first, "symbol", "left_semi").select(*bar_ops.BAR_COLUMNS)
    fresh = rt.returns_history(history, since=first).checkpoint()
    # No row before the first corrected bar can differ, so their months aren't read.
    start = first.agg(F.min("_from")).first()[0]
    stored = store.read_range(RETURNS.name, "calculation_date", start, store.latest_date(RETURNS.name, "calculation_date"))
    stored = stored.join(first, "symbol").filter(F.col("calculation_date") >= F.col("_from")).drop("_from")
    results.append((RETURNS, "calculation_date", fresh, stored))

    changes = []
    for table, date, fresh, stored in results:
        rows = changed_rows(stored, fresh.select(*stored.columns), ["symbol", date]).checkpoint()
        store.merge(table.name, fresh.join(rows, ["symbol", date], "left_semi").select(*stored.columns))
        short = {WEEKLY: "weekly", MONTHLY: "monthly", RETURNS: "returns"}[table]
        changes.append(rows.select(F.lit(short).alias("table_name"), "symbol", F.col(date).alias("period_date"), "changed_columns"))
    if store.exists(RETURNS_STATE.name):
        others = store.read(RETURNS_STATE.name).join(first, "symbol", "left_anti")
        store.replace(RETURNS_STATE.name, others.unionByName(rs.state_of(history)))
    # Dates that an earlier run left unfinished may have other stale rows, so they stay so.
    done = bars.select("trading_date").distinct().join(earlier, "trading_date", "left_anti")
    log_dates(store, done, "COMPLETED", run_id, logged_at + datetime.timedelta(milliseconds=2))
    return reduce(DataFrame.unionByName, changes)


def rebuild_returns(store: TableStore) -> None:
    """Compute all returns, and the state from which they go on, from the stored bars."""
    bars = store.read(DAILY.name).select(*bar_ops.BAR_COLUMNS)
    store.replace(RETURNS.name, rt.returns_history(bars))
    store.replace(RETURNS_STATE.name, rs.state_of(bars))


def register_dimensions(store: TableStore, lines: DataFrame, changed: DataFrame, run_id: str, series_master: DataFrame,
                        security_master: DataFrame) -> tuple[int, int]:
    """Bring the stored series and security dimensions up to date with a loaded batch.

    Unseen series codes among the batch's kept lines are added; new symbols are
    added as active with their symbol as name, and every traded symbol takes
    the series of its latest stored bar (a late file for an old session never
    rewinds it). Only bars from the first ``changed`` session on are read. The
    first run starts from the given masters. Files whose
    stated dates disagree with their names are logged for the run.
    """
    store.append_run("date_mismatches", bar_ops.session_date_mismatches(lines), run_id)
    series_now = store.read(SERIES.name) if store.exists(SERIES.name) else series_master
    store.replace(SERIES.name, dims.register_series(series_now, bar_ops.kept_lines(lines)))
    security_now = store.read(SECURITY.name) if store.exists(SECURITY.name) else security_master
    since = changed.agg(F.min("trading_date")).first()[0]
    if since or not store.exists(SECURITY.name):
        latest = store.latest_date(DAILY.name, "trading_date") if store.exists(DAILY.name) else None
        bars = (store.read_range(DAILY.name, "trading_date", since, latest) if since
                else store.read(DAILY.name) if latest else changed.withColumn("code", F.lit("")))
        store.replace(SECURITY.name, dims.register_securities(security_now, bars.select("symbol", "trading_date", "code")))
    return store.read(SERIES.name).count(), store.read(SECURITY.name).count()


def run_eod_refresh(store: TableStore, lines: DataFrame, start=None, end=None,
                    logged_at: datetime.datetime | None = None, run_id: str | None = None,
                    series_master: DataFrame | None = None, security_master: DataFrame | None = None) -> DataFrame:
    """Load files of sessions ``start``..``end`` (inclusive), then refresh rollups and returns.

    With the series and security masters given, the stored dimensions are
    registered after the load. Derived steps are skipped when the load changed
    nothing and no earlier run left any undone. Returns one row per step with the number of rows it wrote (the
    dimension steps report the dimension's size).
    """
    spark = lines.sparkSession
    run_id = run_id or new_run_id()
    logged_at = logged_at or datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    if start is not None:
        lines = lines.filter(F.col("trading_date") >= date_param(start))
    if end is not None:
        lines = lines.filter(F.col("trading_date") <= date_param(end))
    if series_master is not None and security_master is not None:
        lines = lines.checkpoint(eager=True)  # the dimensions read them again, but they are parsed once
    earlier = unfinished_dates(store)
    changed = load_lines(store, lines, run_id, logged_at).checkpoint(eager=True)
    n_changed = changed.count()
    steps = [("load_daily_bars", n_changed)]
    if series_master is not None and security_master is not None:
        n_series, n_securities = register_dimensions(store, lines, changed, run_id, series_master, security_master)
        steps += [("register_series", n_series), ("register_securities", n_securities)]
    weeks, months, returns = refresh_derived(store, run_id, logged_at, earlier, changed)
    steps += [("refresh_weekly", weeks), ("refresh_monthly", months), ("refresh_returns", returns)]
    return spark.createDataFrame(steps, "step string, rows bigint")


def rebuild_rollups(store: TableStore) -> DataFrame:
    """Rebuild all weekly and monthly rows from the stored bars."""
    daily = store.read(DAILY.name).select(*bar_ops.BAR_COLUMNS)
    store.replace(WEEKLY.name, ru.weekly_bars(daily))
    store.replace(MONTHLY.name, ru.monthly_bars(daily))
    spark = daily.sparkSession
    return spark.createDataFrame(
        [("weekly", store.read(WEEKLY.name).count()), ("monthly", store.read(MONTHLY.name).count())],
        "table_name string, row_count bigint")


def compare_with_rebuild(store: TableStore) -> DataFrame:
    """Per stored table: rows, and rows that differ from a rebuild from the stored bars."""
    daily = store.read(DAILY.name).select(*bar_ops.BAR_COLUMNS)
    expected = {WEEKLY.name: ru.weekly_bars(daily), MONTHLY.name: ru.monthly_bars(daily),
                RETURNS.name: rt.returns_history(daily)}
    rows = []
    for name, want in expected.items():
        have = store.read(name).select(*want.columns)
        rows.append((name, have.count(), differing_rows(have, want)))
    return daily.sparkSession.createDataFrame(rows, "table_name string, row_count bigint, differing_rows bigint")


def stored_counts(store: TableStore) -> DataFrame:
    """Rows of each stored table, labelled."""
    spark = store.spark
    rows = [(name, store.read(name).count() if store.exists(name) else 0)
            for name in (DAILY.name, WEEKLY.name, MONTHLY.name, RETURNS.name)]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def apply_retention(store: TableStore, as_of=None, years: int = 3) -> DataFrame:
    """Keep the last ``years`` of stored data and recompute returns from what is kept.

    Bars go by session date, weeks by their Monday and months by their first
    day, all against ``as_of`` (default: the latest stored session) minus
    ``years``. Returns read history that may now be gone, so they are
    rebuilt from the retained bars rather than filtered.
    """
    daily = store.read(DAILY.name)
    day = daily.select(F.max("trading_date")).scalar() if as_of is None else date_param(as_of)
    # Resolved now, since the first rewrite below moves the latest session's table on.
    cutoff = F.lit(daily.select(F.add_months(day, -12 * years)).first()[0])
    store.keep_where(DAILY.name, F.col("trading_date") >= cutoff)
    if store.exists(WEEKLY.name):
        store.keep_where(WEEKLY.name, F.col("week_start_date") >= cutoff)
    if store.exists(MONTHLY.name):
        store.keep_where(MONTHLY.name, F.col("month_start_date") >= cutoff)
    rebuild_returns(store)
    return stored_counts(store)


def delete_securities(store: TableStore, symbols: DataFrame) -> DataFrame:
    """Remove the given symbols' security, daily, weekly, monthly and returns rows from the store."""
    gone = symbols.select("symbol").distinct().checkpoint(eager=True)
    for name in (DAILY.name, WEEKLY.name, MONTHLY.name, RETURNS.name, RETURNS_STATE.name, SECURITY.name):
        store.delete_symbols(name, gone)
    return stored_counts(store)
