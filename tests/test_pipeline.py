"""Store and pipeline: incremental runs equal a rebuild, and a replay changes nothing."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from closingbell.operators.bars import BAR_COLUMNS
from closingbell.plans import batch
from closingbell.plans import datasets as ds
from closingbell.plans import pipeline as pp
from closingbell.session import scratch_path
from closingbell.sources.store import DAILY, TableStore


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_late_files_applied_incrementally_equal_rebuild(spark, small_dir):
    result = {r.table_name: r for r in batch.apply_late_corrections(spark, small_dir).collect()}
    assert set(result) == {"daily_bars", "weekly_bars", "monthly_bars", "returns"}
    assert all(r.differing_rows == 0 for r in result.values()), result
    assert result["daily_bars"].row_count == ds.bars(spark, small_dir).count()


def test_replaying_a_batch_changes_nothing(spark, small_dir):
    store = TableStore(spark, scratch_path(spark, "replay"))
    lines = ds.lines(spark, small_dir)
    when = datetime.datetime(2025, 1, 1)
    pp.load_lines(store, lines, "first", when)
    before = store.read(DAILY.name).checkpoint(eager=True)
    changed = pp.load_lines(store, lines, "first", when)
    assert changed.count() == 0
    assert _same(before, store.read(DAILY.name))


def test_processing_order_does_not_matter(spark, small_dir):
    """Later deliveries win whether they are processed before or after earlier ones."""
    lines = ds.lines(spark, small_dir)
    cut = F.lit("2022-01-01 00:00:00").cast("timestamp_ntz")
    late = lines.filter(F.col("landed_at") > cut)
    early = lines.filter(F.col("landed_at") <= cut)
    store = TableStore(spark, scratch_path(spark, "reverse"))
    pp.load_lines(store, late, "a", datetime.datetime(2025, 1, 1))
    pp.load_lines(store, early, "b", datetime.datetime(2025, 1, 2))
    assert _same(store.read(DAILY.name).select(*BAR_COLUMNS), ds.bars(spark, small_dir))


def test_eod_refresh_skips_derived_steps_when_nothing_loads(spark, small_dir):
    store = TableStore(spark, scratch_path(spark, "empty"))
    lines = ds.lines(spark, small_dir)
    steps = {r.step: r.rows for r in pp.run_eod_refresh(store, lines, start="1990-01-01", end="1990-01-31").collect()}
    assert steps == {"load_daily_bars": 0, "refresh_weekly": 0, "refresh_monthly": 0, "refresh_returns": 0}


def test_retention_and_deletion_on_the_store(spark, small_dir):
    from closingbell.operators import returns as rt
    from closingbell.sources.store import MONTHLY, RETURNS, WEEKLY

    store = TableStore(spark, scratch_path(spark, "upkeep"))
    pp.run_eod_refresh(store, ds.lines(spark, small_dir)).collect()
    last = store.read(DAILY.name).agg(F.max("trading_date")).first()[0]
    pp.apply_retention(store, as_of=last, years=1).collect()
    cutoff = spark.range(1).select(F.add_months(F.lit(last), -12)).first()[0]
    daily = store.read(DAILY.name)
    assert daily.agg(F.min("trading_date")).first()[0] >= cutoff
    assert store.read(WEEKLY.name).agg(F.min("week_start_date")).first()[0] >= cutoff
    assert store.read(MONTHLY.name).agg(F.min("month_start_date")).first()[0] >= cutoff
    fresh = rt.returns_history(daily.select(*BAR_COLUMNS))
    assert _same(store.read(RETURNS.name).select(*fresh.columns), fresh)

    gone = daily.groupBy("symbol").count().orderBy(F.desc("count"), "symbol").first().symbol
    pp.delete_securities(store, spark.createDataFrame([(gone,)], "symbol string")).collect()
    for name in (DAILY.name, WEEKLY.name, MONTHLY.name, RETURNS.name):
        table = store.read(name)
        assert table.count() > 0 and table.filter(F.col("symbol") == gone).count() == 0


def test_stored_dimensions_follow_the_loads(spark, small_dir):
    from closingbell.sources.store import SECURITY, SERIES
    from closingbell.sources.tables import InputTables

    t = InputTables(spark, small_dir)
    store = TableStore(spark, scratch_path(spark, "dims"))
    lines = ds.lines(spark, small_dir)
    cut = F.lit("2024-06-01 00:00:00").cast("timestamp")
    for part in (lines.filter(F.col("landed_at") > cut), lines.filter(F.col("landed_at") <= cut)):
        steps = {r.step: r.rows for r in pp.run_eod_refresh(
            store, part, series_master=t.series_master, security_master=t.security_master).collect()}
        assert steps["register_series"] > 0 and steps["register_securities"] > 0
    assert _same(store.read(SERIES.name), ds.series(spark, small_dir))
    assert _same(store.read(SECURITY.name), ds.securities(spark, small_dir))
    from closingbell.operators.bars import session_date_mismatches

    logged = spark.read.parquet(store.path("date_mismatches")).drop("run_id")
    assert _same(logged, session_date_mismatches(lines))


def test_a_load_that_stops_before_its_refresh_is_finished_by_the_next_run(spark, small_dir):
    """The first run breaks off after the merge; its replay changes no bar but must still refresh."""
    from closingbell.operators.maintenance import current_status

    store = TableStore(spark, scratch_path(spark, "crash"))
    lines = ds.lines(spark, small_dir)
    pp.load_lines(store, lines, "first", datetime.datetime(2025, 1, 1))
    steps = {r.step: r.rows for r in pp.run_eod_refresh(store, lines).collect()}
    assert steps["load_daily_bars"] == 0 and steps["refresh_weekly"] > 0 and steps["refresh_returns"] > 0
    assert all(r.differing_rows == 0 for r in pp.compare_with_rebuild(store).collect())
    assert {r.status for r in current_status(store.read("refresh_log")).collect()} == {"COMPLETED"}


def test_retention_without_a_date_cuts_every_table(spark, small_dir):
    from closingbell.sources.store import MONTHLY, WEEKLY

    store = TableStore(spark, scratch_path(spark, "retention"))
    pp.run_eod_refresh(store, ds.lines(spark, small_dir)).collect()
    last = store.read(DAILY.name).agg(F.max("trading_date")).first()[0]
    pp.apply_retention(store).collect()
    cutoff = last.replace(year=last.year - 3)
    assert store.read(DAILY.name).agg(F.min("trading_date")).first()[0] >= cutoff
    assert store.read(WEEKLY.name).agg(F.min("week_start_date")).first()[0] >= cutoff
    assert store.read(MONTHLY.name).agg(F.min("month_start_date")).first()[0] >= cutoff


def test_a_corrected_delivery_refreshes_only_what_it_changed(spark, small_dir, monkeypatch):
    """An old session's file comes again; one close and another bar's delivered quantity are made up for the test."""
    store = TableStore(spark, scratch_path(spark, "corrected"))
    lines = ds.lines(spark, small_dir)
    pp.run_eod_refresh(store, lines).collect()
    bars = store.read(DAILY.name)
    day = bars.groupBy("trading_date").count().orderBy(F.desc("count"), "trading_date").first().trading_date
    own = bars.filter(F.col("trading_date") == day).orderBy("symbol").limit(3).collect()
    again = (lines.join(bars.select("file_path", "line_no", "symbol").filter(F.col("symbol").isin([bar.symbol for bar in own])),
                        ["file_path", "line_no", "symbol"], "left_semi").filter(F.col("trading_date") == day)
             .withColumns({"landed_at": F.col("landed_at") + F.expr("INTERVAL '9999' DAY"),
                           "close_price": F.when(F.col("symbol") == own[0].symbol, F.col("close_price") + 1)
                           .otherwise(F.col("close_price")).cast(lines.schema["close_price"].dataType),
                           "delivery_qty": F.when(F.col("symbol") == own[1].symbol, 7).otherwise(F.col("delivery_qty"))
                           .cast(lines.schema["delivery_qty"].dataType)})).select(*lines.columns)

    reached, refresh = [], pp.refresh_returns
    def watched(store, changed):
        reached.extend(changed.collect())
        return refresh(store, changed)
    monkeypatch.setattr(pp, "refresh_returns", watched)
    steps = {r.step: r.rows for r in pp.run_eod_refresh(store, again).collect()}
    assert steps["load_daily_bars"] == 2 and steps["refresh_weekly"] > 0 and steps["refresh_returns"] > 0
    assert [(r.symbol, r.trading_date) for r in reached] == [(own[0].symbol, day)]
    assert all(r.differing_rows == 0 for r in pp.compare_with_rebuild(store).collect())
    assert store.read(DAILY.name).filter((F.col("symbol") == own[2].symbol) & (F.col("trading_date") == day)
                                         ).first().landed_at > own[2].landed_at
