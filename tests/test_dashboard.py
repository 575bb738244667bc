"""Answers from stored tables equal those from raw lines, and read only the months they need."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from closingbell.operators.maintenance import current_status
from closingbell.plans import analytics, batch, dashboard
from closingbell.plans import datasets as ds
from closingbell.plans import pipeline as pp
from closingbell.session import scratch_path
from closingbell.sources.store import REFRESH_LOG, TableStore
from closingbell.sources.tables import InputTables


@pytest.fixture(scope="module")
def store(spark, small_dir):
    t = InputTables(spark, small_dir)
    filled = TableStore(spark, scratch_path(spark, "dashboard"))
    pp.run_eod_refresh(filled, ds.lines(spark, small_dir), series_master=t.series_master,
                       security_master=t.security_master).collect()
    return filled


@pytest.mark.parametrize("question", ["market_breadth", "heatmap", "market_trend", "distribution_candles",
                                      "ticker_tape", "equity_latest", "breakout_count", "top_weekly", "top_movers",
                                      "returns_performance", "returns_coverage", "returns_snapshot", "breakout_count_high",
                                      "highlights"])
def test_stored_answer_equals_the_answer_from_raw_lines(spark, small_dir, store, question):
    stored, raw = getattr(dashboard, question)(store).collect(), getattr(analytics, question)(spark, small_dir).collect()
    assert stored and sorted(stored, key=str) == sorted(raw, key=str)


def test_a_question_about_one_session_reads_one_month(store):
    breadth = dashboard.market_breadth(store, datetime.date(2024, 5, 2))
    plan = breadth._jdf.queryExecution().optimizedPlan().toString()
    scan = breadth._jdf.queryExecution().executedPlan().toString()
    assert "part_month" in plan and "PartitionFilters: [isnotnull(part_month" in scan and "2024-05" in scan


def test_every_session_of_the_history_agrees_with_its_own_answers(spark, small_dir, store):
    history = {r.trading_date: r for r in batch.dashboard_history(spark, small_dir).collect()}
    assert len(history) == ds.bars(spark, small_dir).select("trading_date").distinct().count()
    days = sorted(history)
    for day in (days[-1], days[len(days) // 2], days[300]):
        row, breadth = history[day], dashboard.market_breadth(store, day).first()
        assert (row.total, row.gainers, row.losers, row.avg_return_1d) == (
            breadth.total, breadth.gainers, breadth.losers, breadth.avg_return_1d)
        tiles = dashboard.heatmap(store, day).collect()
        top = min(tiles, key=lambda t: (-t.avg_return, t.tile))
        assert (row.heatmap_mode, row.top_tile) == (top.mode, top.tile)
        assert row.breakout_count == dashboard.breakout_count(store, day).first()[0]
        best = dashboard.top_weekly(store, day).first()
        assert (row.top_symbol, row.top_return_1w) == (best.symbol, best.return_1w)


def test_recovery_refreshes_every_unfinished_session_once(spark, small_dir):
    lines = ds.lines(spark, small_dir)
    recovered = TableStore(spark, scratch_path(spark, "recovery"))
    days = [r[0] for r in ds.bars(spark, small_dir).select("trading_date").distinct().orderBy("trading_date").collect()]
    late, early = datetime.datetime(2026, 1, 1), datetime.datetime(2000, 1, 1)
    for day, status, when in ((days[0], "FAILED", late), (days[1], "COMPLETED", late), (days[2], "COMPLETED", early)):
        one = spark.createDataFrame([(day,)], "trading_date date")
        pp.log_dates(recovered, one, status, f"run-{day}", when)
    stale = {r.trading_date: r.reason for r in pp.recover_refresh(recovered, lines).collect()}
    assert stale == {days[0]: "unfinished", days[2]: "changed"} | dict.fromkeys(days[3:], "unlogged")
    assert all(r.differing_rows == 0 for r in pp.compare_with_rebuild(recovered).collect())
    assert pp.recover_refresh(recovered, lines).count() == 0


def test_returns_are_refreshed_though_the_rollups_fail(spark, small_dir, monkeypatch):
    broken = TableStore(spark, scratch_path(spark, "broken"))

    def fail(*_):
        raise RuntimeError("no rollups today")

    with monkeypatch.context() as patched:
        patched.setattr(pp, "refresh_rollups", fail)
        with pytest.raises(RuntimeError):
            pp.run_eod_refresh(broken, ds.lines(spark, small_dir))
    assert broken.exists("returns") and not broken.exists("weekly_bars")
    log = broken.read(REFRESH_LOG.name)
    assert {r.status for r in current_status(log).collect()} == {"FAILED"}
    assert log.filter(F.col("error_message") == "no rollups today").count() > 0
    pp.run_eod_refresh(broken, ds.lines(spark, small_dir))
    assert all(r.differing_rows == 0 for r in pp.compare_with_rebuild(broken).collect())
