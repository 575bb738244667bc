"""Audits and long-term series on a few rows made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from closingbell.operators import audits, long_term
from closingbell.plans import analytics, loading

PRICES = ["prev_close", "open_price", "high_price", "low_price", "close_price"]
BARS = "symbol string, trading_date date, " + ", ".join(f"{p} decimal(12,2)" for p in PRICES)


def _day(n: int) -> datetime.date:
    return datetime.date(2024, 1, n)


def _bars(spark, rows):
    """Bars of (symbol, day, previous close, close), with all other prices at the close."""
    price = lambda x: None if x is None else Decimal(str(x))
    return spark.createDataFrame([(s, _day(d), price(before), *[price(close)] * 4) for s, d, before, close in rows], BARS)


def test_prices_before_a_split_are_adjusted(spark):
    rows = [("A", 1, None, 100), ("A", 2, 100, 120), ("A", 3, 60, 66), ("A", 4, 66, 0), ("A", 5, 7, 8), ("B", 1, 5, 5)]
    found = {(r.symbol, r.trading_date.day): (r.adjustment, r.adj_close, r.adj_open)
             for r in long_term.adjusted_bars(_bars(spark, rows)).collect()}
    # The file of day 3 halves the close of day 2; a zero close on day 4 gives no step.
    assert found == {("A", 1): (0.5, 50.0, 50.0), ("A", 2): (0.5, 60.0, 60.0), ("A", 3): (1.0, 66.0, 66.0),
                     ("A", 4): (1.0, 0.0, 0.0), ("A", 5): (1.0, 8.0, 8.0), ("B", 1): (1.0, 5.0, 5.0)}


def test_sector_index_follows_the_mean_move(spark):
    rows = [("A", 1, 100, 110), ("B", 1, 100, 130), ("A", 2, 110, 55), ("A", 3, 55, 0), ("A", 4, 10, 20), ("C", 1, 1, 2)]
    security = spark.createDataFrame([("A", "Steel"), ("B", "Steel"), ("C", ""), ("D", None)], "symbol string, sector string")
    found = long_term.sector_indices(_bars(spark, rows), security).orderBy("trading_date").collect()
    assert [(r.sector, r.stock_count, r.avg_return, r.drawdown) for r in found] == [
        ("Steel", 2, 20.0, 0.0), ("Steel", 1, -50.0, -50.0), ("Steel", 1, -100.0, -100.0), ("Steel", 1, 100.0, -100.0)]
    assert [r.index_level for r in found] == pytest.approx([120, 60, 0, 0])


def test_each_delivery_is_compared_with_the_one_before(spark):
    fields = [c for c in audits.COMPARED_FIELDS if c not in ("close_price", "delivery_qty")]
    lines = spark.createDataFrame(
        [("f1", 1, "A", 10, 5, 1), ("f3", 1, "A", 12, 5, 3), ("f2", 1, "A", 10, None, 2), ("f1", 2, "B", 7, 7, 1)],
        "file_path string, line_no long, symbol string, close_price int, delivery_qty long, landed int")
    lines = lines.select("*", F.lit("EQ").alias("series"), F.lit(_day(1)).alias("trading_date"),
                         F.timestamp_seconds("landed").alias("landed_at"), *[F.lit(1).alias(c) for c in fields])
    found = {tuple(r) for r in audits.restatement_changes(lines).collect()}
    assert found == {("A", _day(1), "f2", "delivery_qty", Decimal(5), None),
                     ("A", _day(1), "f3", "close_price", Decimal(10), Decimal(12)),
                     ("A", _day(1), "f3", "delivery_qty", None, Decimal(5))}


def test_values_that_break_rules_are_counted(spark):
    bars = spark.createDataFrame([("A", "EQ", "f"), ("A", "LONGER", "f"), ("a", "EQ", "f" * 101), ("a", None, "f")],
                                 "symbol string, code string, file_name string")
    security = spark.createDataFrame([("A", "EQ ", None, "é" * 100, "Active")],
                                     "symbol string, code string, company_name string, sector string, status string")
    series = spark.createDataFrame([("EQ", "n" * 51)], "code string, name string")
    assert {tuple(r) for r in audits.rule_violations(bars, security, series).collect()} == {
        ("daily", "code", "length", "LONGER", 1), ("daily", "code", "reference", "LONGER", 1),
        ("daily", "symbol", "reference", "a", 2), ("daily", "file_name", "length", "f" * 101, 1),
        ("security", "code", "reference", "EQ ", 1), ("security", "status", "status", "Active", 1),
        ("series", "name", "length", "n" * 51, 1)}


def test_jobs_keep_the_daily_ratio_and_run_on_odd_rows(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        adjusted = analytics.adjusted_bars(spark, folder)
        assert adjusted.count() == loading.load_daily_bars(spark, folder).count()
        assert analytics.sector_indices(spark, folder).filter("drawdown > 0 or index_level < 0").count() == 0
        assert loading.restatement_changes(spark, folder).filter("old_value <=> new_value").count() == 0
        keys = ["table_name", "column_name", "rule", "value"]
        assert loading.rule_violations(spark, folder).groupBy(*keys).count().filter("count > 1").count() == 0
