"""Upkeep and refresh-queue jobs against their DuckDB restatements, plus hand-made cases."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from closingbell.operators import maintenance as mt
from closingbell.plans import upkeep
from closingbell.plans import upkeep_sql as sql
from tests.oracle import assert_same_rows

CASES = ["freshness", "apply_retention", "delete_securities", "pending_dates", "ingest_report",
         "refresh_status", "affected_periods", "table_counts"]


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, medium_dir, name):
    assert_same_rows(getattr(upkeep, name)(spark, medium_dir), medium_dir, getattr(sql, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(getattr(upkeep, name)(spark, odd_dir), odd_dir, getattr(sql, name.upper() + "_SQL"))


def test_retention_cutoff_on_leap_day(spark):
    df = spark.createDataFrame([(datetime.date(2028, 2, 29),)], "d date")
    got = df.select(mt.retention_cutoff(F.col("d"), 3).alias("c")).first().c
    assert got == datetime.date(2025, 2, 28)


def test_pending_dates_empty_store_and_future_start(spark):
    empty = spark.createDataFrame([], "symbol string, trading_date date")
    rows = mt.pending_dates(empty, F.lit("2024-01-03").cast("date")).collect()
    assert [r.pending_date for r in rows] == [datetime.date(2024, 1, 1), datetime.date(2024, 1, 2),
                                             datetime.date(2024, 1, 3)]
    later = spark.createDataFrame([("A", datetime.date(2024, 5, 1))], "symbol string, trading_date date")
    assert mt.pending_dates(later, F.lit("2024-04-01").cast("date")).count() == 0


def test_refresh_status_tie_goes_to_status_sorting_last(spark):
    ts = datetime.datetime(2024, 1, 1, 20, 0)
    log = spark.createDataFrame(
        [(datetime.date(2024, 1, 1), "COMPLETED", ts), (datetime.date(2024, 1, 1), "PENDING", ts)],
        "trading_date date, status string, logged_at timestamp")
    rows = mt.refresh_status(log).collect()
    assert [(r.status, r.date_count) for r in rows] == [("PENDING", 1)]
