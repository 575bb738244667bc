"""Rollup, returns, market and reporting jobs against their DuckDB restatements."""

from __future__ import annotations

import pytest

from closingbell.plans import analytics
from closingbell.plans import analytics_sql as sql
from tests.oracle import assert_same_rows

CASES = [
    "weekly_bars", "weekly_bars_calendar", "monthly_bars", "monthly_volatility_carry_in",
    "returns_history", "returns_slim", "returns_snapshot", "latest_returns", "returns_coverage", "breakout_count",
    "breakout_count_high", "top_weekly", "trading_day_count", "highlights", "top_movers",
    "refresh_returns", "returns_performance", "market_breadth_history", "market_breadth",
    "sector_heatmap", "band_heatmap", "heatmap", "market_trend", "market_trend_earliest",
    "distribution_candles", "return_percentiles", "most_traded", "equity_latest",
    "weekly_performance", "monthly_performance", "ticker_tape",
]


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, medium_dir, name):
    statement = getattr(sql, name.upper() + "_SQL")
    assert_same_rows(getattr(analytics, name)(spark, medium_dir), medium_dir, statement)


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    statement = getattr(sql, name.upper() + "_SQL")
    assert_same_rows(getattr(analytics, name)(spark, odd_dir), odd_dir, statement)


def test_exported_documents_round_trip(spark, small_dir):
    import json

    docs = [json.loads(r.document) for r in analytics.export_json(spark, small_dir).collect()]
    rows = analytics.market_breadth_history(spark, small_dir).orderBy("trading_date").collect()
    assert len(docs) == len(rows) > 0
    for doc, row in zip(docs, rows):
        want = row.asDict()
        want["trading_date"] = want["trading_date"].isoformat()
        assert doc == want
