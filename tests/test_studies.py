"""Series periods, the screen's back-test and market betas against loops over the small table set."""

from __future__ import annotations

import datetime
import math
import statistics
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from closingbell.plans import analytics
from closingbell.plans import datasets as ds


def test_series_periods_equal_a_loop(spark, medium_dir):
    runs, bars = [], ds.bars(spark, medium_dir).select("symbol", "trading_date", "code").collect()
    for symbol, day, code in sorted(map(tuple, bars)):
        if runs and runs[-1][0] == symbol and runs[-1][3] == code:
            runs[-1][5] += 1
            continue
        before = runs[-1] if runs and runs[-1][0] == symbol else None
        if before:
            before[2] = day - datetime.timedelta(1)
        runs.append([symbol, day, None, code, before and before[3], 1])
    assert sorted(map(tuple, analytics.series_periods(spark, medium_dir).collect())) == sorted(map(tuple, runs))
    assert any(run[4] for run in runs)


def test_screen_backtest_equals_a_loop(spark, medium_dir):
    equities = {r.symbol for r in ds.securities(spark, medium_dir).filter("code = 'EQ'").collect()}
    history, sessions = defaultdict(list), defaultdict(list)
    for row in analytics.returns_history(spark, medium_dir).select("symbol", "calculation_date", "current_price", "return_1w").collect():
        history[row.symbol].append(row[1:])
    for symbol, rows in history.items():
        rows.sort()
        for i, (day, price, gain) in enumerate(rows):
            if symbol in equities and price > 10 and gain is not None:
                sessions[day].append((-gain, symbol, rows[i + 5][2] if i + 5 < len(rows) else None))
    mean = lambda rows: (lambda known: sum(map(Fraction, known)) / len(known) if known else None)([r[2] for r in rows if r[2] is not None])
    exact = lambda x: None if x is None else (Decimal(x.numerator) / Decimal(x.denominator)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    want = {}
    for day, rows in sessions.items():
        picks, market = mean(sorted(rows, key=lambda r: r[:2])[:5]), mean(rows)
        want[day] = (len(rows), min(5, len(rows)), exact(picks), exact(market), None if picks is None or market is None else exact(picks - market))
    got = {r[0]: tuple(r)[1:] for r in analytics.screen_backtest(spark, medium_dir).collect()}
    assert got == want and len(want) > 1_000


def test_market_betas_equal_a_loop(spark, medium_dir):
    equities = {r.symbol for r in ds.securities(spark, medium_dir).filter("code = 'EQ'").collect()}
    moves, ends, market = defaultdict(dict), {}, defaultdict(list)
    for row in ds.bars(spark, medium_dir).select("symbol", "trading_date", "close_price", "prev_close").collect():
        month = row.trading_date.replace(day=1)
        ends[month] = max(ends.get(month, row.trading_date), row.trading_date)
        if row.symbol in equities and row.prev_close and row.prev_close > 0:
            moves[row.symbol][row.trading_date] = float((row.close_price - row.prev_close) / row.prev_close * 100)
            market[row.trading_date].append(moves[row.symbol][row.trading_date])
    market = {day: statistics.fmean(own) for day, own in market.items()}
    got = {(r.as_of, r.symbol): r for r in analytics.market_betas(spark, medium_dir).collect()}
    count = 0
    for as_of in ends.values():
        start = as_of.replace(year=as_of.year - 1, day=28 if (as_of.month, as_of.day) == (2, 29) else as_of.day)
        for symbol, own in moves.items():
            if as_of not in own:
                continue
            days, row, count = [d for d in own if start <= d <= as_of], got[as_of, symbol], count + 1
            r, m = [own[d] for d in days], [market[d] for d in days]
            assert row.session_count == len(days)
            assert (row.beta is None) == (len(set(m)) == 1) and (row.correlation is None) == (len(set(m)) == 1 or len(set(r)) == 1)
            if row.correlation is not None:
                assert math.isclose(row.correlation, statistics.correlation(r, m), rel_tol=1e-8, abs_tol=1e-9)
                assert math.isclose(row.beta, statistics.covariance(r, m) / statistics.variance(m), rel_tol=1e-8, abs_tol=1e-9)
    assert count == len(got) > 300
