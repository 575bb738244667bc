"""Calendar windows and queue-pass weeks against plain loops over made-up series."""

from __future__ import annotations

import calendar
import datetime
import math
import random
import statistics
from decimal import ROUND_HALF_UP, Decimal

from closingbell.operators import rollups
from closingbell.operators import windowed_risk as wr

DAY = datetime.timedelta(1)


def _series():
    """Made-up closes: daily, thin (252 bars span years), with zeros, and around a leap day."""
    draw, out = random.Random(7), {}
    for symbol, start, count, gap in (("DAILY", datetime.date(2019, 6, 3), 800, 1), ("THIN", datetime.date(2018, 1, 5), 330, 9),
                                      ("LEAP", datetime.date(2020, 1, 1), 500, 2)):
        day, price, out[symbol] = start, 100.0, []
        for _ in range(count):
            price = max(1.0, price * draw.uniform(0.93, 1.075))
            close = 0 if symbol == "LEAP" and draw.random() < 0.02 else round(price, 2)
            out[symbol].append((day, Decimal(str(close)).quantize(Decimal("0.01"))))
            day += DAY * draw.randint(1, gap)
    return out


def _table(spark, series):
    return spark.createDataFrame([(s, d, c) for s, rows in series.items() for d, c in rows],
                                 "symbol string, trading_date date, close_price decimal(12,2)")


def _back(day, months):
    index = day.year * 12 + day.month - 1 - months
    year, month = index // 12, index % 12 + 1
    return day.replace(year=year, month=month, day=min(day.day, calendar.monthrange(year, month)[1]))


def _round(value, places=4):
    if value is None:
        return None
    return Decimal(value).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


def _pct(new, base):
    return None if not base else (new - base) / base * 100


def _moves(rows):
    return [math.log(float(c) / float(b)) if b and c else None for (_, b), (_, c) in zip([(None, None), *rows], rows)]


def _volatility(moves):
    moves = [m for m in moves if m is not None]
    return statistics.stdev(moves) * math.sqrt(252) * 100 if len(moves) > 1 else None


def _near(got, want):
    return (got is None) == (want is None) and (got is None or abs(float(got) - float(want)) < 1.01e-4)


def test_calendar_window_risk_equals_a_loop(spark):
    series = _series()
    got = {(r.symbol, r.calculation_date): r for r in wr.risk_history(_table(spark, series)).collect()}
    assert len(got) == sum(map(len, series.values()))
    for symbol, rows in series.items():
        moves = _moves(rows)
        for i, (day, close) in enumerate(rows):
            row, year = got[symbol, day], [(d, c) for d, c in rows[:i + 1] if d >= _back(day, 12)]
            starts = {"30d": day - 30 * DAY, "90d": day - 90 * DAY, "1y": _back(day, 12)}
            volatility = {f: _volatility([m for (d, _), m in zip(rows[:i + 1], moves) if d >= start]) for f, start in starts.items()}
            assert all(_near(row[f"volatility_{f}"], v) for f, v in volatility.items()), (symbol, day)
            peak, worst = Decimal(0), None
            for _, c in year:
                peak = max(peak, c)
                fall = _pct(c, peak)
                worst = fall if worst is None or fall is not None and fall < worst else worst
            assert row.max_drawdown_1y == _round(worst), (symbol, day)
            gain = _pct(close, rows[i - 252][1]) if i >= 252 else None
            sharpe = (float(gain) - 6.5) / volatility["1y"] if gain is not None and volatility["1y"] else None
            assert _near(row.sharpe_ratio_1y, sharpe)


def test_slim_window_equals_a_loop(spark):
    series = _series()
    got = {(r.symbol, r.calculation_date): r for r in wr.returns_slim_window(_table(spark, series)).collect()}
    cut_off = 0
    for symbol, rows in series.items():
        moves = _moves(rows)
        for i, (day, close) in enumerate(rows):
            row, first = got[symbol, day], next(j for j, (d, _) in enumerate(rows) if d >= _back(day, 15))
            for h, n in (("3m", 63), ("6m", 126), ("9m", 190), ("1y", 252)):
                value = _round(_pct(close, rows[i - n][1])) if i >= n else None
                assert row[f"return_{h}"] == value and row[f"cut_return_{h}"] == (value if i - n >= first else None)
                cut_off += value is not None and i - n < first
            for f, n in (("30d", 30), ("90d", 90), ("1y", 252)):
                for prefix, start in (("", 0), ("cut_", first + 1)):
                    frame = [m for m in moves[start:i + 1] if m is not None][-n:]
                    want = _volatility(frame) if moves[i] is not None else None
                    assert _near(row[f"{prefix}volatility_{f}"], want), (symbol, day, prefix, f)
    assert cut_off > 100


def _queue_pass(bars):
    """The pass as a loop over weeks: {(symbol, year, week): [close, days, link]}."""
    stored, monday = {}, lambda d: d - DAY * d.weekday()
    for week in sorted({monday(d) for _, d, _ in bars}):
        written = {}
        for symbol, day, close in sorted(b for b in bars if monday(b[1]) == week):
            written.setdefault((symbol, day.year, week.isocalendar().week), []).append(close)
        for key, closes in written.items():
            stored[key] = [closes[-1], len(closes), stored.get(key, [0, 0, None])[2]]
        for (symbol, year, number), row in stored.items():
            if monday(datetime.date(year, 1, 1) + 7 * DAY * (number - 1)) == week:
                before = [(symbol, year, number - 1)] if number > 1 else [(symbol, year - 1, 53), (symbol, year - 1, 52)]
                row[2] = next((stored[key][0] for key in before if key in stored), row[2])
    return stored


def test_queue_pass_equals_a_loop_over_weeks(spark):
    draw, bars = random.Random(9), []
    for symbol, share in (("FULL", 1.0), ("SOME", 0.25)):
        for n in range(365 * 8):  # 2020 to 2027: every week day opens a year
            day = datetime.date(2020, 1, 1) + n * DAY
            if (day.weekday() < 5 or draw.random() < 0.05) and draw.random() < share and not datetime.date(2024, 5, 1) < day < datetime.date(2024, 6, 1):
                bars.append((symbol, day, Decimal(draw.randint(100, 999))))
    rows = [(s, d, "EQ", c, c, c, c, 10, Decimal(1), 1, None) for s, d, c in bars]
    table = spark.createDataFrame(rows, "symbol string, trading_date date, code string, open_price decimal(12,2), high_price decimal(12,2), "
                                  "low_price decimal(12,2), close_price decimal(12,2), total_traded_qty long, turnover_lacs decimal(18,2), "
                                  "no_of_trades int, delivery_qty long")
    got = {(r.symbol, r.year, r.week_number): [r.close_price, r.no_of_trading_days, r.prev_week_close]
           for r in rollups.weekly_bars_queue_pass(table).collect()}
    assert got == _queue_pass(bars)
    linked = {year: sum(row[2] is not None for (s, y, _), row in got.items() if y == year and s == "FULL") for year in range(2020, 2028)}
    assert linked[2024] > 40 and linked[2025] > 50  # start on Monday and Wednesday
    assert max(linked[2021], linked[2022], linked[2023], linked[2027]) <= 1  # start on Friday to Sunday


def test_queue_pass_reads_the_bars_once(spark, tmp_path):
    columns = {"code": "'EQ'", "open_price": "price", "high_price": "price", "low_price": "price", "close_price": "price",
               "total_traded_qty": "1L", "turnover_lacs": "price", "no_of_trades": "1", "delivery_qty": "1L"}
    days = spark.range(60).selectExpr("'ONE' AS symbol", "date_add(date'2024-01-01', int(id)) AS trading_date", "CAST(id + 1 AS decimal(12,2)) AS price")
    days.selectExpr("symbol", "trading_date", *[f"{value} AS {name}" for name, value in columns.items()]).write.parquet(str(tmp_path / "bars"))
    weeks = rollups.weekly_bars_queue_pass(spark.read.parquet(str(tmp_path / "bars")))
    assert weeks.count() == 9 and not weeks.inputFiles()  # all that follows starts from the weeks


def test_bars_by_symbol_use_all_partitions(spark):
    """Small partitions stay apart, as the windows over them need far more memory than their bytes."""
    spread = rollups.by_symbol(spark.range(1000).selectExpr("string(id) AS symbol"))
    assert spread.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions")) > 1
