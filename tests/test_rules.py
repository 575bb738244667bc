"""Hand-built cases for rules that no DuckDB statement restates.

Every input here is a handful of rows built by the test itself; prices,
symbols and profile payloads are made up for the test.
"""

from __future__ import annotations

import datetime
import json
import math
import statistics
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from closingbell.functions.dates import normalize_date, parse_date_param
from closingbell.functions.formatting import indian_grouped
from closingbell.operators import bars as bar_ops
from closingbell.operators import dimensions as dims
from closingbell.operators import returns as rt
from closingbell.sources import price_lines as pl
from closingbell.sources.json_export import json_documents

BAR_SCHEMA = "symbol string, trading_date date, close_price decimal(12,2)"


def _r4(x: float) -> Decimal:
    return Decimal(repr(x)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)


def _sessions(n: int, start=datetime.date(2023, 1, 2)):
    days, d = [], start
    while len(days) < n:
        if d.weekday() < 5:
            days.append(d)
        d += datetime.timedelta(days=1)
    return days


def _brute_volatility(closes: list[Decimal], n: int) -> list[Decimal | None]:
    """Sample deviation of the last n non-NULL daily log returns, annualised, per row."""
    logs = [None] + [math.log(float(c) / float(p)) if c > 0 and p > 0 else None
                     for p, c in zip(closes, closes[1:])]
    out, seen = [], []
    for x in logs:
        if x is None:
            out.append(None)
            continue
        seen.append(x)
        frame = seen[-n:]
        out.append(None if len(frame) < 2 else _r4(statistics.stdev(frame) * math.sqrt(252) * 100))
    return out


def test_rolling_volatility_matches_brute_force(spark):
    days = _sessions(300)
    # Made-up closes: a wobbling series with a zero close (no log return on that bar or the next),
    # and a flat series, whose volatility is exactly zero and whose Sharpe ratio is undefined.
    wobble = [Decimal(100) + Decimal((i * 37) % 23) - Decimal((i * 11) % 7) / 4 for i in range(300)]
    wobble[40] = Decimal(0)
    flat = [Decimal("55.55")] * 300
    rows = [("WOB", d, c) for d, c in zip(days, wobble)] + [("FLAT", d, c) for d, c in zip(days, flat)]
    bars = spark.createDataFrame(rows, BAR_SCHEMA)
    got = {(r.symbol, r.calculation_date): r for r in rt.returns_history(bars).collect()}
    for symbol, closes in (("WOB", wobble), ("FLAT", flat)):
        for name, n in rt.VOL_FRAMES.items():
            want = _brute_volatility(closes, n)
            have = [got[(symbol, d)][f"volatility_{name}"] for d in days]
            assert have == want, (symbol, name)
    assert all(got[("FLAT", d)].sharpe_ratio_1y is None for d in days)
    assert got[("FLAT", days[-1])].volatility_1y == Decimal("0.0000")
    assert got[("WOB", days[-1])].sharpe_ratio_1y is not None


def test_the_one_year_peak_needs_no_pass_over_the_year_for_every_bar(spark):
    # Made-up closes whose peaks enter and leave the last 252 bars.
    days, closes = _sessions(600), [Decimal((i * 7919) % 1009 + 1) for i in range(600)]
    closes[100], closes[400] = Decimal(5000), Decimal(4000)
    bars = spark.createDataFrame([("UPDOWN", d, c) for d, c in zip(days, closes)], BAR_SCHEMA)
    peaks = {r.calculation_date: r.peak for r in rt.trailing_peak(bars).collect()}
    assert [peaks[d] for d in days] == [max(closes[max(0, i - 251):i + 1]) for i in range(600)]
    plan = rt.returns_history(bars)._jdf.queryExecution().optimizedPlan().toString()
    assert "RowFrame, -251" not in plan


def test_returns_halfway_between_two_steps_round_away_from_zero(spark):
    # Made-up closes: moves of +-0.00005 percent, just below that, and one too large for its column.
    pairs = {"UP": ("20000.00", "20000.01"), "DOWN": ("20000.00", "19999.99"), "LESS": ("20000.01", "20000.02"), "HUGE": ("0.01", "9999999.99")}
    days = _sessions(2)
    bars = spark.createDataFrame([(s, d, Decimal(c)) for s, two in pairs.items() for d, c in zip(days, two)], BAR_SCHEMA)
    got = {r.symbol: r.return_1d for r in rt.returns_history(bars).collect() if r.calculation_date == days[1]}
    assert got == {"UP": Decimal("0.0001"), "DOWN": Decimal("-0.0001"), "LESS": Decimal("0.0000"), "HUGE": None}


def test_returns_since_a_date_equal_those_of_the_whole_history(spark):
    days = _sessions(300)
    rows = [(s, d, Decimal(100 + (i * step) % 17)) for s, step in (("ONE", 5), ("TWO", 3), ("LEFT", 7)) for i, d in enumerate(days)]
    bars = spark.createDataFrame(rows, BAR_SCHEMA)
    first = {"ONE": days[280], "TWO": days[10]}
    since = spark.createDataFrame(list(first.items()), "symbol string, _from date")
    want = [r for r in rt.returns_history(bars).collect() if r.symbol in first and r.calculation_date >= first[r.symbol]]
    assert sorted(rt.returns_history(bars, since=since).collect()) == sorted(want)


def test_year_to_date_base_is_the_first_close_of_the_year(spark):
    rows = [("A", datetime.date(2023, 12, 28), Decimal("100.00")),
            ("A", datetime.date(2023, 12, 29), Decimal("110.00")),
            ("A", datetime.date(2024, 1, 2), Decimal("120.00")),
            ("A", datetime.date(2024, 1, 3), Decimal("90.00")),
            ("A", datetime.date(2024, 3, 1), Decimal("150.00"))]
    got = {r.calculation_date: r.return_ytd
           for r in rt.returns_history(spark.createDataFrame(rows, BAR_SCHEMA)).collect()}
    assert got[datetime.date(2023, 12, 28)] is None
    assert got[datetime.date(2023, 12, 29)] == Decimal("10.0000")
    assert got[datetime.date(2024, 1, 2)] is None
    assert got[datetime.date(2024, 1, 3)] == Decimal("-25.0000")
    assert got[datetime.date(2024, 3, 1)] == Decimal("25.0000")


LEGACY_FILE = "archive/2024/JUL/cm31JUL2024bhav.csv.zip"
CURRENT_FILE = "landing/cm/2024/08/sec_bhavdata_full_01082024.csv"
RESTATED_FILE = "landing/cm/restated/r20240805/sec_bhavdata_full_01082024.csv"


def _legacy(line_no, symbol, series, close, open_="10", value="100499.9", landed="2024-07-31 19:00:00"):
    return (LEGACY_FILE, line_no, symbol, series, open_, "12", "9", close, close, "10", "1200.9",
            value, "31-JUL-2024", "7", "INE000000000", datetime.datetime.fromisoformat(landed))


def _current(path, line_no, symbol, series, close, landed):
    return (path, line_no, symbol, f" {series}", " 01-Aug-2024", " 10", " 10", " 12", " 9", f" {close}",
            f" {close}", " 500", " 1.25", " 4", " 250", " 50.00", datetime.datetime.fromisoformat(landed))


def test_line_choice_quarantine_and_restated_delivery(spark):
    legacy = spark.createDataFrame([
        _legacy(2, "DUP", "BE", "10.00"),
        _legacy(3, "DUP", "EQ", "10.50"),
        _legacy(4, "DUP", "EQ", "10.75"),      # the last EQ line of the file wins
        _legacy(4, "DUP", "EQ", "10.75"),      # an exact repeated line changes nothing
        _legacy(5, "BOND", "N1", "101.00", value="1,234.50"),  # no EQ line: the first line wins
        _legacy(6, "BOND", "N2", "102.00"),
        _legacy(7, "DASH", "EQ", "-"),         # no usable close: dropped before the choice
        _legacy(8, "NOOPEN", "EQ", "5.00", open_="N.A."),
        _legacy(9, "", "EQ", "5.00"),          # no symbol
    ], pl.LEGACY_RAW_SCHEMA)
    current = spark.createDataFrame([
        _current(CURRENT_FILE, 2, "LATE  ", "EQ", "20.00", "2024-08-01 19:00:00"),
        _current(RESTATED_FILE, 2, "LATE", "EQ", "21.00", "2024-08-05 09:00:00"),
    ], pl.CURRENT_RAW_SCHEMA)
    lines = pl.all_lines(legacy, current)
    bars = {(r.symbol, r.trading_date): r for r in bar_ops.daily_bars(lines).collect()}
    day = datetime.date(2024, 7, 31)
    assert bars[("DUP", day)].close_price == Decimal("10.75")
    assert bars[("DUP", day)].total_traded_qty == 1200
    # Rupees to lakhs rounds to 4 places first: 1.004999 -> 1.0050 -> 1.01.
    assert bars[("DUP", day)].turnover_lacs == Decimal("1.01")
    assert bars[("BOND", day)].code == "N1"
    assert bars[("BOND", day)].turnover_lacs is None
    assert ("DASH", day) not in bars and ("NOOPEN", day) not in bars
    late = bars[("LATE", datetime.date(2024, 8, 1))]
    assert late.close_price == Decimal("21.00") and late.file_name == "sec_bhavdata_full_01082024.csv"
    assert late.delivery_percent == Decimal("50.00") and late.turnover_lacs == Decimal("1.25")
    assert len(bars) == 3
    bad = bar_ops.quarantine_rows(lines).collect()
    assert [(r.symbol, r.reason) for r in bad] == [("NOOPEN", "open_price")]


def test_strict_import_rejects_unknown_series(spark):
    legacy = spark.createDataFrame([_legacy(2, "A", "EQ", "10.00"), _legacy(3, "B", "ZZ", "11.00")],
                                   pl.LEGACY_RAW_SCHEMA)
    series = spark.createDataFrame([("EQ", "Equity", None, True)],
                                   "code string, name string, description string, is_delivery_applicable boolean")
    imported, rejected = dims.import_bars_strict(pl.all_lines(legacy, None), series)
    assert [r.symbol for r in imported.collect()] == ["A"]
    assert [(r.symbol, r.series) for r in rejected.collect()] == [("B", "ZZ")]


PROFILE_SCHEMA = "symbol string, lookup_key string, fetched_at timestamp, http_status int, payload string"


def _profile(symbol, payload, day=1, status=200):
    return (symbol, f"{symbol}.NS", datetime.datetime(2025, 1, day), status, payload)


def test_enrichment_overwrites_only_candidates_with_fetched_fields(spark):
    security = spark.createDataFrame([
        ("A", "EQ", None, "Old Sector", "ACTIVE"),    # candidate: no name
        ("B", "EQ", "Known", "Known Sector", "ACTIVE"),  # not a candidate
        ("C.X", "EQ", "C Ltd", None, "ACTIVE"),      # candidate with a dot in its symbol
    ], "symbol string, code string, company_name string, sector string, status string")
    profiles = spark.createDataFrame([("A", "A Ltd", "New Sector"), ("B", "B Ltd", "Other"), ("C.X", None, "Gas")],
                                     "symbol string, company_name string, sector string")
    keys = {r.symbol: r.lookup_key for r in dims.enrichment_candidates(security).collect()}
    assert keys == {"A": "A.NS", "C.X": "C.X"}
    got = {r.symbol: (r.company_name, r.sector) for r in dims.enrich_securities(security, profiles).collect()}
    assert got == {"A": ("A Ltd", "New Sector"), "B": ("Known", "Known Sector"), "C.X": ("C Ltd", "Gas")}
    summary = dims.enrichment_summary(security, profiles).first()
    assert (summary.candidates, summary.updated) == (2, 2)


@pytest.mark.parametrize("value,text", [
    ("12345678.5", "1,23,45,678.50"), ("999.99", "999.99"), ("1000", "1,000.00"),
    ("100000", "1,00,000.00"), ("-1234567.005", "-12,34,567.01"), ("0", "0.00"),
])
def test_indian_digit_grouping(spark, value, text):
    df = spark.createDataFrame([(Decimal(value),)], "v decimal(18,3)")
    assert df.select(indian_grouped(F.col("v"), 2).alias("t")).first().t == text


def test_json_documents_keep_numbers_and_nulls(spark):
    df = spark.createDataFrame([(datetime.date(2025, 3, 31), Decimal("12.50"), 3, None, 1.5)],
                               "trading_date date, price decimal(12,2), n bigint, name string, x double")
    doc = json.loads(json_documents(df).first().document)
    assert doc == {"trading_date": "2025-03-31", "price": 12.5, "n": 3, "name": None, "x": 1.5}


@pytest.mark.parametrize("text,day", [
    ("2024-07-31", "2024-07-31"), ("31-07-2024", "2024-07-31"), ("31/07/2024", "2024-07-31"),
    ("2024/07/31", "2024-07-31"), (" 1-8-2024 ", "2024-08-01"), ("31.07.2024", None), ("", None), (None, None),
])
def test_date_spellings(spark, text, day):
    got = spark.createDataFrame([(text,)], "t string").select(normalize_date(F.col("t")).alias("d")).first().d
    assert (None if got is None else got.isoformat()) == day
    if day is not None:
        assert parse_date_param(text).isoformat() == day


def test_unreadable_date_parameter_is_refused():
    with pytest.raises(ValueError):
        parse_date_param("31.07.2024")


def test_quantities_beyond_their_type_give_null_not_an_error(spark):
    from closingbell.operators.rollups import exact_ratio_pct, period_measures

    bars = spark.sql("""select '2025-01-0' || n as day, 'EQ' code, 1.0 open_price, 1.0 high_price, 1.0 low_price,
        1.0 close_price, q total_traded_qty, 1.0 turnover_lacs, 1L no_of_trades, q delivery_qty
        from values (1, 9000000000000000000L), (2, 9000000000000000000L) as t(n, q)""")
    bars = bars.withColumn("trading_date", F.to_date("day"))
    row = bars.agg(*period_measures()).first()
    assert row.total_traded_qty is None and row.total_delivery_qty is None and row.total_trades == 2
    one = spark.range(1).select(exact_ratio_pct(F.lit(10 ** 17), F.lit(2 * 10 ** 17)).alias("p")).first()
    assert one.p == 50


def test_strict_import_adds_new_symbols_without_a_name(spark):
    known = spark.createDataFrame([("OLD", "EQ", "Old Ltd", "Steel", "ACTIVE")],
                                  "symbol string, code string, company_name string, sector string, status string")
    bars = spark.createDataFrame([("NEW", "BE", "2025-01-01"), ("NEW", "EQ", "2025-01-02"), ("OLD", "BE", "2025-01-02")],
                                 "symbol string, code string, trading_date string")
    rows = sorted(tuple(r) for r in dims.register_securities_strict(known, bars).collect())
    assert rows == [("NEW", "BE", None, None, "ACTIVE"), ("OLD", "EQ", "Old Ltd", "Steel", "ACTIVE")]


def test_sector_tiles_need_three_stocks_and_the_heatmap_four_sectors(spark):
    """Sectors, symbols and moves are made up; a move is the percent change from a previous close of 100."""
    from closingbell.operators import market as mk

    day = datetime.date(2024, 1, 2)
    moves = {"Banks": [1, 2, 6], "Cars": [-4, 0, 1], "Drugs": [3, 3, 3], "Energy": [-9, -1, 1], "Food": [8, 9], None: [20], "": [30, 30, 30]}
    stocks = [(f"{sector or 'X'}{i}", sector, move) for sector, own in moves.items() for i, move in enumerate(own)]

    def tiles(stocks):
        security = spark.createDataFrame([(symbol, "EQ", sector) for symbol, sector, _ in stocks], "symbol string, code string, sector string")
        bars = spark.createDataFrame([(symbol, day, Decimal(100 + move), Decimal(100)) for symbol, _, move in stocks],
                                     "symbol string, trading_date date, close_price decimal(12,2), prev_close decimal(12,2)")
        universe = mk.equity_universe(bars, security)
        sectors = mk.sector_heatmap(universe, security, F.lit(day))
        shown = mk.heatmap(sectors, mk.band_heatmap(universe, F.lit(day))).collect()
        return [tuple(r) for r in sectors.collect()], [(r.mode, r.tile) for r in shown], mk.leading_tiles(universe, security).first()

    sectors, shown, leading = tiles(list(dict(zip([s[0] for s in stocks], stocks)).values()))
    assert sectors == [(1, "Banks", 3, 3.0, "Banks2", 6.0, 1.0), (2, "Drugs", 3, 3.0, "Drugs0", 3.0, 3.0),
                       (3, "Cars", 3, -1.0, "Cars2", 1.0, -4.0), (4, "Energy", 3, -3.0, "Energy2", 1.0, -9.0)]
    assert shown == [("sector", name) for name in ("Banks", "Drugs", "Cars", "Energy")]
    assert (leading.heatmap_mode, leading.top_tile) == ("sector", "Banks")
    _, shown, leading = tiles([s for s in stocks if s[1] in ("Banks", "Cars", "Drugs", "Food")])
    assert shown and {mode for mode, _ in shown} == {"bucket"} and leading.heatmap_mode == "bucket"
