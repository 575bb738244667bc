"""Loading whole files, applying corrections and compacting the log, against plain recomputations.

Price lines, files and log rows in these tests are made up, unless they come from the table sets.
"""

from __future__ import annotations

import csv
import datetime
import io
import os
import tempfile
import zipfile
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from closingbell.operators import maintenance as mt
from closingbell.operators import returns as rt
from closingbell.operators import rollups as ru
from closingbell.operators.bars import BAR_COLUMNS, daily_bars, judge_files
from closingbell.plans import batch, loading
from closingbell.plans import datasets as ds
from closingbell.plans import pipeline as pp
from closingbell.session import scratch_path
from closingbell.sources import price_files as pf
from closingbell.sources import price_lines as pl
from closingbell.sources.store import DAILY, FILE_REPORTS, QUARANTINE, REFRESH_LOG, TableStore
from closingbell.sources.tables import InputTables
from tests.oracle import duck_rows


def _read_by_hand(path, content):
    """Header and records of a file by Python's own CSV reader; nothing for a file that can't be used."""
    try:
        if path.endswith(".zip"):
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                content = archive.read(archive.namelist()[0])
    except (zipfile.BadZipFile, zlib.error, EOFError, IndexError):
        return [], []
    records = [r for r in csv.reader(io.StringIO(content.decode("utf-8", "replace"), newline=""), skipinitialspace=True) if r]
    header = [name.strip().lower() for name in records[0]] if records else []
    return (header, records[1:]) if "symbol" in header else ([], [])


def test_landed_files_give_the_bars_of_their_records(spark, medium_dir):
    """The files' records, read by hand into line tables, give the same bars by the loading statement in DuckDB."""
    lines = {"bhav_legacy": (pf.LEGACY_FIELDS, []), "bhav_current": (pf.CURRENT_FIELDS, [])}
    files = InputTables(spark, medium_dir).raw_files.collect()
    for file in files:
        header, records = _read_by_hand(file.file_path, bytes(file.content))
        fields, rows = lines["bhav_legacy" if {"tottrdval", "prevclose"} & set(header) else "bhav_current"]
        for number, record in enumerate(records, 1):
            named = dict(zip(header, record))
            rows.append({"file_path": file.file_path, "line_no": number, "landed_at": file.landed_at} | {f: named.get(f) for f in fields})
    folder = tempfile.mkdtemp(prefix="landed-")
    for name, (fields, rows) in lines.items():
        schema = pa.schema([("file_path", pa.string()), ("line_no", pa.int64()), *[(f, pa.string()) for f in fields], ("landed_at", pa.timestamp("us"))])
        pq.write_table(pa.Table.from_pylist(rows, schema), os.path.join(folder, f"{name}.parquet"))
    columns, want = duck_rows(folder, loading.DAILY_BARS_SQL)
    got = batch.load_landed_files(spark, medium_dir).collect()
    shared = [c for c in columns if c != "file_name"]
    assert len(got) > 1_000 and {tuple(r[c] for c in shared) for r in got} == {
        tuple(v for c, v in zip(columns, row) if c != "file_name") for row in want}
    named = {(r["file_path"], r["line_no"]): (r["symbol"] or "").strip() for _, rows in lines.values() for r in rows}
    assert all(named[r.file_path, r.record_no] == r.symbol for r in got)


def test_a_file_report_is_stored_with_the_load(spark):
    store = TableStore(spark, scratch_path(spark, "reports"))
    name = "sec_bhavdata_full_01082024.csv"
    good = b"SYMBOL,SERIES,OPEN_PRICE,HIGH_PRICE,LOW_PRICE,CLOSE_PRICE\n\nABC,EQ,1,1,1,1\nDEF,EQ,1,,1,1\n"
    files = spark.createDataFrame([(f"a/{name}", datetime.datetime(2024, 8, 1), good), (f"b/{name}.zip", datetime.datetime(2024, 8, 2), b"PK")],
                                  pf.FILES_SCHEMA)
    report = {r.file_path: (r.bar_count, r.quarantined_count, r.problem) for r in pp.load_files(store, files, "one", datetime.datetime(2024, 8, 3)).collect()}
    assert report == {f"a/{name}": (1, 1, None), f"b/{name}.zip": (0, 0, "unreadable archive")}
    assert store.read(FILE_REPORTS.name).count() == 2 and store.read(QUARANTINE.name).first().reason == "high_price"
    bar = store.read(DAILY.name).first()
    assert (bar.symbol, bar.file_path, bar.line_no) == ("ABC", f"a/{name}", 1)


def test_one_faulty_kept_line_keeps_its_file_out(spark):
    names = [c.split()[0] for c in pl.CURRENT_RAW_SCHEMA.split(", ")]

    def line(file, number, symbol="ABC", series=" EQ", landed=1, **fields):
        prices = dict.fromkeys(("open_price", "high_price", "low_price", "close_price"), " 5.00")
        row = {"file_path": f"{file}/sec_bhavdata_full_01082024.csv", "line_no": number, "symbol": symbol, "series": series,
               "landed_at": datetime.datetime(2024, 8, landed)} | prices | fields
        return tuple(row.get(name) for name in names)

    rows = [line("good", 1), line("good", 2, "DEF", " BE", close_price=" 99999999999"), line("good", 3, "DEF"),  # not kept: no EQ line
            line("late", 1, landed=2, close_price=" 6.00"), line("late", 2, "X" * 21, landed=2), line("late", 3, "GHI", "SERIES", landed=2, low_price="-"),
            line("close", 1, close_price="12345678901.5"), line("sizes", 1, deliv_per="1000", ttl_trd_qnty="9" * 30, turnover_lacs="junk"),
            line("empty", 1, "")]
    raw = spark.createDataFrame(rows, pl.CURRENT_RAW_SCHEMA)
    lines = pl.all_lines(None, raw, oversized=True)
    files, faulty = judge_files(lines)
    found = {r.file_path.split("/")[0]: tuple(r)[2:] for r in files.collect()}
    assert found == {"good": ("loaded", 2, 0, []), "late": ("rejected", 3, 2, ["code", "low_price", "symbol"]),
                     "close": ("rejected", 1, 1, ["close_price"]), "sizes": ("rejected", 1, 1, ["delivery_percent", "total_traded_qty"]),
                     "empty": ("empty", 0, 0, [])}
    assert sorted(r.reason for r in faulty.collect()) == ["close_price", "code,low_price", "delivery_percent,total_traded_qty", "symbol"]
    store = TableStore(spark, scratch_path(spark, "whole"))
    assert pp.load_whole_files(store, lines, "one", datetime.datetime(2024, 8, 3)).count() == 5
    assert {(r.symbol, str(r.close_price)) for r in store.read(DAILY.name).collect()} == {("ABC", "5.00"), ("DEF", "5.00")}
    assert store.read(QUARANTINE.name).count() == 4


def _rows(table, date, key="symbol"):
    return {(r[key], r[date]): r.asDict() for r in table.collect()}


def test_corrections_change_exactly_the_rows_that_a_rebuild_changes(spark, small_dir):
    t = InputTables(spark, small_dir)
    with_all = daily_bars(pl.all_lines(t.legacy_lines, t.current_lines.unionByName(t.restated_lines))).checkpoint()
    without = ds.bars(spark, small_dir).checkpoint()
    want = {}
    for name, compute, date in (("weekly", ru.weekly_bars, "week_start_date"), ("monthly", ru.monthly_bars, "month_start_date"),
                                ("returns", rt.returns_history, "calculation_date")):
        before, after = _rows(compute(without), date), _rows(compute(with_all), date)
        for key in before.keys() | after.keys():
            old, new = before.get(key), after.get(key)
            if old != new:
                want[name, *key] = sorted(c for c in new if old[c] != new[c]) if old and new else None
    got = {(r.table_name, r.symbol, r.period_date): r.changed_columns for r in batch.correction_reach(spark, small_dir).collect()}
    assert got == want and {name for name, *_ in want} == {"weekly", "monthly", "returns"}


def test_tables_equal_a_rebuild_after_corrections(spark, small_dir):
    t = InputTables(spark, small_dir)
    store = TableStore(spark, scratch_path(spark, "corrections"))
    pp.run_eod_refresh(store, ds.lines(spark, small_dir))
    restated = pl.all_lines(None, t.restated_lines)
    assert pp.apply_corrections(store, restated, "late", datetime.datetime(2030, 1, 1)).count() > 0
    assert all(r.differing_rows == 0 for r in pp.compare_with_rebuild(store).collect())
    assert pp.apply_corrections(store, restated, "again", datetime.datetime(2030, 1, 2)).count() == 0
    whole = daily_bars(pl.all_lines(t.legacy_lines, t.current_lines.unionByName(t.restated_lines)))
    assert store.read(DAILY.name).select(*BAR_COLUMNS).exceptAll(whole).count() == 0


def test_compacting_keeps_each_dates_status_and_later_runs(spark, small_dir):
    log = InputTables(spark, small_dir).refresh_log
    tied = spark.createDataFrame([(datetime.date(2030, 1, 1), need, False, False, status, error, datetime.datetime(2030, 1, 2))
                                  for need, status, error in ((True, "FAILED", "a"), (False, "FAILED", "b"), (True, "COMPLETED", "z"))], log.schema)
    store = TableStore(spark, scratch_path(spark, "log"))
    for number, part in enumerate((log, tied, log.limit(5))):
        store.append_run(REFRESH_LOG.name, part, f"run {number}")
    before = store.read(REFRESH_LOG.name)
    late = tied.limit(1).withColumn("status", F.lit("PENDING"))

    def compact(rows):
        store.append_run(REFRESH_LOG.name, late, "meanwhile")  # as another job would, while this one works
        return mt.compacted_log(rows)

    store.compact_runs(REFRESH_LOG.name, compact)
    after = store.read(REFRESH_LOG.name)
    status = lambda table: Counter(map(tuple, mt.refresh_status(table).collect()))
    assert after.count() == after.select("trading_date").distinct().count() + 1 and after.filter("status = 'PENDING' and trading_date > '2029-01-01'").count() == 1
    assert status(after) == status(before.union(late))
    row = after.filter("trading_date > '2029-01-01' and status = 'FAILED'").first()
    assert (row.needs_weekly, row.error_message) == (True, "b")
    assert len(after.inputFiles()) <= 3
    store.compact_runs(REFRESH_LOG.name, mt.compacted_log)
    once = store.read(REFRESH_LOG.name).checkpoint()
    store.compact_runs(REFRESH_LOG.name, mt.compacted_log)
    assert once.exceptAll(store.read(REFRESH_LOG.name)).count() == 0


def test_a_rewrite_that_stops_halfway_leaves_the_table_as_it_was(spark):
    store = TableStore(spark, scratch_path(spark, "halfway"))
    store.replace("security", spark.createDataFrame([("ABC", "Name")], "symbol string, company_name string"))

    fail = F.udf(lambda s: 1 // (s != "F"), "int")
    broken = spark.createDataFrame([("A",), ("F",)], "symbol string").repartition(2).withColumn("x", fail("symbol"))
    try:
        store.replace("security", broken)
        raise AssertionError("the rewrite should have failed")
    except Exception as error:
        assert "ZeroDivisionError" in str(error)
    # A process that is killed can't even clean up: its files stay, but without the mark of completion.
    broken.limit(1).drop("x").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(store._next_version("security"))
    assert [tuple(r) for r in store.read("security").collect()] == [("ABC", "Name")]
    store.replace("security", store.read("security").withColumn("sector", F.lit("x")))
    assert store.read("security").first().sector == "x"
