"""Round trip: landed line tables written as daily files and read back.

The test writes a few of the small table set's files as real CSV files
(legacy ones zipped), each line at its own line number and each file
stamped with its landing time, then reads the folder with the file source.
A corrupt archive and a file of an unknown layout are made up for the test
and must be skipped.
"""

from __future__ import annotations

import csv
import datetime
import io
import os
import tempfile
import zipfile

from closingbell.sources import price_files as pf
from closingbell.sources import price_lines as pl
from closingbell.sources.tables import CURRENT_LINES, LEGACY_LINES, read_table

LEGACY_HEADER = ["SYMBOL", "SERIES", "OPEN", "HIGH", "LOW", "CLOSE", "LAST", "PREVCLOSE", "TOTTRDQTY",
                 "TOTTRDVAL", "TIMESTAMP", "TOTALTRADES", "ISIN"]
CURRENT_HEADER = ["SYMBOL", " SERIES", " DATE1", " PREV_CLOSE", " OPEN_PRICE", " HIGH_PRICE", " LOW_PRICE",
                  " LAST_PRICE", " CLOSE_PRICE", " AVG_PRICE", " TTL_TRD_QNTY", " TURNOVER_LACS",
                  " NO_OF_TRADES", " DELIV_QTY", " DELIV_PER"]


def _csv_text(header, rows_by_line, names, header_names):
    """A file with the header on line 1 and each row on its own line number; gaps stay blank."""
    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator="\n")
    writer.writerow(header)
    last = max(rows_by_line)
    for line_no in range(2, last + 1):
        row = rows_by_line.get(line_no)
        if row is None:
            buf.write("\n")
            continue
        by_name = dict(zip(names, row))
        writer.writerow([by_name.get(h.strip().lower(), "") or "" for h in header_names])
    return buf.getvalue()


def _pick(spark, data_dir, table, n_files):
    df = read_table(spark, data_dir, table)
    files = sorted(r.file_path for r in df.select("file_path").distinct().collect())[:n_files]
    return [r for r in df.filter(df.file_path.isin(files)).collect()], files


def _norm(value):
    return None if value is None or value == "" else value


LAYOUTS = ((LEGACY_LINES, LEGACY_HEADER, pf.LEGACY_FIELDS, True),
           (CURRENT_LINES, CURRENT_HEADER, pf.CURRENT_FIELDS, False))


def land_files(spark, small_dir, root, first, count):
    """Write files ``first`` .. ``first + count - 1`` of each line table under ``root``; return their rows."""
    expected = set()
    for table, header, fields, zipped in LAYOUTS:
        rows, files = _pick(spark, small_dir, table, first + count)
        for path in files[first:]:
            mine = {r.line_no: r for r in rows if r.file_path == path}
            landed = max(r.landed_at for r in mine.values())
            text = _csv_text(header, {k: [getattr(r, f) for f in fields] for k, r in mine.items()},
                             fields, header)
            target = os.path.join(root, path)
            os.makedirs(os.path.dirname(target), exist_ok=True)
            if zipped:
                with zipfile.ZipFile(target, "w") as archive:
                    archive.writestr(os.path.basename(path)[: -len(".zip")], text)
            else:
                with open(target, "w", encoding="utf-8") as handle:
                    handle.write(text)
            stamp = landed.replace(tzinfo=datetime.timezone.utc).timestamp()
            os.utime(target, (stamp, stamp))
            for r in mine.values():
                expected.add((table, os.path.basename(path), r.line_no,
                               tuple(_norm(getattr(r, f)) for f in fields), landed))
    return expected


def test_files_round_trip(spark, small_dir):
    root = tempfile.mkdtemp(prefix="price-files-")
    expected = land_files(spark, small_dir, root, 0, 3)
    with open(os.path.join(root, "broken.csv.zip"), "wb") as handle:
        handle.write(b"not a zip archive")
    with open(os.path.join(root, "notes.csv"), "w") as handle:
        handle.write("WHAT,EVER\n1,2\n")

    legacy, current = pf.read_price_files(spark, root)
    got = set()
    for table, df, fields in ((LEGACY_LINES, legacy, pf.LEGACY_FIELDS), (CURRENT_LINES, current, pf.CURRENT_FIELDS)):
        assert df.schema.simpleString() == spark.createDataFrame(
            [], getattr(pl, "LEGACY_RAW_SCHEMA" if table == LEGACY_LINES else "CURRENT_RAW_SCHEMA")
        ).schema.simpleString()
        for r in df.collect():
            got.add((table, os.path.basename(r.file_path), r.line_no,
                     tuple(_norm(getattr(r, f)) for f in fields), r.landed_at))
    missing, extra = sorted(expected - got, key=str), sorted(got - expected, key=str)
    assert not missing and not extra, (missing[:2], extra[:2], len(missing), len(extra))


def test_files_feed_the_typed_lines(spark, small_dir):
    root = tempfile.mkdtemp(prefix="price-files-")
    target = os.path.join(root, "landing/cm/2024/08/sec_bhavdata_full_01082024.csv")
    os.makedirs(os.path.dirname(target))
    # A made-up current-layout file with a byte-order mark, a padded symbol and a quoted value.
    with open(target, "w", encoding="utf-8") as handle:
        handle.write("﻿SYMBOL, SERIES, DATE1, PREV_CLOSE, OPEN_PRICE, HIGH_PRICE, LOW_PRICE, LAST_PRICE, "
                     "CLOSE_PRICE, AVG_PRICE, TTL_TRD_QNTY, TURNOVER_LACS, NO_OF_TRADES, DELIV_QTY, DELIV_PER\n"
                     "ABC  , EQ, 01-Aug-2024, 10.00, 10.50, 11.00, 10.00, 10.90, 10.95, 10.7, 1200.9,"
                     "\"1,234.50\", 33, -, -\n")
    legacy, current = pf.read_price_files(spark, root)
    assert legacy.count() == 0
    row = pl.all_lines(None, current).first()
    assert (row.symbol, row.series, str(row.trading_date), str(row.close_price)) == ("ABC", "EQ", "2024-08-01", "10.95")
    assert row.total_traded_qty == 1200 and row.turnover_lacs is None and row.delivery_qty is None
    assert row.line_no == 2


def test_file_stream_resumes_with_new_files_only(spark, small_dir):
    from closingbell.operators.bars import BAR_COLUMNS
    from closingbell.plans.loading import load_daily_bars_from_files
    from closingbell.session import scratch_path
    from closingbell.sources.store import DAILY, TableStore
    from closingbell.streaming.daily_bars import start_daily_file_stream

    landing = tempfile.mkdtemp(prefix="landing-")
    store_root, checkpoint = scratch_path(spark, "file-stream-store"), scratch_path(spark, "file-stream-ckpt")
    for first in (0, 2):
        land_files(spark, small_dir, landing, first, 2)
        start_daily_file_stream(spark, landing, store_root, checkpoint, max_files_per_trigger=1).awaitTermination()
        stored = TableStore(spark, store_root).read(DAILY.name).select(*BAR_COLUMNS)
        want = load_daily_bars_from_files(spark, landing).select(*BAR_COLUMNS)
        assert want.count() > 0
        assert stored.exceptAll(want).count() == 0 and want.exceptAll(stored).count() == 0
    log = spark.read.parquet(TableStore(spark, store_root).path("refresh_log"))
    assert log.select("run_id").distinct().count() >= 2


def test_a_file_of_many_columns_loses_none(spark):
    """The wide file and its quoted fields are made up for the test."""
    extra = ",".join(f"X{i}" for i in range(40))
    text = f'{extra},"SYMBOL",PREVCLOSE,CLOSE\n{extra.lower()},"A""B, C",,12.5\n'
    files = _files(spark, {"f.csv": text.encode(), "broken.zip": b"no archive"})
    records = pf.file_records(files)
    assert [(r.symbol, r.prevclose, r.close, r.line_no) for r in pf.legacy_raw_lines(records).collect()] == [('A"B, C', None, "12.5", 2)]
    assert [r.file_path for r in records.filter("problem is not null").collect()] == ["broken.zip"]


def _files(spark, contents):
    landed = datetime.datetime(2024, 8, 2)
    return spark.createDataFrame([(path, landed, content) for path, content in contents.items()], pf.FILES_SCHEMA)


def _zipped(*members, damage=None):
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members:
            archive.writestr(name, text)
    content = bytearray(packed.getvalue())
    if damage:
        content[damage] ^= 255
    return bytes(content)


def test_records_end_outside_quotes_only():
    text = 'A,B\r\n"x ""y"",\r\nz" ,2\n\n  \n  "p, q", r\nlone "quote",\n,\nlast'
    assert list(pf.split_records(text)) == [
        (1, ["A", "B"]), (2, ['x "y",\r\nz ', "2"]), (6, ["p, q", " r"]), (7, ['lone "quote"', ""]), (8, ["", ""]), (9, ["last"])]
    assert list(pf.split_records("")) == [] and list(pf.split_records('"open\na,b')) == [(1, ['"open']), (2, ["a", "b"])]


def test_files_that_give_nothing_are_reported_and_stop_nothing(spark):
    """Every file here is made up for the test, the damaged ones too."""
    good = "CLOSE_PRICE, SERIES, SYMBOL, OPEN_PRICE, HIGH_PRICE, LOW_PRICE\n5, EQ, ABC, 4, 6, 3\n7, EQ, DEF, -, 7, 7\n, EQ, GHI\n"
    old = 'REMARKS,SYMBOL,SERIES,CLOSE,OPEN,HIGH,LOW,PREVCLOSE,\n"a, ""b""\nc",JKL,EQ,1,1,1,1,1,\n'
    name = "sec_bhavdata_full_01082024.csv"
    contents = {f"a/{name}": good.encode(), "b/cm31JUL2024bhav.csv.zip": _zipped(("x.csv", old), ("y.csv", good)),
                f"c/{name}": b"", f"d/{name}": b"<html>\nSYMBOL</html>", f"e/{name}.zip": _zipped(("x", good * 40), damage=70),
                f"f/{name}.zip": _zipped(("x", good))[:-30], f"g/{name}.zip": _zipped(), f"h/{name}": b"SYMBOL,SERIES\n", f"i/{name}": b"\xffSYMBOL\n"}
    report = {r.file_path[0]: r for r in pf.file_report(pf.file_records(_files(spark, contents))).collect()}
    assert tuple(report["a"])[1:] == ("current", datetime.date(2024, 8, 1), 3, 1, 1, None)
    assert tuple(report["b"])[1:] == ("legacy", datetime.date(2024, 7, 31), 1, 1, 0, None)
    assert {k: r.problem for k, r in report.items() if k > "b"} == {
        "c": "empty file", "d": "no SYMBOL column", "e": "unreadable archive", "f": "unreadable archive", "g": "unreadable archive",
        "h": "no records", "i": "no SYMBOL column"}


def test_written_files_come_back_as_they_stood(spark):
    from closingbell.session import scratch_path

    odd = ['A,"B"', " padded", 'line\r\nbreak "', "", None, "é 漢", "'", "x\ny"]  # made up
    rows = [(f"{i % 2}/sec_bhavdata_full_0{1 + i % 2}082024.csv{'.zip' * (i % 2)}", i, f"S{i}", value) for i, value in enumerate(odd)]
    folder = scratch_path(spark, "price-files")
    written = pf.write_price_files(spark.createDataFrame(rows, "file_path string, line_no bigint, symbol string, series string"), folder)
    assert sorted(r.line_count for r in written.collect()) == [4, 4]
    legacy, current = pf.read_price_files(spark, folder)
    assert legacy.count() == 0 and sorted((r.symbol, r.series) for r in current.collect()) == [(s, v or None) for _, _, s, v in rows]


def test_records_without_quotes_are_split_as_those_with_them():
    text = "A,B,C\r\n1, 2,\n\n  \n,,\r3,4"
    plain = list(pf.split_records(text))
    assert plain == [(1, ["A", "B", "C"]), (2, ["1", " 2", ""]), (5, ["", "", ""]), (6, ["3", "4"])]
    assert list(pf.split_records(text + '\n"q"')) == [*plain, (7, ["q"])]
