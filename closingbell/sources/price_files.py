"""Read and write the exchange's daily price files.

The exchange publishes one CSV file per session, in one of two layouts; many
arrive zipped. Reading gives one row per record, every field as the text it
had in the file. Records end outside quotes only, so a quoted field may hold
commas, doubled quotes and line breaks.

Columns are found by their trimmed header name, whatever their order or
number. A header naming ``TOTTRDVAL`` or ``PREVCLOSE`` is of the legacy
layout, any other with ``SYMBOL`` of the current one. A file that gives
nothing (a damaged archive, an error page, an empty file) stops nothing: it is
listed with the reason.

Each file is read whole by one task, as daily files are a few megabytes.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.functions.dates import file_session_date
from closingbell.operators import bars as bar_ops
from closingbell.sources import price_lines as pl

# Header names that mark the legacy layout.
LEGACY_MARKERS = {"TOTTRDVAL", "PREVCLOSE"}
FILES_SCHEMA = "file_path string, landed_at timestamp_ntz, content binary"
# One field and what ends it. Spaces may stand before an opening quote.
_FIELD = re.compile(r'(?:\x20*+"([^"]*+(?:""[^"]*+)*+)"([^,\r\n]*+)|([^,\r\n]*+))(,|\r?\n|\r|\Z)')
_LINE_END = re.compile(r"\r?\n|\r")
# What makes a field need quotes.
_SPECIAL = re.compile(r'[,"\r\n]|^\x20')


def _raw_columns(schema: str) -> list[str]:
    names = [part.strip().split()[0] for part in schema.split(",")]
    return [n for n in names if n not in ("file_path", "line_no", "landed_at")]


LEGACY_FIELDS = _raw_columns(pl.LEGACY_RAW_SCHEMA)
CURRENT_FIELDS = _raw_columns(pl.CURRENT_RAW_SCHEMA)
FIELDS = list(dict.fromkeys(LEGACY_FIELDS + CURRENT_FIELDS))
RECORDS_SCHEMA = ("file_path string, landed_at timestamp_ntz, layout string, problem string, record_no bigint, line_no bigint, "
                  + ", ".join(f"{name} string" for name in FIELDS))


def landed_files(spark: SparkSession, folder: str, glob: str = "*.{csv,zip}") -> DataFrame:
    """The files anywhere under ``folder``, with their bytes; the modification time is the landing time."""
    return as_files(spark.read.format("binaryFile").option("pathGlobFilter", glob)
                    .option("recursiveFileLookup", "true").load(folder))


def as_files(scanned: DataFrame) -> DataFrame:
    """Rows of a binary file scan, batch or streaming, as ``FILES_SCHEMA``."""
    return scanned.select(F.col("path").alias("file_path"), F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
                          "content")


def split_records(text: str) -> Iterator[tuple[int, list[str]]]:
    """The records of a CSV text with the line on which each starts, counted from 1; blank lines are none."""
    if '"' not in text:  # without quotes, every line is a record and every comma ends a field
        yield from ((at, record.split(",")) for at, record in enumerate(_LINE_END.split(text), 1) if record.strip())
        return
    line, start, fields = 1, 1, []
    for field in _FIELD.finditer(text):
        quoted, rest, plain, end = field.groups()
        fields.append(plain if quoted is None else quoted.replace('""', '"') + rest)
        line += (quoted or "").count("\n")
        if end != ",":
            line += 1
            if len(fields) > 1 or fields[0].strip():
                yield start, fields
            start, fields = line, []


def _text(path: str, content: bytes) -> str:
    if path.lower().endswith(".zip"):
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            content = archive.read(archive.namelist()[0])
    return content.decode("utf-8", errors="replace").removeprefix("﻿")


def _read_file(path: str, content: bytes | None) -> tuple[str | None, str | None, list[int], dict[str, list]]:
    """Layout, problem, the line of each record and its fields by name of a file; either it has a problem or records."""
    try:
        records = split_records(_text(path, content or b""))
    except (zipfile.BadZipFile, zlib.error, OSError, EOFError, LookupError, RuntimeError, NotImplementedError):
        return None, "unreadable archive", [], {}
    header = [name.strip().upper() for name in next(records, (0, []))[1]]
    if "SYMBOL" not in header:
        return None, "no SYMBOL column" if header else "empty file", [], {}
    layout = pl.CURRENT if LEGACY_MARKERS.isdisjoint(header) else pl.LEGACY
    at = {name: header.index(name.upper()) for name in FIELDS if name.upper() in header}
    rows = list(records)
    values = {name: [fields[i] or None if i < len(fields) else None for _, fields in rows] for name, i in at.items()}
    return layout, None if rows else "no records", [line for line, _ in rows], values


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(batch.num_rows):
            path, landed, content = (column[at] for column in batch.columns)
            layout, problem, lines, values = _read_file(path.as_py(), content.as_py())
            lines = [1, *lines]
            same = lambda value, kind: pa.array([value] * len(lines), kind)
            yield pa.record_batch(
                [same(path.as_py(), pa.string()), same(landed.as_py(), pa.timestamp("us")), same(layout, pa.string()),
                 same(problem, pa.string()), pa.array(range(len(lines)), pa.int64()), pa.array(lines, pa.int64()),
                 *[pa.array([None, *values[name]], pa.string()) if name in values else same(None, pa.string()) for name in FIELDS]],
                names=["file_path", "landed_at", "layout", "problem", "record_no", "line_no", *FIELDS])


def file_records(files: DataFrame) -> DataFrame:
    """The records of every file, numbered from 1 after the header; number 0 stands for the file itself.

    ``problem`` says why a file gives no records. Empty fields are null, as
    are those whose column a file lacks or that a record ends before.
    """
    return files.select("file_path", "landed_at", "content").mapInArrow(_read_files, RECORDS_SCHEMA)


def _to_raw(records: DataFrame, layout: str, names: list[str]) -> DataFrame:
    own = records.filter((F.col("layout") == layout) & (F.col("record_no") > 0))
    return own.select("file_path", "line_no", *names, "landed_at")


def legacy_raw_lines(records: DataFrame) -> DataFrame:
    """Records of legacy-layout files, in the raw legacy line-table schema."""
    return _to_raw(records, pl.LEGACY, LEGACY_FIELDS)


def current_raw_lines(records: DataFrame) -> DataFrame:
    """Records of current-layout files, in the raw current line-table schema."""
    return _to_raw(records, pl.CURRENT, CURRENT_FIELDS)


def typed_lines(records: DataFrame) -> DataFrame:
    """Records of both layouts as typed price lines; ``records`` is read once for each."""
    return pl.all_lines(legacy_raw_lines(records), current_raw_lines(records))


def read_price_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """A folder of landed price files (CSV and zipped CSV) as (legacy raw lines, current raw lines)."""
    records = file_records(landed_files(spark, path))
    return legacy_raw_lines(records), current_raw_lines(records)


def file_report(records: DataFrame) -> DataFrame:
    """What each file gave: its records, bars and quarantined lines, or the problem that kept it from giving any.

    Bars are counted before a later delivery of the session can replace them.
    """
    files = records.groupBy("file_path", "layout", "problem").agg(F.max("record_no").alias("line_count"))
    kept = bar_ops.kept_lines(typed_lines(records))
    missing = bar_ops.missing_prices(kept)
    kept = kept.groupBy("file_path").agg(F.count_if(missing.isNull()).alias("bar_count"),
                                         F.count_if(missing.isNotNull()).alias("quarantined_count"))
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("bar_count", "quarantined_count")]
    return files.join(kept, "file_path", "left").select(
        "file_path", "layout", file_session_date(F.col("file_path")).alias("trading_date"), "line_count", *counts, "problem")


def _written(value: str | None) -> str:
    """A field as CSV text, quoted where it would not come back as it stands."""
    value = value or ""
    return '"' + value.replace('"', '""') + '"' if _SPECIAL.search(value) else value


def _write_file(folder: str, names: list[str]):
    from pyarrow import fs

    def write(lines: pa.Table) -> pa.Table:
        path = lines.column("file_path")[0].as_py()
        columns = [column.to_pylist() for column in lines.sort_by("line_no").select(names).columns]
        text = "".join(",".join(fields) + "\n" for fields in
                       [[name.upper() for name in names], *(map(_written, row) for row in zip(*columns))])
        content = text.encode()
        if path.lower().endswith(".zip"):
            packed = io.BytesIO()
            with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
                archive.writestr(path.rsplit("/", 1)[-1][:-len(".zip")], content)
            content = packed.getvalue()
        system, target = fs.FileSystem.from_uri(re.sub("^(?:file:)?/+", "file:///", f"{folder}/{path}"))
        system.create_dir(target.rsplit("/", 1)[0], recursive=True)
        with system.open_output_stream(target, compression=None) as out:
            out.write(content)
        return pa.table({"file_path": [path], "line_count": [lines.num_rows]})

    return write


def write_price_files(raw_lines: DataFrame, folder: str) -> DataFrame:
    """Write a raw line table as the daily files it came from, each at its ``file_path`` within ``folder``.

    Paths that end in ``.zip`` become archives with the CSV file as their only
    member. Returns the path and number of lines of each file, once all are
    written. A repeated task writes the same file again.
    """
    names = [c for c in raw_lines.columns if c not in ("file_path", "line_no", "landed_at")]
    return (raw_lines.groupBy("file_path").applyInArrow(_write_file(folder.rstrip("/"), names), "file_path string, line_count bigint")
            .checkpoint())
