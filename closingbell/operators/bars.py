"""From price lines to one clean daily bar per symbol and session.

A daily file can list a symbol several times: extra trading segments, exact
repeats and a second equity line with another close. Within a file the last
equity (``EQ``) line wins, otherwise the first line. A session can also be
delivered more than once (a restated file lands later); across files the
latest-landed delivery that yields a valid bar wins and replaces every field.

Both choices are keyed aggregations (``max_by``), so Spark combines lines
map-side before the shuffle. Keys always include the file or the session, so
a symbol with very many lines per file is spread over many keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell.functions.dates import file_name, parse_day_month_name_year
from closingbell.functions.numeric import fit, pct_change

EQUITY = "EQ"

# Columns of a daily bar, in order.
BAR_COLUMNS = [
    "symbol", "trading_date", "code", "prev_close", "open_price", "high_price",
    "low_price", "last_price", "close_price", "total_traded_qty", "turnover_lacs",
    "no_of_trades", "delivery_qty", "delivery_percent", "file_name",
]

# What names the line that a stored bar comes from.
LINEAGE = ["file_path", "line_no", "landed_at"]

# Fields a bar must have (besides symbol, series and close, required earlier).
REQUIRED_PRICES = ["open_price", "high_price", "low_price"]

_LINE_FIELDS = [
    "file_path", "line_no", "layout", "trading_date", "symbol", "series",
    "prev_close", "open_price", "high_price", "low_price", "last_price", "close_price",
    "total_traded_qty", "turnover_lacs", "no_of_trades", "delivery_qty", "delivery_percent",
    "landed_at", "oversized",
]


def _present(col: str) -> Column:
    return F.col(col).isNotNull() & (F.col(col) != F.lit(""))


def complete_lines(lines: DataFrame) -> DataFrame:
    """Lines that name a symbol, a series and a close, in a dated file."""
    return lines.filter(_present("symbol") & _present("series")
                        & F.col("close_price").isNotNull()
                        & F.col("trading_date").isNotNull())


def kept_lines(lines: DataFrame) -> DataFrame:
    """Per file and symbol, the last EQ line by line number, else the first line."""
    is_eq = F.col("series") == F.lit(EQUITY)
    preference = F.struct(is_eq.alias("eq"),
                          F.when(is_eq, F.col("line_no")).otherwise(-F.col("line_no")).alias("pos"))
    fields = [c for c in _LINE_FIELDS if c in lines.columns]
    # A file holds one session. Naming it in the key lets a filter on the date pass below the choice.
    # The symbol comes first, since it tells lines apart soonest when they are sorted.
    key = ["symbol", "trading_date", "file_path"]
    chosen = (complete_lines(lines).groupBy(*key)
              .agg(F.max_by(F.struct(*[c for c in fields if c not in key]), preference).alias("kept")))
    return chosen.select(*key, "kept.*").select(*fields)


def missing_prices(kept: DataFrame) -> Column:
    """Comma list of the NULL required prices, or NULL when none is missing."""
    names = [F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_PRICES]
    joined = F.concat_ws(",", *names)
    return F.nullif(joined, F.lit(""))


def split_kept(kept: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Kept lines split into (valid, quarantined-with-reason)."""
    reason = missing_prices(kept)
    tagged = kept.withColumn("reason", reason)
    valid = tagged.filter(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.filter(F.col("reason").isNotNull())
    return valid, quarantined


def quarantine_rows(lines: DataFrame) -> DataFrame:
    """Kept lines that break the bar's NOT NULL rules, with the reasons."""
    _, bad = split_kept(kept_lines(lines))
    return bad.select("file_path", "line_no", "symbol", "trading_date", "reason")


def latest_delivery(valid: DataFrame) -> DataFrame:
    """Per symbol and session, the valid kept line of the latest-landed file."""
    key = ["symbol", "trading_date"]
    fields = [c for c in _LINE_FIELDS if c in valid.columns]
    order = F.struct(F.col("landed_at"), F.col("file_path"))
    return (valid.groupBy(*key).agg(F.max_by(F.struct(*[c for c in fields if c not in key]), order).alias("bar"))
            .select(*key, "bar.*").select(*fields))


def chosen_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines of ``latest_delivery`` and those of ``quarantine_rows`` with their reasons, both from one stored choice.

    All lines of a symbol and session are brought together once, for the
    choice within each file as for that among files.
    """
    key = ["symbol", "trading_date"]
    kept = kept_lines(lines.repartition(*key))
    kept = kept.withColumn("reason", missing_prices(kept))
    # Valid lines of all files compete with each other; a faulty one stands for itself.
    faulty_file = F.when(F.col("reason").isNotNull(), F.col("file_path")).alias("faulty_file")
    line = F.struct(*[name for name in kept.columns if name not in key])
    chosen = (kept.groupBy(*key, faulty_file).agg(F.max_by(line, F.struct("landed_at", "file_path")).alias("line"))
              .select(*key, "line.*").checkpoint())
    return chosen.filter(F.col("reason").isNull()).drop("reason"), chosen.filter(F.col("reason").isNotNull())


def to_bar_columns(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Project chosen lines onto the daily bar columns (plus any ``keep`` columns)."""
    out = rows.withColumn("code", F.col("series")).withColumn("file_name", file_name(F.col("file_path")))
    return out.select(*BAR_COLUMNS, *(keep or []))


def daily_bars_with_lineage(lines: DataFrame) -> DataFrame:
    """Daily bars plus the winning line's file, number and landing time."""
    valid, _ = split_kept(kept_lines(lines))
    return to_bar_columns(latest_delivery(valid), keep=LINEAGE)


def daily_bars(lines: DataFrame) -> DataFrame:
    """One clean bar per symbol and session from typed price lines."""
    return daily_bars_with_lineage(lines).select(*BAR_COLUMNS)


def daily_changes(bars: DataFrame) -> DataFrame:
    """Change and percent change against the previous close stated in the bar's own file."""
    change = F.col("close_price") - F.col("prev_close")
    pct = pct_change(F.col("close_price"), F.col("prev_close"))
    return bars.select(
        "symbol", "trading_date", "code", "close_price", "prev_close",
        change.alias("change"),
        fit(pct, 10, 2).alias("change_pct"),
        fit(pct, 12, 4).alias("change_pct4"),
    )


# Longest symbol and series code that the stored tables take.
LONGEST = {"symbol": 20, "code": 5}


def _faults() -> Column:
    """The columns of a kept line that are at fault: a price is missing, a text too long or a number too large."""
    missing = [F.when(F.col(name).isNull(), F.lit(name)) for name in REQUIRED_PRICES]
    long = [F.when(F.length(F.col("series" if name == "code" else name)) > most, F.lit(name)) for name, most in LONGEST.items()]
    return F.array_sort(F.array_union(F.array_compact(F.array(*missing, *long)), "oversized"))


def judge_files(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Which files can be loaded whole, and the faulty lines of those that can't.

    ``lines`` has the column ``oversized``. One faulty kept line rejects its
    file; lines that aren't kept never do. A close that is too large is a
    fault and no missing close.
    """
    closed = F.coalesce("close_price", F.when(F.array_contains("oversized", "close_price"), F.lit(0)))
    kept = kept_lines(lines.withColumn("close_price", closed.cast("decimal(12,2)"))).withColumn("faulty_columns", _faults())
    faulty = kept.filter(F.size("faulty_columns") > 0)
    counts = kept.groupBy("file_path").agg(
        F.count("*").alias("kept_count"), F.count_if(F.size("faulty_columns") > 0).alias("faulty_count"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("faulty_columns")))).alias("faulty_columns"))
    status = F.when(F.col("kept_count").isNull(), "empty").when(F.col("faulty_count") > 0, "rejected").otherwise("loaded")
    files = lines.select("file_path", "trading_date").distinct().join(counts, "file_path", "left").select(
        "file_path", "trading_date", status.alias("status"), F.coalesce("kept_count", F.lit(0)).alias("kept_count"),
        F.coalesce("faulty_count", F.lit(0)).alias("faulty_count"),
        F.coalesce("faulty_columns", F.array().cast("array<string>")).alias("faulty_columns"))
    return files, faulty.select("file_path", "line_no", "symbol", "trading_date", F.array_join("faulty_columns", ",").alias("reason"))


def session_date_mismatches(lines: DataFrame) -> DataFrame:
    """Files whose in-line trade date disagrees with the date in the file name."""
    stated = parse_day_month_name_year(F.col("stated_date_text"))
    return (lines
            .select("file_path", F.col("trading_date").alias("file_date"), stated.alias("stated_date"))
            .filter(F.col("stated_date") != F.col("file_date"))
            .groupBy("file_path", "file_date", "stated_date")
            .agg(F.count(F.lit(1)).alias("line_count")))


def changed_sessions(lines: DataFrame, since) -> DataFrame:
    """Sessions given a valid bar by a file landed after ``since`` (a timestamp)."""
    late = lines.filter(F.col("landed_at") > F.lit(since).cast("timestamp"))
    valid, _ = split_kept(kept_lines(late))
    return valid.select("trading_date").distinct()
