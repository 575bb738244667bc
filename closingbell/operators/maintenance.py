"""Table upkeep: counts, freshness, retention, deletion and load bookkeeping."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell.functions.dates import month_start, week_start

# First date fetched when nothing is stored yet.
DEFAULT_FIRST_FETCH = "2024-01-01"


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One labelled row count per table; empty tables are listed with 0."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def freshness(bars: DataFrame) -> DataFrame:
    """Each symbol's first and latest session and its number of bars."""
    return bars.groupBy("symbol").agg(
        F.min("trading_date").alias("first_date"),
        F.max("trading_date").alias("latest_date"),
        F.count(F.lit(1)).alias("bar_count"))


def retention_cutoff(as_of: Column, years: int = 3) -> Column:
    """``as_of`` minus ``years`` calendar years (29 February falls back to the 28th)."""
    return F.add_months(as_of, -12 * years)


def retain_bars(bars: DataFrame, cutoff: Column) -> DataFrame:
    return bars.filter(F.col("trading_date") >= cutoff)


def retain_weeks(weekly: DataFrame, cutoff: Column) -> DataFrame:
    """Weekly rows whose Monday is on or after the cutoff."""
    return weekly.filter(F.col("week_start_date") >= cutoff)


def retain_months(monthly: DataFrame, cutoff: Column) -> DataFrame:
    """Monthly rows whose month starts on or after the cutoff."""
    return monthly.filter(F.col("month_start_date") >= cutoff)


def without_symbols(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Rows whose symbol is not in ``symbols`` (a one-column DataFrame)."""
    return df.join(symbols.select("symbol").distinct(), "symbol", "left_anti")


def pending_dates(bars: DataFrame, today: Column, first_fetch: str = DEFAULT_FIRST_FETCH) -> DataFrame:
    """Calendar dates from the day after the latest bar (or ``first_fetch``) up to ``today``."""
    span = bars.agg(F.coalesce(F.date_add(F.max("trading_date"), 1),
                               F.lit(first_fetch).cast("date")).alias("start"))
    days = F.when(F.col("start") <= today, F.sequence(F.col("start"), today)).otherwise(F.array())
    return span.select(F.explode(days).alias("pending_date"))


def ingest_report(lines: DataFrame, bars: DataFrame, start: Column | None = None,
                  end: Column | None = None) -> DataFrame:
    """Per calendar date of the range: inserted, skipped (no file) or error (no valid row)."""
    per_day_lines = lines.groupBy("trading_date").agg(F.count(F.lit(1)).alias("line_count"))
    per_day_bars = bars.groupBy("trading_date").agg(F.count(F.lit(1)).alias("bar_count"))
    bounds = lines.agg(F.min("trading_date").alias("lo"), F.max("trading_date").alias("hi"))
    lo = F.col("lo") if start is None else start
    hi = F.col("hi") if end is None else end
    calendar = bounds.select(F.explode(F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array()))
                             .alias("trading_date"))
    joined = (calendar.join(per_day_bars, "trading_date", "left")
              .join(per_day_lines, "trading_date", "left"))
    bar_count = F.coalesce(F.col("bar_count"), F.lit(0))
    line_count = F.coalesce(F.col("line_count"), F.lit(0))
    status = (F.when(bar_count > 0, F.lit("inserted"))
              .when(line_count > 0, F.lit("error"))
              .otherwise(F.lit("skipped")))
    return joined.select("trading_date", status.alias("status"), bar_count.alias("bar_count"),
                         line_count.alias("line_count"))


def current_status(log: DataFrame) -> DataFrame:
    """Each trading date's status from its latest log row (ties to the status that sorts last)."""
    order = F.struct(F.col("logged_at"), F.col("status"))
    return log.groupBy("trading_date").agg(F.max_by("status", order).alias("status"))


def compacted_log(log: DataFrame) -> DataFrame:
    """One current row per trading date of a refresh log, which tells the same status as the whole log.

    The latest row stays, ties going to the status that sorts last. Of rows
    that still tie, a need counts if any has it, and the greatest error text.
    """
    needs = ["needs_weekly", "needs_monthly", "needs_returns"]
    alike = log.groupBy("trading_date", "logged_at", "status").agg(
        *[F.bool_or(name).alias(name) for name in needs], F.max("error_message").alias("error_message"))
    columns = ["trading_date", *needs, "status", "error_message", "logged_at"]
    latest = F.max_by(F.struct(*columns), F.struct("logged_at", "status"))
    return alike.groupBy("trading_date").agg(latest.alias("row")).select("row.*")


def stale_sessions(valid_lines: DataFrame, log: DataFrame) -> DataFrame:
    """Sessions whose weekly, monthly or returns rows may lag behind their bars, and why.

    ``unlogged``: the log lacks the session; ``unfinished``: its status isn't
    COMPLETED; ``changed``: a file with a valid bar landed after its last
    entry. ``valid_lines`` are the kept lines that can become bars.
    """
    loaded = valid_lines.groupBy("trading_date").agg(F.count_distinct("symbol").alias("bar_count"),
                                                     F.max("landed_at").alias("landed_at"))
    logged = (log.filter(F.col("trading_date").isNotNull()).groupBy("trading_date")
              .agg(F.max_by("status", F.struct("logged_at", "status")).alias("current_status"),
                   F.max("logged_at").alias("logged_at"), F.lit(True).alias("logged")))
    reason = (F.when(F.col("logged").isNull(), F.lit("unlogged"))
              .when(~F.col("current_status").eqNullSafe(F.lit("COMPLETED")), F.lit("unfinished"))
              .when(loaded["landed_at"] > logged["logged_at"], F.lit("changed")))
    return (loaded.join(logged, "trading_date", "full_outer").withColumn("reason", reason)
            .filter(F.col("reason").isNotNull())
            .select("trading_date", "current_status", "reason", F.coalesce("bar_count", F.lit(0)).alias("bar_count")))


def refresh_status(log: DataFrame) -> DataFrame:
    """Per current status: number of dates, earliest and latest date."""
    return current_status(log).groupBy("status").agg(
        F.count(F.lit(1)).alias("date_count"),
        F.min("trading_date").alias("earliest_date"),
        F.max("trading_date").alias("latest_date"))


def pending_batch(log: DataFrame, batch_size: int | None = 500) -> DataFrame:
    """The oldest ``batch_size`` dates whose current status is PENDING; with None, all of them."""
    pending = current_status(log).filter(F.col("status") == "PENDING").select("trading_date")
    return pending if batch_size is None else pending.orderBy("trading_date").limit(batch_size)


def affected_periods(dates: DataFrame) -> DataFrame:
    """Distinct Monday-to-Sunday weeks and calendar months holding the given dates."""
    weeks = dates.select(F.lit("week").alias("period_type"), week_start(F.col("trading_date")).alias("period_start"))
    months = dates.select(F.lit("month").alias("period_type"), month_start(F.col("trading_date")).alias("period_start"))
    return weeks.unionByName(months).distinct()
