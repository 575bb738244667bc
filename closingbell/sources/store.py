"""Keyed Parquet tables with repeatable upserts.

Each stored table lives in its own folder under a root, partitioned by a
coarse time column (month for daily bars and returns, year for rollups). An
upsert reads only the partitions its new rows touch, merges by key, cuts the
lineage with a reliable checkpoint in the shared checkpoint folder, and
rewrites just those partitions (dynamic partition overwrite). Replaying the
same rows leaves the table unchanged, so a retried batch is harmless.

A table that is rewritten whole gets a new version folder, and readers move to
it once Spark has marked it complete. A rewrite that stops halfway thus leaves
the table as it was. Earlier versions stay on storage, for jobs that still
read them, until a lifecycle rule removes them.

Where a table records deliveries (daily bars), the merge keeps, per key, the
row of the latest-landed file rather than simply the newest write, so files
may be processed in any order.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.session import checkpoint_root


class TableSpec:
    """A table's key and partitions; ``order`` ranks rows of a key, and ``origin`` columns say where a row came from."""

    def __init__(self, name: str, key: list[str], part_col: str, part_expr, order: list[str] | None = None,
                 origin: tuple[str, ...] = ()):
        self.name = name
        self.key = key
        self.part_col = part_col
        self.part_expr = part_expr
        self.order = order
        self.origin = origin


def _month_of(col: str):
    return lambda: F.date_format(F.col(col), "yyyy-MM")


DAILY = TableSpec("daily_bars", ["symbol", "trading_date"], "part_month", _month_of("trading_date"),
                  order=["landed_at", "file_path"], origin=("file_name", "file_path", "line_no", "landed_at"))
WEEKLY = TableSpec("weekly_bars", ["symbol", "year", "week_number"], "part_year", lambda: F.col("year"))
MONTHLY = TableSpec("monthly_bars", ["symbol", "year", "month"], "part_year", lambda: F.col("year"))
RETURNS = TableSpec("returns", ["symbol", "calculation_date"], "part_month", _month_of("calculation_date"))
RISK = TableSpec("risk", ["symbol", "calculation_date"], "part_month", _month_of("calculation_date"))
QUARANTINE = TableSpec("quarantine", ["file_path", "line_no"], "run_id", lambda: F.col("run_id"))
REFRESH_LOG = TableSpec("refresh_log", ["trading_date", "run_id"], "run_id", lambda: F.col("run_id"))
DATE_MISMATCHES = TableSpec("date_mismatches", ["file_path", "run_id"], "run_id", lambda: F.col("run_id"))
FILE_REPORTS = TableSpec("file_reports", ["file_path", "run_id"], "run_id", lambda: F.col("run_id"))
# Dimensions and states have one row per key and are rewritten whole, so they are not partitioned.
SERIES = TableSpec("series", ["code"], None, None)
SECURITY = TableSpec("security", ["symbol"], None, None)
RETURNS_STATE = TableSpec("returns_state", ["symbol"], None, None)

SPECS = {s.name: s for s in [DAILY, WEEKLY, MONTHLY, RETURNS, RISK, QUARANTINE, REFRESH_LOG, DATE_MISMATCHES, FILE_REPORTS,
                             SERIES, SECURITY, RETURNS_STATE]}


class TableStore:
    """The stored tables of one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        checkpoint_root(spark)

    def _entries(self, *folders: str) -> list[str]:
        """Names of what lies in a folder below the root; none if it doesn't exist."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        folder = jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, *folders))
        fs = folder.getFileSystem(conf)
        return [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []

    def _versions(self, name: str) -> list[str]:
        return sorted(entry for entry in self._entries(name) if re.fullmatch(r"v\d{9}", entry))

    def _next_version(self, name: str) -> str:
        """The folder of a version to be written; no earlier attempt has left anything there."""
        last = (self._versions(name) or ["v0"])[-1]
        return os.path.join(self.root, name, f"v{int(last[1:]) + 1:09d}")

    def _current(self, name: str) -> tuple[str, list[str]]:
        """The latest complete version of a table, and what lies in it."""
        for version in reversed(self._versions(name)):
            entries = self._entries(name, version)
            if "_SUCCESS" in entries:
                return version, entries
        return "", []

    def path(self, name: str) -> str:
        """The folder that holds the table's current version."""
        return os.path.join(self.root, name, self._current(name)[0])

    def exists(self, name: str) -> bool:
        """Whether the table has been written and isn't empty."""
        return len(self._current(name)[1]) > 1

    def read(self, name: str) -> DataFrame:
        """A stored table without its partition column."""
        spec = SPECS[name]
        table = self.spark.read.parquet(self.path(name))
        return table.drop(spec.part_col) if spec.part_col else table

    def read_range(self, name: str, date_col: str, start, end) -> DataFrame:
        """Rows of a month-partitioned table dated ``start`` to ``end`` (inclusive), reading only their partitions."""
        spec = SPECS[name]
        first, last = F.date_format(F.lit(start), "yyyy-MM"), F.date_format(F.lit(end), "yyyy-MM")
        return (self.spark.read.parquet(self.path(name))
                .filter(F.col(spec.part_col).between(first, last))
                .filter(F.col(date_col).between(F.lit(start), F.lit(end)))
                .drop(spec.part_col))

    def read_partitions(self, name: str, values: list) -> DataFrame:
        """Rows of the given partitions only (months or years)."""
        spec = SPECS[name]
        return self.spark.read.parquet(self.path(name)).filter(F.col(spec.part_col).isin(values)).drop(spec.part_col)

    def latest_date(self, name: str, date_col: str):
        """The latest ``date_col`` of a month-partitioned table, read from its last month alone; None if it is empty."""
        prefix, names = f"{SPECS[name].part_col}=", self._current(name)[1]
        month = max((n.removeprefix(prefix) for n in names if n.startswith(prefix)), default=None)
        table = self.spark.read.parquet(self.path(name))
        return table.filter(F.col(SPECS[name].part_col) == F.lit(month)).agg(F.max(date_col)).first()[0]

    def read_or_empty(self, name: str, like: DataFrame) -> DataFrame:
        return self.read(name) if self.exists(name) else self.spark.createDataFrame([], like.schema)

    @staticmethod
    def _partitioned(df: DataFrame, spec: TableSpec) -> DataFrame:
        """Rows with their partition column, gathered so that each partition gets few files of a good size."""
        return df.withColumn(spec.part_col, spec.part_expr()).hint("rebalance", F.col(spec.part_col))

    def _write(self, name: str, df: DataFrame) -> None:
        """Write partitions of a table in place of those it has; other partitions stay."""
        if not self.exists(name):
            self.replace(name, df)
            return
        (self._partitioned(df, SPECS[name]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(SPECS[name].part_col).parquet(self.path(name)))

    def replace(self, name: str, df: DataFrame) -> None:
        """Write the whole table anew; ``df`` may read the table as it was."""
        spec, target = SPECS[name], self._next_version(name)
        if spec.part_col:
            self._partitioned(df, spec).write.partitionBy(spec.part_col).parquet(target)
        else:
            df.write.parquet(target)

    def merge(self, name: str, new: DataFrame, chosen: bool = False) -> tuple[DataFrame, DataFrame]:
        """Upsert ``new`` by key; returns (rows now stored for the touched keys, keys that changed).

        Without an order, a new row replaces the stored one. With an order, the
        row with the greater order wins, and a tie keeps the stored row. Keys
        come with their ``changed_columns`` in ascending order, null for new
        rows; a row that only differs in its origin is stored but hasn't changed.
        ``chosen`` states that ``new`` has one row per key and reads from a checkpoint.

        Only rows of partitions that the table already has are compared with
        stored ones; the others are written as they are.
        """
        spec = SPECS[name]
        cols = new.columns
        if not self.exists(name):
            self._write(name, new if chosen else self._dedupe(new, spec))
            merged = self.read_or_empty(name, new).select(*cols)
            # Later merges replace the files just written, so the keys are kept apart from them.
            return merged, merged.select(*spec.key, F.lit(None).cast("array<string>").alias("changed_columns")).checkpoint()
        new = new if chosen else self._dedupe(new, spec).checkpoint(eager=True)
        # Partition values are months or years, so the touched list is bounded by the calendar;
        # as a literal filter it prunes the scan to those directories.
        prefix = f"{spec.part_col}="
        stored = {unquote(entry.removeprefix(prefix)) for entry in self._current(name)[1] if entry.startswith(prefix)}
        touched = [r[0] for r in new.select(spec.part_expr().alias("p")).distinct().collect() if str(r[0]) in stored]
        meets_stored = F.coalesce(spec.part_expr().isin(touched), F.lit(False))
        fresh = new.filter(~meets_stored)
        fresh_keys = fresh.select(*spec.key, F.lit(None).cast("array<string>").alias("changed_columns"))
        if not touched:
            self._write(name, fresh)
            return fresh, fresh_keys
        old = (self.spark.read.parquet(self.path(name))
               .filter(F.col(spec.part_col).isin(touched)).drop(spec.part_col).select(*cols))
        o = old.select(*[F.col(c).alias(f"o_{c}") for c in cols])
        cond = None
        for k in spec.key:
            eq = F.col(k) == F.col(f"o_{k}")
            cond = eq if cond is None else cond & eq
        joined = new.filter(meets_stored).join(o, cond, "full_outer")
        old_present = F.col(f"o_{spec.key[0]}").isNotNull()
        new_present = F.col(spec.key[0]).isNotNull()
        values = sorted(set(cols) - {*spec.key, *spec.origin})
        differ = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"o_{c}")), F.lit(c)) for c in values]))
        changes = ~old_present | (F.size("_differ") > 0)
        wins = changes
        if spec.order:
            new_order, old_order = (F.struct(*[F.col(f"{side}{c}") for c in spec.order]) for side in ("", "o_"))
            wins = ~old_present | (new_order > old_order)
        staged = joined.withColumn("_differ", differ).withColumn("_new_wins", new_present & wins).checkpoint(eager=True)
        merged = staged.select(*[F.when(F.col("_new_wins"), F.col(c)).otherwise(F.col(f"o_{c}")).alias(c)
                                 for c in cols]).unionByName(fresh)
        self._write(name, merged)
        changed = staged.filter(F.col("_new_wins") & changes).select(
            *spec.key, F.when(old_present, F.col("_differ")).alias("changed_columns"))
        return merged, changed.unionByName(fresh_keys)

    @staticmethod
    def _dedupe(new: DataFrame, spec: TableSpec) -> DataFrame:
        if not spec.order:
            return new
        order = F.struct(*[F.col(c) for c in spec.order])
        return new.groupBy(*spec.key).agg(F.max_by(F.struct(*new.columns), order).alias("r")).select("r.*")

    def append_run(self, name: str, df: DataFrame, run_id: str) -> None:
        """Write a run's rows into the run's own partition (a replay overwrites, never duplicates)."""
        self._write(name, df.withColumn("run_id", F.lit(run_id)))

    def compact_runs(self, name: str, compact: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the rows of all runs by what ``compact`` makes of them, in one new version with few files.

        The runs as they were stay readable until the new version is complete.
        Runs that were written meanwhile are then taken over as they are.
        """
        run, old = SPECS[name].part_col, self.path(name)
        runs = lambda: {e for e in self._entries(name, os.path.basename(old)) if e.startswith(f"{run}=")}
        known, rows = runs(), self.spark.read.parquet(old)
        values = lambda entries: [unquote(entry.removeprefix(f"{run}=")) for entry in sorted(entries)]
        kept = compact(rows.filter(F.col(run).isin(values(known))).drop(run))
        self.replace(name, kept.withColumn(run, F.lit(f"compacted-{uuid.uuid4().hex[:8]}")))
        meanwhile = runs() - known
        if meanwhile:
            self._write(name, self.spark.read.parquet(old).filter(F.col(run).isin(values(meanwhile))))

    def delete_symbols(self, name: str, symbols: DataFrame) -> None:
        """Rewrite the table without the given symbols."""
        if self.exists(name):
            kept = self.read(name).join(symbols.select("symbol").distinct(), "symbol", "left_anti")
            self.replace(name, kept)

    def keep_where(self, name: str, condition: Column) -> None:
        """Rewrite the table keeping only rows meeting ``condition``."""
        if self.exists(name):
            self.replace(name, self.read(name).filter(condition))
