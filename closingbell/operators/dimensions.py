"""Security and series dimensions and their upkeep.

Both dimensions are small (one row per listed security or trading segment),
so joins against them are planned as broadcast joins by the adaptive planner
once their size is known; nothing here shuffles the fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.operators.bars import daily_bars, kept_lines, split_kept, latest_delivery, to_bar_columns

SECURITY_COLUMNS = ["symbol", "code", "company_name", "sector", "status"]
SERIES_COLUMNS = ["code", "name", "description", "is_delivery_applicable"]
ACTIVE = "ACTIVE"
EXCHANGE_SUFFIX = ".NS"


def register_series(series: DataFrame, kept: DataFrame) -> DataFrame:
    """Seeded series plus one auto-created row per unseen code among kept lines."""
    seen = kept.select(F.col("series").alias("code")).distinct()
    unseen = seen.join(series.select("code"), "code", "left_anti")
    added = unseen.select(
        "code",
        F.concat(F.lit("Series "), F.col("code")).alias("name"),
        F.concat(F.lit("Auto-created for "), F.col("code")).alias("description"),
        F.lit(True).alias("is_delivery_applicable"),
    )
    return series.select(*SERIES_COLUMNS).unionByName(added)


def latest_codes(bars: DataFrame) -> DataFrame:
    """Each traded symbol's series on its latest session."""
    return bars.groupBy("symbol").agg(F.max_by("code", "trading_date").alias("latest_code"))


def register_securities(security: DataFrame, bars: DataFrame) -> DataFrame:
    """Add new traded symbols as active and move every traded symbol to its latest series."""
    latest = latest_codes(bars)
    known = security.select(*SECURITY_COLUMNS).withColumn("_known", F.lit(True))
    merged = known.join(latest, "symbol", "full_outer")
    is_new = F.col("_known").isNull()
    return merged.select(
        "symbol",
        F.coalesce(F.col("latest_code"), F.col("code")).alias("code"),
        F.when(is_new, F.col("symbol")).otherwise(F.col("company_name")).alias("company_name"),
        F.when(is_new, F.lit(None).cast("string")).otherwise(F.col("sector")).alias("sector"),
        F.when(is_new, F.lit(ACTIVE)).otherwise(F.col("status")).alias("status"),
    )


def lookup_key(symbol):
    """Profile lookup key: the symbol itself if it has a dot, else symbol + ``.NS``."""
    return F.when(symbol.contains("."), symbol).otherwise(F.concat(symbol, F.lit(EXCHANGE_SUFFIX)))


def enrichment_candidates(security: DataFrame) -> DataFrame:
    """Securities lacking a company name or a sector, with their lookup key."""
    return (security.filter(F.col("company_name").isNull() | F.col("sector").isNull())
            .select("symbol", lookup_key(F.col("symbol")).alias("lookup_key")))


def enrich_securities(security: DataFrame, profiles: DataFrame) -> DataFrame:
    """Overwrite candidates' name and sector with every non-NULL parsed field."""
    cand = enrichment_candidates(security).select("symbol", F.lit(True).alias("_cand"))
    parsed = profiles.select("symbol", F.col("company_name").alias("_name"), F.col("sector").alias("_sector"))
    joined = security.join(cand, "symbol", "left").join(parsed, "symbol", "left")
    use = F.col("_cand").isNotNull()
    return joined.select(
        "symbol", "code",
        F.when(use, F.coalesce("_name", "company_name")).otherwise(F.col("company_name")).alias("company_name"),
        F.when(use, F.coalesce("_sector", "sector")).otherwise(F.col("sector")).alias("sector"),
        "status",
    )


def enrichment_summary(security: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row: candidates considered and candidates that a parsed profile updates."""
    cand = enrichment_candidates(security).select("symbol")
    hit = profiles.select("symbol", F.lit(1).alias("_hit"))
    return (cand.join(hit, "symbol", "left")
            .agg(F.count(F.lit(1)).alias("candidates"),
                 F.count("_hit").alias("updated")))


def strict_split(kept: DataFrame, series: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Kept lines split into (known series, rejected for an unknown series)."""
    codes = series.select(F.col("code").alias("series"))
    known = kept.join(codes, "series", "left_semi")
    rejected = kept.join(codes, "series", "left_anti")
    return known, rejected


def import_bars_strict(lines: DataFrame, series: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Strict import: (bars, rejected lines). A line with an unknown series gives no bar."""
    known, rejected = strict_split(kept_lines(lines), series)
    valid, _ = split_kept(known)
    bars = to_bar_columns(latest_delivery(valid))
    return bars, rejected.select("file_path", "line_no", "symbol", "series", "trading_date")


def register_securities_strict(security: DataFrame, bars: DataFrame) -> DataFrame:
    """Strict mode: add unseen symbols without a name, in the series of their first bar; leave known ones alone."""
    first = bars.groupBy("symbol").agg(F.min_by("code", "trading_date").alias("first_code"))
    new = first.join(security.select("symbol"), "symbol", "left_anti").select(
        "symbol", F.col("first_code").alias("code"),
        F.lit(None).cast("string").alias("company_name"),
        F.lit(None).cast("string").alias("sector"),
        F.lit(ACTIVE).alias("status"))
    return security.select(*SECURITY_COLUMNS).unionByName(new)


__all__ = [
    "register_series", "register_securities", "latest_codes", "enrichment_candidates",
    "enrich_securities", "enrichment_summary", "import_bars_strict", "register_securities_strict",
    "daily_bars",
]
