"""Normalise both price-file layouts into one typed table of price lines.

The exchange changed its daily file on 2024-08-01. The legacy file states
turnover in rupees and has no delivery data; the current file states turnover
in lakhs (100,000 rupees) and adds delivered quantity and percent. Both land
as one row per data line, every field text. This module maps each layout to
the same typed columns so every later step is layout-blind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from closingbell.functions.cleansing import clean_decimal, clean_integer, clean_text
from closingbell.functions.dates import file_session_date
from closingbell.functions.numeric import fit

LEGACY = "legacy"
CURRENT = "current"

# Columns of the unified price-line table, in order.
PRICE_LINE_COLUMNS = [
    "file_path", "line_no", "layout", "trading_date", "symbol", "series",
    "prev_close", "open_price", "high_price", "low_price", "last_price", "close_price",
    "total_traded_qty", "turnover_lacs", "no_of_trades", "delivery_qty", "delivery_percent",
    "landed_at",
]

NUMBERS = PRICE_LINE_COLUMNS[6:-1]
# Text that states a number, whatever its size.
NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"

# Rupees per lakh: legacy files state turnover in rupees.
RUPEES_PER_LAKH = 100000


def _price(col: str) -> Column:
    return clean_decimal(col, 12, 2)


def _legacy_numbers() -> dict[str, tuple[str, Column]]:
    """The numbers of a legacy line by name: the field that states each, and its typed value."""
    rupees = clean_decimal("tottrdval", 24, 6)
    return {
        "prev_close": ("prevclose", _price("prevclose")), "open_price": ("open", _price("open")),
        "high_price": ("high", _price("high")), "low_price": ("low", _price("low")),
        "last_price": ("last", _price("last")), "close_price": ("close", _price("close")),
        "total_traded_qty": ("tottrdqty", clean_integer("tottrdqty")),
        "turnover_lacs": ("tottrdval", fit(F.round(rupees / F.lit(RUPEES_PER_LAKH), 4), 18, 2)),
        "no_of_trades": ("totaltrades", clean_integer("totaltrades", "int")),
    }


def _current_numbers() -> dict[str, tuple[str, Column]]:
    """As ``_legacy_numbers``, for a line of the current layout."""
    prices = ["prev_close", "open_price", "high_price", "low_price", "last_price", "close_price"]
    return {name: (name, _price(name)) for name in prices} | {
        "total_traded_qty": ("ttl_trd_qnty", clean_integer("ttl_trd_qnty")),
        "turnover_lacs": ("turnover_lacs", clean_decimal("turnover_lacs", 18, 2)),
        "no_of_trades": ("no_of_trades", clean_integer("no_of_trades", "int")),
        "delivery_qty": ("deliv_qty", clean_integer("deliv_qty")),
        "delivery_percent": ("deliv_per", clean_decimal("deliv_per", 5, 2)),
    }


def _typed(raw: DataFrame, layout: str, numbers: dict[str, tuple[str, Column]], stated_date: str, oversized: bool) -> DataFrame:
    no_delivery = {"delivery_qty": F.lit(None).cast(LongType()), "delivery_percent": F.lit(None).cast(DecimalType(5, 2))}
    values = no_delivery | {name: value for name, (_, value) in numbers.items()}
    too_large = [F.when(clean_text(field).rlike(NUMBER) & value.isNull(), F.lit(name)) for name, (field, value) in numbers.items()]
    return raw.select(
        "file_path", "line_no", F.lit(layout).alias("layout"), file_session_date(F.col("file_path")).alias("trading_date"),
        clean_text("symbol").alias("symbol"), clean_text("series").alias("series"),
        *[values[name].alias(name) for name in NUMBERS], "landed_at", clean_text(stated_date).alias("stated_date_text"),
        *[F.array_compact(F.array(*too_large)).alias("oversized")] * oversized)


def legacy_to_lines(raw: DataFrame, oversized: bool = False) -> DataFrame:
    """Legacy-layout lines as typed price lines, plus the stated date text; see ``all_lines`` for ``oversized``."""
    return _typed(raw, LEGACY, _legacy_numbers(), "timestamp", oversized)


def current_to_lines(raw: DataFrame, oversized: bool = False) -> DataFrame:
    """Current-layout lines as typed price lines, plus the stated date text; see ``all_lines`` for ``oversized``."""
    return _typed(raw, CURRENT, _current_numbers(), "date1", oversized)


def all_lines(legacy_raw: DataFrame | None, current_raw: DataFrame | None, oversized: bool = False) -> DataFrame:
    """Both layouts as one line table, stated date text included.

    With ``oversized``, a column of this name lists the numbers that can be
    read but don't fit their type, and are therefore NULL.
    """
    parts = []
    if legacy_raw is not None:
        parts.append(legacy_to_lines(legacy_raw, oversized))
    if current_raw is not None:
        parts.append(current_to_lines(current_raw, oversized))
    if not parts:
        raise ValueError("no price lines given")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def price_lines(legacy_raw: DataFrame | None, current_raw: DataFrame | None) -> DataFrame:
    """The typed price-line table: one row per landed line, nothing dropped."""
    return all_lines(legacy_raw, current_raw).select(*PRICE_LINE_COLUMNS)


# Landed line tables as they arrive, every field text (one row per file line).
LEGACY_RAW_SCHEMA = (
    "file_path string, line_no bigint, symbol string, series string, open string, high string, "
    "low string, close string, last string, prevclose string, tottrdqty string, tottrdval string, "
    "timestamp string, totaltrades string, isin string, landed_at timestamp_ntz")
CURRENT_RAW_SCHEMA = (
    "file_path string, line_no bigint, symbol string, series string, date1 string, prev_close string, "
    "open_price string, high_price string, low_price string, last_price string, close_price string, "
    "ttl_trd_qnty string, turnover_lacs string, no_of_trades string, deliv_qty string, deliv_per string, "
    "landed_at timestamp_ntz")
