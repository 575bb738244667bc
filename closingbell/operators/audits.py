"""Audits of the loaded data: what later deliveries changed, and values that break the stored tables' rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.operators.bars import kept_lines, split_kept

COMPARED_FIELDS = [
    "prev_close", "open_price", "high_price", "low_price", "last_price", "close_price",
    "total_traded_qty", "turnover_lacs", "no_of_trades", "delivery_qty", "delivery_percent",
]

# Most characters that a column of the stored tables can hold.
TEXT_LIMITS = {"symbol": 20, "code": 5, "company_name": 255, "sector": 100, "status": 20, "name": 50, "file_name": 100}
STATUSES = ["ACTIVE", "SUSPENDED", "DELISTED"]


def restatement_changes(lines: DataFrame) -> DataFrame:
    """Every field that a later delivery of a symbol's session changed, against the delivery just before it.

    Deliveries are ordered by landing time, ties by path. A value against NULL
    is a change; a symbol that the later file leaves out is not.
    """
    valid, _ = split_kept(kept_lines(lines))
    landed = Window.partitionBy("symbol", "trading_date").orderBy("landed_at", "file_path")
    values = F.struct(*[F.col(c).cast("decimal(22,2)").alias(c) for c in COMPARED_FIELDS])
    pairs = (valid.select("symbol", "trading_date", "file_path", "landed_at", values.alias("new"))
             .withColumn("old", F.lag("new").over(landed)).filter(F.col("old").isNotNull()))
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.col("old")[c].alias("old_value"), F.col("new")[c].alias("new_value"))
                       for c in COMPARED_FIELDS])
    changed = F.filter(fields, lambda f: ~f["old_value"].eqNullSafe(f["new_value"]))
    return pairs.select("symbol", "trading_date", "file_path", F.inline(changed))


def _value_counts(table: DataFrame, name: str) -> DataFrame:
    """Rows per value of each text column that has a rule."""
    columns = [c for c in table.columns if c in TEXT_LIMITS]
    values = table.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])))
    return (values.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count("*").alias("row_count"))
            .select(F.lit(name).alias("table_name"), "column_name", "value", "row_count"))


def rule_violations(bars: DataFrame, security: DataFrame, series: DataFrame) -> DataFrame:
    """Values that are too long, unknown statuses, and codes or symbols that their dimension lacks.

    One row per table, column, rule and value, with the number of rows that
    hold it. Text is compared exactly; NULL breaks no rule.
    """
    tables = {"daily": bars, "security": security, "series": series}
    counts = None
    for name, table in tables.items():
        own = _value_counts(table, name)
        counts = own if counts is None else counts.unionByName(own)
    references = {("daily", "code"): series.select("code"), ("security", "code"): series.select("code"),
                  ("daily", "symbol"): security.select("symbol")}
    known, refers = None, F.lit(False)
    for (table, column), values in references.items():
        own = values.toDF("value").distinct().select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", F.lit(True).alias("known"))
        known = own if known is None else known.unionByName(own)
        refers = refers | ((F.col("table_name") == table) & (F.col("column_name") == column))
    limit = F.create_map(*[F.lit(x) for pair in TEXT_LIMITS.items() for x in pair])[F.col("column_name")]
    broken = F.array_compact(F.array(
        F.when(F.char_length("value") > limit, F.lit("length")),
        F.when((F.col("column_name") == "status") & ~F.col("value").isin(STATUSES), F.lit("status")),
        F.when(refers & F.col("known").isNull(), F.lit("reference"))))
    return (counts.join(known, ["table_name", "column_name", "value"], "left")
            .select("table_name", "column_name", F.explode(broken).alias("rule"), "value", "row_count"))
