"""Loading jobs: line normalisation, per-file choice, deliveries, dimensions."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from closingbell.plans import dimensions_sql, loading
from tests.oracle import assert_same_rows

CASES = [
    ("load_daily_bars", loading.DAILY_BARS_SQL),
    ("price_lines", loading.PRICE_LINES_SQL),
    ("quarantine_rows", loading.QUARANTINE_ROWS_SQL),
    ("session_date_mismatches", loading.SESSION_DATE_MISMATCHES_SQL),
    ("register_series", loading.REGISTER_SERIES_SQL),
    ("register_securities", loading.REGISTER_SECURITIES_SQL),
    ("daily_changes", loading.DAILY_CHANGES_SQL),
    ("strict_rejects", loading.STRICT_REJECTS_SQL),
    ("import_bars_strict", dimensions_sql.IMPORT_BARS_STRICT_SQL),
    ("changed_dates", dimensions_sql.CHANGED_DATES_SQL),
    ("parse_profiles", dimensions_sql.PARSE_PROFILES_SQL),
    ("enrichment_candidates", dimensions_sql.ENRICHMENT_CANDIDATES_SQL),
    ("enrich_securities", dimensions_sql.ENRICH_SECURITIES_SQL),
    ("enrichment_summary", dimensions_sql.ENRICHMENT_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, medium_dir, name, sql):
    assert_same_rows(getattr(loading, name)(spark, medium_dir), medium_dir, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same_rows(getattr(loading, name)(spark, odd_dir), odd_dir, sql)


def test_one_choice_gives_the_latest_bars_and_the_faulty_lines(spark):
    """Two deliveries of a session, made up for the test; the later one lacks a price of one symbol."""
    from closingbell.operators.bars import chosen_lines
    from closingbell.sources import price_lines as pl

    def line(path, number, symbol, price, day):
        return (path, number, symbol, "EQ", price, "9", "7", "8", "8", "8", "10", "80", "03-JUN-2019", "1", "", datetime.datetime(2019, 6, day))

    first, second = "a/cm03JUN2019bhav.csv.zip", "b/cm03JUN2019bhav.csv.zip"
    raw = spark.createDataFrame([line(first, 2, "ONE", "8", 3), line(first, 3, "TWO", "8", 3), line(second, 2, "ONE", "", 4),
                                 line(second, 3, "TWO", "8", 4)], pl.LEGACY_RAW_SCHEMA)
    latest, faulty = chosen_lines(pl.legacy_to_lines(raw))
    assert {(row.symbol, row.file_path) for row in latest.collect()} == {("ONE", first), ("TWO", second)}
    assert [(row.symbol, row.file_path, row.reason) for row in faulty.collect()] == [("ONE", second, "open_price")]


def test_session_dates_of_file_names(spark):
    from closingbell.functions.dates import file_session_date

    names = {"x/cm03JUN2019bhav.csv.zip": "2019-06-03", "x/sec_bhavdata_full_01082024.csv": "2024-08-01", "cm31jUl2024bhav.csv": "2024-07-31",
             "20240801_01AUG2024.csv": "2024-08-01", "cm31FEB2024bhav.csv": None, "cm05ANF2020bhav.csv": None, "2024-08-01": None, "": None}
    rows = spark.createDataFrame([(name,) for name in names], "name string").select(
        "name", file_session_date(F.col("name")).cast("string").alias("date")).collect()
    assert {row.name: row.date for row in rows} == names
