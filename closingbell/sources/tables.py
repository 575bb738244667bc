"""Access to the input tables of a data folder.

A data folder holds one Parquet dataset per table (``bhav_legacy.parquet``,
``bhav_current.parquet``, ``security_master.parquet`` ...). Reads are lazy, so
Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LEGACY_LINES = "bhav_legacy"
CURRENT_LINES = "bhav_current"
THIN_LINES = "bhav_thin"
RESTATED_LINES = "bhav_restated"
RAW_FILES = "raw_files"
SECURITY_MASTER = "security_master"
SERIES_MASTER = "series_master"
PROFILE_RESPONSES = "profile_responses"
REFRESH_LOG = "refresh_log"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read table ``name`` of ``data_dir``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


class InputTables:
    """The raw tables of one data folder, read on demand."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def legacy_lines(self) -> DataFrame:
        return self.read(LEGACY_LINES)

    @property
    def current_lines(self) -> DataFrame:
        return self.read(CURRENT_LINES)

    @property
    def thin_lines(self) -> DataFrame:
        """Lines of thinly traded securities, in the legacy layout."""
        return self.read(THIN_LINES)

    @property
    def restated_lines(self) -> DataFrame:
        """Lines of further restated deliveries, in the current layout."""
        return self.read(RESTATED_LINES)

    @property
    def raw_files(self) -> DataFrame:
        """Whole daily price files as they landed."""
        return self.read(RAW_FILES)

    @property
    def security_master(self) -> DataFrame:
        return self.read(SECURITY_MASTER)

    @property
    def series_master(self) -> DataFrame:
        return self.read(SERIES_MASTER)

    @property
    def profile_responses(self) -> DataFrame:
        return self.read(PROFILE_RESPONSES)

    @property
    def refresh_log(self) -> DataFrame:
        return self.read(REFRESH_LOG)
