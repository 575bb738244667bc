"""Keep the stored daily bars current as price-line drops land.

Landed lines arrive as Parquet drops in two folders, one per file layout;
each drop holds whole price files. A file stream over each folder feeds
``foreachBatch``, which merges the batch into the store with the same
repeatable, order-independent merge as the batch loader: the latest-landed
delivery of a session wins, so a late or restated file of any age replaces
its session's bars and nothing is dropped as too late (no watermark). The
stream checkpoint records which drops were processed, so a restarted query
resumes with only new drops; a batch retried after a failure rewrites the
same rows and the same run partitions, so it changes nothing.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from closingbell.plans import pipeline as pp
from closingbell.sources import price_files as pf
from closingbell.sources import price_lines as pl
from closingbell.sources.store import TableStore

# The fixed schema of Spark's binary file source, which a stream must state.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
# Files may keep an old modification time when they are copied here; by default, Spark passes over those.
ANY_AGE = "36500d"
LEGACY_FOLDER = "legacy"
CURRENT_FOLDER = "current"


def landed_line_stream(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed price lines of both layouts, streamed from the drops under ``landing_root``."""
    def reader(schema):
        r = spark.readStream.schema(schema)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return r

    legacy = reader(pl.LEGACY_RAW_SCHEMA).parquet(os.path.join(landing_root, LEGACY_FOLDER, "*"))
    current = reader(pl.CURRENT_RAW_SCHEMA).parquet(os.path.join(landing_root, CURRENT_FOLDER, "*"))
    return pl.all_lines(legacy, current)


def landed_file_stream(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed price lines of the daily CSV and zipped CSV files landing anywhere under ``landing_root``.

    Each file is read whole, so a batch always holds complete files; the
    file's modification time is its landing time.
    """
    limit = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    scanned = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).options(maxFileAge=ANY_AGE, **limit)
               .option("pathGlobFilter", "*.{csv,zip}").option("recursiveFileLookup", "true").load(landing_root))
    return pf.typed_lines(pf.file_records(pf.as_files(scanned)))


def merge_batch(store_root: str, refresh_derived: bool = False):
    """The ``foreachBatch`` function: merge one batch of lines into the store."""
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = TableStore(spark, store_root)
        logged_at = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
        run_id = f"batch-{batch_id:08d}"
        earlier = pp.unfinished_dates(store) if refresh_derived else None
        changed = pp.load_lines(store, batch, run_id, logged_at)
        if refresh_derived:
            pp.refresh_derived(store, run_id, logged_at, earlier, changed)
    return process


def start_daily_bar_stream(spark: SparkSession, landing_root: str, store_root: str, checkpoint_location: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None,
                           refresh_derived: bool = False, processing_time: str = "1 minute") -> StreamingQuery:
    """Start the stream; with ``available_now`` it drains the landed drops and stops."""
    lines = landed_line_stream(spark, landing_root, max_files_per_trigger)
    return _start(lines, store_root, checkpoint_location, available_now, refresh_derived, processing_time)


def start_daily_file_stream(spark: SparkSession, landing_root: str, store_root: str, checkpoint_location: str,
                            available_now: bool = True, max_files_per_trigger: int | None = None,
                            refresh_derived: bool = False, processing_time: str = "1 minute") -> StreamingQuery:
    """Start the stream over landed daily files (CSV and zipped CSV); same merge and resume rules."""
    lines = landed_file_stream(spark, landing_root, max_files_per_trigger)
    return _start(lines, store_root, checkpoint_location, available_now, refresh_derived, processing_time)


def _start(lines: DataFrame, store_root: str, checkpoint_location: str, available_now: bool,
           refresh_derived: bool, processing_time: str) -> StreamingQuery:
    writer = (lines.writeStream.foreachBatch(merge_batch(store_root, refresh_derived))
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
