"""Cut a corpus into shards of nearly equal size, with equal texts in the same shard.

Texts are ordered by their hash, and every 65,536th part of the hash range is
one atomic unit, so that copies of a text always stay together. A binary
search over the ordered unit sizes finds the smallest capacity with which all
units fit into the shards: each try fills one shard after another greedily.
Of the cuts that keep this capacity, those nearest to equal parts are taken.

Only the sizes of the units come to Spark's driver, at most 65,536 numbers
whatever the corpus. Rows are placed by comparing their unit with the cuts.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbell.session import checkpoint_root

UNITS_LOG2 = 16
ROWS_NUMBERED_TOGETHER = 100_000


def _filled(ends: list[int], start: int, capacity: int) -> int:
    """The unit that the next shard starts with, if this one takes all that fits from ``start`` on."""
    return bisect_right(ends, ends[start] + capacity) - 1


def smallest_capacity(ends: list[int], shards: int) -> int:
    """The least capacity with which units, given by the running sums of their sizes, fit into the shards in order."""
    def fits(capacity: int) -> bool:
        start = 0
        for _ in range(shards):
            start = _filled(ends, start, capacity)
        return ends[start] == ends[-1]

    low, high = math.ceil(ends[-1] / shards), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def cuts(sizes: list[int], shards: int) -> list[int]:
    """First unit of every shard but the first: no shard exceeds the smallest capacity, and all are as equal as it allows."""
    ends = [0, *accumulate(sizes)]
    capacity, earliest = smallest_capacity(ends, shards), [len(sizes)]
    for _ in range(shards - 1):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - capacity))
    found = [0]
    for shard, least in zip(range(1, shards), reversed(earliest[1:])):
        even = ends[-1] * shard / shards
        near = bisect_left(ends, even)
        near -= near > 0 and even - ends[near - 1] < ends[near] - even
        found.append(min(max(near, least, found[-1]), _filled(ends, found[-1], capacity)))
    return found[1:]


def oversized(sizes: list[int], shards: int) -> list[int]:
    """Units larger than a fair part of what the others leave, largest first; each gets a shard of its own."""
    order, left, apart = sorted(range(len(sizes)), key=lambda unit: -sizes[unit]), sum(sizes), []
    for unit in order[:shards - 1]:
        if sizes[unit] * (shards - len(apart)) <= left:
            break
        apart.append(unit)
        left -= sizes[unit]
    return apart


def _shard_of(unit: Column, sizes: list[int], shards: int) -> Column:
    apart = oversized(sizes, shards)
    alone = set(apart)
    inner = cuts([0 if unit in alone else size for unit, size in enumerate(sizes)], shards - len(apart))
    shard = F.size(F.filter(F.lit(inner), lambda first: first <= unit)) if inner else F.lit(0)
    own = None
    for number, large in enumerate(apart, shards - len(apart)):
        own = (F if own is None else own).when(unit == large, number)
    return shard if own is None else own.otherwise(shard)


def sharded(rows: DataFrame, shards: int, row: str = "row", size: str = "size", text_hash: str = "text_hash") -> DataFrame:
    """``row`` of every row with its ``shard`` (from 0) and ``slot``, its place in the shard (gapless from 0).

    ``size`` is a positive number and ``text_hash`` a 64-bit hash; rows with
    the same hash share a shard. If one unit exceeds a fair part, because a
    text has very many copies, it fills a shard alone and the others stay
    equal. Slots follow a hash of the row, so that neighbours are unrelated;
    rows that are equal throughout may swap places. An empty table gives none.

    ``rows`` is read three times.
    """
    spark = rows.sparkSession
    rows = rows.select(row, size, F.shiftrightunsigned(text_hash, 64 - UNITS_LOG2).cast("int").alias("unit"),
                       F.xxhash64(row).alias("mark"))
    sizes, counts = [0] * (1 << UNITS_LOG2), [0] * (1 << UNITS_LOG2)
    for unit in rows.groupBy("unit").agg(F.sum(size).alias("size"), F.count("*").alias("rows")).toLocalIterator():
        sizes[unit["unit"]], counts[unit["unit"]] = unit["size"], unit["rows"]
    placed = rows.withColumn("shard", _shard_of(F.col("unit"), sizes, shards).cast("int"))

    # A shard is numbered in parts, each by one task. Where a part starts follows from the sizes of those before it.
    parts = math.ceil(sum(counts) / ROWS_NUMBERED_TOGETHER) or 1
    placed = placed.withColumn("part", F.pmod("mark", F.lit(parts)).cast("int"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "part").count()
              .select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("mark"))
    return (placed.withColumn("within", within).join(starts, ["shard", "part"])
            .select(row, "shard", (F.col("start") + F.col("within") - 1).alias("slot")))


def text_bytes(text: Column) -> Column:
    """The UTF-8 bytes of a text column; none for null."""
    return F.encode(F.coalesce(text, F.lit("")), "UTF-8")


def write_shards(documents: DataFrame, folder: str, shards: int = 40, overhead: int = 16) -> None:
    """Write ``documents`` to a new ``folder`` as Parquet, one sub-folder for each shard.

    A document's size is that of its ``text`` plus ``overhead`` bytes for the
    other columns. The sub-folders are named by a column ``shard``, with
    underscores added if the documents have a column of this name.
    """
    checkpoint_root(documents.sparkSession)
    data, name = text_bytes(F.col("text")), "shard"
    while name.lower() in map(str.lower, documents.columns):
        name += "_"
    rows = documents.select(F.struct("*").alias("row"), (F.length(data) + overhead).alias("size"),
                            F.xxhash64(data).alias("text_hash"))
    sharded(rows, shards).select("row.*", F.col("shard").alias(name)).write.partitionBy(name).parquet(folder)
