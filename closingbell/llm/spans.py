"""Text spans found by the scanners: their column type and how reports write them.

A span is a kind with a start and an end in code points, the end exclusive.
``base`` marks spans that a scanner's plain rules found; the others rest on
what stands near them.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BATCH_LIMIT, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "2m"
SPANS = "array<struct<kind:string,start:int,end:int,base:boolean,score:double,link:int>>"


def hand_over_in_small_batches(spark: SparkSession) -> None:
    """Let Spark pass texts to Python a few megabytes at a time, unless the session sets a limit of its own.

    By default a batch has 10,000 rows however long they are, and each running task holds several copies of it.
    """
    spark.conf.set(BATCH_LIMIT, spark.conf.get(BATCH_LIMIT, BATCH_BYTES))


def each_text(function: Callable[[str], object], text: Column, returns: str, once: bool = False) -> Column:
    """``function`` of every text in the column; null stays null.

    With ``once``, Spark doesn't evaluate it again for filters that it derives from a join on the result.
    """
    kind = to_arrow_type(DataType.fromDDL(returns))
    hand_over_in_small_batches(SparkSession.active())

    @F.arrow_udf(returns)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else function(t) for t in texts.to_pylist()], kind)

    return (apply.asNondeterministic() if once else apply)(text)


def each_spans(find: Callable[[str], list[tuple]], text: Column) -> Column:
    """The spans that ``find`` gives for every text, as a column of type ``SPANS``."""
    names = [field.name for field in DataType.fromDDL(SPANS).elementType]
    return each_text(lambda t: [dict(zip(names, span)) for span in find(t)], text, SPANS)


def count_kind(spans: Column, kind: str) -> Column:
    """Number of base spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["base"] & (s["kind"] == kind))).cast("long")


def written(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas in the order given."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def base_digest(spans: Column) -> Column:
    """SHA-256, in lower-case hex, of the base spans as written."""
    return F.sha2(written(F.filter(spans, lambda s: s["base"])), 256)
