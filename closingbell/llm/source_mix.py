"""Mix sources to target weights by repeating and sampling whole documents.

A source whose target is r times its size contributes every document floor(r)
times for certain. The rest of the target is drawn by Pareto order sampling:
each document gets a random number whose odds are divided by the odds of its
inclusion, and the documents with the least ratios are taken until the target
is reached. Longer documents get higher odds.

A source may hold most of the corpus, so its documents are never sorted in one
place: two rounds of bounded histograms find where the sample ends, and only
the few documents in the last bin are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbell.llm.joins import counted
from closingbell.session import checkpoint_root

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BINS = 4096


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    words = F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]"), ""))
    return words.cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Words each source should give: source, source_size and target.

    Weights go to the sources in order of their names, null last, and repeat.
    Together the targets equal the corpus. No target exceeds ``most`` times
    its source; what is cut off goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    sources = sources.withColumn("weight", weight.cast("double"))
    # The sources that reach their limit first are those with the least limit per weight.
    full = most * F.col("source_size") / F.col("weight")
    order = Window.orderBy(full, F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(most * F.sum("source_size").over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    # From the first source that stays below its limit on, all get the same level per weight.
    level = F.first(F.when(full * weight_left > left, left / weight_left), ignorenulls=True).over(everything)
    return sources.withColumn("level", level).select(
        "source", "source_size", (F.least(full, F.coalesce("level", full)) * F.col("weight")).alias("target"))


def _join_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Attach values of each row's source; without them, rows drop out."""
    named = counted(sources.withColumnRenamed("source", "_source"))
    return rows.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def _place(seed: int) -> Column:
    """A document's place in the Pareto order, from 0 to 1: its random odds divided by its inclusion odds."""
    share = F.col("wanted") / F.col("source_size")
    chance = F.least(share * F.ln(F.col("size") + 1) / F.col("typical"), F.lit(0.999999))
    draw = (F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    ratio = (draw / (1 - draw)) / (chance / (1 - chance))
    return F.when((F.col("wanted") > 0) & (F.col("size") > 0), ratio / (1 + ratio))


def _narrowed(drawn: DataFrame, search: DataFrame) -> DataFrame:
    """Cut each source's search range down to the bin in which the wanted words are reached."""
    width = (F.col("high") - F.col("low")) / BINS
    bins = (_join_sources(drawn, search).filter("place >= low and place < high")
            .groupBy("source", "wanted", "low", "high", "below",
                     F.least(F.floor((F.col("place") - F.col("low")) / width), F.lit(BINS - 1)).alias("bin"))
            .agg(F.sum("size").alias("words"))
            .withColumn("reached", F.col("below") + F.sum("words").over(Window.partitionBy("source").orderBy("bin"))))
    last = F.min_by(F.struct("*"), "bin").alias("last")
    return (bins.filter("reached >= wanted").groupBy("source").agg(last).select("last.*")
            .select("source", "wanted", (F.col("low") + F.col("bin") * width).alias("low"),
                    (F.col("low") + (F.col("bin") + 1) * width).alias("high"),
                    (F.col("reached") - F.col("words")).alias("below")).checkpoint())


def plan_mix(documents: DataFrame, seed: int = 7) -> DataFrame:
    """What each source gives: source_size, target, and what ``mixed`` needs to count a document's copies.

    ``documents`` has columns ``doc_id``, ``source`` and ``size`` and is read
    several times.
    """
    checkpoint_root(documents.sparkSession)
    typical = documents.groupBy("source").agg(
        (F.sum(F.ln(F.col("size") + 1) * F.col("size")) / F.nullif(F.sum("size"), F.lit(0))).alias("typical"))
    copies = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    targets = source_targets(documents)
    sources = (targets.join(typical.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
               .drop("_source").withColumn("whole", F.floor(copies + 1e-9).cast("int"))
               .withColumn("wanted", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
               .checkpoint())
    drawn = (_join_sources(documents, sources).select("source", "size", _place(seed).alias("place"))
             .filter("place is not null"))
    search = sources.filter("wanted > 0").select(
        "source", "wanted", F.lit(0.0).alias("low"), F.lit(1.001).alias("high"), F.lit(0).cast("long").alias("below"))
    for _ in range(2):
        search = _narrowed(drawn, search)

    near = _join_sources(drawn, search)
    in_order = Window.partitionBy("source").orderBy("place")
    last = (near.filter("place >= low and place < high")
            .withColumn("reached", F.col("below") + F.sum("size").over(in_order)).filter("reached <= wanted")
            .groupBy("source").agg(F.max("place").alias("last"), F.max("reached").alias("reached")))
    ends = (search.join(last.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left")
            .select("source", "low", F.coalesce("last", F.lit(-1.0)).alias("last"),
                    (F.col("wanted") - F.coalesce("reached", "below")).alias("gap")).checkpoint())
    # One more document closes the gap as well as any can.
    off = F.abs(F.col("size") - F.col("gap"))
    extra = (_join_sources(drawn, ends).filter((F.col("place") >= F.col("low")) & (F.col("place") > F.col("last")))
             .filter(off < F.col("gap")).groupBy("source").agg(F.min_by("place", F.struct(off, "place")).alias("extra")))
    for part in (ends.drop("gap"), extra):
        sources = (sources.join(part.withColumnRenamed("source", "_source"),
                                F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source"))
    return sources.checkpoint()


def mixed(documents: DataFrame, plan: DataFrame, seed: int = 7) -> DataFrame:
    """``documents`` with source_size, target and ``copies``, the times that the mix takes each document.

    Draws depend on id, size and seed only, so reruns agree and repeated rows
    are taken or left together. Documents without words are taken 0 times.
    """
    place = F.col("place")
    picked = (place < F.col("low")) | (place <= F.col("last")) | (place == F.col("extra"))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.coalesce(picked, F.lit(False)).cast("int")).otherwise(0)
    return (_join_sources(documents, plan).withColumn("place", _place(seed))
            .withColumn("copies", copies).select(*documents.columns, "source_size", "target", "copies"))
