"""Near-duplicate texts by SimHash.

A text's fingerprint has 64 bits; each is set if it is set in more than half
of the hashes of the text's word shingles. Texts whose fingerprints differ in
few bits are linked, and linked texts form a group.

To find links, the 64 bits are cut into blocks. Two fingerprints that differ
in few bits agree on most blocks, so fingerprints are gathered by every
choice of blocks that must agree. Inside such a bucket the comparison is
bit-sliced: a machine word holds one bit of 64 fingerprints, carry-save
counters add up 64 distances at once, and a word is abandoned when all its
distances exceed the limit. A bucket passes on one link per fingerprint, not
one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell.llm.components import component_roots
from closingbell.llm.spans import each_text
from closingbell.session import checkpoint_root

SEED = 42
AGREEING = 4  # blocks that must agree; at most 2**22 fingerprints share a bucket for a distance of 2
COMPARED = 1 << 16  # words of 64 distances computed together
ALL = np.uint64(2 ** 64 - 1)


def text_fingerprint(text: str, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number; 0 for a text without words.

    Only A-Z are lower-cased and only ASCII white space parts words. A text
    with fewer words than a shingle counts as one shingle.
    """
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    set_in = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text column (long); a null text has no words."""
    return each_text(lambda t: text_fingerprint(t, shingle_words), F.coalesce(text, F.lit("")), "long", once=True)


def _bit_planes(prints: np.ndarray) -> np.ndarray:
    """For every 64 fingerprints (a block), 64 words: word b holds bit b of each."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.transpose(0, 2, 1), axis=2, bitorder="little")).view("<u8")[:, :, 0]


def close_lanes(queries: np.ndarray, planes: np.ndarray, blocks: np.ndarray, distance: int) -> np.ndarray:
    """For each query, a word whose bit i is set if fingerprint i of its block differs in at most ``distance`` bits."""
    width = max(1, distance.bit_length())
    spare = (1 << width) - 1 - distance  # counters start here, so that they overflow just beyond the limit
    counters = [np.full(len(queries), ALL if spare >> i & 1 else 0, np.uint64) for i in range(width)]
    beyond, alive = np.zeros(len(queries), np.uint64), np.arange(len(queries))
    out = np.zeros(len(queries), np.uint64)
    for bit in range(64):
        carry = planes[blocks, bit] ^ -(queries >> np.uint64(bit) & np.uint64(1))
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        beyond |= carry
        if bit % 8 == 7:
            stay = beyond != ALL
            queries, blocks, beyond, alive = queries[stay], blocks[stay], beyond[stay], alive[stay]
            counters = [counter[stay] for counter in counters]
    out[alive] = ~beyond
    return out


def group_links(buckets: list[np.ndarray], distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the fingerprints of each bucket as their distances do, one per fingerprint at most."""
    sizes = np.array([len(b) for b in buckets])
    words = -(-sizes // 64)
    first_block = np.cumsum(words) - words
    lanes = np.concatenate([np.arange(n) + 64 * at for n, at in zip(sizes, first_block)])
    prints, real = np.zeros(64 * words.sum(), np.uint64), np.zeros(64 * words.sum(), bool)
    prints[lanes], real[lanes] = np.concatenate(buckets).astype(np.int64).view(np.uint64), True
    planes, used = _bit_planes(prints), np.packbits(real, bitorder="little").view("<u8")
    # Each fingerprint meets its own block and the later ones of its bucket.
    last_block = np.repeat(first_block + words, sizes)
    meets = last_block - lanes // 64
    root = np.arange(len(prints))
    ends = np.cumsum(meets)
    at = 0
    while at < len(lanes):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + COMPARED, "right")))
        own, times = lanes[at:to], meets[at:to]
        query = np.repeat(own, times)
        block = query // 64 + np.arange(len(query)) - np.repeat(np.cumsum(times) - times, times)
        close = close_lanes(prints[query], planes, block, distance) & used[block]
        some = np.flatnonzero(close)
        pair, lane = np.nonzero(np.unpackbits(close[some].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        _join(root, query[some[pair]], 64 * block[some[pair]] + lane)
        at = to
    linked = np.flatnonzero(root != np.arange(len(root)))
    return prints[linked].view(np.int64), prints[root[linked]].view(np.int64)


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of linked pairs; ``root`` names each member's group by its least member."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def _links(distance: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                buckets = [members.values.to_numpy() for members in batch.column("members")]
                links = np.unique(np.stack(group_links(buckets, distance)), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(end, pa.int64()) for end in links], names=["a", "b"])

    return find


def close_links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links between distinct fingerprints (one long column) that join all within ``distance`` bits."""
    bounds = [round(64 * i / (distance + AGREEING)) for i in range(distance + AGREEING + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, AGREEING)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    prints = prints.toDF("print")
    keys = F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(mask)) for mask in signed]))
    return (prints.select("print", keys.alias("choice", "key"))
            .groupBy("choice", "key").agg(F.collect_list("print").alias("members"))
            .filter(F.size("members") > 1).select("members")
            .mapInArrow(_links(distance), "a long, b long"))


def near_duplicate_groups(documents: DataFrame, distance: int = 2) -> DataFrame:
    """Fingerprints with the least ``doc_id`` of their group (null if it has none), as ``component_id``.

    ``documents`` has columns ``doc_id`` and ``fingerprint`` and is read more
    than once.
    """
    prints = documents.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    roots = component_roots(close_links(prints.select("fingerprint"), distance))
    rooted = (prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    groups = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return rooted.join(groups, "root").select("fingerprint", "component_id", "least_id", "root")


def without_near_duplicates(documents: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """One document of each group of near duplicates: that with the least ``doc_id``.

    Documents without an id stay only where no other of their group has one,
    and of repeated rows with the same id and fingerprint one stays.
    """
    checkpoint_root(documents.sparkSession)
    prints = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    groups = near_duplicate_groups(documents.select("doc_id", prints).checkpoint(), distance)
    # If ids repeat, the least id of a group can stand at several fingerprints: the least of them stays.
    kept = (groups.filter(F.col("least_id").eqNullSafe(F.col("component_id")))
            .groupBy("root").agg(F.min("fingerprint").alias("fingerprint"), F.first("component_id").alias("kept_id"))
            .select("fingerprint", F.coalesce("kept_id", "fingerprint").alias("key")))
    # Texts are shuffled once, by the same columns for both steps. Rows travel whole, so columns can bear any name.
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id"), prints)
    rows = rows.select("row", "fingerprint", F.coalesce("doc_id", "fingerprint").alias("key"))
    return (rows.join(kept, ["fingerprint", "key"], "left_semi").dropDuplicates(["fingerprint", "key"]).select("row.*"))
