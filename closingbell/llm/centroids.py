"""Cluster vectors around centroids, exactly and reproducibly, with integers only.

Vectors are scaled to integers and transformed by Walsh and Hadamard, which
keeps distances up to a constant factor and puts most of a difference into
few coarse coefficients. A search adds up squared differences from coarse to
fine and gives up a centroid once it is strictly worse than another; what
remains is compared over all coefficients. Sums are exact, so results depend
neither on how the rows are spread over tasks nor on lost executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.session import checkpoint_root

SCALE = 1024
LARGEST = 1 << 24  # as a scaled component: beyond, sums of squares would not fit 64 bits


def _butterflies(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of the rows, whose length is a power of two, in the order of the recursion."""
    width, half = rows.shape[1], 1
    while half < width:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(-1, width)
        half *= 2
    return rows


def _coarse_first(width: int) -> np.ndarray:
    """Positions of the coefficients by the number of sign changes of their basis functions."""
    signs = _butterflies(np.eye(width, dtype=np.int64))
    return np.argsort((signs[:, 1:] != signs[:, :-1]).sum(axis=1), kind="stable")


def transformed(rows: np.ndarray) -> np.ndarray:
    """Exact coefficients of integer rows, from coarse to fine."""
    return _butterflies(rows)[:, _coarse_first(rows.shape[1])]


def restored(coefficients: np.ndarray) -> np.ndarray:
    """The integer rows that ``transformed`` turns into these coefficients."""
    plain = np.empty_like(coefficients)
    plain[:, _coarse_first(coefficients.shape[1])] = coefficients
    return _butterflies(plain) // coefficients.shape[1]


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the nearest centroid (ties: the smaller number) and the squared distance; all are transformed."""
    width = rows.shape[1]
    row, centroid = (pair.ravel() for pair in np.indices((len(rows), len(centroids))))
    so_far, low, bound = np.zeros((len(rows), len(centroids)), np.int64), 0, None
    for high in sorted({max(1, width // part) for part in (8, 4, 2, 1)}):
        so_far[row, centroid] += ((rows[row, low:high] - centroids[centroid, low:high]) ** 2).sum(axis=1)
        if bound is None:  # no centroid beyond the one that looks nearest so far can win
            bound = ((rows - centroids[so_far.argmin(axis=1)]) ** 2).sum(axis=1)
        stays = so_far[row, centroid] <= bound[row]
        row, centroid, low = row[stays], centroid[stays], high
    whole = np.full_like(so_far, np.iinfo(np.int64).max)
    whole[row, centroid] = so_far[row, centroid]
    chosen = whole.argmin(axis=1)
    return chosen, whole[np.arange(len(rows)), chosen] // width


def _stored(length: int) -> Callable:
    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.floor(SCALE * batch.column("vector").flatten().to_numpy().reshape(-1, length)).astype(np.int64)
            kept = transformed(rows).astype("<i4")  # fits, as no component exceeds LARGEST and length is small
            yield pa.record_batch([batch.column("id"), pa.array([row.tobytes() for row in kept], pa.binary())],
                                  ["id", "coefficients"])

    return store


def _coefficients(batch: pa.RecordBatch) -> np.ndarray:
    joined = b"".join(batch.column("coefficients").to_pylist())
    return np.frombuffer(joined, "<i4").reshape(batch.num_rows, -1).astype(np.int64)


def _sums(centroids: np.ndarray) -> Callable:
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Members and summed coefficients of each cluster, once for a whole partition."""
        members, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            rows = _coefficients(batch)
            if len(rows):
                chosen, _ = nearest(rows, centroids)
                members += np.bincount(chosen, minlength=len(centroids))
                np.add.at(sums, chosen, rows)
        yield pa.record_batch([pa.array(range(len(centroids)), pa.int32()), pa.array(members), pa.array(sums.tolist())],
                              ["cluster", "members", "sums"])

    return add_up


def _assigned(centroids: np.ndarray) -> Callable:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                chosen, distance = nearest(_coefficients(batch), centroids)
                yield pa.record_batch([batch.column("id"), pa.array(chosen, pa.int32()), pa.array(distance, pa.int64())],
                                      ["id", "cluster", "distance"])

    return assign


def clustered(vectors: DataFrame, count: int = 8, rounds: int = 10, seed: int = 3,
              length: int = 64) -> tuple[DataFrame, list[list[int]]]:
    """``id``, ``cluster`` and squared ``distance`` of every vector, and the final centroids, both in units of 1/1024.

    ``vectors`` has columns ``id`` (long) and ``vector`` (array of numbers).
    Those that are null, have another length than ``length`` (a power of two)
    or hold null or non-finite components take no part, nor do components
    of 16,384 or more. Clustering starts with the ``count`` vectors whose ids
    hash lowest; if there are fewer, all of them are centroids. In each round
    every vector joins its nearest centroid, ties going to the smaller
    number, and a centroid moves to the floor of its members' mean; one
    without members stays. Repeated rows count each time.
    """
    checkpoint_root(vectors.sparkSession)
    limit = LARGEST / SCALE
    sound = F.forall("vector", lambda x: F.coalesce((x > -limit) & (x < limit), F.lit(False)))
    kept = vectors.select("id", F.col("vector").cast("array<double>").alias("vector"))
    kept = kept.filter((F.size("vector") == length) & sound)
    kept = kept.mapInArrow(_stored(length), "id long, coefficients binary").checkpoint()

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "coefficients").limit(count).select("coefficients").toArrow()
    if not first.num_rows:
        return vectors.sparkSession.createDataFrame([], "id long, cluster int, distance long"), []
    centroids = np.concatenate([_coefficients(batch) for batch in first.to_batches()])
    for _ in range(rounds):
        found = (kept.mapInArrow(_sums(centroids), "cluster int, members long, sums array<long>").groupBy("cluster")
                 .agg(F.sum("members"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(length)])).collect())
        moved = restored(centroids)
        for cluster, members, sums in found:
            if members:
                moved[cluster] = restored(np.array([sums]))[0] // members
        before, centroids = centroids, transformed(moved)
        if (before == centroids).all():  # so would all further rounds leave them
            break
    return kept.mapInArrow(_assigned(centroids), "id long, cluster int, distance long"), restored(centroids).tolist()
