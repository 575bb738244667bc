"""Approximate nearest neighbours by cosine, with an inverted multi-index.

Each half of a vector is quantised with a codebook of its own, so a pair of
centroids names a cell and K centroids a side give K x K cells. A query visits
cells in order of their summed distance, taken from a heap, until they hold
enough vectors, and the vectors of those cells are ranked by their exact
cosine.

The codebooks are fitted on a bounded sample; every vector is indexed. Cells
that share a first centroid are stored together in slices of bounded size, so
a frequent vector spreads over many tasks. Of identical vectors only as many
are kept as one answer can hold, those with the smallest ids.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.session import checkpoint_root

SLICE_ROWS = 20_000  # vectors ranked together
SLICE_QUERIES = 4_096
BATCH_QUERIES = 256


class Codebooks(NamedTuple):
    first: np.ndarray
    second: np.ndarray


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(1)[:, None] + (centroids ** 2).sum(1) - 2 * points @ centroids.T


def fit_centroids(points: np.ndarray, count: int, steps: int = 12) -> np.ndarray:
    """Lloyd's k-means from evenly spaced starting points."""
    centroids = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)]
    for _ in range(steps):
        nearest = squared_distances(points, centroids).argmin(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        members = np.bincount(nearest, minlength=len(centroids))[:, None]
        centroids = np.where(members > 0, sums / np.maximum(members, 1), centroids)
    return centroids


def cells_to_visit(first: np.ndarray, second: np.ndarray, held: np.ndarray, wanted: int) -> np.ndarray:
    """Cells (first x second centroid) nearest by summed distance that together hold ``wanted`` vectors."""
    rows, columns = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
    a, b, sizes = first[rows].tolist(), second[columns].tolist(), held.tolist()
    visited = np.zeros(held.shape, bool)
    heap, found = [(a[0] + b[0], 0, 0)], 0
    while heap and found < wanted:
        _, i, j = heapq.heappop(heap)
        visited[rows[i], columns[j]] = True
        found += sizes[rows[i]][columns[j]]
        if j + 1 < len(b):
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
    return visited


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of length one, in double precision."""
    rows = np.stack(vectors).astype(np.float64)
    rows /= abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows ** 2).sum(axis=1, keepdims=True))


def _quantise(books: Codebooks) -> Callable:
    def quantise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        half = books.first.shape[1]
        for batch in batches:
            if len(batch):
                rows = _matrix(batch["vector"])
                yield batch.assign(first=squared_distances(rows[:, :half], books.first).argmin(1),
                                   second=squared_distances(rows[:, half:], books.second).argmin(1))

    return quantise


def _probe(books: Codebooks, held: np.ndarray, slices: np.ndarray, wanted: int) -> Callable:
    """For each query, one row for every slice that holds cells it visits."""
    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        half = books.first.shape[1]
        for batch in batches:
            out = []
            for query, vector, part in zip(batch["id"], batch["vector"], batch["part"]):
                row = _matrix([vector])
                visited = cells_to_visit(squared_distances(row[:, :half], books.first)[0],
                                         squared_distances(row[:, half:], books.second)[0], held, wanted)
                out += [(query, vector, part, first, piece, np.packbits(visited[first]).tobytes())
                        for first in np.flatnonzero(visited.any(axis=1)) for piece in range(slices[first])]
            yield pd.DataFrame(out, columns=["id", "vector", "part", "first", "slice", "visited"])

    return probe


def _rank(k: int) -> Callable:
    def rank(entries: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        """The k nearest vectors of one slice to each query that visits it."""
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(entries) and len(queries):
            rows, ids, seconds = _matrix(entries["vector"]), entries["id"].to_numpy(), entries["second"].to_numpy()
            for at in range(0, len(queries), BATCH_QUERIES):
                batch = queries.iloc[at:at + BATCH_QUERIES]
                asked, own = _matrix(batch["vector"]), batch["id"].to_numpy()
                visited = np.unpackbits(np.frombuffer(b"".join(batch["visited"]), np.uint8).reshape(len(batch), -1),
                                        axis=1)
                near = np.where((visited[:, seconds] == 1) & (own[:, None] != ids), asked @ rows.T, -np.inf)
                least = -np.partition(-near, min(k, near.shape[1]) - 1, axis=1)[:, min(k, near.shape[1]) - 1]
                # Ties within rounding stay in; the sums below are the same for identical vectors.
                query, entry = np.nonzero((near >= least[:, None] - 1e-12) & (near > -np.inf))
                out.append(pd.DataFrame({"query_id": own[query], "vec_id": ids[entry],
                                         "score": (asked[query] * rows[entry]).sum(axis=1)}))
        found = pd.concat(out).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return found.groupby("query_id").head(k)

    return rank


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a finite, non-zero vector."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, centroids: int = 64, sample: int = 16_384,
            share: float = 0.5, at_least: int = 5_000) -> DataFrame:
    """The ``k`` vectors found nearest to each query: query_id, rank, vec_id and score (cosine).

    Both inputs have columns ``id`` (long) and ``vector`` (array of numbers).
    A query's own id is no answer to it; ties go to the smaller id. A query
    visits cells that hold ``share`` of all vectors, and ``at_least`` so many:
    vectors without clusters need a large share for a good recall. Vectors
    that are null, zero or hold null or non-finite components take no part,
    nor do those whose length differs from the most frequent one.
    """
    checkpoint_root(vectors.sparkSession)
    vectors, queries = usable(vectors.select("id", "vector")), usable(queries.select("id", "vector"))
    length = vectors.agg(F.mode(F.size("vector"))).first()[0]
    if length is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors, queries = (x.filter(F.size("vector") == length) for x in (vectors, queries))

    fitted = _matrix(vectors.orderBy(F.xxhash64("id"), "id").limit(sample).toPandas()["vector"])
    half = (length + 1) // 2
    books = Codebooks(fit_centroids(fitted[:, :half], centroids), fit_centroids(fitted[:, half:], centroids))

    copies = Window.partitionBy("vector").orderBy("id")
    indexed = (vectors.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).drop("copy")
               .mapInPandas(_quantise(books), "id long, vector array<double>, first int, second int").checkpoint())
    held = np.zeros((len(books.first), len(books.second)), np.int64)
    for first, second, count in indexed.groupBy("first", "second").count().collect():  # one row a cell
        held[first, second] = count
    slices = np.ceil(held.sum(axis=1) / SLICE_ROWS).astype(int)
    parts = math.ceil(queries.count() / SLICE_QUERIES)
    wanted = max(at_least, math.ceil(share * held.sum()))

    asked = (queries.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(max(1, parts))).cast("int"))
             .repartition("id")
             .mapInPandas(_probe(books, held, slices, wanted),
                          "id long, vector array<double>, part int, first int, slice int, visited binary"))
    piece = F.pmod(F.xxhash64("id"), F.element_at(F.lit(np.maximum(slices, 1).tolist()), F.col("first") + 1))
    entries = (indexed.withColumn("slice", piece.cast("int"))
               .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(max(1, parts) - 1)))))
    keys = ["first", "slice", "part"]
    found = (entries.groupBy(*keys).cogroup(asked.groupBy(*keys))
             .applyInPandas(_rank(k), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
