"""Sharding, Merkle manifests and clusters against plain versions that hold everything in memory.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
from hashlib import sha256
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from closingbell.llm import centroids, merkle, sharding
from closingbell.session import scratch_path


def test_shards_have_the_least_capacity_and_are_even():
    draw = random.Random(1)
    for _ in range(300):
        sizes, shards = draw.choices([0, 1, 2, 5, 9, 30], k=draw.randint(1, 9)), draw.randint(1, 4)
        load = lambda cuts: [sum(sizes[a:b]) for a, b in zip([0, *cuts], [*cuts, len(sizes)])]
        best = min(max(load(cuts)) for cuts in combinations([*range(len(sizes) + 1)] * (shards - 1), shards - 1)
                   if list(cuts) == sorted(cuts))
        assert max(load(sharding.cuts(sizes, shards))) == best
    assert sharding.cuts([1] * 12, 4) == [3, 6, 9]
    assert sharding.oversized([5, 90, 5, 40, 5, 5], 4) == [1, 3] and sharding.oversized([3, 3, 3], 3) == []


def test_documents_fill_shards_evenly_and_copies_stay_together(spark):
    draw = random.Random(2)
    texts = [None, "", "é" * 50] + ["copied"] * 700 + [str(draw.random()) * draw.randint(1, 5) for _ in range(1_300)]
    documents = spark.createDataFrame([(i, t, i % 3) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    folder = scratch_path(spark, "shards")
    sharding.write_shards(documents.union(documents.filter("doc_id = 9")), folder, 8)
    rows = spark.read.parquet(folder).collect()
    assert sorted((r.doc_id, r.text, r.shard) for r in rows if r.text) == sorted(
        (i, t, i % 3) for i, t in [*enumerate(texts), (9, "copied")] if t)
    size, where = [0] * 8, {}
    for row in rows:
        size[row.shard_] += len((row.text or "").encode()) + 16
        where.setdefault(row.text or "", set()).add(row.shard_)
    assert all(len(shards) == 1 for shards in where.values())
    alone, = where["copied"]
    others = [s for i, s in enumerate(size) if i != alone]
    assert max(others) < 1.05 * min(others)


def test_slots_are_gapless_however_many_parts_number_them(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_NUMBERED_TOGETHER", 50)
    rows = spark.range(1_000).select(F.col("id").alias("row"), F.lit(1).alias("size"),
                                     F.when(F.col("id") < 400, 7).otherwise(F.xxhash64("id")).alias("text_hash"))
    slots = {}
    for row in sharding.sharded(rows, 5).collect():
        slots.setdefault(row.shard, []).append(row.slot)
    assert len(slots) == 5 and all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert sharding.sharded(rows.limit(0), 5).count() == 0


def _digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_digest(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def _proved(trees):
    """What a manifest holds, from whole trees in memory: name -> [(id, leaf, presented)]."""
    built = {name: _levels([leaf for _, leaf, _ in rows]) for name, rows in trees.items()}
    names = sorted(built, key=lambda name: (name is not None, (name or "").encode()))
    top = _levels([built[name][-1][0] for name in names])
    for name in names:
        for at, (own, leaf, value) in enumerate(trees[name]):
            siblings = ""
            for levels, place in ((built[name], at), (top, names.index(name))):
                for nodes in levels[:-1]:
                    run, child = nodes[place - place % 2:][:2], place % 2
                    siblings += "".join(run[:child] + run[child + 1:])
                    value, place = _digest(*run[:child], value, *run[child + 1:]), place // 2
            yield own, leaf, built[name][-1][0], top[-1][0], _digest(siblings), value


def test_manifest_equals_trees_in_memory(spark, monkeypatch):
    trees = {name: [(i, _digest(str(i)), _digest("altered") if i % 5 == 0 else _digest(str(i))) for i in range(count)]
             for name, count in ((None, 1), ("", 2), ("é", 9_000), ("z", 4_097), ("a=", 8_192))}
    rows = [(name, *row) for name, own in trees.items() for row in own]
    random.Random(3).shuffle(rows)
    table = spark.createDataFrame(rows, "tree string, id long, leaf string, presented string")
    assert sorted(map(tuple, merkle.manifest(table).collect())) == sorted(_proved(trees))
    single = table.filter("tree is null")
    assert [tuple(row) for row in merkle.manifest(single).collect()] == list(_proved({None: trees[None]}))
    assert merkle.manifest(table.limit(0)).count() == 0
    assert merkle.manifest(single.union(single)).count() == 2


def test_leaves_tell_null_from_text(spark):
    row = spark.createDataFrame([(12, None, "-", "é")], "a long, b string, c string, d string")
    assert row.select(merkle.leaf_digest(*map(F.col, "abcd"))).first()[0] == _digest("2:12", "-", "1:-", "2:é")


def test_transform_keeps_distances_and_is_undone():
    rows = np.random.default_rng(1).integers(-1000, 1000, (50, 16))
    coefficients = centroids.transformed(rows)
    assert (centroids.restored(coefficients) == rows).all()
    assert (((coefficients[0] - coefficients) ** 2).sum(1) == 16 * ((rows[0] - rows) ** 2).sum(1)).all()
    constant, alternating = centroids.transformed(np.array([[1] * 8, [1, -1] * 4]))
    assert constant.nonzero()[0].tolist() == [0] and alternating.nonzero()[0].tolist() == [7]  # coarse first


def _clustered(points, ids, count, rounds):
    order = sorted(range(len(ids)), key=lambda i: _digest(f"3:{ids[i]}"))
    centres = points[order[:count]]
    for step in range(rounds + 1):
        far = ((points[:, None] - centres) ** 2).sum(axis=2)
        own = far.argmin(axis=1)
        if step < rounds:
            centres = np.array([points[own == k].sum(0) // (own == k).sum() if (own == k).any() else c
                                for k, c in enumerate(centres)])
    return {i: (k, d) for i, k, d in zip(ids, own.tolist(), far.min(axis=1).tolist())}, centres.tolist()


def test_clusters_equal_plain_rounds(spark):
    draw = np.random.default_rng(2)
    middles = draw.normal(size=(6, 64)) * 3
    points = np.vstack([middles[draw.integers(0, 6, 900)] + draw.normal(size=(900, 64)), np.zeros((40, 64))])
    odd = [(5000, None), (5001, [1.0]), (5002, [float("nan")] * 64), (5003, [None] * 64), (5004, [float("inf")] * 64), (5005, [1e30] * 64)]
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)] + odd, "id long, vector array<double>")
    whole = np.floor(1024 * points).astype(np.int64)
    for rounds in (0, 1, 10):
        found, centres = centroids.clustered(table, rounds=rounds)
        want, want_centres = _clustered(whole, list(range(len(points))), 8, rounds)
        assert {r.id: (r.cluster, r.distance) for r in found.collect()} == want and centres == want_centres
    few, centres = centroids.clustered(table.filter("id in (3, 4, 5001)"))
    assert {r.distance for r in few.collect()} == {0} and len(centres) == 2
    none, centres = centroids.clustered(table.filter("id > 4999"))
    assert none.count() == 0 and centres == []
