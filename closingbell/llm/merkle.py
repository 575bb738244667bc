"""A Merkle tree over the rows of a dataset, to prove single rows and to recompute roots after a change.

Rows are leaves, ordered within their tree; while more than one node remains,
every two consecutive ones hash to their parent, and the roots of all trees
are joined in the same way. Trees are built in blocks of 4,096 nodes, each by
one task, so a tree may hold any share of the rows.

A parent keeps a copy of its running SHA-256 state from before each child.
Putting another value in a child's place resumes that state and only hashes
the replacement and what stands to the right of it.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbell.llm.joins import counted
from closingbell.session import checkpoint_root

CHILDREN, LEVELS = 2, 12
BLOCK = CHILDREN ** LEVELS
TOP = "tree string, at long, digest string, nodes long"
PATH = "tree string, at long, path array<string>, subroot string"
FOLDED = "id long, leaf string, subroot string, proof_sha256 string, folded_root string"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256, in lower-case hex, of the fields; each is written with its length in bytes, so no two rows read alike."""
    text = [field.cast("string") for field in fields]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.sha2(F.concat(*written), 256)


class Slot:
    """A child's place in its parent: the hash state before it, and the digests to its left and right."""

    __slots__ = ("state", "left", "right")

    def __init__(self, left: bytes, right: bytes, state=None):
        self.state, self.left, self.right = state or sha256(left), left, right

    def parent(self, child: bytes) -> bytes:
        """The parent's digest with ``child`` in this place."""
        state = self.state.copy()
        state.update(child + self.right)
        return state.hexdigest().encode()


def block_slots(digests: list[bytes], whole: bool) -> tuple[bytes, list[list[Slot]]]:
    """The top digest over some nodes, and the slots of each level from the bottom up.

    ``whole`` tells that the nodes are a whole tree, which ends with a single
    node; a block of a larger tree always rises by as many levels as the others.
    """
    levels: list[list[Slot]] = []
    while len(digests) > 1 if whole else len(levels) < LEVELS:
        slots, parents = [], []
        for at in range(0, len(digests), CHILDREN):
            run, state = digests[at:at + CHILDREN], sha256()
            for i, child in enumerate(run):
                slots.append(Slot(b"".join(run[:i]), b"".join(run[i + 1:]), state.copy()))
                state.update(child)
            parents.append(state.hexdigest().encode())
        levels.append(slots)
        digests = parents
    return digests[0], levels


def _digests(nodes: pa.Table, column: str = "digest") -> list[bytes]:
    return [digest.encode() for digest in nodes.column(column).to_pylist()]


def _rise(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("at")
    count = nodes.column("nodes")[0].as_py()
    top, _ = block_slots(_digests(nodes), count <= BLOCK)
    return pa.table({"tree": nodes.column("tree")[:1], "at": [nodes.column("at")[0].as_py() // BLOCK],
                     "digest": [top.decode()], "nodes": [-(-count // BLOCK)]})


def _own_slots(levels: list[list[Slot]], at: int) -> list[Slot]:
    own = []
    for slots in levels:
        own.append(slots[at])
        at //= CHILDREN
    return own


def _with_paths(finish: Callable) -> Callable:
    """A function of a block's nodes and of the path from its top to the root; ``finish`` makes its result."""
    def descend(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, (above,) = nodes.sort_by("at"), above.to_pylist()
        _, levels = block_slots(_digests(nodes), nodes.column("nodes")[0].as_py() <= BLOCK)
        ends = [end.encode() for end in above["path"]]
        upper = [Slot(left, right) for left, right in zip(ends[::2], ends[1::2])]
        return finish(nodes, [_own_slots(levels, at) + upper for at in range(len(nodes))], above)

    return descend


def _paths(nodes: pa.Table, slots: list[list[Slot]], above: dict) -> pa.Table:
    paths = [[end.decode() for slot in own for end in (slot.left, slot.right)] for own in slots]
    return pa.table({"tree": nodes.column("tree"), "at": nodes.column("at"), "path": pa.array(paths, pa.list_(pa.string())),
                     "subroot": pa.array([above["subroot"]] * len(nodes), pa.string())})


def _folded(nodes: pa.Table, slots: list[list[Slot]], above: dict) -> pa.Table:
    proofs, roots = [], []
    for value, own in zip(_digests(nodes, "presented"), slots):
        proof = sha256()
        for slot in own:
            proof.update(slot.left + slot.right)
            value = slot.parent(value)
        proofs.append(proof.hexdigest())
        roots.append(value.decode())
    return pa.table({"id": nodes.column("id"), "leaf": nodes.column("digest"), "subroot": [above["subroot"]] * len(nodes),
                     "proof_sha256": proofs, "folded_root": roots})


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with their place ``at`` in their tree and its number of ``nodes``; no task handles a whole tree."""
    order = ["tree", "id", "digest"]
    rows = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}).checkpoint())
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = (rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
            .select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                    F.sum("rows").over(tree).alias("nodes")).checkpoint())
    return (rows.join(counted(runs), ["tree", "part"])
            .select("tree", (F.col("row") + F.col("shift")).alias("at"), "digest", "nodes", "id", "presented"))


def _blocks(nodes: DataFrame):
    return nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block"))


def _built(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the tops of their blocks, level by level, until every tree has a single one."""
    levels = [nodes]
    while len(levels) == 1 or (levels[-1].agg(F.max("nodes")).first()[0] or 0) > 1:
        levels.append(_blocks(levels[-1]).applyInArrow(_rise, TOP).checkpoint())
    return levels


def _paths_below(levels: list[DataFrame], paths: DataFrame) -> DataFrame:
    """The way to the root from every node of the lowest level, given that from the highest."""
    for nodes in reversed(levels):
        paths = _blocks(nodes).cogroup(paths.groupBy("tree", "at")).applyInArrow(_with_paths(_paths), PATH)
    return paths


def manifest(rows: DataFrame) -> DataFrame:
    """Proofs for all rows, and what the root becomes if a row is presented with another digest.

    ``rows`` has columns ``tree`` (string), ``id`` (long), ``leaf`` and
    ``presented`` (digests in lower-case hex). Leaves stand by id, then by
    digest; trees by name, null first. The result has ``id``, ``leaf``, the
    tree's ``subroot`` (a lone leaf itself), the ``root`` of all, the SHA-256
    of all siblings from leaf to root as ``proof_sha256``, and ``folded_root``,
    recomputed from ``presented`` and those siblings. No rows give no rows.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    name = F.coalesce(F.concat(F.lit("="), "tree"), F.lit(""))  # joins and groups then needn't care for null
    lower = _built(_numbered(rows.select(name.alias("tree"), "id", F.col("leaf").alias("digest"), "presented")))
    # One row a tree, numbered over all of them: trees are named by a column of few values.
    every = Window.partitionBy(F.lit(0))
    trees = lower[-1].select(
        F.lit("").alias("tree"), (F.row_number().over(every.orderBy("tree")) - 1).cast("long").alias("at"), "digest",
        F.count("*").over(every).alias("nodes"), F.col("tree").alias("name")).checkpoint()
    upper = _built(trees)
    top = upper[-1].first()
    paths = _paths_below(upper[:-1], spark.createDataFrame([("", 0, [], None)], PATH))
    paths = paths.join(trees.select("at", "name", "digest"), "at").select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "path", F.col("digest").alias("subroot"))
    paths = _paths_below(lower[1:-1], paths)
    return (_blocks(lower[0]).cogroup(paths.groupBy("tree", "at")).applyInArrow(_with_paths(_folded), FOLDED)
            .select("id", "leaf", "subroot", F.lit(top and top["digest"]).alias("root"), "proof_sha256", "folded_root"))
