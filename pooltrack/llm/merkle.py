"""Merkle manifest of a dataset: one root digest that proves every document.

Documents are leaves. The leaves of a source, in order of doc_id, form a tree
in which up to three neighbours share a parent, and so do the roots of all
sources. A document is verified by its own digest and its siblings on the way
to the root, without reading any other document.

A tree of any size is built from blocks: aligned subtrees of at most
``3 ** height`` leaves. Block roots are the leaves of the next tier of blocks,
until one is left. A block keeps its digests in van Emde Boas order: the upper
half of its levels lies together, followed by each lower subtree, and each part
is split in the same way again. A path to the root then touches few places,
whatever the cache's size. Addresses are computed, so no pointers are stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Neighbours that share a parent.
FAN = 3

#: Levels of a block, which has at most FAN ** HEIGHT leaves.
HEIGHT = 7

ARROW_TYPES = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "array<string>": pa.list_(pa.string())}


def leaf_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and its text, or ``-`` where it is null."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def digest(parts: str) -> str:
    return sha256(parts.encode()).hexdigest()


@lru_cache
def addresses(height: int) -> list[np.ndarray]:
    """Van Emde Boas address of every node of a full tree, by level from the root and place in the level."""
    if height == 0:
        return [np.zeros(1, np.int64)]
    upper = (height - 1) // 2
    top, bottom = addresses(upper), addresses(height - upper - 1)
    size = lambda levels: sum(map(len, levels))
    starts = size(top) + size(bottom) * np.arange(FAN ** (upper + 1))
    return top + [(starts[:, None] + level).ravel() for level in bottom]


class Block:
    """A subtree over a run of digests. It has at least ``levels`` levels above them, even over a single one."""

    def __init__(self, leaves: list[str], levels: int = 0) -> None:
        self.counts = [len(leaves)]
        while self.counts[0] > 1 or len(self.counts) <= levels:
            self.counts.insert(0, -(-self.counts[0] // FAN))
        self.address = [level.tolist() for level in addresses(len(self.counts) - 1)]
        self.store = [""] * (self.address[-1][-1] + 1)
        for address, leaf in zip(self.address[-1], leaves):
            self.store[address] = leaf
        for level in range(len(self.counts) - 2, -1, -1):
            for place in range(self.counts[level]):
                self.store[self.address[level][place]] = digest("".join(self._run(level + 1, FAN * place, FAN * place + FAN)))

    def _run(self, level: int, first: int, end: int) -> list[str]:
        return [self.store[a] for a in self.address[level][first:min(end, self.counts[level])]]

    @property
    def root(self) -> str:
        return self.store[0]

    def paths(self, above: list[str]) -> list[list[str]]:
        """Per leaf, the siblings to its left and right on each level from the leaf up, followed by ``above``."""
        paths = [above]
        for level in range(1, len(self.counts)):
            paths = [["".join(self._run(level, place - place % FAN, place)),
                      "".join(self._run(level, place + 1, place - place % FAN + FAN)), *paths[place // FAN]]
                     for place in range(self.counts[level])]
        return paths


def folded(leaf: str, path: list[str]) -> str:
    """The root that follows from a leaf and the siblings on its path."""
    for left, right in zip(path[::2], path[1::2]):
        leaf = digest(left + leaf + right)
    return leaf


def _placed(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` from 0 inside each group.

    Rows are sorted over all tasks and numbered per task, so a hot group is
    split. Only a task's first group can have begun in an earlier task.
    """
    rows = rows.repartitionByRange(group, *order).withColumn("task", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(group).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(group, "task").agg(F.count("*").alias("n")).select(
        F.col(group).alias("of"), F.col("task").alias("in"), F.sum("n").over(before).alias("start")).where("start > 0")
    number = F.row_number().over(Window.partitionBy(group, "task").orderBy(*order))
    return (rows.withColumn("number", number).join(F.broadcast(starts), F.col("task").eqNullSafe(F.col("in")) & F.col(group).eqNullSafe(F.col("of")), "left")
            .withColumn("place", F.coalesce("start", F.lit(0)) + F.col("number") - 1).drop("task", "number", "of", "in", "start"))


def _by_block(function: Callable[[list[tuple]], Iterator[tuple]], rows: DataFrame, schema: str) -> DataFrame:
    """Applies ``function`` to the rows of one block at a time; the first three columns are group, block and place."""
    fields = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in map(str.split, schema.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, block in groupby(found, key=lambda row: row[:2]):
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*function(list(block))), fields.types)), schema=fields)

    return rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "place").mapInArrow(run, schema)


def _block(height: int) -> Column:
    return F.floor(F.col("place") / FAN ** height)


def _subtree(rows: list[tuple], height: int) -> Block:
    """The block of ``rows``; one that follows others is as high as they are."""
    return Block([row[3] for row in rows], height if rows[0][1] else 0)


def _tiers(nodes: DataFrame, height: int) -> list[DataFrame]:
    """``nodes`` (tree, place, digest), their blocks' roots and so on, until each tree has one node."""
    def root(block: list[tuple]) -> Iterator[tuple]:
        yield (*block[0][:2], _subtree(block, height).root)

    tiers = [nodes]
    while tiers[-1].where("place > 0").limit(1).count():
        below = tiers[-1].select("tree", _block(height).alias("block"), "place", "digest")
        tiers.append(_by_block(root, below, "tree string, place long, digest string").checkpoint())
    return tiers


def _heads(paths: DataFrame) -> DataFrame:
    """One row per block, sorted before the block's nodes, with the path from the block's root."""
    none = F.lit(None).cast("string")
    return paths.select("tree", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), none.alias("digest"),
                        none.alias("claimed"), F.lit(None).cast("long").alias("doc_id"), "subroot", "path")


def _nodes(tier: DataFrame, height: int, *extra: str) -> DataFrame:
    return tier.select("tree", _block(height).alias("block"), "place", "digest", *[c if c in extra else F.lit(None).alias(c)
                                                                                 for c in ("claimed", "doc_id", "subroot", "path")])


def _paths(tiers: list[DataFrame], top: DataFrame, height: int) -> DataFrame:
    """``(tree, place, subroot, path)`` of the first of ``tiers``, given the paths of the last one's nodes."""
    def spread(block: list[tuple]) -> Iterator[tuple]:
        (tree, _, *_, subroot, above), nodes = block[0], block[1:]
        for row, path in zip(nodes, _subtree(nodes, height).paths(above)):
            yield tree, row[2], subroot, path

    for tier in reversed(tiers[:-1]):
        top = _by_block(spread, _nodes(tier, height).union(_heads(top)), "tree string, place long, subroot string, path array<string>")
    return top


def with_proofs(leaves: DataFrame, height: int = HEIGHT) -> DataFrame:
    """``(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified)`` of every row.

    ``leaves`` has doc_id, source, leaf (the digest that goes into the
    manifest) and claimed (the digest of the document as it is found now).
    ``folded_root`` follows from the claimed digest and the siblings on the
    document's path, and ``verified`` tells whether it equals the root.
    ``proof_sha256`` is the digest of those siblings.

    Documents without a source form a tree of their own, before all others.
    Repeated ids are leaves like any other, ordered by their digests, and
    documents without an id come first. An empty table has no rows.
    """
    leaves = _placed(leaves.select(F.col("source").alias("tree"), F.col("doc_id").cast("long"), F.col("leaf").alias("digest"), "claimed"),
                     "tree", ["doc_id", "digest"]).checkpoint()
    tiers = _tiers(leaves, height)
    sources = _placed(tiers[-1].select(F.lit("").alias("all"), "tree", "digest"), "all", ["tree"]).checkpoint()
    upper = _tiers(sources.select(F.col("all").alias("tree"), "place", "digest"), height)
    found = upper[-1].first()
    root = found.digest if found else ""

    none = F.array().cast("array<string>")
    top = _paths(upper, upper[-1].select("tree", "place", F.lit(None).cast("string").alias("subroot"), none.alias("path")), height)
    top = sources.join(top.select("place", "path"), "place").select(
        "tree", F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "path")
    above = _paths(tiers[1:], top, height) if len(tiers) > 1 else top

    def prove(block: list[tuple]) -> Iterator[tuple]:
        (*_, subroot, above), nodes = block[0], block[1:]
        for (_, _, _, leaf, claimed, doc_id, _, _), path in zip(nodes, _subtree(nodes, height).paths(above)):
            found = folded(claimed, path)
            yield doc_id, leaf, subroot, root, digest("".join(path)), found, found == root

    return _by_block(prove, _nodes(leaves, height, "claimed", "doc_id").union(_heads(above)),
                     "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
