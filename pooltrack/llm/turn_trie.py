"""Prefix trie of conversations: which opening turns are shared, and how much
text a cache of shared openings saves.

Every distinct sequence of first turns is a node. Totals of a subtree are
found by time-forward processing: nodes are sorted from the deepest level up,
and each sends its totals to its parent through a priority queue, which hands
them over when the parent's turn comes. The trie is cut into shards of bounded
size for this. Shard roots then pass their totals on in the same way, from
shard to shard. The number of Spark jobs doesn't depend on the trie's depth.

A shard is a connected piece of the trie. A node weighs as many turns as its
members have from there on, and a piece holds nodes whose weights lie in one
band of ``shard_rows``. A piece of the lowest band is a whole subtree, and one
of a higher band is a path, so none has more than ``shard_rows`` nodes.
"""

from __future__ import annotations

import os
import pickle
from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush
from itertools import groupby
from tempfile import TemporaryFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Nodes of one shard, at most.
SHARD_ROWS = 50_000

#: Turn numbers per block; long conversations are numbered block by block.
BLOCK_TURNS = 10_000

#: Messages that a queue holds in memory before it writes them out.
QUEUE_ROWS = 500_000

#: Conversation ids are joined to text in ranges of this width.
ID_RANGE = 1 << 16

#: Rows joined by broadcast, at most (about 40 bytes each).
BROADCAST_ROWS = 500_000

_ADD = {"sum": lambda a, b: a + b, "bit_xor": lambda a, b: a.bitwiseXOR(b)}


def _small(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def turn_keys(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, a, b, bytes)``: hashes of each turn's role and text, and the text's UTF-8 bytes.

    Null roles and texts count as empty ones. Rows without a conv_id belong
    to no conversation and are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"),
        F.octet_length(text).cast("long").alias("bytes"))


def _running(rows: DataFrame, function: str, values: dict[str, Column], order: list[str]) -> DataFrame:
    """``rows`` with running totals inside each conversation; ``<name>_all`` is the whole conversation's.

    Totals run inside blocks of turn numbers and start from the earlier
    blocks' totals, so that one long conversation is split over tasks.
    """
    rows = rows.withColumn("block", F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(1 << 62))))
    total = lambda column: F.call_function(function, column)
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(*[total(v).alias(name) for name, v in values.items()]).select(
        "conv_id", "block", *[F.coalesce(total(F.col(name)).over(before), F.lit(0)).alias(f"{name}_start") for name in values],
        *[total(F.col(name)).over(whole).alias(f"{name}_all") for name in values])
    inside = Window.partitionBy("conv_id", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumns({name: total(v).over(inside) for name, v in values.items()}).join(blocks, ["conv_id", "block"])
            .withColumns({name: _ADD[function](F.col(name), F.col(f"{name}_start")) for name in values})
            .drop("block", *[f"{name}_start" for name in values]))


def placed_turns(keys: DataFrame) -> DataFrame:
    """``keys`` with each turn's ``place`` from 1 and its conversation's number of turns, ``place_all``.

    Turns without a number come first. Turns that share one come in the
    order of their hashes.
    """
    return _running(keys, "sum", {"place": F.lit(1).cast("long")}, ["turn", "a", "b"])


def _prefixes(placed: DataFrame, members: DataFrame) -> DataFrame:
    """One row per conversation and prefix, the empty one included; ``rest`` counts its prefixes from there on."""
    steps = placed.withColumns({"step_a": F.xxhash64("a", "place"), "step_b": F.xxhash64("b", "place")})
    paths = _running(steps, "bit_xor", {"low": F.col("step_a"), "high": F.col("step_b")}, ["place"]).select(
        "conv_id", F.col("place").alias("depth"), "low", "high", F.col("low").bitwiseXOR(F.col("step_a")).alias("up_low"),
        F.col("high").bitwiseXOR(F.col("step_b")).alias("up_high"), "bytes", (F.col("place_all") - F.col("place") + 1).alias("rest"))
    none, zero = F.lit(None).cast("long"), F.lit(0).cast("long")
    lengths = (members.select(F.col("conv_id").cast("long"), zero.alias("n"))
               .union(placed.select("conv_id", F.lit(1).cast("long"))).where("conv_id is not null").groupBy("conv_id").agg(F.sum("n").alias("n")))
    return paths.union(lengths.select("conv_id", zero, zero, zero, none, none, zero, F.col("n") + 1))


def _id_digests(ends: DataFrame) -> DataFrame:
    """``(low, high, ends_sha256)``: digest of the sorted, comma-joined ids that end at each node.

    Ids are sorted and joined in ranges. The digest of one node reads its
    ranges in order, one at a time.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns[:3])))
        for (low, high), parts in groupby(rows, key=lambda row: row[:2]):
            found = sha256(next(parts)[2].encode())
            for part in parts:
                found.update(b"," + part[2].encode())
            yield pa.RecordBatch.from_pylist([{"low": low, "high": high, "ends_sha256": found.hexdigest()}])

    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    parts = ends.groupBy("low", "high", F.floor(F.col("conv_id") / ID_RANGE).alias("part")).agg(ids.alias("ids"))
    return (parts.select("low", "high", "ids", "part").repartition("low", "high").sortWithinPartitions("low", "high", "part")
            .mapInArrow(digest, "low long, high long, ends_sha256 string"))


def _spilled(messages: list[tuple]) -> Iterator[tuple]:
    """``messages`` again, read from a file on the disk where Spark spills this task's data."""
    with TemporaryFile(dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None) as file:
        for start in range(0, len(messages), 10_000):
            pickle.dump(messages[start:start + 10_000], file)
        end = file.tell()
        del messages
        file.seek(0)
        while file.tell() < end:
            yield from pickle.load(file)


class MessageQueue:
    """Priority queue of integer tuples. What exceeds ``limit`` goes to disk in sorted runs."""

    def __init__(self, limit: int = QUEUE_ROWS) -> None:
        self.limit, self.held, self.runs, self.written = limit, [], [], 0

    def push(self, message: tuple) -> None:
        heappush(self.held, message)
        if len(self.held) > self.limit:
            run, self.held = _spilled(sorted(self.held)), []
            self.written += 1
            heappush(self.runs, (next(run), self.written, run))

    def take(self, key: tuple) -> Iterator[tuple]:
        """Removes and yields the messages that start with ``key``, which must be the smallest left."""
        while self.held and self.held[0][:len(key)] == key:
            yield heappop(self.held)
        while self.runs and self.runs[0][0][:len(key)] == key:
            message, number, run = heappop(self.runs)
            yield message
            following = next(run, None)
            if following:
                heappush(self.runs, (following, number, run))


def _pass_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up ``children``, ``leaves`` and ``saved`` of each shard's subtrees, the deepest level first."""
    queue = MessageQueue()
    for batch in batches:
        totals = []
        names = ["shard", "level", "node", "up_level", "up", "top_level", "children", "leaves", "saved"]
        for shard, level, node, up_level, up, top, children, leaves, saved in zip(*(batch[name].to_pylist() for name in names)):
            for *_, more_leaves, more_saved in queue.take((shard, -level, node)):
                children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
            leaves = leaves if children else 1
            totals.append((children, leaves, saved))
            if up is not None and level != top:
                queue.push((shard, -up_level, up, leaves, saved))
        for name, values in zip(names[-3:], zip(*totals)):
            batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(values, pa.int64()))
        yield batch


def _settled(nodes: DataFrame) -> DataFrame:
    ordered = nodes.repartition("shard").sortWithinPartitions("shard", F.desc("level"), "node")
    return ordered.mapInArrow(_pass_up, nodes.schema)


def _received(nodes: DataFrame, *shards: DataFrame) -> DataFrame:
    """``nodes`` with the totals that the tops of other ``shards`` send them."""
    sent = None
    for shard in shards:
        rows = shard.where("level = top_level and up is not null").select(
            F.col("up_level").alias("level"), F.col("up").alias("node"), "leaves", "saved")
        sent = sent.union(rows) if sent else rows
    sent = sent.groupBy("level", "node").agg(
        F.count("*").alias("more_children"), F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    more = lambda name: F.col(name) + F.coalesce(f"more_{name}", F.lit(0))
    return nodes.join(sent, ["level", "node"], "left").select(
        *[more(c).alias(c) if c in ("children", "leaves", "saved") else c for c in nodes.columns])


def _with_shards(rows: DataFrame, nodes: DataFrame, shard_rows: int) -> DataFrame:
    """``nodes`` with their ``band``, ``shard`` and the depth of the shard's top."""
    band = F.floor(F.col("weight") / shard_rows)
    heavy = _small(nodes.where(F.col("weight") >= shard_rows).select("low", "high", band.alias("band")))
    tops = (rows.join(heavy, ["low", "high"], "left").groupBy("conv_id", F.coalesce("band", F.lit(0)).alias("band"))
            .agg(F.min(F.struct("depth", "low", "high")).alias("top")))
    return nodes.withColumn("band", band).join(tops, ["conv_id", "band"]).withColumns(
        {"shard": F.xxhash64("top.low", "top.high"), "top_level": F.col("top.depth")}).drop("top")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with their parent's conv_id in ``up``; parents of many children are joined by broadcast."""
    parents = nodes.select(F.col("low").alias("up_low"), F.col("high").alias("up_high"), F.col("conv_id").alias("up"), "band")
    key = ["up_low", "up_high"]
    heavy = _small(parents.where("band > 0").drop("band"))
    others = nodes.join(heavy, key, "left_anti").join(parents.where("band = 0").drop("band"), key, "left")
    return others.unionByName(nodes.join(heavy, key))


def turn_trie(keys: DataFrame, members: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per node of the trie of ``keys`` (see ``turn_keys``).

    ``members`` lists conversations in ``conv_id``; those without turns
    belong to the root only. A node is named by its smallest member and its
    depth. Columns: conv_id, depth, parent_conv_id (null for the root),
    n_convs, n_children, n_leaves (childless nodes in its subtree),
    saved_tokens (bytes of last texts that members share, over its subtree)
    and ends_sha256 (digest of the members that end there). Without any
    conversation there is no node.
    """
    rows = _prefixes(placed_turns(keys).checkpoint(), members).checkpoint()
    nodes = rows.groupBy("low", "high").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum("rest").alias("weight"),
        *[F.max(c).alias(c) for c in ("depth", "up_low", "up_high", "bytes")]).checkpoint()
    nodes = _with_parents(_with_shards(rows, nodes, shard_rows).checkpoint())
    nodes = nodes.join(_id_digests(rows.where("rest = 1").select("low", "high", "conv_id")), ["low", "high"], "left")
    zero = F.lit(0).cast("long")
    nodes = nodes.select(
        "shard", F.col("depth").alias("level"), F.col("conv_id").alias("node"), (F.col("depth") - 1).alias("up_level"), "up",
        "top_level", zero.alias("children"), zero.alias("leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"),
        "n_convs", "ends_sha256", "band").checkpoint()

    light, heavy = _settled(nodes.where("band = 0")).checkpoint(), nodes.where("band > 0")
    # Totals of each heavy shard alone, then of all shards below it.
    unknown = heavy.withColumns({"leaves": zero, "saved": zero})
    alone = _settled(_received(heavy, light, unknown)).where("level = top_level").checkpoint()
    above = heavy.select(F.col("level").alias("up_level"), F.col("node").alias("up"), F.col("shard").alias("up_shard"),
                         F.col("top_level").alias("up_top"))
    roots = alone.join(above, ["up_level", "up"], "left").select(
        zero.alias("shard"), "level", F.col("shard").alias("node"), F.col("up_top").alias("up_level"), F.col("up_shard").alias("up"),
        F.lit(-1).cast("long").alias("top_level"), F.lit(1).cast("long").alias("children"), "leaves", "saved")
    totals = _settled(roots).select(F.col("node").alias("shard"), "leaves", "saved")
    below = alone.drop("leaves", "saved").join(totals, "shard")
    done = light.unionByName(_settled(_received(heavy, light, below)))
    return done.select(
        F.col("node").alias("conv_id"), F.col("level").alias("depth"), F.col("up").alias("parent_conv_id"), "n_convs",
        F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))
