"""Sharding: equal texts together, shards of equal row counts.

Documents with equal texts are linked. Balanced label propagation brings them
together: they start spread over all shards, and in each round they move to
the shard that holds most of their copies. Quotas keep the shards even: as
many rows move from one shard to another as come back, and more only where
there is room. Each round leaves fewer links cut. Where only a few moves are
possible any more, packing places the texts that are still split.

The few texts that take a good part of a shard are placed before, largest
first: each goes whole into the fullest shard that has room, or fills shards
up and leaves its rest in one more. Documents without copies fill the gaps at
the end, which makes the counts differ by one at most. Ranks come from counts
of small buckets, so no task orders a whole shard.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pooltrack.sources.tables import read_table, run_dir, table_writer

SHARDS = 24
#: A text with this part of a shard's rows is placed by itself; there are few of them.
LARGE_PART = 16

#: Propagation ends when a round can move less than this share of the documents away from their copies.
LEAST_MOVED = 0.02

#: Rows that one task orders when documents are numbered, about.
BUCKET_ROWS = 50_000


def _by_shard(rows: DataFrame, shards: int, value: str = "count(*)", column: str = "shard") -> list[int]:
    """One number per shard; the result has as many rows as there are shards."""
    found = {r[0]: int(r[1]) for r in rows.groupBy(column).agg(F.expr(value)).collect()}
    return [found.get(shard, 0) for shard in range(shards)]


def _lookup(values: list, place: Column | str) -> Column:
    return F.get(F.array(*map(F.lit, values)), place)


def place_large(texts: list[tuple[int, int]], free: list[int]) -> dict[int, list[tuple[int, int]]]:
    """``(first copy, shard)`` of each piece, by text; ``texts`` has keys and copies, and ``free`` is updated."""
    pieces = {}
    for key, copies in sorted(texts, key=lambda t: (-t[1], t[0])):
        pieces[key], at = [], 0
        while at < copies:
            fitting = [s for s, room in enumerate(free) if room >= copies - at]
            shard = min(fitting, key=free.__getitem__) if fitting else max(range(len(free)), key=free.__getitem__)
            pieces[key].append((at, shard))
            taken = min(free[shard], copies - at)
            free[shard] -= taken
            at += taken
    return pieces


def _shard_at(place: Column, rooms: list[int]) -> Column:
    """The shard of a place, when the shards' rooms follow each other."""
    shard, end = F.lit(None).cast("int"), sum(rooms)
    for number in reversed(range(len(rooms))):
        shard = F.when(place < end, F.lit(number)).otherwise(shard)
        end -= rooms[number]
    return shard


def _with_ahead(texts: DataFrame, part: list[str], buckets: int) -> DataFrame:
    """``texts`` with ``ahead``: the copies (n) of the texts before each in its ``part``."""
    texts = texts.withColumn("bucket", F.pmod(F.xxhash64("text_key"), F.lit(buckets)))
    key = [*part, "bucket"]
    before = Window.partitionBy(*part).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = texts.groupBy(*key).agg(F.sum("n").alias("n")).select(*key, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy(*key).orderBy("text_key").rowsBetween(Window.unboundedPreceding, -1)
    return (texts.withColumn("ahead", F.coalesce(F.sum("n").over(inside), F.lit(0))).join(starts, key)
            .withColumn("ahead", F.col("start") + F.col("ahead")).drop("bucket", "start"))


def move_quotas(wishes: dict[tuple[int, int], int], room: list[int]) -> dict[tuple[int, int], int]:
    """Rows that may move from one shard to another: as many as come back, and those for which there is room."""
    quotas = {(a, b): min(n, wishes.get((b, a), 0)) for (a, b), n in wishes.items()}
    left = list(room)
    for (a, b), wish in sorted(wishes.items()):
        more = min(wish - quotas[a, b], left[b])
        quotas[a, b] += more
        left[b] -= more
    return quotas


def propagate(pieces: DataFrame, free: list[int], buckets: int) -> tuple[DataFrame | None, int, int]:
    """One round over ``pieces`` (text_key, shard, n copies): the new pieces, the documents away from most of their
    copies before the round, and how many of them move. No shard gets more than its ``free`` rows."""
    shards = len(free)
    most = F.max(F.struct("n", F.xxhash64("text_key", "shard"), "shard")).over(Window.partitionBy("text_key"))
    pieces = pieces.withColumn("home", most["shard"])
    flows = {(r.shard, r.home): r.n for r in pieces.groupBy("shard", "home").agg(F.sum("n").alias("n")).collect()}
    room = list(free)
    for (shard, _), rows in flows.items():
        room[shard] -= rows
    wishes = {pair: n for pair, n in flows.items() if pair[0] != pair[1]}
    quotas = move_quotas(wishes, room)
    cut, moving = sum(wishes.values()), sum(quotas.values())
    if not moving:
        return None, cut, 0
    quota = _lookup([quotas.get((a, b), 0) for a in range(shards) for b in range(shards)], F.col("shard") * shards + F.col("home"))
    away = _with_ahead(pieces.where("shard != home"), ["shard", "home"], buckets).withColumn(
        "moved", F.greatest(F.lit(0), F.least("n", quota - F.col("ahead"))))
    parts = F.explode(F.array(F.struct("shard", (F.col("n") - F.col("moved")).alias("n")),
                              F.struct(F.col("home").alias("shard"), F.col("moved").alias("n"))))
    after = (pieces.where("shard = home").select("text_key", "shard", "n")
             .union(away.select("text_key", parts.alias("p")).select("text_key", "p.shard", "p.n")))
    return after.where("n > 0").groupBy("text_key", "shard").agg(F.sum("n").alias("n")), cut, moving


def spread(rows: DataFrame, free: list[int], buckets: int) -> DataFrame:
    """The pieces that propagation starts from: rows dealt to the shards in proportion to their ``free`` rows."""
    count = max(1, rows.count())
    rows = _numbered(rows.withColumn("all", F.lit(0)).withColumn("late", F.lit(0)), "all", "late", len(free) * buckets)
    place = F.floor(F.col("slot").cast("decimal(20,0)") * sum(free) / count)
    return rows.groupBy("text_key", _shard_at(place, free).alias("shard")).agg(F.count("*").alias("n"))


def place_copies(rows: DataFrame, target: list[int], buckets: int) -> DataFrame:
    """The rows whose text has copies, with their ``shard``; none gets more than its target."""
    spark, free = rows.sparkSession, list(target)
    keep = table_writer(spark, run_dir(spark, "sharding"))
    copied = keep(rows.groupBy("text_key").agg(F.count("*").alias("n")).where("n > 1"))
    least = max(2, sum(target) // len(target) // LARGE_PART)
    pieces = place_large([(r.text_key, r.n) for r in copied.where(F.col("n") >= least).collect()], free)
    table = pa.table({"text_key": pa.array(list(pieces), pa.int64()), "pieces": pa.array(
        [[{"first": first, "shard": shard} for first, shard in p] for p in pieces.values()],
        pa.list_(pa.struct([("first", pa.int64()), ("shard", pa.int32())])))})
    large = rows.join(F.broadcast(spark.createDataFrame(table)), "text_key").withColumn("late", F.lit(0))
    large = _numbered(large, "text_key", "late", 4 * buckets).withColumn(
        "shard", F.expr("element_at(filter(pieces, p -> p.first <= slot), -1).shard"))

    small = copied.where(F.col("n") < least)
    text_buckets = max(64, small.count() // BUCKET_ROWS)
    held = keep(spread(rows.join(small.select("text_key"), "text_key"), free, buckets))
    while True:
        after, cut, moving = propagate(held, free, text_buckets)
        if after is None or moving < LEAST_MOVED * cut:
            break
        held = keep(after)
    texts = keep(held.groupBy("text_key").agg(F.sum("n").alias("n"), F.min("shard").alias("shard"), F.count("*").alias("pieces")))
    whole, split = texts.where("pieces = 1"), texts.where("pieces > 1").select("text_key", "n")
    free = [room - used for room, used in zip(free, _by_shard(whole, len(free), "sum(n)"))]

    size = split.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.coalesce(F.max("n"), F.lit(0)).alias("most")).first()
    split = _with_ahead(split.withColumn("all", F.lit(0)), ["all"], text_buckets).select("text_key", F.col("ahead").alias("place"))
    # A text that starts within these rooms ends within its shard.
    rooms = [max(0, room - size.most + 1) for room in free]
    if sum(rooms) >= size.rows:
        packed = rows.join(split, "text_key")
    else:
        rooms = free
        packed = _numbered(rows.join(split, "text_key").withColumn("late", F.lit(0)), "text_key", "late", 4).withColumn(
            "place", F.col("place") + F.col("slot"))
    return (large.select(*rows.columns, "shard").union(rows.join(whole.select("text_key", "shard"), "text_key").select(*rows.columns, "shard"))
            .union(packed.select(*rows.columns, _shard_at(F.col("place"), rooms).alias("shard"))))


def _numbered(rows: DataFrame, part: str, first: str, buckets: int) -> DataFrame:
    """``rows`` with a gapless ``slot`` from 0 in each ``part``; lower ``first`` comes first.

    Rows are numbered inside hash buckets; the buckets' counts give each
    bucket's first number.
    """
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "salt"), F.lit(buckets)))
    key = [part, first, "bucket"]
    ahead = Window.partitionBy(part).orderBy(first, "bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*key).agg(F.count("*").alias("n")).select(
        *key, F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("start"))
    inside = Window.partitionBy(*key).orderBy("doc_id", "salt")
    return (rows.withColumn("number", F.row_number().over(inside)).join(starts, key)
            .withColumn("slot", F.col("start") + F.col("number") - 1).drop("bucket", "number", "start"))


def assign_shards(docs: DataFrame, shards: int = SHARDS, text: str = "text") -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 8. Null texts count as empty
    ones. Repeated rows and rows without id are placed like any other. Row
    counts differ by one at most, and ``slot`` numbers a shard's rows from 0.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select("doc_id", F.octet_length(body).cast("long").alias("bytes"), F.crc32(body.cast("binary")).alias("text_crc32"),
                       F.xxhash64(body).alias("text_key"), F.monotonically_increasing_id().alias("salt"))
    rows = rows.select("doc_id", (F.col("bytes") + 8).alias("size"), "text_crc32", "text_key", "salt").checkpoint()
    total = rows.count()
    target = [total // shards + (shard < total % shards) for shard in range(shards)]
    buckets = max(16, total // shards // BUCKET_ROWS)
    linked = place_copies(rows, target, buckets).checkpoint()
    alone = rows.join(linked.select("text_key").distinct(), "text_key", "left_anti").select(
        *rows.columns, F.pmod(F.xxhash64("doc_id", "salt"), F.lit(shards)).cast("int").alias("shard"))
    placed = linked.select("*", F.lit(0).alias("late")).union(alone.select("*", F.lit(1)))
    placed = _numbered(placed, "shard", "late", buckets).checkpoint()
    held = _by_shard(placed, shards)
    # Rows beyond a shard's target go to the free slots of the others, in order.
    extra = (_numbered(placed.where(F.col("slot") >= _lookup(target, "shard")).drop("slot")
                       .withColumn("all", F.lit(0)), "all", "late", buckets))
    gaps, free = [], 0
    for shard in range(shards):
        if held[shard] < target[shard]:
            gaps.append((free, shard, held[shard]))
            free += target[shard] - held[shard]
    gap = F.lit(None).cast("struct<start: bigint, shard: int, held: bigint>")
    for start, shard, used in gaps:
        gap = F.when(F.col("slot") >= start, F.struct(F.lit(start).cast("long").alias("start"), F.lit(shard).alias("shard"),
                                                      F.lit(used).cast("long").alias("held"))).otherwise(gap)
    result = ["doc_id", "size", "text_crc32", "shard", "slot"]
    moved = extra.withColumn("gap", gap).select(
        "doc_id", "size", "text_crc32", F.col("gap.shard").alias("shard"),
        (F.col("slot") - F.col("gap.start") + F.col("gap.held")).alias("slot"))
    return placed.where(F.col("slot") < _lookup(target, "shard")).select(*result).union(moved)


def shard_report(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document under the equal-rows law."""
    placed = assign_shards(read_table(spark, root, "documents").select("doc_id", "text"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
