"""Similarity join of documents on word n-grams, and groups of near copies.

Two documents link when the Jaccard similarity of their n-gram sets reaches
a threshold. Sets that similar share one of their first n-grams in any
common order, so only a short prefix of each set is compared. The order puts
n-grams of widespread passages last, which keeps them out of most prefixes.

Documents with equal sets count once, and sets with the same prefix and size
form one group. Groups that share a prefix n-gram are joined into clusters
of candidates. Each cluster is expanded again and its members are verified
by their whole sets. Clusters above a block's size are verified block
against block, and a block reports a spanning tree of its links, never all
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pooltrack.llm.shingles import shingle_set
from pooltrack.operators.graph import connected_components
from pooltrack.sources.tables import read_table

NGRAM = 4
#: Least similarity in percent.
PERCENT = 85

#: Buckets that count widespread n-grams by hash (4 bytes each), and the fewest
#: documents of one batch that must share an n-gram for it to count.
BUCKETS, SHARED_BY = 1 << 20, 2

#: Least count of a bucket that matters for the order.
WIDESPREAD = 16

#: Groups that share an n-gram before it counts as busy.
BUSY = 100

#: Members of a cluster compared in one block, and their n-grams, about.
BLOCK, BLOCK_GRAMS = 400, 4_000_000

#: Cluster members and busy n-grams joined by broadcast, at most (about 16 bytes each).
BROADCAST_ROWS = 1_000_000


def prefix_length(size: int, percent: int) -> int:
    """Two sets of similarity ``percent`` share one of so many first elements."""
    return size - -(-size * percent // 100) + 1


def _widespread(docs: DataFrame, ngram: int) -> np.ndarray:
    """How many documents share the n-grams of each hash bucket, about.

    The counts only set the order of comparison; results don't depend on them.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), ngram) for t in batch.column(0)]
            values, counts = np.unique(np.concatenate(sets or [np.empty(0, np.uint64)]), return_counts=True)
            often = counts >= SHARED_BY
            total = np.bincount((values[often] % np.uint64(BUCKETS)).astype(np.int64), counts[often], BUCKETS)
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used].astype(np.int64))],
                                             names=["bucket", "n"])

    found = (docs.select("text").mapInArrow(count, "bucket int, n bigint").groupBy("bucket")
             .agg(F.least(F.sum("n"), F.lit(2**31 - 1)).cast("int").alias("n"))
             .where(F.col("n") >= WIDESPREAD).toArrow())
    counts = np.zeros(BUCKETS, np.int32)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def document_sets(docs: DataFrame, ngram: int, percent: int) -> DataFrame:
    """``(doc_id, n, key, prefix)``: size, digest and first n-grams of each document's set."""
    shared = docs.sparkSession.sparkContext.broadcast(_widespread(docs, ngram))

    @F.arrow_udf("struct<n: bigint, key: string, prefix: array<bigint>>")
    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = shared.value
        for batch in batches:
            rows = []
            for text in batch:
                found = shingle_set(text.as_py(), ngram)
                values = found.view(np.int64)
                spread = counts[(found % np.uint64(BUCKETS)).astype(np.int64)]
                first = values[np.lexsort((values, spread))][:prefix_length(len(values), percent)] if len(values) else values
                rows.append((len(found), xxhash.xxh3_128_hexdigest(found.tobytes()), first))
            yield pa.StructArray.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string()),
                 pa.array([r[2] for r in rows], pa.list_(pa.int64()))], names=["n", "key", "prefix"])

    return docs.select("doc_id", sets.asNondeterministic()("text").alias("s")).select("doc_id", "s.*")


def _small(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _may_link(percent: int) -> str:
    """SQL test of a pair of groups that share ``common`` prefix n-grams, by sizes and positions.

    Below the lower of the two prefixes' ends, all that both sets hold is
    counted in ``common``; above it, they share at most the rest of that
    set. Nor can they share more than what follows their first common
    n-gram in the shorter rest.
    """
    rest = f"(greatest(low_n, high_n) * {percent} + 99) div 100 - 1"
    after = "least(low_n - low_place, high_n - high_place)"
    return f"{100 + percent} * least(common + {rest}, {after}) >= {percent} * (low_n + high_n)"


def candidate_clusters(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``(member, cluster)``: sets that may link share a cluster. ``sets`` has member, n and prefix.

    Groups that share an n-gram with few others are paired, and a pair stays
    if sizes, positions and the number of shared n-grams allow a link. Groups
    that share a busy n-gram are joined to the first of them with a similar
    size, which takes one row each; the filter of pairs need not count those.
    """
    groups = sets.groupBy("n", F.xxhash64("prefix").alias("start")).agg(
        F.min("member").alias("group"), F.first("prefix").alias("prefix"), F.count("*").alias("members"))
    groups = groups.checkpoint()
    grams = groups.select("group", "n", F.posexplode("prefix").alias("place", "gram"))
    seen = grams.groupBy("gram").agg(F.count("*").alias("groups")).where("groups > 1").checkpoint()
    shared = grams.join(seen.hint("merge"), "gram").checkpoint()

    rare = shared.where(F.col("groups") <= BUSY)
    near = f"a.gram = b.gram and a.group < b.group and 100 * least(a.n, b.n) >= {percent} * greatest(a.n, b.n)"
    pairs = (rare.alias("a").join(rare.alias("b"), F.expr(near))
             .groupBy(F.col("a.group").alias("low"), F.col("b.group").alias("high"))
             .agg(F.count("*").alias("common"), F.first("a.n").alias("low_n"), F.first("b.n").alias("high_n"),
                  F.min("a.place").alias("low_place"), F.min("b.place").alias("high_place"))
             .where(_may_link(percent)).select("low", "high"))

    # Two sizes within the threshold lie in the same band or in neighbouring ones.
    band = F.floor(F.log("n") / -log(percent / 100)) if percent < 100 else F.col("n")
    busy = shared.where(F.col("groups") > BUSY).select(
        "gram", "group", F.explode(F.array(band, band + 1)).alias("band"))
    first = busy.groupBy("gram", "band").agg(F.min("group").alias("low")).checkpoint()
    stars = busy.join(first, ["gram", "band"]).select("low", F.col("group").alias("high")).distinct()

    same = groups.where("members > 1").select("n", "start", "group")
    inside = (sets.withColumn("start", F.xxhash64("prefix")).join(same, ["n", "start"])
              .select(F.col("group").alias("low"), F.col("member").alias("high")))
    return (connected_components(pairs.union(stars).union(inside), "low", "high")
            .select(F.col("node").alias("member"), F.col("component").alias("cluster")))


def _forest(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Edges of spanning trees for a symmetric matrix of links."""
    new = np.ones(len(linked), bool)
    while new.any():
        queue = [int(np.argmax(new))]
        new[queue[0]] = False
        while queue:
            node = queue.pop()
            found = np.flatnonzero(linked[node] & new)
            new[found] = False
            queue += found.tolist()
            yield from ((node, int(other)) for other in found)


def _shared(sets: list[np.ndarray], buckets: int = 1 << 20) -> list[np.ndarray]:
    """The sets without most n-grams that only one of them has: those alone in their hash bucket."""
    users = np.zeros(buckets, np.int32)
    for found in sets:
        users[found % np.uint64(buckets)] += 1  # once per set, however many of its n-grams meet there
    return [found[users[found % np.uint64(buckets)] > 1] for found in sets]


def similar(sets: list[np.ndarray], percent: int, columns: int = 8192) -> np.ndarray:
    """Matrix of the sets that reach the similarity, in exact integers."""
    sizes = np.array([len(s) for s in sets], np.int64)
    sets = _shared(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, gram, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    repeated = count[gram] > 1
    number = np.cumsum(count > 1) - 1
    owner, gram = owner[repeated], number[gram[repeated]]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    common = np.zeros((len(sets), len(sets)), np.int64)
    for low in range(0, int(gram[-1]) + 1 if len(gram) else 0, columns):
        a, b = np.searchsorted(gram, (low, low + columns))
        has = np.zeros((len(sets), columns), np.float32)
        has[owner[a:b], gram[a:b] - low] = 1
        common += (has @ has.T).astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def verified_links(docs: DataFrame, clusters: DataFrame, ngram: int, percent: int) -> DataFrame:
    """``(left, right)``: spanning trees of the links inside each cluster.

    ``clusters`` has member, cluster and n, the size of the member's set.
    """
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("size"), F.sum("n").alias("grams")).where("size > 1")
    blocks = F.ceil(F.greatest(F.col("size") / BLOCK, F.col("grams") / BLOCK_GRAMS)).cast("int")
    members = clusters.join(sizes.checkpoint(), "cluster").select(
        "member", "cluster", blocks.alias("blocks"), F.pmod(F.xxhash64("member"), blocks).cast("int").alias("block"))
    texts = docs.join(_small(members.checkpoint()), docs.doc_id == F.col("member"))
    pairs = texts.select("member", "text", "cluster", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    key = [F.col("cluster"), F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")]
    pairs = pairs.select(*key, "member", "text")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((tuple(c.as_py() for c in row[:3]), row[3].as_py(), shingle_set(row[4].as_py(), ngram))
                for batch in batches for row in zip(*batch.columns))
        for _, group in groupby(rows, key=lambda row: row[0]):
            _, members, sets = zip(*group)
            if len(sets) > 1:
                edges = [(members[a], members[b]) for a, b in _forest(similar(list(sets), percent))]
                yield pa.RecordBatch.from_arrays([pa.array([e[i] for e in edges], pa.int64()) for i in (0, 1)],
                                                 names=["left", "right"])

    names = ["cluster", "first", "second"]
    return (pairs.repartition(*names).sortWithinPartitions(*names)
            .mapInArrow(verify, "left bigint, right bigint"))


def near_copies(docs: DataFrame, ngram: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable by links. Documents
    without words link with nothing. Rows that share a doc_id count as one
    document; those without one have no component.
    """
    docs = docs.select("doc_id", "text")
    sets = document_sets(docs, ngram, percent).checkpoint()
    distinct = (sets.where("n > 0 and doc_id is not null").groupBy("n", "key")
                .agg(F.min("doc_id").alias("member"), F.first("prefix").alias("prefix")).checkpoint())
    clusters = candidate_clusters(distinct.select("member", "n", "prefix"), percent).join(distinct.select("member", "n"), "member")
    links = verified_links(docs, clusters, ngram, percent)
    joined = connected_components(links, "left", "right")
    found = distinct.join(joined, distinct.member == joined.node, "left").select(
        "n", "key", F.coalesce("component", "member").alias("component_id")).checkpoint()
    return sets.join(found, ["n", "key"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def near_copy_report(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy group of every document: four-word shingles, similarity 0.85."""
    return near_copies(read_table(spark, root, "documents"))


def keep_one_per_group(docs: DataFrame, ngram: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of its near-copy group.

    Rows without doc_id stay, and so do all rows that share a kept doc_id.
    """
    copies = near_copies(docs, ngram, percent).where("component_id < doc_id").select("doc_id").distinct().checkpoint()
    return docs.join(_small(copies), "doc_id", "left_anti").select(*docs.columns)
