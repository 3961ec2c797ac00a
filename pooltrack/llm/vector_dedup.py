"""Near-duplicate embeddings: spherical k-means cells and blocked products.

Vectors are compared only with those of the same label. K-means centres,
fitted on a bounded sample, split each label into cells. A vector is compared
with all of its own cell and with every other cell that could hold a partner:
one within the threshold lies at most ``sqrt(2 - 2 * cosine)`` away, so a
vector further than that from the border of a cell need not be compared with
it. No link is lost, whatever the sample. Vectors without any cluster
structure reach most cells; then the work is that of comparing all pairs of a
label.

Cells are packed into blocks as large as a task can hold, and a cell larger
than that is cut. Each pair of blocks is one task. A vector is sent at most
once per block of its label, however many cells it reaches. A task reports
one row per linked vector, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pooltrack.operators.graph import connected_components
from pooltrack.sources.tables import read_table, run_dir, table_writer

COSINE = 0.93

#: Vectors that the centres are fitted on, at most.
SAMPLE_ROWS = 20_000
#: Vectors that a cell should hold, and cells per label at most.
CELL_ROWS, MOST_CELLS = 2_500, 256
#: Numbers in the vectors of one block (40,000 vectors of 64), and vectors multiplied at once.
BLOCK_VALUES, TILE = 2_560_000, 2_048
#: More than single precision can be wrong by in a product of two unit vectors.
SLACK = 1e-4


def unit_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and vectors at length one, together for all vectors of as many numbers.

    Those that are null, empty, zero or not finite throughout are left out.
    """
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == size)
        values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
        usable = np.isfinite(values).all(1) & values.any(1)
        values = values[usable]
        values /= np.abs(values).max(1, keepdims=True)
        yield rows[usable], values / np.linalg.norm(values, axis=1, keepdims=True)


def fit_centres(units: np.ndarray, count: int, rounds: int = 8, seed: int = 7) -> np.ndarray:
    """Spherical k-means: unit centres, each the direction of its members' sum."""
    rng = np.random.default_rng(seed)
    centres = units[rng.choice(len(units), min(count, len(units)), replace=False)]
    for _ in range(rounds):
        nearest = (units @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.where(length > 0, length, 1), centres)
    return centres


def reached_cells(units: np.ndarray, centres: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and for every cell whether it may hold a partner within ``reach``."""
    apart = np.array([np.linalg.norm(centres - centre, axis=1) for centre in centres])
    own, close = np.empty(len(units), np.int64), np.empty((len(units), len(centres)), bool)
    for at in range(0, len(units), TILE):
        near = units[at:at + TILE] @ centres.T
        own[at:at + TILE] = found = near.argmax(1)
        close[at:at + TILE] = near.max(1, keepdims=True) - near <= reach * apart[found] + 1e-9
    return own, close


def _centres(rows: DataFrame) -> dict[tuple[str, int], np.ndarray]:
    """Centres by label and vector length."""
    sizes = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).toArrow().combine_chunks()
    if not len(sample):
        return {}
    labels = np.array(sample["label"].to_pylist(), object)
    return {(label, units.shape[1]): fit_centres(units[labels[at] == label], min(MOST_CELLS, -(-sizes[label] // CELL_ROWS)))
            for at, units in unit_vectors(sample["embedding"].chunk(0)) for label in set(labels[at].tolist())}


@dataclass
class Layout:
    """Centres of a label's cells, and the blocks that each cell's vectors are dealt to: ``parts`` from ``start`` on."""
    centres: np.ndarray
    start: np.ndarray
    parts: np.ndarray


def lay_out(centres: np.ndarray, sizes: np.ndarray, first: int, block_rows: int) -> Layout:
    """Pack cells of the given ``sizes`` into blocks, numbered from ``first``, of ``block_rows`` vectors at most."""
    start, parts, block, room = np.zeros(len(sizes), np.int64), np.ones(len(sizes), np.int64), first - 1, 0
    for cell, size in enumerate(sizes.tolist()):
        if size > room or block < first:
            block, room = block + 1, block_rows
        start[cell] = block
        if size > block_rows:
            parts[cell] = -(-size // block_rows)
            block += int(parts[cell]) - 1
        room = max(0, room - size)
    return Layout(centres, start, parts)


def _join(group: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the groups of ``left[i]`` and ``right[i]``; a group is named by its first member."""
    while True:
        low, high = np.minimum(group[left], group[right]), np.maximum(group[left], group[right])
        apart = low < high
        if not apart.any():
            return
        left, right = left[apart], right[apart]
        np.minimum.at(group, high[apart], low[apart])
        while (group[group] != group).any():
            group[:] = group[group]


def linked_vectors(ids: np.ndarray, units: np.ndarray, split: int, centres: np.ndarray,
                   cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(vec_id, links, peer)`` of the linked vectors; the peers connect all that is linked.

    The first ``split`` vectors are compared with the others; if it is 0, all
    are compared with each other. Products in single precision tell which
    vectors need one in double precision.
    """
    own, close = reached_cells(units, centres, (2 - 2 * cosine) ** 0.5)
    single, links, group = units.astype(np.float32), np.zeros(len(ids), np.int64), np.arange(len(ids))
    cells = lambda start, end: {c: start + np.flatnonzero(own[start:end] == c) for c in np.unique(own[start:end]).tolist()}
    left, right = cells(0, split or len(ids)), cells(split, len(ids))
    for one, other in ((one, other) for one in left for other in right if split or one <= other):
        rows, cols = left[one][close[left[one], other]], right[other][close[right[other], one]]
        for a in range(0, len(rows), TILE):
            for b in range(0 if split or one < other else a, len(cols), TILE):
                r, c = rows[a:a + TILE], cols[b:b + TILE]
                near = single[r] @ single[c].T >= cosine - SLACK
                r, c = r[near.any(1)], c[near.any(0)]
                linked = (units[r] @ units[c].T >= cosine) & (ids[r][:, None] != ids[c])
                if not split and one == other:
                    linked &= r[:, None] < c
                links[r] += linked.sum(1)
                links[c] += linked.sum(0)
                i, j = np.nonzero(linked)
                _join(group, r[i], c[j])
    found = np.flatnonzero(links)
    return ids[found], links[found], ids[group[found]]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Cut batches where one of the first two columns changes."""
    for batch in batches:
        pairs = np.column_stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
        ends = [0, *(np.flatnonzero((pairs[1:] != pairs[:-1]).any(1)) + 1).tolist(), len(pairs)]
        yield from ((tuple(pairs[a].tolist()), batch.slice(a, b - a)) for a, b in zip(ends, ends[1:]) if a < b)


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE, block_values: int = BLOCK_VALUES) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors``.

    ``vectors`` has vec_id, embedding and label. Rows with a null label or a
    vector that is null, empty, zero or not finite link with nothing. Rows
    that share a vec_id don't link with each other and report their links
    together. One vector of each component is kept: the smallest vec_id.
    """
    spark, reach = vectors.sparkSession, (2 - 2 * cosine) ** 0.5
    rows = vectors.select("vec_id", "embedding", F.col("label").cast("string").alias("label"))
    usable = rows.where("vec_id is not null and label is not null and embedding is not null")
    centres = _centres(usable)
    shared = spark.sparkContext.broadcast(centres)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.array(batch.column(1).to_pylist(), object)
            for at, units in unit_vectors(batch.column(0)):
                size = units.shape[1]
                for label in set(labels[at].tolist()):
                    middle = shared.value.get((label, size), np.zeros((1, size)))
                    n = np.bincount((units[labels[at] == label] @ middle.T).argmax(1))
                    yield pa.RecordBatch.from_pydict({"label": [label] * len(n), "size": [size] * len(n), "cell": range(len(n)), "n": n})

    cells: dict[tuple[str, int], dict[int, int]] = {}
    for r in (usable.select("embedding", "label").mapInArrow(count, "label string, size bigint, cell bigint, n bigint")
              .groupBy("label", "size", "cell").agg(F.sum("n").alias("n")).collect()):
        cells.setdefault((r.label, r.size), {})[r.cell] = r.n
    layouts, keys = {}, []
    for key, found in cells.items():
        middle = centres.get(key, np.zeros((1, key[1])))
        layouts[key] = plan = lay_out(middle, np.array([found.get(c, 0) for c in range(len(middle))]), len(keys), max(1, block_values // key[1]))
        keys += [key] * int((plan.start + plan.parts).max() - len(keys))
    planned = spark.sparkContext.broadcast((layouts, keys))

    @F.arrow_udf("struct<home: int, reached: array<int>>")
    def place(embeddings: pa.Array, labels: pa.Array, deal: pa.Array) -> pa.Array:
        layouts, labels, deal = planned.value[0], np.array(labels.to_pylist(), object), deal.to_numpy()
        home, reached = np.full(len(labels), -1), [[]] * len(labels)
        for at, units in unit_vectors(embeddings):
            for label in set(labels[at].tolist()):
                rows, plan = at[labels[at] == label], layouts[label, units.shape[1]]
                own, close = reached_cells(units[labels[at] == label], plan.centres, reach)
                home[rows] = plan.start[own] + deal[rows] % plan.parts[own]
                first, last = plan.start, plan.start + plan.parts
                blocks = np.arange(first.min(), last.max())
                holds = (first[:, None] <= blocks) & (blocks < last[:, None])
                for row, found in zip(rows.tolist(), close.astype(np.float32) @ holds.astype(np.float32) > 0):
                    reached[row] = blocks[found]
        return pa.StructArray.from_arrays([pa.array(home, pa.int32()), pa.array(reached, pa.list_(pa.int32()))], names=["home", "reached"])

    deal = F.xxhash64("vec_id").bitwiseAND(F.lit(2 ** 62 - 1))
    pairs = (usable.select("vec_id", "embedding", place.asNondeterministic()("embedding", "label", deal).alias("at"))
             .select("vec_id", "embedding", F.col("at.home").alias("home"), F.explode("at.reached").alias("other"))
             .select(F.least("home", "other").alias("first"), F.greatest("home", "other").alias("second"), "home", "vec_id", "embedding"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layouts, keys = planned.value
        for (first, second), runs in groupby(_runs(batches), key=lambda run: run[0]):
            members = pa.Table.from_batches([run for _, run in runs]).combine_chunks()
            later = members["home"].to_numpy() != first
            split = int((~later).sum()) if first != second else 0
            if first != second and split in (0, len(later)):
                continue
            order = np.argsort(later, kind="stable")
            (_, units), = unit_vectors(members["embedding"].chunk(0))
            found = linked_vectors(members["vec_id"].to_numpy()[order], units[order], split, layouts[keys[first]].centres, cosine)
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()) for part in found], names=["vec_id", "links", "peer"])

    keep = table_writer(spark, run_dir(spark, "vector_dedup"))
    found = keep(pairs.repartition("first", "second").sortWithinPartitions("first", "second")
                 .mapInArrow(compare, "vec_id bigint, links bigint, peer bigint"))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(found, "vec_id", "peer").withColumnRenamed("node", "vec_id")
    component = F.coalesce("component", "vec_id")
    return (rows.select("vec_id").join(links.join(groups, "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")))


def vector_report(spark: SparkSession, root: str) -> DataFrame:
    """Links, group and kept flag of every embedding."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings"))
