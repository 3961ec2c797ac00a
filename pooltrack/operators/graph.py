"""Connected components of an edge table of any size.

Alternating stars: one half-round points every node's larger neighbours at
its smallest neighbour, the other does so for the smaller ones. Long chains
halve each time, so the number of rounds grows with the logarithm of a
component's size. The edges of a component end as a star around its
smallest node.

Each half-round is written as a table and read again. That cuts the lineage
and gives the planner the tables' true sizes. A checkpoint would carry on
Spark's estimates, which every join multiplies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pooltrack.sources.tables import run_dir, table_writer


def _point_at_smallest(edges: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """For edges ``(node, peer)``: each peer and the node, with the smallest of them all."""
    smallest = keep(edges.groupBy("node").agg(F.min("peer").alias("low")).select(
        "node", F.least("node", "low").alias("low")))  # a table of its own lets hot nodes be split in the join
    return edges.join(smallest, "node")


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node of an edge; component is its smallest reachable node.

    Edges may repeat, point either way or join a node to itself. Those with
    a null end are ignored.
    """
    keep = table_writer(edges.sparkSession, run_dir(edges.sparkSession, "components"))
    ends = keep(edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a is not null and b is not null"))
    links = keep(ends.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("peer")).distinct())
    mark = F.struct(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node", "peer")).alias("sum"))
    before, now = None, links.agg(mark).first()
    while now != before:
        before = now
        both = links.union(links.select("peer", "node"))
        large = (_point_at_smallest(both, keep).where("peer > node")
                 .select(F.col("peer").alias("node"), F.col("low").alias("peer")).distinct())
        small = _point_at_smallest(keep(large), keep)
        links = keep(small.select("node", F.col("low").alias("peer"))
                     .union(small.where("peer <> low").select("peer", "low")).distinct())
        now = links.agg(mark).first()
    nodes = ends.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return nodes.join(links, "node", "left").select("node", F.coalesce("peer", "node").alias("component"))
