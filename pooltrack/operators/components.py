"""Connected components of ids that share names, given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pooltrack.operators.graph import connected_components


def id_components(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """``(id, component)`` for every row of ``ids`` (column ``id``).

    ``edges`` holds distinct ``(id, name)`` pairs with both set; the
    component is the smallest id reachable through shared names. Chains of
    any length are followed to their end.
    """
    first = edges.groupBy("name").agg(F.min("id").alias("first"))
    links = edges.join(first, "name").select("id", "first")
    found = connected_components(links, "id", "first").withColumnRenamed("node", "id")
    return ids.select("id").distinct().join(found, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component"))
