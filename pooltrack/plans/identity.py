"""Fund identity: ids and names that refer to the same fund.

The two feeds spell a fund's name differently and, rarely, reuse a name
for another id. Following shared ids and names across both feeds groups
them into connected components, one per real-world fund.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pooltrack.functions.sql_text import sql_strip
from pooltrack.functions.text import strip_text
from pooltrack.operators.components import id_components
from pooltrack.sources.tables import read_table


def fund_pairs(contributions: DataFrame, projects: DataFrame) -> DataFrame:
    """Distinct ``(id, name)`` rows of both feeds; names stripped, either may be NULL."""
    def pairs(df: DataFrame) -> DataFrame:
        return df.select(F.col("fund_id").alias("id"), strip_text("fund_name").alias("name"))
    return pairs(contributions).unionByName(pairs(projects)).distinct()


def fund_components(contributions: DataFrame, projects: DataFrame) -> DataFrame:
    """One row per fund id with its component (smallest id), the component's
    ids ascending and stripped names in code-point order."""
    pairs = fund_pairs(contributions, projects).persist()
    edges = pairs.where(F.col("id").isNotNull() & F.col("name").isNotNull())
    ids = pairs.where(F.col("id").isNotNull()).select("id").distinct()
    labels = id_components(edges, ids)
    members = labels.join(edges, "id", "left")
    per_component = members.groupBy("component").agg(
        F.array_sort(F.collect_set("id")).alias("ids"),
        F.array_sort(F.collect_set("name")).alias("names"))
    return (labels.join(per_component, "component")
            .select(F.col("id").alias("fund_id"), "component", "ids", "names"))


def fund_identity_components(spark: SparkSession, root: str) -> DataFrame:
    return fund_components(read_table(spark, root, "contributions"), read_table(spark, root, "projects"))


# The same components as plain SQL (DuckDB): every fund id reaches the ids
# that share a stripped name with an id it reaches, until nothing is added.
FUND_IDENTITY_COMPONENTS_SQL = f"""
WITH RECURSIVE pairs AS (
  SELECT fund_id AS id, {sql_strip('fund_name')} AS name FROM contributions
  UNION SELECT fund_id, {sql_strip('fund_name')} FROM projects),
edges AS (SELECT DISTINCT id, name FROM pairs WHERE id IS NOT NULL AND name IS NOT NULL),
ids AS (SELECT DISTINCT id FROM pairs WHERE id IS NOT NULL),
reach(start, id) AS (
  SELECT id, id FROM ids
  UNION
  SELECT r.start, e2.id FROM reach r JOIN edges e1 ON e1.id = r.id JOIN edges e2 ON e2.name = e1.name)
SELECT r.start AS fund_id, min(r.id) AS component, list_sort(list(DISTINCT r.id)) AS ids,
       coalesce(list_sort(list(DISTINCT e.name) FILTER (WHERE e.name IS NOT NULL)), []) AS names
FROM reach r LEFT JOIN edges e ON e.id = r.id GROUP BY r.start
"""
