"""Approximate and frequency statistics over whole feeds.

Distinct counts use mergeable sketches: HyperLogLog sketches are built per
raw name and year first, so name normalisation runs once per distinct name,
and sketches of names that map to one country are then unioned. Quantiles
use Spark's Greenwald-Khanna based ``percentile_approx``. None of these
gathers a group's values into one task: every aggregate is partial
(map-side) and fixed-size per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pooltrack.functions.text import strip_text
from pooltrack.sources.dimensions import with_country
from pooltrack.sources.tables import read_table

# HyperLogLog precision: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14
# Relative standard deviation for approx_count_distinct (HyperLogLog++).
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def distinct_donors_per_fund(contributions: DataFrame) -> DataFrame:
    """Estimated distinct stripped donor names per (fund_id, fiscal_year)."""
    rows = contributions.where(F.col("fund_id").isNotNull() & F.col("fiscal_year").isNotNull())
    return rows.groupBy("fund_id", "fiscal_year").agg(
        F.approx_count_distinct(strip_text("donor_name"), DISTINCT_RSD).alias("donors"),
        F.count("*").alias("rows"))


def budget_quantiles_per_fund(projects: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of budget per fund id."""
    rows = projects.where(F.col("fund_id").isNotNull() & F.col("budget").isNotNull())
    q = F.percentile_approx(F.col("budget").cast("double"), [0.5, 0.9], accuracy)
    return (rows.groupBy("fund_id").agg(F.count("*").alias("budgeted"), q.alias("q"))
            .select("fund_id", "budgeted", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def distinct_orgs_per_country_year(projects: DataFrame, aliases: DataFrame) -> DataFrame:
    """Estimated distinct raw org names per (country, allocation_year).

    One HLL sketch per (fund_name, year) is built in the scan's partial
    aggregate; names are normalised on that small table and sketches of one
    country are unioned, which is exact set union of the sketched values.
    """
    per_name = (projects.groupBy(F.coalesce(F.col("fund_name"), F.lit("")).alias("fund_name"),
                                 "allocation_year")
                .agg(F.hll_sketch_agg("org_name", HLL_LG_K).alias("sketch"), F.count("*").alias("rows")))
    named = with_country(per_name, "fund_name", aliases)
    return (named.groupBy("country", "allocation_year")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("orgs"), F.sum("rows").alias("rows"))
            .select("country", "allocation_year", F.col("orgs").cast("bigint").alias("orgs"), "rows"))


def frequent_orgs(projects: DataFrame, support: float = 0.01) -> DataFrame:
    """Organisation names on at least ``support`` of the rows with a name.

    Counts are exact: the per-name count is a partial aggregate, and the
    threshold compares it with the total taken from the same aggregate as
    a scalar subquery, so the data is scanned once and no name list
    reaches the driver.
    """
    counts = projects.where(F.col("org_name").isNotNull()).groupBy("org_name").agg(F.count("*").alias("est_rows"))
    total = counts.select(F.sum("est_rows")).scalar()
    return counts.where(F.col("est_rows") >= F.lit(support) * total)


# ---- jobs over landed tables ------------------------------------------------

def approx_distinct_donors_per_fund(spark: SparkSession, root: str) -> DataFrame:
    return distinct_donors_per_fund(read_table(spark, root, "contributions"))


def approx_budget_quantiles_per_fund(spark: SparkSession, root: str) -> DataFrame:
    return budget_quantiles_per_fund(read_table(spark, root, "projects"))


def approx_distinct_orgs_per_country_year(spark: SparkSession, root: str) -> DataFrame:
    return distinct_orgs_per_country_year(read_table(spark, root, "projects"), read_table(spark, root, "name_aliases"))


def frequent_implementing_orgs(spark: SparkSession, root: str) -> DataFrame:
    return frequent_orgs(read_table(spark, root, "projects"))



# ---- the same results as plain SQL (DuckDB) over the landed tables ------------

# Names on at least one percent of the named rows, with their exact counts.
FREQUENT_IMPLEMENTING_ORGS_SQL = """
WITH c AS (SELECT org_name, count(*) AS est_rows FROM projects WHERE org_name IS NOT NULL GROUP BY org_name)
SELECT org_name, est_rows FROM c WHERE est_rows >= 0.01 * (SELECT sum(est_rows) FROM c)
"""
