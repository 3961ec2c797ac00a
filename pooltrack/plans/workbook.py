"""The country workbook: one donor's year with the country of every row.

All tables go into one bundle, which a rerun replaces under the same name.
Each funded fund's projects are a table of their own, read by its label.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pooltrack.config import DEFAULT_CONFIG, RunConfig
from pooltrack.functions.parse import MONEY, dsum
from pooltrack.functions.sql_text import COUNTRY_ALIAS_CTE, sql_country_key, sql_strip
from pooltrack.plans.crosswalk import crosswalk_by_id
from pooltrack.plans.donor import project_slices_by_id, provenance, selected_contributions, slice_labels_by_id
from pooltrack.plans.donor import funded_projects_by_id
from pooltrack.sources.bundle import read_bundle_table, read_manifest, write_bundle
from pooltrack.sources.dimensions import announcement_table, with_country
from pooltrack.sources.tables import job_dir, read_table

#: The amount that sums up each table.
AMOUNTS = {"provenance": None, "projects": "budget", "contributions": "paid_amt", "selected_contributions": "paid_amt",
           "country_crosswalk": "paid"}


def write_country_workbook(spark: SparkSession, contributions: DataFrame, projects: DataFrame, announcements: DataFrame,
                           aliases: DataFrame, root: str, cfg: RunConfig = DEFAULT_CONFIG) -> str:
    """Write the workbook below ``root``; returns the run id."""
    selected = selected_contributions(contributions, cfg)
    # One row per fund, so few enough to name the tables of the manifest.
    labels = slice_labels_by_id(funded_projects_by_id(projects, selected, cfg.year), cfg).orderBy("fund_id").collect()
    chosen = "selected_contributions"
    tables = [
        ("provenance", provenance(announcements, cfg)),
        ("projects", with_country(projects, "fund_name", aliases)),
        ("contributions", with_country(contributions, "fund_name", aliases)),
        (chosen, with_country(selected, "fund_name", aliases)),
        ("country_crosswalk", lambda read: crosswalk_by_id(read(chosen).drop("country"), projects, announcements, aliases, cfg)),
        ("project_slices", lambda read: project_slices_by_id(projects, read(chosen), cfg)),
    ]
    return write_bundle(spark, tables, root, partitioned={"project_slices": "slice_label"},
                        slices={"project_slices": [row["slice_label"] for row in labels]})


def workbook_contents(spark: SparkSession, root: str) -> DataFrame:
    """Rows and amount of every table of the newest workbook, read back by name; slices in one pass."""
    manifest = read_manifest(spark, root)
    count = F.count("*").alias("rows")
    none, found = F.lit(None).cast("bigint").alias("fund_id"), None
    for name, amount in AMOUNTS.items():
        total: Column = F.lit(None).cast(MONEY) if amount is None else dsum(amount)
        one = read_bundle_table(spark, root, name).agg(count, total.alias("amount")).select(F.lit(name).alias("table_name"), none, "rows", "amount")
        found = one if found is None else found.unionByName(one)
    slices = manifest.where("slice is not null").select("path").first()
    if slices:
        found = found.unionByName(spark.read.parquet(slices["path"]).groupBy(F.col("slice_label").cast("string").alias("table_name"), "fund_id")
                                  .agg(count, dsum("budget").alias("amount")))
    return manifest.join(found, "table_name").select("position", "table_name", "fund_id", "rows", "amount").orderBy("position")


# ---- jobs over landed tables ------------------------------------------------

def country_crosswalk_workbook(spark: SparkSession, root: str, out_dir: str | None = None, cfg: RunConfig = DEFAULT_CONFIG,
                               lists: Sequence[tuple[str, date, Sequence[str]]] | None = None) -> DataFrame:
    """Write the workbook and return what it holds.

    ``lists`` gives the announced country lists as (name, date, countries);
    by default they are the landed announcements.
    """
    target = job_dir(spark, "country_workbook", out_dir)
    announcements = announcement_table(spark, lists) if lists is not None else read_table(spark, root, "announcements")
    write_country_workbook(spark, read_table(spark, root, "contributions"), read_table(spark, root, "projects"),
                           announcements, read_table(spark, root, "name_aliases"), target, cfg)
    return workbook_contents(spark, target)


# ---- the same result as plain SQL (DuckDB) over the landed tables -------------

COUNTRY_WORKBOOK_SQL = f"""
WITH {COUNTRY_ALIAS_CTE},
selected AS (SELECT * FROM contributions WHERE fiscal_year = {DEFAULT_CONFIG.year} AND {sql_strip('donor_name')} = '{DEFAULT_CONFIG.donor}'),
keys AS (SELECT {sql_country_key('country')} AS ck, NULL AS paid_amt FROM announcements
  UNION ALL SELECT {sql_country_key('fund_name')}, paid_amt FROM selected WHERE fund_id IS NOT NULL AND fund_name IS NOT NULL),
crosswalk AS (SELECT coalesce(canonical, ck) AS country, sum(paid_amt) AS paid FROM keys LEFT JOIN country_alias ON alias = ck GROUP BY 1),
linked AS (SELECT * FROM projects WHERE allocation_year = {DEFAULT_CONFIG.year} AND fund_id IN (SELECT fund_id FROM selected)),
names AS (SELECT fund_id, count(*) AS rows, coalesce(sum(budget), 0) AS amount,
    first(fund_name ORDER BY project_code NULLS LAST, fund_name) FILTER (WHERE fund_name IS NOT NULL) AS fund_name
  FROM linked GROUP BY fund_id),
bases AS (SELECT *, substr(regexp_replace('CBPF_' || coalesce(fund_name, fund_id::VARCHAR), '[\\[\\]:*?/\\\\]', '', 'g'), 1, 31) AS base FROM names),
slices AS (SELECT *, CASE WHEN count(*) OVER (PARTITION BY base) > 1 THEN base || '_' || fund_id ELSE base END AS label FROM bases)
SELECT 1 AS position, 'provenance' AS table_name, NULL AS fund_id, 10 AS rows, NULL AS amount
UNION ALL SELECT 2, 'projects', NULL, count(*), coalesce(sum(budget), 0) FROM projects
UNION ALL SELECT 3, 'contributions', NULL, count(*), coalesce(sum(paid_amt), 0) FROM contributions
UNION ALL SELECT 4, 'selected_contributions', NULL, count(*), coalesce(sum(paid_amt), 0) FROM selected
UNION ALL SELECT 5, 'country_crosswalk', NULL, count(*), coalesce(sum(paid), 0) FROM crosswalk
UNION ALL SELECT 5 + row_number() OVER (ORDER BY fund_id), label, fund_id, rows, amount FROM slices
"""
