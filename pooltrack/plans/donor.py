"""One donor's contributions for one fiscal year.

Money is pooled: a contribution is never attributed to a project.
Contributions and projects are aggregated separately and meet only through
the funds (by id or by name) that received the donor's money.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pooltrack.config import DEFAULT_CONFIG, RunConfig
from pooltrack.functions.parse import dsum, nonneg_ratio
from pooltrack.functions.sql_text import sql_strip
from pooltrack.functions.text import safe_label
from pooltrack.operators.ranking import top_k
from pooltrack.operators.selection import present_keys, select_donor_year
from pooltrack.operators.summaries import fund_summary, project_totals
from pooltrack.operators.totals import with_total_row
from pooltrack.sources.bundle import read_bundle_table, write_bundle, write_partitioned
from pooltrack.sources.tables import job_dir, read_table, run_dir

FUNDING_COLUMNS = ["mechanism", "fund_id", "fund_name", "pledged", "paid", "records"]
SLICE_COLUMNS = ["project_code", "allocation_year", "fund_id", "fund_name", "org_name", "org_type",
                 "project_title", "project_status", "budget"]


def selected_contributions(contributions: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """The donor's rows for the year; every row counts, repeats included."""
    return select_donor_year(contributions, cfg.donor, cfg.year)


def funding_table(selected: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pledged, paid and records per (fund_id, fund_name), largest paid first."""
    summary = fund_summary(selected, ["fund_id", "fund_name"])
    return (summary.select(F.lit(cfg.country_mechanism).alias("mechanism"), *FUNDING_COLUMNS[1:])
            .orderBy(F.desc("paid"), "fund_id", "fund_name"))


def funds_by_name(selected: DataFrame) -> DataFrame:
    """Pledged, paid and records per non-NULL raw fund name."""
    return fund_summary(selected, ["fund_name"])


def paid_by_fund(selected: DataFrame) -> DataFrame:
    return funds_by_name(selected).orderBy(F.desc("paid"), "fund_name")


def paid_ratio(selected: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per fund name with the paid share, then a ratio-of-sums TOTAL row."""
    funds = funds_by_name(selected).withColumn("paid_ratio", nonneg_ratio("paid", "pledged"))
    totals = {"pledged": dsum("pledged"), "paid": dsum("paid"),
              "records": F.coalesce(F.sum("records"), F.lit(0)),
              "paid_ratio": nonneg_ratio(F.sum("paid"), F.sum("pledged"))}
    return with_total_row(funds, "fund_name", cfg.total_label, totals, [F.desc("paid"), F.col("fund_name")])


def funded_projects_by_name(projects: DataFrame, selected: DataFrame, year: int) -> DataFrame:
    """The year's projects whose raw fund name received a selected
    contribution; NULL never matches. A semi-join keeps project repeats
    and never multiplies rows."""
    names = present_keys(selected, "fund_name")
    return projects.where(F.col("allocation_year") == year).join(names, "fund_name", "left_semi")


def funded_projects_by_id(projects: DataFrame, selected: DataFrame, year: int) -> DataFrame:
    """The year's projects whose fund id received a selected contribution."""
    ids = present_keys(selected, "fund_id")
    return projects.where(F.col("allocation_year") == year).join(ids, "fund_id", "left_semi")


def project_tooltips(projects: DataFrame, selected: DataFrame, year: int) -> DataFrame:
    funded = funded_projects_by_name(projects, selected, year)
    return funded.select("project_code", "fund_name", "org_name", "org_type", "project_title",
                         "budget", "project_status")


def organization_totals(projects: DataFrame) -> DataFrame:
    """Budget and project count per (org_name, org_type); NULL keys dropped."""
    return (projects.where(F.col("org_name").isNotNull() & F.col("org_type").isNotNull())
            .groupBy("org_name", "org_type")
            .agg(dsum("budget").alias("total_budget"), F.count("project_code").alias("project_count")))


def top_organizations(projects: DataFrame, selected: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    orgs = organization_totals(funded_projects_by_name(projects, selected, cfg.year))
    ranked = top_k(orgs, [F.desc("total_budget"), F.col("org_name"), F.col("org_type")], cfg.top_k)
    return ranked.select("rank", "org_name", "org_type", "total_budget", "project_count")


def budget_by_org_type(projects: DataFrame, selected: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Project count, budget and budget share per org type (NULL is a type)."""
    funded = funded_projects_by_id(projects, selected, cfg.year)
    by_type = project_totals(funded, ["org_type"])
    total = by_type.select(F.sum("budget")).scalar()
    return by_type.select("org_type", "projects", "budget",
                          nonneg_ratio(F.col("budget"), total).alias("share"))


def slice_labels_by_id(projects_of_year: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """``(fund_id, slice_label)`` per fund id with projects in the year.

    The label names the fund by the first non-NULL fund name of its
    projects in project-code order (NULL codes last); labels shared by two
    ids get ``_<fund_id>`` appended. Runs on one row per fund id.
    """
    order = F.struct(F.col("project_code").isNull(), F.col("project_code"), F.col("fund_name"))
    names = (projects_of_year.where(F.col("fund_id").isNotNull())
             .groupBy("fund_id")
             .agg(F.min_by(F.when(F.col("fund_name").isNotNull(), F.col("fund_name")),
                           F.when(F.col("fund_name").isNotNull(), order)).alias("first_name")))
    base = safe_label(F.coalesce(F.col("first_name"), F.col("fund_id").cast("string")),
                      cfg.country_slice_prefix, cfg.label_width)
    labelled = names.withColumn("base_label", base)
    shared = F.count("*").over(Window.partitionBy("base_label")) > 1
    return labelled.select("fund_id", F.when(shared, F.concat(F.col("base_label"), F.lit("_"),
                                                                 F.col("fund_id").cast("string")))
                           .otherwise(F.col("base_label")).alias("slice_label"))


def project_slices_by_id(projects: DataFrame, selected: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every funded-id project of the year with its fund's slice label."""
    funded = funded_projects_by_id(projects, selected, cfg.year)
    labels = slice_labels_by_id(funded, cfg)
    return funded.join(labels, "fund_id").select("slice_label", *SLICE_COLUMNS)


def provenance(announcements: DataFrame, cfg: RunConfig = DEFAULT_CONFIG,
               project_source: str | None = None, contribution_source: str | None = None) -> DataFrame:
    """Ten ordered ``(position, item, value)`` rows describing a funding run."""
    def listed(name: str):
        return F.array_join(F.array_sort(F.collect_set(
            F.when(F.col("announcement") == name, F.col("country")))), ", ")

    lists = announcements.agg(listed(cfg.list_1).alias("l1"), listed(cfg.list_2).alias("l2"))
    items = [
        ("Workbook generated", F.lit(cfg.run_stamp())),
        ("Project endpoint", F.lit(project_source or cfg.project_source)),
        ("Contribution endpoint", F.lit(contribution_source or cfg.contribution_source)),
        ("Raw project grain", F.lit("One row = one approved project")),
        ("Raw contribution grain", F.lit("One row = one donor contribution record")),
        ("Contribution filter", F.lit(f'fiscal_year = {cfg.year} and stripped donor_name = "{cfg.donor}"')),
        ("Project filter", F.lit(f"allocation_year = {cfg.year} and fund linked to a selected contribution")),
        ("List 1 countries", F.col("l1")),
        ("List 2 countries", F.col("l2")),
        ("Important limitation", F.lit(
            "Pooled funds mix money from many donors. Project rows show projects of funds that "
            "received the donor's contributions; they do not show direct funding of a project by the donor.")),
    ]
    structs = [F.struct(F.lit(i).cast("int").alias("position"), F.lit(item).alias("item"),
                        value.cast("string").alias("value"))
               for i, (item, value) in enumerate(items, start=1)]
    return lists.select(F.inline(F.array(*structs)))


def slice_labels_by_name(selected: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """``(fund_name, slice_label)`` per selected fund name. Names that are cut
    to the same label get ``_<n>``, n numbering them in code-point order."""
    labelled = present_keys(selected, "fund_name").withColumn(
        "base", safe_label("fund_name", cfg.country_slice_prefix, cfg.label_width, sanitize=False))
    by_label = Window.partitionBy("base")
    number = F.row_number().over(by_label.orderBy("fund_name")).cast("string")
    return labelled.select("fund_name", F.when(F.count("*").over(by_label) > 1, F.concat("base", F.lit("_"), number))
                           .otherwise(F.col("base")).alias("slice_label"))


def empty_slice_index(selected: DataFrame, funded: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Selected fund names whose project slice has no rows."""
    empty = slice_labels_by_name(selected, cfg).join(funded.select("fund_name").distinct(), "fund_name", "left_anti")
    return empty.select("fund_name", "slice_label", F.lit(0).cast("bigint").alias("rows"))


def write_funding_bundle(spark: SparkSession, contributions: DataFrame, projects: DataFrame,
                         announcements: DataFrame, root: str, cfg: RunConfig = DEFAULT_CONFIG) -> str:
    """Write the funding bundle; the manifest goes last. Returns the run id."""
    def funded(read: Callable[[str], DataFrame]) -> DataFrame:
        return funded_projects_by_name(projects, read("selected_contributions"), cfg.year)

    tables = [
        ("provenance", provenance(announcements, cfg)),
        ("raw_projects", projects),
        ("raw_contributions", contributions),
        ("selected_contributions", selected_contributions(contributions, cfg)),
        # The rest is built from the selected rows as written.
        ("funding", lambda read: funding_table(read("selected_contributions"), cfg)),
        ("project_slices", lambda read: funded(read).join(slice_labels_by_name(read("selected_contributions"), cfg), "fund_name")
         .select(*projects.columns, "slice_label")),
        ("empty_slices", lambda read: empty_slice_index(read("selected_contributions"), funded(read), cfg)),
    ]
    return write_bundle(spark, tables, root, partitioned={"project_slices": "slice_label"})


# ---- jobs over landed tables ------------------------------------------------

def donor_funding(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """The funding table alone: pledged, paid and records per fund of the
    donor's year, computed without writing a bundle."""
    return funding_table(selected_contributions(read_table(spark, root, "contributions"), cfg), cfg)


def donor_funding_workbook(spark: SparkSession, root: str, out_dir: str | None = None,
                           cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write the funding bundle and return its funding table, read back."""
    target = job_dir(spark, "donor_funding", out_dir)
    write_funding_bundle(spark, read_table(spark, root, "contributions"), read_table(spark, root, "projects"),
                         read_table(spark, root, "announcements"), target, cfg)
    return read_bundle_table(spark, target, "funding").orderBy(F.desc("paid"), "fund_id", "fund_name")


def paid_ratio_table(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    return paid_ratio(selected_contributions(read_table(spark, root, "contributions"), cfg), cfg)


def paid_by_fund_dataset(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    return paid_by_fund(selected_contributions(read_table(spark, root, "contributions"), cfg))


def funded_project_tooltips(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    selected = selected_contributions(read_table(spark, root, "contributions"), cfg)
    return project_tooltips(read_table(spark, root, "projects"), selected, cfg.year)


def top_implementing_orgs(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    selected = selected_contributions(read_table(spark, root, "contributions"), cfg)
    return top_organizations(read_table(spark, root, "projects"), selected, cfg)


def project_budget_by_org_type(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    selected = selected_contributions(read_table(spark, root, "contributions"), cfg)
    return budget_by_org_type(read_table(spark, root, "projects"), selected, cfg)


def fund_project_slices_by_id(spark: SparkSession, root: str, out_dir: str | None = None,
                              cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write one partition per fund slice and return the written rows."""
    selected = selected_contributions(read_table(spark, root, "contributions"), cfg)
    slices = project_slices_by_id(read_table(spark, root, "projects"), selected, cfg)
    target = run_dir(spark, "fund_project_slices", out_dir)
    write_partitioned(slices, "slice_label", target)
    return spark.read.parquet(target).select("slice_label", *SLICE_COLUMNS)


def donor_provenance_table(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    return provenance(read_table(spark, root, "announcements"), cfg,
                      project_source=f"{root.rstrip('/')}/projects.parquet",
                      contribution_source=f"{root.rstrip('/')}/contributions.parquet")


# ---- the same results as plain SQL (DuckDB) over the landed tables ------------

# The donor's 2026 rows of the contribution feed, donor compared after stripping.
_SELECTED = f"""selected AS (
  SELECT * FROM contributions
  WHERE fiscal_year = {DEFAULT_CONFIG.year} AND {sql_strip('donor_name')} = '{DEFAULT_CONFIG.donor}')"""

_FUNDED_BY_NAME = f"""funded AS (
  SELECT * FROM projects WHERE allocation_year = {DEFAULT_CONFIG.year}
    AND fund_name IN (SELECT fund_name FROM selected WHERE fund_name IS NOT NULL))"""

DONOR_FUNDING_SQL = f"""
WITH {_SELECTED}
SELECT 'CBPF' AS mechanism, fund_id, fund_name, CAST(coalesce(sum(pledge_amt), 0) AS DECIMAL(18,2)) AS pledged,
       CAST(coalesce(sum(paid_amt), 0) AS DECIMAL(18,2)) AS paid, count(contribution_code) AS records
FROM selected WHERE fund_id IS NOT NULL AND fund_name IS NOT NULL GROUP BY fund_id, fund_name
"""

PAID_BY_FUND_SQL = f"""
WITH {_SELECTED}
SELECT fund_name, CAST(coalesce(sum(pledge_amt), 0) AS DECIMAL(18,2)) AS pledged,
       CAST(coalesce(sum(paid_amt), 0) AS DECIMAL(18,2)) AS paid, count(contribution_code) AS records
FROM selected WHERE fund_name IS NOT NULL GROUP BY fund_name
"""

PAID_RATIO_SQL = f"""
WITH {_SELECTED},
f AS (SELECT fund_name, CAST(coalesce(sum(pledge_amt), 0) AS DECIMAL(18,2)) AS pledged,
             CAST(coalesce(sum(paid_amt), 0) AS DECIMAL(18,2)) AS paid, count(contribution_code) AS records
      FROM selected WHERE fund_name IS NOT NULL GROUP BY fund_name)
SELECT fund_name, pledged, paid, records,
       CASE WHEN pledged = 0 THEN NULL ELSE CAST(paid AS DOUBLE) / CAST(pledged AS DOUBLE) END AS paid_ratio
FROM f
UNION ALL
SELECT 'TOTAL', CAST(coalesce(sum(pledged), 0) AS DECIMAL(18,2)), CAST(coalesce(sum(paid), 0) AS DECIMAL(18,2)),
       coalesce(sum(records), 0),
       CASE WHEN coalesce(sum(pledged), 0) = 0 THEN NULL
            ELSE CAST(sum(paid) AS DOUBLE) / CAST(sum(pledged) AS DOUBLE) END
FROM f
"""

FUNDED_PROJECT_TOOLTIPS_SQL = f"""
WITH {_SELECTED}, {_FUNDED_BY_NAME}
SELECT project_code, fund_name, org_name, org_type, project_title, budget, project_status FROM funded
"""

TOP_IMPLEMENTING_ORGS_SQL = f"""
WITH {_SELECTED}, {_FUNDED_BY_NAME},
o AS (SELECT org_name, org_type, CAST(coalesce(sum(budget), 0) AS DECIMAL(18,2)) AS total_budget,
             count(project_code) AS project_count
      FROM funded WHERE org_name IS NOT NULL AND org_type IS NOT NULL GROUP BY org_name, org_type)
SELECT CAST(row_number() OVER (ORDER BY total_budget DESC, org_name, org_type) AS INTEGER) AS rank,
       org_name, org_type, total_budget, project_count
FROM o ORDER BY total_budget DESC, org_name, org_type LIMIT {DEFAULT_CONFIG.top_k}
"""

PROJECT_BUDGET_BY_ORG_TYPE_SQL = f"""
WITH {_SELECTED},
funded AS (SELECT * FROM projects WHERE allocation_year = {DEFAULT_CONFIG.year}
             AND fund_id IN (SELECT fund_id FROM selected WHERE fund_id IS NOT NULL)),
t AS (SELECT org_type, count(project_code) AS projects, CAST(coalesce(sum(budget), 0) AS DECIMAL(18,2)) AS budget
      FROM funded GROUP BY org_type)
SELECT org_type, projects, budget,
       CASE WHEN sum(budget) OVER () = 0 THEN NULL
            ELSE CAST(budget AS DOUBLE) / CAST(sum(budget) OVER () AS DOUBLE) END AS share
FROM t
"""

# Slice label of a funded fund id: prefix + its first non-NULL fund name in
# project-code order (NULL codes last), label-forbidden characters removed,
# cut to the label width; a label shared by several ids gets '_<fund_id>'.
FUND_PROJECT_SLICES_BY_ID_SQL = f"""
WITH {_SELECTED},
funded AS (SELECT * FROM projects WHERE allocation_year = {DEFAULT_CONFIG.year}
             AND fund_id IN (SELECT fund_id FROM selected WHERE fund_id IS NOT NULL)),
names AS (
  SELECT fund_id,
         coalesce(first(fund_name ORDER BY project_code IS NULL, project_code, fund_name)
                    FILTER (WHERE fund_name IS NOT NULL), CAST(fund_id AS VARCHAR)) AS first_name
  FROM funded GROUP BY fund_id),
based AS (
  SELECT fund_id,
         substr(regexp_replace('{DEFAULT_CONFIG.country_slice_prefix}' || first_name, '[\\[\\]:*?/\\\\]', '', 'g'),
                1, {DEFAULT_CONFIG.label_width}) AS base
  FROM names),
labels AS (
  SELECT fund_id, CASE WHEN count(*) OVER (PARTITION BY base) > 1 THEN base || '_' || CAST(fund_id AS VARCHAR)
                       ELSE base END AS slice_label
  FROM based)
SELECT l.slice_label, f.project_code, f.allocation_year, f.fund_id, f.fund_name, f.org_name, f.org_type,
       f.project_title, f.project_status, f.budget
FROM funded f JOIN labels l ON l.fund_id = f.fund_id
"""
