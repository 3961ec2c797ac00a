"""Statistics over whole feeds: every donor, year and fund at once.

All of these are single-pass grouped aggregates: Spark combines partial
aggregates map-side before the shuffle, so a hot donor or fund (a tenth or
a third of all rows) reaches the reducers as one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pooltrack.config import DEFAULT_CONFIG, RunConfig
from pooltrack.functions.parse import MONEY, dsum, nonneg_ratio
from pooltrack.functions.sql_text import WS_CLASS, sql_strip
from pooltrack.functions.text import matches_any, normalize_org_name, strip_text
from pooltrack.operators.ranking import rank_within
from pooltrack.operators.summaries import fill_zero
from pooltrack.sources.tables import read_table


def with_donor(contributions: DataFrame) -> DataFrame:
    """Adds ``donor``: the stripped donor name, case kept."""
    return contributions.withColumn("donor", strip_text("donor_name"))


def donor_year_fund(contributions: DataFrame) -> DataFrame:
    rows = with_donor(contributions).where(
        F.col("donor").isNotNull() & F.col("fiscal_year").isNotNull() & F.col("fund_id").isNotNull())
    return rows.groupBy("donor", "fiscal_year", "fund_id").agg(
        dsum("pledge_amt").alias("pledged"), dsum("paid_amt").alias("paid"),
        F.count("contribution_code").alias("records"), F.count("*").alias("rows"))


def donor_year(contributions: DataFrame) -> DataFrame:
    rows = with_donor(contributions).where(F.col("donor").isNotNull() & F.col("fiscal_year").isNotNull())
    agg = rows.groupBy("donor", "fiscal_year").agg(
        dsum("pledge_amt").alias("pledged"), dsum("paid_amt").alias("paid"),
        F.count_distinct("fund_id").alias("funds"), F.count("contribution_code").alias("records"))
    return agg.select("donor", "fiscal_year", "pledged", "paid",
                      (F.col("pledged") - F.col("paid")).cast(MONEY).alias("outstanding"),
                      nonneg_ratio("paid", "pledged").alias("paid_ratio"), "funds", "records")


def top_donors(contributions: DataFrame, k: int = 10) -> DataFrame:
    """Donors ranked by paid within each year; ties at the cut are all kept.

    The rank window runs over the per-(donor, year) aggregate, one
    partition per year, so its size is the number of donors in a year.
    """
    totals = donor_year(contributions).select("fiscal_year", "donor", "paid", "pledged")
    ranked = rank_within(totals, ["fiscal_year"], [F.desc("paid")])
    return (ranked.where(F.col("rank") <= k).select("fiscal_year", "donor", "rank", "paid", "pledged")
            .orderBy("fiscal_year", "rank", "donor"))


def inflow_vs_budget(contributions: DataFrame, projects: DataFrame) -> DataFrame:
    """Contributions and project budgets side by side at (fund_id, year)
    grain; each side is aggregated before the outer join."""
    money_in = (contributions.where(F.col("fund_id").isNotNull() & F.col("fiscal_year").isNotNull())
                .groupBy("fund_id", F.col("fiscal_year").alias("year"))
                .agg(dsum("pledge_amt").alias("pledged"), dsum("paid_amt").alias("paid"),
                     F.count("contribution_code").alias("records")))
    budget = (projects.where(F.col("fund_id").isNotNull() & F.col("allocation_year").isNotNull())
              .groupBy("fund_id", F.col("allocation_year").alias("year"))
              .agg(F.count("project_code").alias("projects"), dsum("budget").alias("budget")))
    joined = money_in.join(budget, ["fund_id", "year"], "full")
    return fill_zero(joined, {"pledged": MONEY, "paid": MONEY, "records": "bigint",
                              "projects": "bigint", "budget": MONEY}).select(
        "fund_id", F.col("year").cast("int").alias("year"), "pledged", "paid", "records", "projects", "budget")


def outstanding_by_fund(contributions: DataFrame) -> DataFrame:
    rows = with_donor(contributions).where(F.col("fund_id").isNotNull())
    agg = rows.groupBy("fund_id").agg(
        dsum("pledge_amt").alias("pledged"), dsum("paid_amt").alias("paid"),
        F.count_if(F.col("paid_amt").isNull() & (F.col("pledge_amt") > 0)).alias("unpaid_rows"),
        F.count_distinct("donor").alias("donors"))
    return agg.select("fund_id", "pledged", "paid", (F.col("pledged") - F.col("paid")).cast(MONEY).alias("outstanding"),
                      "unpaid_rows", "donors")


def payment_lag(contributions: DataFrame) -> DataFrame:
    """Days from pledge to payment per donor and year (microsecond precision)."""
    rows = with_donor(contributions).where(F.col("donor").isNotNull() & F.col("fiscal_year").isNotNull())
    paid = F.col("paid_date").isNotNull()
    micros = F.when(paid, F.timestamp_diff("MICROSECOND", F.col("pledge_date"), F.col("paid_date")))
    day = F.lit(86400.0 * 1e6)
    # Lags are summed as exact integer microseconds and divided once, so the
    # mean does not depend on the order rows are added in.
    per_donor = rows.groupBy("donor", "fiscal_year").agg(
        F.count_if(paid).alias("paid_rows"), F.sum(micros).alias("_sum"), F.count(micros).alias("_n"),
        F.max(micros).alias("_max"), F.count_if(paid & (F.col("paid_date") < F.col("pledge_date"))).alias("negative_lags"))
    return per_donor.select(
        "donor", "fiscal_year", "paid_rows",
        (F.try_divide(F.col("_sum").cast("double"), F.col("_n").cast("double")) / day).alias("avg_lag_days"),
        (F.col("_max").cast("double") / day).alias("max_lag_days"), "negative_lags")


def budget_stats(projects: DataFrame) -> DataFrame:
    rows = projects.where(F.col("fund_id").isNotNull() & F.col("allocation_year").isNotNull())
    # The mean divides the exact decimal sum once, independent of row order.
    stats = rows.groupBy("fund_id", "allocation_year").agg(
        F.count("budget").alias("budgeted"), F.sum("budget").alias("_sum"),
        F.min("budget").alias("min_budget"), F.max("budget").alias("max_budget"))
    return stats.select("fund_id", "allocation_year", "budgeted",
                        F.try_divide(F.col("_sum").cast("double"), F.col("budgeted").cast("double")).alias("avg_budget"),
                        "min_budget", "max_budget")


def org_totals_by_year(projects: DataFrame) -> DataFrame:
    rows = projects.where(F.col("org_name").isNotNull() & F.col("org_type").isNotNull()
                          & F.col("allocation_year").isNotNull())
    return rows.groupBy("org_name", "org_type", "allocation_year").agg(
        dsum("budget").alias("budget"), F.count("project_code").alias("projects"),
        F.count_distinct("fund_id").alias("funds"))


def org_variants(projects: DataFrame) -> DataFrame:
    """Organisation names with several raw spellings under one folded name.
    Rows are first counted per raw name, so the folding runs once per name."""
    per_name = (projects.where(F.col("org_name").isNotNull()).groupBy("org_name")
                .agg(F.count("*").alias("rows")))
    folded = per_name.withColumn("normalized_name", normalize_org_name("org_name"))
    grouped = folded.groupBy("normalized_name").agg(
        F.array_sort(F.collect_list("org_name")).alias("variants"), F.sum("rows").alias("rows"))
    return grouped.where(F.size("variants") >= 2).select("normalized_name", "variants", "rows")


def duplicate_report(df: DataFrame, code: str, times: bool = False) -> DataFrame:
    """Codes found on several rows: rows, distinct versions, exact repeats.

    Exact copies are collapsed by a grouping on every column first (nulls
    compare equal), so no group is ever gathered into one task.
    """
    cols = df.columns
    versions = (df.where(F.col(code).isNotNull()).groupBy(*cols).agg(F.count("*").alias("copies")))
    aggs = [F.sum("copies").alias("rows"), F.count("*").alias("versions")]
    if times:
        aggs += [F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded")]
    per_code = versions.groupBy(code).agg(*aggs).where(F.col("rows") > 1)
    out = [code, "rows", "versions", (F.col("rows") - F.col("versions")).alias("exact_repeats")]
    if times:
        out += ["first_loaded", "last_loaded"]
    return per_code.select(*out)


def fund_names_by_feed(contributions: DataFrame, projects: DataFrame) -> DataFrame:
    """Distinct (fund_id, fund_name, feed) triples of both feeds."""
    return (contributions.select("fund_id", "fund_name", F.lit("c").alias("feed"))
            .unionByName(projects.select("fund_id", "fund_name", F.lit("p").alias("feed")))
            .where(F.col("fund_id").isNotNull()).distinct())


def name_drift(contributions: DataFrame, projects: DataFrame) -> DataFrame:
    names = fund_names_by_feed(contributions, projects)

    def listed(feed: str):
        return F.array_sort(F.collect_set(F.when(F.col("feed") == feed, F.col("fund_name"))))

    def stripped(feed: str):
        return F.array_sort(F.collect_set(F.when(F.col("feed") == feed, strip_text("fund_name"))))

    per_id = names.groupBy("fund_id").agg(
        listed("c").alias("contribution_names"), listed("p").alias("project_names"),
        stripped("c").alias("_c"), stripped("p").alias("_p"))
    return per_id.select("fund_id", "contribution_names", "project_names",
                         (F.col("_c") != F.col("_p")).alias("drift"))


def regional_flags(contributions: DataFrame, projects: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    pattern = "|".join(m.replace("-", "\\-") for m in cfg.regional_markers)
    pairs = (contributions.select("fund_name", "fund_id").unionByName(projects.select("fund_name", "fund_id"))
             .where(F.col("fund_name").isNotNull()).distinct())
    return pairs.groupBy("fund_name").agg(F.array_sort(F.collect_set("fund_id")).alias("fund_ids")).select(
        "fund_name", matches_any("fund_name", pattern).alias("regional"), "fund_ids")


def profile(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """Row count, column count and column names per table, one scan each."""
    parts = [df.agg(F.count("*").alias("rows")).select(
        F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.lit(", ".join(df.columns)).alias("column_names")) for name, df in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- jobs over landed tables ------------------------------------------------

def donor_year_fund_summary(spark: SparkSession, root: str) -> DataFrame:
    return donor_year_fund(read_table(spark, root, "contributions"))


def donor_year_totals(spark: SparkSession, root: str) -> DataFrame:
    return donor_year(read_table(spark, root, "contributions"))


def top_donors_per_year(spark: SparkSession, root: str) -> DataFrame:
    return top_donors(read_table(spark, root, "contributions"))


def fund_inflow_vs_budget(spark: SparkSession, root: str) -> DataFrame:
    return inflow_vs_budget(read_table(spark, root, "contributions"), read_table(spark, root, "projects"))


def outstanding_pledges_by_fund(spark: SparkSession, root: str) -> DataFrame:
    return outstanding_by_fund(read_table(spark, root, "contributions"))


def payment_lag_by_donor(spark: SparkSession, root: str) -> DataFrame:
    return payment_lag(read_table(spark, root, "contributions"))


def average_project_budget_by_fund(spark: SparkSession, root: str) -> DataFrame:
    return budget_stats(read_table(spark, root, "projects"))


def organization_totals_all_years(spark: SparkSession, root: str) -> DataFrame:
    return org_totals_by_year(read_table(spark, root, "projects"))


def org_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return org_variants(read_table(spark, root, "projects"))


def contribution_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_report(read_table(spark, root, "contributions"), "contribution_code", times=True)


def project_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_report(read_table(spark, root, "projects"), "project_code")


def fund_name_drift(spark: SparkSession, root: str) -> DataFrame:
    return name_drift(read_table(spark, root, "contributions"), read_table(spark, root, "projects"))


def regional_fund_flags(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    return regional_flags(read_table(spark, root, "contributions"), read_table(spark, root, "projects"), cfg)


PROFILED_TABLES = ("projects", "contributions", "global_feed", "allocations", "announcements",
                   "name_aliases", "boundaries")


def table_profile(spark: SparkSession, root: str, names: tuple[str, ...] = PROFILED_TABLES) -> DataFrame:
    return profile([(n, read_table(spark, root, n)) for n in names])


# ---- the same results as plain SQL (DuckDB) over the landed tables ------------


DONOR_YEAR_FUND_SUMMARY_SQL = f"""
SELECT {sql_strip('donor_name')} AS donor, fiscal_year, fund_id,
       CAST(coalesce(sum(pledge_amt), 0) AS DECIMAL(18,2)) AS pledged,
       CAST(coalesce(sum(paid_amt), 0) AS DECIMAL(18,2)) AS paid,
       count(contribution_code) AS records, count(*) AS rows
FROM contributions
WHERE donor_name IS NOT NULL AND fiscal_year IS NOT NULL AND fund_id IS NOT NULL
GROUP BY 1, 2, 3
"""

DONOR_YEAR_TOTALS_SQL = f"""
WITH t AS (
  SELECT {sql_strip('donor_name')} AS donor, fiscal_year,
         CAST(coalesce(sum(pledge_amt), 0) AS DECIMAL(18,2)) AS pledged,
         CAST(coalesce(sum(paid_amt), 0) AS DECIMAL(18,2)) AS paid,
         count(DISTINCT fund_id) AS funds, count(contribution_code) AS records
  FROM contributions WHERE donor_name IS NOT NULL AND fiscal_year IS NOT NULL GROUP BY 1, 2)
SELECT donor, fiscal_year, pledged, paid, CAST(pledged - paid AS DECIMAL(18,2)) AS outstanding,
       CASE WHEN pledged = 0 THEN NULL ELSE CAST(paid AS DOUBLE) / CAST(pledged AS DOUBLE) END AS paid_ratio,
       funds, records
FROM t
"""

TOP_DONORS_PER_YEAR_SQL = f"""
WITH t AS (
  SELECT {sql_strip('donor_name')} AS donor, fiscal_year,
         CAST(coalesce(sum(pledge_amt), 0) AS DECIMAL(18,2)) AS pledged,
         CAST(coalesce(sum(paid_amt), 0) AS DECIMAL(18,2)) AS paid
  FROM contributions WHERE donor_name IS NOT NULL AND fiscal_year IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY fiscal_year ORDER BY paid DESC) AS INTEGER) AS rank FROM t)
SELECT fiscal_year, donor, rank, paid, pledged FROM r WHERE rank <= 10
"""

FUND_INFLOW_VS_BUDGET_SQL = """
WITH c AS (
  SELECT fund_id, fiscal_year AS year, sum(pledge_amt) AS pledged, sum(paid_amt) AS paid,
         count(contribution_code) AS records
  FROM contributions WHERE fund_id IS NOT NULL AND fiscal_year IS NOT NULL GROUP BY 1, 2),
p AS (
  SELECT fund_id, allocation_year AS year, count(project_code) AS projects, sum(budget) AS budget
  FROM projects WHERE fund_id IS NOT NULL AND allocation_year IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(c.fund_id, p.fund_id) AS fund_id, CAST(coalesce(c.year, p.year) AS INTEGER) AS year,
       CAST(coalesce(c.pledged, 0) AS DECIMAL(18,2)) AS pledged, CAST(coalesce(c.paid, 0) AS DECIMAL(18,2)) AS paid,
       coalesce(c.records, 0) AS records, coalesce(p.projects, 0) AS projects,
       CAST(coalesce(p.budget, 0) AS DECIMAL(18,2)) AS budget
FROM c FULL OUTER JOIN p ON c.fund_id = p.fund_id AND c.year = p.year
"""

OUTSTANDING_PLEDGES_BY_FUND_SQL = f"""
SELECT fund_id, CAST(coalesce(sum(pledge_amt), 0) AS DECIMAL(18,2)) AS pledged,
       CAST(coalesce(sum(paid_amt), 0) AS DECIMAL(18,2)) AS paid,
       CAST(coalesce(sum(pledge_amt), 0) - coalesce(sum(paid_amt), 0) AS DECIMAL(18,2)) AS outstanding,
       count(*) FILTER (WHERE paid_amt IS NULL AND pledge_amt > 0) AS unpaid_rows,
       count(DISTINCT {sql_strip('donor_name')}) AS donors
FROM contributions WHERE fund_id IS NOT NULL GROUP BY fund_id
"""

AVERAGE_PROJECT_BUDGET_BY_FUND_SQL = """
SELECT fund_id, allocation_year, count(budget) AS budgeted,
       CASE WHEN count(budget) > 0 THEN CAST(sum(budget) AS DOUBLE) / CAST(count(budget) AS DOUBLE) END AS avg_budget,
       min(budget) AS min_budget, max(budget) AS max_budget
FROM projects WHERE fund_id IS NOT NULL AND allocation_year IS NOT NULL GROUP BY 1, 2
"""

ORGANIZATION_TOTALS_ALL_YEARS_SQL = """
SELECT org_name, org_type, allocation_year, CAST(coalesce(sum(budget), 0) AS DECIMAL(18,2)) AS budget,
       count(project_code) AS projects, count(DISTINCT fund_id) AS funds
FROM projects WHERE org_name IS NOT NULL AND org_type IS NOT NULL AND allocation_year IS NOT NULL
GROUP BY 1, 2, 3
"""

CONTRIBUTION_DUPLICATE_REPORT_SQL = """
WITH v AS (SELECT contribution_code, count(*) AS copies, min(loaded_at) AS lo, max(loaded_at) AS hi
           FROM contributions WHERE contribution_code IS NOT NULL
           GROUP BY contribution_code, fiscal_year, donor_name, fund_id, fund_name, pledge_amt, paid_amt,
                    pledge_date, paid_date, contribution_type, loaded_at)
SELECT contribution_code, sum(copies) AS rows, count(*) AS versions, sum(copies) - count(*) AS exact_repeats,
       min(lo) AS first_loaded, max(hi) AS last_loaded
FROM v GROUP BY contribution_code HAVING sum(copies) > 1
"""

PROJECT_DUPLICATE_REPORT_SQL = """
WITH v AS (SELECT project_code, count(*) AS copies FROM projects WHERE project_code IS NOT NULL
           GROUP BY project_code, allocation_year, fund_id, fund_name, org_name, org_type, project_title,
                    project_status, budget, allocation_type, sector, beneficiaries, start_date, end_date)
SELECT project_code, sum(copies) AS rows, count(*) AS versions, sum(copies) - count(*) AS exact_repeats
FROM v GROUP BY project_code HAVING sum(copies) > 1
"""

PAYMENT_LAG_BY_DONOR_SQL = f"""
WITH r AS (
  SELECT {sql_strip('donor_name')} AS donor, fiscal_year, paid_date, pledge_date,
         CASE WHEN paid_date IS NOT NULL THEN date_diff('microsecond', pledge_date, paid_date) END AS micros
  FROM contributions WHERE donor_name IS NOT NULL AND fiscal_year IS NOT NULL)
SELECT donor, fiscal_year, count(paid_date) AS paid_rows,
       CASE WHEN count(micros) > 0
            THEN CAST(sum(micros) AS DOUBLE) / CAST(count(micros) AS DOUBLE) / (86400.0 * 1e6) END AS avg_lag_days,
       CAST(max(micros) AS DOUBLE) / (86400.0 * 1e6) AS max_lag_days,
       count(*) FILTER (WHERE paid_date IS NOT NULL AND paid_date < pledge_date) AS negative_lags
FROM r GROUP BY 1, 2
"""

ORG_NAME_VARIANTS_SQL = f"""
WITH n AS (
  SELECT org_name, count(*) AS rows,
         lower(regexp_replace({sql_strip('org_name')}, '{WS_CLASS}+', ' ', 'g')) AS normalized_name
  FROM projects WHERE org_name IS NOT NULL GROUP BY org_name)
SELECT normalized_name, list_sort(list(org_name)) AS variants, sum(rows) AS rows
FROM n GROUP BY normalized_name HAVING count(*) >= 2
"""

FUND_NAME_DRIFT_SQL = f"""
WITH names AS (
  SELECT fund_id, fund_name, 'c' AS feed FROM contributions WHERE fund_id IS NOT NULL
  UNION SELECT fund_id, fund_name, 'p' FROM projects WHERE fund_id IS NOT NULL)
SELECT fund_id,
       coalesce(list_sort(list(DISTINCT fund_name) FILTER (WHERE feed = 'c' AND fund_name IS NOT NULL)), []) AS contribution_names,
       coalesce(list_sort(list(DISTINCT fund_name) FILTER (WHERE feed = 'p' AND fund_name IS NOT NULL)), []) AS project_names,
       coalesce(list_sort(list(DISTINCT {sql_strip('fund_name')}) FILTER (WHERE feed = 'c' AND fund_name IS NOT NULL)), [])
         != coalesce(list_sort(list(DISTINCT {sql_strip('fund_name')}) FILTER (WHERE feed = 'p' AND fund_name IS NOT NULL)), []) AS drift
FROM names GROUP BY fund_id
"""

REGIONAL_FUND_FLAGS_SQL = """
WITH pairs AS (SELECT fund_name, fund_id FROM contributions UNION SELECT fund_name, fund_id FROM projects)
SELECT fund_name, regexp_matches(fund_name, 'RhPF|ESAHF|AP-RHPF') AS regional,
       coalesce(list_sort(list(DISTINCT fund_id) FILTER (WHERE fund_id IS NOT NULL)), []) AS fund_ids
FROM pairs WHERE fund_name IS NOT NULL GROUP BY fund_name
"""


# ---- year-over-year changes ---------------------------------------------------

def donor_fund_changes(contributions: DataFrame, last_year: int | None = None) -> DataFrame:
    """Each donor's pledged and paid per fund and year beside the year before.

    Yearly totals are joined with themselves shifted by one year (a full
    outer join on donor, fund and year), so a fund appears as 'new' in its
    first year, 'continued' while funded, and 'dropped' in the year after
    its last one. No window is needed and the join runs on aggregates.
    ``last_year`` caps the 'dropped' rows (default: the last year seen).
    """
    rows = with_donor(contributions).where(
        F.col("donor").isNotNull() & F.col("fiscal_year").isNotNull() & F.col("fund_id").isNotNull())
    yearly = rows.groupBy("donor", "fund_id", "fiscal_year").agg(
        dsum("pledge_amt").alias("pledged"), dsum("paid_amt").alias("paid"))
    before = yearly.select("donor", "fund_id", (F.col("fiscal_year") + 1).alias("fiscal_year"),
                           F.col("pledged").alias("prev_pledged"), F.col("paid").alias("prev_paid"))
    cap = F.lit(last_year) if last_year is not None else yearly.select(F.max("fiscal_year")).scalar()
    joined = yearly.join(before, ["donor", "fund_id", "fiscal_year"], "full").where(F.col("fiscal_year") <= cap)
    status = (F.when(F.col("prev_pledged").isNull(), F.lit("new"))
              .when(F.col("pledged").isNull(), F.lit("dropped")).otherwise(F.lit("continued")))
    filled = fill_zero(joined.withColumn("status", status),
                       {"pledged": MONEY, "paid": MONEY, "prev_pledged": MONEY, "prev_paid": MONEY})
    return filled.select(
        "donor", "fund_id", F.col("fiscal_year").cast("int").alias("fiscal_year"), "status", "pledged", "paid",
        "prev_pledged", "prev_paid", (F.col("pledged") - F.col("prev_pledged")).cast(MONEY).alias("pledged_change"),
        (F.col("paid") - F.col("prev_paid")).cast(MONEY).alias("paid_change"))


def donor_fund_year_changes(spark: SparkSession, root: str) -> DataFrame:
    return donor_fund_changes(read_table(spark, root, "contributions"))


DONOR_FUND_YEAR_CHANGES_SQL = f"""
WITH y AS (
  SELECT {sql_strip('donor_name')} AS donor, fund_id, fiscal_year, coalesce(sum(pledge_amt), 0) AS pledged,
         coalesce(sum(paid_amt), 0) AS paid
  FROM contributions WHERE donor_name IS NOT NULL AND fiscal_year IS NOT NULL AND fund_id IS NOT NULL
  GROUP BY 1, 2, 3),
b AS (SELECT donor, fund_id, fiscal_year + 1 AS fiscal_year, pledged AS prev_pledged, paid AS prev_paid FROM y),
j AS (SELECT coalesce(y.donor, b.donor) AS donor, coalesce(y.fund_id, b.fund_id) AS fund_id,
             coalesce(y.fiscal_year, b.fiscal_year) AS fiscal_year, y.pledged, y.paid, b.prev_pledged, b.prev_paid
      FROM y FULL OUTER JOIN b ON y.donor = b.donor AND y.fund_id = b.fund_id AND y.fiscal_year = b.fiscal_year)
SELECT donor, fund_id, CAST(fiscal_year AS INTEGER) AS fiscal_year,
       CASE WHEN prev_pledged IS NULL THEN 'new' WHEN pledged IS NULL THEN 'dropped' ELSE 'continued' END AS status,
       CAST(coalesce(pledged, 0) AS DECIMAL(18,2)) AS pledged, CAST(coalesce(paid, 0) AS DECIMAL(18,2)) AS paid,
       CAST(coalesce(prev_pledged, 0) AS DECIMAL(18,2)) AS prev_pledged,
       CAST(coalesce(prev_paid, 0) AS DECIMAL(18,2)) AS prev_paid,
       CAST(coalesce(pledged, 0) - coalesce(prev_pledged, 0) AS DECIMAL(18,2)) AS pledged_change,
       CAST(coalesce(paid, 0) - coalesce(prev_paid, 0) AS DECIMAL(18,2)) AS paid_change
FROM j WHERE fiscal_year <= (SELECT max(fiscal_year) FROM y)
"""


# ---- donor concentration -------------------------------------------------------

def pledge_concentration(contributions: DataFrame) -> DataFrame:
    """Per fund and fiscal year: how concentrated its pledges are.

    Donors are first summed per (fund, year, donor); the window that ranks
    them runs over one fund-year at a time, whose size is its number of
    donors. ``top_share`` is the largest donor's share of the positive
    pledges; ``donors_for_half`` is how many of the largest donors together
    reach half of them (ties broken by donor name).
    """
    rows = with_donor(contributions).where(
        F.col("donor").isNotNull() & F.col("fiscal_year").isNotNull() & F.col("fund_id").isNotNull())
    per_donor = (rows.groupBy("fund_id", "fiscal_year", "donor").agg(dsum("pledge_amt").alias("pledged"))
                 .where(F.col("pledged") > 0))
    order = Window.partitionBy("fund_id", "fiscal_year").orderBy(F.desc("pledged"), F.asc("donor"))
    total = Window.partitionBy("fund_id", "fiscal_year")
    ranked = per_donor.select(
        "fund_id", "fiscal_year", "donor", "pledged",
        F.sum("pledged").over(total).alias("total"),
        F.sum("pledged").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("running"),
        F.row_number().over(order).alias("position"))
    return ranked.groupBy("fund_id", "fiscal_year").agg(
        F.count("*").alias("donors"), F.max("total").cast(MONEY).alias("pledged"),
        F.try_divide(F.max("pledged").cast("double"), F.max("total").cast("double")).alias("top_share"),
        F.min(F.when(F.col("running") * 2 >= F.col("total"), F.col("position"))).cast("bigint").alias("donors_for_half"))


def donor_pledge_concentration(spark: SparkSession, root: str) -> DataFrame:
    return pledge_concentration(read_table(spark, root, "contributions"))


DONOR_PLEDGE_CONCENTRATION_SQL = f"""
WITH d AS (
  SELECT fund_id, fiscal_year, {sql_strip('donor_name')} AS donor, sum(pledge_amt) AS pledged
  FROM contributions WHERE donor_name IS NOT NULL AND fiscal_year IS NOT NULL AND fund_id IS NOT NULL
  GROUP BY 1, 2, 3 HAVING coalesce(sum(pledge_amt), 0) > 0),
r AS (
  SELECT *, sum(pledged) OVER (PARTITION BY fund_id, fiscal_year) AS total,
         sum(pledged) OVER (PARTITION BY fund_id, fiscal_year ORDER BY pledged DESC, donor
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
         row_number() OVER (PARTITION BY fund_id, fiscal_year ORDER BY pledged DESC, donor) AS position
  FROM d)
SELECT fund_id, fiscal_year, count(*) AS donors, CAST(max(total) AS DECIMAL(18,2)) AS pledged,
       CAST(max(pledged) AS DOUBLE) / CAST(max(total) AS DOUBLE) AS top_share,
       CAST(min(CASE WHEN running * 2 >= total THEN position END) AS BIGINT) AS donors_for_half
FROM r GROUP BY 1, 2
"""

TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}) AS rows, "
    f"CAST((SELECT count(*) FROM duckdb_columns() WHERE table_name = '{n}') AS INTEGER) AS column_count, "
    f"(SELECT string_agg(column_name, ', ' ORDER BY column_index) FROM duckdb_columns() "
    f"WHERE table_name = '{n}') AS column_names"
    for n in PROFILED_TABLES)
