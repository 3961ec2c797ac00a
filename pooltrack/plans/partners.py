"""What the money supports: implementing partners across both mechanisms,
possible double funding, activities per country and sector, and the report's
headline figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pooltrack.config import DEFAULT_CONFIG, RunConfig
from pooltrack.functions.parse import MONEY, dsum, nonneg_ratio
from pooltrack.functions.sql_text import COUNTRY_ALIAS_CTE, WS_CLASS, sql_country_key, sql_strip
from pooltrack.functions.text import normalize_org_name
from pooltrack.operators.summaries import fill_zero
from pooltrack.plans.donor import funded_projects_by_id, selected_contributions
from pooltrack.sources.dimensions import with_country
from pooltrack.sources.tables import read_table


def partners(projects: DataFrame, allocations: DataFrame) -> DataFrame:
    """Country-fund projects beside global-fund allocations per normalised partner name.

    Each side is summed by raw name first, so names are normalised once each,
    and the sides meet with one row per partner.
    """
    def by_partner(rows: DataFrame, name: str, count: Column, amount: str, out: tuple[str, str]) -> DataFrame:
        raw = rows.where(F.col(name).isNotNull()).groupBy(name).agg(count.alias("n"), dsum(amount).alias("amount"))
        return raw.groupBy(normalize_org_name(name).alias("partner")).agg(
            F.sum("n").alias(out[0]), dsum("amount").alias(out[1]), F.lit(True).alias(f"has_{out[0]}"))

    fund = by_partner(projects, "org_name", F.count("project_code"), "budget", ("fund_projects", "fund_budget"))
    world = by_partner(allocations, "agency_name", F.count("*"), "amount_approved", ("global_allocations", "global_approved"))
    joined = fill_zero(fund.join(world, "partner", "full"), {
        "fund_projects": "bigint", "fund_budget": MONEY, "global_allocations": "bigint", "global_approved": MONEY})
    both = F.col("has_fund_projects").isNotNull() & F.col("has_global_allocations").isNotNull()
    return joined.select("partner", "fund_projects", "fund_budget", "global_allocations", "global_approved", both.alias("in_both"))


MATCH = ["partner", "country", "sector"]


def _with_partner(rows: DataFrame, name: str, place: str, aliases: DataFrame) -> DataFrame:
    """``rows`` with normalised partner and country; those where either is empty are left out."""
    named = rows.where(F.col(name).isNotNull()).withColumn("partner", normalize_org_name(name))
    return with_country(named, place, aliases).where("partner <> '' and country <> ''")


def double_funding(projects: DataFrame, allocations: DataFrame, aliases: DataFrame) -> DataFrame:
    """Projects during which their partner got global-fund money for the same country and sector.

    Allocations are summed per day and then up to each day on which a project
    starts or ends. A project's overlap is the difference of two such sums, so
    projects and allocations are never paired, and one busy partner's work
    grows with the days, not with the product of its rows.
    """
    granted = _with_partner(allocations, "agency_name", "country_name", aliases).withColumnRenamed("sector_name", "sector")
    granted = granted.groupBy("project_id", *MATCH, F.to_date("approved_date").alias("day")).agg(F.max("amount_approved").alias("amount"))
    daily = granted.groupBy(*MATCH, "day").agg(F.count("*").alias("n"), dsum("amount").alias("amount"))

    run = ["project_code", *MATCH, "start_date", "end_date", "budget"]
    running = (_with_partner(projects, "org_name", "fund_name", aliases).where("project_code is not null").select(*run).distinct()
               .withColumns({"first": F.date_sub(F.to_date("start_date"), 1), "last": F.to_date("end_date")}).where("first < last"))
    days = running.select(*MATCH, F.explode(F.array("first", "last")).alias("day")).distinct()
    so_far = Window.partitionBy(*MATCH).orderBy("day").rangeBetween(Window.unboundedPreceding, 0)
    sums = daily.unionByName(days.withColumns({"n": F.lit(0).cast("bigint"), "amount": F.lit(0).cast(MONEY)})).groupBy(*MATCH, "day").agg(
        F.sum("n").alias("n"), F.sum("amount").alias("amount")).select(
        *MATCH, "day", F.sum("n").over(so_far).alias("n"), F.sum("amount").over(so_far).alias("amount"))
    before = sums.select(*MATCH, F.col("day").alias("first"), F.col("n").alias("n_before"), F.col("amount").alias("amount_before"))
    found = running.join(before, [*MATCH, "first"]).join(sums.withColumnRenamed("day", "last"), [*MATCH, "last"])
    return found.where("n > n_before").select(*run, (F.col("n") - F.col("n_before")).alias("allocations"),
                                              (F.col("amount") - F.col("amount_before")).cast(MONEY).alias("approved"))


def activities(linked: DataFrame, aliases: DataFrame, total: str) -> DataFrame:
    """Projects, organisations, budget and people reached per country and sector, with totals at every level."""
    # By raw names first: country and organisation rules then run once per distinct name.
    raw = linked.groupBy("fund_name", "sector", "org_name").agg(
        F.count("project_code").alias("projects"), dsum("budget").alias("budget"), F.sum("beneficiaries").alias("beneficiaries"))
    raw = with_country(raw, "fund_name", aliases).withColumn("org", normalize_org_name("org_name"))
    label = lambda c: F.when(F.grouping(c) == 1, F.lit(total)).otherwise(F.col(c))
    found = raw.cube("country", "sector").agg(
        label("country").alias("c"), label("sector").alias("s"), F.sum("projects").alias("projects"), F.count_distinct("org").alias("organisations"),
        dsum("budget").alias("budget"), F.sum("beneficiaries").alias("beneficiaries"), F.grouping_id().alias("level")).drop("country", "sector")
    # The grand total stands on empty input too.
    grand = linked.sparkSession.range(1).select(F.lit(total).alias("c"), F.lit(total).alias("s"), F.lit(3).cast("bigint").alias("level"))
    found = fill_zero(found.join(grand, ["c", "s", "level"], "full"), {"projects": "bigint", "organisations": "bigint", "budget": MONEY, "beneficiaries": "bigint"})
    # Levels 0 and 1 share their country's total; 2 and 3 share the grand total.
    whole = F.max(F.when(F.col("level").isin(1, 3), F.col("budget"))).over(Window.partitionBy("c", F.col("level") >= 2))
    return found.select(F.col("c").alias("country"), F.col("s").alias("sector"), "projects", "organisations", "budget", "beneficiaries",
                        nonneg_ratio(F.col("budget"), whole).alias("budget_share"))


def key_findings(selected: DataFrame, linked: DataFrame, announcements: DataFrame, aliases: DataFrame) -> DataFrame:
    """Ten ordered headline figures. Every feed is read once, for all its figures."""
    money = selected.agg(dsum("pledge_amt").alias("pledged"), dsum("paid_amt").alias("paid"), F.count_distinct("fund_id").alias("funds"))
    work = linked.agg(F.count("project_code").alias("projects"), dsum("budget").alias("budget"), F.sum("budget").alias("sum"),
                      F.count("budget").alias("n"), F.count_distinct("org_name").alias("orgs"))
    countries = lambda rows, name: with_country(rows.select(name).distinct(), name, aliases, "place").select("place").distinct()
    funded = countries(selected.where("fund_id is not null and fund_name is not null"), "fund_name").withColumn("funded", F.lit(1))
    active = countries(linked, "fund_name").withColumn("active", F.lit(1))
    reach = countries(announcements, "country").join(funded, "place", "left").join(active, "place", "left").agg(
        F.count("*").alias("announced"), F.count("funded").alias("reached"), F.count("active").alias("active"))
    mean = F.round(F.try_divide(F.col("sum").cast("decimal(38,8)"), F.col("n")), 2)
    figures = [("Pledged", "pledged"), ("Paid", "paid"), ("Funds", "funds"), ("Projects", "projects"), ("Project budget", "budget"),
               ("Average project budget", mean), ("Organisations", "orgs"), ("Announced countries", "announced"),
               ("Announced countries funded", "reached"), ("Announced countries with projects", "active")]
    rows = [F.struct(F.lit(i).cast("int").alias("position"), F.lit(name).alias("finding"),
                     (F.col(value) if isinstance(value, str) else value).cast(MONEY).alias("value")) for i, (name, value) in enumerate(figures, 1)]
    return money.crossJoin(work).crossJoin(reach).select(F.inline(F.array(*rows)))


# ---- jobs over landed tables ------------------------------------------------

def _linked(spark: SparkSession, root: str, cfg: RunConfig) -> tuple[DataFrame, DataFrame]:
    selected = selected_contributions(read_table(spark, root, "contributions"), cfg)
    return selected, funded_projects_by_id(read_table(spark, root, "projects"), selected, cfg.year)


def partners_across_mechanisms(spark: SparkSession, root: str) -> DataFrame:
    return partners(read_table(spark, root, "projects"), read_table(spark, root, "allocations"))


def double_funding_check(spark: SparkSession, root: str) -> DataFrame:
    return double_funding(*[read_table(spark, root, name) for name in ("projects", "allocations", "name_aliases")])


def supported_activities(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    return activities(_linked(spark, root, cfg)[1], read_table(spark, root, "name_aliases"), cfg.total_label)


def report_key_findings(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    return key_findings(*_linked(spark, root, cfg), read_table(spark, root, "announcements"), read_table(spark, root, "name_aliases"))


# ---- the same results as plain SQL (DuckDB) over the landed tables ------------

def _norm(name: str) -> str:
    return f"lower(regexp_replace({sql_strip(name)}, '{WS_CLASS}+', ' ', 'g'))"


_SELECTED = f"""selected AS (SELECT * FROM contributions
  WHERE fiscal_year = {DEFAULT_CONFIG.year} AND {sql_strip('donor_name')} = '{DEFAULT_CONFIG.donor}')"""
_LINKED = f"""linked AS (SELECT p.*, coalesce(canonical, {sql_country_key('fund_name')}) AS country, {_norm('org_name')} AS org
  FROM projects p LEFT JOIN country_alias ON alias = {sql_country_key('fund_name')}
  WHERE allocation_year = {DEFAULT_CONFIG.year} AND fund_id IN (SELECT fund_id FROM selected))"""

PARTNERS_ACROSS_MECHANISMS_SQL = f"""
WITH p AS (SELECT {_norm('org_name')} AS partner, count(project_code) AS n, coalesce(sum(budget), 0) AS amount
           FROM projects WHERE org_name IS NOT NULL GROUP BY 1),
a AS (SELECT {_norm('agency_name')} AS partner, count(*) AS n, coalesce(sum(amount_approved), 0) AS amount
      FROM allocations WHERE agency_name IS NOT NULL GROUP BY 1)
SELECT coalesce(p.partner, a.partner), coalesce(p.n, 0), coalesce(p.amount, 0), coalesce(a.n, 0), coalesce(a.amount, 0),
  p.partner IS NOT NULL AND a.partner IS NOT NULL FROM p FULL JOIN a ON p.partner = a.partner
"""

DOUBLE_FUNDING_CHECK_SQL = f"""
WITH {COUNTRY_ALIAS_CTE},
p AS (SELECT DISTINCT project_code, {_norm('org_name')} AS partner, coalesce(canonical, {sql_country_key('fund_name')}) AS country,
        sector, start_date, end_date, budget
      FROM projects LEFT JOIN country_alias ON alias = {sql_country_key('fund_name')} WHERE project_code IS NOT NULL),
a AS (SELECT DISTINCT project_id, {_norm('agency_name')} AS partner, coalesce(canonical, {sql_country_key('country_name')}) AS country,
        sector_name AS sector, CAST(approved_date AS DATE) AS day, amount_approved
      FROM allocations LEFT JOIN country_alias ON alias = {sql_country_key('country_name')})
SELECT project_code, partner, country, sector, start_date, end_date, budget, count(*), coalesce(sum(amount_approved), 0)
FROM p JOIN a USING (partner, country, sector)
WHERE partner <> '' AND country <> '' AND day BETWEEN CAST(start_date AS DATE) AND CAST(end_date AS DATE)
GROUP BY ALL
"""

SUPPORTED_ACTIVITIES_SQL = f"""
WITH {COUNTRY_ALIAS_CTE}, {_SELECTED}, {_LINKED},
t AS (SELECT CASE WHEN grouping(country) = 1 THEN 'TOTAL' ELSE country END AS c, CASE WHEN grouping(sector) = 1 THEN 'TOTAL' ELSE sector END AS s,
        count(project_code) AS projects, count(DISTINCT org) AS organisations, coalesce(sum(budget), 0) AS budget,
        coalesce(sum(beneficiaries), 0) AS beneficiaries FROM linked GROUP BY CUBE (country, sector))
SELECT t.*, CAST(t.budget AS DOUBLE) / nullif(CAST(w.budget AS DOUBLE), 0) AS budget_share
FROM t JOIN t w ON w.c = t.c AND w.s = 'TOTAL'
"""

REPORT_KEY_FINDINGS_SQL = f"""
WITH {COUNTRY_ALIAS_CTE}, {_SELECTED}, {_LINKED},
announced AS (SELECT DISTINCT coalesce(canonical, {sql_country_key('country')}) AS country FROM announcements LEFT JOIN country_alias ON alias = {sql_country_key('country')}),
funded AS (SELECT coalesce(canonical, {sql_country_key('fund_name')}) AS country FROM selected LEFT JOIN country_alias ON alias = {sql_country_key('fund_name')}
           WHERE fund_id IS NOT NULL AND fund_name IS NOT NULL)
SELECT 1, 'Pledged', coalesce(sum(pledge_amt), 0) FROM selected
UNION ALL SELECT 2, 'Paid', coalesce(sum(paid_amt), 0) FROM selected
UNION ALL SELECT 3, 'Funds', count(DISTINCT fund_id) FROM selected
UNION ALL SELECT 4, 'Projects', count(project_code) FROM linked
UNION ALL SELECT 5, 'Project budget', coalesce(sum(budget), 0) FROM linked
UNION ALL SELECT 6, 'Average project budget', CAST((2 * (sum(budget) * 100)::HUGEINT + count(budget)) // (2 * nullif(count(budget), 0)) / 100 AS DECIMAL(18, 2)) FROM linked
UNION ALL SELECT 7, 'Organisations', count(DISTINCT org_name) FROM linked
UNION ALL SELECT 8, 'Announced countries', count(*) FROM announced
UNION ALL SELECT 9, 'Announced countries funded', count(*) FROM announced WHERE country IN (SELECT country FROM funded)
UNION ALL SELECT 10, 'Announced countries with projects', count(*) FROM announced WHERE country IN (SELECT country FROM linked)
"""
