"""Country crosswalks: a donor's yearly funding per country against the
announced country lists.

Fund names are mapped to countries only after aggregating by raw name, so
the regular expressions and the alias join run once per distinct name, not
once per row. Contributions and projects are summed separately and meet at
country grain (a row-level join would multiply amounts).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pooltrack.config import DEFAULT_CONFIG, RunConfig
from pooltrack.functions.parse import MONEY, dsum
from pooltrack.functions.sql_text import COUNTRY_ALIAS_CTE, sql_country_key, sql_strip
from pooltrack.functions.text import flag_glyph, fund_prefix_key, matches_any
from pooltrack.operators.selection import present_keys, select_donor_year, select_donor_years
from pooltrack.operators.summaries import fill_zero, fund_summary, project_totals, resum, sorted_name_list
from pooltrack.operators.totals import with_total_row
from pooltrack.plans.donor import funded_projects_by_name
from pooltrack.plans.identity import fund_components
from pooltrack.sources.dimensions import announced_flags, apply_alias, with_country
from pooltrack.sources.reports import write_report_csv
from pooltrack.sources.tables import read_table, run_dir

MEASURES = {"pledged": MONEY, "paid": MONEY, "records": "bigint", "projects": "bigint", "budget": MONEY}


def country_funding(selected: DataFrame, aliases: DataFrame, keys: tuple[str, ...] = ("fund_id", "fund_name"),
                    group: tuple[str, ...] = ()) -> DataFrame:
    """Per country (and ``group`` keys): joined fund names, pledged, paid, records."""
    funds = with_country(fund_summary(selected, [*group, *keys]), "fund_name", aliases)
    return resum(funds, [*group, "country"], ["pledged", "paid", "records"],
                 [sorted_name_list("fund_name").alias("fund_names")])


def country_projects(projects: DataFrame, aliases: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """Project count and budget per country, aggregated first by raw fund name."""
    by_name = project_totals(projects, [*group, "fund_name"])
    return resum(with_country(by_name, "fund_name", aliases), [*group, "country"], ["projects", "budget"])


def crosswalk_by_id(contributions: DataFrame, projects: DataFrame, announcements: DataFrame,
                    aliases: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Announced and funded countries with list flags, funding and the
    projects of funded fund ids. A funded country on no list keeps NULL
    flags; present means a positive pledge."""
    selected = select_donor_year(contributions, cfg.donor, cfg.year)
    funded_ids = present_keys(selected, "fund_id")
    linked = projects.where(F.col("allocation_year") == cfg.year).join(funded_ids, "fund_id", "left_semi")
    return crosswalk_linked(contributions, linked, announcements, aliases, cfg)


def crosswalk_linked(contributions: DataFrame, linked_projects: DataFrame, announcements: DataFrame,
                     aliases: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """The by-id crosswalk layout over an already linked set of projects."""
    selected = select_donor_year(contributions, cfg.donor, cfg.year)
    funding = country_funding(selected, aliases)
    proj = country_projects(linked_projects, aliases)
    flags = announced_flags(announcements, aliases, cfg.list_1, cfg.list_2).drop("first_announced")
    crosswalk = fill_zero(flags.join(funding, "country", "full").join(proj, "country", "left"), MEASURES)
    crosswalk = crosswalk.withColumn("present", F.col("pledged") > 0)
    return (crosswalk.select("country", "list_1", "list_2", "fund_names", "pledged", "paid", "records",
                             "projects", "budget", "present")
            .orderBy(F.desc("present"), F.desc("paid"), F.asc("country")))


def crosswalk_by_component(contributions: DataFrame, projects: DataFrame, announcements: DataFrame,
                           aliases: DataFrame, components: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """The crosswalk with projects linked through fund identity components:
    a project links when its fund id is in the same component as a fund id
    that received a selected contribution, so renamed or re-numbered funds
    keep their projects. ``components`` maps ``fund_id`` to ``component``."""
    selected = select_donor_year(contributions, cfg.donor, cfg.year)
    ids = components.select("fund_id", "component")
    funded = present_keys(selected, "fund_id").join(ids, "fund_id").select("component").distinct()
    linked = (projects.where(F.col("allocation_year") == cfg.year).join(ids, "fund_id")
              .join(funded, "component", "left_semi").drop("component"))
    return crosswalk_linked(contributions, linked, announcements, aliases, cfg)


def crosswalk_years(contributions: DataFrame, projects: DataFrame, announcements: DataFrame,
                    aliases: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """:func:`crosswalk_by_id` for every year of ``cfg.years`` in one plan:
    the year is one more grouping and join key."""
    years = list(cfg.years)
    selected = select_donor_years(contributions, cfg.donor, years).withColumnRenamed("fiscal_year", "year")
    funding = country_funding(selected, aliases, group=("year",)).drop("fund_names")
    funded_ids = selected.where(F.col("fund_id").isNotNull()).select("year", "fund_id").distinct()
    linked = (projects.where(F.col("allocation_year").isin(years))
              .withColumnRenamed("allocation_year", "year")
              .join(funded_ids, ["year", "fund_id"], "left_semi"))
    proj = country_projects(linked, aliases, group=("year",))
    flags = announced_flags(announcements, aliases, cfg.list_1, cfg.list_2).drop("first_announced")
    spine = flags.withColumn("year", F.explode(F.array(*[F.lit(y) for y in years])))
    crosswalk = fill_zero(spine.join(funding, ["year", "country"], "full")
                          .join(proj, ["year", "country"], "left"), MEASURES)
    return (crosswalk.withColumn("present", F.col("pledged") > 0)
            .select(F.col("year").cast("int").alias("year"), "country", "list_1", "list_2", "pledged", "paid",
                    "records", "projects", "budget", "present")
            .orderBy("year", F.desc("present"), F.desc("paid"), "country"))


def note_column(cfg: RunConfig) -> Column:
    """Notes by ordered rules; the last matching rule wins, default ''."""
    note = F.lit("")
    for rule in cfg.note_rules:
        cond = F.lit(False)
        if rule.countries:
            cond = cond | F.col("country").isin(list(rule.countries))
        if rule.fund_pattern:
            cond = cond | matches_any("fund_names", rule.fund_pattern)
        note = F.when(cond, F.lit(rule.note)).otherwise(note)
    return note


def crosswalk_by_name(contributions: DataFrame, projects: DataFrame, announcements: DataFrame,
                      aliases: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Display crosswalk: projects linked by raw fund name, glyph flags,
    notes, and a TOTAL row last."""
    selected = select_donor_year(contributions, cfg.donor, cfg.year)
    funding = country_funding(selected, aliases, keys=("fund_name",)).withColumn("funded", F.lit(True))
    proj = country_projects(funded_projects_by_name(projects, selected, cfg.year), aliases)
    flags = announced_flags(announcements, aliases, cfg.list_1, cfg.list_2).drop("first_announced")
    joined = fill_zero(flags.join(funding, "country", "full").join(proj, "country", "left"), MEASURES)
    rows = joined.select(
        "country",
        flag_glyph("list_1").alias("list_1"),
        flag_glyph("list_2").alias("list_2"),
        flag_glyph(F.coalesce("funded", F.lit(False))).alias("present"),
        "pledged", "paid", "records",
        F.coalesce("fund_names", F.lit("")).alias("fund_names"),
        "projects", "budget")
    rows = rows.withColumn("notes", note_column(cfg))

    def ticks(c: str) -> Column:
        return F.count_if(F.col(c) == "✓")

    totals = {
        "list_1": F.concat(ticks("list_1").cast("string"), F.lit(" countries")),
        "list_2": F.concat(ticks("list_2").cast("string"), F.lit(" countries")),
        "present": F.concat(ticks("present").cast("string"), F.lit(" funds")),
        "pledged": dsum("pledged"), "paid": dsum("paid"),
        "records": F.coalesce(F.sum("records"), F.lit(0)),
        "projects": F.coalesce(F.sum("projects"), F.lit(0)),
        "budget": dsum("budget"),
    }
    return with_total_row(rows, "country", cfg.total_label, totals,
                          [F.desc("present"), F.desc("paid"), F.asc("country")])


def unfunded_announced(contributions: DataFrame, announcements: DataFrame, aliases: DataFrame,
                       cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    selected = select_donor_year(contributions, cfg.donor, cfg.year).where(F.col("fund_name").isNotNull())
    funded = with_country(selected.select("fund_name").distinct(), "fund_name", aliases).select("country")
    flags = announced_flags(announcements, aliases, cfg.list_1, cfg.list_2)
    return flags.join(funded, "country", "left_anti").select("country", "list_1", "list_2").orderBy("country")


def unannounced_funded(contributions: DataFrame, announcements: DataFrame, aliases: DataFrame,
                       cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    selected = select_donor_year(contributions, cfg.donor, cfg.year)
    funding = country_funding(selected, aliases).drop("fund_names")
    flags = announced_flags(announcements, aliases, cfg.list_1, cfg.list_2)
    return (funding.join(flags, "country", "left_anti").select("country", "pledged", "paid", "records")
            .orderBy(F.desc("paid"), "country"))


def list_changes(announcements: DataFrame, aliases: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    flags = announced_flags(announcements, aliases, cfg.list_1, cfg.list_2)
    change = (F.when(F.col("list_1") & F.col("list_2"), F.lit("retained"))
              .when(F.col("list_2"), F.lit("added")).otherwise(F.lit("dropped")))
    return flags.select("country", change.alias("change")).orderBy("country")


def name_normalization(contributions: DataFrame, projects: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every raw fund name of either feed under the crosswalk and summary rules."""
    names = (contributions.select("fund_name", F.lit(True).alias("c"), F.lit(False).alias("p"))
             .unionByName(projects.select("fund_name", F.lit(False).alias("c"), F.lit(True).alias("p")))
             .where(F.col("fund_name").isNotNull())
             .groupBy("fund_name").agg(F.bool_or("c").alias("in_contributions"),
                                       F.bool_or("p").alias("in_projects")))
    names = with_country(names, "fund_name", aliases, out="crosswalk_country")
    names = apply_alias(names.withColumn("summary_country", fund_prefix_key("fund_name")),
                        "summary_country", aliases, "country")
    return names.select("fund_name", "crosswalk_country", "summary_country", "in_contributions", "in_projects")


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


# ---- jobs over landed tables ------------------------------------------------

def country_crosswalk_by_id(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    c, p, a, n = _tables(spark, root, "contributions", "projects", "announcements", "name_aliases")
    return crosswalk_by_id(c, p, a, n, cfg)


def country_crosswalk_by_name(spark: SparkSession, root: str, out_dir: str | None = None,
                              cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Build the display crosswalk, export it as headed CSV in report order
    (country rows, then TOTAL) and return it."""
    c, p, a, n = _tables(spark, root, "contributions", "projects", "announcements", "name_aliases")
    table = crosswalk_by_name(c, p, a, n, cfg).persist()
    write_report_csv(table, run_dir(spark, "country_crosswalk_csv", out_dir))
    return table


def country_crosswalk_by_component(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    c, p, a, n = _tables(spark, root, "contributions", "projects", "announcements", "name_aliases")
    return crosswalk_by_component(c, p, a, n, fund_components(c, p), cfg)


def crosswalk_all_years(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    c, p, a, n = _tables(spark, root, "contributions", "projects", "announcements", "name_aliases")
    return crosswalk_years(c, p, a, n, cfg)


def announced_country_flags(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    a, n = _tables(spark, root, "announcements", "name_aliases")
    return announced_flags(a, n, cfg.list_1, cfg.list_2, only_listed=False).orderBy("country")


def announced_unfunded_countries(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    c, a, n = _tables(spark, root, "contributions", "announcements", "name_aliases")
    return unfunded_announced(c, a, n, cfg)


def funded_unannounced_countries(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    c, a, n = _tables(spark, root, "contributions", "announcements", "name_aliases")
    return unannounced_funded(c, a, n, cfg)


def announcement_list_changes(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    a, n = _tables(spark, root, "announcements", "name_aliases")
    return list_changes(a, n, cfg)


def fund_country_normalization(spark: SparkSession, root: str) -> DataFrame:
    c, p, n = _tables(spark, root, "contributions", "projects", "name_aliases")
    return name_normalization(c, p, n)


def project_totals_by_country_year(spark: SparkSession, root: str) -> DataFrame:
    """Projects, rows and budget per normalised country and allocation year."""
    p, n = _tables(spark, root, "projects", "name_aliases")
    by_name = p.groupBy("fund_name", "allocation_year").agg(
        F.count("project_code").alias("projects"), F.count("*").alias("rows"), dsum("budget").alias("budget"))
    out = resum(with_country(by_name, "fund_name", n), ["country", "allocation_year"],
                ["projects", "rows", "budget"])
    return out.select("country", "allocation_year", "projects", "rows", "budget")




# ---- the same results as plain SQL (DuckDB) over the landed tables ------------

def _keyed(table: str, name_col: str, extra: str = "*") -> str:
    """Rows of ``table`` with ``ck``, the country key of ``name_col`` before aliasing."""
    return f"SELECT {extra}, {sql_country_key(name_col)} AS ck FROM {table}"


_ANNOUNCED = f"""ann AS (
  SELECT coalesce(ca.canonical, a.ck) AS country, a.announcement, a.announcement_date
  FROM ({_keyed('announcements', 'country')}) a LEFT JOIN country_alias ca ON ca.alias = a.ck)"""

_FLAGS = f"""flags AS (
  SELECT country, bool_or(announcement = '{DEFAULT_CONFIG.list_1}') AS list_1,
         bool_or(announcement = '{DEFAULT_CONFIG.list_2}') AS list_2, min(announcement_date) AS first_announced
  FROM ann GROUP BY country)"""

_LISTED = "listed AS (SELECT * FROM flags WHERE list_1 OR list_2)"

_SELECTED = f"""selected AS (
  SELECT * FROM contributions
  WHERE fiscal_year = {DEFAULT_CONFIG.year} AND {sql_strip('donor_name')} = '{DEFAULT_CONFIG.donor}')"""

ANNOUNCED_COUNTRY_FLAGS_SQL = f"""
WITH {COUNTRY_ALIAS_CTE}, {_ANNOUNCED}, {_FLAGS}
SELECT country, list_1, list_2, first_announced FROM flags
"""

ANNOUNCEMENT_LIST_CHANGES_SQL = f"""
WITH {COUNTRY_ALIAS_CTE}, {_ANNOUNCED}, {_FLAGS}, {_LISTED}
SELECT country, CASE WHEN list_1 AND list_2 THEN 'retained' WHEN list_2 THEN 'added' ELSE 'dropped' END AS change
FROM listed
"""

ANNOUNCED_UNFUNDED_COUNTRIES_SQL = f"""
WITH {COUNTRY_ALIAS_CTE}, {_ANNOUNCED}, {_FLAGS}, {_LISTED}, {_SELECTED},
funded AS (SELECT DISTINCT coalesce(ca.canonical, s.ck) AS country
           FROM ({_keyed('selected', 'fund_name')} WHERE fund_name IS NOT NULL) s
           LEFT JOIN country_alias ca ON ca.alias = s.ck)
SELECT country, list_1, list_2 FROM listed WHERE country NOT IN (SELECT country FROM funded)
"""

FUNDED_UNANNOUNCED_COUNTRIES_SQL = f"""
WITH {COUNTRY_ALIAS_CTE}, {_ANNOUNCED}, {_FLAGS}, {_LISTED}, {_SELECTED},
f AS (SELECT coalesce(ca.canonical, s.ck) AS country, s.pledge_amt, s.paid_amt, s.contribution_code
      FROM ({_keyed('selected', 'fund_name')} WHERE fund_id IS NOT NULL AND fund_name IS NOT NULL) s
      LEFT JOIN country_alias ca ON ca.alias = s.ck)
SELECT country, CAST(coalesce(sum(pledge_amt), 0) AS DECIMAL(18,2)) AS pledged,
       CAST(coalesce(sum(paid_amt), 0) AS DECIMAL(18,2)) AS paid, count(contribution_code) AS records
FROM f WHERE country NOT IN (SELECT country FROM listed) GROUP BY country
"""

FUND_COUNTRY_NORMALIZATION_SQL = f"""
WITH {COUNTRY_ALIAS_CTE},
names AS (
  SELECT fund_name, bool_or(c) AS in_contributions, bool_or(p) AS in_projects FROM (
    SELECT fund_name, true AS c, false AS p FROM contributions
    UNION ALL SELECT fund_name, false, true FROM projects) WHERE fund_name IS NOT NULL GROUP BY fund_name),
k AS (SELECT *, {sql_country_key('fund_name')} AS ck, {sql_strip("split_part(fund_name, '(', 1)")} AS sk FROM names)
SELECT k.fund_name, coalesce(a1.canonical, k.ck) AS crosswalk_country, coalesce(a2.canonical, k.sk) AS summary_country,
       k.in_contributions, k.in_projects
FROM k LEFT JOIN country_alias a1 ON a1.alias = k.ck LEFT JOIN country_alias a2 ON a2.alias = k.sk
"""

PROJECT_TOTALS_BY_COUNTRY_YEAR_SQL = f"""
WITH {COUNTRY_ALIAS_CTE}
SELECT coalesce(ca.canonical, p.ck) AS country, p.allocation_year, count(p.project_code) AS projects,
       count(*) AS rows, CAST(coalesce(sum(p.budget), 0) AS DECIMAL(18,2)) AS budget
FROM ({_keyed('projects', 'fund_name')}) p LEFT JOIN country_alias ca ON ca.alias = p.ck
GROUP BY 1, 2
"""

CROSSWALK_ALL_YEARS_SQL = f"""
WITH {COUNTRY_ALIAS_CTE}, {_ANNOUNCED}, {_FLAGS}, {_LISTED},
years AS (SELECT CAST(unnest(range({min(DEFAULT_CONFIG.years)}, {max(DEFAULT_CONFIG.years) + 1})) AS INTEGER) AS year),
sel AS (SELECT *, fiscal_year AS year FROM contributions
        WHERE fiscal_year IN (SELECT year FROM years) AND {sql_strip('donor_name')} = '{DEFAULT_CONFIG.donor}'),
fund AS (SELECT s.year, coalesce(ca.canonical, s.ck) AS country, sum(s.pledge_amt) AS pledged,
                sum(s.paid_amt) AS paid, count(s.contribution_code) AS records
         FROM ({_keyed('sel', 'fund_name')} WHERE fund_id IS NOT NULL AND fund_name IS NOT NULL) s
         LEFT JOIN country_alias ca ON ca.alias = s.ck GROUP BY 1, 2),
ids AS (SELECT DISTINCT year, fund_id FROM sel WHERE fund_id IS NOT NULL),
proj AS (SELECT p.allocation_year AS year, coalesce(ca.canonical, p.ck) AS country,
                count(p.project_code) AS projects, sum(p.budget) AS budget
         FROM ({_keyed('projects', 'fund_name')}) p
         JOIN ids ON ids.year = p.allocation_year AND ids.fund_id = p.fund_id
         LEFT JOIN country_alias ca ON ca.alias = p.ck GROUP BY 1, 2),
spine AS (SELECT years.year, listed.country, listed.list_1, listed.list_2 FROM years, listed),
cw AS (SELECT coalesce(s.year, f.year) AS year, coalesce(s.country, f.country) AS country, s.list_1, s.list_2,
              f.pledged, f.paid, f.records
       FROM spine s FULL OUTER JOIN fund f ON s.year = f.year AND s.country = f.country)
SELECT cw.year, cw.country, cw.list_1, cw.list_2,
       CAST(coalesce(cw.pledged, 0) AS DECIMAL(18,2)) AS pledged, CAST(coalesce(cw.paid, 0) AS DECIMAL(18,2)) AS paid,
       coalesce(cw.records, 0) AS records, coalesce(pr.projects, 0) AS projects,
       CAST(coalesce(pr.budget, 0) AS DECIMAL(18,2)) AS budget, coalesce(cw.pledged, 0) > 0 AS present
FROM cw LEFT JOIN proj pr ON pr.year = cw.year AND pr.country = cw.country
"""

_REGIONAL_SQL_PATTERN = "|".join(DEFAULT_CONFIG.regional_markers)

COUNTRY_CROSSWALK_BY_NAME_SQL = f"""
WITH {COUNTRY_ALIAS_CTE}, {_ANNOUNCED}, {_FLAGS}, {_LISTED}, {_SELECTED},
fund AS (
  SELECT coalesce(ca.canonical, s.ck) AS country, sum(s.pledge_amt) AS pledged, sum(s.paid_amt) AS paid,
         count(s.contribution_code) AS records, array_to_string(list_sort(list(DISTINCT s.fund_name)), '; ') AS fund_names
  FROM ({_keyed('selected', 'fund_name')} WHERE fund_name IS NOT NULL) s
  LEFT JOIN country_alias ca ON ca.alias = s.ck GROUP BY 1),
linked AS (SELECT * FROM projects WHERE allocation_year = {DEFAULT_CONFIG.year}
             AND fund_name IN (SELECT fund_name FROM selected WHERE fund_name IS NOT NULL)),
proj AS (SELECT coalesce(ca.canonical, p.ck) AS country, count(p.project_code) AS projects, sum(p.budget) AS budget
         FROM ({_keyed('linked', 'fund_name')}) p LEFT JOIN country_alias ca ON ca.alias = p.ck GROUP BY 1),
cw AS (
  SELECT coalesce(l.country, f.country) AS country,
         CASE WHEN coalesce(l.list_1, false) THEN '✓' ELSE '' END AS list_1,
         CASE WHEN coalesce(l.list_2, false) THEN '✓' ELSE '' END AS list_2,
         CASE WHEN f.country IS NOT NULL THEN '✓' ELSE '' END AS present,
         CAST(coalesce(f.pledged, 0) AS DECIMAL(18,2)) AS pledged, CAST(coalesce(f.paid, 0) AS DECIMAL(18,2)) AS paid,
         coalesce(f.records, 0) AS records, coalesce(f.fund_names, '') AS fund_names
  FROM listed l FULL OUTER JOIN fund f ON l.country = f.country),
rows AS (
  SELECT cw.*, coalesce(p.projects, 0) AS projects, CAST(coalesce(p.budget, 0) AS DECIMAL(18,2)) AS budget,
         CASE WHEN regexp_matches(cw.fund_names, '{_REGIONAL_SQL_PATTERN}') THEN 'Regional pooled fund.'
              WHEN cw.country = 'Tamaris' THEN 'Listed as Velmarra in Second Tranche Notice.'
              WHEN cw.country IN ('Mossgard', 'Nerith', 'Orlaine')
                THEN 'Listed in Second Tranche Notice; not matched to contribution data.'
              ELSE '' END AS notes
  FROM cw LEFT JOIN proj p ON p.country = cw.country)
SELECT country, list_1, list_2, present, pledged, paid, records, fund_names, projects, budget, notes FROM rows
UNION ALL
SELECT 'TOTAL', CAST(count(*) FILTER (WHERE list_1 = '✓') AS VARCHAR) || ' countries',
       CAST(count(*) FILTER (WHERE list_2 = '✓') AS VARCHAR) || ' countries',
       CAST(count(*) FILTER (WHERE present = '✓') AS VARCHAR) || ' funds',
       CAST(coalesce(sum(pledged), 0) AS DECIMAL(18,2)), CAST(coalesce(sum(paid), 0) AS DECIMAL(18,2)),
       coalesce(sum(records), 0), '', coalesce(sum(projects), 0), CAST(coalesce(sum(budget), 0) AS DECIMAL(18,2)), ''
FROM rows
"""
