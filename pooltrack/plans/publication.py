"""Published reports: read under a fixed name, and replaced whole.

A report is a bundle below a lasting folder. Its manifest is written last, so
readers see the whole old report or the whole new one, and a run that stops
midway changes nothing for them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pooltrack.config import DEFAULT_CONFIG, RunConfig
from pooltrack.functions.parse import MONEY, dsum
from pooltrack.functions.sql_text import sql_strip
from pooltrack.operators.summaries import fill_zero
from pooltrack.plans.crosswalk import crosswalk_by_name
from pooltrack.plans.donor import (
    funding_table, paid_ratio, project_tooltips, provenance, selected_contributions, top_organizations,
)
from pooltrack.plans.global_fund import donor_metrics, selected_records
from pooltrack.plans.summary import choropleth, combined_summary, labeled_map
from pooltrack.sources.bundle import read_bundle_table, write_bundle
from pooltrack.sources.dimensions import read_boundaries
from pooltrack.sources.store import latest_per_key
from pooltrack.sources.tables import job_dir, read_table, run_dir, table_path, table_writer
from pooltrack.sources.xml_feed import parse_global_feed, records_mentioning


def funding_report(contributions: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pledged and paid per fund id, from the latest version of every record."""
    selected = selected_contributions(latest_per_key(contributions), cfg).where("fund_id is not null")
    return selected.groupBy("fund_id").agg(dsum("pledge_amt").alias("pledged"), dsum("paid_amt").alias("paid"))


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Both reports' amounts per fund id, and what changed."""
    def side(report: DataFrame, suffix: str) -> DataFrame:
        return report.select("fund_id", *[F.col(c).alias(f"{c}_{suffix}") for c in ("pledged", "paid")], F.lit(True).alias(f"in_{suffix}"))

    amounts = ["pledged_before", "paid_before", "pledged_after", "paid_after"]
    joined = fill_zero(side(before, "before").join(side(after, "after"), "fund_id", "full"), dict.fromkeys(amounts, MONEY))
    differs = (F.col("pledged_before") != F.col("pledged_after")) | (F.col("paid_before") != F.col("paid_after"))
    change = (F.when(F.col("in_before").isNull(), "new").when(F.col("in_after").isNull(), "dropped")
              .when(differs, "changed").otherwise("unchanged"))
    return joined.select("fund_id", *amounts, change.alias("change"))


def publish_funding_report(spark: SparkSession, contributions: DataFrame, target: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Replace the report published at ``target`` and return its changes from the one before, if there was any."""
    try:
        before = read_bundle_table(spark, target, "funding")
    except AnalysisException:  # nothing published yet
        before = spark.createDataFrame([], f"fund_id bigint, pledged {MONEY}, paid {MONEY}")
    write_bundle(spark, [("funding", funding_report(contributions, cfg)),
                         ("changes", lambda read: report_changes(before, read("funding")))], target)
    return read_bundle_table(spark, target, "changes")


#: The tables of the yearly report in order, with the rows that their paid sum leaves out (None: no paid column).
YEARLY_TABLES = {
    "funding": "false", "paid_ratio": "fund_name = '{total}'", "projects": None, "organisations": None, "crosswalk": "country = '{total}'",
    "global_fund": None, "summary": "fund = '{global_fund}'", "choropleth": "false", "labeled_map": "false",
}


def write_yearly_report(spark: SparkSession, root: str, target: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Publish the yearly report at ``target``; returns the selected contributions that it rests on.

    Each feed's files are listed once, so records that land while the report
    is written are in none of its tables.
    """
    c, p, a, n, feed = [read_table(spark, root, t) for t in ("contributions", "projects", "announcements", "name_aliases", "global_feed")]
    shapes, keep = read_boundaries(spark, table_path(root, "boundaries")), table_writer(spark, run_dir(spark, "yearly_report"))
    selected, records = keep(selected_contributions(c, cfg)), keep(parse_global_feed(records_mentioning(feed, cfg.global_donor)))
    write_bundle(spark, [
        ("funding", funding_table(selected, cfg)),
        ("paid_ratio", paid_ratio(selected, cfg)),
        ("projects", project_tooltips(p, selected, cfg.year)),
        ("organisations", top_organizations(p, selected, cfg)),
        ("crosswalk", crosswalk_by_name(selected, p, a, n, cfg)),
        ("global_fund", donor_metrics(selected_records(records, cfg))),
        ("summary", combined_summary(selected, records, a, n, cfg)),
        ("choropleth", lambda read: choropleth(read("summary"), n, cfg)),
        ("labeled_map", lambda read: labeled_map(read("summary"), shapes, n, cfg)),
        ("provenance", provenance(a, cfg)),
    ], target)
    return selected


def paid_gaps(spark: SparkSession, target: str, selected: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per published table, read back by name: its rows, the paid amount that it shows, and what it lacks of all that was paid."""
    found, none = None, F.lit(None).cast(MONEY)
    for position, (name, left_out) in enumerate(YEARLY_TABLES.items(), 1):
        shown = none
        if left_out is not None:
            without = F.expr(left_out.format(total=cfg.total_label, global_fund=cfg.global_mechanism))
            shown = dsum(F.when(F.coalesce(without, F.lit(False)), None).otherwise(F.col("paid")))
        one = read_bundle_table(spark, target, name).agg(F.count("*").alias("rows"), shown.alias("paid")).select(
            F.lit(position).alias("position"), F.lit(name).alias("table_name"), "rows", "paid")
        found = one if found is None else found.unionByName(one)
    everything = selected.agg(dsum("paid_amt")).first()[0]
    return found.withColumn("gap", (F.lit(everything) - F.col("paid")).cast(MONEY))


# ---- jobs over landed tables ------------------------------------------------

def funding_report_refresh(spark: SparkSession, root: str, out_dir: str | None = None, cfg: RunConfig = DEFAULT_CONFIG,
                           first_until: datetime | None = None) -> DataFrame:
    """Publish the report with what had landed by ``first_until`` (by default, July 1 of the year), refresh it with
    all records, and return the changes per fund."""
    contributions, target = read_table(spark, root, "contributions"), job_dir(spark, "funding_report", out_dir)
    landed = F.col("loaded_at") < F.lit(first_until or datetime(cfg.year, 7, 1)).cast("timestamp_ntz")
    publish_funding_report(spark, contributions.where(landed), target, cfg)
    return publish_funding_report(spark, contributions, target, cfg)


def yearly_report_publication(spark: SparkSession, root: str, out_dir: str | None = None, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Publish the yearly report and show which of its tables lose money on the way."""
    target = job_dir(spark, "yearly_report", out_dir)
    return paid_gaps(spark, target, write_yearly_report(spark, root, target, cfg), cfg)


# ---- the same result as plain SQL (DuckDB) over the landed tables -------------

def _report_sql(rows: str) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in (
        "loaded_at", "pledge_amt", "paid_amt", "paid_date", "fiscal_year", "donor_name", "fund_id", "fund_name", "pledge_date", "contribution_type"))
    return f"""SELECT fund_id, coalesce(sum(pledge_amt), 0) AS pledged, coalesce(sum(paid_amt), 0) AS paid
  FROM (SELECT * FROM contributions WHERE contribution_code IS NOT NULL AND {rows}
        QUALIFY row_number() OVER (PARTITION BY contribution_code ORDER BY {order}) = 1)
  WHERE fiscal_year = {DEFAULT_CONFIG.year} AND {sql_strip('donor_name')} = '{DEFAULT_CONFIG.donor}' AND fund_id IS NOT NULL GROUP BY fund_id"""


FUNDING_REPORT_REFRESH_SQL = f"""
WITH b AS ({_report_sql(f"loaded_at < TIMESTAMP '{DEFAULT_CONFIG.year}-07-01'")}), a AS ({_report_sql('true')})
SELECT coalesce(a.fund_id, b.fund_id), coalesce(b.pledged, 0), coalesce(b.paid, 0), coalesce(a.pledged, 0), coalesce(a.paid, 0),
  CASE WHEN b.fund_id IS NULL THEN 'new' WHEN a.fund_id IS NULL THEN 'dropped'
       WHEN a.pledged <> b.pledged OR a.paid <> b.paid THEN 'changed' ELSE 'unchanged' END
FROM a FULL JOIN b ON a.fund_id = b.fund_id
"""
