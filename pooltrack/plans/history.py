"""Time series of the contribution feed: donors' open balances, and what
earlier reports would have shown with the records landed until then."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pooltrack.config import DEFAULT_CONFIG, RunConfig
from pooltrack.functions.parse import MONEY, dsum, nonneg_ratio
from pooltrack.functions.sql_text import sql_strip
from pooltrack.functions.text import strip_text
from pooltrack.sources.store import latest_per_key
from pooltrack.sources.tables import read_table


def month_of(ts: Column | str) -> Column:
    """First day of a timestamp's month."""
    return F.trunc(F.to_date(ts), "month")


def running_months(changes: DataFrame, spans: DataFrame, keys: list[str], measures: dict[str, str]) -> DataFrame:
    """Running sums of monthly ``changes``, with a row for every month of each key's span.

    ``changes`` has the keys, ``month`` and the measures, and ``spans`` the
    keys, ``first`` and ``last``. Changes before the first month count from
    there on. Groups hold one row per month, however many records there are.
    """
    months = spans.where("first <= last").select(*keys, F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    placed = changes.join(spans.select(*keys, "first"), keys).groupBy(*keys, F.greatest("month", "first").alias("month")).agg(
        *[F.sum(m).alias(m) for m in measures])
    so_far = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.join(placed, [*keys, "month"], "left").select(
        *keys, "month", *[F.coalesce(F.sum(m).over(so_far), F.lit(0)).cast(kind).alias(m) for m, kind in measures.items()])


def balance_history(contributions: DataFrame, until: date) -> DataFrame:
    """Pledged and paid to date, and what is open, per donor and month up to ``until``."""
    records = latest_per_key(contributions).where("donor_name is not null").withColumn("donor", strip_text("donor_name"))
    zero = F.lit(0).cast(MONEY)
    pledges = records.groupBy("donor", month_of("pledge_date").alias("month")).agg(dsum("pledge_amt").alias("pledged_to_date"))
    payments = records.where("paid_date is not null").groupBy("donor", month_of("paid_date").alias("month")).agg(dsum("paid_amt").alias("paid_to_date"))
    changes = pledges.withColumn("paid_to_date", zero).unionByName(payments.withColumn("pledged_to_date", zero))
    spans = pledges.groupBy("donor").agg(F.min("month").alias("first"), F.lit(until.replace(day=1)).alias("last"))
    series = running_months(changes, spans, ["donor"], {"pledged_to_date": MONEY, "paid_to_date": MONEY})
    return series.withColumn("outstanding", (F.col("pledged_to_date") - F.col("paid_to_date")).cast(MONEY))


def revision_history(contributions: DataFrame) -> DataFrame:
    """A donor's yearly totals as known at the end of every month.

    A code counts with its newest version landed by then. Each version adds its
    amounts in the month it lands and takes them back in the month of the
    next, so totals of all months come from one running sum.
    """
    landed = contributions.withColumns({"month": month_of("loaded_at"), "donor": strip_text("donor_name")})
    keys, known = ["donor", "fiscal_year"], "donor is not null and fiscal_year is not null"
    versions = latest_per_key(landed.drop("donor"), ["month"]).withColumn("donor", strip_text("donor_name"))
    following = F.lead("month").over(Window.partitionBy("contribution_code").orderBy("month"))
    versions = versions.withColumn("until", following).where(known)
    amounts = lambda sign: [(sign * F.coalesce("pledge_amt", F.lit(0))).alias("pledged"), (sign * F.coalesce("paid_amt", F.lit(0))).alias("paid"),
                            F.lit(sign).cast("bigint").alias("records")]
    changes = versions.select(*keys, "month", *amounts(1)).union(
        versions.where("until is not null").select(*keys, F.col("until").alias("month"), *amounts(-1)))
    last = landed.agg(F.max("month").alias("last"))
    spans = landed.where(f"contribution_code is not null and {known}").groupBy(*keys).agg(F.min("month").alias("first")).crossJoin(last)
    series = running_months(changes, spans, keys, {"pledged": MONEY, "paid": MONEY, "records": "bigint"})
    final = F.max_by("paid", "month").over(Window.partitionBy(*keys))
    return series.withColumn("paid_vs_last", nonneg_ratio(F.col("paid"), final))


# ---- jobs over landed tables ------------------------------------------------

def donor_balance_history(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    return balance_history(read_table(spark, root, "contributions"), date(cfg.year, 12, 1))


def report_revision_history(spark: SparkSession, root: str) -> DataFrame:
    return revision_history(read_table(spark, root, "contributions"))


# ---- the same results as plain SQL (DuckDB) over the landed tables ------------

_LATEST = """SELECT * FROM {rows} WHERE contribution_code IS NOT NULL QUALIFY row_number() OVER (PARTITION BY {keys}
  ORDER BY loaded_at DESC NULLS LAST, pledge_amt DESC NULLS LAST, paid_amt DESC NULLS LAST, paid_date DESC NULLS LAST,
  fiscal_year DESC NULLS LAST, donor_name DESC NULLS LAST, fund_id DESC NULLS LAST, fund_name DESC NULLS LAST,
  pledge_date DESC NULLS LAST, contribution_type DESC NULLS LAST) = 1"""

DONOR_BALANCE_HISTORY_SQL = f"""
WITH latest AS ({_LATEST.format(rows='contributions', keys='contribution_code')}),
r AS (SELECT *, {sql_strip('donor_name')} AS donor FROM latest WHERE donor_name IS NOT NULL),
m AS (SELECT donor, unnest(generate_series(date_trunc('month', min(pledge_date)), TIMESTAMP '{DEFAULT_CONFIG.year}-12-01', INTERVAL 1 MONTH)) AS month
      FROM r GROUP BY donor)
SELECT m.donor, CAST(month AS DATE) AS month,
  coalesce(sum(pledge_amt) FILTER (WHERE pledge_date < month + INTERVAL 1 MONTH), 0) AS pledged_to_date,
  coalesce(sum(paid_amt) FILTER (WHERE paid_date < month + INTERVAL 1 MONTH), 0) AS paid_to_date,
  coalesce(sum(pledge_amt) FILTER (WHERE pledge_date < month + INTERVAL 1 MONTH), 0)
    - coalesce(sum(paid_amt) FILTER (WHERE paid_date < month + INTERVAL 1 MONTH), 0) AS outstanding
FROM m JOIN r USING (donor) GROUP BY m.donor, month
"""

REPORT_REVISION_HISTORY_SQL = f"""
WITH months AS (SELECT unnest(generate_series(date_trunc('month', min(loaded_at)), date_trunc('month', max(loaded_at)), INTERVAL 1 MONTH)) AS month
                FROM contributions),
seen AS (SELECT * FROM months JOIN contributions ON loaded_at < month + INTERVAL 1 MONTH),
state AS (SELECT *, {sql_strip('donor_name')} AS donor FROM ({_LATEST.format(rows='seen', keys='month, contribution_code')})),
spans AS (SELECT {sql_strip('donor_name')} AS donor, fiscal_year, date_trunc('month', min(loaded_at)) AS first FROM contributions
          WHERE contribution_code IS NOT NULL AND donor_name IS NOT NULL AND fiscal_year IS NOT NULL GROUP BY 1, 2),
t AS (SELECT s.donor, s.fiscal_year, m.month, coalesce(sum(pledge_amt), 0) AS pledged, coalesce(sum(paid_amt), 0) AS paid,
        count(x.contribution_code) AS records
      FROM spans s JOIN months m ON m.month >= s.first
      LEFT JOIN state x ON x.donor = s.donor AND x.fiscal_year = s.fiscal_year AND x.month = m.month GROUP BY ALL)
SELECT donor, fiscal_year, CAST(month AS DATE) AS month, pledged, paid, records,
  CAST(paid AS DOUBLE) / nullif(CAST(max_by(paid, month) OVER (PARTITION BY donor, fiscal_year) AS DOUBLE), 0) AS paid_vs_last
FROM t
"""
