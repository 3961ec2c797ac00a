"""Validation of landed contribution rows.

Rows that cannot feed a donor summary are set aside with the first check
they fail; the rest go to a clean table. Both are written in one pass over
the input: the reason is computed once and the two outputs are filters of
the same persisted projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pooltrack.functions.sql_text import sql_strip
from pooltrack.functions.text import strip_text
from pooltrack.sources.tables import read_table, run_dir

QUARANTINE_COLUMNS = ["contribution_code", "fiscal_year", "donor_name", "fund_id", "fund_name",
                      "pledge_amt", "paid_amt", "loaded_at"]

def checks() -> list[tuple[str, Column]]:
    """Checks in order; a row is reported under the first one it fails."""
    return [
        ("missing_code", F.col("contribution_code").isNull()),
        ("missing_year", F.col("fiscal_year").isNull()),
        ("missing_donor", F.coalesce(strip_text("donor_name"), F.lit("")) == ""),
        ("missing_fund", F.col("fund_id").isNull()),
        ("missing_pledge", F.col("pledge_amt").isNull()),
    ]


def failed_check() -> Column:
    """Name of the first failed check, NULL when the row passes all."""
    reason = F.lit(None).cast("string")
    for name, failed in reversed(checks()):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return reason


def with_reason(contributions: DataFrame) -> DataFrame:
    return contributions.withColumn("reason", failed_check())


def quarantined(contributions: DataFrame) -> DataFrame:
    """Failing rows with their reason, in the quarantine layout."""
    return with_reason(contributions).where(F.col("reason").isNotNull()).select("reason", *QUARANTINE_COLUMNS)


def split_and_write(contributions: DataFrame, target: str) -> tuple[str, str]:
    """Write ``clean`` (all columns) and ``quarantine`` (reason first) under ``target``."""
    checked = with_reason(contributions)
    clean_path, quarantine_path = f"{target}/clean", f"{target}/quarantine"
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("errorifexists").parquet(clean_path)
    (checked.where(F.col("reason").isNotNull()).select("reason", *QUARANTINE_COLUMNS)
     .write.mode("errorifexists").parquet(quarantine_path))
    return clean_path, quarantine_path


def contribution_quarantine(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean and quarantine tables; return the quarantine read back."""
    _, quarantine_path = split_and_write(read_table(spark, root, "contributions"),
                                         run_dir(spark, "contribution_quarantine", out_dir))
    return spark.read.parquet(quarantine_path)


# ---- the same results as plain SQL (DuckDB) over the landed tables ------------

CONTRIBUTION_QUARANTINE_SQL = f"""
WITH r AS (
  SELECT CASE WHEN contribution_code IS NULL THEN 'missing_code'
              WHEN fiscal_year IS NULL THEN 'missing_year'
              WHEN coalesce({sql_strip('donor_name')}, '') = '' THEN 'missing_donor'
              WHEN fund_id IS NULL THEN 'missing_fund'
              WHEN pledge_amt IS NULL THEN 'missing_pledge' END AS reason, *
  FROM contributions)
SELECT reason, contribution_code, fiscal_year, donor_name, fund_id, fund_name, pledge_amt, paid_amt, loaded_at
FROM r WHERE reason IS NOT NULL
"""
