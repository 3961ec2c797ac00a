"""Landing jobs: feeds written to and read back from interchange formats,
named-table bundles, and the latest-version store of contributions.

Each job writes below a fresh run folder (under ``out_dir`` or the shared
folder named by ``spark.checkpoint.dir``) and returns what it read back, so
the result shows exactly what a downstream reader of the landed files sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pooltrack.sources.bundle import read_bundle_table, write_bundle
from pooltrack.sources.csv_feed import (
    CONTRIBUTION_FEED_COLUMNS, NULL_TOKENS, PROJECT_FEED_COLUMNS, cast_by_schema, parse_failures, read_feed_csv,
    write_feed_csv,
)
from pooltrack.sources.store import apply_batches, read_store
from pooltrack.sources.tables import FEEDS, job_dir, read_table, run_dir
from pooltrack.sources.xml_feed import ALLOCATION_FEED_COLUMNS, read_flat_xml, write_flat_xml

ALLOCATION_ROW_TAG = "Allocation"


def csv_roundtrip(spark: SparkSession, table: DataFrame, feed_columns: dict[str, tuple[str, str]],
                  target: str, null_tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Land ``table`` as headed CSV under feed names and read it back typed.
    Pass-through columns come back as text and are cast to their landed types."""
    write_feed_csv(table, target, feed_columns)
    typed = read_feed_csv(spark, target, feed_columns, null_tokens)
    return cast_by_schema(typed, table).select(*table.columns)


def contribution_feed_roundtrip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Land contributions as CSV, write the per-column count of cells that
    did not parse beside it (``parse_failures``) and return the typed rows."""
    run = run_dir(spark, "contribution_feed_csv", out_dir)
    typed = csv_roundtrip(spark, read_table(spark, root, "contributions"), CONTRIBUTION_FEED_COLUMNS, f"{run}/csv")
    (contribution_feed_parse_failures(spark, f"{run}/csv")
     .write.mode("errorifexists").parquet(f"{run}/parse_failures"))
    return typed


def contribution_feed_parse_failures(spark: SparkSession, path: str) -> DataFrame:
    """Per known column of a landed contribution CSV: cells that did not parse."""
    return parse_failures(spark, path, CONTRIBUTION_FEED_COLUMNS)


def project_feed_roundtrip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Land projects as CSV and read them back. Only empty cells are NULL, as a title may read ``N/A``."""
    target = run_dir(spark, "project_feed_csv", out_dir)
    return csv_roundtrip(spark, read_table(spark, root, "projects"), PROJECT_FEED_COLUMNS, target, null_tokens=("",))


def allocation_feed_roundtrip(spark: SparkSession, root: str, out_dir: str | None = None,
                              row_tag: str = ALLOCATION_ROW_TAG) -> DataFrame:
    """Land allocations as flat XML (one element per row, tag ``row_tag``)
    and read them back by that tag."""
    allocations = read_table(spark, root, "allocations")
    target = run_dir(spark, "allocation_feed_xml", out_dir)
    write_flat_xml(allocations, target, row_tag, ALLOCATION_FEED_COLUMNS)
    return read_flat_xml(spark, target, row_tag, ALLOCATION_FEED_COLUMNS).select(*allocations.columns)


def bundle_write_and_reload(spark: SparkSession, root: str, out_dir: str | None = None,
                            names: tuple[str, ...] = FEEDS) -> DataFrame:
    """Write the feeds as one bundle, then count each table read back by name."""
    target = job_dir(spark, "feed_bundle", out_dir)
    write_bundle(spark, [(n, read_table(spark, root, n)) for n in names], target)
    parts = [read_bundle_table(spark, target, n).agg(F.count("*").alias("rows"))
             .select(F.lit(i).cast("int").alias("position"), F.lit(n).alias("table_name"), "rows")
             for i, n in enumerate(names, start=1)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def month_batch(ts: str = "loaded_at") -> F.Column:
    """Batch id of a landing time: its calendar month as yyyyMM."""
    return F.year(ts) * 100 + F.month(ts)


def contribution_latest_versions(spark: SparkSession, root: str, out_dir: str | None = None,
                                 store: str | None = None) -> DataFrame:
    """Apply the contribution feed to the store in monthly landing batches
    and return one row per code, its latest version."""
    contributions = read_table(spark, root, "contributions")
    store = store or run_dir(spark, "contribution_store", out_dir)
    apply_batches(spark, store, contributions, month_batch("loaded_at"))
    return read_store(spark, store, contributions)


# ---- the same results as plain SQL (DuckDB) over the landed tables ------------

# A lossless round trip returns the landed table itself.
CONTRIBUTION_FEED_ROUNDTRIP_SQL = "SELECT * FROM contributions"
PROJECT_FEED_ROUNDTRIP_SQL = "SELECT * FROM projects"
ALLOCATION_FEED_ROUNDTRIP_SQL = "SELECT * FROM allocations"

BUNDLE_WRITE_AND_RELOAD_SQL = " UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS position, '{n}' AS table_name, count(*) AS rows FROM {n}"
    for i, n in enumerate(FEEDS, start=1))

# Latest version per code: greatest landing time, then pledge, paid, paid
# date and the remaining columns, NULL lowest.
CONTRIBUTION_LATEST_VERSIONS_SQL = """
SELECT contribution_code, fiscal_year, donor_name, fund_id, fund_name, pledge_amt, paid_amt, pledge_date,
       paid_date, contribution_type, loaded_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY contribution_code
        ORDER BY loaded_at DESC NULLS LAST, pledge_amt DESC NULLS LAST, paid_amt DESC NULLS LAST,
                 paid_date DESC NULLS LAST, fiscal_year DESC NULLS LAST, donor_name DESC NULLS LAST,
                 fund_id DESC NULLS LAST, fund_name DESC NULLS LAST, pledge_date DESC NULLS LAST,
                 contribution_type DESC NULLS LAST) AS n
      FROM contributions WHERE contribution_code IS NOT NULL)
WHERE n = 1
"""
