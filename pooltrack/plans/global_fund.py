"""The global fund: nested XML donor contributions and flat allocations.

Records are parsed once with ``from_xml``; everything downstream is typed
columns and grouped aggregates. Selected records are one donor's rows for
one year, compared after stripping white space, case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pooltrack.config import DEFAULT_CONFIG, RunConfig
from pooltrack.functions.parse import MONEY, dsum
from pooltrack.functions.text import safe_label, strip_text
from pooltrack.operators.selection import select_donor_year
from pooltrack.operators.summaries import allocation_summary
from pooltrack.sources.bundle import read_bundle_table, write_bundle, write_partitioned
from pooltrack.sources.tables import job_dir, read_table, run_dir
from pooltrack.sources.xml_feed import (
    field_kinds, parse_global_feed, parse_records, raw_fields, received_instalments, records_mentioning,
    split_parsed, type_fields,
)

METRICS = (
    ("Donor contribution records", None),
    ("Donor pledged amount", "pledge_amount_usd"),
    ("Donor committed amount", "commitment_amount_usd"),
    ("Donor received amount", "received_amount_usd"),
    ("Donor writeoff amount", "writeoff_amount_usd"),
    ("Donor outstanding amount", "outstanding_amount_usd"),
)

ALLOCATION_COLUMNS = ["project_id", "allocation_year", "country_name", "agency_name", "agency_short_name",
                      "sector_name", "window_name", "amount_approved"]


def selected_records(records: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    return select_donor_year(records, cfg.global_donor, cfg.year, year_col="year", donor_col="donor")


def donor_metrics(selected: DataFrame) -> DataFrame:
    """Six ordered metric rows over the selected records (one aggregate)."""
    aggs = [F.count("*").cast(MONEY) if col is None else dsum(col) for _, col in METRICS]
    one = selected.agg(*[a.alias(f"m{i}") for i, a in enumerate(aggs)])
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("metric"), F.col(f"m{i}").alias("value"))
            for i, (name, _) in enumerate(METRICS)]
    return one.select(F.inline(F.array(*rows)))


def validation(records: DataFrame, allocations: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Thirteen report-only figures as text, in order."""
    sel = (F.col("year") == cfg.year) & (strip_text("donor") == cfg.global_donor)

    def sel_sum(c: str) -> Column:
        return F.coalesce(F.sum(F.when(sel, F.col(c))), F.lit(0)).cast(MONEY)

    rec = records.agg(
        F.count("*").alias("rows"), F.count_if(sel).alias("sel_rows"),
        sel_sum("pledge_amount_usd").alias("pledged"), sel_sum("commitment_amount_usd").alias("committed"),
        sel_sum("received_amount_usd").alias("received"), sel_sum("outstanding_amount_usd").alias("outstanding"))
    year_allocations = allocations.where(F.col("allocation_year") == cfg.year)

    def alloc(measure: Column) -> Column:
        """One allocation figure as a scalar subquery beside the record figures."""
        return year_allocations.select(measure).scalar()

    items = [
        ("Contribution rows", F.col("rows")), ("Allocation rows", alloc(F.count("*"))),
        ("Donor contribution rows", F.col("sel_rows")), ("Donor name used", F.lit(cfg.global_donor)),
        ("Year", F.lit(cfg.year)), ("Donor pledged total", F.col("pledged")),
        ("Donor committed total", F.col("committed")), ("Donor received total", F.col("received")),
        ("Donor outstanding total", F.col("outstanding")),
        ("Allocation countries", alloc(F.count_distinct("country_name"))),
        ("Allocation agencies", alloc(F.count_distinct("agency_name"))),
        ("Allocation sectors", alloc(F.count_distinct("sector_name"))),
        ("Total amount approved", alloc(dsum("amount_approved"))),
    ]
    rows = [F.struct(F.lit(i).cast("int").alias("position"), F.lit(name).alias("check"),
                     value.cast("string").alias("value")) for i, (name, value) in enumerate(items, start=1)]
    return rec.select(F.inline(F.array(*rows)))


def allocations_of_year(allocations: DataFrame, year: int) -> DataFrame:
    return allocations.where(F.col("allocation_year") == year)


def by_dimension(allocations: DataFrame, dims: list[str], year: int) -> DataFrame:
    out = allocation_summary(allocations_of_year(allocations, year), dims)
    return out.select(*dims, "project_count", "total_approved").orderBy(F.desc("total_approved"), *dims)


def country_slice_labels(allocations: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """``(country_name, slice_label)``; colliding labels get ``_<n>``, n
    numbering the country names in code-point order. Runs on distinct names."""
    names = allocations.where(F.col("country_name").isNotNull()).select("country_name").distinct()
    labelled = names.withColumn("base", safe_label("country_name", cfg.global_slice_prefix, cfg.label_width))
    by_label = Window.partitionBy("base")
    n = F.row_number().over(by_label.orderBy("country_name"))
    shared = F.count("*").over(by_label) > 1
    return labelled.select("country_name", F.when(shared, F.concat(F.col("base"), F.lit("_"), n.cast("string")))
                           .otherwise(F.col("base")).alias("slice_label"))


def allocation_slices(allocations: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    rows = allocations_of_year(allocations, cfg.year).where(F.col("country_name").isNotNull())
    labels = country_slice_labels(rows, cfg)
    return rows.join(labels, "country_name").select("slice_label", *ALLOCATION_COLUMNS)


def donor_year_summary(records: DataFrame) -> DataFrame:
    rows = records.withColumn("donor", strip_text("donor")).where(F.col("donor").isNotNull() & F.col("year").isNotNull())
    return rows.groupBy("donor", "year").agg(
        F.count("*").alias("records"), dsum("pledge_amount_usd").alias("pledged"),
        dsum("commitment_amount_usd").alias("committed"), dsum("received_amount_usd").alias("received"),
        dsum("writeoff_amount_usd").alias("writeoff"), dsum("outstanding_amount_usd").alias("outstanding"))


def parse_issues(feed: DataFrame) -> DataFrame:
    """Per typed field: records with text, and those whose text did not parse."""
    good, _ = split_parsed(parse_records(feed))
    raw = raw_fields(good)
    kinds = {c: k for c, k in field_kinds().items() if k != "string"}
    both = type_fields(raw.select(*raw.columns, *[F.col(c).alias(f"raw_{c}") for c in kinds]),
                       keep=tuple(f"raw_{c}" for c in kinds))
    aggs = [F.struct(F.lit(c).alias("field"), F.count(f"raw_{c}").alias("present"),
                     F.count_if(F.col(f"raw_{c}").isNotNull() & F.col(c).isNull()).alias("bad"))
            for c in kinds]
    return both.agg(F.array(*aggs).alias("a")).select(F.inline("a"))


def write_global_bundle(spark: SparkSession, feed: DataFrame, allocations: DataFrame, root: str,
                        cfg: RunConfig = DEFAULT_CONFIG) -> str:
    # Kept until good and rejected records are written, so the XML is parsed once.
    parsed = parse_records(feed, keep=("feed_year", "fetched_at")).persist()
    good, rejected = split_parsed(parsed)
    records = type_fields(raw_fields(good, keep=("feed_year", "fetched_at")), keep=("feed_year", "fetched_at"))
    provenance = spark.createDataFrame([
        (1, "Workbook generated", cfg.run_stamp()),
        (2, "Donor", cfg.global_donor), (3, "Year", str(cfg.year)),
        (4, "Raw contribution grain", "One row = one global-fund donor contribution record"),
        (5, "Raw allocation grain", "One row = one approved global-fund allocation"),
        (6, "Outstanding", "pledged - received - write-off, missing amounts as 0"),
    ], "position int, item string, value string")
    tables = [
        ("validation", validation(records, allocations, cfg)),
        ("provenance", provenance),
        ("raw_records", records),
        ("rejected_records", rejected),
        ("raw_allocations", allocations),
        ("selected_records", lambda read: selected_records(read("raw_records"), cfg)),
        ("donor_metrics", lambda read: donor_metrics(read("selected_records"))),
        ("allocations_by_country", by_dimension(allocations, ["country_name"], cfg.year)),
        ("allocations_by_agency", by_dimension(allocations, ["agency_name", "agency_short_name"], cfg.year)),
        ("allocations_by_sector", by_dimension(allocations, ["sector_name"], cfg.year)),
        ("allocations_by_window", by_dimension(allocations, ["window_name"], cfg.year)),
        ("allocation_slices", allocation_slices(allocations, cfg)),
    ]
    try:
        return write_bundle(spark, tables, root, partitioned={"allocation_slices": "slice_label"})
    finally:
        parsed.unpersist()


# ---- jobs over landed tables ------------------------------------------------

def global_records(spark: SparkSession, root: str) -> DataFrame:
    return parse_global_feed(read_table(spark, root, "global_feed"))


def donor_global_records(spark: SparkSession, root: str, donor: str) -> DataFrame:
    """Typed records that may belong to ``donor``; only those are parsed.
    Callers still select the donor exactly after parsing."""
    return parse_global_feed(records_mentioning(read_table(spark, root, "global_feed"), donor))


def land_global_feed(feed: DataFrame, target: str) -> None:
    """Write the typed records to ``<target>/typed`` and those whose XML does
    not parse, with a reason, to ``<target>/rejected``."""
    parsed = parse_records(feed).persist()
    good, rejected = split_parsed(parsed)
    try:
        type_fields(raw_fields(good)).write.mode("errorifexists").parquet(f"{target}/typed")
        rejected.write.mode("errorifexists").parquet(f"{target}/rejected")
    finally:
        parsed.unpersist()


def global_contribution_parse(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Land the feed as typed and rejected tables; returns the typed one, read back."""
    target = run_dir(spark, "global_feed", out_dir)
    land_global_feed(read_table(spark, root, "global_feed"), target)
    return spark.read.parquet(f"{target}/typed")


def global_fund_workbook(spark: SparkSession, root: str, out_dir: str | None = None,
                         cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write the global-fund bundle and return its donor metrics, read back."""
    target = job_dir(spark, "global_fund", out_dir)
    write_global_bundle(spark, read_table(spark, root, "global_feed"), read_table(spark, root, "allocations"),
                        target, cfg)
    return read_bundle_table(spark, target, "donor_metrics").orderBy("position")


def global_feed_validation(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    return validation(global_records(spark, root), read_table(spark, root, "allocations"), cfg)


def global_donor_year_summary(spark: SparkSession, root: str) -> DataFrame:
    return donor_year_summary(global_records(spark, root))


def global_received_instalments(spark: SparkSession, root: str) -> DataFrame:
    return received_instalments(read_table(spark, root, "global_feed"))


def global_feed_parse_issues(spark: SparkSession, root: str) -> DataFrame:
    return parse_issues(read_table(spark, root, "global_feed"))


def allocations_by_country(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    return by_dimension(read_table(spark, root, "allocations"), ["country_name"], cfg.year)


def allocations_by_agency(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    return by_dimension(read_table(spark, root, "allocations"), ["agency_name", "agency_short_name"], cfg.year)


def allocations_by_sector(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    return by_dimension(read_table(spark, root, "allocations"), ["sector_name"], cfg.year)


def allocations_by_window(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    return by_dimension(read_table(spark, root, "allocations"), ["window_name"], cfg.year)


def allocation_country_slices(spark: SparkSession, root: str, out_dir: str | None = None,
                              cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write one partition per country slice and return the written rows."""
    slices = allocation_slices(read_table(spark, root, "allocations"), cfg)
    target = run_dir(spark, "allocation_slices", out_dir)
    write_partitioned(slices, "slice_label", target)
    return spark.read.parquet(target).select("slice_label", *ALLOCATION_COLUMNS)


# ---- the same results as plain SQL (DuckDB) over the landed tables ------------

def _allocation_summary_sql(dims: list[str]) -> str:
    keys = ", ".join(dims)
    present = " AND ".join(f"{d} IS NOT NULL" for d in dims)
    return f"""
SELECT {keys}, count(project_id) AS project_count,
       CAST(coalesce(sum(amount_approved), 0) AS DECIMAL(18,2)) AS total_approved
FROM allocations WHERE allocation_year = {DEFAULT_CONFIG.year} AND {present} GROUP BY {keys}
"""


ALLOCATIONS_BY_COUNTRY_SQL = _allocation_summary_sql(["country_name"])
ALLOCATIONS_BY_AGENCY_SQL = _allocation_summary_sql(["agency_name", "agency_short_name"])
ALLOCATIONS_BY_SECTOR_SQL = _allocation_summary_sql(["sector_name"])
ALLOCATIONS_BY_WINDOW_SQL = _allocation_summary_sql(["window_name"])

# Slice label: prefix + country name, label-forbidden characters removed, cut
# to the label width; labels shared by several names get '_<n>', n numbering
# the names in code-point order.
ALLOCATION_COUNTRY_SLICES_SQL = f"""
WITH rows AS (SELECT * FROM allocations WHERE allocation_year = {DEFAULT_CONFIG.year} AND country_name IS NOT NULL),
names AS (
  SELECT country_name,
         substr(regexp_replace('{DEFAULT_CONFIG.global_slice_prefix}' || country_name, '[\\[\\]:*?/\\\\]', '', 'g'),
                1, {DEFAULT_CONFIG.label_width}) AS base
  FROM (SELECT DISTINCT country_name FROM rows)),
labels AS (
  SELECT country_name,
         CASE WHEN count(*) OVER (PARTITION BY base) > 1
              THEN base || '_' || CAST(row_number() OVER (PARTITION BY base ORDER BY country_name) AS VARCHAR)
              ELSE base END AS slice_label
  FROM names)
SELECT l.slice_label, r.project_id, r.allocation_year, r.country_name, r.agency_name, r.agency_short_name,
       r.sector_name, r.window_name, r.amount_approved
FROM rows r JOIN labels l ON l.country_name = r.country_name
"""
