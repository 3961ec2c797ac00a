"""The published report tables as readers see them: amounts, counts and
shares as text, list marks, and total rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pooltrack.config import DEFAULT_CONFIG, RunConfig
from pooltrack.functions.parse import dsum
from pooltrack.functions.text import count_text, dollars_text, flag_glyph, percent_text, run_stamp
from pooltrack.operators.totals import with_total_row
from pooltrack.plans.crosswalk import crosswalk_by_name
from pooltrack.plans.donor import paid_ratio, selected_contributions
from pooltrack.plans.global_fund import donor_global_records
from pooltrack.plans.summary import combined_summary
from pooltrack.sources.bundle import read_bundle_table, write_bundle
from pooltrack.sources.tables import job_dir, read_table

COLUMNS = ["label", "pledged", "paid", "outstanding", "records", "paid_share", "projects", "budget", "list_1", "list_2",
           "present", "fund_names", "notes"]


def _in_order(table: DataFrame, texts: dict[str, Column]) -> DataFrame:
    """A sorted report table as text in the common columns, with each row's ``position``."""
    # Ids grow along the sorted rows; the tables have a row per fund or country.
    rows = table.withColumn("at", F.monotonically_increasing_id())
    columns = [texts.get(c, F.lit(None)).cast("string").alias(c) for c in COLUMNS]
    return rows.select(F.row_number().over(Window.orderBy("at")).cast("int").alias("position"), *columns)


def _dollars(*columns: str) -> dict[str, Column]:
    return {c: dollars_text(c, minus_first=True) for c in columns}


def ratio_display(ratios: DataFrame) -> DataFrame:
    """Display form of the paid-ratio table; its counts have no separators."""
    return _in_order(ratios, {"label": F.col("fund_name"), **_dollars("pledged", "paid"), "records": F.col("records"),
                              "paid_share": percent_text("paid_ratio")})


def summary_display(summary: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Display form of the combined summary with a total row that has no list marks."""
    marked = summary.withColumns({c: flag_glyph(c, "✓", "✗") for c in ("list_1", "list_2")})
    totals = {**{c: dsum(c) for c in ("pledged", "paid", "outstanding")}, "records": F.coalesce(F.sum("records"), F.lit(0))}
    table = with_total_row(marked, "fund", cfg.total_label, totals, [F.desc("paid"), F.desc("pledged"), F.asc("fund")])
    return _in_order(table, {"label": F.col("fund"), **_dollars("pledged", "paid", "outstanding"), "records": count_text("records"),
                             "list_1": F.col("list_1"), "list_2": F.col("list_2")})


def crosswalk_display(crosswalk: DataFrame) -> DataFrame:
    """Display form of the crosswalk by name, which brings its own marks and total row."""
    copied = {c: F.col(c) for c in ("list_1", "list_2", "present", "fund_names", "notes")}
    return _in_order(crosswalk, {"label": F.col("country"), **_dollars("pledged", "paid", "budget"), **copied,
                                 "records": count_text("records"), "projects": count_text("projects")})


def table_notes(spark: SparkSession, names: list[str], cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """One note per table: whose money it shows, and when it was made."""
    made = spark.createDataFrame([(name, cfg.run_time or datetime.now()) for name in names], "table_name string, made timestamp_ntz")
    return made.select("table_name", F.concat(F.lit(f"{cfg.donor}, {cfg.year}. Data as of "), run_stamp("made", "date"), F.lit(".")).alias("note"))


# ---- jobs over landed tables ------------------------------------------------

def report_display_tables(spark: SparkSession, root: str, out_dir: str | None = None, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Publish the three display tables, each under its own name beside their notes, and return them stacked."""
    c, p, a, n = [read_table(spark, root, t) for t in ("contributions", "projects", "announcements", "name_aliases")]
    summary = combined_summary(c, donor_global_records(spark, root, cfg.global_donor), a, n, cfg)
    tables = {"paid_ratio": ratio_display(paid_ratio(selected_contributions(c, cfg), cfg)),
              "summary": summary_display(summary, cfg), "crosswalk": crosswalk_display(crosswalk_by_name(c, p, a, n, cfg))}
    target = job_dir(spark, "display_tables", out_dir)
    write_bundle(spark, [*tables.items(), ("notes", table_notes(spark, list(tables), cfg))], target)
    stacked = None
    for name in tables:
        table = read_bundle_table(spark, target, name).select(F.lit(name).alias("table_name"), "position", *COLUMNS)
        stacked = table if stacked is None else stacked.unionByName(table)
    return stacked
