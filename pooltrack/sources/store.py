"""The latest landed version of each contribution, kept across runs.

Picking the latest version is a maximum under one total order (landing time
first, then the record's own fields), so batches may come in any grouping and
order, and a batch applied twice changes nothing. Each run joins the new rows
to the table written last, keeps the latest version of every code and writes
the result as a new bundle, together with the batches that it holds and the
rows without a code. A run that stops midway leaves the earlier bundle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pooltrack.sources.bundle import read_bundle_table, write_bundle

KEY = "contribution_code"
BATCHES = "batch bigint, n bigint, mark string"
# Tie-break order after the landing time; the remaining columns follow in table order.
PRIORITY = ("loaded_at", "pledge_amt", "paid_amt", "paid_date")


def version_order(columns: Sequence[str]) -> Column:
    """Struct that orders versions: larger is newer. NULL sorts lowest."""
    rest = [c for c in columns if c not in PRIORITY]
    return F.struct(*[F.col(c) for c in PRIORITY if c in columns], *[F.col(c) for c in rest])


def latest_per_key(rows: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """The greatest version of every non-NULL code (per ``group`` value)."""
    cols = [c for c in rows.columns if c not in group]
    best = (rows.where(F.col(KEY).isNotNull())
            .groupBy(*group, KEY)
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), version_order(cols)).alias("v")))
    return best.select(*group, "v.*")


def _stored(spark: SparkSession, store: str, name: str, empty: DataFrame) -> DataFrame:
    """Table ``name`` of the store, or ``empty`` before the first run."""
    try:
        return read_bundle_table(spark, store, name)
    except AnalysisException:
        return empty


def _batches(spark: SparkSession, store: str) -> DataFrame:
    """What each applied batch held: its rows' number and a sum of their hashes."""
    return _stored(spark, store, "batches", spark.createDataFrame([], BATCHES))


def applied_batches(spark: SparkSession, store: str) -> list[int]:
    """Ids of applied batches, ascending."""
    return sorted(r["batch"] for r in _batches(spark, store).select("batch").distinct().collect())


def apply_batches(spark: SparkSession, store: str, rows: DataFrame, batch: Column) -> list[int]:
    """Merge landed rows, each in the batch that ``batch`` gives it; returns the batches applied now.

    A batch is skipped only if the same rows of it were applied before. So a
    restarted run resumes, and rows that land late in a known batch are merged.
    """
    tagged = rows.withColumn("batch", batch.cast("bigint"))
    held = tagged.groupBy("batch").agg(F.count("*").alias("n"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
                                       .cast("string").alias("mark"))
    known = _batches(spark, store)
    pending = held.join(known, ["batch", "n", "mark"], "left_anti").checkpoint()
    batches = sorted(r["batch"] for r in pending.select("batch").collect())
    if batches:
        fresh = tagged.where(F.col("batch").isin(batches))
        no_code = fresh.where(F.col(KEY).isNull())
        earlier = _stored(spark, store, "without_code", no_code.limit(0)).where(~F.col("batch").isin(batches))
        write_bundle(spark, [
            ("records", latest_per_key(read_store(spark, store, rows).unionByName(fresh.drop("batch")))),
            ("without_code", earlier.unionByName(no_code)),
            ("batches", known.unionByName(pending).coalesce(1)),
        ], store)
    return batches


def read_store(spark: SparkSession, store: str, schema_of: DataFrame) -> DataFrame:
    """The store as of its last finished run: one row per code, columns as in ``schema_of``."""
    return _stored(spark, store, "records", schema_of.limit(0)).select(*schema_of.columns)
