"""Bundles: an ordered set of named tables written as one run.

Each run writes its tables to ``<root>/runs/<run_id>/<name>`` and then, last,
its manifest to ``<root>/manifests/completed=<time>``. Every path is new to the
run, so writes never replace existing files; a rerun supersedes the earlier
bundle through its newer manifest. Readers resolve a name
through the newest manifest only, so a run stopped before its manifest
leaves the previous bundle readable, and tables an earlier run wrote but
the latest did not are no longer served.

A table may be split by a label. Its slices lie in one dataset, written in one
job, and each can also be listed in the manifest as a table of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pooltrack.operators.selection import slice_by_key
from pooltrack.sources.tables import new_run_id

MANIFEST_SCHEMA = "run_id string, position int, table_name string, path string, partitioned_by string, slice string"

#: A table, or a function that builds it from the tables written before it, read by name.
Table = DataFrame | Callable[[Callable[[str], DataFrame]], DataFrame]


def write_partitioned(df: DataFrame, label: str, path: str) -> None:
    """One folder per value of ``label``; rows with a NULL label are dropped.
    ``path`` must not exist yet.

    A rebalance on the label lets adaptive execution split a hot label over
    several tasks instead of writing it from one.
    """
    (df.where(F.col(label).isNotNull()).hint("rebalance", label)
     .write.mode("errorifexists").partitionBy(label).parquet(path))


def read_partition(spark: SparkSession, path: str, label: str, value: str) -> DataFrame:
    """Rows of one slice; the filter prunes every other partition folder."""
    return slice_by_key(spark.read.parquet(path), label, value)


def write_bundle(spark: SparkSession, tables: Sequence[tuple[str, Table]], root: str,
                 partitioned: dict[str, str] | None = None, slices: dict[str, Sequence[str]] | None = None) -> str:
    """Write ``tables`` in order, then the manifest; returns the run id.

    ``partitioned`` maps a table name to the label column it is split by.
    ``slices`` maps such a name to the labels that take its place in the
    manifest, each as a table named by its label.
    """
    partitioned, slices, run_id, root = partitioned or {}, slices or {}, new_run_id(), root.rstrip("/")
    path = lambda name: f"{root}/runs/{run_id}/{name}"
    entries = []
    for name, table in tables:
        df = table(lambda written: spark.read.parquet(path(written))) if callable(table) else table
        if name in partitioned:
            write_partitioned(df, partitioned[name], path(name))
        else:
            df.write.mode("errorifexists").parquet(path(name))
        entries += [(label, path(name), partitioned[name], label) for label in slices[name]] if name in slices else [
            (name, path(name), partitioned.get(name), None)]
    manifest = spark.createDataFrame([(run_id, i, *entry) for i, entry in enumerate(entries, start=1)], MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{root}/manifests/completed={new_run_id()}")
    return run_id


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of the run that completed last."""
    manifests = (spark.read.schema(f"{MANIFEST_SCHEMA}, completed string").option("basePath", f"{root.rstrip('/')}/manifests")
                 .parquet(f"{root.rstrip('/')}/manifests"))
    latest = manifests.select(F.max("completed")).scalar()
    return manifests.where(F.col("completed") == latest)


def read_bundle_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the newest completed run."""
    row = read_manifest(spark, root).where(F.col("table_name") == name).first()
    if row is None:
        raise KeyError(f"table {name!r} is not in the latest bundle at {root}")
    if row["slice"] is not None:
        return read_partition(spark, row["path"], row["partitioned_by"], row["slice"])
    return spark.read.parquet(row["path"])
