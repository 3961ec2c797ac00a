"""Loading landed tables and resolving the shared working folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone
from itertools import count

from pyspark.sql import DataFrame, SparkSession

FEEDS = ("projects", "contributions", "global_feed", "allocations")
DIMENSIONS = ("announcements", "name_aliases", "boundaries")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that persist state (bundles, stores, stream checkpoints) write
    below it, so every executor sees the same files. Raises when the
    session names no such folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_run_id() -> str:
    """Sortable, unique run id: UTC time to the microsecond plus a random tag."""
    now = datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"r{now}-{uuid.uuid4().hex[:8]}"


def job_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """The lasting folder of ``job`` below ``out_dir`` or the shared folder, for bundles read by name."""
    return f"{(out_dir or shared_dir(spark)).rstrip('/')}/{job}"


def run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A fresh folder for one run of ``job`` below ``out_dir`` or the shared folder."""
    return f"{job_dir(spark, job, out_dir)}/{new_run_id()}"


def table_writer(spark: SparkSession, folder: str) -> Callable[[DataFrame], DataFrame]:
    """A function that writes a DataFrame as the next table below ``folder`` and reads it again."""
    numbers = count()

    def keep(rows: DataFrame) -> DataFrame:
        path = f"{folder}/{next(numbers):04d}"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    return keep
