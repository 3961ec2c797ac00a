"""Streaming jobs run to completion over a landed feed folder.

Each job processes every file present when it starts (available-now
trigger), checkpoints below its state folder and returns the resulting
table. Calling it again with the same ``state`` folder resumes: files
already processed are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pooltrack.sources.tables import run_dir, table_path
from pooltrack.streaming.feeds import (
    FILES_PER_BATCH, current_totals, fund_year_totals, monthly_pledge_totals, prefer_rocksdb_state, read_feed_stream,
    read_ingested, run_to_end, start_distinct, start_global_ingest, start_totals,
)


def _schema(spark: SparkSession, folder: str, files: str):
    return spark.read.option("pathGlobFilter", files).parquet(folder).schema


def _state(spark: SparkSession, job: str, state: str | None) -> str:
    return state or run_dir(spark, job)


def stream_fund_totals(spark: SparkSession, folder: str, files: str = "*.parquet", state: str | None = None,
                       max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    state = _state(spark, "contribution_stream_fund_totals", state)
    stream = read_feed_stream(spark, folder, files, _schema(spark, folder, files), max_files_per_trigger)
    run_to_end(start_totals(fund_year_totals(stream), f"{state}/totals", f"{state}/checkpoint"))
    return current_totals(spark, f"{state}/totals")


def stream_monthly_totals(spark: SparkSession, folder: str, files: str = "*.parquet", state: str | None = None,
                          max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    state = _state(spark, "monthly_pledge_stream_totals", state)
    stream = read_feed_stream(spark, folder, files, _schema(spark, folder, files), max_files_per_trigger)
    run_to_end(start_totals(monthly_pledge_totals(stream), f"{state}/totals", f"{state}/checkpoint"))
    return current_totals(spark, f"{state}/totals")


def stream_distinct(spark: SparkSession, folder: str, files: str = "*.parquet", state: str | None = None,
                    max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    state = _state(spark, "contribution_stream_distinct", state)
    prefer_rocksdb_state(spark)
    schema = _schema(spark, folder, files)
    stream = read_feed_stream(spark, folder, files, schema, max_files_per_trigger)
    run_to_end(start_distinct(stream, f"{state}/rows", f"{state}/checkpoint"))
    return spark.read.schema(schema).parquet(f"{state}/rows")


def stream_global_ingest(spark: SparkSession, folder: str, files: str = "*.parquet", state: str | None = None,
                         max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    state = _state(spark, "global_feed_stream_ingest", state)
    stream = read_feed_stream(spark, folder, files, _schema(spark, folder, files), max_files_per_trigger)
    run_to_end(start_global_ingest(stream, f"{state}/out", f"{state}/checkpoint"))
    return read_ingested(spark, f"{state}/out")


# ---- jobs over landed tables ------------------------------------------------

def _landed(root: str, name: str) -> tuple[str, str]:
    """Folder and files of a table for a stream, whether it landed as one file or as a folder of files.

    A file stream takes a plain path to be a folder, but a pattern for either.
    """
    return table_path(root, f"{{{name}}}"), "*"


def contribution_stream_fund_totals(spark: SparkSession, root: str) -> DataFrame:
    return stream_fund_totals(spark, *_landed(root, "contributions"))


def monthly_pledge_stream_totals(spark: SparkSession, root: str) -> DataFrame:
    return stream_monthly_totals(spark, *_landed(root, "contributions"))


def contribution_stream_distinct(spark: SparkSession, root: str) -> DataFrame:
    return stream_distinct(spark, *_landed(root, "contributions"))


def global_feed_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    return stream_global_ingest(spark, *_landed(root, "global_feed"))


# ---- plain SQL (DuckDB): the same results from the table read at once --------

CONTRIBUTION_STREAM_FUND_TOTALS_SQL = """
SELECT fund_id, fiscal_year, count(*) AS rows, CAST(coalesce(sum(pledge_amt), 0) AS DECIMAL(18,2)) AS pledged,
       CAST(coalesce(sum(paid_amt), 0) AS DECIMAL(18,2)) AS paid
FROM contributions WHERE fund_id IS NOT NULL AND fiscal_year IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_PLEDGE_STREAM_TOTALS_SQL = """
SELECT CAST(date_trunc('month', pledge_date) AS DATE) AS month_start, count(*) AS rows,
       CAST(coalesce(sum(pledge_amt), 0) AS DECIMAL(18,2)) AS pledged,
       CAST(coalesce(sum(paid_amt), 0) AS DECIMAL(18,2)) AS paid,
       count(*) FILTER (WHERE loaded_at > pledge_date + INTERVAL 90 DAY) AS late_rows
FROM contributions GROUP BY 1
"""

CONTRIBUTION_STREAM_DISTINCT_SQL = "SELECT DISTINCT * FROM contributions"
