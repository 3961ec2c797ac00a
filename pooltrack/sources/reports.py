"""Report exports: small, ordered result tables written as one headed CSV.

A report is tens of rows, so it is sorted and written by a single task;
``coalesce(1)`` concatenates the sorted partitions in order, which keeps
the stated row order in the file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession


def write_report_csv(df: DataFrame, path: str, order: Sequence[Column | str] = ()) -> None:
    """Write ``df`` as one CSV file with a header row, sorted by ``order``
    when given, else in the order ``df`` is already sorted in."""
    ordered = df.orderBy(*order) if order else df
    (ordered.coalesce(1).write.mode("errorifexists")
     .option("header", "true").option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """A report written by :func:`write_report_csv`, all columns as text."""
    return (spark.read.option("header", "true").option("quote", '"').option("escape", '"')
            .option("multiLine", "true").csv(path))
