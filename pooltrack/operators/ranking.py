"""Top-k and per-group ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-k plus a merge of k
    rows per partition, so the whole input is never sorted; the rank window
    then runs over at most ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_within(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
                rank_col: str = "rank") -> DataFrame:
    """Competition rank (1 + rows strictly ahead) within each partition."""
    return df.withColumn(rank_col, F.rank().over(Window.partitionBy(*partition).orderBy(*order)).cast("int"))
