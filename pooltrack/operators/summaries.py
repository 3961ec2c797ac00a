"""Grouped money summaries. Every sum is decimal, skips NULLs and is 0 on
no input; counts follow the record-code convention (non-NULL codes)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pooltrack.functions.parse import dsum


def sorted_name_list(c: str, sep: str = "; ") -> Column:
    """Distinct names in code-point order, joined."""
    return F.array_join(F.array_sort(F.collect_set(c)), sep)


def fund_summary(selected: DataFrame, keys: Sequence[str], pledge: str = "pledge_amt",
                 paid: str = "paid_amt", code: str = "contribution_code") -> DataFrame:
    """Pledged, paid and records per key set; rows with a NULL key are left out."""
    return (selected.where(_all_present(keys)).groupBy(*keys)
            .agg(dsum(pledge).alias("pledged"), dsum(paid).alias("paid"),
                 F.count(code).alias("records")))


def resum(df: DataFrame, keys: Sequence[str], measures: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """Re-aggregate partial sums to a coarser grain."""
    aggs = [(F.coalesce(F.sum(m), F.lit(0)).cast(df.schema[m].dataType)).alias(m) for m in measures]
    return df.groupBy(*keys).agg(*aggs, *extra)


def project_totals(projects: DataFrame, keys: Sequence[str], code: str = "project_code",
                   budget: str = "budget") -> DataFrame:
    """Project count (non-NULL codes) and budget per key set."""
    return projects.groupBy(*keys).agg(F.count(code).alias("projects"), dsum(budget).alias("budget"))


def allocation_summary(allocations: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Allocation count and approved amount per dimension set (NULL keys dropped)."""
    return (allocations.where(_all_present(dims)).groupBy(*dims)
            .agg(F.count("project_id").alias("project_count"),
                 dsum("amount_approved").alias("total_approved")))


def fill_zero(df: DataFrame, measures: dict[str, str]) -> DataFrame:
    """Set missing measures to 0 after an outer join, keeping their types."""
    return df.withColumns({m: F.coalesce(F.col(m), F.lit(0)).cast(t) for m, t in measures.items()})


def _all_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond

