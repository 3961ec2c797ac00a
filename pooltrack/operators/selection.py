"""Row selection: a donor's year, label exclusion, key slices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pooltrack.functions.text import strip_text


def select_donor_year(df: DataFrame, donor: str, year: int, year_col: str = "fiscal_year",
                      donor_col: str = "donor_name", strip: bool = True) -> DataFrame:
    """Rows of one donor and year. The year predicate reaches the Parquet
    scan; the donor is compared after stripping, case-sensitive."""
    name = strip_text(donor_col) if strip else F.col(donor_col)
    return df.where((F.col(year_col) == year) & (name == donor))


def select_donor_years(df: DataFrame, donor: str, years: Sequence[int], year_col: str = "fiscal_year",
                       donor_col: str = "donor_name") -> DataFrame:
    """Rows of one donor over several years (IN-list pushed to the scan)."""
    return df.where(F.col(year_col).isin(list(years)) & (strip_text(donor_col) == donor))


def exclude_labels(df: DataFrame, col: str, labels: Sequence[str]) -> DataFrame:
    """Drop rows labelled with any of ``labels``; NULL labels are kept."""
    return df.where(F.col(col).isNull() | ~F.col(col).isin(list(labels)))


def slice_by_key(df: DataFrame, col: str, value, year: int | None = None,
                 year_col: str = "allocation_year") -> DataFrame:
    """Rows whose ``col`` equals ``value``, of one year if given. On a table
    partitioned by ``col``, only that partition is read."""
    cond = F.col(col) == value
    if year is not None:
        cond = cond & (F.col(year_col) == year)
    return df.where(cond)


def present_keys(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-NULL values of ``col`` (for semi-joins; never collected)."""
    return df.where(F.col(col).isNotNull()).select(col).distinct()
