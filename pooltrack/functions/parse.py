"""Strict parsing of feed text into typed values, and money arithmetic.

Parsing never raises under ANSI mode: values are validated by pattern and
converted with ``try_cast``; anything else becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Decimal digits with an optional '.' fraction.
NUMBER_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"
# Digits with an optional all-zero fraction, such as '2026.0'.
INTEGER_PATTERN = r"^[0-9]+(\.0+)?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?\z"
US_DATE_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str, dtype: str = MONEY) -> Column:
    text = _col(c)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(dtype))


def _parse_integral(c: Column | str, dtype: str) -> Column:
    text = _col(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("decimal(38,0)").try_cast(dtype))


def parse_int(c: Column | str) -> Column:
    return _parse_integral(c, "int")


def parse_bigint(c: Column | str) -> Column:
    return _parse_integral(c, "bigint")


def parse_timestamp(c: Column | str) -> Column:
    """ISO date, ISO date-time (optional fraction, trailing ``Z`` ignored) or
    ``MM/dd/yyyy``; the wall-clock time is kept as written."""
    text = _col(c)
    iso = F.regexp_replace(text, "Z$", "")
    us = F.regexp_replace(text, US_DATE_PATTERN, "$3-$1-$2")
    return (
        F.when(text.rlike(DATE_PATTERN) | text.rlike(ISO_TS_PATTERN), iso.try_cast("timestamp_ntz"))
        .when(text.rlike(US_DATE_PATTERN), us.try_cast("timestamp_ntz"))
    )


def money(c: Column | str) -> Column:
    return _col(c).cast(MONEY)


def dsum(c: Column | str) -> Column:
    """Sum of money, nulls skipped, 0 when there is nothing to add."""
    return F.coalesce(F.sum(_col(c)), F.lit(0)).cast(MONEY)


def nonneg_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
