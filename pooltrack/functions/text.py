"""Text normalisation used to match names across feeds.

Java regular expressions differ from Python's by default: ``\\s`` is ASCII
only and ``.`` stops at any line terminator. The ``(?U)`` and ``(?d)`` flags
below restore Unicode white space and newline-only ``.``, and the explicit
``\\x1c-\\x1f`` range covers the separators Python also treats as space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (tab, newline, no-break space, ...).
STRIP_PATTERN = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"
# A parenthesised qualifier and the white space before it, e.g. " (North)".
QUALIFIER_PATTERN = r"(?Ud)\s*\(.*?\)"
# Characters that may not appear in a slice label.
LABEL_FORBIDDEN = r"[\[\]:*?/\\]"
# Inner runs of white space.
INNER_SPACE_PATTERN = r"(?U)[\s\x1c-\x1f]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Cast to string and strip leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c).cast("string"), STRIP_PATTERN, "")


def country_key(c: Column | str) -> Column:
    """Country key of a fund name before alias lookup.

    NULL becomes ``''``; the name is stripped, every ``(...)`` with the
    white space before it is removed, and the result is stripped again.
    ``'A (x) B'`` becomes ``'A B'``; an unclosed ``'('`` is kept.
    """
    stripped = strip_text(F.coalesce(_col(c).cast("string"), F.lit("")))
    return strip_text(F.regexp_replace(stripped, QUALIFIER_PATTERN, ""))


def fund_prefix_key(c: Column | str) -> Column:
    """Summary-rule country key: the text before the first ``'('``, stripped.

    ``'A (x) B'`` becomes ``'A'``. NULL stays NULL.
    """
    return strip_text(F.substring_index(_col(c), "(", 1))


def map_key(c: Column | str) -> Column:
    """Map-spelling key: removes every ``(...)`` and the white space before it,
    without stripping the result."""
    return F.regexp_replace(_col(c), QUALIFIER_PATTERN, "")


def safe_label(c: Column | str, prefix: str, width: int = 31, sanitize: bool = True) -> Column:
    """Slice label: prefix + value, forbidden characters removed, cut to ``width``."""
    text = F.concat(F.lit(prefix), _col(c).cast("string"))
    if sanitize:
        text = F.regexp_replace(text, LABEL_FORBIDDEN, "")
    return F.substring(text, 1, width)


def matches_any(c: Column | str, pattern: str) -> Column:
    """Case-sensitive regex search; NULL counts as no match."""
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def flag_glyph(c: Column | str, yes: str = "✓", no: str = "") -> Column:
    """Boolean to a display glyph. NULL shows as ``no``."""
    return F.when(_col(c), F.lit(yes)).otherwise(F.lit(no))


def dollars_text(c: Column | str, minus_first: bool = False) -> Column:
    """``$`` and whole dollars with comma separators, rounded half to even.
    A negative amount reads ``$-1,234``, or ``-$1,234`` with ``minus_first``."""
    whole = F.bround(_col(c), 0)
    if minus_first:
        return F.concat(F.when(whole < 0, F.lit("-$")).otherwise(F.lit("$")), F.format_number(F.abs(whole), 0))
    return F.concat(F.lit("$"), F.format_number(whole, 0))


def count_text(c: Column | str) -> Column:
    """A whole number with comma separators."""
    return F.format_number(_col(c), 0)


def percent_text(c: Column | str) -> Column:
    """A ratio as whole percent, rounded half to even: ``87%``."""
    return F.concat(F.bround(_col(c) * 100, 0).cast("bigint").cast("string"), F.lit("%"))


def millions_text(c: Column | str) -> Column:
    """Amount in whole millions as ``$150M``, rounded half to even."""
    millions = F.bround(_col(c).cast("decimal(38,6)") / F.lit(1000000), 0).cast("decimal(38,0)")
    return F.concat(F.lit("$"), millions.cast("string"), F.lit("M"))


def run_stamp(ts: Column | str, style: str = "datetime") -> Column:
    """Run time as ``yyyy-MM-dd HH:mm:ss`` or as ``MMMM dd, yyyy``."""
    fmt = "yyyy-MM-dd HH:mm:ss" if style == "datetime" else "MMMM dd, yyyy"
    return F.date_format(_col(ts), fmt)


def normalize_org_name(c: Column | str) -> Column:
    """Organisation name folded for variant detection: stripped, inner white
    space collapsed to one space, lower-cased."""
    return F.lower(F.regexp_replace(strip_text(c), INNER_SPACE_PATTERN, " "))
