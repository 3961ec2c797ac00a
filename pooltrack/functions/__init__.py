"""Column-in, Column-out helpers. All are built-in Spark expressions, so
they stay inside whole-stage code generation."""

from pooltrack.functions.text import (
    strip_text, country_key, fund_prefix_key, map_key, safe_label, matches_any,
    flag_glyph, dollars_text, count_text, percent_text, millions_text, run_stamp, normalize_org_name,
)
from pooltrack.functions.parse import (
    parse_decimal, parse_int, parse_bigint, parse_timestamp, money, dsum, nonneg_ratio,
)

__all__ = [
    "strip_text", "country_key", "fund_prefix_key", "map_key", "safe_label", "matches_any",
    "flag_glyph", "dollars_text", "count_text", "percent_text", "millions_text", "run_stamp", "normalize_org_name",
    "parse_decimal", "parse_int", "parse_bigint", "parse_timestamp", "money", "dsum",
    "nonneg_ratio",
]
