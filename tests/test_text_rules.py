"""Name normalisation, labels, parsing and display rules on hand-made values."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from pooltrack.functions.parse import parse_bigint, parse_decimal, parse_int, parse_timestamp
from pooltrack.functions.text import (
    country_key, dollars_text, fund_prefix_key, map_key, matches_any, millions_text, normalize_org_name,
    safe_label, strip_text,
)


def one(spark, value, fn, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(fn(F.col("v")).alias("r")).first()["r"]


def test_strip_removes_unicode_white_space_only_at_the_ends(spark):
    assert one(spark, "\t  Arvenia \n", strip_text) == "Arvenia"
    assert one(spark, " Two  words ", strip_text) == "Two  words"
    assert one(spark, "\x1fX\x1c", strip_text) == "X"
    assert one(spark, None, strip_text) is None


def test_country_key_removes_every_qualifier(spark):
    assert one(spark, " Velmarra (North) ", country_key) == "Velmarra"
    assert one(spark, "A (x) B", country_key) == "A B"
    assert one(spark, "A (open", country_key) == "A (open"
    assert one(spark, None, country_key) == ""
    # '.' does not cross a newline, so a qualifier split over two lines stays.
    assert one(spark, "X (a\nb)", country_key) == "X (a\nb)"


def test_fund_prefix_key_keeps_text_before_first_parenthesis(spark):
    assert one(spark, "A (x) B", fund_prefix_key) == "A"
    assert one(spark, "Ostrana RhPF (West) ", fund_prefix_key) == "Ostrana RhPF"
    assert one(spark, None, fund_prefix_key) is None


def test_map_key_does_not_strip(spark):
    assert one(spark, " Ostrana (Cross-border)", map_key) == " Ostrana"


def test_safe_label_drops_forbidden_characters_and_cuts(spark):
    label = one(spark, "a[b]c:d*e?f/g\\h" + "x" * 40, lambda c: safe_label(c, "CBPF_"))
    assert label.startswith("CBPF_abcdefgh") and len(label) == 31
    assert one(spark, "a/b", lambda c: safe_label(c, "CBPF_", sanitize=False)) == "CBPF_a/b"


def test_regional_pattern_is_case_sensitive_and_null_is_false(spark):
    pattern = "RhPF|ESAHF|AP-RHPF"
    assert one(spark, "West RhPF", lambda c: matches_any(c, pattern)) is True
    assert one(spark, "West RHPF", lambda c: matches_any(c, pattern)) is False
    assert one(spark, None, lambda c: matches_any(c, pattern)) is False


def test_numbers_parse_strictly(spark):
    assert one(spark, "2026.0", parse_int) == 2026
    assert one(spark, "2026.5", parse_int) is None
    assert one(spark, "9007199254740993", parse_bigint) == 9007199254740993
    assert one(spark, "12.50", parse_decimal) == Decimal("12.50")
    for junk in ("n/a", "12,50", "", " 12", "-3"):
        assert one(spark, junk, parse_decimal) is None


def test_timestamps_accept_the_declared_formats(spark):
    assert one(spark, "2026-03-04", parse_timestamp) == datetime(2026, 3, 4)
    assert one(spark, "2026-03-04T05:06:07", parse_timestamp) == datetime(2026, 3, 4, 5, 6, 7)
    assert one(spark, "2026-03-04T05:06:07.123Z", parse_timestamp) == datetime(2026, 3, 4, 5, 6, 7, 123000)
    assert one(spark, "03/04/2026", parse_timestamp) == datetime(2026, 3, 4)
    assert one(spark, "not available", parse_timestamp) is None
    assert one(spark, "2026-13-40", parse_timestamp) is None


def test_money_text_rounds_half_to_even(spark):
    assert one(spark, Decimal("2.50"), dollars_text, "decimal(18,2)") == "$2"
    assert one(spark, Decimal("3.50"), dollars_text, "decimal(18,2)") == "$4"
    assert one(spark, Decimal("1234567.49"), dollars_text, "decimal(18,2)") == "$1,234,567"
    assert one(spark, Decimal("2500000.00"), millions_text, "decimal(18,2)") == "$2M"
    assert one(spark, Decimal("3500000.00"), millions_text, "decimal(18,2)") == "$4M"


def test_org_names_fold_white_space_and_case(spark):
    assert one(spark, " Relief  Works\tINTL ", normalize_org_name) == "relief works intl"
