"""Display tables and the country workbook: texts, marks, notes and slices."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pooltrack.functions.text import count_text, dollars_text, percent_text
from pooltrack.plans import  donor, workbook
from pooltrack.sources.bundle import read_bundle_table
from tests.sqlcheck import assert_same_rows


@pytest.mark.parametrize("amount, text", [("1234.50", "$1,234"), ("1235.50", "$1,236"), ("-1234.00", "-$1,234"), ("-0.50", "$0"), (None, None)])
def test_dollars_read_minus_first(spark, amount, text):
    row = spark.createDataFrame([(amount and Decimal(amount),)], "a decimal(18,2)")
    assert row.select(dollars_text("a", minus_first=True)).first()[0] == text


def test_counts_and_shares(spark):
    row = spark.createDataFrame([(1234567, 0.125), (0, 0.875), (None, None)], "n bigint, r double").select(count_text("n"), percent_text("r"))
    assert [tuple(r) for r in row.collect()] == [("1,234,567", "12%"), ("0", "88%"), (None, None)]


def money(value) -> str | None:
    return value if value is None else f"{'-' if round(value) < 0 else ''}${abs(round(value)):,}"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_workbook_holds_what_plain_sql_counts(spark, folder, request, scratch):
    root = request.getfixturevalue(folder)
    assert_same_rows(workbook.country_crosswalk_workbook(spark, root, scratch), root, workbook.COUNTRY_WORKBOOK_SQL)


def test_each_slice_is_read_by_its_label_and_lists_are_arguments(spark, sf001, scratch):
    lists = [("Framework Memorandum", date(2026, 1, 5), ["Nowhereland", "Elsewhere (East)"])]
    found = workbook.country_crosswalk_workbook(spark, sf001, scratch, lists=lists).collect()
    slices = [row for row in found if row.fund_id is not None]
    assert slices and [row.fund_id for row in slices] == sorted(row.fund_id for row in slices)
    for row in slices[:4]:
        rows = read_bundle_table(spark, f"{scratch}/country_workbook", row.table_name)
        assert {r.fund_id for r in rows.collect()} == {row.fund_id} and rows.count() == row.rows
    table = read_bundle_table(spark, f"{scratch}/country_workbook", "country_crosswalk")
    listed = {r.country: r.list_2 for r in table.where(F.col("list_1")).collect()}
    assert listed == {"Nowhereland": False, "Elsewhere": False}
    assert "country" in read_bundle_table(spark, f"{scratch}/country_workbook", "projects").columns
