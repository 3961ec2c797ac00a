"""The nested-XML parse equals a plain Python parse of every record."""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from collections import Counter
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from pooltrack.sources.tables import read_table
from pooltrack.sources.xml_feed import BLOCK_FIELDS, RECORD_FIELDS, parse_global_feed

NUMBER = re.compile(r"^[0-9]+(\.[0-9]+)?$")
INTEGER = re.compile(r"^[0-9]+(\.0+)?$")
DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
ISO = re.compile(r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?Z?$")
US = re.compile(r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$")


def typed(text, kind):
    if text is None or kind == "string":
        return text
    if kind in ("int", "bigint"):
        return int(Decimal(text)) if INTEGER.match(text) else None
    if kind == "money":
        return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP) if NUMBER.match(text) else None
    try:
        if DATE.match(text):
            return datetime.strptime(text, "%Y-%m-%d")
        m = ISO.match(text)
        if m:
            frac = (m.group(3) or ".0")[1:7].ljust(6, "0")
            return datetime.strptime(f"{m.group(1)} {m.group(2)}", "%Y-%m-%d %H:%M:%S").replace(microsecond=int(frac))
        m = US.match(text)
        if m:
            return datetime(int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None
    return None


def text_or_none(element):
    if element is None or element.text is None or element.text == "":
        return None
    return element.text


def parse_one(xml):
    root = ET.fromstring(xml)
    row = {}
    for name, (out, kind) in RECORD_FIELDS.items():
        row[out] = typed(text_or_none(root.find(name)), kind)
    for block, leaves in BLOCK_FIELDS.items():
        entries = root.findall(f"{block}/{block}")
        for leaf, (out, kind) in leaves.items():
            first = next((e.find(leaf) for e in entries if e.find(leaf) is not None), None)
            row[out] = typed(text_or_none(first), kind)
    zero = Decimal("0.00")
    row["outstanding_amount_usd"] = ((row["pledge_amount_usd"] or zero) - (row["received_amount_usd"] or zero)
                                     - (row["writeoff_amount_usd"] or zero))
    return row


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_parse_equals_python_parse(spark, folder, request):
    root = request.getfixturevalue(folder)
    feed = read_table(spark, root, "global_feed")
    expected = Counter()
    for r in feed.select("record_xml").collect():
        try:
            parsed = parse_one(r["record_xml"])
        except ET.ParseError:
            continue
        expected[tuple(sorted(parsed.items()))] += 1
    got = Counter(tuple(sorted(r.asDict().items())) for r in parse_global_feed(feed).collect())
    missing, extra = expected - got, got - expected
    assert not missing and not extra, (list(missing)[:2], list(extra)[:2])


def python_instalments(xml):
    root = ET.fromstring(xml)
    contribution_id = typed(text_or_none(root.find("ContributionId")), "bigint")
    donor = text_or_none(root.find("Donor"))
    kinds = BLOCK_FIELDS["donorreceived"]
    rows = []
    for n, block in enumerate(root.findall("donorreceived/donorreceived"), start=1):
        rows.append((contribution_id, donor, n,
                     *[typed(text_or_none(block.find(leaf)), kind) for leaf, (_, kind) in kinds.items()]))
    return rows


def python_raw_texts(xml):
    root = ET.fromstring(xml)
    raw = {out: text_or_none(root.find(name)) for name, (out, _) in RECORD_FIELDS.items()}
    for block, leaves in BLOCK_FIELDS.items():
        entries = root.findall(f"{block}/{block}")
        for leaf, (out, _) in leaves.items():
            raw[out] = text_or_none(next((e.find(leaf) for e in entries if e.find(leaf) is not None), None))
    return raw


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_instalments_equal_python_ledger(spark, folder, request):
    from pooltrack.sources.xml_feed import received_instalments
    feed = read_table(spark, request.getfixturevalue(folder), "global_feed")
    expected = Counter()
    for r in feed.select("record_xml").collect():
        try:
            expected.update(python_instalments(r["record_xml"]))
        except ET.ParseError:
            continue
    got = Counter(tuple(r) for r in received_instalments(feed).collect())
    assert got == expected


def test_parse_issues_equal_python_counts(spark, odd):
    from pooltrack.plans.global_fund import parse_issues
    from pooltrack.sources.xml_feed import field_kinds
    feed = read_table(spark, odd, "global_feed")
    kinds = {c: k for c, k in field_kinds().items() if k != "string"}
    present, bad = Counter(), Counter()
    for r in feed.select("record_xml").collect():
        try:
            raw = python_raw_texts(r["record_xml"])
        except ET.ParseError:
            continue
        for field, kind in kinds.items():
            if raw[field] is not None:
                present[field] += 1
                bad[field] += typed(raw[field], kind) is None
    got = {r["field"]: (r["present"], r["bad"]) for r in parse_issues(feed).collect()}
    assert got == {f: (present[f], bad[f]) for f in kinds}


def test_donor_year_summary_equals_python_sums(spark, odd):
    from pooltrack.plans.global_fund import global_donor_year_summary
    feed = read_table(spark, odd, "global_feed")
    sums = {}
    for r in feed.select("record_xml").collect():
        try:
            row = parse_one(r["record_xml"])
        except ET.ParseError:
            continue
        if row["donor"] is None or row["year"] is None:
            continue
        donor = re.sub(r"^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "", row["donor"])
        acc = sums.setdefault((donor, row["year"]), [0] + [Decimal("0.00")] * 5)
        acc[0] += 1
        for i, col in enumerate(("pledge_amount_usd", "commitment_amount_usd", "received_amount_usd",
                                 "writeoff_amount_usd", "outstanding_amount_usd"), start=1):
            acc[i] += row[col] or Decimal("0.00")
    got = {(r["donor"], r["year"]): [r["records"], r["pledged"], r["committed"], r["received"], r["writeoff"],
                                     r["outstanding"]] for r in global_donor_year_summary(spark, odd).collect()}
    assert got == sums


def test_validation_figures_equal_python_counts(spark, odd):
    from pooltrack.config import DEFAULT_CONFIG
    from pooltrack.plans.global_fund import global_feed_validation

    records, selected = 0, []
    for r in read_table(spark, odd, "global_feed").select("record_xml").collect():
        try:
            row = parse_one(r["record_xml"])
        except ET.ParseError:
            continue
        records += 1
        donor = re.sub(r"^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "", row["donor"]) if row["donor"] is not None else None
        if row["year"] == DEFAULT_CONFIG.year and donor == DEFAULT_CONFIG.global_donor:
            selected.append(row)
    alloc = [r for r in read_table(spark, odd, "allocations").collect() if r["allocation_year"] == DEFAULT_CONFIG.year]

    def total(rows, col):
        return str(sum((r[col] or Decimal("0.00")) for r in rows) or Decimal("0.00"))

    def distinct(col):
        return str(len({r[col] for r in alloc if r[col] is not None}))

    expected = [str(records), str(len(alloc)), str(len(selected)), DEFAULT_CONFIG.global_donor, str(DEFAULT_CONFIG.year),
                total(selected, "pledge_amount_usd"), total(selected, "commitment_amount_usd"),
                total(selected, "received_amount_usd"), total(selected, "outstanding_amount_usd"),
                distinct("country_name"), distinct("agency_name"), distinct("sector_name"),
                total(alloc, "amount_approved")]
    got = [r["value"] for r in global_feed_validation(spark, odd).orderBy("position").collect()]
    assert [Decimal(v) if v[0].isdigit() else v for v in got] == \
        [Decimal(v) if v[0].isdigit() else v for v in expected]
    # Money figures are plain text with two decimal places; counts have none.
    assert all(re.fullmatch(r"-?[0-9]+\.[0-9]{2}", got[i]) for i in (5, 6, 7, 8, 12))
    assert all(re.fullmatch(r"[0-9]+", got[i]) for i in (0, 1, 2, 4, 9, 10, 11))
