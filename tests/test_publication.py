"""Published reports are replaced whole, and every table shows the same feeds."""

from __future__ import annotations

from decimal import Decimal

import pytest

from pooltrack.plans import donor, publication
from pooltrack.sources.bundle import read_bundle_table
from pooltrack.sources.tables import read_table


def test_a_run_that_stops_leaves_the_published_report(spark, sf0001, scratch, monkeypatch):
    contributions = read_table(spark, sf0001, "contributions")
    publication.publish_funding_report(spark, contributions.where("year(loaded_at) < 2026"), scratch)
    before = read_bundle_table(spark, scratch, "funding").collect()

    def stops(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(publication, "report_changes", stops)
        publication.publish_funding_report(spark, contributions, scratch)
    assert read_bundle_table(spark, scratch, "funding").collect() == before
    publication.publish_funding_report(spark, contributions, scratch)
    after = {tuple(r) for r in read_bundle_table(spark, scratch, "funding").collect()}
    assert after == {tuple(r) for r in publication.funding_report(contributions).collect()} != {tuple(r) for r in before}


def test_changes_name_new_dropped_and_changed_funds(spark):
    table = lambda *rows: spark.createDataFrame([(f, Decimal(a), Decimal(b)) for f, a, b in rows], "fund_id bigint, pledged decimal(18,2), paid decimal(18,2)")
    found = publication.report_changes(table((1, 5, 1), (2, 5, 1), (3, 5, 1)), table((1, 5, 1), (2, 5, 2), (4, 0, 0)))
    assert {r.fund_id: r.change for r in found.collect()} == {1: "unchanged", 2: "changed", 3: "dropped", 4: "new"}
