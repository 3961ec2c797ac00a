"""The latest-version store gives one answer however batches are grouped."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pooltrack.plans.landing import month_batch
from pooltrack.sources import store
from pooltrack.sources.store import applied_batches, apply_batches, read_store
from pooltrack.sources.tables import read_table
from tests.sqlcheck import bag


def test_batches_one_by_one_equal_all_at_once(spark, odd, scratch):
    c = read_table(spark, odd, "contributions")
    at_once = os.path.join(scratch, "at_once")
    apply_batches(spark, at_once, c, month_batch())
    expected = bag(read_store(spark, at_once, c).collect())

    quarters = sorted(r[0] for r in c.select((F.year("loaded_at") * 10 + F.quarter("loaded_at")).alias("q"))
                      .distinct().collect())
    stepwise = os.path.join(scratch, "stepwise")
    for q in quarters:
        rows = c.where(F.year("loaded_at") * 10 + F.quarter("loaded_at") == q)
        apply_batches(spark, stepwise, rows, F.lit(q))
    # Applying a batch again changes nothing.
    assert apply_batches(spark, stepwise, c.where(F.year("loaded_at") * 10 + F.quarter("loaded_at") == quarters[-1]), F.lit(quarters[-1])) == []
    assert bag(read_store(spark, stepwise, c).collect()) == expected


def test_rerun_resumes_after_applied_batches(spark, odd, scratch):
    c = read_table(spark, odd, "contributions")
    first = apply_batches(spark, scratch, c.where(F.col("loaded_at") < "2024-01-01"), month_batch())
    second = apply_batches(spark, scratch, c, month_batch())
    assert first and not set(first) & set(second)
    assert applied_batches(spark, scratch) == sorted(first + second)
    keyed = c.where(F.col("contribution_code").isNotNull())
    assert read_store(spark, scratch, c).count() == keyed.select("contribution_code").distinct().count()


def version(code: str, paid: int, landed: str) -> tuple:
    return code, paid, landed


def test_a_run_that_stops_midway_leaves_the_store_as_it_was(spark, odd, scratch, monkeypatch):
    c = read_table(spark, odd, "contributions")
    apply_batches(spark, scratch, c.where(F.col("loaded_at") < "2024-01-01"), month_batch())
    before = bag(read_store(spark, scratch, c).collect())

    def stops(rows):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(store, "latest_per_key", stops)
        apply_batches(spark, scratch, c, month_batch())
    assert bag(read_store(spark, scratch, c).collect()) == before


def test_rows_landing_late_in_a_known_month_are_kept(spark, scratch):
    # Made-up records: A is updated and B appears within a month already applied; C belongs to an older one.
    schema = "contribution_code string, paid_amt int, loaded_at string"
    table = lambda *rows: spark.createDataFrame(rows, schema).withColumn("loaded_at", F.to_timestamp_ntz("loaded_at"))
    a1, a2 = version("A", 1, "2026-03-02 00:00:00"), version("A", 2, "2026-03-20 00:00:00")
    b, c = version("B", 3, "2026-03-25 00:00:00"), version("C", 4, "2026-01-05 00:00:00")
    now = lambda: {r.contribution_code: r.paid_amt for r in read_store(spark, scratch, table(a1)).collect()}

    assert apply_batches(spark, scratch, table(a1), month_batch()) == [202603]
    assert apply_batches(spark, scratch, table(a1), month_batch()) == []
    assert apply_batches(spark, scratch, table(a1, a2, b), month_batch()) == [202603]
    assert now() == {"A": 2, "B": 3}
    assert apply_batches(spark, scratch, table(c), month_batch()) == [202601]
    assert now() == {"A": 2, "B": 3, "C": 4}
    # Rows that arrive without the month's earlier ones replace nothing.
    apply_batches(spark, scratch, table(version("D", 5, "2026-03-30 00:00:00")), month_batch())
    assert now() == {"A": 2, "B": 3, "C": 4, "D": 5}
