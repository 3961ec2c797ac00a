"""Approximate statistics stay within their stated error of exact answers."""

from __future__ import annotations

import math

import pytest

from pyspark.sql import functions as F

from pooltrack.functions.text import strip_text
from pooltrack.plans import sketches
from pooltrack.sources.tables import read_table


def within(estimate, exact):
    return abs(estimate - exact) <= (1 if exact < 20 else 0.05 * exact)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_donors(spark, folder, request):
    sf001 = request.getfixturevalue(folder)
    c = read_table(spark, sf001, "contributions")
    exact = {(r[0], r[1]): r[2] for r in c.where(F.col("fund_id").isNotNull() & F.col("fiscal_year").isNotNull())
             .groupBy("fund_id", "fiscal_year").agg(F.countDistinct(strip_text("donor_name"))).collect()}
    got = sketches.approx_distinct_donors_per_fund(spark, sf001).collect()
    assert len(got) == len(exact)
    assert all(within(r["donors"], exact[(r["fund_id"], r["fiscal_year"])]) for r in got)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_orgs_per_country(spark, folder, request):
    sf001 = request.getfixturevalue(folder)
    from pooltrack.sources.dimensions import with_country
    p = read_table(spark, sf001, "projects")
    exact_rows = (with_country(p, "fund_name", read_table(spark, sf001, "name_aliases"))
                  .groupBy("country", "allocation_year").agg(F.countDistinct("org_name").alias("n")).collect())
    exact = {(r["country"], r["allocation_year"]): r["n"] for r in exact_rows}
    got = sketches.approx_distinct_orgs_per_country_year(spark, sf001).collect()
    assert len(got) == len(exact)
    assert all(within(r["orgs"], exact[(r["country"], r["allocation_year"])]) for r in got)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_budget_quantile_ranks(spark, folder, request):
    sf001 = request.getfixturevalue(folder)
    p = read_table(spark, sf001, "projects").where(F.col("fund_id").isNotNull() & F.col("budget").isNotNull())
    values = {}
    for r in p.select("fund_id", F.col("budget").cast("double").alias("b")).collect():
        values.setdefault(r["fund_id"], []).append(r["b"])
    for r in sketches.approx_budget_quantiles_per_fund(spark, sf001).collect():
        xs = sorted(values[r["fund_id"]])
        n = len(xs)
        assert r["budgeted"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks and any(abs(k - target) <= slack for k in ranks)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_frequent_orgs(spark, folder, request):
    sf001 = request.getfixturevalue(folder)
    p = read_table(spark, sf001, "projects").where(F.col("org_name").isNotNull())
    counts = {r[0]: r[1] for r in p.groupBy("org_name").count().collect()}
    n = sum(counts.values())
    got = {r["org_name"]: r["est_rows"] for r in sketches.frequent_implementing_orgs(spark, sf001).collect()}
    assert {k for k, v in counts.items() if v >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.009 * n and counts[k] - 0.001 * n <= v <= counts[k] for k, v in got.items())
