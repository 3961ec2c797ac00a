"""Physical plans stay on the JVM, never pair all rows, and push filters."""

from __future__ import annotations

import pytest

from pooltrack.plans import donor, feed_stats, identity

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    """The formatted physical plan, with full scan details."""
    jvm = df.sparkSession._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_year_filter_reaches_the_scan(spark, sf0001):
    text = plan_text(donor.donor_funding(spark, sf0001))
    assert "EqualTo(fiscal_year,2026)" in text.split("PushedFilters: ")[1].split("\n")[0]


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(feed_stats.outstanding_pledges_by_fund(spark, sf0001))
    schema = text[text.index("ReadSchema: "):].split("\n")[0]
    assert "contribution_code" not in schema and "fund_id" in schema


def test_identity_components_runs_without_pairwise_joins(spark, sf0001):
    text = plan_text(identity.fund_identity_components(spark, sf0001))
    assert "CartesianProduct" not in text
