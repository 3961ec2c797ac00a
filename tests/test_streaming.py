"""Streaming jobs: the final tables equal batch answers over the same rows,
whatever the batch sizes, and a restart neither loses nor repeats rows."""

from __future__ import annotations

import os
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from pooltrack.streaming import jobs
from pooltrack.streaming.feeds import INGEST_COLUMNS, fund_year_totals, monthly_pledge_totals
from pooltrack.sources.tables import read_table
from pooltrack.sources.xml_feed import parse_global_feed
from tests.sqlcheck import bag


def land_in_parts(df, folder, parts, order):
    """Write ``df`` as ``parts`` files, in ``order``, as a feed lands."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    paths = []
    for part in range(1, parts + 1):
        path = os.path.join(folder, f"part-{part:03d}")
        ranked.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def move_files(src_dir, dst_dir, prefix):
    os.makedirs(dst_dir, exist_ok=True)
    for name in os.listdir(src_dir):
        if name.endswith(".parquet"):
            os.link(os.path.join(src_dir, name), os.path.join(dst_dir, f"{prefix}-{name}"))


def test_fund_and_month_totals_survive_a_restart(spark, sf0001, scratch):
    c = read_table(spark, sf0001, "contributions")
    parts = land_in_parts(c, os.path.join(scratch, "landed"), 4, ["loaded_at", "contribution_code"])
    feed = os.path.join(scratch, "feed")
    state_f, state_m = os.path.join(scratch, "state_f"), os.path.join(scratch, "state_m")
    for i, part in enumerate(parts[:2]):
        move_files(part, feed, f"p{i}")
    jobs.stream_fund_totals(spark, feed, state=state_f, max_files_per_trigger=1)
    jobs.stream_monthly_totals(spark, feed, state=state_m, max_files_per_trigger=1)
    for i, part in enumerate(parts[2:], start=2):
        move_files(part, feed, f"p{i}")
    funds = jobs.stream_fund_totals(spark, feed, state=state_f, max_files_per_trigger=1)
    months = jobs.stream_monthly_totals(spark, feed, state=state_m)
    assert bag(funds.collect()) == bag(fund_year_totals(c).collect())
    assert bag(months.collect()) == bag(monthly_pledge_totals(c).collect())


def test_distinct_rows_pass_once_across_a_restart(spark, sf0001, scratch):
    c = read_table(spark, sf0001, "contributions")
    doubled = c.unionByName(c)
    parts = land_in_parts(doubled, os.path.join(scratch, "landed"), 3, ["contribution_code"])
    feed, state = os.path.join(scratch, "feed"), os.path.join(scratch, "state")
    move_files(parts[0], feed, "p0")
    jobs.stream_distinct(spark, feed, state=state)
    for i, part in enumerate(parts[1:], start=1):
        move_files(part, feed, f"p{i}")
    out = jobs.stream_distinct(spark, feed, state=state, max_files_per_trigger=1)
    assert bag(out.collect()) == bag(c.distinct().collect())


def test_global_ingest_keeps_repeats_without_duplicating(spark, sf0001, scratch):
    g = read_table(spark, sf0001, "global_feed")
    parts = land_in_parts(g, os.path.join(scratch, "landed"), 3, ["fetched_at", "record_xml"])
    feed, state = os.path.join(scratch, "feed"), os.path.join(scratch, "state")
    move_files(parts[0], feed, "p0")
    jobs.stream_global_ingest(spark, feed, state=state)
    jobs.stream_global_ingest(spark, feed, state=state)
    for i, part in enumerate(parts[1:], start=1):
        move_files(part, feed, f"p{i}")
    out = jobs.stream_global_ingest(spark, feed, state=state, max_files_per_trigger=1)
    assert bag(out.collect()) == bag(parse_global_feed(g, keep=("feed_year", "fetched_at")).select(*INGEST_COLUMNS).collect())


def land_contributions(spark, root):
    """Made-up contributions, landed as a folder of several files; one row repeats."""
    schema = ("contribution_code string, fund_id bigint, fiscal_year int, pledge_amt decimal(18,2), paid_amt decimal(18,2), "
              "pledge_date timestamp_ntz, loaded_at timestamp_ntz")
    rows = [("A", 1, 2024, Decimal(10), Decimal(5), datetime(2024, 3, 4), datetime(2024, 3, 5)),
            ("B", 1, 2024, Decimal(7), None, datetime(2024, 3, 9), datetime(2024, 9, 1))]
    spark.createDataFrame([*rows, rows[0]], schema).repartition(3).write.parquet(os.path.join(root, "contributions.parquet"))


def test_distinct_rows_of_a_table_landed_as_a_folder(spark, scratch):
    land_contributions(spark, scratch)
    assert sorted(r.contribution_code for r in jobs.contribution_stream_distinct(spark, scratch).collect()) == ["A", "B"]


def test_fund_totals_of_a_table_landed_as_a_folder(spark, scratch):
    land_contributions(spark, scratch)
    assert [tuple(r) for r in jobs.contribution_stream_fund_totals(spark, scratch).collect()] == [(1, 2024, 3, 27, 10)]


def test_ingest_of_a_feed_landed_as_a_folder(spark, scratch):
    rows = [(2024, datetime(2024, 1, day), f"<DonorContribution><ContributionId>{day}</ContributionId></DonorContribution>") for day in (1, 2, 3)]
    feed = spark.createDataFrame(rows, "feed_year int, fetched_at timestamp_ntz, record_xml string")
    feed.repartition(3).write.parquet(os.path.join(scratch, "global_feed.parquet"))
    assert sorted(r.contribution_id for r in jobs.global_feed_stream_ingest(spark, scratch).collect()) == [1, 2, 3]


def test_monthly_totals_of_a_table_landed_as_a_folder(spark, scratch):
    land_contributions(spark, scratch)
    assert [tuple(r) for r in jobs.monthly_pledge_stream_totals(spark, scratch).collect()] == [(date(2024, 3, 1), 3, 27, 10, 1)]
