"""Report layouts and invariants on the regular test tables."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from pooltrack.config import DEFAULT_CONFIG
from pooltrack.plans import crosswalk, donor, feed_stats, forecast, global_fund, quality
from pooltrack.sources.bundle import read_bundle_table, write_bundle
from pooltrack.sources.tables import read_table


def test_paid_ratio_on_no_selected_rows_is_a_zero_total(spark, sf0001):
    empty = read_table(spark, sf0001, "contributions").limit(0)
    rows = donor.paid_ratio(empty).collect()
    assert [(r["fund_name"], r["pledged"], r["paid"], r["records"], r["paid_ratio"]) for r in rows] == [
        ("TOTAL", Decimal("0.00"), Decimal("0.00"), 0, None)]


def test_paid_ratio_total_is_last_and_sums_the_rows(spark, sf001):
    rows = donor.paid_ratio_table(spark, sf001).collect()
    body, total = rows[:-1], rows[-1]
    assert total["fund_name"] == "TOTAL"
    assert total["paid"] == sum(r["paid"] for r in body)
    assert [r["paid"] for r in body] == sorted((r["paid"] for r in body), reverse=True)


def test_crosswalk_by_name_layout(spark, sf001):
    rows = crosswalk.country_crosswalk_by_name(spark, sf001).collect()
    body, total = rows[:-1], rows[-1]
    assert total["country"] == "TOTAL" and len({r["country"] for r in body}) == len(body)
    assert total["list_2"] == f"{sum(r['list_2'] == '✓' for r in body)} countries"
    assert total["present"] == f"{sum(r['present'] == '✓' for r in body)} funds"
    assert total["budget"] == sum(r["budget"] for r in body)
    keys = [(r["present"] != "✓", -r["paid"], r["country"]) for r in body]
    assert keys == sorted(keys)
    regional = [r for r in body if any(m in r["fund_names"] for m in ("RhPF", "ESAHF", "AP-RHPF"))]
    assert all(r["notes"] == "Regional pooled fund." for r in regional)


def test_crosswalk_by_id_leaves_unannounced_flags_null(spark, sf001):
    rows = crosswalk.country_crosswalk_by_id(spark, sf001).collect()
    unannounced = [r for r in rows if r["list_1"] is None]
    assert unannounced and all(r["list_2"] is None and r["records"] > 0 for r in unannounced)


def test_duplicating_contributions_never_changes_project_measures(spark, sf001):
    c, p, a, n = (read_table(spark, sf001, t) for t in ("contributions", "projects", "announcements", "name_aliases"))
    once = {r["country"]: (r["projects"], r["budget"]) for r in crosswalk.crosswalk_by_id(c, p, a, n).collect()}
    twice = {r["country"]: (r["projects"], r["budget"])
             for r in crosswalk.crosswalk_by_id(c.unionByName(c), p, a, n).collect()}
    assert once == twice


def test_top_orgs_are_ranked_without_gaps(spark, sf001):
    rows = donor.top_implementing_orgs(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= DEFAULT_CONFIG.top_k


def test_fund_slices_partition_by_label(spark, sf001, scratch):
    rows = donor.fund_project_slices_by_id(spark, sf001, out_dir=scratch)
    labels = rows.groupBy("slice_label").agg(F.countDistinct("fund_id").alias("ids")).collect()
    assert labels and all(r["ids"] == 1 for r in labels)
    assert all(len(r["slice_label"]) <= 31 + 1 + 20 for r in labels)


def test_bundle_reads_the_latest_completed_run(spark, scratch):
    first = [("a", spark.range(3)), ("b", spark.range(5))]
    write_bundle(spark, first, scratch)
    write_bundle(spark, [("a", spark.range(7))], scratch)
    assert read_bundle_table(spark, scratch, "a").count() == 7
    try:
        read_bundle_table(spark, scratch, "b")
        raise AssertionError("a table of an older run was served")
    except KeyError:
        pass


def test_global_workbook_metrics(spark, sf001, scratch):
    metrics = global_fund.global_fund_workbook(spark, sf001, out_dir=scratch).collect()
    assert [r["position"] for r in metrics] == [1, 2, 3, 4, 5, 6]
    validation = {r["check"]: r["value"] for r in global_fund.global_feed_validation(spark, sf001).collect()}
    assert Decimal(validation["Donor contribution rows"]) == metrics[0]["value"]
    assert Decimal(validation["Donor pledged total"]) == metrics[1]["value"]


def test_quarantine_reasons_follow_check_order(spark):
    # Made-up contribution rows, one per check.
    rows = [(None, None, None, None, None, None, None, None, None, None, None),
            ("C1", None, "x", 1, "f", Decimal(1), None, None, None, "Contribution", None),
            ("C2", 2026, "  ", 1, "f", Decimal(1), None, None, None, "Contribution", None),
            ("C3", 2026, "x", 1, "f", Decimal(1), None, None, None, "Contribution", None)]
    df = spark.createDataFrame(rows, "contribution_code string, fiscal_year int, donor_name string, fund_id bigint, "
                                     "fund_name string, pledge_amt decimal(18,2), paid_amt decimal(18,2), "
                                     "pledge_date timestamp_ntz, paid_date timestamp_ntz, contribution_type string, "
                                     "loaded_at timestamp_ntz")
    got = sorted((r["contribution_code"] or "", r["reason"]) for r in quality.quarantined(df).collect())
    assert got == [("", "missing_code"), ("C1", "missing_year"), ("C2", "missing_donor")]


def test_forecast_stays_within_what_is_owed(spark, sf001):
    rows = forecast.payment_forecast(spark, sf001).collect()
    assert rows
    for r in rows:
        assert Decimal(0) <= r["forecast_to_pay"] <= r["outstanding"]
        assert 0.0 <= r["paid_share"] <= 1.0


def test_top_donors_keep_ties(spark, sf001):
    rows = feed_stats.top_donors_per_year(spark, sf001).collect()
    per_year = {}
    for r in rows:
        per_year.setdefault(r["fiscal_year"], []).append(r)
    for year_rows in per_year.values():
        assert max(r["rank"] for r in year_rows) <= 10


def test_forecast_backtest_is_scored_on_held_out_year(spark, sf001):
    rows = forecast.payment_forecast_backtest(spark, sf001).collect()
    assert rows and all(r["fiscal_year"] == DEFAULT_CONFIG.year - 1 for r in rows)
    total = sum(r["actual_paid"] for r in rows)
    # The year's sum is met within a tenth, and pairs are forecast better than by expecting no payment.
    assert abs(sum(r["predicted_paid"] for r in rows) - total) < total / 10
    assert sum(r["abs_error"] for r in rows) < total


# Made-up contributions: code, year, donor, fund, pledged, paid, paid on, landed on.
PLEDGES = "contribution_code string, fiscal_year int, donor_name string, fund_id bigint, pledge_amt decimal(18,2), " \
          "paid_amt decimal(18,2), paid_date timestamp, loaded_at timestamp"


def test_forecast_takes_the_latest_version_of_a_pledge(spark):
    day = datetime
    rows = spark.createDataFrame([
        ("A", 2025, "Donor", 1, Decimal(100), None, None, day(2025, 1, 5)),
        ("A", 2025, "Donor", 1, Decimal(100), Decimal(100), day(2026, 2, 1), day(2026, 2, 2)),
        ("B", 2026, "Donor", 1, Decimal(100), None, None, day(2026, 1, 5)),
        ("B", 2026, "Donor", 1, Decimal(100), Decimal(100), day(2026, 3, 1), day(2026, 3, 2)),
        ("C", 2026, "Donor", 2, Decimal(50), None, None, day(2026, 1, 5))], PLEDGES)
    found = {r["fund_id"]: r for r in forecast.payment_forecast_table(rows, 2026).collect()}
    assert (found[1]["pledged"], found[1]["forecast_to_pay"], found[2]["forecast_to_pay"]) == (100, 0, 50)
    # When 2026 began, the pledge of 2025 was not paid yet.
    assert {r["predicted_paid"] for r in forecast.forecast_backtest_table(rows, 2026).collect()} == {0}


def test_names_cut_to_one_label_get_slices_of_their_own(spark):
    names = [("A fund with a very long name, north",), ("A fund with a very long name, south",), ("Short",)]
    labels = donor.slice_labels_by_name(spark.createDataFrame(names, "fund_name string")).collect()
    assert len({r["slice_label"] for r in labels}) == 3


def test_second_run_of_a_bundle_job_is_the_one_read_by_name(spark, sf0001, scratch):
    for year in (2025, 2026):
        donor.donor_funding_workbook(spark, sf0001, out_dir=scratch, cfg=DEFAULT_CONFIG.with_year(year))
    years = read_bundle_table(spark, f"{scratch}/donor_funding", "selected_contributions").select("fiscal_year").distinct()
    assert [r[0] for r in years.collect()] == [2026]


def test_records_that_do_not_parse_are_set_aside(spark, scratch):
    # Made-up records; the second is cut off on purpose.
    feed = spark.createDataFrame([("<DonorContribution><Donor>X</Donor></DonorContribution>",),
                                  ("<DonorContribution><Donor>",)], "record_xml string")
    global_fund.land_global_feed(feed, f"{scratch}/feed")
    assert [r["donor"] for r in spark.read.parquet(f"{scratch}/feed/typed").collect()] == ["X"]
    assert [r["reason"] for r in spark.read.parquet(f"{scratch}/feed/rejected").collect()] == ["malformed xml"]


def test_component_links_keep_every_id_link(spark, sf001):
    by_id = {r["country"]: r["projects"] for r in crosswalk.country_crosswalk_by_id(spark, sf001).collect()}
    by_component = {r["country"]: r for r in crosswalk.country_crosswalk_by_component(spark, sf001).collect()}
    assert set(by_id) == set(by_component)
    assert all(by_component[c]["projects"] >= n for c, n in by_id.items())


def test_workbook_bundles_list_their_tables_in_order(spark, sf001, scratch):
    import os

    from pooltrack.sources.bundle import read_manifest

    donor.donor_funding_workbook(spark, sf001, out_dir=scratch)
    root = os.path.join(scratch, "donor_funding")
    names = [r["table_name"] for r in read_manifest(spark, root).orderBy("position").collect()]
    assert names == ["provenance", "raw_projects", "raw_contributions", "selected_contributions", "funding",
                     "project_slices", "empty_slices"]
    selected = {r["fund_name"] for r in donor.paid_by_fund_dataset(spark, sf001).collect()}
    sliced = {r["fund_name"] for r in read_bundle_table(spark, root, "project_slices").select("fund_name").distinct().collect()}
    empty = {r["fund_name"] for r in read_bundle_table(spark, root, "empty_slices").collect()}
    assert sliced | empty == selected and not sliced & empty

    global_fund.global_fund_workbook(spark, sf001, out_dir=scratch)
    root = os.path.join(scratch, "global_fund")
    names = [r["table_name"] for r in read_manifest(spark, root).orderBy("position").collect()]
    assert names[:3] == ["validation", "provenance", "raw_records"]
    assert {"raw_allocations", "selected_records", "donor_metrics", "allocations_by_country", "allocations_by_agency",
            "allocations_by_sector", "allocations_by_window", "allocation_slices"} <= set(names)
