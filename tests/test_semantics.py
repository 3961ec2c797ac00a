"""Linking, presence, placeholder and slice rules on small made-up tables."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

from pooltrack.config import DEFAULT_CONFIG
from pooltrack.plans import crosswalk, donor, landing
from pooltrack.sources.bundle import read_partition, write_partitioned

C_SCHEMA = ("contribution_code string, fiscal_year int, donor_name string, fund_id bigint, fund_name string, "
            "pledge_amt decimal(18,2), paid_amt decimal(18,2), pledge_date timestamp_ntz, "
            "paid_date timestamp_ntz, contribution_type string, loaded_at timestamp_ntz")
P_SCHEMA = ("project_code string, allocation_year int, fund_id bigint, fund_name string, org_name string, "
            "org_type string, project_title string, project_status string, budget decimal(18,2)")
T = datetime(2026, 2, 1)


def contributions(spark, rows):
    full = [(code, 2026, " Arvenia\t", fid, name, Decimal(pledge), None, T, None, "Contribution", T)
            for code, fid, name, pledge in rows]
    return spark.createDataFrame(full, C_SCHEMA)


def projects(spark, rows):
    full = [(code, 2026, fid, name, "Org", "National NGO", "t", "Active", Decimal(b)) for code, fid, name, b in rows]
    return spark.createDataFrame(full, P_SCHEMA)


def lists(spark):
    # Made-up announced lists: Nerith only on the second list, Orlaine only on the first.
    rows = [("Velmarra", DEFAULT_CONFIG.list_1, date(2025, 12, 29)), ("Velmarra", DEFAULT_CONFIG.list_2, date(2026, 5, 14)),
            ("Orlaine", DEFAULT_CONFIG.list_1, date(2025, 12, 29)), ("Nerith", DEFAULT_CONFIG.list_2, date(2026, 5, 14))]
    return spark.createDataFrame(rows, "country string, announcement string, announcement_date date")


def aliases(spark):
    return spark.createDataFrame([("country", "Old Velmarra", "Velmarra")], "alias_set string, alias string, canonical string")


def test_null_fund_name_never_links_projects(spark):
    c = contributions(spark, [("C1", 1, None, "10.00"), ("C2", 2, "Velmarra", "5.00")])
    p = projects(spark, [("P1", 1, None, "1.00"), ("P2", 2, "Velmarra", "2.00"), ("P3", 3, None, "4.00")])
    linked = {r["project_code"] for r in donor.funded_projects_by_name(p, donor.selected_contributions(c), 2026).collect()}
    assert linked == {"P2"}
    by_id = {r["project_code"] for r in donor.funded_projects_by_id(p, donor.selected_contributions(c), 2026).collect()}
    assert by_id == {"P1", "P2"}


def test_presence_rules_differ_on_a_zero_pledge(spark):
    c = contributions(spark, [("C1", 1, "Velmarra (North)", "0.00")])
    p = projects(spark, [("P1", 1, "Velmarra (North)", "3.00")])
    a, n = lists(spark), aliases(spark)
    by_id = {r["country"]: r for r in crosswalk.crosswalk_by_id(c, p, a, n).collect()}
    by_name = {r["country"]: r for r in crosswalk.crosswalk_by_name(c, p, a, n).collect()}
    assert by_id["Velmarra"]["present"] is False and by_id["Velmarra"]["projects"] == 1
    assert by_name["Velmarra"]["present"] == "✓" and by_name["Velmarra"]["projects"] == 1


def test_reading_one_slice_returns_only_its_rows(spark, scratch):
    df = spark.createDataFrame([("CBPF_A", 1), ("CBPF_A", 2), ("CBPF_B", 3), (None, 4)], "label string, v int")
    path = os.path.join(scratch, "slices")
    write_partitioned(df, "label", path)
    assert sorted(r["v"] for r in read_partition(spark, path, "label", "CBPF_A").collect()) == [1, 2]
    # No folder for the NULL label and none left empty.
    assert sorted(n for n in os.listdir(path) if n.startswith("label=")) == ["label=CBPF_A", "label=CBPF_B"]


def test_provenance_rows(spark, sf001):
    from pooltrack.sources.tables import read_table

    announced = read_table(spark, sf001, "announcements").collect()

    def listed(name):
        return ", ".join(sorted({r["country"] for r in announced if r["announcement"] == name}))

    cfg = replace(DEFAULT_CONFIG, run_time=datetime(2026, 6, 1, 12))
    rows = donor.donor_provenance_table(spark, sf001, cfg).orderBy("position").collect()
    items = [r["item"] for r in rows]
    assert items == ["Workbook generated", "Project endpoint", "Contribution endpoint", "Raw project grain",
                     "Raw contribution grain", "Contribution filter", "Project filter", "List 1 countries",
                     "List 2 countries", "Important limitation"]
    values = {r["item"]: r["value"] for r in rows}
    assert values["List 1 countries"] == listed(DEFAULT_CONFIG.list_1)
    assert values["List 2 countries"] == listed(DEFAULT_CONFIG.list_2)
    assert values["Workbook generated"] == "2026-06-01 12:00:00"


def test_csv_parse_failures_are_counted_per_column(spark, sf0001, scratch):
    import glob

    from pooltrack.plans.landing import contribution_feed_parse_failures, contribution_feed_roundtrip

    contribution_feed_roundtrip(spark, sf0001, out_dir=scratch).count()
    run = glob.glob(os.path.join(scratch, "contribution_feed_csv", "*"))[0]
    counts = {r["column"]: r["bad"] for r in spark.read.parquet(os.path.join(run, "parse_failures")).collect()}
    assert counts and all(v == 0 for v in counts.values())
    # Made-up feed lines with a bad year, a bad amount and an unknown extra column.
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w") as f:
        f.write("ContributionCode,FiscalYear,PledgeAmt,Extra\nC1,2026.0,12.50,x\nC2,twenty,1,2,y\nC3,2025,n/a,z\n")
    counts = {r["column"]: r["bad"] for r in contribution_feed_parse_failures(spark, path).collect()}
    # "n/a" is not a null token (empty, NA, N/A), so it is an unparseable amount.
    assert counts["fiscal_year"] == 1 and counts["pledge_amt"] == 1


def test_project_titles_that_read_as_missing_survive_the_csv(spark, scratch):
    # Made-up rows: titles spelled like missing-value marks.
    titles = ["NA", "N/A", "Water", None]
    rows = [(f"P-{i}", title) for i, title in enumerate(titles)]
    spark.createDataFrame(rows, "project_code string, project_title string").write.parquet(f"{scratch}/projects.parquet")
    back = landing.project_feed_roundtrip(spark, scratch, out_dir=scratch)
    assert sorted((r.project_code, r.project_title) for r in back.collect()) == rows
