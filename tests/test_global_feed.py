"""Parsing of nested global-fund records, on made-up XML records."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pooltrack.sources.xml_feed import parse_global_feed, parse_records, received_instalments, split_parsed

# Made-up records for the test: repeated instalments, an empty block, a
# padded donor, a year with a zero fraction and a decimal comma.
RECORD_A = """<DonorContribution>
  <ContributionId>9007199254740993</ContributionId>
  <ContributionCode>GF-1</ContributionCode>
  <Donor>  Republic of Arvenia
</Donor>
  <Year>2026.0</Year>
  <donorpledge><donorpledge><PledgeDate>2026-01-05</PledgeDate><PledgeAmountUSD>100.00</PledgeAmountUSD></donorpledge></donorpledge>
  <donorreceived><donorreceived><ReceivedAmountUSD>30</ReceivedAmountUSD></donorreceived>
    <donorreceived><ReceivedDate>03/04/2026</ReceivedDate><ReceivedAmountUSD>50</ReceivedAmountUSD></donorreceived></donorreceived>
  <donorwriteoff><donorwriteoff><WriteoffAmountUSD>12,50</WriteoffAmountUSD></donorwriteoff></donorwriteoff>
</DonorContribution>"""
RECORD_B = """<DonorContribution><ContributionId>7</ContributionId><Donor>Other</Donor><Year>n/a</Year>
<donorreceived/><donorwriteoff><donorwriteoff><WriteoffAmountUSD>5</WriteoffAmountUSD></donorwriteoff></donorwriteoff>
</DonorContribution>"""
BROKEN = "<DonorContribution><ContributionId>8</ContributionId>"


def feed(spark, *records):
    rows = [(2026, datetime(2026, 5, 1), r) for r in records]
    return spark.createDataFrame(rows, "feed_year int, fetched_at timestamp_ntz, record_xml string")


def test_first_match_per_field_across_blocks(spark):
    a = parse_global_feed(feed(spark, RECORD_A)).first()
    assert a["contribution_id"] == 9007199254740993
    assert a["donor"] == "  Republic of Arvenia\n"
    assert a["year"] == 2026
    # The amount comes from the first instalment, the date from the second.
    assert a["received_amount_usd"] == Decimal("30.00")
    assert a["received_date"] == datetime(2026, 3, 4)
    assert a["writeoff_amount_usd"] is None
    assert a["outstanding_amount_usd"] == Decimal("70.00")


def test_missing_blocks_and_bad_numbers_are_null(spark):
    b = parse_global_feed(feed(spark, RECORD_B)).first()
    assert b["year"] is None and b["received_amount_usd"] is None and b["pledge_amount_usd"] is None
    assert b["outstanding_amount_usd"] == Decimal("-5.00")


def test_repeated_rows_are_kept_and_broken_ones_set_aside(spark):
    parsed = parse_records(feed(spark, RECORD_A, RECORD_A, BROKEN))
    good, rejected = split_parsed(parsed)
    assert good.count() == 2
    assert [r["reason"] for r in rejected.collect()] == ["malformed xml"]


def test_every_instalment_is_a_ledger_row(spark):
    rows = received_instalments(feed(spark, RECORD_A, RECORD_B)).orderBy("instalment").collect()
    assert [(r["instalment"], r["received_amount_usd"], r["received_date"]) for r in rows] == [
        (1, Decimal("30.00"), None), (2, Decimal("50.00"), datetime(2026, 3, 4))]


def test_prefilter_keeps_every_record_of_the_donor(spark):
    from pooltrack.sources.xml_feed import records_mentioning
    # Made-up record spelling the donor with a character reference.
    encoded = RECORD_B.replace("<Donor>Other</Donor>", "<Donor>Republic of Arv&#101;nia</Donor>")
    kept = records_mentioning(feed(spark, RECORD_A, RECORD_B, encoded), "Republic of Arvenia")
    donors = [r["donor"].strip() for r in parse_global_feed(kept).collect()]
    assert donors == ["Republic of Arvenia", "Republic of Arvenia"]
    assert records_mentioning(feed(spark, RECORD_B), "A & B").count() == 1
