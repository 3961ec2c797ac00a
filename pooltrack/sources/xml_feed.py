"""XML feeds.

The global-fund feed holds one ``<DonorContribution>`` element per row as
text. It is parsed once per record with ``from_xml`` and an explicit schema
in which every leaf is text and every money block is a list, so that:

* repeated blocks (instalments) are all kept, in document order;
* an empty element (``''``) is told apart from a missing one (NULL), which
  "the first element on the path" semantics need;
* surrounding white space is kept exactly as written.

Typing happens afterwards with the strict parsers of
:mod:`pooltrack.functions.parse`. Records whose XML does not parse keep
their text in ``_corrupt_record`` and are set aside by :func:`split_parsed`.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pooltrack.functions.parse import parse_bigint, parse_decimal, parse_int, parse_timestamp, MONEY

# Direct children of a donor contribution: element -> (output column, kind).
RECORD_FIELDS = {
    "ContributionId": ("contribution_id", "bigint"),
    "ContributionCode": ("contribution_code", "string"),
    "Donor": ("donor", "string"),
    "CountryCode": ("country_code", "string"),
    "RegionName": ("region_name", "string"),
    "Year": ("year", "int"),
    "DonorType": ("donor_type", "string"),
    "StatusCode": ("status_code", "int"),
    "LatestDate": ("latest_date", "timestamp"),
    "ActivityDate": ("activity_date", "timestamp"),
    "ActivityDateType": ("activity_date_type", "int"),
    "PledgeCalcUSD": ("pledge_calc_usd", "money"),
    "ContributionStatus": ("contribution_status", "string"),
    "CommitmentType": ("commitment_type", "string"),
    "AgreementFromYear": ("agreement_from_year", "int"),
    "AgreementToYear": ("agreement_to_year", "int"),
}

# Nested money blocks at <block><block>...</block></block>: element -> (column, kind).
BLOCK_FIELDS = {
    "donorpledge": {
        "PledgeDate": ("pledge_date", "timestamp"),
        "PledgeCurrency": ("pledge_currency", "string"),
        "PledgeAmountUSD": ("pledge_amount_usd", "money"),
    },
    "donorcommitment": {
        "CommitmentDate": ("commitment_date", "timestamp"),
        "CommitmentCurrency": ("commitment_currency", "string"),
        "CommitmentAmountUSD": ("commitment_amount_usd", "money"),
    },
    "donorreceived": {
        "ReceivedDate": ("received_date", "timestamp"),
        "ReceivedCurrency": ("received_currency", "string"),
        "ReceivedAmountUSD": ("received_amount_usd", "money"),
    },
    "donorwriteoff": {
        "WriteoffDate": ("writeoff_date", "timestamp"),
        "WriteoffAmountUSD": ("writeoff_amount_usd", "money"),
    },
}

CORRUPT = "_corrupt_record"

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "ignoreSurroundingSpaces": "false",
    "excludeAttribute": "true",
}

_KIND_TYPES = {"string": "string", "int": "int", "bigint": "bigint", "money": MONEY,
               "timestamp": "timestamp_ntz"}


def record_schema() -> T.StructType:
    """Text schema of a donor contribution; each block is a list of lists.

    Every field is a list, as a repeated element would otherwise replace the first.
    """
    texts = T.ArrayType(T.StringType())
    fields = [T.StructField(name, texts) for name in RECORD_FIELDS]
    for block, leaves in BLOCK_FIELDS.items():
        inner = T.StructType([T.StructField(leaf, texts) for leaf in leaves])
        outer = T.StructType([T.StructField(block, T.ArrayType(inner))])
        fields.append(T.StructField(block, T.ArrayType(outer)))
    fields.append(T.StructField(CORRUPT, T.StringType()))
    return T.StructType(fields)


def typed(text: Column, kind: str) -> Column:
    if kind == "bigint":
        return parse_bigint(text)
    if kind == "int":
        return parse_int(text)
    if kind == "money":
        return parse_decimal(text)
    if kind == "timestamp":
        return parse_timestamp(text)
    return text


def block_entries(record: Column, block: str) -> Column:
    """Inner blocks of ``block`` across all its outer elements, in document order."""
    outer = F.filter(record[block], lambda o: o[block].isNotNull())
    return F.flatten(F.transform(outer, lambda o: o[block]))


def own_text(parent: Column, name: str) -> Column:
    """Text of the first element ``name`` directly below ``parent``; empty is NULL."""
    return F.nullif(F.get(parent[name], F.lit(0)), F.lit(""))


def first_text(entries: Column, leaf: str) -> Column:
    """Text of the first element ``leaf`` among the entries; empty is NULL."""
    return own_text(F.get(F.filter(entries, lambda e: e[leaf].isNotNull()), 0), leaf)


def parse_records(df: DataFrame, xml_col: str = "record_xml", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse XML text into ``_rec`` (the text struct) next to the ``keep`` columns.

    The parse is wrapped in a one-element ``inline`` so that it runs once
    per record: filters on the parsed struct cannot be pushed below the
    generator, where they would repeat the parse for every predicate.
    """
    parsed = F.struct(F.from_xml(F.col(xml_col), record_schema(), XML_OPTIONS).alias("_rec"),
                      F.col(xml_col).alias("_xml"))
    return df.select(*keep, F.inline(F.array(parsed)))


def raw_fields(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The first-match text of every field, one column each (before typing).

    Each block's entries are flattened once, in their own projection, and
    every leaf of that block then searches the flattened list.
    """
    rec = F.col("_rec")
    direct = [own_text(rec, name).alias(out) for name, (out, _) in RECORD_FIELDS.items()]
    blocks = [block_entries(rec, block).alias(f"_b_{block}") for block in BLOCK_FIELDS]
    staged = parsed.select(*keep, *direct, *blocks)
    leaves = [first_text(F.col(f"_b_{block}"), leaf).alias(out)
              for block, fields in BLOCK_FIELDS.items() for leaf, (out, _) in fields.items()]
    return staged.select(*keep, *[out for out, _ in RECORD_FIELDS.values()], *leaves)


def field_kinds() -> dict[str, str]:
    kinds = {out: kind for out, kind in RECORD_FIELDS.values()}
    for leaves in BLOCK_FIELDS.values():
        kinds.update({out: kind for out, kind in leaves.values()})
    return kinds


def type_fields(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed record columns plus the net outstanding amount."""
    kinds = field_kinds()
    out = raw.select(*keep, *[typed(F.col(c), kind).alias(c) for c, kind in kinds.items()])
    zero = F.lit(0).cast(MONEY)
    outstanding = (F.coalesce("pledge_amount_usd", zero) - F.coalesce("received_amount_usd", zero)
                   - F.coalesce("writeoff_amount_usd", zero)).cast(MONEY)
    return out.withColumn("outstanding_amount_usd", outstanding)


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, rejected): rejected rows carry the text and a reason."""
    bad = F.col("_rec").isNull() | F.col(f"_rec.{CORRUPT}").isNotNull()
    good = parsed.where(~bad)
    rejected = parsed.where(bad).select(
        F.when(F.col("_xml").isNull(), F.lit("missing record"))
        .otherwise(F.lit("malformed xml")).alias("reason"),
        F.col("_xml").alias("record_xml"))
    return good, rejected


def parse_global_feed(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed donor contributions, one row per parseable record (repeats kept)."""
    good, _ = split_parsed(parse_records(feed, keep=keep))
    return type_fields(raw_fields(good, keep=keep), keep=keep)


def received_instalments(feed: DataFrame) -> DataFrame:
    """Every received block of every record, numbered in document order."""
    good, _ = split_parsed(parse_records(feed))
    rec = F.col("_rec")
    blocks = F.filter(block_entries(rec, "donorreceived"), lambda e: e.isNotNull())
    kinds = BLOCK_FIELDS["donorreceived"]
    exploded = good.select(
        parse_bigint(own_text(rec, "ContributionId")).alias("contribution_id"),
        own_text(rec, "Donor").alias("donor"),
        F.posexplode(blocks).alias("pos", "blk"))
    return exploded.select(
        "contribution_id", "donor", (F.col("pos") + 1).cast("int").alias("instalment"),
        *[typed(own_text(F.col("blk"), leaf), kind).alias(out)
          for leaf, (out, kind) in kinds.items()])


# Flat allocation feed: element -> (canonical column, type).
ALLOCATION_FEED_COLUMNS = {
    "ProjectID": ("project_id", "bigint"),
    "AllocationYear": ("allocation_year", "int"),
    "CountryName": ("country_name", "string"),
    "AgencyName": ("agency_name", "string"),
    "AgencyShortName": ("agency_short_name", "string"),
    "ProjectSectorName": ("sector_name", "string"),
    "WindowFullName": ("window_name", "string"),
    "EmergencyType": ("emergency_type", "string"),
    "TotalAmountApproved": ("amount_approved", "decimal(18,2)"),
    "ApprovedDate": ("approved_date", "timestamp_ntz"),
}


def write_flat_xml(df: DataFrame, path: str, row_tag: str, feed_columns: dict[str, tuple[str, str]],
                   root_tag: str = "Rows") -> None:
    """Write one XML document per partition: a child element per row, a
    child element per non-NULL column under its feed name."""
    to_feed = {canon: feed for feed, (canon, _) in feed_columns.items()}
    text = df.select([F.col(c).cast("string").alias(to_feed.get(c, c)) for c in df.columns])
    (text.write.mode("errorifexists").format("xml")
     .option("rowTag", row_tag).option("rootTag", root_tag).save(path))


def read_flat_xml(spark: SparkSession, path: str, row_tag: str,
                  feed_columns: dict[str, tuple[str, str]]) -> DataFrame:
    """Read rows by ``row_tag`` and cast each element by name; a missing
    element is NULL and text keeps its surrounding white space."""
    schema = T.StructType([T.StructField(feed, T.StringType()) for feed in feed_columns])
    raw = (spark.read.format("xml").option("rowTag", row_tag).option("ignoreSurroundingSpaces", "false")
           .option("excludeAttribute", "true").schema(schema).load(path))
    cols = []
    for feed, (canon, dtype) in feed_columns.items():
        text = F.col(feed)
        if dtype in ("int", "bigint"):
            value = text.try_cast("decimal(38,0)").try_cast(dtype)
        elif dtype == "string":
            value = text
        else:
            value = text.try_cast(dtype)
        cols.append(value.alias(canon))
    return raw.select(cols)


# Characters XML escapes in text; a name holding one may not appear literally.
XML_ESCAPED = ("&", "<", ">", '"', "'")


def records_mentioning(feed: DataFrame, text: str, xml_col: str = "record_xml") -> DataFrame:
    """Raw records that can hold ``text`` in an element, found before parsing.

    An element whose text (after stripping) equals ``text`` makes the raw
    record contain it literally, unless the record spells characters as
    references (``&#...;``), in CDATA or around a comment or processing
    instruction; such records are kept too. The test
    is a plain substring search, so a donor's reports parse only that
    donor's records. Names with characters XML escapes skip the test.
    """
    if not text or any(ch in text for ch in XML_ESCAPED):
        return feed
    raw = F.col(xml_col)
    apart = [F.contains(raw, F.lit(mark)) for mark in ("&#", "<![CDATA[", "<!--", "<?")]
    return feed.where(reduce(or_, apart, F.contains(raw, F.lit(text))))
