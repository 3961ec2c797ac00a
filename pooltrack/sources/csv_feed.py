"""CSV feeds: land a table as headed CSV and read it back typed by name.

Spark binds an explicit CSV schema by position, so the reader loads every
column as text and casts the known columns by header name; unknown
columns pass through as strings. Multi-line CSV is not splittable, so scan
parallelism equals the number of landed files: land feeds as many files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Feed column name -> (canonical name, type) for the contribution feed.
CONTRIBUTION_FEED_COLUMNS = {
    "ContributionCode": ("contribution_code", "string"),
    "FiscalYear": ("fiscal_year", "int"),
    "DonorName": ("donor_name", "string"),
    "PooledFundId": ("fund_id", "bigint"),
    "PooledFundName": ("fund_name", "string"),
    "PledgeAmt": ("pledge_amt", "decimal(18,2)"),
    "PaidAmt": ("paid_amt", "decimal(18,2)"),
    "PledgeDate": ("pledge_date", "timestamp_ntz"),
    "PaidDate": ("paid_date", "timestamp_ntz"),
}

# Feed column name -> (canonical name, type) for the project feed.
PROJECT_FEED_COLUMNS = {
    "ChfProjectCode": ("project_code", "string"),
    "AllocationYear": ("allocation_year", "int"),
    "PooledFundId": ("fund_id", "bigint"),
    "PooledFundName": ("fund_name", "string"),
    "OrganizationName": ("org_name", "string"),
    "OrganizationType": ("org_type", "string"),
    "ProjectTitle": ("project_title", "string"),
    "ProjectStatus": ("project_status", "string"),
    "Budget": ("budget", "decimal(18,2)"),
}

# Cells read as NULL.
NULL_TOKENS = ("", "NA", "N/A")

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _as_text(df: DataFrame) -> DataFrame:
    """Every column as exact text: casts keep microseconds and decimal scale."""
    return df.select([F.col(f.name).cast("string").alias(f.name) for f in df.schema.fields])


def write_feed_csv(df: DataFrame, path: str, feed_columns: dict[str, tuple[str, str]]) -> None:
    """Land ``df`` as headed CSV under feed column names.

    Quotes are doubled and fields with newlines are quoted. Known canonical
    columns are renamed to their feed names; other columns keep their own.
    """
    to_feed = {canon: feed for feed, (canon, _) in feed_columns.items()}
    text = _as_text(df)
    text = text.select([F.col(c).alias(to_feed.get(c, c)) for c in text.columns])
    (text.write.mode("errorifexists").options(**CSV_OPTIONS)
     .option("quoteAll", "false").option("emptyValue", '""').csv(path))


def _cast_known(text: Column, dtype: str) -> Column:
    if dtype in ("int", "bigint"):
        return text.try_cast("decimal(38,0)").try_cast(dtype)
    return text.try_cast(dtype)


def _nullify(c: Column, null_tokens: Sequence[str]) -> Column:
    return F.when(~c.isin(*null_tokens), c)


def read_feed_csv(spark: SparkSession, path: str, feed_columns: dict[str, tuple[str, str]],
                  null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Read a headed CSV feed and type it by canonical name.

    Known feed columns come first in the order of ``feed_columns`` (missing
    ones as typed NULLs), followed by the other columns as text.
    """
    raw = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)
    present = set(raw.columns)
    cols = []
    for feed, (canon, dtype) in feed_columns.items():
        if feed in present:
            cols.append(_cast_known(_nullify(F.col(f"`{feed}`"), null_tokens), dtype).alias(canon))
        else:
            cols.append(F.lit(None).cast(dtype).alias(canon))
    known = set(feed_columns)
    extra = [_nullify(F.col(f"`{c}`"), null_tokens).alias(c) for c in raw.columns if c not in known]
    return raw.select(cols + extra)


def cast_by_schema(df: DataFrame, schema_of: DataFrame) -> DataFrame:
    """Cast pass-through text columns to the types of a template schema."""
    types = {f.name: f.dataType for f in schema_of.schema.fields}
    return df.select([
        (F.col(c).try_cast(types[c]) if c in types and df.schema[c].dataType != types[c]
         else F.col(c)).alias(c)
        for c in df.columns
    ])


def parse_failures(spark: SparkSession, path: str, feed_columns: dict[str, tuple[str, str]],
                   null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Per known column: cells with text that did not parse into its type."""
    raw = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)
    aggs = []
    for feed, (canon, dtype) in feed_columns.items():
        if feed not in raw.columns or dtype == "string":
            continue
        text = _nullify(F.col(f"`{feed}`"), null_tokens)
        bad = text.isNotNull() & _cast_known(text, dtype).isNull()
        aggs.append(F.struct(F.lit(canon).alias("column"), F.count_if(bad).alias("bad")))
    if not aggs:
        return spark.createDataFrame([], "column string, bad bigint")
    return raw.agg(F.array(*aggs).alias("a")).select(F.inline("a"))
