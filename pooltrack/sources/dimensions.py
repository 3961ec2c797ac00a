"""Small dimension tables: announced country lists, name aliases, shapes.

Aliases are applied with an equi-join rather than a literal map collected to
the driver. The alias table is tiny, so the planner broadcasts it when its
size estimate is under ``spark.sql.autoBroadcastJoinThreshold`` and falls
back to a shuffled join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pooltrack.functions.text import country_key

ANNOUNCEMENT_SCHEMA = "country string, announcement string, announcement_date date"
ALIAS_SCHEMA = "alias_set string, alias string, canonical string"
BOUNDARY_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("polygon", T.IntegerType()),
    T.StructField("ring", T.IntegerType()),
    T.StructField("points", T.ArrayType(T.StructType([
        T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())]))),
])


def announcement_table(spark: SparkSession, lists: Sequence[tuple[str, date, Sequence[str]]]) -> DataFrame:
    """Named, dated country lists as ``(country, announcement, announcement_date)``."""
    rows = [(country, name, when) for name, when, countries in lists for country in countries]
    return spark.createDataFrame(rows, ANNOUNCEMENT_SCHEMA)


def alias_table(aliases: DataFrame, alias_set: str) -> DataFrame:
    """``(__alias, __canonical)`` pairs of one alias set, one per alias."""
    return (aliases.where(F.col("alias_set") == alias_set)
            .groupBy(F.col("alias").alias("__alias"))
            .agg(F.min("canonical").alias("__canonical")))


def apply_alias(df: DataFrame, col: str, aliases: DataFrame, alias_set: str,
                out: str | None = None) -> DataFrame:
    """Replace ``col`` by its canonical spelling on an exact match (once)."""
    out = out or col
    pairs = alias_table(aliases, alias_set)
    joined = df.join(pairs, F.col(col) == F.col("__alias"), "left")
    return joined.withColumn(out, F.coalesce(F.col("__canonical"), F.col(col))).drop("__alias", "__canonical")


def with_country(df: DataFrame, name_col: str, aliases: DataFrame, out: str = "country") -> DataFrame:
    """Crosswalk country of a fund or country name: NULL to '', stripped,
    qualifiers in parentheses removed, then the 'country' alias."""
    return apply_alias(df.withColumn(out, country_key(name_col)), out, aliases, "country")


def announced_flags(announcements: DataFrame, aliases: DataFrame, list_1: str, list_2: str,
                    only_listed: bool = True) -> DataFrame:
    """One row per normalised announced country with a flag per list and its
    earliest announcement date."""
    normalised = with_country(announcements, "country", aliases, out="__country")
    flags = normalised.groupBy(F.col("__country").alias("country")).agg(
        F.bool_or(F.col("announcement") == list_1).alias("list_1"),
        F.bool_or(F.col("announcement") == list_2).alias("list_2"),
        F.min("announcement_date").alias("first_announced"))
    flags = flags.select(
        "country", F.coalesce("list_1", F.lit(False)).alias("list_1"),
        F.coalesce("list_2", F.lit(False)).alias("list_2"), "first_announced")
    if only_listed:
        flags = flags.where(F.col("list_1") | F.col("list_2"))
    return flags


def list_countries(announcements: DataFrame, aliases: DataFrame, announcement: str) -> DataFrame:
    """Distinct normalised countries of one list."""
    listed = announcements.where(F.col("announcement") == announcement)
    return with_country(listed, "country", aliases, out="__country").select(
        F.col("__country").alias("country")).distinct()


def read_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """Country shapes as one row per ring: ``(name, polygon, ring, points)``."""
    return spark.read.schema(BOUNDARY_SCHEMA).parquet(path)
