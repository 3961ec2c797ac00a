"""Payment forecast: how much of this year's pledges each donor will still
pay into each fund, judged by how pledges were paid in earlier years.

The expected final paid share is that of all pledges of earlier years. On
held-out years it forecast payments better than shares per donor or per
donor and fund, whose histories are short and noisy. What remains to be paid
is the expected payment minus what is already paid, between 0 and the
outstanding amount.

:func:`forecast_backtest_table` scores the same rule on a finished year,
using only what was known when that year began.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pooltrack.config import DEFAULT_CONFIG, RunConfig
from pooltrack.functions.parse import MONEY, dsum
from pooltrack.functions.text import strip_text
from pooltrack.sources.store import KEY, latest_per_key
from pooltrack.sources.tables import read_table

def latest_versions(contributions: DataFrame) -> DataFrame:
    """One row per code, its latest version; rows without a code stay as they are."""
    coded = latest_per_key(contributions).select(*contributions.columns)
    return coded.union(contributions.where(F.col(KEY).isNull()))


def known_before(contributions: DataFrame, moment: Column) -> DataFrame:
    """The latest versions landed before ``moment``, without payments made since."""
    rows = latest_versions(contributions.where(F.col("loaded_at") < moment))
    return rows.withColumn("paid_amt", F.when(F.coalesce(F.col("paid_date") < moment, F.lit(True)), F.col("paid_amt")))


def pair_history(contributions: DataFrame, year: int, held_out: bool = False) -> DataFrame:
    """Per (donor, fund): pledged and paid in ``year`` and in earlier years.

    A later version of a contribution replaces the earlier one. With
    ``held_out``, earlier years are seen as they were when ``year`` began.
    """
    rows = latest_versions(contributions)
    if held_out:
        past = known_before(contributions, F.make_timestamp(*map(F.lit, (year, 1, 1, 0, 0, 0))))
        rows = rows.where(F.col("fiscal_year") == year).union(past.where(F.col("fiscal_year") < year))
    rows = (rows.withColumn("donor", strip_text("donor_name"))
            .where(F.col("donor").isNotNull() & F.col("fund_id").isNotNull() & F.col("fiscal_year").isNotNull()
                   & (F.col("fiscal_year") <= year)))
    is_now = F.col("fiscal_year") == year
    return rows.groupBy("donor", "fund_id").agg(
        dsum(F.when(is_now, F.col("pledge_amt"))).alias("pledged"),
        dsum(F.when(is_now, F.col("paid_amt"))).alias("paid"),
        dsum(F.when(~is_now, F.col("pledge_amt"))).alias("past_pledged"),
        dsum(F.when(~is_now, F.col("paid_amt"))).alias("past_paid"),
        F.count(F.when(~is_now, F.lit(1))).alias("past_records"))


def with_expected_share(pairs: DataFrame) -> DataFrame:
    """Adds ``paid_share``: the paid share of all earlier pledges, in [0, 1]; 0 without any."""
    share = F.try_divide(F.sum("past_paid").cast("double"), F.sum("past_pledged").cast("double"))
    overall = pairs.agg(F.least(F.greatest(F.coalesce(share, F.lit(0.0)), F.lit(0.0)), F.lit(1.0)).alias("share"))
    return pairs.withColumn("paid_share", overall.select("share").scalar())


def payment_forecast_table(contributions: DataFrame, year: int) -> DataFrame:
    current = with_expected_share(pair_history(contributions, year)).where(F.col("pledged") != 0)
    outstanding = F.greatest(F.col("pledged") - F.col("paid"), F.lit(0).cast(MONEY))
    expected = (F.col("pledged").cast("double") * F.col("paid_share")).cast(MONEY)
    remaining = F.least(F.greatest(expected - F.col("paid"), F.lit(0).cast(MONEY)), outstanding)
    return current.select("donor", "fund_id", F.lit(year).alias("fiscal_year"), "pledged", "paid",
                          outstanding.cast(MONEY).alias("outstanding"), "paid_share", "past_records",
                          remaining.cast(MONEY).alias("forecast_to_pay"))


def forecast_backtest_table(contributions: DataFrame, year: int) -> DataFrame:
    """Held-out check of the forecast rule on a finished year.

    For every (donor, fund) with pledges in ``year``, the payment expected
    when the year began is compared with what was actually paid.
    """
    scored = with_expected_share(pair_history(contributions, year, held_out=True)).where(F.col("pledged") > 0)
    out = scored.select(
        "donor", "fund_id", F.lit(year).alias("fiscal_year"), "pledged",
        (F.col("pledged").cast("double") * F.col("paid_share")).cast(MONEY).alias("predicted_paid"),
        F.col("paid").alias("actual_paid"))
    return out.withColumn("abs_error", F.abs(F.col("predicted_paid") - F.col("actual_paid")).cast(MONEY))


def payment_forecast(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    return payment_forecast_table(read_table(spark, root, "contributions"), cfg.year)


def payment_forecast_backtest(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """The forecast rule scored on the last finished year before ``cfg.year``."""
    return forecast_backtest_table(read_table(spark, root, "contributions"), cfg.year - 1)
