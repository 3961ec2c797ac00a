"""Streaming jobs over the contribution and global-fund feeds.

Sources are folders of landed Parquet files read with a file stream; each
job checkpoints its offsets and state, so a stopped job resumes where it
left off. Sinks are written per micro-batch under ``batch=<id>`` with
overwrite: a batch replayed after a failure has the same id and the same
input, so it replaces its own earlier output and nothing is counted twice.

Aggregating jobs write their complete table per batch, and readers take the
newest one. No watermark is set: late records (landing months after their pledge)
must still change their month, and the state is one row per group, which
stays small (funds x years, or calendar months).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pooltrack.functions.parse import dsum
from pooltrack.sources.xml_feed import parse_records, raw_fields, split_parsed, type_fields

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"

#: Files of one batch, so that a first run doesn't take the whole backlog at once.
FILES_PER_BATCH = 1000

INGEST_COLUMNS = ["feed_year", "fetched_at", "contribution_id", "contribution_code", "donor", "year",
                  "pledge_amount_usd", "commitment_amount_usd", "received_amount_usd", "received_date",
                  "writeoff_amount_usd", "outstanding_amount_usd"]


def read_feed_stream(spark: SparkSession, folder: str, files: str, schema,
                     max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the Parquet files of ``folder`` whose names match ``files``."""
    return (spark.readStream.schema(schema).option("pathGlobFilter", files)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder))


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep large state off the JVM heap unless the session chose a provider."""
    if not spark.conf.get(STATE_PROVIDER_CONF, None) or \
            spark.conf.get(STATE_PROVIDER_CONF).endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def _per_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def start_totals(aggregated: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Run an aggregation over the files present, writing all its groups per batch."""
    return (aggregated.writeStream.outputMode("complete").foreachBatch(_per_batch(sink))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_totals(spark: SparkSession, sink: str) -> DataFrame:
    """The table that the newest batch wrote; the other batches' folders are not read."""
    tables = spark.read.parquet(sink)
    newest = tables.select(F.max("batch")).first()[0]
    return tables.where(F.col("batch") == newest).drop("batch")


def fund_year_totals(stream: DataFrame) -> DataFrame:
    """Running rows, pledged and paid per (fund_id, fiscal_year)."""
    return (stream.where(F.col("fund_id").isNotNull() & F.col("fiscal_year").isNotNull())
            .groupBy("fund_id", "fiscal_year")
            .agg(F.count("*").alias("rows"), dsum("pledge_amt").alias("pledged"), dsum("paid_amt").alias("paid")))


def monthly_pledge_totals(stream: DataFrame, late_after_days: int = 90) -> DataFrame:
    """Running totals per calendar month of pledge date, counting late landings."""
    late = F.col("loaded_at") > F.col("pledge_date") + F.make_dt_interval(F.lit(late_after_days))
    month = F.trunc(F.to_date("pledge_date"), "month")
    return (stream.groupBy(month.alias("month_start"))
            .agg(F.count("*").alias("rows"), dsum("pledge_amt").alias("pledged"), dsum("paid_amt").alias("paid"),
                 F.count_if(late).alias("late_rows")))


def start_distinct(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Pass each distinct row once. The rows already passed are the
    de-duplication state in the checkpoint; the file sink's own log makes
    output exactly-once across restarts."""
    return (stream.dropDuplicates().writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink))


def _ingest_batch(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_records(batch, keep=("feed_year", "fetched_at")).persist()
        good, rejected = split_parsed(parsed)
        keep = ("feed_year", "fetched_at")
        typed = type_fields(raw_fields(good, keep=keep), keep=keep).select(*INGEST_COLUMNS)
        typed.write.mode("overwrite").parquet(f"{out}/typed/batch={batch_id}")
        rejected.write.mode("overwrite").parquet(f"{out}/rejected/batch={batch_id}")
        parsed.unpersist()
    return write


def start_global_ingest(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Parse arriving XML records and append typed rows; unparseable ones
    are set aside with a reason."""
    return (stream.writeStream.foreachBatch(_ingest_batch(out)).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/typed").select(*INGEST_COLUMNS)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query; raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))

