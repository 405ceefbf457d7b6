"""Throughput and latency of each task per minute, from the log read as a stream.

A record counts in the minute of its task's clock when it arrives, so none is too
late. Each batch stores its records' places, times and outcomes, and the sums of its
minutes; a reader adds up the batches' sums. Records of a topic partition normally
arrive in offset order, so earlier sums stay true. If a batch brings a record from
before one already read, later clocks may change, and it stores the sums of all records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.operators import ordering, records
from custlens.sources import sinks
from custlens.sources.log import RECORD_ID, read_log_stream, select_topics

TP = ["topic", "partition"]
MINUTE_S = 60


def outcomes(decoded: DataFrame) -> DataFrame:
    """Place, time, acceptance and latency in microseconds of each record.

    Only accepted records with a time in their payload, not later than their own,
    have a latency.
    """
    latency = F.unix_micros(F.date_trunc("millisecond", "record_ts")) - F.unix_micros("payload_ts")
    return decoded.select(*RECORD_ID, "record_ts", records.is_accepted().alias("accepted"),
                          F.when(records.is_accepted() & (latency >= 0), latency).alias("latency"))


def minute_sums(stamped: DataFrame) -> DataFrame:
    """Mergeable sums per task and minute of ``stream_ts``."""
    minute = F.timestamp_seconds(F.floor(F.unix_seconds("stream_ts") / MINUTE_S) * MINUTE_S)
    return stamped.groupBy(F.col("partition").alias("task_partition"), minute.alias("minute")).agg(
        F.count_if("accepted").alias("processed"), F.count_if(~F.col("accepted")).alias("dropped"),
        F.min("latency").alias("least"), F.max("latency").alias("most"),
        F.sum("latency").alias("total"), F.count("latency").alias("timed"))


def merge_sums(parts: DataFrame) -> DataFrame:
    """One row per task and minute from the sums of several batches."""
    merged = parts.groupBy("task_partition", "minute").agg(
        *[F.sum(c).alias(c) for c in ("processed", "dropped", "total", "timed")],
        F.min("least").alias("least"), F.max("most").alias("most"))
    return merged.select(
        "task_partition", "minute", "processed", "dropped",
        (F.col("processed") / F.lit(float(MINUTE_S))).alias("records_per_second"),
        (F.col("least") / 1000.0).alias("latency_min_ms"),
        F.when(F.col("timed") > 0, F.col("total") / F.col("timed") / 1000.0).alias("latency_avg_ms"),
        (F.col("most") / 1000.0).alias("latency_max_ms"))


class LoadBatch:
    """Adds one batch to the tables under ``work``; a repeated batch replaces its own rows."""

    def __init__(self, work: str):
        self.work = work

    def __call__(self, batch: DataFrame, number: int) -> None:
        spark, clocks = batch.sparkSession, f"{self.work}/clocks"
        batch = batch.persist()
        sinks.write_version(batch, f"{self.work}/outcomes", number)
        before = sinks.read_state(spark, clocks, TP, number)
        if before is None:
            before = spark.createDataFrame([], "topic string, partition int, clock timestamp, last bigint")
        # One row per topic partition.
        before = F.broadcast(before.persist())
        disordered = not batch.join(before, TP).where(F.col("offset") < F.col("last")).isEmpty()
        if disordered:
            every = sinks.read_all(spark, f"{self.work}/outcomes", before_version=number + 1)
            stamped = ordering.running_max(every.drop(sinks.VERSION), TP, "offset", "record_ts", "stream_ts")
        else:
            stamped = (ordering.running_max(batch, TP, "offset", "record_ts", "stream_ts")
                       .join(before, TP, "left")
                       .withColumn("stream_ts", F.greatest("stream_ts", "clock")))
        stamped = stamped.persist()
        sinks.write_version(minute_sums(stamped).withColumn("of_all", F.lit(disordered)),
                            f"{self.work}/minutes", number)
        sinks.write_state(stamped.groupBy(*TP).agg(F.max("stream_ts").alias("clock"), F.max("offset").alias("last")),
                          clocks, TP, number)
        for table in (stamped, before, batch):
            table.unpersist()


def run_load_stream(spark: SparkSession, log: str | DataFrame, work: str,
                    max_files_per_trigger: int | None = None) -> None:
    distinct = select_topics(read_log_stream(spark, log, max_files_per_trigger)).dropDuplicates(RECORD_ID)
    query = (outcomes(records.decode(distinct, dedupe=False)).writeStream
             .foreachBatch(LoadBatch(work))
             .option("checkpointLocation", f"{work}/checkpoints/load")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def load_table(spark: SparkSession, work: str) -> DataFrame:
    """Load per task and minute after the batches written so far."""
    sums = sinks.read_all(spark, f"{work}/minutes")
    last_of_all = sums.where("of_all").agg(F.max(sinks.VERSION)).first()[0]
    return merge_sums(sums.where(F.col(sinks.VERSION) >= (last_of_all or 0)))
