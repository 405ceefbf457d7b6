"""Running per-partition health counts over the log read as a stream.

Copies are dropped with a stateful ``dropDuplicates`` on record location;
the aggregate keeps one small state row per (topic, partition, key) with
the key's processed and dropped counts, so a hot key is one row, not a
growing set. Per batch, changed rows are written as version ``<batch id>``;
the partition view sums the latest rows and counts the distinct keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.operators import records
from custlens.sources import sinks
from custlens.sources.log import RECORD_ID, read_log_stream

KEY_ROW = ["topic", "partition", "key_text"]


class CountsBatch:
    def __init__(self, table: str):
        self.table = table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        sinks.write_version(batch, self.table, batch_id)


def run_health_stream(spark: SparkSession, log: str | DataFrame, work: str,
                      max_files_per_trigger: int | None = None) -> None:
    stream = read_log_stream(spark, log, max_files_per_trigger).dropDuplicates(RECORD_ID)
    decoded = records.decode(stream, dedupe=False)
    counts = decoded.groupBy(*KEY_ROW).agg(
        F.count_if(records.is_accepted()).alias("processed"),
        F.count_if(~records.is_accepted()).alias("dropped"))
    query = (counts.writeStream.outputMode("update")
             .foreachBatch(CountsBatch(f"{work}/key_counts"))
             .option("checkpointLocation", f"{work}/checkpoints/health")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def health_table(spark: SparkSession, work: str) -> DataFrame:
    latest = sinks.read_latest(spark, f"{work}/key_counts", KEY_ROW)
    return latest.groupBy("topic", "partition").agg(
        F.sum("processed").cast("bigint").alias("processed"),
        F.sum("dropped").cast("bigint").alias("dropped"),
        F.count("key_text").cast("bigint").alias("distinct_keys"))
