"""The ingest job as a stream: route requests as they arrive, append them.

Copies of a request (same id) are dropped by a stateful
``dropDuplicates``, so a copy never gets a second offset, across restarts
too. Each micro-batch routes its requests, numbers the accepted ones per
topic partition after the offsets already handed out (the end offsets of
the log for the first batch, then the batch versions of an offsets table),
and writes receipts, rejections, log records and next offsets as batch
version ``<batch id>``: a replayed batch recomputes the same offsets from
the same earlier versions and overwrites only itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens import schemas
from custlens.operators import ingest
from custlens.sources import sinks

TP = ["topic", "partition"]


class IngestBatch:
    def __init__(self, work: str, catalog: DataFrame, log_ends: DataFrame):
        self.work, self.catalog, self.log_ends = work, catalog, log_ends

    def _ends(self, spark: SparkSession, batch_id: int) -> DataFrame:
        path = f"{self.work}/next_offsets"
        if not sinks.exists(spark, path):
            return self.log_ends
        handed = sinks.read_all(spark, path, before_version=batch_id)
        nxt = handed.select(*TP, F.col("end_offset"))
        return (self.log_ends.unionByName(nxt).groupBy(*TP)
                .agg(F.max("end_offset").alias("end_offset")))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        routed = ingest.reject_unlisted(ingest.route_requests(batch), self.catalog).persist()
        appended = ingest.append(routed, self.catalog, self._ends(spark, batch_id)).persist()
        answers = ingest.responses(routed, appended)
        sinks.write_version(answers, f"{self.work}/receipts", batch_id)
        sinks.write_version(ingest.log_records(appended), f"{self.work}/log", batch_id)
        rejected = routed.where("reason IS NOT NULL").select("request_id", "received_at", "reason")
        sinks.write_version(rejected, f"{self.work}/rejections", batch_id)
        nxt = appended.groupBy(*TP).agg((F.max("offset") + 1).alias("end_offset"))
        sinks.write_version(nxt, f"{self.work}/next_offsets", batch_id)
        appended.unpersist()
        routed.unpersist()


def run_ingest_stream(spark: SparkSession, requests_path: str, catalog: DataFrame,
                      log_ends: DataFrame, work: str,
                      max_files_per_trigger: int | None = None) -> None:
    reader = spark.readStream.schema(schemas.INGEST_REQUEST)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    requests = reader.parquet(requests_path).dropDuplicates(["request_id"])
    query = (requests.writeStream
             .foreachBatch(IngestBatch(work, catalog, log_ends))
             .option("checkpointLocation", f"{work}/checkpoints/ingest")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def receipt_table(spark: SparkSession, work: str) -> DataFrame:
    latest = sinks.read_latest(spark, f"{work}/receipts", ["request_id"])
    return latest.select("request_id", "status", "topic", "partition", "offset", "reason")
