"""Phone updates checked while they arrive: screening and alerts.

Both streams keep the accepted phone events and write their rows as batch version
``<batch id>``. A batch that is repeated after a
failure replaces only its own rows, so none is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.operators import holdings, ordering, records
from custlens.operators.shared import digits_only
from custlens.sources import sinks
from custlens.sources.log import RECORD_ID, read_log_stream, select_topics


def phone_events(log: DataFrame) -> DataFrame:
    """Accepted phone events of a stream of log records, copies included, numbers as digits."""
    decoded = records.decode(select_topics(log), dedupe=False)
    return records.accepted_events(decoded).where(F.col("kind") == "phone").select(
        *RECORD_ID, "customer_key", "ts", digits_only(F.col("phone.phoneNumber")).alias("phone"))


def run_screening(spark: SparkSession, log: str | DataFrame, holders: DataFrame, work: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Write each phone update with the number of other customers that hold its number.

    ``holders`` are (phone, customer_key) of the stored profiles, written beforehand:
    every batch reads them.
    """
    def screen(batch: DataFrame, number: int) -> None:
        screened = holdings.other_holders(batch, holders)
        sinks.write_version(screened, f"{work}/screened", number)

    distinct = read_log_stream(spark, log, max_files_per_trigger).dropDuplicates(RECORD_ID)
    query = (phone_events(distinct).writeStream
             .foreachBatch(screen)
             .option("checkpointLocation", f"{work}/checkpoints/screening")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def screened_updates(spark: SparkSession, work: str) -> DataFrame:
    return sinks.read_all(spark, f"{work}/screened").select(
        *RECORD_ID, "customer_key", "ts", "phone", "other_holders")


class AlertBatch:
    """Numbers the new holders of each phone after those of earlier batches.

    A phone's number of holders and its last one are kept in a state table. New
    holders of one phone are numbered in parallel, by ranges of their record times.
    """

    def __init__(self, work: str):
        self.work = work

    def __call__(self, batch: DataFrame, number: int) -> None:
        spark, state = batch.sparkSession, f"{self.work}/phone_state"
        new = ordering.sequence(
            batch.withColumn("ts", F.coalesce("ts", F.timestamp_seconds(F.lit(0)))), ["phone"],
            [F.col("ts"), F.col("customer_key")], ordering.time_block("ts", holdings.DAY_MS),
            number_col="place", prev_cols=["customer_key"]).persist()
        known = sinks.read_state(spark, state, ["phone"], number)
        if known is None:
            known = spark.createDataFrame([], "phone string, holders bigint, last_holder string")
        placed = new.join(known, "phone", "left").select(
            "phone", (F.coalesce("holders", F.lit(0)) + F.col("place")).alias("holders"),
            F.col("customer_key").alias("new_holder"),
            F.coalesce("prev_customer_key", "last_holder").alias("previous_holder")).persist()
        sinks.write_version(placed.where(F.col("holders") > 1), f"{self.work}/alerts", number)
        last = placed.groupBy("phone").agg(F.max("holders").alias("holders"),
                                           F.max_by("new_holder", "holders").alias("last_holder"))
        sinks.write_state(last, state, ["phone"], number)
        placed.unpersist()
        new.unpersist()


def run_alerts(spark: SparkSession, log: str | DataFrame, work: str,
               max_files_per_trigger: int | None = None) -> None:
    """Write an alert for every further customer that takes a phone number."""
    events = phone_events(read_log_stream(spark, log, max_files_per_trigger))
    takers = (events.where(F.col("phone").isNotNull()).dropDuplicates(["phone", "customer_key"])
              .select("phone", "customer_key", "ts"))
    query = (takers.writeStream.foreachBatch(AlertBatch(work))
             .option("checkpointLocation", f"{work}/checkpoints/alerts")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def phone_alerts(spark: SparkSession, work: str) -> DataFrame:
    return sinks.read_all(spark, f"{work}/alerts").select("phone", "holders", "new_holder", "previous_holder")
