"""The shared-phone job as a second stream over profile records.

It reads the profile topic (records in the log schema whose value is the
whole profile as JSON) from the earliest record. Each profile is unnested
to (normalised phone, customer id, version start). The state holds one row per
phone and customer with the earliest start, so a number that very many
customers share makes many small rows, not one large one, and a republished
profile changes nothing. No watermark and no expiry: holders are never
withdrawn. Each micro-batch writes the changed rows as batch version
``<batch id>``; the lists of holders are built when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens import schemas
from custlens.operators.shared import customers_per_phone, digits_only, shared_phones
from custlens.sources import sinks
from custlens.sources.log import read_log_stream

PROFILE_VALUE = (
    "struct<customerId:string,phones:array<struct<start:string,end:string,"
    f"element:{schemas.PHONE.simpleString()}>>>")

VECTORIZED_READER = "spark.sql.parquet.enableVectorizedReader"


def phone_holds(profile_records: DataFrame) -> DataFrame:
    """(phone, customer_id, start) for every phone version of every profile."""
    p = profile_records.select(F.from_json(F.col("value").cast("string"), PROFILE_VALUE).alias("p"))
    v = p.select(F.col("p.customerId").alias("customer_id"), F.explode("p.phones").alias("x"))
    held = v.where(F.col("customer_id").isNotNull() & F.col("x.element.phoneNumber").isNotNull())
    return held.select(digits_only(F.col("x.element.phoneNumber")).alias("phone"), "customer_id",
                       F.to_timestamp("x.start").alias("start"))


def run_shared_phone_stream(spark: SparkSession, profile_log: str | DataFrame, work: str,
                            max_files_per_trigger: int | None = None) -> None:
    """Read all profile records there are and keep the first hold per phone and customer.

    A profile can take megabytes and the vectorized reader holds thousands of rows at
    once, so this stream reads row by row.
    """
    stream = read_log_stream(spark, profile_log, max_files_per_trigger)
    firsts = phone_holds(stream).groupBy("phone", "customer_id").agg(F.min("start").alias("first_start"))
    writer = (firsts.writeStream.outputMode("update")
              .foreachBatch(lambda batch, number: sinks.write_version(batch, f"{work}/phone_holders", number))
              .option("checkpointLocation", f"{work}/checkpoints/phone_holders")
              .trigger(availableNow=True))
    vectorized = spark.conf.get(VECTORIZED_READER)
    spark.conf.set(VECTORIZED_READER, "false")
    try:
        # Each batch reads files by the session's settings at that time.
        writer.start().awaitTermination()
    finally:
        spark.conf.set(VECTORIZED_READER, vectorized)


def alert_table(spark: SparkSession, work: str) -> DataFrame:
    """Phones with more than one holder, holders in first-seen order."""
    pairs = sinks.read_latest(spark, f"{work}/phone_holders", ["phone", "customer_id"])
    return shared_phones(customers_per_phone(pairs))
