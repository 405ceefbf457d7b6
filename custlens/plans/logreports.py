"""Reports on the update log: offsets, volumes, lateness, gaps, retries, skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.operators import forecast, logstats
from custlens.plans import common
from custlens.session import run_folder
from custlens.sources import sinks

# Instant the offset reports read from by default, as an instant and as the
# zoned text the report job takes.
SINCE = "2026-03-15T00:00:00Z"
SINCE_TEXT = "2026-03-15 00:00:00 UTC"


def offsets_at_time(spark: SparkSession, folder: str, instant: str = SINCE) -> DataFrame:
    """Per topic partition, the first offset whose record time is at or after an instant, or -1."""
    return logstats.offsets_at_time(common.log(spark, folder), F.lit(instant).cast("timestamp"))


def end_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition, the next offset to be written (largest + 1)."""
    return logstats.end_offsets(common.log(spark, folder))


def messages_since(spark: SparkSession, folder: str, since: str = SINCE_TEXT) -> DataFrame:
    """Messages per topic since a zoned time text, as end minus start offset per partition."""
    return logstats.messages_since(common.log(spark, folder), logstats.parse_zoned_time(since))


def messages_since_report(spark: SparkSession, folder: str, since: str = SINCE_TEXT) -> DataFrame:
    """Per-partition start, end and count since a time, plus one total row per topic."""
    return logstats.messages_since_report(common.log(spark, folder),
                                          logstats.parse_zoned_time(since))


def topic_inventory(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Configured topics with settings and log usage, also written as CSV."""
    out_dir = out_dir or run_folder(spark, "topic-inventory")
    # One row per topic, written once for both outputs.
    listing = common.materialize(spark, logstats.topic_inventory(
        common.table(spark, folder, "topic_catalog"), common.log(spark, folder)))
    sinks.write_table(listing.coalesce(1), f"{out_dir}/topics", fmt="csv")
    return listing


def partition_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: processed and dropped records, distinct keys and lateness."""
    return logstats.partition_health(common.decoded(spark, folder))


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct keys per topic partition, estimated with HyperLogLog++ for large logs."""
    return logstats.approx_distinct_keys(common.located(spark, folder))


def approx_lateness_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p95 and p99 record lateness per topic partition."""
    return logstats.approx_lateness_quantiles(common.located(spark, folder))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Holes in each partition offset sequence, which make offset arithmetic overcount."""
    return logstats.offset_gaps(common.log(spark, folder))


def producer_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Records repeating the key and value of the record just before them (producer retries)."""
    return logstats.producer_retries(common.log(spark, folder))


def hot_keys(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The keys with the most records, which decide skew in every keyed job."""
    return logstats.hot_keys(common.located(spark, folder), k)


def updates_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted updates and distinct customers per record-time hour and event kind."""
    return logstats.updates_per_hour(common.accepted(spark, folder))


def throughput_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-hour record volume per topic, from the log's hourly history."""
    return forecast.next_hour_forecast(forecast.hourly_volume(common.located(spark, folder)))


def key_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Customer keys spelled more than one way (case, padding)."""
    return logstats.key_spelling_variants(common.located(spark, folder))
