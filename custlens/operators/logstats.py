"""Reports on the log itself: offsets, volumes, lateness, gaps and retries.

Offsets are positions within a topic partition. "Messages since T" is an
offset difference, as a log client computes it: it counts later records
with older timestamps and offset holes too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlens.operators import ordering
from custlens.operators.records import is_accepted, with_stream_ts
from custlens.sources.log import RECORD_ID, distinct_records

TP = ["topic", "partition"]

# Pattern of the zoned time text that "messages since" takes.
ZONED_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss z"


def parse_zoned_time(text: str) -> F.Column:
    return F.to_timestamp(F.lit(text), ZONED_TIME_FORMAT)


def partition_offsets(log: DataFrame, instant: F.Column) -> DataFrame:
    """Per topic partition: first offset at or after ``instant`` (-1 if none)
    and the end offset (largest + 1). Both are plain partial aggregates."""
    return log.groupBy(*TP).agg(
        F.coalesce(F.min(F.when(F.col("timestamp") >= instant, F.col("offset"))),
                   F.lit(-1)).cast("bigint").alias("start_offset"),
        (F.max("offset") + 1).cast("bigint").alias("end_offset"))


def offsets_at_time(log: DataFrame, instant: F.Column) -> DataFrame:
    return partition_offsets(log, instant).select(*TP, "start_offset")


def end_offsets(log: DataFrame) -> DataFrame:
    return log.groupBy(*TP).agg((F.max("offset") + 1).cast("bigint").alias("end_offset"))


def messages_since_by_partition(log: DataFrame, instant: F.Column) -> DataFrame:
    p = partition_offsets(log, instant)
    count = F.when(F.col("start_offset") >= 0, F.col("end_offset") - F.col("start_offset")) \
        .otherwise(F.lit(0))
    return p.withColumn("count", count.cast("bigint"))


def messages_since(log: DataFrame, instant: F.Column) -> DataFrame:
    return (messages_since_by_partition(log, instant).groupBy("topic")
            .agg(F.sum("count").cast("bigint").alias("messages")))


def messages_since_report(log: DataFrame, instant: F.Column) -> DataFrame:
    """Per-partition rows plus one total row per topic (partition null)."""
    parts = messages_since_by_partition(log, instant)
    totals = parts.groupBy("topic").agg(F.sum("count").cast("bigint").alias("count")).select(
        "topic", F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("start_offset"),
        F.lit(None).cast("bigint").alias("end_offset"), "count")
    return parts.select("topic", "partition", "start_offset", "end_offset", "count") \
        .unionByName(totals)


def config_value(configs: F.Column, key: str) -> F.Column:
    """Value of ``key`` in comma-separated ``key=value`` text, null if absent."""
    m = F.str_to_map(configs, F.lit(","), F.lit("="))
    return F.try_element_at(m, F.lit(key))


def topic_inventory(catalog: DataFrame, log: DataFrame) -> DataFrame:
    """Every configured topic with its settings and the log's data per topic."""
    records = distinct_records(log.select(*RECORD_ID))
    used = records.groupBy("topic").agg(
        F.count_distinct("partition").alias("partitions_with_data"),
        F.count(F.lit(1)).alias("records"))
    return catalog.join(used, "topic", "left").select(
        "topic", "partitions", "replication_factor",
        config_value(F.col("configs"), "cleanup.policy").alias("cleanup_policy"),
        F.coalesce("partitions_with_data", F.lit(0)).cast("bigint").alias("partitions_with_data"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"))


def with_lateness(decoded: DataFrame) -> DataFrame:
    """Lateness in ms: the partition's running maximum time minus the record's."""
    d = decoded if "stream_ts" in decoded.columns else with_stream_ts(decoded)
    return d.withColumn("lateness_ms",
                        F.unix_millis("stream_ts") - F.unix_millis("record_ts"))


def partition_health(decoded: DataFrame) -> DataFrame:
    """Per topic partition: processed, dropped, distinct keys and lateness."""
    d = with_lateness(decoded)
    return d.groupBy(*TP).agg(
        F.count_if(is_accepted()).cast("bigint").alias("processed"),
        F.count_if(~is_accepted()).cast("bigint").alias("dropped"),
        F.count_distinct("key_text").cast("bigint").alias("distinct_keys"),
        F.count_if(F.col("lateness_ms") > 0).cast("bigint").alias("late_records"),
        F.max("lateness_ms").cast("bigint").alias("max_lateness_ms"))


def approx_distinct_keys(decoded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys per topic partition."""
    return decoded.groupBy(*TP).agg(
        F.approx_count_distinct("key_text", rsd).cast("double").alias("approx_keys"))


def approx_lateness_quantiles(decoded: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 lateness per topic partition (rank error
    about 1/accuracy of the count)."""
    d = with_lateness(decoded)
    q = F.percentile_approx("lateness_ms", [0.5, 0.95, 0.99], accuracy)
    return d.groupBy(*TP).agg(q.alias("q")).select(
        *TP, F.col("q")[0].cast("double").alias("p50_ms"),
        F.col("q")[1].cast("double").alias("p95_ms"),
        F.col("q")[2].cast("double").alias("p99_ms"))


def offset_gaps(log: DataFrame) -> DataFrame:
    """Holes between consecutive present offsets of each partition."""
    offsets = distinct_records(log.select(*RECORD_ID))
    nxt = ordering.sequence(offsets, TP, [F.col("offset")], ordering.offset_block("offset"),
                            next_cols=["offset"])
    gaps = nxt.where(F.col("next_offset") - F.col("offset") > 1)
    return gaps.select(*TP, F.col("offset").alias("after_offset"), "next_offset",
                       (F.col("next_offset") - F.col("offset") - 1).alias("missing"))


def producer_retries(log: DataFrame) -> DataFrame:
    """Records repeating the key and value of the record just before them."""
    records = distinct_records(log.select(*RECORD_ID, "key", "value"))
    prev = ordering.sequence(records, TP, [F.col("offset")], ordering.offset_block("offset"),
                             prev_cols=["offset", "key", "value"])
    same = (F.col("key").isNotNull() & F.col("value").isNotNull()
            & (F.col("key") == F.col("prev_key")) & (F.col("value") == F.col("prev_value")))
    return prev.where(same).select(*TP, "offset", F.col("prev_offset").alias("first_offset"))


def hot_keys(decoded: DataFrame, k: int = 10) -> DataFrame:
    """The k keys with most distinct records and their share of keyed records.

    The total is a scalar subquery, evaluated once; the ranking window sees
    only the k rows the top-k sort keeps.
    """
    keyed = decoded.where(F.col("key_text").isNotNull())
    counts = keyed.groupBy("key_text").agg(F.count(F.lit(1)).alias("records"))
    total = keyed.select(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.col("records").desc(), F.col("key_text").asc()).limit(k)
    w = Window.orderBy(F.col("records").desc(), F.col("key_text").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "key_text",
                      F.col("records").cast("bigint"),
                      (F.col("records") / total).cast("double").alias("share"))


def updates_per_hour(merged: DataFrame) -> DataFrame:
    """Accepted events and distinct customers per record-time hour and kind."""
    return merged.groupBy(F.date_trunc("hour", "ts").alias("hour"), "kind").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_distinct("customer_key").cast("bigint").alias("customers"))


def customer_activity(merged: DataFrame) -> DataFrame:
    """Per key: accepted events of each kind, first and last record time."""
    return merged.groupBy("customer_key").agg(
        *[F.count_if(F.col("kind") == k).cast("bigint").alias(f"{k}_events")
          for k in ("name", "email", "phone", "customer")],
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def key_spelling_variants(decoded: DataFrame) -> DataFrame:
    """Keys that differ only in case or surrounding spaces.

    Such spellings are distinct keys to every keyed job, so one customer's
    updates split across profiles. One row per normalised key (trimmed,
    lower case) with more than one spelling: the spellings and the records
    under each normalised key. ``collect_set`` is bounded by the number of
    spellings of one key, not by its record count.
    """
    keyed = decoded.where(F.col("key_text").isNotNull())
    norm = F.lower(F.trim("key_text"))
    per = keyed.groupBy(norm.alias("normalized_key")).agg(
        F.count_distinct("key_text").cast("bigint").alias("spellings"),
        F.array_sort(F.collect_set("key_text")).alias("variants"),
        F.count(F.lit(1)).cast("bigint").alias("records"))
    return per.where(F.col("spellings") > 1)
