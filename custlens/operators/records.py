"""Decoding, triage and arrival order of update-log records.

``decode`` turns each distinct log record into a typed event or a rejection
reason. ``merge_updates`` keeps the accepted events (a key and no reason)
and numbers each key's events in arrival order. Arrival order across the
three topics is ``(stream_ts, topic, offset)``, where ``stream_ts`` is the
largest record time seen so far in the record's topic partition: offsets
order records within a partition, and the running clock interleaves the
partitions of different topics the way a stream processor reading them
together would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlens.functions import codec
from custlens.operators import ordering
from custlens.sources.log import RECORD_ID, UPDATE_TOPICS, distinct_records, select_topics, utf8_text

EVENT_COLUMNS = ["kind", "customer_id", "name", "email", "phone"]


def decode(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per distinct record with its decoded event or rejection reason.

    Columns: topic, partition, offset, record_ts, key, key_text, kind,
    customer_id, name, email, phone, payload_ts, reason. With ``dedupe``
    off the caller has already dropped copies (a stream does so with state).
    """
    records = log.select("key", "value", *RECORD_ID, "timestamp")
    if dedupe:
        records = distinct_records(records)
    base = records.select(*RECORD_ID, F.col("timestamp").alias("record_ts"), "key",
                          utf8_text("key").alias("key_text"), "value")
    return codec.decode_columns(base, "value").drop("value")


def located(log: DataFrame) -> DataFrame:
    """One row per distinct record with its place, time and key; no value is read."""
    records = distinct_records(log.select("key", *RECORD_ID, "timestamp"))
    return records.select(*RECORD_ID, F.col("timestamp").alias("record_ts"),
                          utf8_text("key").alias("key_text"))


def decode_log_table(log: DataFrame) -> DataFrame:
    """The decode result in its published column order (no raw key)."""
    return decode(log).select(*RECORD_ID, "record_ts", "key_text", *EVENT_COLUMNS,
                              "payload_ts", "reason")


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Location and cause of every undecodable record; never its key or value."""
    return (decoded.where(F.col("reason").isNotNull())
            .select(*RECORD_ID, "record_ts", "reason"))


def is_accepted() -> F.Column:
    return F.col("reason").isNull() & F.col("key_text").isNotNull()


def with_stream_ts(decoded: DataFrame) -> DataFrame:
    """Add ``stream_ts``: the running maximum record time per topic partition
    in offset order, computed in offset blocks so a hot partition still
    spreads over many tasks."""
    return ordering.running_max(decoded, ["topic", "partition"], "offset", "record_ts",
                                "stream_ts")


def accepted_events(decoded: DataFrame, topics=UPDATE_TOPICS) -> DataFrame:
    """Accepted events of the update topics, in no order."""
    return select_topics(decoded, topics).where(is_accepted()).select(
        F.col("key_text").alias("customer_key"), *RECORD_ID,
        F.date_trunc("millisecond", "record_ts").alias("ts"), *EVENT_COLUMNS)


def merge_updates(decoded: DataFrame, topics=UPDATE_TOPICS) -> DataFrame:
    """Accepted events of the update topics, numbered per key in arrival order.

    ``seq`` counts 1, 2, ... per ``customer_key`` in ``(stream_ts, topic,
    offset)`` order; ``ts`` is the record time at millisecond precision (the
    payload time is discarded). Keys with very many events are numbered in
    minute blocks of ``stream_ts``, so a key holding a large share of the log is
    not sorted by one task.
    """
    chosen = select_topics(decoded, topics)
    keys = chosen.where(is_accepted()).select(F.col("key_text").alias("customer_key"))
    d = with_stream_ts(chosen)
    accepted = d.where(is_accepted()).select(
        F.col("key_text").alias("customer_key"), *RECORD_ID,
        F.date_trunc("millisecond", "record_ts").alias("ts"), "stream_ts", *EVENT_COLUMNS)
    numbered = ordering.sequence(
        accepted, ["customer_key"], [F.col("stream_ts"), F.col("topic"), F.col("offset")],
        block=ordering.time_block("stream_ts"), number_col="seq",
        large=ordering.large_groups(keys, ["customer_key"]))
    return numbered.select("customer_key", "seq", *RECORD_ID, "ts", "stream_ts", *EVENT_COLUMNS)


def stage_counts(log: DataFrame, decoded: DataFrame) -> DataFrame:
    """Records per topic at each stage: read, copies, rejected (per reason),
    null_key and accepted; zero counts are left out."""
    read = log.groupBy("topic").agg(F.count(F.lit(1)).alias("read"))
    distinct = decoded.groupBy("topic").agg(
        F.count(F.lit(1)).alias("distinct"),
        F.count_if(F.col("reason").isNull() & F.col("key_text").isNull()).alias("null_key"),
        F.count_if(is_accepted()).alias("accepted"))
    per_topic = read.join(distinct, "topic", "left")
    null_reason = F.lit(None).cast("string")
    def stage(name: str, count: F.Column) -> F.Column:
        return F.struct(F.lit(name).alias("stage"), null_reason.alias("reason"),
                        count.cast("bigint").alias("records"))

    rows = per_topic.select("topic", F.explode(F.array(
        stage("read", F.col("read")),
        stage("copies", F.col("read") - F.coalesce("distinct", F.lit(0))),
        stage("null_key", F.coalesce("null_key", F.lit(0))),
        stage("accepted", F.coalesce("accepted", F.lit(0))),
    )).alias("s")).select("topic", "s.stage", "s.reason", "s.records")
    rejected = (decoded.where(F.col("reason").isNotNull())
                .groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("records"))
                .select("topic", F.lit("rejected").alias("stage"), "reason", "records"))
    return rows.unionByName(rejected).where(F.col("records") > 0).select(
        "topic", "stage", "reason", F.col("records").cast("bigint"))


def drops(decoded_with_clock: DataFrame) -> DataFrame:
    """Dropped records (a reason or a null key) with their task and clock.

    The clock of a record is the running maximum record time of its task in
    ``(stream_ts, topic, offset)`` order, which equals its ``stream_ts``.
    """
    return decoded_with_clock.where(~is_accepted()).select(
        F.col("partition").alias("task_partition"), "topic", "offset",
        F.coalesce("reason", F.lit("null_key")).alias("reason"),
        F.col("stream_ts").alias("clock"))


def score_drops(new_drops: DataFrame, window_s: int = 30, threshold: float = 0.1,
                earlier: DataFrame | None = None) -> DataFrame:
    """Guard decision for each of ``new_drops``.

    ``earlier_drops`` counts the task's drops before the record (in clock,
    topic, offset order) whose clock lies within the last ``window_s``
    seconds; ``earlier`` adds drops seen before (say, in earlier stream
    batches) that count but are not scored. Drops are grouped by task and
    window-sized clock block; each block also sees the previous block's
    drops, which is all any row can reach, so no task holds more than two
    windows of drops.
    """
    w_ms = window_s * 1000
    scored_rows = new_drops.withColumn("_own", F.lit(True))
    if earlier is not None:
        scored_rows = scored_rows.unionByName(earlier.withColumn("_own", F.lit(False)))
    rows = scored_rows.withColumn("clock_ms", F.unix_millis("clock")).withColumn(
        "_blk", F.floor(F.col("clock_ms") / F.lit(w_ms)))
    halo = rows.withColumn("_blk", F.col("_blk") + 1).withColumn("_own", F.lit(False))
    both = rows.unionByName(halo)
    w = Window.partitionBy("task_partition", "_blk").orderBy("clock_ms", "topic", "offset")
    old = (Window.partitionBy("task_partition", "_blk").orderBy("clock_ms")
           .rangeBetween(Window.unboundedPreceding, -w_ms))
    scored = both.withColumn("_before", F.row_number().over(w) - 1).withColumn(
        "_stale", F.count(F.lit(1)).over(old))
    out = scored.where("_own").select(
        "task_partition", "topic", "offset", "reason", "clock",
        (F.col("_before") - F.col("_stale")).cast("bigint").alias("earlier_drops"))
    rate = F.col("earlier_drops") / F.lit(float(window_s))
    return out.withColumn("rate", rate).withColumn("over_threshold", rate > F.lit(threshold))


def error_rate_guard(decoded: DataFrame, window_s: int = 30, threshold: float = 0.1,
                     topics=UPDATE_TOPICS) -> DataFrame:
    """Drop-rate check for every dropped record (a reason or a null key).

    A task is a partition number across the topics. ``over_threshold`` is
    ``earlier_drops / window_s > threshold``; see ``score_drops``.
    """
    return score_drops(drops(with_stream_ts(select_topics(decoded, topics))), window_s, threshold)


def encode_events(merged: DataFrame) -> DataFrame:
    """Accepted events as tagged JSON records keyed by customer, for replay."""
    value = codec.encode_event(F.col("kind"), F.col("customer_id"), F.col("name"),
                               F.col("email"), F.col("phone"), F.col("ts"))
    return merged.select("topic", F.col("partition").alias("source_partition"),
                         F.col("offset").alias("source_offset"),
                         F.col("customer_key").alias("key"), value.alias("value"))


def update_feed(decoded: DataFrame, topics=UPDATE_TOPICS) -> DataFrame:
    """Decodable records of the update topics as a console viewer shows them,
    null keys included, with the event re-encoded as JSON."""
    value = codec.encode_event(F.col("kind"), F.col("customer_id"), F.col("name"),
                               F.col("email"), F.col("phone"), F.col("payload_ts"))
    return (select_topics(decoded, topics).where(F.col("reason").isNull())
            .select(*RECORD_ID, F.col("record_ts").alias("timestamp"), "key_text",
                    value.alias("value_json")))


def topic_scan(log: DataFrame, topic: str = "phone-updates") -> DataFrame:
    """One topic's records once each, key and value as text (null if not UTF-8)."""
    one = log.where(F.col("topic") == topic).select("partition", "offset", "timestamp",
                                                     "key", "value")
    return distinct_records(one.withColumn("topic", F.lit(topic))).select(
        "partition", "offset", "timestamp",
        utf8_text("key").alias("key_text"), utf8_text("value").alias("value_text"))


def first_stops(decoded: DataFrame, places: DataFrame) -> DataFrame:
    """The first record of each partition that stops a strict job.

    Undecodable records do, and accepted phone events with a phone but no number.
    ``places`` holds topic, partition and offset of all distinct records; those
    before the stopping one are counted.
    """
    no_number = (F.col("topic").isin(*UPDATE_TOPICS) & is_accepted() & (F.col("kind") == "phone")
                 & F.col("phone").isNotNull() & F.col("phone.phoneNumber").isNull())
    stops = (decoded.withColumn("reason", F.coalesce("reason", F.when(no_number, "null_phone_number")))
             .where(F.col("reason").isNotNull()).groupBy("topic", "partition")
             .agg(F.min("offset").alias("first"), F.min_by("reason", "offset").alias("reason")))
    return (places.select(*RECORD_ID).join(stops, ["topic", "partition"])
            .groupBy("topic", "partition", F.col("first").alias("offset"), "reason")
            .agg(F.count_if(F.col("offset") < F.col("first")).alias("records_before")))


def repartition_records(records: DataFrame, partitions: int) -> DataFrame:
    """Distinct log records moved to ``partitions`` partitions per topic.

    The key alone picks the partition; records without a key follow their old
    partition. New offsets count from 0 and keep the order of the old ones
    within an old partition. Adds source_partition and source_offset.
    """
    target = F.when(F.col("key").isNull(), F.pmod("partition", F.lit(partitions))).otherwise(
        F.pmod(F.xxhash64("key"), F.lit(partitions)))
    moved = (records.withColumn("_target", target.cast("int"))
             .withColumnsRenamed({"partition": "source_partition", "offset": "source_offset",
                                  "_target": "partition"}))
    block = F.struct("source_partition", ordering.offset_block("source_offset"))
    numbered = ordering.sequence(moved, ["topic", "partition"], ["source_partition", "source_offset"],
                                 block, "offset")
    return numbered.withColumn("offset", F.col("offset") - 1)
