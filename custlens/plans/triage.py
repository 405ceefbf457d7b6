"""Log triage jobs: decode, dead-letter, merge and guard the update log.

Each function takes a session and the folder holding the tables and returns
a DataFrame. Jobs that also write tables take an output folder; without
one they write under a fresh folder in the session's shared work root.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from custlens.operators import records, recovery
from custlens.plans import common
from custlens.session import run_folder
from custlens.sources import sinks
from custlens.sources.log import RECORD_ID, distinct_records


class DropRateExceeded(RuntimeError):
    """Raised when the error-rate guard trips; names the tripping record."""

    def __init__(self, topic: str, partition: int, offset: int, reason: str, rate: float):
        super().__init__(
            f"drop rate {rate:.3f}/s over the limit at {topic}-{partition}@{offset} ({reason})")
        self.topic, self.partition, self.offset, self.reason = topic, partition, offset, reason


class StrictModeStop(RuntimeError):
    """Raised in strict mode; names the first bad record of each partition."""

    def __init__(self, stops: list):
        super().__init__("; ".join(
            f"{s['topic']}-{s['partition']}@{s['offset']} ({s['reason']})" for s in stops))
        self.stops = stops


def decode_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct record decoded into a typed event or a rejection reason."""
    return records.decode_log_table(common.log(spark, folder))


def dead_letters(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Location and cause of each undecodable record, never its key or value.

    They are written as a new version of the table ``<out_dir>/dead_letters``,
    which is what the job returns.
    """
    path = f"{out_dir or run_folder(spark, 'dead-letters')}/dead_letters"
    letters = records.dead_letters(common.decoded(spark, folder, keep=False))
    sinks.write_version(letters, path, int(time.time() * 1000))
    return sinks.read_latest(spark, path, RECORD_ID)


def merged_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted events of the three topics, numbered per key in arrival order."""
    return common.merged(spark, folder)


def topic_scan(spark: SparkSession, folder: str, topic: str = "phone-updates") -> DataFrame:
    """One topic's records, once each, with key and value as text."""
    return records.topic_scan(common.log(spark, folder), topic)


def update_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Decodable updates of all three topics as a console viewer shows them."""
    return records.update_feed(common.decoded(spark, folder, keep=False))


def error_rate_guard(spark: SparkSession, folder: str, window_s: int = 30,
                     threshold: float = 0.1) -> DataFrame:
    """Drop-rate decision for every dropped record."""
    return records.error_rate_guard(common.decoded(spark, folder), window_s, threshold)


def encode_events(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted events as tagged JSON keyed by customer, ready for replay."""
    return records.encode_events(common.accepted(spark, folder))


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per topic at each stage of the profile job."""
    return records.stage_counts(common.log(spark, folder), common.decoded(spark, folder))


def first_breach(guard: DataFrame):
    """The first over-threshold drop in guard order, or None (a top-1 sort)."""
    rows = (guard.where("over_threshold").orderBy("clock", "topic", "offset", "task_partition")
            .limit(1).collect())
    return rows[0] if rows else None


def quarantine(spark: SparkSession, decoded: DataFrame, out_dir: str,
               window_s: int = 30, threshold: float = 0.1) -> DataFrame:
    """Write the dead-letter table, enforce the guard, return accepted events.

    Dead letters and drop counts are written as a new version of their
    tables under ``out_dir``; read them with ``sinks.read_latest``.

    ``decoded`` is read several times, so callers write it once before.

    Raises ``DropRateExceeded`` at the first over-threshold drop.
    """
    run = int(time.time() * 1000)
    sinks.write_version(records.dead_letters(decoded), f"{out_dir}/dead_letters", run)
    # Null-key drops, rejections and accepted records per topic.
    counts = records.stage_counts(decoded.select(*RECORD_ID), decoded)
    sinks.write_version(counts.where("stage IN ('null_key', 'rejected', 'accepted')"),
                        f"{out_dir}/drop_counts", run)
    breach = first_breach(records.error_rate_guard(decoded, window_s, threshold))
    if breach is not None:
        raise DropRateExceeded(breach["topic"], breach["task_partition"], breach["offset"],
                               breach["reason"], breach["rate"])
    return records.merge_updates(decoded)


def decode_and_quarantine(spark: SparkSession, folder: str, out_dir: str | None = None,
                          window_s: int = 30, threshold: float = 0.1) -> DataFrame:
    """The triage job: dead letters written, guard applied, accepted events out."""
    out_dir = out_dir or run_folder(spark, "triage")
    merged = quarantine(spark, common.decoded(spark, folder), out_dir, window_s, threshold)
    return merged.drop("stream_ts")


def strict_profile_check(spark: SparkSession, folder: str) -> DataFrame:
    """The first record of each partition that would stop a strict profile job."""
    decoded = common.decoded(spark, folder)
    return records.first_stops(decoded, decoded)


def require_clean(decoded: DataFrame) -> None:
    """Raise ``StrictModeStop`` if any record is bad (one row per partition is read)."""
    stops = records.first_stops(decoded, decoded).orderBy("topic", "partition").collect()
    if stops:
        raise StrictModeStop(stops)


def repartition_topics(spark: SparkSession, folder: str, partitions: int = 8,
                       out_dir: str | None = None) -> DataFrame:
    """Move the log to more partitions per topic, and tell where each record went.

    The moved records are written in the log schema to ``<out_dir>/update_log``.
    """
    log = common.log(spark, folder)
    path = f"{out_dir or run_folder(spark, 'repartition')}/update_log"
    moved = records.repartition_records(common.materialize(spark, distinct_records(log)), partitions)
    sinks.write_table(moved.select(*log.columns), path)
    return moved.select("topic", "source_partition", "source_offset", "partition", "offset",
                        "key", "timestamp")


def dropped_record_recovery(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every dropped record, with its event where the topic and the value still tell it.

    Recovered events are added to the log table ``<out_dir>/recovered``, in the places
    of the dropped records, and places and reasons of the others to ``<out_dir>/lost``.
    A rerun adds only what is not there yet.
    """
    out_dir = out_dir or run_folder(spark, "recovery")
    found = common.materialize(spark, recovery.recover(common.log(spark, folder)))
    sinks.append_new(recovery.as_log(found), f"{out_dir}/recovered", RECORD_ID)
    sinks.append_new(found.where("not recovered").select(*RECORD_ID, "record_ts", "reason"),
                     f"{out_dir}/lost", RECORD_ID)
    return found.drop("record_ts")
