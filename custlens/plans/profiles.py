"""Profile jobs: histories, profiles, changelogs and stored-state merges."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.operators import history, logstats, ordering, profiles, shared
from custlens.plans import common, triage
from custlens.session import run_folder
from custlens.sources import sinks

# Instant the point-in-time view reads at by default.
AS_OF = "2026-03-15T00:00:00Z"

PROFILE_TOPIC = "customer-profiles"


def attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per version of each customer's names, emails and phones."""
    _, hist = common.versions(spark, folder)
    return history.flat_history(hist)


def history_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """The history ordered by version start instead of arrival."""
    _, hist = common.versions(spark, folder, order="event_time")
    return history.flat_history(hist)


def customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The customer id of each key: the first non-null id among its accepted events."""
    return profiles.customer_ids(common.merged(spark, folder))


def current_name(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's current name: the payload of its last name event, even a null one."""
    return profiles.current_names(common.merged(spark, folder))


def customer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One nested profile per customer key."""
    merged, hist = common.versions(spark, folder)
    return profiles.customer_profiles(merged, hist)


def customer_profile_build(spark: SparkSession, folder: str, out_dir: str | None = None,
                           window_s: int = 30, threshold: float = 0.1,
                           strict: bool = False) -> DataFrame:
    """The batch profile job: triage, fold, and upsert the profile table.

    With ``strict`` any bad record fails the job before it writes anything.

    Dead letters go to ``<out_dir>/dead_letters``; the profile table at
    ``<out_dir>/profiles`` takes this run as a new version, so the latest row
    per key is the profile and a rerun on the same log changes nothing.
    """
    out_dir = out_dir or run_folder(spark, "profile-build")
    decoded = common.decoded(spark, folder)
    if strict:
        triage.require_clean(decoded)
    merged = triage.quarantine(spark, decoded, out_dir, window_s, threshold)
    merged = common.materialize(spark, merged)
    hist = history.versions(merged)
    built = profiles.customer_profiles(merged, hist)
    sinks.write_version(built, f"{out_dir}/profiles", int(time.time() * 1000))
    return sinks.read_latest(spark, f"{out_dir}/profiles", ["customer_key"])


def profile_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The whole profile after each accepted event."""
    merged, hist = common.versions(spark, folder)
    return profiles.profile_changelog(merged, hist)


def profile_deltas(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Publish what each event changes, keyed by customer, as ``<out_dir>/profile-deltas``.

    ``operators.profiles.replay`` builds the profiles at any event from that table.
    """
    path = f"{out_dir or run_folder(spark, 'profile-deltas')}/profile-deltas"
    sinks.write_table(profiles.profile_deltas(common.merged(spark, folder, keep=True)), path)
    return spark.read.parquet(path)


def numbered_events(merged: DataFrame) -> DataFrame:
    """Accepted events with the offset of their profile in the profile topic.

    Partition: the key's partition in the update topics. Offsets number each
    partition's records from 0 in (stream time, key, seq) order, which keeps
    each key's seq order; the numbering runs in minute blocks.
    """
    events = merged.select("customer_key", "seq", "kind", "customer_id", "partition", "stream_ts", "ts")
    return ordering.sequence(
        events, ["partition"], [F.col("stream_ts"), F.col("customer_key"), F.col("seq")],
        ordering.time_block("stream_ts"), number_col="_pos").withColumn("offset", F.col("_pos") - 1).drop("_pos")


def profile_records(events: DataFrame, hist: DataFrame) -> DataFrame:
    """The changelog of numbered events as profile-topic records in the log schema.

    Profiles are made last and from versions that are JSON text already, so none is
    sorted, shuffled or taken apart.
    """
    changelog = profiles.profile_changelog(events, hist, keep=["partition", "offset", "ts"],
                                           version=profiles.version_json)
    head = F.to_json(F.struct(F.lit("Customer360").alias("$type"), "customerId", "name"),
                     {"ignoreNullFields": "false"})
    histories = [part for a in ("names", "emails", "phones")
                 for part in (F.lit(f',"{a}":['), F.array_join(a, ","), F.lit("]"))]
    return changelog.select(
        F.lit(PROFILE_TOPIC).alias("topic"), "partition", "offset", F.col("customer_key").alias("key"), "seq",
        F.concat(F.substring(head, F.lit(1), F.length(head) - 1), *histories, F.lit("}")).alias("value"),
        F.col("ts").alias("timestamp"))


def profile_log_publish(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Publish the changelog to the profile topic folder in the log schema."""
    out_dir = out_dir or run_folder(spark, "profile-topic")
    merged, hist = common.versions(spark, folder)
    recs = profile_records(common.materialize(spark, numbered_events(merged)), hist)
    log_rows = recs.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        "topic", "partition", "offset", "timestamp", F.lit(0).alias("timestampType"))
    sinks.write_table(log_rows, f"{out_dir}/{PROFILE_TOPIC}", large_rows=True)
    return recs.select("topic", "partition", "offset", "key", "seq", "value")


def profile_as_of(spark: SparkSession, folder: str, instant: str = AS_OF) -> DataFrame:
    """Name, email and phone valid at an instant, per customer."""
    merged, hist = common.versions(spark, folder)
    keys = merged.select("customer_key").distinct()
    return history.as_of(hist, keys, instant)


def late_versions(spark: SparkSession, folder: str) -> DataFrame:
    """History versions that end before they start, with the gap in milliseconds."""
    _, hist = common.versions(spark, folder)
    return history.late_versions(hist)


def history_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Per attribute, keys and versions that break each history law."""
    _, hist = common.versions(spark, folder)
    return history.history_checks(hist)


def customer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, accepted events of each kind and the first and last record time."""
    return logstats.customer_activity(common.accepted(spark, folder))


def stored_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The stored profile snapshot parsed into the profile schema."""
    return profiles.parse_snapshot(common.table(spark, folder, "profile_snapshot"))


def merged_with_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Stored profiles with the whole log merged in (without writing)."""
    merged, hist = common.versions(spark, folder)
    return profiles.merge_snapshot(stored_profiles(spark, folder), merged, hist)


def profile_snapshot_merge(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Restart from stored profiles: merge the log in and upsert the table.

    The stored snapshot is written as the table's first version, the merged
    profiles of keys with new events as the next; keys without new events
    keep their stored row.
    """
    out_dir = out_dir or run_folder(spark, "profile-merge")
    table = f"{out_dir}/profiles"
    merged, hist = common.versions(spark, folder)
    stored = stored_profiles(spark, folder)
    sinks.write_version(stored, table, 0)
    touched = merged.select("customer_key").distinct()
    upserts = profiles.merge_snapshot(stored, merged, hist).join(touched, "customer_key", "left_semi")
    sinks.write_version(upserts, table, 1)
    return sinks.read_latest(spark, table, ["customer_key"])


def contact_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Versions and customers per attribute with each kind of dirty value
    (padding, case, missing domain, placeholders, extensions, country codes,
    non-ASCII digits, combining marks), to size normalisation work."""
    _, hist = common.versions(spark, folder)
    return history.contact_quality(hist)


def compacted_profiles(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merge the log into the stored profiles, then keep one version per customer.

    The compacted table is ``<out_dir>/profiles-compacted``; later loads go there
    as versions above 1.
    """
    out_dir = out_dir or run_folder(spark, "profile-compaction")
    profile_snapshot_merge(spark, folder, out_dir)
    return sinks.compact(spark, f"{out_dir}/profiles", ["customer_key"],
                         f"{out_dir}/profiles-compacted", version=1)


def contact_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's latest email address and phone number per contact type."""
    return profiles.latest_contacts(merged_with_snapshot(spark, folder))


def unified_customers(spark: SparkSession, folder: str) -> DataFrame:
    """One profile per person, whose customer keys share email addresses."""
    known = common.materialize(spark, merged_with_snapshot(spark, folder))
    links = profiles.email_links(known).withColumnsRenamed(
        {"address": "phone", "customer_key": "customer_id"})
    persons = shared.identity_clusters(links).where("cluster_size > 1").select(
        F.col("customer_id").alias("customer_key"), F.col("cluster_id").alias("person_id"))
    return profiles.unify(known, persons)
