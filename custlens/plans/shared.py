"""Shared-value jobs: phones and emails held by several customers, clusters."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.operators import history, holdings, households, profiles, shared
from custlens.plans import common, triage
from custlens.plans.profiles import merged_with_snapshot, stored_profiles
from custlens.session import run_folder
from custlens.sources import sinks


def _phone_pairs(spark: SparkSession, folder: str) -> DataFrame:
    merged, hist = common.versions(spark, folder)
    versions = shared.phone_versions(hist, profiles.customer_ids(merged))
    return common.materialize(spark, shared.phone_pairs(versions))


def phone_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every phone version of every profile that holds a phone, with the customer id."""
    merged, hist = common.versions(spark, folder)
    return shared.phone_versions(hist, profiles.customer_ids(merged))


def phone_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (digits-only phone, customer id) pairs with first start and version count."""
    return _phone_pairs(spark, folder)


def customers_per_phone(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer id that has held each phone number, in first-seen order."""
    return shared.customers_per_phone(_phone_pairs(spark, folder))


def shared_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Phone numbers that more than one customer has held, customers in first-seen order."""
    return shared.shared_phones(shared.customers_per_phone(_phone_pairs(spark, folder)))


def shared_phone_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert each time a phone's list of holders grows to two or more."""
    pairs = _phone_pairs(spark, folder)
    return shared.shared_phone_alerts(pairs, shared.customers_per_phone(pairs))


def top_shared_phones(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The phone numbers held by the most customers (placeholders, fraud rings)."""
    return shared.top_values(shared.customers_per_phone(_phone_pairs(spark, folder)), "phone", k)


def shared_phone_detection(spark: SparkSession, folder: str, out_dir: str | None = None,
                           window_s: int = 30, threshold: float = 0.1) -> DataFrame:
    """The batch shared-phone job: triage, profiles, phone unnest, alert table.

    The alert table at ``<out_dir>/shared_phones`` takes this run as a new
    version keyed by phone; a rerun leaves the latest rows unchanged.
    """
    out_dir = out_dir or run_folder(spark, "shared-phones")
    merged = common.materialize(spark, triage.quarantine(
        spark, common.decoded(spark, folder), out_dir, window_s, threshold))
    hist = history.versions(merged)
    built = profiles.customer_profiles(merged, hist)
    sinks.write_version(built, f"{out_dir}/profiles", int(time.time() * 1000))
    table = sinks.read_latest(spark, f"{out_dir}/profiles", ["customer_key"])
    found = profile_shared_phones(table)
    sinks.write_version(found, f"{out_dir}/shared_phones", int(time.time() * 1000))
    return sinks.read_latest(spark, f"{out_dir}/shared_phones", ["phone"])


def profile_shared_phones(profile_table: DataFrame) -> DataFrame:
    """Shared phones from nested profiles (customerId plus phone history)."""
    versions = profile_table.select(
        F.col("customerId").alias("customer_id"),
        F.explode("phones").alias("p")).select(
        "customer_id", F.col("p.start").alias("start"),
        F.col("p.element.phoneNumber").alias("phone_number"))
    return shared.shared_values(versions, shared.digits_only(F.col("phone_number")),
                                "customer_id", "start", "phone")


def snapshot_shared_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Shared phones over the stored profile snapshot alone."""
    return profile_shared_phones(stored_profiles(spark, folder))


def shared_phones_full_history(spark: SparkSession, folder: str) -> DataFrame:
    """Shared phones over stored profiles merged with the whole log."""
    return profile_shared_phones(merged_with_snapshot(spark, folder))


def shared_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Email addresses, compared exactly as written, held by several customers."""
    merged, hist = common.versions(spark, folder)
    ids = profiles.customer_ids(merged)
    emails = hist.where(F.col("attribute") == "emails").join(ids, "customer_key", "left")
    return shared.shared_values(emails, F.col("email.email"), "customer_id", "start", "email")


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Customers linked directly or transitively by shared phone numbers."""
    return shared.identity_clusters(_phone_pairs(spark, folder))


def cluster_review(spark: SparkSession, folder: str) -> DataFrame:
    """Customer clusters, largest first, with the phones that link their members."""
    pairs = _phone_pairs(spark, folder)
    return shared.cluster_links(pairs, shared.identity_clusters(pairs))


def phones_held_at_once(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers held each number at one time: 1 if it was only passed on."""
    known = merged_with_snapshot(spark, folder)
    return holdings.held_at_once(common.materialize(spark, holdings.phone_intervals(known)))


def likely_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of customer keys with at least two phones or email addresses in common."""
    held = households.contacts(merged_with_snapshot(spark, folder))
    return households.likely_duplicates(common.materialize(spark, held))
