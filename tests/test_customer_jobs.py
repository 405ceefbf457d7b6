"""Contacts, persons, clusters, strict mode and moved records on made-up rows."""

import json
from pathlib import Path

import pytest

from custlens.operators import profiles, records, shared
from custlens.plans import common
from custlens.plans import profiles as profile_jobs
from custlens.plans import shared as shared_jobs
from custlens.plans.triage import StrictModeStop
from builders import at, event, log_df
from reference import rows_of

PROFILES = """customer_key string,
    names array<struct<start:timestamp,end:timestamp,element:struct<firstName:string,lastName:string>>>,
    emails array<struct<start:timestamp,end:timestamp,element:struct<type:string,email:string>>>,
    phones array<struct<start:timestamp,end:timestamp,element:struct<type:string,phoneNumber:string>>>"""


def _known(spark):
    return spark.createDataFrame([
        ("a", [(at(9), None, ("Ann", "Lee"))],
         [(at(9), at(8), ("home", "ann@x.org")), (at(8), at(11), ("home", "new@x.org")), (at(11), None, None)],
         [(at(9), None, (None, "1"))]),
        ("b", [(at(10), None, ("Ann", "Kim"))], [(at(7), None, ("work", " ANN@X.org "))], []),
        ("c", [], [(at(7), None, ("home", "unknown"))], []),
        ("d", [], [(at(7), None, ("home", "unknown"))], [])], PROFILES)


def test_latest_contact_of_each_type(spark):
    found = {tuple(r) for r in profiles.latest_contacts(_known(spark)).collect()}
    assert found == {("a", "email", "home", "new@x.org", at(8)), ("a", "phone", None, "1", at(9)),
                     ("b", "email", "work", " ANN@X.org ", at(7)), ("c", "email", "home", "unknown", at(7)),
                     ("d", "email", "home", "unknown", at(7))}


def test_keys_with_one_address_become_one_person(spark):
    known = _known(spark)
    links = {tuple(r) for r in profiles.email_links(known).collect()}
    assert links == {("ann@x.org", "a"), ("new@x.org", "a"), ("", "a"), ("ann@x.org", "b"), ("", "c"), ("", "d")}
    persons = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "c"), ("d", "d")],
                                    "customer_key string, person_id string")
    found = {r["person_id"]: r for r in profiles.unify(known, persons).collect()}
    assert found["a"]["customer_keys"] == ["a", "b"] and found["a"]["name"]["lastName"] == "Kim"
    assert [(v["start"], v["end"]) for v in found["a"]["emails"]] == [
        (at(7), at(8)), (at(8), at(9)), (at(9), at(11)), (at(11), None)]
    assert found["c"]["name"] is None and found["c"]["phones"] == []
    # Keys that are persons of their own need not be listed.
    several = persons.where("person_id = 'a'")
    assert {r["person_id"]: r for r in profiles.unify(known, several).collect()} == found


def test_clusters_are_ranked_by_size(spark):
    pairs = spark.createDataFrame([("1", "a"), ("1", "b"), ("2", "c"), ("2", "d"), ("3", "d"), ("3", "e"),
                                   ("", "a"), ("", "c"), ("4", "f")], "phone string, customer_id string")
    found = shared.cluster_links(pairs, shared.identity_clusters(pairs)).collect()
    assert {tuple(r) for r in found} == {(1, "c", 3, "2", 2), (1, "c", 3, "3", 2), (2, "a", 2, "1", 2)}


def test_strict_mode_names_the_first_bad_record_and_writes_nothing(spark, workdir):
    phone = {"type": "home", "phoneNumber": None}
    log = log_df(spark, [
        ("k", event("PhoneUpdated", "k", "phone", None), "phone-updates", 0, 3, at(9)),
        ("k", event("PhoneUpdated", "k", "phone", phone), "phone-updates", 0, 5, at(9)),
        ("k", b"{", "phone-updates", 0, 7, at(9)),
        (None, event("PhoneUpdated", "k", "phone", phone), "phone-updates", 1, 0, at(9))])
    log.write.parquet(f"{workdir}/in/update_log.parquet")
    with pytest.raises(StrictModeStop) as stop:
        profile_jobs.customer_profile_build(spark, f"{workdir}/in", f"{workdir}/out", strict=True)
    assert [tuple(s) for s in stop.value.stops] == [("phone-updates", 0, 5, "null_phone_number", 1)]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(f"{workdir}/out")


def test_moved_records_keep_each_keys_order(spark):
    log = log_df(spark, [(k, b"{}", "name-updates", p, o, at(9))
                         for p in range(2) for o, k in enumerate(["a", "b", None, "a", "c", None, "b"])])
    moved = sorted(records.repartition_records(log, 3).collect(), key=lambda r: r["source_offset"])
    assert len(moved) == 14
    for key in (b"a", b"b", b"c", None):
        for source in range(2):
            mine = [r for r in moved if r["key"] == key and r["source_partition"] == source]
            assert len({r["partition"] for r in mine}) == 1
            assert [r["offset"] for r in mine] == sorted(r["offset"] for r in mine)
    for part in {r["partition"] for r in moved}:
        offsets = sorted(r["offset"] for r in moved if r["partition"] == part)
        assert offsets == list(range(len(offsets)))


def test_shared_emails_are_compared_as_written(spark, workdir):
    held = [("b", "x@example.com"), ("a", "x@example.com"), ("c", "X@example.com"), ("b", "x@example.com"),
            ("c", "c@example.com"), ("c", "c@example.com")]
    log_df(spark, [(k, event("EmailUpdated", k, "email", {"type": "home", "email": address}),
                    "email-updates", 0, i, at(9, i)) for i, (k, address) in enumerate(held)]
           ).write.parquet(f"{workdir}/update_log.parquet")
    assert [tuple(r) for r in shared_jobs.shared_emails(spark, workdir).collect()] == [
        ("x@example.com", ["b", "a"])]


def test_profiles_replayed_from_deltas(spark, small, workdir):
    deltas = profile_jobs.profile_deltas(spark, small, workdir)
    merged = {(r["customer_key"], r["seq"]): r for r in common.merged(spark, small).collect()}
    previous = {}
    for r in sorted(deltas.collect(), key=lambda r: (r["customer_key"], r["seq"])):
        event = merged.pop((r["customer_key"], r["seq"]))
        changes = []
        if r["kind"] != "customer":
            new = event[r["kind"]]
            assert r[r["kind"]] == new
            old = previous.get((r["customer_key"], r["kind"]))
            fields = {"name": ("firstName", "lastName"), "email": ("type", "email"), "phone": ("type", "phoneNumber")}
            changes = [(f, old and old[f], new and new[f]) for f in fields[r["kind"]] if (old and old[f]) != (new and new[f])]
            previous[(r["customer_key"], r["kind"])] = new
        assert [tuple(c) for c in r["changes"]] == changes
    assert not merged
    changelog = profile_jobs.profile_changelog(spark, small)
    for seq in (1, 3):
        want = changelog.where(f"seq = {seq}").drop("seq")
        keys = want.select("customer_key")
        found = profiles.replay(deltas, seq).join(keys, "customer_key", "left_semi")
        assert rows_of(found.collect(), want.columns) == rows_of(want.collect(), want.columns)


def test_published_profiles_are_stored_once(spark, workdir):
    """A customer's 300 made-up name updates: the topic holds the profiles, no checkpoint repeats them."""
    def stored():
        return sum(f.stat().st_size for f in checkpoints.rglob("*") if f.is_file())

    checkpoints = Path(spark.sparkContext.getConf().get("spark.checkpoint.dir"))
    log_df(spark, [("c1", event("NameUpdated", "c1", "name", {"firstName": f"Ann {i}", "lastName": None}),
                    "name-updates", 0, i, at(12, i // 60, i % 60)) for i in range(300)]).write.parquet(
        f"{workdir}/update_log.parquet")
    before = stored()
    found = sorted(profile_jobs.profile_log_publish(spark, workdir, out_dir=f"{workdir}/out").collect(),
                   key=lambda r: r["offset"])
    assert [(r["offset"], r["seq"], len(json.loads(r["value"])["names"])) for r in found] == [
        (i, i + 1, i + 1) for i in range(300)]
    assert stored() - before < sum(len(r["value"]) for r in found) / 4
    topic = spark.read.parquet(f"{workdir}/out/{profile_jobs.PROFILE_TOPIC}").collect()
    assert {r["offset"]: r["value"].decode() for r in topic} == {r["offset"]: r["value"] for r in found}
