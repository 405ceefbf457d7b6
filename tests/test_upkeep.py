"""Recovery of dropped records, erasure, likely duplicates and task load, against brute force.

All names, numbers and damaged records are made up for the tests.
"""

import datetime as dt
import itertools
import json
import os
import random
from collections import defaultdict

import pytest
from builders import DAY, at, event, log_df

from custlens import schemas
from custlens.operators import households, records
from custlens.plans import erasure, triage


def _folder(spark, workdir, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{workdir}/{name}.parquet")
    return workdir


def test_recovery_of_dropped_records(spark, workdir):
    name = {"firstName": "Ann", "lastName": None}
    phone = {"type": "home", "phoneNumber": "555"}
    values = {
        # Recovered: no key; no, wrong and unknown tag; a time that cannot be read.
        0: (None, event("x.NameUpdated", "c0", "name", name)),
        1: ("c1", json.dumps({"customerId": "c1", "name": name}).encode()),
        2: ("c2", json.dumps({"$type": 7, "customerId": "c2", "name": name}).encode()),
        3: ("c3", event("Renamed", "c3", "name", name)),
        4: ("c4", event("PhoneUpdated", "c4", "phone", phone, "yesterday")),
        5: (None, event("CustomerUpdated", "c5")),
        # Lost: no value, no JSON, no object, no id at all, payload missing or of a wrong type.
        6: ("c6", None), 7: ("c7", b"{"), 8: ("c8", b"[1]"), 9: (None, event("NameUpdated", None, "name", name)),
        10: (None, event("NameUpdated", "c10", "name", None)), 11: ("c11", event("Call", "c11", "name", "Ann")),
        # Never dropped.
        12: ("c12", event("NameUpdated", "c12", "name", name)),
    }
    rows = [(k, v, "name-updates", 0, i, at(12, i)) for i, (k, v) in values.items()]
    folder = _folder(spark, workdir, update_log=log_df(spark, rows + rows[:3]))
    for _ in range(2):
        found = {r["offset"]: r for r in triage.dropped_record_recovery(spark, folder, f"{workdir}/out").collect()}
    assert set(found) == set(range(12))
    assert {i for i, r in found.items() if r["recovered"]} == set(range(6))
    assert all(found[i]["customer_key"] == f"c{i}" for i in range(6))
    assert [found[i]["reason"] for i in (0, 1, 2, 3, 4)] == [
        "null_key", "missing_type", "missing_type", "unknown_type", "bad_shape"]
    assert found[4]["kind"] == "phone" and found[3]["kind"] == "name" and found[10]["name"] is None
    written = records.decode(spark.read.parquet(f"{workdir}/out/recovered"), dedupe=False).collect()
    assert sorted(r["offset"] for r in written) == list(range(6))
    assert all(r["reason"] is None and r["record_ts"] == at(12, r["offset"]) for r in written)
    lost = spark.read.parquet(f"{workdir}/out/lost")
    assert lost.count() == 6 and not {"key", "value"} & set(lost.columns)


def test_erasure_removes_and_counts_all_rows_of_a_customer(spark, workdir):
    log = [("A1 ", None, "name-updates", 0, 0, at(1)), (" ", None, "name-updates", 0, 1, at(1)),
           ("b", event("NameUpdated", "a1", "name", None), "name-updates", 0, 2, at(1)),
           ("b", event("NameUpdated", "b", "name", None), "name-updates", 0, 3, at(1)),
           (None, b"{", "other", 0, 4, at(1)), ("gone", None, "phone-updates", 0, 0, at(1))]
    requests = [(1, at(1), "/name", None, '{"customerId": " A1"}'), (2, at(1), "/name", None, "a1"), (3, at(1), "/x", None, None)]
    profile = "customer_key string, customerId string, names string"
    folder = _folder(
        spark, workdir, update_log=log_df(spark, log + log[2:3]),
        ingest_requests=spark.createDataFrame(requests + requests[:1], schemas.INGEST_REQUEST),
        profile_snapshot=spark.createDataFrame([("a1", "A1", "[]"), ("b", None, "[]"), ("c", "a1", "[]")], profile))
    out = f"{workdir}/out"
    assert {tuple(r) for r in erasure.customer_erasure(spark, folder, out_dir=out).collect()} == {
        ("a1", 2, 1, 2), ("gone", 1, 0, 0)}
    kept = {name: spark.read.parquet(f"{out}/{name}.parquet") for name in ("update_log", "ingest_requests", "profile_snapshot")}
    assert sorted(r["offset"] for r in kept["update_log"].collect()) == [1, 3, 4]
    assert kept["update_log"].columns == schemas.LOG.fieldNames()
    assert sorted(r["request_id"] for r in kept["ingest_requests"].collect()) == [2, 3]
    assert [r["customer_key"] for r in kept["profile_snapshot"].collect()] == ["b"]
    again = erasure.customer_erasure(spark, out, spark.createDataFrame([("a1",), (None,)], "id string"), f"{workdir}/again")
    assert [tuple(r) for r in again.collect()] == [("a1", 0, 0, 0)]


@pytest.mark.parametrize("few", [1, 3, 50])
def test_likely_duplicates_by_brute_force(spark, few):
    random.seed(few)
    phones = ["000-0000", "(000) 0000", "n/a", None] + [f"555-{i}" for i in range(12)]
    emails = ["none@example.com", " None@Example.com", "nobody", None] + [f"u{i}@example.com" for i in range(12)]
    rows, held = [], {}
    for i in range(60):
        p, e = (random.choices(values, k=random.randint(0, 4)) for values in (phones, emails))
        rows.append((f"c{i}", None, None, [], [(DAY, None, None if x is None else ("home", x)) for x in e],
                     [(DAY, None, ("home", x)) for x in p]))
        held[f"c{i}"] = ({"".join(filter(str.isdigit, x)) for x in p if x} - {""},
                         {x.strip().lower() for x in e if x and "@" in x})
    want = set()
    for a, b in itertools.combinations(sorted(held), 2):
        both = [sorted(x & y) for x, y in zip(held[a], held[b])]
        if sum(map(len, both)) > 1:
            want.add((a, b, *map(tuple, both)))
    contacts = households.contacts(spark.createDataFrame(rows, schemas.PROFILE))
    found = [(r[0], r[1], tuple(r[2]), tuple(r[3])) for r in households.likely_duplicates(contacts, few).collect()]
    assert want and len(found) == len(want) and set(found) == want


def _load_by_minute(rows):
    """Task load of decoded records by going through each partition in offset order."""
    clock, cells = {}, defaultdict(lambda: [0, 0, []])
    for r in sorted(rows, key=lambda r: r["offset"]):
        place = r["topic"], r["partition"]
        clock[place] = max(clock.get(place, r["record_ts"]), r["record_ts"])
        cell = cells[r["partition"], clock[place].replace(second=0, microsecond=0)]
        accepted = r["reason"] is None and r["key_text"] is not None
        cell[0 if accepted else 1] += 1
        if accepted and r["payload_ts"] is not None:
            ts = r["record_ts"].replace(microsecond=r["record_ts"].microsecond // 1000 * 1000)
            if ts >= r["payload_ts"]:
                cell[2].append((ts - r["payload_ts"]) / dt.timedelta(milliseconds=1))
    return {k: (n, d, n / 60, min(l, default=None), pytest.approx(sum(l) / len(l)) if l else None, max(l, default=None))
            for k, (n, d, l) in cells.items()}


def test_erasure_does_not_gather_a_table_by_customer(spark):
    from custlens.operators import erasure as steps

    table = spark.range(10).selectExpr("cast(id as string) AS customer", "id AS n").checkpoint()
    ids = spark.createDataFrame([("3",)], "customer_id string").checkpoint()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = steps.remaining_rows(table, [table["customer"]], steps.held_if_few(ids))
        assert "SortMergeJoin" not in left._jdf.queryExecution().executedPlan().toString()
        assert sorted(r["n"] for r in left.collect()) == [0, 1, 2, 4, 5, 6, 7, 8, 9]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
