"""Profiles, histories and shared phones on a hand-derived scenario."""

from builders import at, log_df, profile_scenario

from custlens.operators import history, profiles, records, shared


def _fold(spark):
    log = log_df(spark, profile_scenario())
    merged = records.merge_updates(records.decode(log))
    hist = history.versions(merged)
    return merged, hist


def _spans(arr):
    return [(v["start"], v["end"]) for v in arr]


def test_profiles_follow_arrival_order(spark):
    merged, hist = _fold(spark)
    rows = {r["customer_key"]: r for r in profiles.customer_profiles(merged, hist).collect()}
    assert sorted(rows) == ["c1", "c2", "c3", "c4", "c5"]

    c1 = rows["c1"]
    assert (c1["name"]["firstName"], c1["name"]["lastName"]) == ("Ann", "Kim")
    # The late name closes the first one before it starts.
    assert _spans(c1["names"]) == [(at(10, 0), at(9, 0)), (at(9, 0), None)]
    # A work phone closes a home phone: one history per attribute.
    assert _spans(c1["phones"]) == [(at(10, 1), at(10, 2)), (at(10, 2), None)]
    assert c1["emails"] == []

    c2 = rows["c2"]
    assert c2["name"] is None
    # A repeated value and a null payload still make versions.
    assert _spans(c2["emails"]) == [(at(10, 5), at(10, 6)), (at(10, 6), None)]
    assert _spans(c2["phones"]) == [(at(10, 3), at(10, 7)), (at(10, 7), None)]
    assert c2["phones"][1]["element"] is None

    assert _spans(rows["c3"]["phones"]) == [(at(10, 8), at(10, 11)), (at(10, 11), None)]
    c4 = rows["c4"]
    assert c4["customerId"] == "c4"
    assert c4["names"] == [] and c4["emails"] == [] and c4["phones"] == []
    assert _spans(rows["c5"]["phones"]) == [(at(10, 12), None)]


def test_payload_time_is_discarded(spark):
    merged, _ = _fold(spark)
    first = merged.where("customer_key = 'c1' AND seq = 1").first()
    assert first["ts"] == at(10, 0)


def test_shared_phones_and_alerts(spark):
    merged, hist = _fold(spark)
    pairs = shared.phone_pairs(shared.phone_versions(hist, profiles.customer_ids(merged)))
    per_phone = shared.customers_per_phone(pairs)
    found = {r["phone"]: r["customer_ids"] for r in shared.shared_phones(per_phone).collect()}
    assert found == {"5550100001": ["c1", "c2"], "": ["c3", "c5"]}
    held = {r["phone"] for r in per_phone.collect()}
    assert {"5550100002", "15550100002"} <= held
    alerts = shared.shared_phone_alerts(pairs, per_phone).collect()
    assert sorted((a["phone"], a["new_customer_id"], tuple(a["customer_ids"])) for a in alerts) == [
        ("", "c5", ("c3", "c5")), ("5550100001", "c2", ("c1", "c2"))]


def test_changelog_has_one_row_per_accepted_event(spark):
    merged, hist = _fold(spark)
    log = profiles.profile_changelog(merged, hist)
    assert log.count() == 12
    last = {r["customer_key"]: r for r in log.collect()
            if r["seq"] == merged.where(f"customer_key = '{r['customer_key']}'").count()}
    final = {r["customer_key"]: r for r in profiles.customer_profiles(merged, hist).collect()}
    for key, row in final.items():
        assert last[key]["names"] == row["names"]
        assert last[key]["phones"] == row["phones"]
        assert last[key]["customerId"] == row["customerId"]
    c1_after_3 = log.where("customer_key = 'c1' AND seq = 3").first()
    assert _spans(c1_after_3["phones"]) == [(at(10, 1), at(10, 2)), (at(10, 2), None)]
    c1_after_2 = log.where("customer_key = 'c1' AND seq = 2").first()
    assert _spans(c1_after_2["phones"]) == [(at(10, 1), None)]


def test_event_time_history_never_ends_before_start(spark):
    merged, _ = _fold(spark)
    hist = history.versions(merged, order="event_time")
    c1 = hist.where("customer_key = 'c1' AND attribute = 'names'").orderBy("version").collect()
    assert [(r["start"], r["end"]) for r in c1] == [(at(9, 0), at(10, 0)), (at(10, 0), None)]


def test_as_of_picks_the_valid_version(spark):
    merged, hist = _fold(spark)
    keys = merged.select("customer_key").distinct()
    rows = {r["customer_key"]: r for r in history.as_of(hist, keys, "2026-03-02T10:01:30Z").collect()}
    assert rows["c1"]["phone_number"] == "(555) 010-0001"
    # The first name version ends (09:00) before it starts; the late one is valid.
    assert rows["c1"]["last_name"] == "Kim"
    assert rows["c4"]["phone_number"] is None


def test_profile_build_rerun_leaves_the_same_table(spark, small, workdir):
    from custlens.plans import profiles as jobs

    first = jobs.customer_profile_build(spark, small, out_dir=workdir).collect()
    second = jobs.customer_profile_build(spark, small, out_dir=workdir).collect()
    key = lambda r: r["customer_key"]
    assert sorted(first, key=key) == sorted(second, key=key)
    assert len(first) == jobs.customer_profiles(spark, small).count()


def test_versioned_table_keeps_the_latest_row_per_key(spark, workdir):
    from custlens.sources import sinks

    t = f"{workdir}/table"
    sinks.write_version(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int"), t, 1)
    sinks.write_version(spark.createDataFrame([("a", 2)], "k string, v int"), t, 2)
    sinks.write_version(spark.createDataFrame([("a", 3)], "k string, v int"), t, 2)
    got = {r["k"]: r["v"] for r in sinks.read_latest(spark, t, ["k"]).collect()}
    assert got == {"a": 3, "b": 1}
    compacted = sinks.compact(spark, t, ["k"], f"{workdir}/compacted")
    assert {r["k"]: r["v"] for r in compacted.collect()} == got


def test_large_results_of_one_customer_are_built_in_blocks(spark, monkeypatch):
    """The blocks that share out long changelogs and alert lists do not change them."""
    merged, hist = _fold(spark)
    pairs = spark.createDataFrame([("1", f"c{i}", at(10, i), 1) for i in range(7)],
                                  "phone string, customer_id string, first_start timestamp, held_versions bigint")
    whole = sorted(map(str, profiles.profile_changelog(merged, hist).collect()))
    monkeypatch.setattr(profiles, "EVENTS_PER_TASK", 2)
    monkeypatch.setattr(shared, "ALERTS_PER_TASK", 3)
    assert sorted(map(str, profiles.profile_changelog(merged, hist).collect())) == whole
    alerts = shared.shared_phone_alerts(pairs, shared.customers_per_phone(pairs)).collect()
    assert {a["new_customer_id"]: a["customer_ids"] for a in alerts} == {
        f"c{i}": [f"c{k}" for k in range(i + 1)] for i in range(1, 7)}
