"""Decoding, triage, the error-rate guard and encoding."""

import datetime as dt
import json

from pyspark.sql import functions as F

from builders import at, event, log_df

from custlens.functions import codec
from custlens.operators import records


def _reasons(spark, values):
    rows = [("k", v, "phone-updates", 0, i, at(10, 0, i)) for i, v in enumerate(values)]
    out = records.decode(log_df(spark, rows)).orderBy("offset").collect()
    return [r["reason"] for r in out], out


def test_reasons(spark):
    values = [
        b"{bad",
        b"",
        b'{"customerId":"c1"}',
        b'{"$type":5}',
        b"[1]",
        b"null",
        b'{"$type":"Nope"}',
        b'{"$type":"AddressUpdated"}',
        b'{"$type":"PhoneUpdated","phone":"x"}',
        b'{"$type":"NameUpdated","timestamp":"yesterday"}',
        b'{"$type":"NameUpdated","timestamp":1700000000}',
        b'{"$type":"NameUpdated","customerId":7}',
        b'{"$type":"PhoneUpdated","phone":{"type":"home","phoneNumber":5}}',
        None,
        b"\xff\xfe{}",
        b'{"$type":"PhoneUpdated","customerId":"c1","phone":{"type":"home"}}',
        b'{"$type":"NameUpdated","customerId":"c1","extra":1}',
        b'{"$type":"org.example.custprof.event.EmailUpdated","customerId":"c1",'
        b'"email":{"type":"home","email":" A@B.example "},"timestamp":"2026-03-01T02:23:40.483Z"}',
    ]
    reasons, rows = _reasons(spark, values)
    assert reasons == [
        "malformed_json", "malformed_json", "missing_type", "missing_type", "missing_type",
        "missing_type", "unknown_type", "unknown_type", "bad_shape", "bad_shape", "bad_shape",
        "bad_shape", "bad_shape", "null_value", "malformed_json", None, None, None]
    assert rows[15]["kind"] == "phone" and rows[15]["phone"]["phoneNumber"] is None
    assert rows[16]["kind"] == "name" and rows[16]["name"] is None
    assert rows[17]["email"]["email"] == " A@B.example "
    assert rows[17]["payload_ts"] == dt.datetime(2026, 3, 1, 2, 23, 40, 483000)
    assert all(r["kind"] is None for r in rows[:15])


def test_copies_count_once_and_stage_law(spark):
    rows = [("c1", event("NameUpdated", "c1", "name", {"firstName": "A", "lastName": "B"}),
             "name-updates", 0, 0, at(10)),
            ("c1", event("NameUpdated", "c1", "name", {"firstName": "A", "lastName": "B"}),
             "name-updates", 0, 0, at(10)),
            (None, event("NameUpdated", "c9", "name", None), "name-updates", 0, 1, at(10, 1)),
            ("c2", b"{bad", "name-updates", 0, 2, at(10, 2))]
    log = log_df(spark, rows)
    decoded = records.decode(log)
    assert decoded.count() == 3
    counts = {(r["stage"], r["reason"]): r["records"]
              for r in records.stage_counts(log, decoded).collect()}
    assert counts == {("read", None): 4, ("copies", None): 1, ("null_key", None): 1,
                      ("accepted", None): 1, ("rejected", "malformed_json"): 1}
    letters = records.dead_letters(decoded).collect()
    assert [(r["offset"], r["reason"]) for r in letters] == [(2, "malformed_json")]
    assert "key" not in records.dead_letters(decoded).columns


def _guard(spark, threshold):
    rows = [("k", b"{bad", "name-updates", 3, i, at(12, 0, i)) for i in range(5)]
    g = records.error_rate_guard(records.decode(log_df(spark, rows)), 30, threshold)
    return [(r["earlier_drops"], r["over_threshold"]) for r in g.orderBy("offset").collect()]


def test_guard_counts_earlier_drops_in_window(spark):
    assert _guard(spark, 0.1) == [(0, False), (1, False), (2, False), (3, False), (4, True)]
    assert _guard(spark, 0.0) == [(0, False), (1, True), (2, True), (3, True), (4, True)]


def test_guard_window_forgets_old_drops(spark):
    rows = [("k", b"{bad", "name-updates", 0, i, at(12, 0, 0) + dt.timedelta(seconds=20 * i))
            for i in range(4)]
    g = records.error_rate_guard(records.decode(log_df(spark, rows)), 30, 0.1)
    assert [r["earlier_drops"] for r in g.orderBy("offset").collect()] == [0, 1, 1, 1]


def test_encode_then_decode_gives_back_the_event(spark):
    rows = [
        ("c1", event("NameUpdated", "c1", "name", {"firstName": "Zoë", "lastName": None}),
         "name-updates", 0, 0, at(10)),
        ("c2", json.dumps({"$type": "CustomerUpdated", "customerId": "c2", "name": None,
                           "email": {"type": "w", "email": "x@example.com"},
                           "phone": {"type": None, "phoneNumber": "１２３"}}).encode(),
         "phone-updates", 0, 0, at(10, 1)),
    ]
    merged = records.merge_updates(records.decode(log_df(spark, rows)))
    encoded = records.encode_events(merged)
    values = {r["key"]: json.loads(r["value"]) for r in encoded.collect()}
    assert values["c1"] == {"$type": "NameUpdated", "customerId": "c1",
                            "name": {"firstName": "Zoë", "lastName": None},
                            "timestamp": "2026-03-02T10:00:00.000Z"}
    again = encoded.select(F.col("key").cast("binary").alias("key"),
                           F.col("value").cast("binary").alias("value"), "topic",
                           F.col("source_partition").alias("partition"),
                           F.col("source_offset").alias("offset"),
                           F.lit(at(10)).alias("timestamp"))
    back = records.decode(again)
    got = {r["key_text"]: r for r in back.collect()}
    assert got["c2"]["kind"] == "customer" and got["c2"]["phone"]["phoneNumber"] == "１２３"
    assert got["c1"]["name"]["firstName"] == "Zoë" and got["c1"]["reason"] is None


def test_iso_instant_is_utc_text(spark):
    df = spark.createDataFrame([(at(10, 0, 5),)], "ts timestamp")
    assert df.select(codec.iso_instant(df["ts"])).first()[0] == "2026-03-02T10:00:05.000Z"


def test_triage_job_writes_tables_and_stops_on_breach(spark, workdir):
    import pytest

    from custlens.plans.triage import DropRateExceeded, quarantine
    from custlens.sources import sinks

    good = [("c1", event("NameUpdated", "c1", "name", {"firstName": "A", "lastName": "B"}),
             "name-updates", 0, 0, at(9))]
    bad = [("k", b"{bad", "name-updates", 1, i, at(12, 0, i)) for i in range(5)]
    decoded = records.decode(log_df(spark, good + bad))
    with pytest.raises(DropRateExceeded) as err:
        quarantine(spark, decoded, workdir, 30, 0.1)
    assert (err.value.topic, err.value.partition, err.value.offset) == ("name-updates", 1, 4)
    letters = sinks.read_latest(spark, f"{workdir}/dead_letters", ["topic", "partition", "offset"])
    assert letters.count() == 5 and "value" not in letters.columns
    merged = quarantine(spark, decoded, workdir, 30, 0.2)
    assert merged.count() == 1
    assert sinks.read_latest(spark, f"{workdir}/dead_letters",
                             ["topic", "partition", "offset"]).count() == 5
    counts = {(r["stage"], r["reason"]): r["records"]
              for r in sinks.read_latest(spark, f"{workdir}/drop_counts",
                                         ["topic", "stage", "reason"]).collect()}
    assert counts == {("accepted", None): 1, ("rejected", "malformed_json"): 5}


def test_json_must_be_one_whole_value_with_an_existing_instant(spark):
    # Values made up for the test.
    good = '"$type":"NameUpdated","customerId":"c"'
    values = {
        "{%s}" % good: None,
        "{%s} trailing" % good: "malformed_json",
        "{%s},1" % good: "malformed_json",
        '{%s},"#end#"' % good: "malformed_json",
        '{%s,"x":1,"x":2}' % good: None,
        '{%s,"timestamp":"2026-02-28T00:00:00Z"}' % good: None,
        '{%s,"timestamp":"2026-02-30T00:00:00Z"}' % good: "bad_shape",
        '{%s,"timestamp":"2026-13-01T00:00:00Z"}' % good: "bad_shape",
        "null": "missing_type", "": "malformed_json", " ": "malformed_json", "7": "missing_type",
    }
    rows = [("k", v.encode(), "name-updates", 0, i, at(12)) for i, v in enumerate(values)]
    found = {r["offset"]: r["reason"] for r in records.decode(log_df(spark, rows)).collect()}
    assert found == dict(enumerate(values.values()))
