"""Queries without reference SQL, checked against plain Python over the
collected inputs of the smallest tables."""

import datetime as dt
import json
import math
import re
import unicodedata

import pytest

from custlens.operators import forecast
from custlens.plans import common, logreports, metrics, profiles, shared, triage


@pytest.fixture(scope="module")
def events(spark, small):
    rows = common.merged(spark, small).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r["customer_key"], []).append(r)
    for evs in by_key.values():
        evs.sort(key=lambda r: r["seq"])
    return by_key


def _history(evs, upto):
    out = {"names": [], "emails": [], "phones": []}
    attr = {"name": ("names", "name"), "email": ("emails", "email"), "phone": ("phones", "phone")}
    for e in evs:
        if e["seq"] > upto or e["kind"] not in attr:
            continue
        a, col = attr[e["kind"]]
        if out[a]:
            out[a][-1]["end"] = e["ts"]
        out[a].append({"start": e["ts"], "end": None,
                       "element": None if e[col] is None else e[col].asDict()})
    return out


def test_changelog_equals_profiles_of_each_prefix(spark, small, events):
    got = profiles.profile_changelog(spark, small).collect()
    assert len(got) == sum(len(v) for v in events.values())
    for row in got:
        evs = events[row["customer_key"]]
        s = row["seq"]
        want = _history(evs, s)
        ids = [e["customer_id"] for e in evs if e["seq"] <= s and e["customer_id"] is not None]
        names = [e for e in evs if e["seq"] <= s and e["kind"] == "name"]
        assert row["customerId"] == (ids[0] if ids else None)
        want_name = names[-1]["name"].asDict() if names and names[-1]["name"] else None
        assert (row["name"].asDict() if row["name"] else None) == want_name
        for a in ("names", "emails", "phones"):
            have = [{"start": v["start"], "end": v["end"],
                     "element": v["element"].asDict() if v["element"] else None} for v in row[a]]
            assert have == want[a], (row["customer_key"], s, a)


def test_as_of_equals_scan_of_versions(spark, small, events):
    t = dt.datetime(2026, 3, 15)
    got = {r["customer_key"]: r for r in profiles.profile_as_of(spark, small).collect()}
    assert set(got) == set(events)
    for key, evs in events.items():
        h = _history(evs, 10 ** 9)
        def valid(vs):
            ok = [v for v in vs if v["start"] <= t and (v["end"] is None or v["end"] > t)]
            return ok[-1]["element"] if ok else None
        name, email, phone = valid(h["names"]), valid(h["emails"]), valid(h["phones"])
        r = got[key]
        assert r["first_name"] == (name or {}).get("firstName")
        assert r["last_name"] == (name or {}).get("lastName")
        assert r["email"] == (email or {}).get("email")
        assert r["phone_number"] == (phone or {}).get("phoneNumber")


def test_top_shared_phones_are_the_largest_lists(spark, small):
    lists = [(r["phone"], r["n_customers"]) for r in shared.customers_per_phone(spark, small).collect()]
    want = sorted(lists, key=lambda x: (-x[1], x[0]))[:20]
    got = shared.top_shared_phones(spark, small).orderBy("rank").collect()
    assert [(r["phone"], r["n_customers"]) for r in got] == want
    assert [r["rank"] for r in got] == list(range(1, len(want) + 1))


def test_forecast_follows_its_formula(spark, small):
    decoded = common.decoded(spark, small).collect()
    volume = {}
    for r in decoded:
        hour = r["record_ts"].replace(minute=0, second=0, microsecond=0)
        volume.setdefault(r["topic"], {}).setdefault(hour, 0)
        volume[r["topic"]][hour] += 1
    got = {r["topic"]: r for r in logreports.throughput_forecast(spark, small).collect()}
    for topic, hours in volume.items():
        target = max(hours) + dt.timedelta(hours=1)
        first = min(hours)
        span_h = (target - first).total_seconds() / 3600
        slots = min(7, math.floor(span_h / 24))
        seasonal = sum(hours.get(target - dt.timedelta(days=d), 0) for d in range(1, slots + 1))
        recent = sum(hours.get(target - dt.timedelta(hours=h), 0) for h in range(1, 4))
        seasonal_mean = seasonal / slots if slots else None
        recent_mean = recent / min(3, span_h)
        want = 0.5 * seasonal_mean + 0.5 * recent_mean if slots else recent_mean
        r = got[topic]
        assert r["forecast_hour"] == target
        assert r["forecast_records"] == pytest.approx(want)


def test_anomaly_flags_match_a_plain_baseline(spark, small):
    rows = common.table(spark, small, "metric_samples").where(
        "metric = 'streams_task_record_lateness_avg'").dropDuplicates(
        ["metric", "labels", "ts"]).collect()
    series = {}
    for r in rows:
        if not math.isnan(r["value"]):
            series.setdefault(r["labels"], []).append((r["ts"], r["value"]))
    got = {(r["labels"], r["ts"]): r for r in metrics.metric_anomaly_flags(spark, small)
           .where("metric = 'streams_task_record_lateness_avg'").collect()}
    checked = 0
    for labels, pts in series.items():
        pts.sort()
        for i, (t, v) in enumerate(pts):
            base = [x for (u, x) in pts[:i] if u >= t - dt.timedelta(hours=1)]
            g = got[(labels, t)]
            assert g["baseline_samples"] == len(base)
            if base:
                mean = sum(base) / len(base)
                assert g["baseline_mean"] == pytest.approx(mean)
                std = math.sqrt(sum((x - mean) ** 2 for x in base) / len(base))
                assert g["baseline_std"] == pytest.approx(std, abs=1e-9)
            checked += 1
    assert checked == len(got)


def test_encoded_events_are_tagged_json(spark, small, events):
    out = triage.encode_events(spark, small).collect()
    assert len(out) == sum(len(v) for v in events.values())
    tags = {"name": "NameUpdated", "email": "EmailUpdated", "phone": "PhoneUpdated",
            "customer": "CustomerUpdated"}
    by_loc = {(e["topic"], e["partition"], e["offset"]): e for evs in events.values() for e in evs}
    for r in out:
        e = by_loc[(r["topic"], r["source_partition"], r["source_offset"])]
        v = json.loads(r["value"])
        assert v["$type"] == tags[e["kind"]] and v["customerId"] == e["customer_id"]
        assert v["timestamp"] == e["ts"].strftime("%Y-%m-%dT%H:%M:%S.") + \
            f"{e['ts'].microsecond // 1000:03d}Z"


def _issues(attribute, values):
    ws = " \t\n\x0b\x0c\r"
    cats = lambda s: [unicodedata.category(c) for c in s]
    out = set()
    for s in values:
        if s is None:
            continue
        padded = len(s) > 0 and (s[0] in ws or s[-1] in ws)
        if attribute == "names":
            if padded:
                out.add("padded")
            if "Lu" in cats(s) and "Ll" not in cats(s):
                out.add("all_upper_case")
            if any(c.startswith("M") for c in cats(s)):
                out.add("combining_marks")
            if len(s) > 100:
                out.add("very_long")
        elif attribute == "emails":
            if padded:
                out.add("padded")
            if "Lu" in cats(s):
                out.add("upper_case")
            if "@" not in s or s[s.rindex("@") + 1:].strip(ws) == "":
                out.add("no_domain")
        else:
            digits = [c for c in s if "0" <= c <= "9"]
            if not digits:
                out.add("no_digits")
            if digits and set(digits) == {"0"}:
                out.add("all_zero_digits")
            if s.lstrip(ws).startswith("+"):
                out.add("country_code")
            if re.search(r"(ext|x)\.?[ \t\n\x0b\x0c\r]*[0-9]+[ \t\n\x0b\x0c\r]*$", s, re.I):
                out.add("extension")
            if any(unicodedata.category(c) == "Nd" and not ("0" <= c <= "9") for c in s):
                out.add("non_ascii_digits")
            if padded:
                out.add("padded")
    return out


def test_contact_quality_matches_plain_checks(spark, small, events):
    want = {}
    fields = {"name": ("names", ("firstName", "lastName")), "email": ("emails", ("email",)),
              "phone": ("phones", ("phoneNumber",))}
    for key, evs in events.items():
        for e in evs:
            if e["kind"] not in fields:
                continue
            attribute, names = fields[e["kind"]]
            payload = e[e["kind"]]
            values = [payload[n] for n in names] if payload is not None else []
            for issue in _issues(attribute, values):
                v, c = want.get((attribute, issue), (0, set()))
                c.add(key)
                want[(attribute, issue)] = (v + 1, c)
    got = {(r["attribute"], r["issue"]): (r["versions"], r["customers"])
           for r in profiles.contact_quality(spark, small).collect()}
    assert got == {k: (v, len(c)) for k, (v, c) in want.items()}


def _iso(text):
    if text is None:
        return None
    return dt.datetime.fromisoformat(text).astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_snapshot_merge_follows_its_rules(spark, small, events, workdir):
    stored = {r["customer_key"]: r for r in
              common.table(spark, small, "profile_snapshot").collect()}
    got = {r["customer_key"]: r for r in
           profiles.profile_snapshot_merge(spark, small, out_dir=workdir).collect()}
    assert set(got) == set(stored) | set(events)
    for key, row in got.items():
        s = stored.get(key)
        evs = events.get(key, [])
        new = _history(evs, 10 ** 9)
        for a in ("names", "emails", "phones"):
            old = [{"start": _iso(v["start"]), "end": _iso(v["end"]), "element": v["element"]}
                   for v in (json.loads(s[a]) if s else [])]
            if old and new[a]:
                old[-1]["end"] = new[a][0]["start"]
            have = [{"start": v["start"], "end": v["end"],
                     "element": v["element"].asDict() if v["element"] else None} for v in row[a]]
            assert have == old + new[a], (key, a)
        ids = [e["customer_id"] for e in evs if e["customer_id"] is not None]
        want_id = s["customerId"] if s and s["customerId"] is not None else (ids[0] if ids else None)
        assert row["customerId"] == want_id
        names = [e for e in evs if e["kind"] == "name"]
        if names:
            want_name = names[-1]["name"].asDict() if names[-1]["name"] else None
        else:
            want_name = json.loads(s["name"]) if s and s["name"] else None
        assert (row["name"].asDict() if row["name"] else None) == want_name


def test_forecast_beats_last_hour_on_held_out_hours(spark, medium):
    volume = forecast.hourly_volume(common.decoded(spark, medium)).cache()
    hours = {}
    for r in volume.collect():
        hours.setdefault(r["topic"], {})[r["hour"]] = r["records"]
    last = max(h for t in hours.values() for h in t)
    blend, naive = [], []
    for back in range(48, 0, -1):
        cut = last - dt.timedelta(hours=back - 1)
        got = {r["topic"]: r["forecast_records"]
               for r in forecast.next_hour_forecast(volume, until=cut).collect()}
        for topic, counts in hours.items():
            actual = counts.get(cut, 0)
            blend.append(abs(got[topic] - actual))
            naive.append(abs(counts.get(cut - dt.timedelta(hours=1), 0) - actual))
    assert sum(blend) < sum(naive)
