"""Laws of the results and brute-force checks for queries without SQL."""

import bisect
import datetime as dt
import os
import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from custlens.operators import ordering, records
from custlens.plans import common, logreports, metrics, profiles, shared, triage


@pytest.mark.parametrize("most", [None, 0, 500, 5000])
def test_sequence_matches_plain_windows_on_a_skewed_group(spark, most):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if rng.random() < 0.6 else f"k{rng.randrange(40)}"
        rows.append((key, rng.randrange(0, 10_000_000), i))
    df = spark.createDataFrame(rows, "key string, t long, id long")
    got = ordering.sequence(df, ["key"], [F.col("t"), F.col("id")], F.floor(F.col("t") / 50_000),
                            number_col="n", prev_cols=["id"], next_cols=["t"],
                            large=None if most is None else ordering.large_groups(df, ["key"], most))
    w = Window.partitionBy("key").orderBy("t", "id")
    want = df.select("key", "t", "id", F.row_number().over(w).alias("n"),
                     F.lag("id").over(w).alias("prev_id"), F.lead("t").over(w).alias("next_t"))
    cols = ["key", "t", "id", "n", "prev_id", "next_t"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_running_max_matches_plain_window(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ab"), i, rng.randrange(1000)) for i in range(0, 200_000, 7)]
    df = spark.createDataFrame(rows, "g string, o long, v long")
    got = ordering.running_max(df, ["g"], "o", "v", "m", block=F.floor(F.col("o") / 1000))
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("m", F.max("v").over(w))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_history_laws_and_stage_counts(spark, medium):
    checks = {r["attribute"]: r for r in profiles.history_checks(spark, medium).collect()}
    merged = common.merged(spark, medium)
    kinds = {r["kind"]: r["count"] for r in merged.groupBy("kind").count().collect()}
    for attr, kind in (("names", "name"), ("emails", "email"), ("phones", "phone")):
        c = checks[attr]
        assert c["versions"] == kinds[kind]
        assert c["open_not_one"] == 0 and c["broken_chain"] == 0
    stages = triage.stage_counts(spark, medium).collect()
    by_topic = {}
    for r in stages:
        by_topic.setdefault(r["topic"], {}).setdefault(r["stage"], 0)
        by_topic[r["topic"]][r["stage"]] += r["records"]
    for topic, s in by_topic.items():
        assert s["read"] == (s.get("copies", 0) + s.get("rejected", 0) + s.get("null_key", 0)
                             + s.get("accepted", 0)), topic


def test_event_time_history_laws(spark, medium):
    h = profiles.history_event_time(spark, medium)
    assert h.where(F.col("end") < F.col("start")).count() == 0
    assert h.count() == profiles.attribute_history(spark, medium).count()


def test_identity_clusters_match_union_find(spark, medium):
    pairs = shared.phone_pairs(spark, medium).collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p in pairs:
        parent.setdefault(p["customer_id"], p["customer_id"])
    by_phone = {}
    for p in pairs:
        if p["phone"] != "":
            by_phone.setdefault(p["phone"], []).append(p["customer_id"])
    for ids in by_phone.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for c in parent:
        members.setdefault(find(c), []).append(c)
    want = {c: (min(m), len(m)) for m in members.values() for c in m}
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"])
           for r in shared.identity_clusters(spark, medium).collect()}
    assert got == want


def _brute_rates(samples, window_s=3600):
    out = {}
    for labels, pts in samples.items():
        pts.sort()
        times = [t for t, _ in pts]
        for i, (t, _) in enumerate(pts):
            lo = bisect.bisect_left(times, t - dt.timedelta(seconds=window_s))
            win = pts[lo:i + 1]
            if len(win) < 2:
                out[(labels, t)] = None
                continue
            inc = sum((b - a) if b >= a else b for (_, a), (_, b) in zip(win, win[1:]))
            out[(labels, t)] = inc / (win[-1][0] - win[0][0]).total_seconds()
    return out


def test_counter_rate_matches_brute_force(spark, small):
    raw = common.table(spark, small, "metric_samples").where(
        "metric = 'streams_task_process_total' AND NOT isnan(value)").dropDuplicates(
        ["labels", "ts"]).collect()
    series = {}
    for r in raw:
        series.setdefault(r["labels"], []).append((r["ts"], r["value"]))
    want = _brute_rates(series)
    got = {(r["labels"], r["ts"]): r["rate"] for r in metrics.counter_rate(spark, small).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert (got[k] is None) == (v is None)
        if v is not None:
            assert got[k] == pytest.approx(v, rel=1e-9)


def test_approximations_stay_in_bounds(spark, medium):
    exact = {(r["topic"], r["partition"]): r for r in
             logreports.partition_health(spark, medium).collect()}
    for r in logreports.approx_distinct_keys(spark, medium).collect():
        e = exact[(r["topic"], r["partition"])]["distinct_keys"]
        assert abs(r["approx_keys"] - e) <= 0.05 * e
    decoded = common.decoded(spark, medium)
    late = logreports.logstats.with_lateness(decoded).select("topic", "partition", "lateness_ms")
    values = {}
    for r in late.collect():
        values.setdefault((r["topic"], r["partition"]), []).append(r["lateness_ms"])
    for r in logreports.approx_lateness_quantiles(spark, medium).collect():
        xs = sorted(values[(r["topic"], r["partition"])])
        n = len(xs)
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            lo = bisect.bisect_left(xs, r[col])
            hi = bisect.bisect_right(xs, r[col])
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_hot_keys_match_counts(spark, medium):
    decoded = common.decoded(spark, medium).where("key_text IS NOT NULL")
    counts = {r["key_text"]: r["count"] for r in decoded.groupBy("key_text").count().collect()}
    total = sum(counts.values())
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = logreports.hot_keys(spark, medium).orderBy("rank").collect()
    assert [(r["key_text"], r["records"]) for r in got] == want
    assert got[0]["share"] == pytest.approx(want[0][1] / total)


def test_bean_mapping_matches_a_plain_parser(spark, small):
    rows = common.table(spark, small, "jmx_readings").collect()
    prefixes = {"stream-task-metrics": "streams_task_", "stream-processor-node-metrics": "streams_node_",
                "stream-thread-metrics": "streams_thread_", "producer-metrics": "producer_"}
    want = []
    for r in rows:
        m = re.match(r"^[^<]*<(.*)>$", r["bean"])
        if not m:
            continue
        pairs = [p.split("=", 1) for p in re.split(r",\s*", m.group(1)) if "=" in p]
        d = dict(pairs)
        typ = d.get("type")
        attr = re.sub(r"[-.]", "_", r["attribute"].lower())
        labels = {k.replace("-", "_"): v for k, v in pairs if k != "type"}
        labels["instance"] = r["instance"]
        if typ == "stream-task-metrics" and not (d.get("thread-id") and d.get("task-id")):
            continue
        if typ == "stream-state-metrics":
            name = "streams_state_metric"
            labels["metric"] = attr
        elif typ in prefixes:
            name = prefixes[typ] + attr
        else:
            continue
        text = "{" + ",".join(f'{k}="{v}"' for k, v in sorted(labels.items())) + "}"
        want.append((r["instance"], r["ts"], name, text, r["value"]))
    got = [tuple(r) for r in metrics.bean_name_mapping(spark, small).collect()]
    assert sorted(got) == sorted(want)


def test_odd_tables_run_and_keep_laws(spark, data_root):
    odd = os.path.join(data_root, "odd")
    letters = triage.dead_letters(spark, odd).count()
    merged = triage.merged_updates(spark, odd).count()
    decoded = common.decoded(spark, odd)
    null_keys = decoded.where("reason IS NULL AND key_text IS NULL").count()
    assert letters + merged + null_keys == decoded.count()
    assert shared.shared_phones(spark, odd).where(F.size("customer_ids") < 2).count() == 0
    assert profiles.customer_profiles(spark, odd).count() == \
        triage.merged_updates(spark, odd).select("customer_key").distinct().count()


def test_guard_matches_its_definition(spark, medium):
    decoded = common.decoded(spark, medium)
    stamped = records.with_stream_ts(decoded).collect()
    by_task = {}
    for r in stamped:
        by_task.setdefault(r["partition"], []).append(r)
    want = {}
    for task, rows in by_task.items():
        rows.sort(key=lambda r: (r["stream_ts"], r["topic"], r["offset"]))
        clock = None
        drops = []
        for r in rows:
            clock = r["record_ts"] if clock is None else max(clock, r["record_ts"])
            if r["reason"] is None and r["key_text"] is not None:
                continue
            earlier = sum(1 for c in drops if c > clock - dt.timedelta(seconds=30))
            want[(r["topic"], task, r["offset"])] = (clock, earlier)
            drops.append(clock)
    got = {(r["topic"], r["task_partition"], r["offset"]): (r["clock"], r["earlier_drops"])
           for r in triage.error_rate_guard(spark, medium).collect()}
    assert got == want
