"""Dashboard steps and bean imports against plain Python."""

import datetime as dt
import math
import random
import re
from collections import defaultdict

import pytest
from reference import rows_of

from custlens.operators import beans
from custlens.operators import metrics as M
from custlens.plans import metrics

START = dt.datetime(2026, 3, 30, 12)


def _want(samples, step, window, lookback):
    series = defaultdict(dict)
    for metric, labels, ts, value in samples:
        if not math.isnan(value):
            series[metric, labels][ts] = value
    groups = defaultdict(list)
    for (metric, labels), points in series.items():
        kept = "{" + ",".join(p for p in labels[1:-1].split(",") if p and not re.match("instance=|thread_id=", p)) + "}"
        for i in range(-2, 40 * 60 // step):
            t = START + dt.timedelta(seconds=i * step)
            if metric.endswith("_total"):
                seen = sorted((ts, v) for ts, v in points.items() if t - dt.timedelta(seconds=window) <= ts <= t)
                if len(seen) > 1:
                    gained = sum(b - a if b >= a else b for (_, a), (_, b) in zip(seen, seen[1:]))
                    groups[t, metric, kept].append(gained / (seen[-1][0] - seen[0][0]).total_seconds())
            else:
                seen = [(ts, v) for ts, v in points.items() if t - dt.timedelta(seconds=lookback) < ts <= t]
                if seen:
                    groups[t, metric, kept].append(max(seen)[1])
    return [{"step": t, "metric": m, "labels": k, "series": len(v), "total": sum(v), "mean": sum(v) / len(v)}
            for (t, m, k), v in groups.items()]


@pytest.mark.parametrize("step, window, lookback", [(60, 60, 300), (120, 90, 60), (300, 600, 60)])
def test_panels_by_brute_force(spark, step, window, lookback):
    random.seed(step)
    samples = []
    for metric, labels in [("a_total", '{instance="i1",job="j",thread_id="t"}'), ("a_total", '{instance="i2",job="j"}'),
                           ("gauge", '{instance="i1"}'), ("gauge", '{instance="i2"}'), ("gauge", '{job="j"}')]:
        for _ in range(60):
            at = START + dt.timedelta(seconds=random.choice([15 * random.randrange(120), random.random() * 1800 // 0.001 / 1000]))
            samples.append((metric, labels, at, random.choice([float("nan"), *map(float, range(9))])))
    samples = list({s[:3]: s for s in samples}.values())
    df = spark.createDataFrame(samples + samples[:9], "metric string, labels string, ts timestamp, value double")
    found = M.panels(M.panel_values(M.samples(df), step * 1000, window * 1000, lookback * 1000))
    assert rows_of(found.collect(), found.columns) == rows_of(_want(samples, step, window, lookback), found.columns)


def test_beans_by_default_and_own_rules(spark, small, workdir):
    # Made-up readings: (bean, attribute) and the expected metric and labels.
    thread = "thread-id=T-1, task-id=0_3"
    expected = {
        ("x<type=producer-metrics, client-id=c1>", "Send-rate"): ("producer_send_rate", '{client_id="c1",instance="i"}'),
        (f"x<type=stream-state-metrics, {thread}, rocksdb-state-id=s.1>", "put-rate"): (
            "streams_state_metric",
            '{instance="i",metric="put-rate",state_id="s.1",store_type="rocksdb-state",task_id="0_3",thread_id="T-1"}'),
        (f"x<type=stream-topic-metrics, {thread}, processor-node-id=n, topic=t>", "a.b"): (
            "streams_topic_a_b", '{instance="i",processor_node_id="n",task_id="0_3",thread_id="T-1",topic="t"}'),
        (f"x<type=stream-record-cache-metrics, {thread}, record-cache-id=r>", "hit-ratio"): (
            "streams_record_cache",
            '{instance="i",metric="hit-ratio",record_cache_id="r",task_id="0_3",thread_id="T-1"}'),
        ("x<type=stream-task-metrics, thread-id=, task-id=0_3>", "a"): (None, None),
        ("x<type=producer-metrics, client-id=c1, topic=t>", "a"): (None, None),
        ("x<type=Memory>", "used"): (None, None)}
    rows = [("i", START, bean, attribute, 1.0) for bean, attribute in expected]
    readings = spark.createDataFrame(rows, "instance string, ts timestamp, bean string, attribute string, value double")
    found = beans.import_readings(readings, beans.default_rules(spark)).collect()
    assert {(r["bean"], r["attribute"]): (r["metric"], r["labels"]) for r in found} == expected
    own = spark.createDataFrame([(1, r"([a-z]+)<type=(\w+)>(\w+)", "$1_$2", [("$3-of", "$2")])], beans.RULES)
    memory = [r for r in beans.import_readings(readings, own).collect() if r["metric"]]
    assert [(r["metric"], r["labels"]) for r in memory] == [("x_memory", '{instance="i",used_of="Memory"}')]
    table = spark.read.parquet(f"{small}/jmx_readings.parquet")
    named = metrics.metrics_import(spark, small, out_dir=workdir).count()
    assert 0 < named == table.count() - spark.read.parquet(f"{workdir}/unmatched").count()
