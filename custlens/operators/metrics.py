"""Operational metrics as a table of samples: selection, roll-ups, rates.

A sample is ``(metric, labels, ts, value)``; a series is a metric plus its
label text. Exact copies of a sample count once. NaN never passes a value
condition and never enters a mean, minimum or maximum. Hourly "step values"
take, per series and UTC hour, the last non-NaN sample of the hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlens.functions import labels as L
from custlens.operators import ordering

SERIES = ["metric", "labels"]
HOUR_MS = 3_600_000


def samples(raw: DataFrame) -> DataFrame:
    """Distinct samples with the label map parsed as ``lm``."""
    return raw.dropDuplicates(["metric", "labels", "ts"]).withColumn("lm", L.parse(F.col("labels")))


def valid(value: F.Column) -> F.Column:
    return value.isNotNull() & ~F.isnan(value)


def step_values(s: DataFrame, metric: str) -> DataFrame:
    """Per series and hour, the value of the last non-NaN sample."""
    one = s.where((F.col("metric") == metric) & valid(F.col("value")))
    return one.groupBy(*SERIES, F.date_trunc("hour", "ts").alias("hour")).agg(
        F.max_by("value", "ts").alias("value"), F.first("lm").alias("lm"))


def select(s: DataFrame, metric: str, exact: dict[str, str], regex: dict[str, str],
           value_pred) -> DataFrame:
    """Samples of ``metric`` whose labels match exactly / by whole-string regex
    (a missing label counts as '') and whose value passes ``value_pred``."""
    cond = (F.col("metric") == metric) & valid(F.col("value")) & value_pred(F.col("value"))
    for k, v in exact.items():
        cond = cond & (L.get(F.col("lm"), k) == v)
    for k, r in regex.items():
        cond = cond & L.full_match(L.get(F.col("lm"), k), r)
    return s.where(cond).select("metric", "labels", "ts", "value")


def rollup(steps: DataFrame, by: str) -> DataFrame:
    """Sum, mean, min, max and series count of step values per hour and label."""
    return steps.groupBy("hour", L.get(F.col("lm"), by).alias(by)).agg(
        F.sum("value").alias("total"), F.avg("value").alias("mean"),
        F.min("value").alias("low"), F.max("value").alias("high"),
        F.count(F.lit(1)).cast("bigint").alias("series"))


def rollup_without(steps: DataFrame, drop: Sequence[str], scale: float = 1.0) -> DataFrame:
    """Mean of step values over series that agree on all labels but ``drop``."""
    kept = L.format_text(L.without(F.col("lm"), drop))
    return steps.groupBy("hour", kept.alias("labels")).agg(
        (F.avg("value") / F.lit(scale)).alias("value"))


def counter_rate(s: DataFrame, metric: str, window_ms: int = HOUR_MS) -> DataFrame:
    """Per-second increase of each counter series over a trailing window.

    For a sample at t the window holds the series' samples in [t - W, t];
    the increase sums consecutive differences, a drop counting as a reset
    (the new value is the increase). Rate = increase / seconds between the
    window's first and last sample; null with fewer than two samples. No
    extrapolation to the window edges. Evaluated in day chunks with a
    one-window halo (see ``ordering.trailing_window``).
    """
    one = (s.where((F.col("metric") == metric) & valid(F.col("value")))
           .select(*SERIES, "lm", "ts", "value", F.unix_millis("ts").alias("ts_ms")))

    def compute(frame: DataFrame, order_spec, range_spec) -> DataFrame:
        prev = F.lag("value").over(order_spec)
        frame = frame.withColumn("_d", F.when(F.col("value") >= prev, F.col("value") - prev)
                                 .otherwise(F.col("value")))
        inc = F.sum("_d").over(range_spec) - F.coalesce(F.first("_d").over(range_spec), F.lit(0.0))
        n = F.count(F.lit(1)).over(range_spec)
        secs = (F.col("ts_ms") - F.min("ts_ms").over(range_spec)) / F.lit(1000.0)
        return frame.withColumn("rate", F.when(n >= 2, inc / secs)).drop("_d")

    return ordering.trailing_window(one, SERIES, "ts_ms", window_ms, compute).drop("ts_ms")


def hourly_last_rate(rates: DataFrame) -> DataFrame:
    """Per series and hour, the rate at the series' last sample of the hour."""
    return rates.groupBy(*SERIES, F.date_trunc("hour", "ts").alias("hour")).agg(
        F.max_by("rate", "ts").alias("rate"), F.first("lm").alias("lm"))


def info_enrich(steps: DataFrame, info_steps: DataFrame, label: str = "application_id") -> DataFrame:
    """Copy ``label`` from the info series onto each left series matched by
    instance and hour, multiplying values (many left series to one info)."""
    info = info_steps.groupBy(L.get(F.col("lm"), "instance").alias("_instance"), "hour").agg(
        F.max_by(F.struct(L.get(F.col("lm"), label).alias("_label"), F.col("value").alias("_info")),
                 "labels").alias("_i"))
    left = steps.withColumn("_instance", L.get(F.col("lm"), "instance"))
    joined = left.join(info, ["_instance", "hour"], "inner")
    return joined.select(
        "hour",
        L.format_text(L.with_label(F.col("lm"), label, F.col("_i._label"))).alias("labels"),
        (F.col("value") * F.col("_i._info")).alias("value"))


TASK_ID = r"^(\d+)_(\d+)$"


def subtopology(task_id: F.Column) -> F.Column:
    return F.when(task_id.rlike(TASK_ID), F.regexp_extract(task_id, TASK_ID, 1))


def task_label_split(s: DataFrame) -> DataFrame:
    """Subtopology and partition of each (instance, task_id) in the labels."""
    series = (s.select("labels").distinct().select(L.parse(F.col("labels")).alias("lm"))
              .where(L.has(F.col("lm"), "task_id")))
    pairs = series.select(L.get(F.col("lm"), "instance").alias("instance"),
                          F.col("lm")["task_id"].alias("task_id")).distinct()
    ok = F.col("task_id").rlike(TASK_ID)
    return pairs.select("instance", "task_id",
                        F.when(ok, F.regexp_extract("task_id", TASK_ID, 1)).alias("subtopology"),
                        F.when(ok, F.regexp_extract("task_id", TASK_ID, 2)).alias("partition"))


def snapshot(s: DataFrame, instant: str, lookback_ms: int) -> DataFrame:
    """Latest non-NaN sample of each series in (instant - lookback, instant]."""
    t = F.lit(instant).cast("timestamp")
    lo = F.timestamp_millis(F.unix_millis(t) - F.lit(lookback_ms))
    win = s.where((F.col("ts") > lo) & (F.col("ts") <= t) & valid(F.col("value")))
    latest = win.groupBy(*SERIES).agg(F.max_by(F.struct("ts", "value", "lm"), "ts").alias("_l"))
    return latest.select(*SERIES, F.col("_l.ts").alias("ts"), F.col("_l.value").alias("value"),
                         F.col("_l.lm").alias("lm"))


def task_assignment(s: DataFrame) -> DataFrame:
    """Tasks per (job, thread) and processors per (job, subtopology)."""
    series = s.select("labels").distinct().select(L.parse(F.col("labels")).alias("lm"))
    lm = F.col("lm")
    threads = (series.where(L.has(lm, "thread_id") & L.has(lm, "task_id"))
               .groupBy(L.get(lm, "job").alias("job"), lm["thread_id"].alias("owner"))
               .agg(F.array_sort(F.collect_set(lm["task_id"])).alias("members"))
               .select(F.lit("thread_tasks").alias("kind"), "job", "owner", "members"))
    procs = (series.where(L.has(lm, "processor_node_id"))
             .groupBy(L.get(lm, "job").alias("job"),
                      F.substring_index(L.get(lm, "task_id"), "_", 1).alias("owner"))
             .agg(F.array_sort(F.collect_set(lm["processor_node_id"])).alias("members"))
             .select(F.lit("subtopology_processors").alias("kind"), "job", "owner", "members"))
    return threads.unionByName(procs)


def series_summary(s: DataFrame) -> DataFrame:
    """Per series: sample count, mean/min/max of valid values, last and last valid."""
    v = F.col("value")
    good = F.when(valid(v), v)
    return s.groupBy(*SERIES).agg(
        F.count(F.lit(1)).cast("bigint").alias("samples"),
        F.avg(good).alias("mean"), F.min(good).alias("low"), F.max(good).alias("high"),
        F.max_by("value", "ts").alias("last"),
        F.max_by("value", F.when(valid(v), F.col("ts"))).alias("last_valid"))


def series_ranking(snap: DataFrame, drop: Sequence[str]) -> DataFrame:
    """Snapshot values summed over the dropped labels, ranked highest first.

    The ranking window runs over label sets left after dropping per-instance
    labels, a set the deployment's layout bounds rather than the data volume.
    """
    kept = L.format_text(L.without(F.col("lm"), drop))
    sums = snap.groupBy(kept.alias("labels")).agg(F.sum("value").alias("value"))
    w = Window.orderBy(F.col("value").desc(), F.col("labels").asc())
    return sums.select(F.row_number().over(w).cast("int").alias("rank"), "labels", "value")


def side_by_side(steps: DataFrame, label: str, columns: dict[str, str]) -> DataFrame:
    """One column per value of ``label`` per (instance, hour) - an outer match."""
    which = L.get(F.col("lm"), label)
    return steps.groupBy(L.get(F.col("lm"), "instance").alias("instance"), "hour").agg(
        *[F.max(F.when(which == v, F.col("value"))).alias(c) for v, c in columns.items()]
    ).select("instance", "hour", *columns.values())


def label_values(s: DataFrame, metric: str, regex: dict[str, str], label: str) -> DataFrame:
    """Distinct non-empty values of ``label`` among matching series."""
    cond = F.col("metric") == metric
    for k, r in regex.items():
        cond = cond & L.full_match(L.get(F.col("lm"), k), r)
    vals = s.where(cond).select(L.get(F.col("lm"), label).alias("value")).distinct()
    return vals.where(F.col("value") != "")


def app_ids(s: DataFrame, info_metric: str = "streams_app_info",
            label: str = "application_id") -> DataFrame:
    """Application id of each instance, from any sample of its info series."""
    info = s.where(F.col("metric") == info_metric)
    return info.groupBy(L.get(F.col("lm"), "instance").alias("instance")).agg(
        F.min(L.get(F.col("lm"), label)).alias(label))


def _attr_name(attribute: F.Column) -> F.Column:
    return F.regexp_replace(F.lower(attribute), r"[-.]", "_")


# Bean types mapped to metrics: type -> metric name prefix (the attribute
# name follows), in rule order; the state type maps to one metric with the
# attribute as a label.
BEAN_RULES = [
    ("stream-task-metrics", "streams_task_"),
    ("stream-processor-node-metrics", "streams_node_"),
    ("stream-state-metrics", None),
    ("stream-thread-metrics", "streams_thread_"),
    ("producer-metrics", "producer_"),
]
STATE_METRIC = "streams_state_metric"


def bean_metrics(readings: DataFrame) -> DataFrame:
    """Raw bean readings as named metrics with label text, by first-matching rule.

    A bean reads ``domain<type=T, k1=v1, ...>``. Its keys after ``type``
    become labels (``-`` turned into ``_``) together with ``instance``.
    Task beans need non-empty thread-id and task-id; beans of other types,
    or text of no known form, give no row.
    """
    inner = F.regexp_extract("bean", r"^[^<]*<(.*)>$", 1)
    pairs = F.filter(F.split(inner, r",\s*"), lambda p: p.contains("="))
    entries = F.transform(pairs, lambda p: F.struct(
        F.substring_index(p, "=", 1).alias("key"),
        F.regexp_extract(p, r"^[^=]*=(.*)$", 1).alias("value")))
    parsed = readings.select("instance", "ts", "attribute", "value",
                             entries.alias("_e"))

    def lookup(key: str) -> F.Column:
        return F.get(F.filter("_e", lambda e: e["key"] == key), 0)["value"]

    typ = lookup("type")
    attr = _attr_name(F.col("attribute"))
    task_ok = (F.coalesce(lookup("thread-id"), F.lit("")) != "") & \
              (F.coalesce(lookup("task-id"), F.lit("")) != "")
    metric = None
    for t, prefix in BEAN_RULES:
        cond = typ == t
        if t == "stream-task-metrics":
            cond = cond & task_ok
        name = F.lit(STATE_METRIC) if prefix is None else F.concat(F.lit(prefix), attr)
        metric = F.when(cond, name) if metric is None else metric.when(cond, name)
    labels = F.transform(F.filter("_e", lambda e: e["key"] != "type"), lambda e: F.struct(
        F.regexp_replace(e["key"], "-", "_").alias("key"), e["value"].alias("value")))
    extra = F.when(typ == "stream-state-metrics", F.array(
        F.struct(F.lit("instance").alias("key"), F.col("instance").alias("value")),
        F.struct(F.lit("metric").alias("key"), attr.alias("value")))).otherwise(F.array(
            F.struct(F.lit("instance").alias("key"), F.col("instance").alias("value"))))
    all_labels = F.array_sort(F.concat(labels, extra))
    text = F.concat(F.lit("{"), F.array_join(F.transform(
        all_labels, lambda e: F.concat(e["key"], F.lit('="'), e["value"], F.lit('"'))), ","),
        F.lit("}"))
    out = parsed.select("instance", "ts", metric.alias("metric"), text.alias("labels"), "value")
    return out.where(F.col("metric").isNotNull())


def panel_values(s: DataFrame, step_ms: int = 60_000, window_ms: int = 60_000,
                 lookback_ms: int = 300_000) -> DataFrame:
    """The value of every series at each step of a time grid: (step, metric, labels, lm, value).

    Steps are whole multiples of ``step_ms``. A counter (its name ends in ``_total``)
    has its rate over the samples in [step - window, step], as in ``counter_rate``,
    if there are two; another series the last sample in (step - lookback, step].
    Every sample is dealt to the few steps that can see it, so no series is joined
    with the grid.
    """
    counter = F.col("metric").endswith("_total")
    at = F.unix_millis("ts")
    first = F.ceil(at / F.lit(step_ms)) * step_ms
    reach = F.floor(F.when(counter, at + window_ms).otherwise(at + lookback_ms - 1) / F.lit(step_ms)) * step_ms
    seen = (s.where(valid(F.col("value"))).where(first <= reach)
            .select(*SERIES, "ts", "value", F.explode(F.sequence(first, reach, F.lit(step_ms))).alias("step")))
    held = seen.groupBy(*SERIES, "step").agg(F.when(F.first(counter), F.array_sort(F.collect_list(
        F.when(counter, F.struct("ts", "value"))))).alias("_w"), F.max_by("value", "ts").alias("_last"))
    steps = F.transform(F.slice("_w", 2, F.greatest(F.size("_w"), F.lit(1))), lambda b, i: F.struct(
        F.get(F.col("_w"), i)["value"].alias("a"), b["value"].alias("b")))
    gained = F.aggregate(steps, F.lit(0.0), lambda sum_, p: sum_ + F.when(
        p["b"] >= p["a"], p["b"] - p["a"]).otherwise(p["b"]))
    seconds = (F.unix_millis(F.element_at("_w", -1)["ts"]) - F.unix_millis(F.element_at("_w", 1)["ts"])) / 1000
    value = F.when(F.col("_w").isNull(), F.col("_last")).when(F.size("_w") > 1, gained / seconds)
    return held.select(F.timestamp_millis("step").alias("step"), *SERIES, L.parse(F.col("labels")).alias("lm"),
                       value.alias("value")).where(F.col("value").isNotNull())


def panels(values: DataFrame, drop: Sequence[str] = ("instance", "thread_id")) -> DataFrame:
    """Panel values combined over series that agree on all labels but ``drop``."""
    kept = L.format_text(L.without(F.col("lm"), drop))
    return values.groupBy("step", "metric", kept.alias("labels")).agg(
        F.count(F.lit(1)).alias("series"), F.sum("value").alias("total"), F.avg("value").alias("mean"))


def anomaly_flags(observed: DataFrame, window_ms: int = HOUR_MS, z: float = 3.0,
                  min_baseline: int = 10) -> DataFrame:
    """Flag samples far from their series' trailing baseline.

    ``observed`` has metric, labels, ts, value. The baseline of a sample is
    the mean and standard deviation of the same series' samples in the
    preceding ``window_ms`` (the sample itself excluded). A sample is an
    anomaly when at least ``min_baseline`` samples form the baseline and its
    z-score exceeds ``z`` in magnitude (a flat baseline flags any change).
    """
    obs = observed.where(valid(F.col("value"))).withColumn("ts_ms", F.unix_millis("ts"))

    def compute(frame: DataFrame, order_spec, range_spec) -> DataFrame:
        before = order_spec.rangeBetween(-window_ms, -1)
        frame = frame.select(
            "*", F.avg("value").over(before).alias("baseline_mean"),
            F.stddev_pop("value").over(before).alias("baseline_std"),
            F.count(F.lit(1)).over(before).alias("baseline_samples"))
        dev = F.col("value") - F.col("baseline_mean")
        zscore = F.when(F.col("baseline_std") > 0, dev / F.col("baseline_std"))
        flag = (F.col("baseline_samples") >= min_baseline) & F.coalesce(
            F.abs(zscore) > z, (F.col("baseline_std") == 0) & (dev != 0))
        return frame.withColumn("zscore", zscore).withColumn("anomaly", flag)

    out = ordering.trailing_window(obs, SERIES, "ts_ms", window_ms, compute)
    return out.select("metric", "labels", "ts", "value", "baseline_mean", "baseline_std",
                      F.col("baseline_samples").cast("bigint"), "zscore", "anomaly")


def service_health(s: DataFrame, rates: dict[str, str], gauges: dict[str, tuple],
                   memory: str, window_ms: int = HOUR_MS) -> DataFrame:
    """Several measures of each job side by side per hour.

    ``rates`` maps a column to the counter whose rates it sums, ``gauges`` to a
    gauge and the condition on the values that it averages. ``heap_bytes`` sums
    the heap readings of ``memory``. A measure without values is null.
    """
    def measure(column: str, hourly: DataFrame, value: str = "value") -> DataFrame:
        return hourly.select("hour", L.get(F.col("lm"), "job").alias("job"),
                             F.lit(column).alias("measure"), F.col(value).alias("value"))

    heap = step_values(s, memory).where(L.get(F.col("lm"), "area") == "heap")
    rows = measure("heap_bytes", heap)
    for column, metric in rates.items():
        rows = rows.unionByName(measure(
            column, hourly_last_rate(counter_rate(s, metric, window_ms)), "rate"))
    for column, (metric, counts) in gauges.items():
        rows = rows.unionByName(measure(column, step_values(s, metric).where(counts(F.col("value")))))

    def of(column: str) -> F.Column:
        return F.when(F.col("measure") == column, F.col("value"))

    return rows.where(F.col("value").isNotNull()).groupBy("hour", "job").agg(
        *[F.sum(of(c)).alias(c) for c in rates], *[F.avg(of(c)).alias(c) for c in gauges],
        F.sum(of("heap_bytes")).alias("heap_bytes"))
