"""Dashboard queries as Spark jobs over the table of metric samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens.functions import labels as L
from custlens.operators import beans
from custlens.operators import metrics as M
from custlens.plans import common
from custlens.session import run_folder
from custlens.sources import sinks

# Instant and lookback of the single-value panels.
SNAPSHOT_AT = "2026-03-30T18:00:00Z"
LOOKBACK_MS = 2 * M.HOUR_MS


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return M.samples(common.table(spark, folder, "metric_samples"))


def metric_select(spark: SparkSession, folder: str) -> DataFrame:
    """Dropped-record counters of one job's subtopology-0 tasks that are above zero."""
    return M.select(_samples(spark, folder), "streams_task_dropped_records_total",
                    exact={"job": "profile-builder"}, regex={"task_id": "0_.*"},
                    value_pred=lambda v: v > 0)


def metric_rollup(spark: SparkSession, folder: str,
                  metric: str = "streams_task_process_total") -> DataFrame:
    """Hourly sum, mean, min and max of processed-record counters per job."""
    steps = M.step_values(_samples(spark, folder), metric)
    return M.rollup(steps, "job").select("hour", "job", "total", "mean", "low", "high", "series")


def metric_rollup_without(spark: SparkSession, folder: str,
                          metric: str = "streams_node_e2e_latency_avg") -> DataFrame:
    """Node end-to-end latency in seconds, averaged over processors and threads."""
    steps = M.step_values(_samples(spark, folder), metric)
    return M.rollup_without(steps, ["processor_node_id", "thread_id"], scale=1000.0)


def counter_rate(spark: SparkSession, folder: str,
                 metric: str = "streams_task_process_total") -> DataFrame:
    """Per-second rate of processed records per series over the last hour."""
    rates = M.counter_rate(_samples(spark, folder), metric)
    return rates.select("labels", "ts", "rate")


def info_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Processed-record counters labelled with their application id."""
    s = _samples(spark, folder)
    return M.info_enrich(M.step_values(s, "streams_task_process_total"),
                         M.step_values(s, "streams_app_info"))


def task_label_split(spark: SparkSession, folder: str) -> DataFrame:
    """Subtopology and partition of each task id label, per instance."""
    return M.task_label_split(_samples(spark, folder))


def bean_name_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Raw bean readings turned into named metrics with labels."""
    return M.bean_metrics(common.table(spark, folder, "jmx_readings"))


def metric_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Latest value of each series at the snapshot instant, within the lookback."""
    snap = M.snapshot(_samples(spark, folder), SNAPSHOT_AT, LOOKBACK_MS)
    return snap.select("metric", "labels", "ts", "value")


def task_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Tasks run by each stream thread and processors held by each subtopology."""
    return M.task_assignment(_samples(spark, folder))


def series_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per series: sample count, mean, min, max, last and last valid value."""
    return M.series_summary(_samples(spark, folder))


def series_ranking(spark: SparkSession, folder: str,
                   metric: str = "streams_state_metric") -> DataFrame:
    """State-store metrics at the snapshot instant, summed over instances and
    tasks, highest first."""
    s = _samples(spark, folder).where(F.col("metric") == metric)
    snap = M.snapshot(s, SNAPSHOT_AT, LOOKBACK_MS)
    return M.series_ranking(snap, ["task_id", "thread_id", "instance"])


def metrics_side_by_side(spark: SparkSession, folder: str) -> DataFrame:
    """Heap and non-heap memory of each instance side by side per hour."""
    steps = M.step_values(_samples(spark, folder), "jvm_memory_bytes_used")
    return M.side_by_side(steps, "area", {"heap": "heap", "nonheap": "nonheap"})


def label_values(spark: SparkSession, folder: str) -> DataFrame:
    """Task ids among processed-record series of the profile and phone jobs."""
    return M.label_values(_samples(spark, folder), "streams_task_process_total",
                          {"job": "profile-.*|phone-.*"}, "task_id")


def _hourly_rates(spark: SparkSession, folder: str, metric: str) -> DataFrame:
    return M.hourly_last_rate(M.counter_rate(_samples(spark, folder), metric))


def dropped_records_by_app(spark: SparkSession, folder: str) -> DataFrame:
    """Drop rate per application per hour."""
    s = _samples(spark, folder)
    rates = M.hourly_last_rate(M.counter_rate(s, "streams_task_dropped_records_total"))
    with_app = rates.withColumn("instance", L.get(F.col("lm"), "instance")).join(
        M.app_ids(s), "instance", "inner")
    return with_app.groupBy("hour", "application_id").agg(F.sum("rate").alias("drop_rate"))


def e2e_latency_by_subtopology(spark: SparkSession, folder: str,
                               metric: str = "streams_node_e2e_latency_avg") -> DataFrame:
    """Mean node latency per subtopology, ranked within each job and hour."""
    steps = M.step_values(_samples(spark, folder), metric)
    per = steps.groupBy("hour", L.get(F.col("lm"), "job").alias("job"),
                        M.subtopology(L.get(F.col("lm"), "task_id")).alias("subtopology")).agg(
        F.avg("value").alias("latency_ms"))
    w = Window.partitionBy("hour", "job").orderBy("latency_ms", "subtopology")
    return per.withColumn("rank", F.row_number().over(w).cast("int"))


def process_rate_by_task(spark: SparkSession, folder: str,
                         metric: str = "streams_task_process_total") -> DataFrame:
    """Records processed per second per task, summed over instances and threads."""
    rates = _hourly_rates(spark, folder, metric)
    return rates.groupBy("hour", L.get(F.col("lm"), "job").alias("job"),
                         L.get(F.col("lm"), "task_id").alias("task_id")).agg(
        F.sum("rate").alias("rate"))


def cpu_usage_rate(spark: SparkSession, folder: str) -> DataFrame:
    """CPU seconds used per second by each instance, from a resetting counter."""
    rates = _hourly_rates(spark, folder, "process_cpu_seconds_total")
    return rates.groupBy(L.get(F.col("lm"), "instance").alias("instance"), "hour").agg(
        F.sum("rate").alias("cpu"))


def thread_poll_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Average share of time stream threads spend polling, per job and hour."""
    steps = M.step_values(_samples(spark, folder), "streams_thread_poll_ratio")
    return steps.groupBy("hour", L.get(F.col("lm"), "job").alias("job")).agg(
        F.avg("value").alias("ratio"))


def broker_request_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Broker p99 request latency per request type, averaged across brokers per hour."""
    steps = M.step_values(_samples(spark, folder), "broker_request_latency_p99")
    return steps.groupBy("hour", L.get(F.col("lm"), "request").alias("request")).agg(
        F.avg("value").alias("p99_ms"))


# Gauges whose departures from their baseline are alerts, and the counter
# whose rate is.
ANOMALY_GAUGES = ("streams_task_record_lateness_avg", "streams_node_e2e_latency_avg")
ANOMALY_COUNTERS = ("streams_task_dropped_records_total",)


def metric_anomaly_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Samples of lateness and latency gauges, and of drop rates, flagged when
    they depart from the series' trailing one-hour baseline."""
    s = _samples(spark, folder)
    gauges = s.where(F.col("metric").isin(list(ANOMALY_GAUGES))).select(
        "metric", "labels", "ts", "value")
    observed = gauges
    for c in ANOMALY_COUNTERS:
        rates = M.counter_rate(s, c).select(
            F.concat(F.col("metric"), F.lit(":rate")).alias("metric"), "labels", "ts",
            F.col("rate").alias("value"))
        observed = observed.unionByName(rates)
    return M.anomaly_flags(observed)


# Columns of the hourly overview: counters by their rate, gauges with the values that count.
HEALTH_RATES = {
    "process_rate": "streams_task_process_total",
    "drop_rate": "streams_task_dropped_records_total",
    "cpu": "process_cpu_seconds_total",
}
HEALTH_GAUGES = {
    "lateness_ms": ("streams_task_record_lateness_avg", lambda v: v > 0),
    "latency_ms": ("streams_node_e2e_latency_avg", lambda v: v >= 0),
    "poll_ratio": ("streams_thread_poll_ratio", lambda v: v >= 0),
}


def service_health_hourly(spark: SparkSession, folder: str, rates: dict[str, str] = HEALTH_RATES,
                          gauges: dict[str, tuple] = HEALTH_GAUGES,
                          memory: str = "jvm_memory_bytes_used",
                          window_ms: int = M.HOUR_MS) -> DataFrame:
    """Throughput, drops, lateness, latency, polling, processor and memory use
    per job and hour."""
    return M.service_health(_samples(spark, folder), rates, gauges, memory, window_ms)


def dashboard_by_minute(spark: SparkSession, folder: str, step_ms: int = 60_000, window_ms: int = 60_000,
                        lookback_ms: int = 300_000) -> DataFrame:
    """Gauge values and counter rates at every step, combined over instances and threads."""
    return M.panels(M.panel_values(_samples(spark, folder), step_ms, window_ms, lookback_ms))


def metrics_import(spark: SparkSession, folder: str, rules: DataFrame | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """Bean readings named by a table of rules; the others go to ``<out_dir>/unmatched``."""
    out_dir = out_dir or run_folder(spark, "metrics-import")
    readings = common.table(spark, folder, "jmx_readings")
    named = common.materialize(spark, beans.import_readings(
        readings, beans.default_rules(spark) if rules is None else rules))
    sinks.write_table(named.where("metric IS NULL").select(*readings.columns), f"{out_dir}/unmatched")
    return named.where("metric IS NOT NULL").select("instance", "ts", "metric", "labels", "value")
