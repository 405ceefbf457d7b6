"""Next-hour volume forecast per topic from the log's hourly history.

The forecast blends a daily-seasonal estimate (mean volume of the same hour
of day over the last ``days`` days) with the recent level (mean of the last
``recent_hours`` hours). Hours without records count as zero. Everything is
an aggregate over hourly counts joined to one target row per topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOUR_S = 3600


def hourly_volume(records: DataFrame) -> DataFrame:
    """Distinct records per topic and UTC hour of record time."""
    return records.groupBy("topic", F.date_trunc("hour", "record_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"))


def next_hour_forecast(volume: DataFrame, days: int = 7, recent_hours: int = 3,
                       weight: float = 0.5, until=None) -> DataFrame:
    """Forecast the hour after each topic's last hour (or after ``until``).

    ``until`` (a timestamp literal) cuts the history, for back-testing.
    """
    hist = volume if until is None else volume.where(F.col("hour") < F.lit(until).cast("timestamp"))
    bounds = hist.groupBy("topic").agg(F.min("hour").alias("first_hour"),
                                       F.max("hour").alias("last_hour"))
    target = bounds.select(
        "topic", "first_hour",
        (F.col("last_hour") + F.expr("INTERVAL 1 HOUR")).alias("forecast_hour"))
    if until is not None:
        target = target.withColumn("forecast_hour", F.lit(until).cast("timestamp"))
    j = hist.join(target, "topic")
    age_h = (F.unix_timestamp("forecast_hour") - F.unix_timestamp("hour")) / F.lit(HOUR_S)
    same_slot = (age_h % 24 == 0) & (age_h <= 24 * days) & (age_h > 0)
    recent = (age_h >= 1) & (age_h <= recent_hours)
    sums = j.groupBy("topic", "forecast_hour", "first_hour").agg(
        F.sum(F.when(same_slot, F.col("records")).otherwise(0)).alias("_seasonal_sum"),
        F.sum(F.when(recent, F.col("records")).otherwise(0)).alias("_recent_sum"),
        F.count(F.lit(1)).alias("history_hours"))
    span_h = (F.unix_timestamp("forecast_hour") - F.unix_timestamp("first_hour")) / F.lit(HOUR_S)
    slots = F.least(F.lit(days), F.floor(span_h / 24)).cast("double")
    seasonal = F.when(slots > 0, F.col("_seasonal_sum") / slots)
    recent_mean = F.col("_recent_sum") / F.least(F.lit(recent_hours).cast("double"), span_h)
    out = sums.select("topic", "forecast_hour", seasonal.alias("seasonal_mean"),
                      recent_mean.alias("recent_mean"),
                      F.col("history_hours").cast("bigint"))
    blend = F.coalesce(F.lit(weight) * F.col("seasonal_mean")
                       + F.lit(1 - weight) * F.col("recent_mean"), F.col("recent_mean"))
    return out.withColumn("forecast_records", blend)
