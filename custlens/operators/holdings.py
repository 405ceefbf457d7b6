"""Who held which phone number, and when.

A customer's phone versions are put in order of their start; each lasts until the
next one starts, so a customer holds at most one number at any instant. Numbers are
compared by their digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlens.operators import ordering
from custlens.operators.shared import digits_only

DAY_MS = 86_400_000


def phone_holders(profiles: DataFrame) -> DataFrame:
    """Distinct (phone, customer_key) of every phone version, closed ones included."""
    number = F.explode("phones.element.phoneNumber")
    return (profiles.select("customer_key", number.alias("number")).where(F.col("number").isNotNull())
            .select(digits_only(F.col("number")).alias("phone"), "customer_key").distinct())


def phone_intervals(profiles: DataFrame) -> DataFrame:
    """(phone, customer_key, start, end) of every version with a number.

    ``end`` is null for a customer's last version. A version without a number holds
    none, but still ends the one before it.
    """
    placed = F.array_sort(F.transform("phones", lambda v, place: F.struct(
        v["start"].alias("start"), place.alias("place"), v["element"]["phoneNumber"].alias("number"))))
    versions = profiles.select("customer_key", placed.alias("held")).select(
        "customer_key", F.inline(F.transform("held", lambda v, i: F.struct(
            v["number"].alias("number"), v["start"].alias("start"),
            F.get(F.col("held"), i + 1)["start"].alias("end")))))
    return versions.where(F.col("number").isNotNull()).select(
        digits_only(F.col("number")).alias("phone"), "customer_key", "start", "end")


def held_at_once(intervals: DataFrame) -> DataFrame:
    """Per number that several customers ever held: how many did at one time.

    ``max_at_once`` is the largest number of holders at one instant and ``reached_at``
    the first such instant; 0 and null if no version lasted any time. Starts count
    one more, ends one less; the count runs within days, and each day goes on from
    the sum of the days before, so a placeholder number is not counted by one task.
    """
    several = (intervals.select("phone", "customer_key").distinct().groupBy("phone")
               .agg(F.count(F.lit(1)).alias("customers_ever")).where(F.col("customers_ever") > 1))
    lasting = intervals.where(F.col("end").isNull() | (F.col("start") < F.col("end")))
    steps = (lasting.select("phone", F.explode(F.array(
                F.struct(F.col("start").alias("at"), F.lit(1).alias("step")),
                F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))).alias("s"))
             .where(F.col("s.at").isNotNull())
             .groupBy("phone", F.col("s.at").alias("at"), ordering.time_block(F.col("s.at"), DAY_MS).alias("day"))
             .agg(F.sum("s.step").alias("step")))
    within = Window.partitionBy("phone", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("phone").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (steps.groupBy("phone", "day").agg(F.sum("step").alias("sum"))
            .select("phone", "day", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("carried")))
    running = steps.withColumn("within", F.sum("step").over(within)).join(days, ["phone", "day"])
    most = running.groupBy("phone").agg(F.max(F.struct(
        (F.col("within") + F.col("carried")).alias("holders"), (-F.unix_micros("at")).alias("earliest"))).alias("most"))
    return several.join(most, "phone", "left").select(
        "phone", "customers_ever", F.coalesce("most.holders", F.lit(0)).cast("bigint").alias("max_at_once"),
        F.timestamp_micros(-F.col("most.earliest")).alias("reached_at"))


def other_holders(updates: DataFrame, holders: DataFrame) -> DataFrame:
    """Add ``other_holders``: other customers that hold each update's phone number.

    ``updates`` have phone and customer_key, ``holders`` are those of
    ``phone_holders``. Counts are worked out once per number and joined, never the
    holders themselves.
    """
    counts = holders.groupBy("phone").agg(F.count(F.lit(1)).alias("_holders"))
    own = holders.withColumn("_own", F.lit(1))
    return (updates.join(counts, "phone", "left").join(own, ["phone", "customer_key"], "left")
            .withColumn("other_holders", F.coalesce("_holders", F.lit(0)) - F.coalesce("_own", F.lit(0)))
            .drop("_holders", "_own"))
