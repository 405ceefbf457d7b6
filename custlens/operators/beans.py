"""Management-bean readings as metric samples, by naming rules kept in a table.

A rule is a regular expression for the whole text ``<bean><attribute>``, such as
``app.streams<type=stream-task-metrics, thread-id=T, task-id=0_3>process-total``,
with templates for the metric's name and for label names and values. Templates take
captured text as ``$1``, ``$2`` and so on. The first rule that matches applies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULES = "position int, pattern string, metric string, labels array<struct<name:string,value:string>>"


def _pattern(kind: str, *keys: str) -> str:
    """Beans of one type, in any domain, with exactly these keys, none empty."""
    return f"[^<]*<type={kind}" + "".join(f", {key}=([^,]+)" for key in keys) + ">([^>]+)"


def _rule(kind: str, metric: str, *keys: str) -> tuple:
    labels = [(key.replace("-", "_"), f"${i}") for i, key in enumerate(keys, 1)]
    return _pattern(kind, *keys), f"{metric}_${len(keys) + 1}", labels


TASK = ("thread-id", "task-id")
DEFAULT_RULES = [
    _rule("producer-metrics", "producer", "client-id"),
    _rule("consumer-metrics", "consumer", "client-id"),
    _rule("stream-thread-metrics", "streams_thread", "thread-id"),
    _rule("stream-task-metrics", "streams_task", *TASK),
    _rule("stream-processor-node-metrics", "streams_node", *TASK, "processor-node-id"),
    _rule("stream-topic-metrics", "streams_topic", *TASK, "processor-node-id", "topic"),
    (_pattern("stream-record-cache-metrics", *TASK, "record-cache-id"), "streams_record_cache",
     [("thread_id", "$1"), ("task_id", "$2"), ("record_cache_id", "$3"), ("metric", "$4")]),
    # The kind of store is part of the key's name.
    (_pattern("stream-state-metrics", *TASK).removesuffix(">([^>]+)") + ", ([^=,]+)-id=([^,]+)>([^>]+)",
     "streams_state_metric",
     [("thread_id", "$1"), ("task_id", "$2"), ("store_type", "$3"), ("state_id", "$4"), ("metric", "$5")]),
]


def default_rules(spark: SparkSession) -> DataFrame:
    """The rules for client, thread, task, node, topic, cache and state beans."""
    return spark.createDataFrame([(i, *rule) for i, rule in enumerate(DEFAULT_RULES)], RULES)


def import_readings(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """All readings with ``metric`` and ``labels``, both null where no rule matches.

    Metric names are in lower case, with ``_`` for ``-`` and ``.``; label names have
    ``_`` for ``-``. Labels include the reading's instance and are sorted by name.
    The rules are a short list that people write, so they become one expression.
    """
    text = F.concat("bean", "attribute")

    def named(rule) -> Column:
        whole = f"^(?:{rule['pattern']})$"

        def filled(template: str) -> Column:
            return F.regexp_replace(text, whole, template)

        labels = [F.struct(F.lit("instance").alias("name"), F.col("instance").alias("value"))]
        labels += [F.struct(F.translate(filled(label["name"]), "-", "_").alias("name"),
                            filled(label["value"]).alias("value")) for label in rule["labels"]]
        return F.when(text.rlike(whole), F.struct(
            F.translate(F.lower(filled(rule["metric"])), "-.", "__").alias("metric"),
            F.array_sort(F.array(*labels)).alias("labels")))

    listed = [named(rule) for rule in rules.orderBy("position").collect()]
    found = F.explode(F.array(reduce(lambda a, b: F.coalesce(a, b), listed)))
    pairs = F.transform("_n.labels", lambda x: F.concat(x["name"], F.lit('="'), x["value"], F.lit('"')))
    return readings.withColumn("_n", found).select(
        *readings.columns, F.col("_n.metric").alias("metric"),
        F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}")).alias("labels"))
