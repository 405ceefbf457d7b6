"""Erasing customers from the tables that name them.

Every table is given the ids that each of its rows names. Ids are compared without
outer spaces and regardless of ASCII case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.functions import codec
from custlens.functions.text import folded
from custlens.sources.log import utf8_text


# Ids that every task can hold; with more, the tables are sorted by customer instead.
MOST_HELD_IDS = 500_000


def held_if_few(ids: DataFrame) -> DataFrame:
    """The ids with a hint to hold them in every task, if they are few enough.

    Then no table is sorted by customer, which would gather all rows of a
    customer with a large share of the log in one task.
    """
    return F.broadcast(ids) if ids.limit(MOST_HELD_IDS + 1).count() <= MOST_HELD_IDS else ids


def ids_to_erase(ids: DataFrame) -> DataFrame:
    """Distinct ids of a table's only column as they are compared; blank ones name nobody."""
    return (ids.select(folded(F.col(ids.columns[0]).cast("string")).alias("customer_id"))
            .where("customer_id != ''").distinct())


def deleted_keys(log: DataFrame) -> DataFrame:
    """Keys of log records without a value, which ask for a customer's deletion."""
    return log.where(F.col("value").isNull()).select(utf8_text("key").alias("key"))


def json_customer(text: Column) -> Column:
    """The customerId of a JSON object; null for any other text."""
    return F.try_variant_get(codec.parse_text(text), "$.customerId", "string")


def removed_rows(table: DataFrame, named: list[Column], row_id: list[str], ids: DataFrame,
                 count: str) -> DataFrame:
    """Distinct rows that belong to each id: (customer_id, count)."""
    owners = F.array_distinct(F.array(*map(folded, named)))
    return (table.select(*row_id, F.explode(owners).alias("customer_id"))
            .join(ids, "customer_id", "left_semi").distinct()
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias(count)))


def remaining_rows(table: DataFrame, named: list[Column], ids: DataFrame) -> DataFrame:
    """The rows that belong to none of the ids, unchanged."""
    kept = table.select("*", *[folded(c).alias(f"_named_{i}") for i, c in enumerate(named)])
    for i in range(len(named)):
        kept = kept.join(ids.select(F.col("customer_id").alias(f"_named_{i}")), f"_named_{i}", "left_anti")
    return kept.select(*table.columns)
