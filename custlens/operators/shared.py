"""Values held by several customers: shared phones, emails and identity clusters.

Phone numbers are compared by their ASCII digits only (no country-code
handling, so text without digits becomes ``''``). Past versions count, so a
list of holders only grows. Holder pairs are reduced with partial
aggregates before any per-value list is built, and the lists themselves
hold distinct ids only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlens.operators import ordering


# Alerts of one phone that a single task builds the lists of.
ALERTS_PER_TASK = 1000


def digits_only(col: F.Column) -> F.Column:
    """Keep the characters 0-9; any other character, non-ASCII digits included, goes."""
    return F.regexp_replace(col, "[^0-9]", "")


def phone_versions(hist: DataFrame, ids: DataFrame) -> DataFrame:
    """Every phone version with a phone, closed ones included, with the
    profile's customer id."""
    phones = hist.where((F.col("attribute") == "phones") & F.col("phone").isNotNull())
    return phones.join(ids, "customer_key", "left").select(
        "customer_key", "version", "customer_id", "start", "end",
        F.col("phone.type").alias("phone_type"),
        F.col("phone.phoneNumber").alias("phone_number"))


def phone_pairs(versions: DataFrame) -> DataFrame:
    """Distinct (normalised phone, customer id) with first start and version count."""
    held = versions.where(F.col("phone_number").isNotNull() & F.col("customer_id").isNotNull())
    return held.groupBy(digits_only(F.col("phone_number")).alias("phone"), "customer_id").agg(
        F.min("start").alias("first_start"),
        F.count(F.lit(1)).alias("held_versions"))


def holders(pairs: DataFrame, value_col: str, id_col: str = "customer_id",
            start_col: str = "first_start") -> DataFrame:
    """Per value, its distinct holders ordered by first start, ties by id.

    ``pairs`` holds one row per (value, id) with the earliest start.
    """
    return pairs.groupBy(value_col).agg(
        F.transform(F.array_sort(F.collect_list(F.struct(start_col, id_col))),
                    lambda x: x[id_col]).alias("customer_ids"),
        F.count(F.lit(1)).alias("n_customers"))


def first_holds(versions: DataFrame, value: F.Column, id_col: str, start_col: str) -> DataFrame:
    """Reduce versions to one row per (value, id) with the earliest start."""
    return (versions.where(value.isNotNull() & F.col(id_col).isNotNull())
            .groupBy(value.alias("value"), F.col(id_col).alias("customer_id"))
            .agg(F.min(start_col).alias("first_start")))


def shared_values(versions: DataFrame, value: F.Column, id_col: str, start_col: str,
                  value_name: str) -> DataFrame:
    """Values held by more than one distinct id, holders in first-seen order."""
    lists = holders(first_holds(versions, value, id_col, start_col), "value")
    return (lists.where(F.col("n_customers") > 1)
            .select(F.col("value").alias(value_name), "customer_ids"))


def customers_per_phone(pairs: DataFrame) -> DataFrame:
    return holders(pairs, "phone").select("phone", "customer_ids",
                                          F.col("n_customers").cast("bigint"))


def shared_phones(per_phone: DataFrame) -> DataFrame:
    return per_phone.where(F.col("n_customers") > 1).select("phone", "customer_ids")


def shared_phone_alerts(pairs: DataFrame, per_phone: DataFrame) -> DataFrame:
    """One alert per holder whose arrival makes a phone's list two or longer,
    with the list as it stood then. Holders are numbered per phone by
    (first_start, id) in day blocks, so a placeholder number held by very
    many customers is still numbered in parallel. The lists of such a number
    grow with the square of its holders, so they are also built in parallel, by
    blocks of positions that each take the list up to their end."""
    numbered = ordering.sequence(
        pairs, ["phone"], [F.col("first_start"), F.col("customer_id")],
        block=ordering.time_block("first_start", 86_400_000), number_col="position")
    block = F.floor((F.col("position") - 1) / ALERTS_PER_TASK)
    alerts = ordering.spread(numbered.where(F.col("position") >= 2).withColumn("_blk", block), "phone", "_blk")
    last_block = F.floor((F.col("n_customers") - 1) / ALERTS_PER_TASK)
    lists = (per_phone.where(F.col("n_customers") > 1)
             .select("phone", "customer_ids", F.explode(F.sequence(F.lit(0).cast("bigint"), last_block)).alias("_blk"))
             .select("phone", "_blk", F.slice("customer_ids", F.lit(1), ((F.col("_blk") + 1) * ALERTS_PER_TASK)
                                              .cast("int")).alias("customer_ids")))
    return alerts.join(lists, ["phone", "_blk"]).select(
        "phone", F.col("first_start").alias("alert_ts"),
        F.col("customer_id").alias("new_customer_id"),
        F.slice("customer_ids", 1, F.col("position").cast("int")).alias("customer_ids"))


def top_values(per_value: DataFrame, value_col: str, k: int) -> DataFrame:
    """The k values with most holders, ties by value; ``rank`` 1..k.

    ``limit`` after ``orderBy`` plans as a per-partition top-k and a merge
    of at most k rows per partition, so the ranking window sees k rows.
    """
    top = per_value.orderBy(F.col("n_customers").desc(), F.col(value_col).asc()).limit(k)
    w = Window.orderBy(F.col("n_customers").desc(), F.col(value_col).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), value_col,
                      F.col("n_customers").cast("bigint"))


def identity_clusters(pairs: DataFrame, checkpoint_every: int = 2) -> DataFrame:
    """Connected components of customers linked by shared phones.

    The graph is bipartite (customer - phone), never the pairs of customers
    sharing a phone, so edges grow linearly. Each round every phone takes
    the smallest label among its customers and every customer the smallest
    label among its phones; a pointer jump (label of my label) then halves
    the remaining distance. Rounds stop when no label changes; lineage is
    cut with reliable checkpoints. The phone ``''`` (no digits) links no one, nor
    does a phone with one customer, so most phones take no part in the rounds.
    Result: customer_id, cluster_id (smallest id in the component),
    cluster_size.
    """
    nodes = pairs.select("customer_id").distinct()
    held = pairs.where(F.col("phone") != "").select("phone", "customer_id")
    linking = (held.groupBy("phone").agg(F.min("customer_id").alias("least"), F.max("customer_id").alias("most"))
               .where("least < most").select("phone"))
    edges = held.join(linking, "phone", "left_semi").distinct().checkpoint()
    labels = nodes.select("customer_id", F.col("customer_id").alias("label")).checkpoint()
    round_no, cached = 0, []
    while True:
        phone_label = (edges.join(labels, "customer_id")
                       .groupBy("phone").agg(F.min("label").alias("plabel")))
        offered = (edges.join(phone_label, "phone")
                   .groupBy("customer_id").agg(F.min("plabel").alias("offer")))
        step = (labels.join(offered, "customer_id", "left")
                .select("customer_id", "label",
                        F.least("label", F.coalesce("offer", "label")).alias("new")))
        jump = step.select(F.col("customer_id").alias("_target"), F.col("new").alias("_via"))
        jumped = (step.join(jump, step["new"] == jump["_target"], "left")
                  .select("customer_id", "label",
                          F.least("new", F.coalesce("_via", "new")).alias("new")))
        if (round_no + 1) % checkpoint_every == 0:
            jumped = jumped.checkpoint()
            while cached:  # the written rows no longer need them
                cached.pop().unpersist()
        else:
            jumped = jumped.cache()
            cached.append(jumped)
        changed = jumped.where(F.col("new") != F.col("label")).limit(1).count()
        labels = jumped.select("customer_id", F.col("new").alias("label"))
        round_no += 1
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "customer_id", F.col("label").alias("cluster_id"),
        F.col("cluster_size").cast("bigint"))


def cluster_links(pairs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Phones that link the members of a cluster, largest clusters first.

    One row per phone with two or more holders. All of them are in one cluster,
    so the smallest holder id finds it.
    """
    linking = (pairs.where(F.col("phone") != "").groupBy("phone")
               .agg(F.count_distinct("customer_id").alias("customers"),
                    F.min("customer_id").alias("customer_id"))
               .where(F.col("customers") > 1))
    links = linking.join(clusters, "customer_id").drop("customer_id").checkpoint()
    ranked = ordering.rank_all(links.select("cluster_id", "cluster_size").distinct(),
                               [F.col("cluster_size").desc(), F.col("cluster_id")], "rank")
    return links.join(ranked.select("cluster_id", "rank"), "cluster_id").select(
        "rank", "cluster_id", "cluster_size", "phone", "customers")
