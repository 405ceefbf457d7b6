"""Customers that probably are one person or live together: two contacts in common.

One shared number proves little, as it may be a placeholder or an office. Pairs are
found without comparing all holders of such a common contact with each other: a
contact with few holders links them directly, and common contacts link customers
only where two of them coincide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.functions.text import folded
from custlens.operators.shared import digits_only

# A contact with more holders than this is common. The bound decides only how pairs
# are found, not which.
FEW_HOLDERS = 50


def contacts(profiles: DataFrame) -> DataFrame:
    """Distinct (customer_key, contact) of all versions; a contact has a sort and a value.

    Phones are compared by their digits, addresses without outer spaces and
    regardless of ASCII case. Phones without digits and addresses without '@' are none.
    """
    def of(sort: str, values: str, value: F.Column) -> DataFrame:
        return (profiles.select("customer_key", F.explode(values).alias("text"))
                .select("customer_key", F.struct(F.lit(sort).alias("sort"), value.alias("value")).alias("contact")))

    text = F.col("text")
    phones = of("phone", "phones.element.phoneNumber", digits_only(text)).where("contact.value != ''")
    emails = of("email", "emails.element.email", folded(text)).where("contact.value LIKE '%@%'")
    return phones.unionByName(emails).distinct()


def likely_duplicates(held: DataFrame, few: int = FEW_HOLDERS) -> DataFrame:
    """Pairs of customer keys with two contacts or more in common, and what they share.

    ``held`` is the table of ``contacts``; it is read several times.
    """
    holders = held.groupBy("contact").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    shared = held.join(holders, "contact")
    # Common contacts are few, so each customer's fit into one row.
    common = (shared.where(F.col("holders") > few).groupBy("customer_key")
              .agg(F.array_sort(F.collect_list("contact")).alias("common")))
    single = (shared.where(F.col("holders") <= few).join(common, "customer_key", "left")
              .select("customer_key", F.array("contact").alias("link"),
                      F.coalesce("common", F.array().cast(common.schema["common"].dataType)).alias("common")))
    followed = F.transform("common", lambda c, i: F.transform(
        F.slice("common", i + 2, F.size("common")), lambda later: F.array(c, later)))
    double = common.select("customer_key", F.explode(F.flatten(followed)).alias("link"), "common")
    links = single.unionByName(double)
    left = links.select("link", F.col("customer_key").alias("key_a"), F.col("common").alias("common_a"))
    right = links.select("link", F.col("customer_key").alias("key_b"), F.col("common").alias("common_b"))
    both = F.array_intersect("common_a", "common_b")
    # Customers with several common contacts meet at each two of them; the first two count.
    pairs = (left.join(right, "link").where(F.col("key_a") < F.col("key_b"))
             .select("key_a", "key_b", "link", both.alias("both"))
             .where((F.size("link") == 1) | (F.col("link") == F.slice("both", 1, 2)))
             .groupBy("key_a", "key_b")
             .agg(F.array_distinct(F.concat(F.flatten(F.collect_list("link")), F.first("both"))).alias("shared"))
             .where(F.size("shared") > 1))

    def values(sort: str) -> F.Column:
        of_sort = F.filter("shared", lambda c: c["sort"] == sort)
        return F.array_sort(F.transform(of_sort, lambda c: c["value"])).alias(f"shared_{sort}s")

    return pairs.select("key_a", "key_b", values("phone"), values("email"))
