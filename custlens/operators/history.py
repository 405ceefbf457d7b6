"""Validity-interval (SCD2) histories of customer attributes.

Every accepted name, email or phone event makes a version of its attribute;
a customer event makes none. A version starts at its event's record time and
ends where the next version of the same key and attribute starts. Versions
follow arrival order by default, so a late record can end a version before
it starts; ``order="event_time"`` orders by start instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.operators import ordering

# Kind of event -> history attribute, and the element column of each attribute.
ATTRIBUTE_OF_KIND = {"name": "names", "email": "emails", "phone": "phones"}
ELEMENT_OF_ATTRIBUTE = {"names": "name", "emails": "email", "phones": "phone"}


def _attribute(kind: F.Column) -> F.Column:
    out = None
    for k, a in ATTRIBUTE_OF_KIND.items():
        out = F.when(kind == k, F.lit(a)) if out is None else out.when(kind == k, F.lit(a))
    return out


def element_json(attribute: F.Column) -> F.Column:
    """The version's payload as JSON text with both fields, null for a null payload."""
    out = None
    for a, col in ELEMENT_OF_ATTRIBUTE.items():
        j = F.to_json(F.col(col), {"ignoreNullFields": "false"})
        out = F.when(attribute == a, j) if out is None else out.when(attribute == a, j)
    return out


def versions(merged: DataFrame, order: str = "arrival") -> DataFrame:
    """Flat history: one row per version with the payload structs kept.

    Columns: customer_key, attribute, version, seq, start, end, stream_ts,
    next_seq, name, email, phone (only the attribute's payload is set).
    ``next_seq`` is the seq of the version that closes this one.
    """
    ev = (merged.where(F.col("kind").isin(list(ATTRIBUTE_OF_KIND)))
          .select("customer_key", _attribute(F.col("kind")).alias("attribute"), "seq",
                  F.col("ts").alias("start"), "stream_ts", "name", "email", "phone"))
    if order == "arrival":
        order_cols, block = [F.col("seq")], ordering.time_block("stream_ts")
    elif order == "event_time":
        order_cols, block = [F.col("start"), F.col("seq")], ordering.time_block("start")
    else:
        raise ValueError(f"unknown history order: {order}")
    out = ordering.sequence(ev, ["customer_key", "attribute"], order_cols, block,
                            number_col="version", next_cols=["start", "seq"],
                            large=ordering.large_groups(ev, ["customer_key", "attribute"]))
    return out.withColumnRenamed("next_start", "end")


def flat_history(hist: DataFrame) -> DataFrame:
    """The published flat table: element as JSON text."""
    return hist.select("customer_key", "attribute", "version", "seq", "start", "end",
                       element_json(F.col("attribute")).alias("element"))


def late_versions(hist: DataFrame) -> DataFrame:
    """Versions that end before they start, with the gap in milliseconds."""
    return (hist.where(F.col("end") < F.col("start"))
            .select("customer_key", "attribute", "version", "start", "end",
                    (F.unix_millis("start") - F.unix_millis("end")).alias("lag_ms")))


def history_checks(hist: DataFrame) -> DataFrame:
    """Count, per attribute, the keys and versions that break each history law:
    one open version per key, each end equal to the next start, no end before
    start, and how many versions carry a null element."""
    element = F.coalesce(
        *[F.when(F.col("attribute") == a, F.col(c).isNull()) for a, c in
          ELEMENT_OF_ATTRIBUTE.items()])
    chained = ordering.sequence(
        hist.select("customer_key", "attribute", "version", "start", "end", "stream_ts",
                    element.alias("_null_element")),
        ["customer_key", "attribute"], [F.col("version")],
        ordering.time_block("stream_ts"), next_cols=["start"], prefix_next="_next_")
    per_key = chained.groupBy("attribute", "customer_key").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("end").isNull()).alias("open"),
        F.count_if(~F.col("end").eqNullSafe(F.col("_next_start"))).alias("broken"),
        F.count_if(F.col("end") < F.col("start")).alias("late"),
        F.count_if(F.col("_null_element")).alias("nulls"))
    return per_key.groupBy("attribute").agg(
        F.sum("versions").cast("bigint").alias("versions"),
        F.count(F.lit(1)).cast("bigint").alias("keys"),
        F.count_if(F.col("open") != 1).cast("bigint").alias("open_not_one"),
        F.sum("broken").cast("bigint").alias("broken_chain"),
        F.sum("late").cast("bigint").alias("end_before_start"),
        F.sum("nulls").cast("bigint").alias("null_elements"))


def as_of(hist: DataFrame, keys: DataFrame, instant) -> DataFrame:
    """Name, email and phone valid at ``instant`` for every key in ``keys``.

    A version is valid when ``start <= instant`` and ``end`` is null or later;
    if several are, the highest version wins.
    """
    t = F.lit(instant).cast("timestamp")
    valid = (F.col("start") <= t) & (F.col("end").isNull() | (F.col("end") > t))
    aggs = []
    for a, c in ELEMENT_OF_ATTRIBUTE.items():
        aggs.append(F.max_by(F.col(c), F.when(valid & (F.col("attribute") == a),
                                              F.col("version"))).alias(c))
    at = hist.groupBy("customer_key").agg(*aggs)
    return keys.join(at, "customer_key", "left").select(
        "customer_key",
        F.col("name.firstName").alias("first_name"),
        F.col("name.lastName").alias("last_name"),
        F.col("email.email").alias("email"),
        F.col("phone.phoneNumber").alias("phone_number"))


# Quality issues looked for in attribute values: (attribute, issue, regular
# expression on the value text). A value can have several issues; a name has
# the issue when its first or its last name has it.
QUALITY_CHECKS = [
    ("names", "padded", r"^\s|\s$"),
    ("names", "all_upper_case", r"^[^\p{Ll}]*\p{Lu}[^\p{Ll}]*$"),
    ("names", "combining_marks", r"\p{M}"),
    ("names", "very_long", r"^.{101,}$"),
    ("emails", "padded", r"^\s|\s$"),
    ("emails", "upper_case", r"\p{Lu}"),
    ("emails", "no_domain", r"^[^@]*$|@\s*$"),
    ("phones", "no_digits", r"^[^0-9]*$"),
    ("phones", "all_zero_digits", r"^[^1-9]*0[^1-9]*$"),
    ("phones", "country_code", r"^\s*\+"),
    ("phones", "extension", r"(?i)(ext|x)\.?\s*[0-9]+\s*$"),
    ("phones", "non_ascii_digits", r"[\p{Nd}&&[^0-9]]"),
    ("phones", "padded", r"^\s|\s$"),
]

# Text fields of each attribute's element that the checks read.
QUALITY_FIELDS = {
    "names": ("name.firstName", "name.lastName"),
    "emails": ("email.email",),
    "phones": ("phone.phoneNumber",),
}


def contact_quality(hist: DataFrame) -> DataFrame:
    """Count history versions and customers per attribute and quality issue.

    Each version's value text is tested against every check of its
    attribute; one row per (attribute, issue) with at least one hit. The
    checks are regular expressions evaluated in the JVM, and the counts are
    partial aggregates, so a key with many versions adds rows, not skew.
    """
    def has(attribute: str, pattern: str) -> F.Column:
        hit = F.lit(False)
        for field in QUALITY_FIELDS[attribute]:
            hit = hit | F.coalesce(F.col(field).rlike(pattern), F.lit(False))
        return (F.col("attribute") == attribute) & hit

    hits = F.array(*[F.when(has(a, pattern), F.lit(issue)) for a, issue, pattern in QUALITY_CHECKS])
    flagged = hist.select("attribute", "customer_key",
                          F.explode(F.array_compact(hits)).alias("issue"))
    return flagged.groupBy("attribute", "issue").agg(
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.count_distinct("customer_key").cast("bigint").alias("customers"))
