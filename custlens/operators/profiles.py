"""One profile per customer key, its changelog, and merges with stored state.

A profile holds the customer id (first non-null id among the key's events),
the current name (payload of the last name event, even a null one) and the
three attribute histories as arrays of ``{start, end, element}`` ordered by
version. Scalars come from partial aggregates (``min_by`` / ``max_by``), so
a hot key is reduced on the map side; only the nested histories, which the
profile format needs whole, are gathered per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlens import schemas
from custlens.functions import codec
from custlens.functions.text import folded
from custlens.operators import history, ordering
from custlens.operators.history import ATTRIBUTE_OF_KIND, ELEMENT_OF_ATTRIBUTE
from custlens.operators.joins import broadcast_if_small


# Events of one customer that a single task builds the profiles of.
EVENTS_PER_TASK = 256


def customer_ids(merged: DataFrame) -> DataFrame:
    """The customer id of each key: that of its lowest-seq event with an id."""
    return merged.groupBy("customer_key").agg(
        F.min_by("customer_id", F.when(F.col("customer_id").isNotNull(), F.col("seq")))
        .alias("customer_id"))


def current_names(merged: DataFrame) -> DataFrame:
    """Payload of each key's last name event; null when absent or null."""
    agg = merged.groupBy("customer_key").agg(
        F.max_by("name", F.when(F.col("kind") == "name", F.col("seq"))).alias("name"))
    return agg.select("customer_key", F.col("name.firstName").alias("first_name"),
                      F.col("name.lastName").alias("last_name"))


def _history_arrays(hist: DataFrame, fields: Callable[[F.Column], Sequence[F.Column]]) -> DataFrame:
    """Per key, the three histories as version-ordered arrays of the fields made of each element."""
    return hist.groupBy("customer_key").agg(*[
        F.array_sort(F.collect_list(F.when(F.col("attribute") == a, F.struct("version", *fields(F.col(c))))))
        .alias(a) for a, c in ELEMENT_OF_ATTRIBUTE.items()])


def version_struct(start: F.Column, end: F.Column, element: F.Column) -> F.Column:
    """A version as profiles hold it."""
    return F.struct(start.alias("start"), end.alias("end"), element.alias("element"))


def version_json(start: F.Column, end: F.Column, element: F.Column) -> F.Column:
    """A version as JSON text, with ISO-8601 UTC times and null fields kept."""
    return F.to_json(version_struct(codec.iso_instant(start), codec.iso_instant(end), element),
                     {"ignoreNullFields": "false"})


def _strip(arr: F.Column) -> F.Column:
    return F.transform(arr, lambda x: F.struct(x["start"].alias("start"),
                                               x["end"].alias("end"),
                                               x["element"].alias("element")))


def _empty(attribute: str) -> F.Column:
    element = schemas.PAYLOADS[ELEMENT_OF_ATTRIBUTE[attribute]]
    return F.array().cast(schemas.history_of(element))


def customer_profiles(merged: DataFrame, hist: DataFrame) -> DataFrame:
    """One nested profile per key with at least one accepted event."""
    scalars = merged.groupBy("customer_key").agg(
        F.min_by("customer_id", F.when(F.col("customer_id").isNotNull(), F.col("seq")))
        .alias("customerId"),
        F.max_by("name", F.when(F.col("kind") == "name", F.col("seq"))).alias("name"))
    arrays = _history_arrays(hist, lambda element: [F.col("start"), F.col("end"), element.alias("element")])
    out = scalars.join(arrays, "customer_key", "left")
    return out.select(
        "customer_key", "customerId", "name",
        *[F.coalesce(_strip(F.col(a)), _empty(a)).alias(a) for a in ELEMENT_OF_ATTRIBUTE])


def profile_changelog(merged: DataFrame, hist: DataFrame, keep: Sequence[str] = (),
                      version: Callable[[F.Column, F.Column, F.Column], F.Column] = version_struct) -> DataFrame:
    """The whole profile after each accepted event, one row per event.

    ``hist`` is in arrival order, so the profile after an event holds the first
    versions of each history, as many as there were events of that kind, and the
    last of them is open. The output itself grows with the square of a key's event
    count, as a full-profile changelog does; so the events of a key are dealt in
    blocks, each with the histories up to its end.

    Columns of the event named in ``keep`` are added, which spares a later join of
    whole profiles. ``version`` makes the entries of the histories from start, end and
    element; it runs once per version, not once per profile that holds the version.
    """
    def block(seq: F.Column) -> F.Column:
        return F.floor((seq - 1) / EVENTS_PER_TASK)

    so_far = Window.partitionBy("customer_key", "_blk").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    events = ordering.spread(merged.select("customer_key", "seq", "kind", *keep, block(F.col("seq")).alias("_blk")),
                             "customer_key", "_blk").select(
        "customer_key", "_blk", "seq", *keep,
        *[F.count_if(F.col("kind") == k).over(so_far).alias(f"_new_{a}") for k, a in ATTRIBUTE_OF_KIND.items()])
    keys = merged.groupBy("customer_key").agg(
        F.max("seq").alias("_last"),
        F.min(F.when(F.col("customer_id").isNotNull(), F.struct("seq", "customer_id"))).alias("_id"))

    def versions_upto(a: str, blocks: F.Column) -> F.Column:
        return F.coalesce(F.size(F.filter(a, lambda x: x["seq"] <= blocks * EVENTS_PER_TASK)), F.lit(0))

    def entries(element: F.Column) -> list[F.Column]:
        return [F.col("seq"), element.alias("element"),
                version(F.col("start"), F.col("end"), element).alias("closed"),
                version(F.col("start"), F.lit(None).cast("timestamp"), element).alias("open")]

    old, upto_end = "_old_{}".format, "_upto_{}".format
    histories = (keys.join(_history_arrays(hist, entries), "customer_key", "left")
                 .withColumn("_blk", F.explode(F.sequence(F.lit(0).cast("bigint"), block(F.col("_last")))))
                 .withColumns({old(a): versions_upto(a, F.col("_blk")) for a in ELEMENT_OF_ATTRIBUTE})
                 .withColumns({upto_end(a): versions_upto(a, F.col("_blk") + 1) for a in ELEMENT_OF_ATTRIBUTE})
                 # The last versions are those that can be open in this block.
                 .select("customer_key", "_blk", "_id", *[old(a) for a in ELEMENT_OF_ATTRIBUTE],
                         *[F.slice(a, F.lit(1), F.col(upto_end(a)))["closed"].alias(f"_closed_{a}")
                           for a in ELEMENT_OF_ATTRIBUTE],
                         *[F.transform(F.slice(a, F.greatest(old(a), F.lit(1)), F.col(upto_end(a))
                                               - F.greatest(old(a), F.lit(1)) + 1),
                                       lambda x: F.struct(x["element"].alias("element"), x["open"].alias("open")))
                           .alias(f"_last_{a}") for a in ELEMENT_OF_ATTRIBUTE]))
    # The histories are dealt out too: the events may be few enough to be sent to them.
    joined = events.join(ordering.spread(histories, "customer_key", "_blk"), ["customer_key", "_blk"])

    def count(a: str) -> F.Column:
        return (F.col(old(a)) + F.col(f"_new_{a}")).cast("int")

    def last(a: str) -> F.Column:
        return F.get(F.col(f"_last_{a}"), count(a) - F.greatest(old(a), F.lit(1)))

    def upto(a: str) -> F.Column:
        closed = F.slice(f"_closed_{a}", F.lit(1), count(a) - 1)
        return F.when(count(a) > 0, F.concat(closed, F.array(last(a)["open"]))).otherwise(F.array())

    return joined.select(
        "customer_key", "seq", *keep,
        F.when(F.col("_id.seq") <= F.col("seq"), F.col("_id.customer_id")).alias("customerId"),
        last("names")["element"].alias("name"),
        *[upto(a).alias(a) for a in ELEMENT_OF_ATTRIBUTE])


def parse_snapshot(snapshot: DataFrame) -> DataFrame:
    """Stored profiles with their JSON text parsed into the profile schema."""
    def hist(col: str, element) -> F.Column:
        raw = F.from_json(col, f"array<struct<start:string,end:string,element:{element.simpleString()}>>")
        return F.transform(raw, lambda x: F.struct(
            F.to_timestamp(x["start"]).alias("start"),
            F.to_timestamp(x["end"]).alias("end"),
            x["element"].alias("element")))

    return snapshot.select(
        "customer_key", "customerId",
        F.from_json("name", schemas.NAME).alias("name"),
        hist("names", schemas.NAME).alias("names"),
        hist("emails", schemas.EMAIL).alias("emails"),
        hist("phones", schemas.PHONE).alias("phones"))


def merge_snapshot(stored: DataFrame, merged: DataFrame, hist: DataFrame) -> DataFrame:
    """Restart from stored profiles: append the log's versions to each stored
    history, closing its last version at the first new start; take the stored
    id when set and the new name when the key has new name events."""
    fresh = customer_profiles(merged, hist)
    s = stored.alias("s")
    n = fresh.alias("n")
    joined = s.join(n, F.col("s.customer_key") == F.col("n.customer_key"), "full")

    def combine(a: str) -> F.Column:
        old = F.coalesce(F.col(f"s.{a}"), _empty(a))
        new = F.coalesce(F.col(f"n.{a}"), _empty(a))
        first_new = F.get(new, 0)["start"]
        last_idx = F.size(old) - 1
        closed = F.transform(old, lambda x, i: F.struct(
            x["start"].alias("start"),
            F.when((i == last_idx) & (F.size(new) > 0), first_new).otherwise(x["end"]).alias("end"),
            x["element"].alias("element")))
        return F.concat(closed, new)

    new_names = F.coalesce(F.size(F.col("n.names")), F.lit(0))
    return joined.select(
        F.coalesce(F.col("s.customer_key"), F.col("n.customer_key")).alias("customer_key"),
        F.coalesce(F.col("s.customerId"), F.col("n.customerId")).alias("customerId"),
        F.when(new_names > 0, F.col("n.name")).otherwise(F.col("s.name")).alias("name"),
        *[combine(a).alias(a) for a in ELEMENT_OF_ATTRIBUTE])


def latest_contacts(profiles: DataFrame) -> DataFrame:
    """The last email address and phone number of each contact type per customer.

    Types are compared as written, and null is a type of its own. Versions
    without an element belong to no type.
    """
    def entries(attribute: str, channel: str, value: str) -> F.Column:
        return F.transform(attribute, lambda x, place: F.struct(
            F.lit(channel).alias("channel"), x["element"]["type"].alias("type"),
            x["element"][value].alias("value"), x["start"].alias("since"), place.alias("place"),
            x["element"].isNotNull().alias("given")))

    rows = profiles.select("customer_key", F.inline(F.concat(
        entries("emails", "email", "email"), entries("phones", "phone", "phoneNumber")))).where("given")
    return (rows.groupBy("customer_key", "channel", "type")
            .agg(F.max_by(F.struct("value", "since"), "place").alias("last"))
            .select("customer_key", "channel", "type", "last.value", "last.since"))


def email_links(profiles: DataFrame) -> DataFrame:
    """Distinct (address, customer_key) of every email version.

    Addresses are compared without outer spaces and regardless of ASCII case. A
    key without a usable address keeps one row with the address ''.
    """
    address = folded(F.col("email"))
    return (profiles.select("customer_key", F.explode_outer("emails.element.email").alias("email"))
            .select(F.when(F.col("email").contains("@"), address).otherwise("").alias("address"),
                    "customer_key").distinct())


def unify(profiles: DataFrame, persons: DataFrame) -> DataFrame:
    """One profile per person from the profiles of all the person's keys.

    ``persons`` holds (customer_key, person_id); a key that it does not list is a
    person of its own, whose histories stay where they are. Versions are ordered by
    start, then key, then place in the key's own history, and each ends at the next.
    """
    linked = broadcast_if_small(persons.select("customer_key", "person_id"))

    def placed(attribute: str) -> F.Column:
        return F.transform(attribute, lambda x, place: F.struct(
            x["start"].alias("start"), F.col("customer_key").alias("key"), place.alias("place"),
            x["element"].alias("element")))

    gathered = profiles.join(linked, "customer_key").groupBy("person_id").agg(
        F.array_sort(F.collect_list("customer_key")).alias("customer_keys"),
        *[F.array_sort(F.flatten(F.collect_list(placed(a)))).alias(a) for a in ELEMENT_OF_ATTRIBUTE])
    alone = profiles.join(linked, "customer_key", "left_anti").select(
        F.col("customer_key").alias("person_id"), F.array("customer_key").alias("customer_keys"),
        *[F.array_sort(placed(a)).alias(a) for a in ELEMENT_OF_ATTRIBUTE])

    def chained(attribute: str) -> F.Column:
        return F.transform(attribute, lambda x, i: F.struct(
            x["start"].alias("start"), F.get(F.col(attribute), i + 1)["start"].alias("end"),
            x["element"].alias("element")))

    return gathered.unionByName(alone).select(
        "person_id", "customer_keys",
        F.get("names", F.size("names") - 1)["element"].alias("name"),
        *[chained(a).alias(a) for a in ELEMENT_OF_ATTRIBUTE])


def profile_deltas(merged: DataFrame) -> DataFrame:
    """What each accepted event changes in its customer's profile, one row per event.

    ``changes`` lists the payload fields that differ from the customer's previous
    event of that kind. The rows grow with the log, not with the length of the
    histories, and ``replay`` builds any earlier profile from them.
    """
    compared = ordering.sequence(
        merged.withColumn("payload", F.struct("name", "email", "phone")), ["customer_key", "kind"],
        [F.col("seq")], ordering.time_block("stream_ts"), prev_cols=["payload"])
    first_id = merged.where(F.col("customer_id").isNotNull()).groupBy("customer_key").agg(
        F.min(F.struct("seq", "customer_id")).alias("_id"))

    def changes(kind: str) -> F.Column:
        return F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"prev_payload.{kind}.{f}").alias("old"),
                                  F.col(f"{kind}.{f}").alias("new")) for f in schemas.PAYLOADS[kind].fieldNames()])

    listed = F.coalesce(*[F.when(F.col("kind") == k, changes(k)) for k in ATTRIBUTE_OF_KIND],
                        F.slice(changes("name"), 1, 0))
    return compared.join(first_id, "customer_key", "left").select(
        "customer_key", "seq", "ts", "kind",
        F.when(F.col("_id.seq") <= F.col("seq"), F.col("_id.customer_id")).alias("customer_id"),
        *[F.when(F.col("kind") == k, F.col(k)).alias(k) for k in ATTRIBUTE_OF_KIND],
        F.filter(listed, lambda c: ~c["old"].eqNullSafe(c["new"])).alias("changes"))


def replay(deltas: DataFrame, seq: int | None = None) -> DataFrame:
    """The profiles as they stood after each customer's event number ``seq``, or after all."""
    known = deltas if seq is None else deltas.where(F.col("seq") <= seq)
    # Any time that rises with the order of arrival serves to split long histories.
    timed = known.withColumn("stream_ts", F.timestamp_seconds("seq"))
    return customer_profiles(timed, history.versions(timed))
