"""Tagged JSON events: decoding with a rejection reason, and encoding.

A log value is a JSON object whose ``$type`` names the event class, either
qualified (``org.example.X``) or short (``X``). The text after the last dot
picks the kind from a closed registry; anything else is rejected with a
reason rather than loaded. All checks are Spark SQL expressions over a
parsed VARIANT, so decoding stays inside the JVM.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens import schemas

# Event type tags and the kind each one stands for.
TAG_KINDS = {
    "NameUpdated": "name",
    "EmailUpdated": "email",
    "PhoneUpdated": "phone",
    "CustomerUpdated": "customer",
}
KIND_TAGS = {kind: tag for tag, kind in TAG_KINDS.items()}

# Payload objects each kind carries; a customer event carries all three.
KIND_PAYLOADS = {
    "name": ("name",),
    "email": ("email",),
    "phone": ("phone",),
    "customer": ("name", "email", "phone"),
}

# ISO-8601 instant text: date, 'T', time with optional fraction, Z or offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$"

REASONS = ("null_value", "malformed_json", "missing_type", "unknown_type", "bad_shape")


def _type_columns() -> dict[str, str]:
    """Payload paths whose JSON types decide the shape check, by column name."""
    paths = {}
    for p, struct in schemas.PAYLOADS.items():
        paths[f"_t_{p}"] = f"$.{p}"
        for field in struct.fieldNames():
            paths[f"_t_{p}_{field}"] = f"$.{p}.{field}"
    return paths


def _jtype(v: Column, path: str) -> Column:
    """JSON type at ``path`` ('STRING', 'VOID' for null, 'OBJECT<..>', ...); null if absent."""
    return F.schema_of_variant(F.variant_get(v, F.lit(path), "variant"))


def parse_text(text: Column) -> Column:
    """JSON text as a VARIANT, or null unless the whole text is one JSON value.

    The parser alone stops after the first value and ignores what follows. As
    an element of an array, anything behind the value breaks the array or
    moves the end mark away from the second place.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"#end#"]')))
    only = (F.try_variant_get(listed, "$[1]", "string") == "#end#") & (
        F.variant_get(listed, F.lit("$[2]"), "variant").isNull())
    return F.when(only, F.variant_get(listed, F.lit("$[0]"), "variant"))


def decode_columns(df: DataFrame, value_col: str = "value", default_kind: Column | None = None,
                   use_time: bool = True) -> DataFrame:
    """Add decoded event columns for the binary JSON column ``value_col``.

    Adds ``reason`` (null when the value decodes), ``kind``, ``customer_id``,
    ``name``, ``email``, ``phone`` and ``payload_ts``. Reasons, checked in
    this order: null_value, malformed_json (not UTF-8 JSON, empty included),
    missing_type (not an object, or ``$type`` absent or not text),
    unknown_type, bad_shape (a field of the wrong JSON type, or a timestamp
    that is not an existing instant in ISO-8601 text). Rejected rows carry no kind or
    payload. Unknown fields are ignored and text is kept as written.

    To read damaged records, ``default_kind`` stands in for a type tag that is
    missing or unknown, and with ``use_time`` off the timestamp is ignored.

    The work is split into projections (parse once, find the kind, then read
    the JSON types, then decide) so each step runs once per row. The decision is
    taken inside an exploded list of one, which no later filter or column can be
    merged into, so the parsing is not repeated there. A parsed value is an
    object exactly when its text starts with ``{``.
    """
    cols = [c for c in df.columns]
    v = F.col("_v")
    text = F.try_validate_utf8(F.col(value_col).cast("string"))
    parsed = df.select(*cols, parse_text(text).alias("_v"),
                       text.rlike(r"^\s*\{").alias("_is_object"))
    tagged = parsed.select(
        *cols, "_v", "_is_object",
        _jtype(v, '$["$type"]').alias("_t_tag"),
        F.try_variant_get(v, '$["$type"]', "string").alias("_tag"))
    tag_kind = _kind_of_tag(F.substring_index(F.col("_tag"), ".", -1))
    known_kind = F.when(F.col("_t_tag") == "STRING", tag_kind)
    if default_kind is not None:
        known_kind = F.coalesce(known_kind, default_kind)
    kinded = tagged.withColumn("_kind", known_kind)
    kind = F.col("_kind")

    typed = kinded.select(
        *cols, "_v", "_is_object", "_t_tag", "_kind",
        F.when(kind.isNotNull(), _jtype(v, "$.customerId")).alias("_t_id"),
        F.when(kind.isNotNull(), _jtype(v, "$.timestamp")).alias("_t_ts"),
        F.when(kind.isNotNull(), F.try_variant_get(v, "$.timestamp", "string")).alias("_ts_text"),
        *[F.when(kind.isNotNull(), _jtype(v, path)).alias(name)
          for name, path in _type_columns().items()])

    def null_or_string(name: str) -> Column:
        t = F.col(name)
        return t.isNull() | t.isin("VOID", "STRING")

    def null_or_object(name: str) -> Column:
        t = F.col(name)
        return t.isNull() | (t == "VOID") | t.startswith("OBJECT")

    def payload_ok(p: str) -> Column:
        ok = null_or_object(f"_t_{p}")
        for field in schemas.PAYLOADS[p].fieldNames():
            ok = ok & null_or_string(f"_t_{p}_{field}")
        return ok

    t_ts = F.col("_t_ts") if use_time else F.lit(None).cast("string")
    ts_ok = t_ts.isNull() | (t_ts == "VOID") | (
        (t_ts == "STRING") & F.coalesce(F.col("_ts_text").rlike(ISO_INSTANT), F.lit(False))
        & F.try_to_timestamp(F.col("_ts_text")).isNotNull())
    # All three payloads are checked, also those of other kinds of event.
    shape_ok = null_or_string("_t_id") & ts_ok & reduce(and_, map(payload_ok, schemas.PAYLOADS))
    untagged = F.col("_t_tag").isNull() | (F.col("_t_tag") != "STRING")
    reason = (
        F.when(F.col(value_col).isNull(), F.lit("null_value"))
        .when(v.isNull(), F.lit("malformed_json"))
        .when(~F.coalesce(F.col("_is_object"), F.lit(False)) | (kind.isNull() & untagged),
              F.lit("missing_type"))
        .when(kind.isNull(), F.lit("unknown_type"))
        .when(~shape_ok, F.lit("bad_shape")))
    settled = F.struct("_v", "_ts_text", reason.alias("reason"), F.when(reason.isNull(), kind).alias("kind"))
    decided = typed.select(*cols, F.explode(F.array(settled)).alias("_d")).select(*cols, "_d.*")
    kind, good = F.col("kind"), F.col("reason").isNull()

    def payload(name: str) -> Column:
        carries = kind.isin([k for k, ps in KIND_PAYLOADS.items() if name in ps])
        return F.when(good & carries,
                      F.try_variant_get(v, f"$.{name}", schemas.PAYLOADS[name].simpleString()))

    return decided.select(
        *cols,
        "kind",
        F.when(good, F.try_variant_get(v, "$.customerId", "string")).alias("customer_id"),
        payload("name").alias("name"),
        payload("email").alias("email"),
        payload("phone").alias("phone"),
        F.when(good & F.lit(use_time) & F.col("_ts_text").isNotNull(),
               F.try_to_timestamp(F.col("_ts_text"))).alias("payload_ts"),
        "reason",
    )


def _kind_of_tag(tag: Column) -> Column:
    out = None
    for t, k in TAG_KINDS.items():
        out = F.when(tag == t, F.lit(k)) if out is None else out.when(tag == t, F.lit(k))
    return out


def iso_instant(ts: Column) -> Column:
    """Timestamp as ISO-8601 UTC text with milliseconds and Z, whatever the session zone."""
    utc = F.to_utc_timestamp(ts, F.current_timezone())
    return F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def tag_of_kind(kind: Column) -> Column:
    out = None
    for k, t in KIND_TAGS.items():
        out = F.when(kind == k, F.lit(t)) if out is None else out.when(kind == k, F.lit(t))
    return out


def encode_event(kind: Column, customer_id: Column, name: Column, email: Column,
                 phone: Column, ts: Column) -> Column:
    """Tagged JSON of an event: ``$type`` (short tag), ``customerId``, the
    kind's payload object(s) with null fields kept, and ``timestamp`` as ISO
    text. A customer event carries all three payloads."""
    def _json(*cols: Column) -> Column:
        return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})

    head = [tag_of_kind(kind).alias("$type"), customer_id.alias("customerId")]
    tail = [iso_instant(ts).alias("timestamp")]
    return (
        F.when(kind == "name", _json(*head, name.alias("name"), *tail))
        .when(kind == "email", _json(*head, email.alias("email"), *tail))
        .when(kind == "phone", _json(*head, phone.alias("phone"), *tail))
        .when(kind == "customer", _json(*head, name.alias("name"), email.alias("email"),
                                        phone.alias("phone"), *tail))
    )
