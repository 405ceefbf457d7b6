"""Record types of the customer-profile domain as Spark types."""

from __future__ import annotations

from pyspark.sql import types as T

NAME = T.StructType([
    T.StructField("firstName", T.StringType()),
    T.StructField("lastName", T.StringType()),
])
EMAIL = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("email", T.StringType()),
])
PHONE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("phoneNumber", T.StringType()),
])

# Payload struct of each attribute and the event kind that carries it.
PAYLOADS = {"name": NAME, "email": EMAIL, "phone": PHONE}

# History attribute name for each kind that makes versions.
ATTRIBUTES = {"name": "names", "email": "emails", "phone": "phones"}


def history_of(element: T.StructType) -> T.ArrayType:
    """Validity-interval history: versions with start, end (null = open)."""
    return T.ArrayType(T.StructType([
        T.StructField("start", T.TimestampType()),
        T.StructField("end", T.TimestampType()),
        T.StructField("element", element),
    ]))


# Update log as a log connector exports it.
LOG = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

INGEST_REQUEST = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("route", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
])

PROFILE_COLUMNS = ["customer_key", "customerId", "name", "names", "emails", "phones"]

PROFILE = T.StructType([
    T.StructField("customer_key", T.StringType()),
    T.StructField("customerId", T.StringType()),
    T.StructField("name", NAME),
    T.StructField("names", history_of(NAME)),
    T.StructField("emails", history_of(EMAIL)),
    T.StructField("phones", history_of(PHONE)),
])

# Event columns shared by decoded records and accepted events.
EVENT_FIELDS = [
    T.StructField("kind", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("name", NAME),
    T.StructField("email", EMAIL),
    T.StructField("phone", PHONE),
]
