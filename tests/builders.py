"""Small hand-built inputs for the tests. All names, numbers and addresses
in them are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from custlens import schemas

DAY = dt.datetime(2026, 3, 2)


def at(hh: int, mm: int = 0, ss: int = 0) -> dt.datetime:
    return DAY.replace(hour=hh, minute=mm, second=ss)


def event(tag: str, customer_id, payload_name: str | None = None, payload=None,
          timestamp=None) -> bytes:
    body = {"$type": tag, "customerId": customer_id}
    if payload_name is not None:
        body[payload_name] = payload
    body["timestamp"] = timestamp
    return json.dumps(body).encode()


def log_rows(rows):
    """rows: (key, value bytes, topic, partition, offset, timestamp)."""
    out = []
    for key, value, topic, partition, offset, ts in rows:
        out.append((None if key is None else key.encode(), value, topic, partition, offset, ts, 0))
    return out


def log_df(spark, rows):
    return spark.createDataFrame(log_rows(rows), schemas.LOG)


def profile_scenario():
    """Thirteen updates in arrival order, all in one topic partition so that
    offsets are the arrival order; the event type, not the topic, picks the
    attribute. Covers late records, repeated values, null payloads, a
    customer event, a null key and phone numbers without digits."""
    def phone(kind, number):
        return None if number is None else {"type": kind, "phoneNumber": number}

    spec = [
        ("c1", event("NameUpdated", "c1", "name", {"firstName": "Ann", "lastName": "Lee"},
                     "2026-03-02T08:00:00.000Z"), at(10, 0)),
        ("c1", event("PhoneUpdated", "c1", "phone", phone("home", "(555) 010-0001")), at(10, 1)),
        ("c1", event("PhoneUpdated", "c1", "phone", phone("work", "555-010-0002")), at(10, 2)),
        ("c2", event("PhoneUpdated", "c2", "phone", phone("home", "555.010.0001")), at(10, 3)),
        ("c1", event("NameUpdated", "c1", "name", {"firstName": "Ann", "lastName": "Kim"}), at(9, 0)),
        ("c2", event("EmailUpdated", "c2", "email", {"type": "home", "email": "c2@example.com"}),
         at(10, 5)),
        ("c2", event("EmailUpdated", "c2", "email", {"type": "home", "email": "c2@example.com"}),
         at(10, 6)),
        ("c2", event("PhoneUpdated", "c2", "phone", None), at(10, 7)),
        ("c3", event("PhoneUpdated", "c3", "phone", phone("home", "+1 555 010 0002")), at(10, 8)),
        ("c4", json.dumps({"$type": "CustomerUpdated", "customerId": "c4",
                           "name": {"firstName": "Bo", "lastName": "Ng"},
                           "email": {"type": "home", "email": "c4@example.com"},
                           "phone": {"type": "home", "phoneNumber": "555-010-0009"},
                           "timestamp": None}).encode(), at(10, 9)),
        (None, event("PhoneUpdated", None, "phone", phone("home", "555-010-0002")), at(10, 10)),
        ("c3", event("PhoneUpdated", "c3", "phone", phone("home", "n/a")), at(10, 11)),
        ("c5", event("PhoneUpdated", "c5", "phone", phone("home", "unknown")), at(10, 12)),
    ]
    return [(k, v, "phone-updates", 0, i, ts) for i, (k, v, ts) in enumerate(spec)]
