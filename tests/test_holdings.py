"""Phone holders: screening, alerts and simultaneous holders against brute force."""

import datetime as dt
import os
import random
import re
from collections import defaultdict

import pytest
from builders import DAY

from custlens import schemas
from custlens.operators import holdings
from custlens.plans import triage


def _digits(number):
    return re.sub("[^0-9]", "", number)


def _at_once(table):
    """Most holders per phone by looking at every instant at which anything starts."""
    spans = defaultdict(list)
    for key, versions in table:
        placed = sorted((v[0], i, v[1]) for i, v in enumerate(versions))
        for i, (start, _, number) in enumerate(placed):
            if number is not None:
                end = placed[i + 1][0] if i + 1 < len(placed) else dt.datetime.max
                spans[_digits(number)].append((start, end, key))
    result = {}
    for phone, held in spans.items():
        if len({k for *_, k in held}) > 1:
            counts = {t: len({k for a, b, k in held if a <= t < b}) for t, *_ in held}
            most = max(counts.values())
            result[phone] = (len({k for *_, k in held}), most, min(t for t in counts if counts[t] == most) if most else None)
    return result


@pytest.mark.parametrize("seed", [1, 2])
def test_most_holders_at_one_time(spark, seed):
    random.seed(seed)
    numbers = ["555-01", "55501", "555 02", "n/a", None, "0"]
    table = []
    for i in range(120):
        # Customers with a placeholder number all year, and numbers held for no time.
        starts = [DAY + dt.timedelta(hours=random.randrange(0, 400, 25)) for _ in range(random.randint(0, 6))]
        table.append((f"c{i}", [(s, random.choice(numbers)) for s in starts]))
    rows = [(k, k, None, [], [], [(s, None, None if n is None and random.random() < 0.5 else ("home", n))
                                  for s, n in versions]) for k, versions in table]
    found = holdings.held_at_once(holdings.phone_intervals(spark.createDataFrame(rows, schemas.PROFILE)))
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == _at_once(table)


def _phone_events(spark, folder):
    for r in triage.merged_updates(spark, folder).where("kind = 'phone'").collect():
        number = None if r["phone"] is None else r["phone"]["phoneNumber"]
        yield r, None if number is None else _digits(number)
