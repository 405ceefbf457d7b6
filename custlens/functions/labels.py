"""Metric label sets as text ``{k1="v1",k2="v2"}`` and as maps.

Label values hold no quote, comma or backslash, so the text splits on
commas and the first ``=`` of each pair. Text is always written with pairs
sorted by name, the same form the samples carry.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """Label text to ``map<string,string>``; ``{}`` gives an empty map."""
    inner = F.regexp_replace(text, r'^\{|\}$', "")
    pairs = F.filter(F.split(inner, ","), lambda p: p != "")
    entries = F.transform(pairs, lambda p: F.struct(
        F.substring_index(p, "=", 1).alias("key"),
        F.regexp_replace(F.regexp_extract(p, r'^[^=]*=(.*)$', 1), '^"|"$', "").alias("value")))
    return F.map_from_entries(entries)


def get(labels: Column, name: str) -> Column:
    """A label's value, '' when the label is missing."""
    return F.coalesce(F.try_element_at(labels, F.lit(name)), F.lit(""))


def has(labels: Column, name: str) -> Column:
    return F.map_contains_key(labels, F.lit(name))


def format_text(labels: Column) -> Column:
    """Map to label text with pairs sorted by name."""
    entries = F.array_sort(F.map_entries(labels))
    parts = F.transform(entries, lambda e: F.concat(e["key"], F.lit('="'), e["value"], F.lit('"')))
    return F.concat(F.lit("{"), F.array_join(parts, ","), F.lit("}"))


def without(labels: Column, names: Iterable[str]) -> Column:
    drop = F.array(*[F.lit(n) for n in names])
    return F.map_filter(labels, lambda k, v: ~F.array_contains(drop, k))


def with_label(labels: Column, name: str, value: Column) -> Column:
    """Set one label (replacing any existing value)."""
    kept = without(labels, [name])
    return F.map_concat(kept, F.create_map(F.lit(name), value))


def full_match(value: Column, regex: str) -> Column:
    """Whole-string regex match, as label matchers use."""
    return value.rlike(f"^(?:{regex})$")
