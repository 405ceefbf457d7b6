"""Passages that repeat across documents, found by hashing normalised units.

A unit begins at a line, at a sentence or clause, or at a capitalised word, and
runs on to the end of such a piece until it has at least eight words. Passages are
often pasted into the middle of a line, so whole lines alone would miss them. Equal
units are grouped over the whole corpus; the earliest occurrence stays and the
others are removed, with their offsets in the original text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from custlens.llm.hashes import plain_words, span_hashes
from custlens.llm.rows import map_texts

UNIT_WORDS = 8
# A passage of 50 words can lose an unfinished piece at either end.
MIN_PASSAGE_WORDS = 40

_ENDS_PIECE = np.isin(np.arange(256), list(b".!?,;:\n"))


def text_units(text: str) -> list[dict]:
    """Units of a text: digest, offsets in code points, and place in its words."""
    words, starts, ends, data = plain_words(text)
    if len(words) < UNIT_WORDS:
        return []
    marks = np.concatenate([[0], np.cumsum(_ENDS_PIECE[data])])
    first = data[starts]
    second = data[np.minimum(starts + 1, len(data) - 1)]
    capital = (first >= 65) & (first <= 90) | (first == 0xC3) & (second >= 0x80) & (second <= 0x9E)
    begins = capital | np.append(True, marks[starts[1:]] > marks[ends[:-1]])
    begin = np.flatnonzero(begins | (np.arange(len(words)) == 0))
    finish = np.append(begin[1:], len(words))
    # Run on to the first end of a piece that makes the unit long enough.
    at = np.searchsorted(finish, begin + UNIT_WORDS)
    begin, at = begin[at < len(finish)], at[at < len(finish)]
    finish = finish[at]
    digests = span_hashes(words, begin, finish).view(np.int64)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    columns = (digests, points[starts[begin]], points[ends[finish - 1]], begin, finish)
    return [dict(zip(("digest", "start", "end", "from_word", "to_word"), row))
            for row in zip(*[c.tolist() for c in columns])]


def merge_units(units: list[dict], min_words: int) -> list[dict]:
    """Join units that touch or overlap to passages of at least ``min_words``."""
    passages: list[dict] = []
    for unit in sorted(units, key=lambda u: (u["from_word"], u["to_word"])):
        if passages and unit["from_word"] <= passages[-1]["to_word"]:
            last = passages[-1]
            if unit["to_word"] > last["to_word"]:
                last["to_word"], last["end"] = unit["to_word"], unit["end"]
        else:
            passages.append(dict(unit))
    return [p for p in passages if p["to_word"] - p["from_word"] >= min_words]


def find_repeats(df: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 min_words: int = MIN_PASSAGE_WORDS) -> DataFrame:
    """Passages to remove, because an earlier document or place has them too.

    (id, start, end, n_words, first_id): offsets in code points with the end
    exclusive, and the document that holds the earliest occurrence of the
    passage's beginning. Documents rank by id, places by offset. Rows with the
    same id and text count as one document. Null ids rank last; null and empty
    texts have no passages; other columns are ignored.
    """
    unit = StructType([StructField("digest", LongType(), False)]
                      + [StructField(name, IntegerType(), False)
                         for name in ("start", "end", "from_word", "to_word")])
    schema = StructType([StructField("unit", ArrayType(unit, False))])
    texts = df.select(F.col(id_column).alias("__id"), F.xxhash64(text_column).alias("__version"),
                      F.col(text_column).alias("__t"))
    units = (map_texts(texts, ["__id", "__version"], "__t", schema,
                       lambda: lambda batch: [[text_units(t) for t in batch]])
             .select("__id", "__version", F.inline("unit")))
    place = F.struct(F.col("__id").isNull().alias("unnamed"), F.col("__id").alias("id"),
                     F.col("__version").alias("version"), F.col("start").alias("start"))
    # Counts and earliest places are summed before the shuffle, so a passage
    # that very many documents share arrives as one row per task.
    repeated = (units.groupBy("digest")
                .agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
                .where("n > 1").select("digest", "first"))
    later = units.join(repeated, "digest").where(place > F.col("first"))
    by_document = later.groupBy("__id", "__version").agg(F.collect_set(F.struct(
        "from_word", "to_word", "start", "end", F.col("first.id").alias("first_id"))).alias("units"))

    source = df.schema[id_column].dataType
    out = StructType([StructField("__id", source), StructField("start", IntegerType()),
                      StructField("end", IntegerType()), StructField("n_words", IntegerType()),
                      StructField("first_id", source)])

    def passages(frames):
        for frame in frames:
            rows = [(doc, p["start"], p["end"], p["to_word"] - p["from_word"], p["first_id"])
                    for doc, units in zip(frame.column(0).to_pylist(), frame.column(1).to_pylist())
                    for p in merge_units(units, min_words)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, type=field.type) for column, field in
                 zip(zip(*rows) if rows else [[]] * 5, to_arrow_schema(out))],
                schema=to_arrow_schema(out))

    return (by_document.select("__id", "units").mapInArrow(passages, out)
            .withColumnRenamed("__id", id_column))
