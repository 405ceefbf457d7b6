"""Repeated and nearly repeated lines, by a join of deletion neighbourhoods.

Two lines are near-duplicates if one word changed, was added or was dropped. The
lines that one edit can reach are never listed. Instead each line emits a hashed
key for every way to delete one word, and lines with equal keys are compared. The
hashes are sums that one word can be taken out of, so a key costs the same for
lines of any length. All of it runs in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.llm.sizes import broadcast_if_small

# Lines below this length must agree in every word: one word in seven or fewer
# is most of what they say.
MIN_WORDS_FOR_EDITS = 8


def _lines(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Every line that is not blank: (place, text)."""
    lines = df.select(F.col(id_column).alias("id"),
                      F.posexplode(F.split(F.col(text_column), "\n")).alias("line", "text"))
    return lines.where(F.trim("text", F.lit(" \t\r")) != "").select(
        F.struct(F.col("id").isNull().alias("unnamed"), "id", "line").alias("place"), "text")


def _words(text: str) -> Column:
    # Splitting at a fixed character costs a fraction of splitting at a pattern.
    spaced = F.replace(F.replace(F.lower(text), F.lit("\r"), F.lit(" ")), F.lit("\t"), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def _half_keys() -> list[Column]:
    """Keys of a line's halves; lines within one edit share at least one.

    Halves are cut for the line's own length and for a partner one word shorter,
    so that an added word does not move the cut. The first two keys leave the
    later half open to an edit, the others the earlier half.
    """
    own, less = F.col("n"), F.col("n") - 1

    def first(length: Column) -> Column:
        return F.xxhash64(length, F.slice("words", 1, _half(length)), F.lit(True))

    def last(length: Column) -> Column:
        rest = length - _half(length)
        return F.xxhash64(length, F.slice("words", F.col("n") - rest + 1, rest), F.lit(False))

    return [first(own), first(less), last(own), last(less)]


def _half(length: Column) -> Column:
    return F.floor(length / 2).cast("int")


def _promising(lines: DataFrame) -> DataFrame:
    """Lines that share a half with a different line: (hash, n, late).

    ``late`` tells which half is open to an edit: the later or the earlier one.
    """
    halves = lines.where("halves is not null").select(
        "hash", "n", F.posexplode("halves").alias("which", "half"))
    shared = (halves.groupBy("half").agg(F.min("hash").alias("least"), F.max("hash").alias("most"))
              .where("least != most").select("half").checkpoint())
    return (halves.join(broadcast_if_small(shared), "half")
            .select("hash", "n", (F.col("which") < 2).alias("late")).distinct())


def _xor(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))


def _neighbourhood(lines: DataFrame) -> DataFrame:
    """Every line's keys: (key, role, place).

    A key of role "changed" leaves out one word and keeps the places of the
    others; lines that differ in that word alone share it. A key of role "longer"
    stands for the line without one word; it equals the key of role "whole" of
    the line that has no such word.
    """
    def word(i: Column) -> Column:
        return F.element_at("padded", i + 1)

    summed = (lines.withColumn("padded", F.concat(F.array(F.lit("")), "words", F.array(F.lit(""))))
              .withColumn("placed", _xor(F.transform("words", lambda w, i: F.xxhash64(w, i + 1))))
              .withColumn("adjacent", _xor(F.transform(
                  F.sequence(F.lit(0), F.col("n")), lambda i: F.xxhash64(word(i), word(i + 1))))))
    middle = F.floor((F.col("n") - 1) / 2).cast("int") + 1
    places = F.when(F.col("late"), F.sequence(middle, F.col("n"))).otherwise(F.sequence(F.lit(1), middle))

    def without(i: Column) -> Column:
        changed = F.col("placed").bitwiseXOR(F.xxhash64(word(i), i))
        shorter = (F.col("adjacent").bitwiseXOR(F.xxhash64(word(i - 1), word(i)))
                   .bitwiseXOR(F.xxhash64(word(i), word(i + 1)))
                   .bitwiseXOR(F.xxhash64(word(i - 1), word(i + 1))))
        return F.array(
            F.struct(F.xxhash64(changed, F.col("n"), i).alias("key"), F.lit("changed").alias("role")),
            F.struct(F.xxhash64(shorter, F.col("n") - 1).alias("key"), F.lit("longer").alias("role")))

    whole = F.array(F.struct(F.xxhash64("adjacent", "n").alias("key"), F.lit("whole").alias("role")))
    return summed.select("place", F.inline(F.concat(whole, F.flatten(F.transform(places, without))))).distinct()


def _within_one_edit(a: str, b: str) -> Column:
    """Whether two word lists differ in at most one changed, added or dropped word."""
    longer = F.when(F.size(a) >= F.size(b), F.col(a)).otherwise(F.col(b))
    shorter = F.when(F.size(a) >= F.size(b), F.col(b)).otherwise(F.col(a))
    differs = F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y))
    first = F.array_position(F.zip_with(longer, shorter, lambda x, y: ~x.eqNullSafe(y)), True).cast("int")
    rest = F.size(longer) - first
    return (F.when(F.size(a) == F.size(b), F.size(F.filter(differs, lambda d: d)) <= 1)
            .when(F.size(longer) - F.size(shorter) == 1,
                  F.slice(longer, first + 1, rest) == F.slice(shorter, first, rest))
            .otherwise(False))


def near_lines(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Lines with an earlier line within one edit: (hash, n, near).

    ``lines`` hold the keys of their halves, ``texts`` the same lines' text.

    ``near`` is the place of the earliest such line. Within a group of equal
    keys a line is compared with the earliest only, which is within one edit
    whenever any line of the group is.
    """
    promising = _promising(lines).checkpoint()
    places = (lines.join(broadcast_if_small(promising.select("hash", "n").distinct()), ["hash", "n"])
              .groupBy("hash", "n").agg(F.min("place").alias("place")).checkpoint())
    chosen = (texts.join(broadcast_if_small(places), "place").withColumn("words", _words("text"))
              .where(F.xxhash64("words") == F.col("hash"))
              .select("hash", "n", "place", "words").dropDuplicates(["hash", "n"]).checkpoint())
    keys = _neighbourhood(chosen.join(promising, ["hash", "n"]))
    earliest = keys.groupBy("key").agg(*[
        F.min(F.when(F.col("role") == role, F.col("place"))).alias(role)
        for role in ("changed", "longer", "whole")], F.count(F.lit(1)).alias("held")).where("held > 1")
    other = (F.when(F.col("role") == "changed", F.col("changed"))
             .when(F.col("role") == "longer", F.col("whole")).otherwise(F.col("longer")))
    pairs = (keys.join(earliest, "key").select("place", other.alias("near"))
             .where(F.col("near") < F.col("place")).distinct())
    return (pairs.join(chosen.alias("c"), "place")
            .join(chosen.select(F.col("place").alias("near"), F.col("words").alias("near_words")), "near")
            .where((F.least("n", F.size("near_words")) >= MIN_WORDS_FOR_EDITS - 1)
                   & (F.greatest("n", F.size("near_words")) >= MIN_WORDS_FOR_EDITS)
                   & _within_one_edit("words", "near_words"))
            .groupBy("hash", "n").agg(F.min("near").alias("near")))


def find_duplicate_lines(df: DataFrame, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """Lines to remove: (id, line, first_id, first_line, edited).

    A line goes if an earlier line has the same words, or the same but for one
    changed, added or dropped word when it has eight words or more (``edited``).
    Case and spacing do not count. Lines rank by document id, then
    by number from 0; null ids rank last. Lines without words always stay. Rows
    with the same id share their places, so none of them is the other's copy.
    Null and empty texts have no lines to remove; other columns are ignored.
    """
    texts = _lines(df, id_column, text_column)
    # The texts are read once for these few numbers a line, and once more for
    # the words of lines that may have a near-duplicate.
    lines = (texts.select("place", F.explode(F.array(_words("text"))).alias("words"))
             .select(F.xxhash64("words").alias("hash"), F.size("words").alias("n"), "place", "words")
             .select("hash", "n", "place", F.when(F.col("n") >= MIN_WORDS_FOR_EDITS - 1,
                                                  F.array(*_half_keys())).alias("halves")).checkpoint())
    near = near_lines(lines, texts)
    first = lines.groupBy("hash", "n").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("copies"))
    known = (first.join(near, ["hash", "n"], "left").where("copies > 1 or near is not null")
             .select("hash", "n", F.coalesce(F.least("near", "first"), "first").alias("kept"),
                     F.col("near").isNotNull().alias("edited")))
    return (lines.select("hash", "n", "place").join(known, ["hash", "n"])
            .where(F.col("place") > F.col("kept"))
            .select(F.col("place.id").alias(id_column), F.col("place.line").alias("line"),
                    F.col("kept.id").alias("first_id"), F.col("kept.line").alias("first_line"), "edited"))


def remove_duplicate_lines(df: DataFrame, id_column: str = "doc_id",
                           text_column: str = "text") -> DataFrame:
    """The documents without their duplicate lines.

    All columns and rows stay; a document whose lines all go has an empty text.
    Different texts without an id, or with the same one, are documents of their own.
    """
    keyed = df.withColumn("__key", F.struct(
        F.col(id_column).isNull(), F.col(id_column), F.xxhash64(text_column)))
    dropped = (find_duplicate_lines(keyed, "__key", text_column)
               .groupBy(F.col("__key").alias("__holder")).agg(F.collect_set("line").alias("__dropped")))
    lines = F.split(F.col(text_column), "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__dropped"))
    text = F.when(F.col("__dropped").isNull(), F.col(text_column)).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    return (keyed.join(dropped, F.col("__key") == F.col("__holder"), "left")
            .withColumn(text_column, text).select(*df.columns))
