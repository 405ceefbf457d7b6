"""The strongest collocations of every language, found by growing phrases best first.

A phrase scores how much more often its two parts stand together than chance would
have it, at the cut where that is least. No phrase occurs more often than its first
or last word, so neither word may be so frequent that the score is out of reach.
That bound orders the search: phrases at the rarest words are counted first, and the
rest only for languages in which they could still enter the list. The best phrases lie
between rare words, so what is counted at first hardly grows with the corpus. Phrases
grow from words, pairs and triples that are frequent enough themselves.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from custlens.llm.hashes import BASE, mix, word_bounds, word_hashes
from custlens.llm.sizes import broadcast_if_small

MOST_WORDS = 5
MIN_COUNT = 100
TOP = 2000
NO_LANGUAGE = "und"
# Score of parts that stand together as often as chance would have it.
CHANCE = 1000
# Phrases that cannot score ten times that are left for the second round.
FIRST_BOUND = 10 * CHANCE
# So are those at words beyond the rarest ones, which occur so often together.
FIRST_OCCURRENCES = 8_000_000
# Characters of one language counted together before counts leave a worker.
CHARACTERS_PER_COUNT = 2_500_000
# Bits of a filter for each of its entries, and at most. A full filter lets more
# through to be counted, but loses nothing.
BITS_PER_ENTRY, MOST_BITS = 64, 1 << 30

_WORD, _SPACE, _END = 0, 1, 2
_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[[0x20, 0x09]] = _SPACE
_KINDS[[*b".,;:!?\n\x0b\x0c\r"]] = _END


class HashFilter:
    """Tells which hashes may be in a set; hashes outside it are rarely let through."""

    def __init__(self, keys: DataFrame, column: str):
        entries = max(keys.count(), 1)
        self.bits = min(1 << (entries * BITS_PER_ENTRY).bit_length(), MOST_BITS)
        self.bits = max(self.bits, 1 << 15)
        place = F.col(column).bitwiseAND(F.lit(self.bits - 1))
        # The filter is far smaller than the set, whatever the corpus.
        blocks = (keys.groupBy(F.shiftright(place, 15).alias("block"))
                  .agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit((1 << 15) - 1))).alias("bitmap")))
        table = np.zeros((self.bits >> 15, 1 << 12), dtype=np.uint8)
        for row in blocks.toLocalIterator():
            table[row["block"]] = np.frombuffer(row["bitmap"], dtype=np.uint8)
        self.table: Broadcast = keys.sparkSession.sparkContext.broadcast(table.ravel())

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes & np.uint64(self.bits - 1)
        return (self.table.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class Words:
    """The words of many texts of one language: hashes, bounds, and which are in one piece."""

    def __init__(self, language: str, texts: list[str]):
        self.bytes = "\n".join(texts).encode().lower()
        data = np.frombuffer(self.bytes, dtype=np.uint8)
        kinds = _KINDS[data]
        self.starts, self.ends = word_bounds(kinds == _WORD)
        salt = int.from_bytes(hashlib.blake2b(language.encode(), digest_size=8).digest(), "little")
        self.hashes = mix(word_hashes(data, self.starts, self.ends) ^ np.uint64(salt))
        breaks = np.cumsum(kinds == _END, dtype=np.int64)[self.starts]
        # Whether a word and the next are in one piece.
        self.joined = np.append(breaks[1:] == breaks[:-1], False)[:len(breaks)]

    def phrase(self, first: int, size: int) -> str:
        bounds = zip(self.starts[first:first + size], self.ends[first:first + size])
        return b" ".join([self.bytes[a:b] for a, b in bounds]).decode()


def _ahead(values: np.ndarray, steps: int) -> np.ndarray:
    """Values moved forward in the list, with zeros behind them."""
    return np.concatenate([values[steps:], np.zeros(min(steps, len(values)), values.dtype)])


def _grown(hashes: np.ndarray, more: np.ndarray) -> np.ndarray:
    return mix(hashes * BASE + more)


def count_words(words: Words) -> dict[str, object]:
    found, counts = np.unique(words.hashes, return_counts=True)
    return {"word": found.view(np.int64), "n": counts}


class Links:
    """Which neighbouring words can be in a frequent phrase at a word of the frontier.

    Only pairs with a word of the frontier are counted; others need frequent words alone.
    """

    def __init__(self, words: HashFilter, frontier: HashFilter, pairs: HashFilter | None = None):
        self.words, self.frontier, self.pairs = words, frontier, pairs

    def __call__(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """For every word, whether it is linked to the next and whether it is in the frontier."""
        known, near = self.words(words.hashes), self.frontier(words.hashes)
        linked = words.joined & known & _ahead(known, 1)
        if self.pairs is not None:
            linked &= self.pairs(_grown(words.hashes, _ahead(words.hashes, 1))) | ~(near | _ahead(near, 1))
        return linked, near


def count_pairs(links: Links) -> Callable[[Words], dict]:
    """Counts of pairs of frequent words, one of them in the frontier."""
    def count(words: Words) -> dict[str, object]:
        linked, near = links(words)
        at = linked & (near | _ahead(near, 1))
        pairs, counts = np.unique(_grown(words.hashes[at], _ahead(words.hashes, 1)[at]), return_counts=True)
        return {"pair": pairs.view(np.int64), "n": counts}

    return count


def count_triples(links: Links) -> Callable[[Words], dict]:
    """Counts of three linked words that begin or end with a word of the frontier."""
    def count(words: Words) -> dict[str, object]:
        linked, near = links(words)
        at = linked & _ahead(linked, 1) & (near | _ahead(near, 2))
        two = _grown(words.hashes[at], _ahead(words.hashes, 1)[at])
        triples, counts = np.unique(_grown(two, _ahead(words.hashes, 2)[at]), return_counts=True)
        return {"triple": triples.view(np.int64), "n": counts}

    return count


def count_phrases(links: Links, triples: HashFilter, earlier: HashFilter | None) -> Callable[[Words], dict]:
    """Counts of phrases that begin or end with a word of the frontier.

    All counted pairs and triples in them are frequent. Those of an earlier frontier are left out.
    The neighbours on either side are told by their least and greatest hash, 0 for none.
    """
    def count(words: Words) -> dict[str, list]:
        result: dict[str, list] = defaultdict(list)
        after = _ahead(words.hashes, 1)
        linked, near = links(words)
        left = np.where(np.append(False, words.joined[:-1])[:len(after)], np.append(0, words.hashes[:-1])[:len(after)]
                        .astype(np.uint64), np.uint64(0))
        right = np.where(words.joined, after, np.uint64(0))
        done = np.zeros(len(near), bool) if earlier is None else earlier(words.hashes)
        hashes, whole = words.hashes, np.ones(len(near), bool)
        for size in range(1, MOST_WORDS + 1):
            if size > 1:
                hashes = _grown(hashes, _ahead(words.hashes, size - 1))
                whole = whole & _ahead(linked, size - 2)
            if size == 3:
                threes = whole = whole & (triples(hashes) | ~(near | _ahead(near, 2)))
            elif size > 3:
                whole = whole & _ahead(threes, size - 3)
            last = size - 1
            at = np.flatnonzero(whole & (near | _ahead(near, last)) & ~(done | _ahead(done, last)))
            if not len(at):
                continue
            at = at[np.argsort(hashes[at], kind="stable")]
            heads = np.flatnonzero(np.append(True, hashes[at[1:]] != hashes[at[:-1]]))
            result["phrase"] += [words.phrase(first, size) for first in at[heads].tolist()]
            result["size"] += [size] * len(heads)
            result["n"] += np.diff(np.append(heads, len(at))).tolist()
            for side, beside in (("left", left[at]), ("right", right[at + last])):
                beside = beside.view(np.int64)
                result[f"{side}_low"] += np.minimum.reduceat(beside, heads).tolist()
                result[f"{side}_high"] += np.maximum.reduceat(beside, heads).tolist()
        return result

    return count


def _counted(texts: DataFrame, schema: str, count: Callable[[Words], dict]) -> DataFrame:
    """Counts over the texts of each language, many texts at a time: (lang, schema)."""
    names = [field.split()[0] for field in schema.split(", ")]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[str]] = defaultdict(list)
        sizes: dict[str, int] = defaultdict(int)

        def counts(language: str) -> pa.RecordBatch:
            found = count(Words(language, held.pop(language)))
            sizes.pop(language)
            columns = {name: found.get(name, []) for name in names}
            return pa.RecordBatch.from_pydict(
                {"lang": pa.array([language] * len(columns[names[0]]), pa.string()), **columns}, schema=arrow)

        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held[language].append(text)
                sizes[language] += len(text)
                if sizes[language] > CHARACTERS_PER_COUNT:
                    yield counts(language)
        for language in list(held):
            yield counts(language)

    result = StructType.fromDDL(f"lang string, {schema}")
    arrow = to_arrow_schema(result)
    return texts.mapInArrow(work, result)


def _scored(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases whose parts have all been counted, with the cut that scores least."""
    words = F.split("phrase", " ")

    def part(first: Column, size: Column) -> Column:
        return F.array_join(F.slice(words, first, size), " ")

    cuts = (phrases.where("size > 1")
            .select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.sequence(
                F.lit(1), F.col("size") - 1)).alias("cut"))
            .select("*", part(F.lit(1), F.col("cut")).alias("first"),
                    part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("rest")))
    first = phrases.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rest = phrases.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    # Products may exceed 64 bits.
    score = F.expr(f"(cast({CHANCE} * a as decimal(19)) * cast(n as decimal(18))) div "
                   "(cast(l as decimal(19)) * cast(r as decimal(18)))")
    return (cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"])
            .join(broadcast_if_small(totals), "lang")
            .groupBy("lang", "phrase", "size", "a", "n")
            .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("least"), F.count(F.lit(1)).alias("cuts"))
            .where(F.col("cuts") == F.col("size") - 1)
            .select("lang", "phrase", "a", "least.l", "least.r", "n", "least.score"))


def _best(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """The list of each language among the phrases counted so far."""
    def always(side: str) -> Column:
        return (F.col(f"{side}_low") == F.col(f"{side}_high")) & (F.col(f"{side}_low") != 0)

    # A phrase that always has the same word beside it is only a part of a longer one.
    parts = phrases.where((F.col("size") < MOST_WORDS) & (always("left") | always("right"))).select("lang", "phrase")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (_scored(phrases, totals).join(parts, ["lang", "phrase"], "left_anti")
            .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= TOP)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def _rare_words(seeds: DataFrame) -> DataFrame:
    """How often a word may occur in each language to be among the rarest: (lang, most).

    Words are taken by steps of their frequency, so a language has a few hundred rows.
    """
    steps = (seeds.groupBy("lang", F.floor(8 * F.log2("f")).alias("step"))
             .agg(F.sum("f").alias("occurrences"), F.max("f").alias("highest")))
    upto = Window.partitionBy("lang").orderBy("step")
    return (steps.withColumn("occurrences", F.sum("occurrences").over(upto))
            .groupBy("lang").agg(F.coalesce(F.max(F.when(F.col("occurrences") <= FIRST_OCCURRENCES, F.col("highest"))),
                                            F.min("highest")).alias("most")))


def find_collocations(df: DataFrame, text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """The 2000 best phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    A phrase has two to five words within one stretch between punctuation marks and
    line breaks, and occurs ``a`` times, at least 100. Cut in two, its parts occur
    ``l`` and ``r`` times among the language's ``n`` words, and it scores
    1000 * a * n / (l * r), rounded down, at the cut where that is least. Phrases
    that occur only inside a longer one are left out. Ties go to the more frequent,
    then to the first in byte order. Texts without a language form one of their own,
    ``und``; null and empty texts hold no words, repeated rows count again, and other
    columns are ignored.
    """
    texts = df.select(F.coalesce(F.col(language_column), F.lit(NO_LANGUAGE)).alias("lang"),
                      F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    words = (_counted(texts, "word bigint, n bigint", count_words)
             .groupBy("lang", "word").agg(F.sum("n").alias("f")).checkpoint())
    totals = words.groupBy("lang").agg(F.sum("f").alias("n")).checkpoint()
    seeds = words.where(F.col("f") >= MIN_COUNT).join(broadcast_if_small(totals), "lang")
    frequent = HashFilter(seeds, "word")

    def grow(chosen: DataFrame, frontier: HashFilter, earlier: HashFilter | None) -> DataFrame:
        def often(name: str, count: Callable[[Words], dict]) -> HashFilter:
            counts = _counted(chosen, f"{name} bigint, n bigint", count).groupBy(name).agg(F.sum("n").alias("f"))
            return HashFilter(counts.where(F.col("f") >= MIN_COUNT).checkpoint(), name)

        links = Links(frequent, frontier, often("pair", count_pairs(Links(frequent, frontier))))
        triples = often("triple", count_triples(links))
        beside = [f"{side}_{end}" for side in ("left", "right") for end in ("low", "high")]
        counts = _counted(chosen, "phrase string, size int, n bigint, " + ", ".join(f"{c} bigint" for c in beside),
                          count_phrases(links, triples, earlier))
        return counts.groupBy("lang", "phrase", "size").agg(
            F.sum("n").alias("n"), *[(F.min if c.endswith("low") else F.max)(c).alias(c) for c in beside]
        ).where(F.col("n") >= MIN_COUNT).checkpoint()

    # What a phrase that begins or ends with the word can score at most.
    bound = F.expr(f"cast({CHANCE} as decimal(19)) * cast(n as decimal(18)) / f")
    seeds = (seeds.join(broadcast_if_small(_rare_words(seeds)), "lang")
             .withColumn("first", (bound >= FIRST_BOUND) & (F.col("f") <= F.col("most"))).checkpoint())
    near = HashFilter(seeds.where("first"), "word")
    phrases = grow(texts, near, None)
    best = _best(phrases, totals).checkpoint()
    settled = best.where(F.col("rank") == TOP).select("lang", F.col("score").alias("least"))
    open_seeds = (seeds.where("not first").join(broadcast_if_small(settled), "lang", "left")
                  .where(F.col("least").isNull() | (bound >= F.col("least"))).checkpoint())
    if open_seeds.isEmpty():
        return best
    unsettled = open_seeds.select("lang").distinct()
    more = grow(texts.join(broadcast_if_small(unsettled), "lang", "left_semi"), HashFilter(open_seeds, "word"), near)
    return _best(phrases.unionByName(more), totals)
