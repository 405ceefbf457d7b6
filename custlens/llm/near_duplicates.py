"""Near-duplicate documents by weighted MinHash signatures.

A document is the multiset of its five-word shingles. Signatures are minima of
Poisson processes that run over every shingle's weight range, so two documents
agree in a component with a probability equal to their weighted Jaccard
similarity. Bands of components propose candidates; the overlap of the multisets
decides.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from custlens.llm.hashes import BASE, mix, plain_words, window_hashes
from custlens.llm.rows import map_texts
from custlens.llm.sizes import broadcast_if_small, without
from custlens.session import run_folder

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# A pair at the least similarity shares no band once in about 3000 times.
BANDS, ROWS = 20, 5
COMPONENTS = BANDS * ROWS


def weighted_shingles(text: str) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Different shingles, how often each occurs, and a digest of all words.

    A text of fewer than five words is one shingle; a text without words has
    none and an empty digest.
    """
    words = plain_words(text.lower())[0]
    if not len(words):
        return words, words.astype(np.int64), b""
    shingles = window_hashes(words, min(SHINGLE_WORDS, len(words)))
    different, counts = np.unique(shingles, return_counts=True)
    return different, counts, hashlib.blake2b(words.tobytes(), digest_size=16).digest()


def _uniform(seeds: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1, both excluded."""
    return ((seeds >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0 ** 52


def signatures(shingles: list[np.ndarray], counts: list[np.ndarray]) -> np.ndarray:
    """One row of components for each document, all documents at once.

    The weight axis is cut into the ranges [0, 1), [1, 2), [2, 4), [4, 8) and so
    on. Each range of each shingle has a Poisson process of its own, whose points
    carry a time, a component and a position in the range. A document takes the
    ranges below its weight whole, and of the range that holds its weight only
    the points below it. The earliest point of a component is its value. A
    process is followed only while it can still beat a minimum of its document.
    """
    owner = np.repeat(np.arange(len(shingles)), [len(s) for s in shingles])
    seed = np.concatenate(shingles) if shingles else np.empty(0, np.uint64)
    weight = np.concatenate(counts).astype(np.float64) if counts else np.empty(0)
    low = np.zeros(len(seed))
    parts = [(owner, seed, weight, low, np.ones(len(seed)))]
    floor = 1.0
    while (more := weight > floor).any():
        owner, seed, weight = owner[more], mix(seed[more] + BASE), weight[more]
        parts.append((owner, seed, weight, np.full(len(seed), floor), np.full(len(seed), floor)))
        floor *= 2
    owner, seed, weight, low, width = map(np.concatenate, zip(*parts))
    minima = np.full(len(shingles) * COMPONENTS, np.inf)
    time = np.zeros(len(seed))
    while len(seed):
        seed = mix(seed + BASE)
        time = time - np.log(_uniform(seed)) / (width * COMPONENTS)
        still = time < minima.reshape(-1, COMPONENTS).max(1)[owner]
        owner, seed, weight, low, width, time = (
            a[still] for a in (owner, seed, weight, low, width, time))
        draw = mix(seed ^ BASE)
        component = (draw % np.uint64(COMPONENTS)).astype(np.int64)
        counted = low + width * _uniform(mix(draw)) < weight
        np.minimum.at(minima, owner[counted] * COMPONENTS + component[counted], time[counted])
    return minima.reshape(-1, COMPONENTS)


def band_keys(minima: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each signature."""
    bits = mix(minima.view(np.uint64)).reshape(len(minima), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(minima), BANDS)).copy()
    for row in range(ROWS):
        keys = mix(keys * BASE + bits[:, :, row])
    return keys.view(np.int64)


def _sign(texts: list[str]) -> list:
    found = [weighted_shingles(text) for text in texts]
    bands: list = [[] for _ in texts]
    filled = [i for i, (shingles, _, _) in enumerate(found) if len(shingles)]
    if filled:
        keys = band_keys(signatures([found[i][0] for i in filled], [found[i][1] for i in filled]))
        for i, row in zip(filled, keys.tolist()):
            bands[i] = row
    return [[digest for _, _, digest in found], bands]


def _numbered_shingles(text: str) -> list[int]:
    """Shingles with repetitions told apart, so that set overlap counts them all."""
    shingles, counts, _ = weighted_shingles(text)
    repeat = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return mix(np.repeat(shingles, counts) + repeat.astype(np.uint64) * BASE).view(np.int64).tolist()


def candidates(signed: DataFrame) -> DataFrame:
    """Pairs (content, hub) that share a band, linear in the number of texts.

    They are the first of two steps that find every link within every group of a
    band. Here each text meets the group's hub, and all that are like it are
    connected. The links of all other texts, with whatever member of the group,
    come from ``remaining_links``. No text and no group is left out.

    The hub is the text whose groups are largest: among edited copies that is the
    one most like all the others. Texts that also share the next band form a
    smaller group with a hub of its own, for families that differ from the group's
    main one.
    """
    entries = signed.select("content", F.posexplode("bands").alias("band", "key"))
    crowded = entries.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    grouped = (entries.join(crowded, "key").groupBy("content")
               .agg(F.sum("n").alias("weight"),
                    F.sort_array(F.collect_list(F.struct("band", "key"))).alias("held")))
    keys = F.col("held.key")
    pairs_of_bands = F.transform(F.slice(keys, 2, BANDS), lambda k, i: F.xxhash64(k, keys[i]))
    members = grouped.select("content", "weight", F.explode(F.concat(keys, pairs_of_bands)).alias("key"))
    hubs = members.groupBy("key").agg(F.max(F.struct("weight", "content")).alias("hub"),
                                      F.count(F.lit(1)).alias("n")).where("n > 1")
    return (members.join(hubs, "key").select("content", F.col("hub.content").alias("hub"))
            .where("content != hub").distinct())


def compare(pairs: DataFrame, shingled: DataFrame) -> DataFrame:
    """Whether the texts of each pair (a, b) are near-duplicates: (a, b, linked)."""
    common = F.size(F.array_intersect("s.shingles", "h.shingles"))
    linked = common >= MIN_SIMILARITY * (F.size("s.shingles") + F.size("h.shingles") - common)
    return (pairs.join(shingled.alias("s"), F.col("a") == F.col("s.content"))
            .join(shingled.alias("h"), F.col("b") == F.col("h.content"))
            .select("a", "b", linked.alias("linked")))


def unsettled(compared: DataFrame) -> DataFrame:
    """Texts whose links their hubs may not show: (content, stray).

    Two texts that are both like their hub are connected through it. So only
    hubs that some text is unlike (a stray) leave open how their texts relate.
    """
    hubs = compared.where("not linked").select("b").distinct()
    return (compared.join(broadcast_if_small(hubs), "b", "left_semi")
            .groupBy(F.col("a").alias("content")).agg(F.max(~F.col("linked")).alias("stray")))


def prefix_entries(shingled: DataFrame, texts: DataFrame) -> DataFrame:
    """The rare shingles by which texts can be near-duplicates of a stray.

    ``texts`` are (content, stray, component); texts of one component are
    connected already. With all shingles in one order, rarest first, two sets
    that overlap enough share one among the first fifth of each. What a whole
    family has in common comes last in that order. ``rest`` counts the text's
    shingles from this one on.
    """
    def first(part: float) -> Column:
        return F.floor(F.col("size") * part + 1e-6).cast("int") + 1

    entries = (shingled.join(texts, "content")
               .select("content", "stray", F.xxhash64("component").alias("component"),
                       F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")))
    # Shingles of one text alone come first; they only need counting.
    shared = (entries.groupBy("shingle")
              .agg(F.count(F.lit(1)).alias("n"),
                   (F.max("stray") & (F.min("component") != F.max("component"))).alias("open"))
              .where("n > 1").checkpoint())
    ranked = (entries.join(broadcast_if_small(shared), "shingle")
              .groupBy("content", "stray", "component", "size")
              .agg(F.sort_array(F.collect_list(F.struct("n", "shingle", "open"))).alias("held"))
              .withColumn("alone", F.col("size") - F.size("held")))
    wide = F.greatest(first(1 - MIN_SIMILARITY) - F.col("alone"), F.lit(0))
    return (ranked.select("content", "stray", "component", "size", "alone",
                          F.posexplode(F.slice("held", F.lit(1), wide)).alias("place", "entry"))
            .where("entry.open")
            .select("content", "stray", "component", "size", F.col("entry.shingle").alias("shingle"),
                    (F.col("size") - F.col("alone") - F.col("place")).alias("rest"))).checkpoint()


def open_pairs(entries: DataFrame) -> DataFrame:
    """All pairs (a, b) with a stray that can still be near-duplicates.

    The first shingle that two texts have in common leaves them no more common
    shingles than either has from there on. Near-duplicates have enough; texts
    that share only what is common to many do not, as that comes late in both.
    """
    enough = MIN_SIMILARITY / (1 + MIN_SIMILARITY) * (F.col("s.size") + F.col("o.size"))
    return (entries.where("stray").alias("s")
            .join(entries.alias("o"), (F.col("s.shingle") == F.col("o.shingle"))
                  & (F.col("s.component") != F.col("o.component"))
                  & (~F.col("o.stray") | (F.col("s.content") < F.col("o.content")))
                  & (F.least("s.rest", "o.rest") >= enough - 1e-6))
            .select(F.col("s.content").alias("a"), F.col("o.content").alias("b")).distinct())


def remaining_links(shingled: DataFrame, texts: DataFrame) -> DataFrame:
    """All links (a, b) of a stray among ``texts`` with a text of another component."""
    pairs = open_pairs(prefix_entries(shingled, texts)).checkpoint()
    ends = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "content")
    compared = compare(pairs, shingled.join(broadcast_if_small(ends), "content", "left_semi"))
    return compared.where("linked").select("a", "b")


def connected(links: DataFrame) -> DataFrame:
    """The component of every linked node: (node, component), for links (a, b).

    Every node takes the smallest name among itself and its neighbours, then
    the name of the node it was named after, until nothing changes.
    """
    edges = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    names = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    names = names.select("node", F.least("node", "component").alias("component")).checkpoint()
    while True:
        heard = (edges.join(names, edges["b"] == names["node"])
                 .groupBy("a").agg(F.min("component").alias("heard")))
        nearer = names.join(heard, names["node"] == heard["a"]).select(
            "node", F.col("component").alias("old"), F.least("component", "heard").alias("via"))
        beyond = names.select(F.col("node").alias("via"), F.col("component").alias("further"))
        renamed = nearer.join(beyond, "via", "left").select(
            "node", F.least("via", "further").alias("component"),
            (F.least("via", "further") != F.col("old")).alias("changed")).checkpoint()
        names = renamed.select("node", "component")
        if renamed.where("changed").isEmpty():
            return names


def find_near_duplicates(df: DataFrame, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """The class of near-duplicates of every document: (id, class_id).

    Documents are linked if their five-word shingles, counted with repetition
    and regardless of case and punctuation, have a weighted Jaccard similarity
    of 0.8 or more; a class is everything connected by links and is named after
    its smallest id. Texts with the same words are always one class. Null and
    empty texts and texts without words are alone in their class. Repeated rows
    give a row each. Other columns are ignored.
    """
    schema = StructType([StructField("content", BinaryType()),
                         StructField("bands", ArrayType(LongType(), False))])
    rows = df.select(id_column, F.col(text_column).alias("__text"), F.xxhash64(text_column).alias("__version"))
    signed = map_texts(rows, [id_column, "__version"], "__text", schema, lambda: _sign).checkpoint()
    worded = signed.where(F.length("content") > 0)
    contents = worded.groupBy("content").agg(F.first("bands").alias("bands"))
    pairs = candidates(contents).checkpoint()

    involved = pairs.select("content").union(pairs.select("hub")).distinct().checkpoint()
    # One document stands for each different content.
    sources = (worded.join(broadcast_if_small(involved), "content")
               .groupBy("content").agg(F.min(F.struct(F.col(id_column).alias("id"), "__version")).alias("source"))
               .select("content", F.col("source.id").alias("__id"), F.col("source.__version").alias("__same"))
               .checkpoint())

    def shingled(chosen: DataFrame) -> DataFrame:
        match = F.col(id_column).eqNullSafe(F.col("__id")) & (F.col("__version") == F.col("__same"))
        texts = rows.join(broadcast_if_small(chosen.select("__id", "__same").distinct()), match, "left_semi")
        return map_texts(
            texts, [], "__text", StructType([StructField("content", BinaryType()),
                                             StructField("shingles", ArrayType(LongType(), False))]),
            lambda: lambda batch: [[weighted_shingles(t)[2] for t in batch],
                                   [_numbered_shingles(t) for t in batch]]).dropDuplicates(["content"])

    compared = compare(pairs.toDF("a", "b"), shingled(sources)).checkpoint()
    links = compared.where("linked").select("a", "b")
    root = run_folder(df.sparkSession, "near-duplicates")

    def stored(table: DataFrame, name: str) -> DataFrame:
        # A checkpoint keeps the size estimates of its plan, which multiply with
        # every join of every round; a file has its true size.
        table.write.parquet(f"{root}/{name}")
        return df.sparkSession.read.parquet(f"{root}/{name}")

    names = stored(connected(links), "names")
    open_texts = (unsettled(compared).join(names, F.col("content") == F.col("node"), "left")
                  .select("content", "stray", F.coalesce("component", "content").alias("component"))
                  .checkpoint())
    # Read more than once, so their shingles are written.
    sets = stored(shingled(sources.join(open_texts, "content", "left_semi")), "shingles")
    found = stored(remaining_links(sets, open_texts), "found")
    if not found.isEmpty():
        names = connected(stored(links.union(found), "links"))
    names = names.withColumnRenamed("node", "content")
    named = (worded.groupBy("content").agg(F.min(id_column).alias("__least"))
             .join(names, "content", "left")
             .withColumn("component", F.coalesce("component", "content")))
    classes = named.groupBy("component").agg(F.min("__least").alias("class_id"))
    named = named.join(classes, "component").select("content", "class_id")
    return (signed.join(named, "content", "left")
            .select(id_column, F.coalesce("class_id", F.col(id_column)).alias("class_id")))


def keep_one_of_each_class(df: DataFrame, id_column: str = "doc_id",
                           text_column: str = "text") -> DataFrame:
    """The row with the smallest id of every class, with all its columns.

    Of rows with the same id and text one stays.
    """
    classes = find_near_duplicates(df, id_column, text_column).checkpoint()
    kept = without(df, classes.where(F.col(id_column) != F.col("class_id")), [id_column])
    # Only ids that occur more than once need their texts compared.
    repeated = classes.groupBy(id_column).agg(F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    once = without(kept, repeated, [id_column])
    match = df[id_column].eqNullSafe(F.col("__repeated"))
    again = kept.join(repeated.select(F.col(id_column).alias("__repeated")), match, "left_semi")
    return once.unionByName(again.dropDuplicates([id_column, text_column]))
