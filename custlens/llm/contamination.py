"""Benchmark questions in training texts, even with their values exchanged.

Numbers, names and units of measurement become typed placeholders, so that
"Tom has 3 apples" and "Ann has 5 apples" share one template. Windows of template
words are joined by hash. The values behind the placeholders must then correspond:
where the question repeats a value, the text must repeat its counterpart. Windows of
the words themselves are joined too, so a copy in capitals or small letters counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.llm.sizes import broadcast_if_small, without

WINDOW = 10
# Words of a window that must be plain; lists of names or numbers match anything.
PLAIN_WORDS = 5
# Share of a question's windows that a text must hold.
MIN_SHARE = 0.5

NOT_A_WORD = r"[^\p{L}\p{M}\p{N}]+"
UNITS = """cm dm ft g gb hz inch inches kg km l lb lbs m mb mg mi min ml mm oz sec cents days dollars
    euros feet grams hours kilograms kilometers kilometres liters litres meters metres miles minutes
    months pounds seconds tons weeks years yards""".split()


def _once(value: Column) -> Column:
    """The value, computed once per row.

    Otherwise the optimiser may copy its expression into later ones, where it would
    be worked out anew for every element of a list.
    """
    return F.explode(F.array(value))


def _words(text: str) -> Column:
    return F.filter(F.split(F.coalesce(F.col(text), F.lit("")), NOT_A_WORD), lambda w: w != "")


def _template(words: Column) -> Column:
    """Numbers, capitalised words and units as placeholders, others in lower case."""
    def typed(word: Column) -> Column:
        small = F.lower(word)
        return (F.when(word != small, F.when(word == F.upper(word), small).otherwise("<name>"))
                .when((word >= "0") & (word < ":"), "<number>")
                .when(word.isin(UNITS), "<unit>").otherwise(word))

    return F.transform(words, typed)


def _lowered(words: Column) -> Column:
    return F.transform(words, F.lower)


def _windows(words: Column, places: Column | None = None) -> Column:
    """(hash, position from 1) of every window of words, or of those at some places."""
    last = F.size(words) - (WINDOW - 1)
    places = F.when(last > 0, F.sequence(F.lit(1), last)) if places is None else places
    return F.transform(places, lambda i: F.struct(
        F.xxhash64(F.slice(words, i, WINDOW)).alias("window"), i.alias("place")))


def _anchor(form: Column, place: Column) -> Column:
    """(word, distance from the window's start) of the longest plain word of a window.

    Long words are rare, so few places of a text need their windows hashed.
    """
    window = F.transform(F.slice(form, place, WINDOW), lambda w, i: F.struct(
        F.when(w.startswith("<"), -1).otherwise(F.length(w)).alias("length"),
        w.alias("word"), i.alias("distance")))
    return F.array_max(window)


def find_contaminated(df: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text", item_column: str = "item_id",
                      item_text: str = "text") -> DataFrame:
    """Texts that hold a benchmark item: (id, item, share of the item's windows).

    Rows with the same id and text count as one document. Items of fewer than
    ten words are found by no window. Null and empty texts hold nothing, null
    ids are kept, and other columns are ignored.
    """
    items = (benchmark.select(F.col(item_column).alias("__item"), _words(item_text).alias("__asked"))
             .distinct().withColumn("__form", _template(F.col("__asked"))))

    def plain(i: Column) -> Column:
        return F.size(F.filter(F.slice(F.col("__form"), i, WINDOW),
                               lambda w: ~w.startswith("<"))) >= PLAIN_WORDS

    def windows(words: Column, exact: bool) -> DataFrame:
        return (items.select("__item", "__form", F.col("__asked"), F.inline(_windows(words)))
                .select("__item", "window", F.col("place").alias("__place"),
                        plain(F.col("place")).alias("__typed"), F.lit(exact).alias("__exact"),
                        _anchor(F.when(F.lit(exact), _lowered(F.col("__asked")))
                                .otherwise(F.col("__form")), F.col("place")).alias("__anchor")))

    words = windows(_lowered(F.col("__asked")), True)
    asked = words.union(windows(F.col("__form"), False).where("__typed")).checkpoint()
    totals = asked.where("__exact").groupBy("__item").agg(
        F.countDistinct("__place").alias("__all"),
        F.countDistinct(F.when(F.col("__typed"), F.col("__place"))).alias("__all_typed"))
    texts = df.select(F.col(id_column).alias("__id"), F.col(text_column).alias("__text"),
                      F.xxhash64(text_column).alias("__version"))
    found = (_anchored(texts, asked)
             .join(broadcast_if_small(asked.drop("__anchor")), "window")
             # A copy of an item keeps one distance between its places and the item's.
             .groupBy("__id", "__version", "__item", "__exact", "__typed",
                      (F.col("place") - F.col("__place")).alias("__shift"))
             .agg(F.sort_array(F.collect_set("__place")).alias("__places"))).checkpoint()
    kept = ["__id", "__version", "__item", "__exact", "__typed", "__places"]
    typed, exact = (F.countDistinct(F.when(F.col(flag), F.col("__place"))) for flag in ("__typed", "__exact"))
    share = F.greatest(F.when(F.col("__all_typed") > 0, F.col("__n_typed") / F.col("__all_typed")),
                       F.col("__n_exact") / F.col("__all"))
    return (_consistent(found.where("not __exact"), texts, items).select(*kept)
            .union(found.where("__exact").select(*kept))
            .withColumn("__place", F.explode("__places"))
            .groupBy("__id", "__version", "__item").agg(typed.alias("__n_typed"), exact.alias("__n_exact"))
            .join(broadcast_if_small(totals), "__item").withColumn("__share", share)
            .where(F.col("__share") >= MIN_SHARE)
            .groupBy(F.col("__id").alias(id_column), F.col("__item").alias(item_column))
            .agg(F.max("__share").alias("share")))


def keep_clean(df: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Different texts without an id, or with the same one, are judged apart.
    """
    keyed = df.withColumn("__key", F.struct(F.col(id_column), F.xxhash64(text_column)))
    found = find_contaminated(keyed, benchmark, "__key", text_column).select("__key").checkpoint()
    return without(keyed, found, ["__key"]).drop("__key")


def _anchored(texts: DataFrame, asked: DataFrame) -> DataFrame:
    """Windows of the texts around anchor words: (__id, __version, window, place).

    Every window that equals one of the benchmark's is among them.
    """
    anchors = asked.select("__anchor.word", "__anchor.distance").distinct().checkpoint()
    split = F.split(F.lower("__text"), NOT_A_WORD)
    places = (texts.select("__id", "__version", F.posexplode(split).alias("at", "word"))
              .join(broadcast_if_small(anchors), "word")
              .select("__id", "__version", (F.col("at") - F.col("distance") + 1).alias("place"))
              .where("place > 0")
              .groupBy("__id", "__version").agg(F.collect_set("place").alias("__places")).checkpoint())
    chosen = places.withColumnsRenamed({"__id": "__near", "__version": "__same"})
    said = (texts.join(broadcast_if_small(chosen), texts["__id"].eqNullSafe(chosen["__near"])
                       & (texts["__version"] == chosen["__same"]))
            .select("__id", "__version", "__places", _once(F.split("__text", NOT_A_WORD)).alias("__said")))
    forms = F.array(_template(F.col("__said")), _lowered(F.col("__said")))
    return (said.select("__id", "__version", "__places", F.explode(forms).alias("__words"))
            .select("__id", "__version", F.inline(_windows(F.col("__words"), F.col("__places")))))


def _consistent(found: DataFrame, texts: DataFrame, items: DataFrame) -> DataFrame:
    """Copies that repeat a value where the item does, without windows that do not.

    Different values may become equal. The counterpart of a value is what stands
    for most of its mentions, or the value itself if no other does so more often.
    Windows with anything else in its place are left out; a copy in which some
    value has no counterpart is dropped.
    """
    involved = found.select("__id", "__version").distinct()
    originals = (texts.join(broadcast_if_small(involved),
                            texts["__id"].eqNullSafe(involved["__id"])
                            & (texts["__version"] == involved["__version"]), "left_semi")
                 .select("__id", "__version", _words("__text").alias("__said"))
                 .dropDuplicates(["__id", "__version"]).alias("o"))
    joined = (found.alias("f").join(originals, F.col("f.__id").eqNullSafe(F.col("o.__id"))
                                    & (F.col("f.__version") == F.col("o.__version")))
              .join(items, "__item"))
    first, last = F.element_at("__places", 1), F.element_at("__places", -1) + (WINDOW - 1)
    length = last - first + 1
    pairs = F.arrays_zip(F.slice("__form", first, length).alias("form"),
                         F.slice("__asked", first, length).alias("asked"),
                         F.slice("__said", first + F.col("__shift"), length).alias("said"))
    values = F.filter(F.transform(pairs, lambda p, i: F.struct(
        p["form"].alias("form"), p["asked"].alias("asked"), p["said"].alias("said"), (i + first).alias("at"))),
        lambda v: v["form"].startswith("<") & F.exists("__places", lambda p: _holds(p, v["at"])))

    def right(v: Column) -> Column:
        mentions = F.filter("__values", lambda u: u["asked"] == v["asked"])
        same = F.size(F.filter(mentions, lambda u: u["said"] == v["said"]))
        return 2 * same + (v["said"] == v["asked"]).cast("int") > F.size(mentions)

    def settled(v: Column) -> Column:
        return F.exists("__judged", lambda u: u["right"] & (u["asked"] == v["asked"]))

    judged = F.transform("__values", lambda v: F.struct(
        v["asked"].alias("asked"), v["at"].alias("at"), right(v).alias("right")))
    return (joined.withColumn("__values", _once(values)).withColumn("__judged", _once(judged))
            .where(F.forall("__judged", settled))
            .withColumn("__kept", F.filter("__places", lambda p: ~F.exists(
                "__judged", lambda v: ~v["right"] & _holds(p, v["at"]))))
            .select("f.__id", "f.__version", "__item", "__exact", "__typed", F.col("__kept").alias("__places")))


def _holds(place: Column, at: Column) -> Column:
    """Whether the window at a place holds the word at another."""
    return (place <= at) & (at < place + WINDOW)
