"""Quality rules whose thresholds follow the texts of each language and source."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from custlens.llm.hashes import window_hashes, word_bounds, word_hashes
from custlens.llm.rows import map_texts
from custlens.llm.sizes import without

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Shares judged by adaptive thresholds: numerator, denominator, and the least
# distance from the median at which a text counts as an outlier. The
# distance keeps texts of very even sources from failing on one odd word.
SHARES = {
    "symbol_share": ("n_symbols", "word_chars", 0.05),
    "capital_share": ("n_capitals", "word_chars", 0.30),
    "bang_share": ("n_bangs", "n_words", 0.30),
    "echo_share": ("n_echoes", "n_words", 0.20),
}
# A text is an outlier beyond the median plus this many times the distance from the
# lower quartile to the median. Bad texts cannot lift either until they are half of a group.
SPREAD = 12.0
# The number of texts at which a source's own limits weigh as much as those of its
# language. They weigh more with every text above it and less with every one below.
EVEN_WEIGHT = 50

METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
           "n_capitals", "n_bangs", "n_echoes"]

_SPACE_BYTE = np.isin(np.arange(256), list(WHITE_SPACE.encode()))
_SYMBOL_BYTE = np.isin(np.arange(256), list(SYMBOLS))


def measure(text: str) -> tuple[int, ...]:
    """The metrics of one text, in the order of ``METRICS``."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    in_word = ~_SPACE_BYTE[data]
    starts, ends = word_bounds(in_word)
    words = word_hashes(data, starts, ends)
    first_bytes = (data & 0xC0) != 0x80
    seen: set[str] = set()
    repeated_lines = 0
    for line in text.split("\n"):
        if line.strip(WHITE_SPACE):
            repeated_lines += line in seen
            seen.add(line)
    return (len(starts), int((in_word & first_bytes).sum()), int(_SYMBOL_BYTE[data].sum()),
            repeated_lines, repeated_words(words),
            int(((data >= 65) & (data <= 90)).sum()), text.count("!"),
            int((words[1:] == words[:-1]).sum()))


def repeated_words(words: np.ndarray) -> int:
    """Words inside windows that occur at least twice in the text."""
    windows = window_hashes(words, WINDOW)
    order = np.argsort(windows, kind="stable")
    equal = windows[order][1:] == windows[order][:-1]
    if not equal.any():
        return 0
    repeated = np.zeros(len(words) + 1, dtype=np.int64)
    at = np.unique(np.concatenate([order[1:][equal], order[:-1][equal]]))
    np.add.at(repeated, at, 1)
    np.add.at(repeated, at + WINDOW, -1)
    return int((np.cumsum(repeated[:-1]) > 0).sum())


def measure_texts(df: DataFrame, ids: list[str], text_column: str = "text") -> DataFrame:
    """The metrics of every text behind its id columns."""
    schema = StructType([StructField(name, LongType()) for name in METRICS])
    return map_texts(df, ids, text_column, schema,
                     lambda: lambda texts: list(zip(*map(measure, texts))) or [[]] * len(METRICS))


def _share(name: str) -> Column:
    part, whole, _ = SHARES[name]
    return F.col(part).cast("double") / F.greatest(F.col(whole), F.lit(1))


def thresholds(measured: DataFrame, language: str = "lang", source: str = "source") -> DataFrame:
    """Upper limits of each share for every language and source.

    Each group's distribution is held in quantile sketches of fixed size. They
    are merged from sources to languages, so the texts are aggregated once and a
    small source leans on the limits of its language.
    """
    sketches = measured.where("not base_failed").groupBy(language, source).agg(
        F.count(F.lit(1)).alias("texts"),
        *[F.kll_sketch_agg_double(_share(name)).alias(name) for name in SHARES])

    by_language = sketches.groupBy(F.col(language).alias("__language")).agg(
        *[F.kll_merge_agg_double(name).alias(f"{name}_all") for name in SHARES])
    joined = sketches.join(by_language, F.col(language).eqNullSafe(F.col("__language")))

    def limit(name: str) -> Column:
        squared = F.col("texts") * F.col("texts").cast("double")
        own_weight = squared / (squared + F.lit(EVEN_WEIGHT ** 2))

        def of(sketch: str) -> Column:
            low, median = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5))
            return median + F.greatest(SPREAD * (median - low), F.lit(SHARES[name][2]))

        return own_weight * of(name) + (1 - own_weight) * of(f"{name}_all")

    return joined.select("__language", F.col(source).alias("__source"),
                         *[limit(name).alias(f"max_{name}") for name in SHARES])


def judge(df: DataFrame, ids: tuple[str, ...] = ("doc_id",), text_column: str = "text",
          language: str = "lang", source: str = "source") -> DataFrame:
    """Metrics and verdict of every text: (ids, metrics, base_failed, kept).

    A text fails at once if it has fewer than 20 words or if more than 30 % of
    them stand in repeated passages. The others are kept unless their share of
    symbols, capitals or exclamation marks is an outlier for their language and
    source. Repeated rows and null ids give a row each; a null text counts as
    empty and fails; null languages and sources are groups of their own.
    """
    texts = df.select(*ids, F.col(language).alias("__l"), F.col(source).alias("__s"),
                      F.col(text_column).alias("__t"))
    measured = measure_texts(texts, [*ids, "__l", "__s"], "__t").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    # The metrics feed both the thresholds and the verdict.
    measured = measured.checkpoint()
    limits = thresholds(measured, "__l", "__s")
    within = F.lit(True)
    for name in SHARES:
        within &= _share(name) <= F.coalesce(F.col(f"max_{name}"), F.lit(float("inf")))
    return (measured
            .join(limits, F.col("__l").eqNullSafe(F.col("__language"))
                  & F.col("__s").eqNullSafe(F.col("__source")), "left")
            .select(*ids, *METRICS, "base_failed",
                    (~F.col("base_failed") & within).alias("kept")))


def keep_good(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows that the rules keep, with all their columns."""
    versioned = df.withColumn("__version", F.xxhash64(text_column))
    verdicts = judge(versioned, (id_column, "__version"), text_column)
    rejected = verdicts.where("not kept").select(id_column, "__version").checkpoint()
    return without(versioned, rejected, [id_column, "__version"]).drop("__version")
