"""The corpus jobs: each reads a whole table and returns one row per result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm import (byte_bpe, collocations, contamination, line_duplicates, near_duplicates,
                          page_text, personal_data, piece_encoding, quality_model, quality_rules,
                          repeated_passages, token_counts)

CONTEXT_TOKENS = 2048
# Score from which a document counts as good.
GOOD_SCORE = 0.3
# One document in this many is held out from fitting.
HELD_OUT = 5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size and token count of every document, and whether it exceeds the context.

    (doc_id, n_bytes, n_tokens, over_limit)
    """
    counts = token_counts.count_tokens(_table(spark, folder, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to.

    (doc_id, n_tokens, ids_sha256, decoded_sha256)
    """
    encoded = byte_bpe.encode_texts(_table(spark, folder, "documents"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and their digest.

    (doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans). The digest
    covers the four exact formats; ``spans`` lists all kinds.
    """
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number_of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[number_of(kind).alias(f"n_{kind}") for kind in personal_data.BASE_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality metrics of every document and whether the rules keep it.

    (doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept)
    """
    return quality_rules.judge(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A learned quality score for every document, with a fifth of them held out.

    (doc_id, held_out, score, predicted)
    """
    def held_out() -> Column:
        return F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT == 0

    documents = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(~held_out())
    model = quality_model.fit_on_table(documents, labels)
    return quality_model.score_texts(documents, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page: (page_id, url, text, n_chars)."""
    texts = page_text.extract_texts(_table(spark, folder, "pages"), ["page_id", "url"])
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 40 words or more that an earlier document has too.

    (doc_id, start, end, n_words, first_id)
    """
    return repeated_passages.find_repeats(_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark question: (doc_id, item_id, share)."""
    return contamination.find_contaminated(_table(spark, folder, "documents"),
                                           _table(spark, folder, "benchmark"))


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that repeat an earlier line, give or take one word.

    (doc_id, line, first_id, first_line, edited)
    """
    return line_duplicates.find_duplicate_lines(_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of every document: (doc_id, class_id)."""
    return near_duplicates.find_near_duplicates(_table(spark, folder, "documents"))


def language_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language.

    (lang, rank, phrase, a, l, r, n, score)
    """
    return collocations.find_collocations(_table(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to.

    (doc_id, n_tokens, ids_sha256, decoded_sha256). Each id takes four bytes.
    """
    encoded = piece_encoding.encode_pieces(_table(spark, folder, "documents"))
    return encoded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
