"""Piece ids and decoded texts against the tokenizer library itself."""

import random
from array import array

import sentencepiece

from custlens.llm import piece_encoding
from custlens.llm.vocabulary import vocabulary_path

PARTS = ["a", "the", " ", "  ", "   ", "\t", "\n", "▁", "é", "é", "漢字", "😀", "\0", "<s>", "</s>", "<0x0A>",
         "​", " ", ".", " hello", "x" * 50, "\r\n", "12"]


def test_every_text_as_the_library_has_it(spark):
    random.seed(4)
    texts = ["".join(random.choices(PARTS, k=random.randint(0, 30))) for _ in range(3000)]
    texts += [None, "", " ", "  ", "word " * 60_000, "x" * 100_000, texts[5], texts[5]]
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)],
                               "doc_id bigint, text string, ids string, decoded string").repartition(3)
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path("piece_bpe_32k.model"))
    found = piece_encoding.encode_pieces(df).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = model.encode(texts[row["doc_id"]] or "", add_bos=True, add_eos=True)
        assert array("i", row["ids"]).tolist() == ids
        assert row["decoded"] == model.decode(ids)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert piece_encoding.encode_pieces(empty).collect() == []
