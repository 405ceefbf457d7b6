"""Encoding and decoding with a public piece vocabulary, one marked word at a time.

A piece model marks spaces and never joins a piece across the start of a marked
word. So a text's ids are those of its marked words, one after the other, and each
different word of a batch is segmented only once.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from custlens.llm.rows import map_texts
from custlens.llm.vocabulary import vocabulary_path

MARK = "▁"
# Spaces with the word behind them, or spaces at the end.
MARKED_WORD = re.compile(r" +[^ ]+| +")
# Characters and ids of segmented words that a worker keeps from batch to batch.
KEPT_BYTES = 64_000_000


class PieceCodec:
    """Encodes texts to ids with begin and end marks, and decodes ids to text."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(MARK in name.lstrip(MARK) for name in names):
            raise ValueError("the vocabulary has pieces that reach into the next word")
        if self.model.normalize(" Ａ  b\n ") != f"{MARK * 2}Ａ{MARK * 2}b\n{MARK}":
            raise ValueError("the vocabulary changes texts before it segments them")
        self.begin, self.end, self.space = (array("i", [i]).tobytes() for i in (
            self.model.bos_id(), self.model.eos_id(), self.model.piece_to_id(MARK)))
        self.table: dict[str, bytes] = {}
        self.held = 0

    def segment(self, words: set[str]) -> None:
        """Add the ids of marked words that the table lacks."""
        if self.held > KEPT_BYTES:
            self.table.clear()
            self.held = 0
        fresh = list(words - self.table.keys())
        # The model itself puts a mark before each text.
        for word, ids in zip(fresh, self.model.encode([w[1:] for w in fresh], num_threads=1)):
            packed = array("i", ids).tobytes()
            self.table[word] = packed
            self.held += len(word) + len(packed)
        # An empty text gets no mark, but a space at the end does.
        self.table[" "] = self.space

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        words = [MARKED_WORD.findall(" " + text.replace(MARK, " ")) if text else [] for text in texts]
        self.segment(set().union(*words))
        return [b"".join([self.begin, *map(self.table.__getitem__, found), self.end]) for found in words]

    def decode(self, ids: list[bytes]) -> list[str]:
        """The text that each sequence of ids stands for."""
        return self.model.decode([array("i", packed).tolist() for packed in ids], num_threads=1)


@lru_cache(1)
def _codec(model: bytes) -> PieceCodec:
    """The codec of a worker process, kept from one task to the next."""
    return PieceCodec(model)


def encode_pieces(df: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  vocabulary: str | None = None) -> DataFrame:
    """Ids of every text and the text they decode to: (id, ids, decoded).

    ``ids`` holds 32-bit little-endian integers with the begin and end ids, ready to
    be written to training shards. A null or empty text has only those two and
    decodes to ''. Repeated rows and null ids give a row each; other columns are
    ignored. ``vocabulary`` is the path of a piece model and defaults to
    ``piece_bpe_32k.model`` in $TOKENIZER_DIR. It must be a BPE model that takes
    texts as they are.
    """
    with open(vocabulary or vocabulary_path("piece_bpe_32k.model"), "rb") as file:
        model = df.sparkSession.sparkContext.broadcast(file.read())

    def start():
        codec = _codec(model.value)

        def work(texts: list[str]) -> list:
            ids = codec.encode(texts)
            return [ids, codec.decode(ids)]

        return work

    schema = StructType([StructField("ids", BinaryType()), StructField("decoded", StringType())])
    return map_texts(df, [id_column], text_column, schema, start)
