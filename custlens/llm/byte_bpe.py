"""Byte-level BPE encoding and decoding through a piece model built from ranks."""

from __future__ import annotations

import struct
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from custlens.llm.rows import map_texts
from custlens.llm.vocabulary import (BYTE_LEVEL_SPLIT, Splitter, byte_characters, read_ranks,
                                     vocabulary_path)

# Encoded runs kept in a worker; the store is emptied when it is full.
REMEMBERED_RUNS = 250_000
# Longer runs, such as texts that cannot be cut at spaces, are not kept.
LONGEST_REMEMBERED = 64
# White space that the split pattern takes together although a space is in it.
SPACE_INSIDE_RUN = regex.compile(r"\s\x20(?=\s|\Z)")


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    out.append(value)
    return bytes(out)


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field: integers as varints, floats as 32 bits, else bytes."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def piece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised piece model that merges in the order of the ranks.

    Each token is written with one printable character per byte and scored by
    its negative rank. Piece 0 is the mandatory unknown piece, so a token's
    piece id is its rank plus one. Texts are taken as they are: no
    normalisation, no added, removed or replaced spaces.
    """
    letters = byte_characters()
    unknown, normal, bpe = 2, 1, 2
    pieces = [_field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)]
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        if rank != len(pieces) - 1:
            raise ValueError("ranks must count up from 0 without gaps")
        name = "".join(letters[b] for b in token).encode()
        pieces.append(_field(1, name) + _field(2, float(-rank)) + _field(3, normal))
    trainer = _field(3, bpe) + _field(4, len(pieces))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer)


def _packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _is_text(token: bytes) -> bool:
    try:
        token.decode()
    except UnicodeDecodeError:
        return False
    return True


class ByteCodec:
    """Encodes texts to token ids and decodes ids to bytes.

    The split pattern attaches one space to the word behind it, so ids are kept
    for whole runs from one space to the next.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=piece_model(ranks))
        self.letters = dict(enumerate(byte_characters()))
        tokens = [token for token, _ in sorted(ranks.items(), key=lambda item: item[1])]
        self.sizes = np.array([len(t) for t in tokens], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.table = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.splitter = Splitter(BYTE_LEVEL_SPLIT, "isolated")
        self.known: dict[str, bytes] = {}
        self.long_runs: list[str] = []
        # A pre-token that is itself in the vocabulary is that token, even where
        # no series of merges leads to it.
        words = [t.decode() for t in tokens if _is_text(t)]
        self.unmerged = {word: ranks[word.encode()] + 1
                         for word, ids in zip(words, self.piece_ids(words)) if len(ids) != 1}

    def learn(self, runs: set[str]) -> None:
        """Store the piece ids of runs not seen before."""
        if len(self.known) + len(runs) > REMEMBERED_RUNS:
            self.known.clear()
        fresh = list(runs - self.known.keys())
        self.long_runs = [run for run in fresh if len(run) > LONGEST_REMEMBERED]
        pieces = []
        for run in fresh:
            found = (run,) if run[1:].isalpha() and run[0] == " " else self.splitter.split(run)
            if not run.isascii() and not all(map(self.splitter.is_settled, found)):
                found = self.splitter.split_slowly(run)
            pieces.append(found)
        words = list(set(chain.from_iterable(pieces)))
        ids = dict(zip(words, map(_packed, self.piece_ids(words))))
        for word in self.unmerged.keys() & ids.keys():
            ids[word] = _packed([self.unmerged[word]])
        for run, found in zip(fresh, pieces):
            self.known[run] = ids[found[0]] if len(found) == 1 else b"".join([ids[w] for w in found])

    def piece_ids(self, words: list[str]) -> list[list[int]]:
        mapped = [word.encode().decode("latin-1").translate(self.letters) for word in words]
        return self.model.encode(mapped, num_threads=1) if mapped else []

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, without special tokens."""
        runs = []
        for text in texts:
            if SPACE_INSIDE_RUN.search(text):
                runs.append([text])
            else:
                first, *others = text.split(" ")
                runs.append([first, *[" " + run for run in others]])
        self.learn(set().union(*runs))
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, found)), dtype=np.int32) - 1
               for found in runs]
        for run in self.long_runs:
            del self.known[run]
        self.long_runs.clear()
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        shift = np.repeat(self.starts[ids] - ends + sizes, sizes)
        return self.table[shift + np.arange(len(shift))].tobytes()


@lru_cache(1)
def _codec(data: bytes) -> ByteCodec:
    """The codec of a worker process, kept from one task to the next."""
    return ByteCodec(read_ranks(data))


def encode_texts(df: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 vocabulary: str | None = None) -> DataFrame:
    """Token ids of every text and the bytes they decode to: (id, ids, decoded).

    Repeated rows and null ids give a row each, a null or empty text has no ids
    and decodes to no bytes, and other columns are ignored. ``vocabulary`` is
    the path of a rank file and defaults to ``byte_bpe_multi_50k.tiktoken`` in
    $TOKENIZER_DIR.
    """
    with open(vocabulary or vocabulary_path("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        data = df.sparkSession.sparkContext.broadcast(file.read())

    def start():
        codec = _codec(data.value)

        def work(texts: list[str]) -> list:
            ids = codec.encode(texts)
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)),
                                             type=pa.list_(pa.field("element", pa.int32(), False))),
                    [codec.decode(i) for i in ids]]

        return work

    schema = StructType([StructField("ids", ArrayType(IntegerType(), False)),
                         StructField("decoded", BinaryType())])
    return map_texts(df, [id_column], text_column, schema, start)
