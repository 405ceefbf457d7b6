"""Reading public tokenizer vocabularies and splitting texts as they expect.

A vocabulary file is read once by the driver and broadcast: it is a fixed file
of a few megabytes, whatever the size of the corpus.
"""

from __future__ import annotations

import base64
import os

import regex
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

# The split pattern published with the byte-level vocabularies.
BYTE_LEVEL_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                    r"|\s+(?!\S)|\s+")

NEWER = regex.compile(r"[\p{L}\p{N}]")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Bytes that print as themselves in Latin-1 keep their character; the others
    take the characters from U+0100 on, in order.
    """
    prints = [33 <= b <= 126 or 161 <= b <= 172 or 174 <= b for b in range(256)]
    return [chr(b) if prints[b] else chr(256 + prints[:b].count(False)) for b in range(256)]


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and ranks from a rank file (base64 token, space, rank)."""
    ranks = {}
    for line in data.splitlines():
        if line.strip():
            token, rank = line.split()
            ranks[base64.b64decode(token)] = int(rank)
    return ranks


class Splitter:
    """Cuts texts into pre-tokens exactly as the tokenizer libraries do.

    The fast path is the ``regex`` module. It knows letters and digits of newer
    Unicode versions than the libraries; ``is_settled`` says whether a
    pre-token is free of such characters, and ``split_slowly`` cuts a text by
    the libraries' own tables.
    """

    def __init__(self, pattern: str, behavior: str):
        self.split = regex.compile(pattern).findall
        self._library = Split(Regex(pattern), behavior, invert=behavior == "removed")

    def split_slowly(self, text: str) -> list[str]:
        return [piece for piece, _ in self._library.pre_tokenize_str(text)]

    @staticmethod
    def is_settled(piece: str) -> bool:
        bare = piece.strip()
        return bare.isascii() or bare.isalpha() or not any(
            NEWER.match(c) for c in bare if not c.isalpha() and not c.isnumeric())
