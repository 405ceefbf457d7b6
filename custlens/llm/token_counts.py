"""Token counts under a word-level BPE vocabulary, by merging arrays in step."""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Regex
from tokenizers.normalizers import NFC, Lowercase, Replace, Sequence

from custlens.llm.rows import map_texts
from custlens.llm.vocabulary import Splitter, byte_characters, vocabulary_path

# Counts of runs kept in a worker; the store is emptied when it is full.
REMEMBERED_RUNS = 400_000
# Characters at which Python splits words though they are not white space.
SEPARATORS = frozenset("\x1c\x1d\x1e\x1f")
NEVER = np.iinfo(np.int64).max


class MergeTable:
    """The merges of a BPE vocabulary as sorted arrays of symbol pairs."""

    def __init__(self, model: dict):
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        characters = byte_characters()
        self.inner = np.array([vocab[c] for c in characters], dtype=np.int64)
        self.final = np.array([vocab[c + end] for c in characters], dtype=np.int64)
        self.base = len(vocab)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] * self.base + vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)

    def count(self, words: list[str]) -> np.ndarray:
        """Symbols left of each non-empty word once no merge applies.

        All words lie behind one another in flat arrays. In each step every
        word applies its own lowest-ranked pair wherever it occurs; words
        without an applicable pair are finished and leave the arrays.
        """
        raw = [w.encode() for w in words]
        sizes = np.array([len(r) for r in raw], dtype=np.int64)
        data = np.frombuffer(b"".join(raw), dtype=np.uint8)
        symbols = self.inner[data]
        last = np.cumsum(sizes) - 1
        symbols[last] = self.final[data[last]]
        owner = np.repeat(np.arange(len(words)), sizes)
        counts = np.ones(len(words), dtype=np.int64)
        while len(symbols):
            keys = symbols[:-1] * self.base + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = (self.keys[at] == keys) & (owner[:-1] == owner[1:])
            ranks = np.append(np.where(known, self.ranks[at], NEVER), NEVER)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lengths = np.diff(np.append(starts, len(symbols)))
            best = np.minimum.reduceat(ranks, starts)
            counts[owner[starts]] = lengths
            best = np.repeat(best, lengths)
            chosen = (ranks == best) & (best != NEVER)
            chosen = _leftmost(chosen)
            symbols[chosen] = self.merged[ranks[chosen]]
            stays = best != NEVER
            stays[1:] &= ~chosen[:-1]
            symbols, owner = symbols[stays], owner[stays]
        return counts


def _leftmost(chosen: np.ndarray) -> np.ndarray:
    """Of pairs that overlap in a row, keep the first, third and so on."""
    if not (chosen[1:] & chosen[:-1]).any():
        return chosen
    index = np.arange(len(chosen))
    run_start = np.maximum.accumulate(np.where(chosen, -1, index))
    return chosen & ((index - run_start) % 2 == 1)


class TokenCounter:
    """Counts tokens of texts as the vocabulary's own library does.

    Strings of special tokens inside a text count as one token each. No begin
    or end tokens are added, and nothing is cut or padded. No pre-token holds
    white space, so counts are kept for whole runs between white space.
    """

    def __init__(self, spec: dict):
        splits = spec["pre_tokenizer"]["pretokenizers"][0]
        self.splitter = Splitter(splits["pattern"]["Regex"], "removed")
        self.table = MergeTable(spec["model"])
        self.specials = regex.compile("|".join(
            [regex.escape(t["content"]) for t in spec["added_tokens"]]) or r"(?!)")
        self.library_form = Sequence([NFC(), Replace(Regex(r"\s+"), " "), Lowercase()]).normalize_str
        self.known: dict[str, int] = {}

    def runs(self, text: str) -> list[str]:
        """The normalised runs between white space of a text without special tokens."""
        # Case is folded character by character, so a capital sigma never
        # becomes the final form.
        plain = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if SEPARATORS.isdisjoint(plain):
            return plain.split()
        return regex.findall(r"\S+", plain)

    def learn(self, runs: set[str]) -> None:
        """Store the counts of runs not seen before."""
        if len(self.known) + len(runs) > REMEMBERED_RUNS:
            self.known.clear()
        fresh = list(runs - self.known.keys())
        pieces = []
        for run in fresh:
            found = [run] if run.isalpha() else self.splitter.split(run)
            if not run.isascii() and not all(map(self.splitter.is_settled, found)):
                found = self.splitter.split_slowly(self.library_form(run))
            pieces.append(found)
        words = list(set(chain.from_iterable(pieces)))
        counts = dict(zip(words, self.table.count(words).tolist())) if words else {}
        for run, found in zip(fresh, pieces):
            self.known[run] = sum([counts[w] for w in found])

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; 0 for an empty one."""
        runs, specials = [], []
        for text in texts:
            parts = self.specials.split(text) if "<|" in text else [text]
            runs.append(list(chain.from_iterable(map(self.runs, parts))) if len(parts) > 1
                        else self.runs(text))
            specials.append(len(parts) - 1)
        self.learn(set().union(*runs))
        return [sum(map(self.known.__getitem__, found)) + special
                for found, special in zip(runs, specials)]


@lru_cache(1)
def _counter(spec: str) -> TokenCounter:
    """The counter of a worker process, kept from one task to the next."""
    return TokenCounter(json.loads(spec))


def count_tokens(df: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 vocabulary: str | None = None) -> DataFrame:
    """Size and token count of every text: (id, n_bytes, n_tokens).

    Rows are counted one by one: repeated rows and null ids give a row each, a
    null text counts as empty (0 bytes, 0 tokens), and other columns are
    ignored. ``vocabulary`` is the path of a word-level BPE tokenizer file and
    defaults to ``word_bpe_49k.json`` in $TOKENIZER_DIR.
    """
    with open(vocabulary or vocabulary_path("word_bpe_49k.json"), encoding="utf-8") as file:
        spec = df.sparkSession.sparkContext.broadcast(file.read())

    def start():
        counter = _counter(spec.value)
        return lambda texts: [[len(t.encode()) for t in texts], counter.count(texts)]

    schema = StructType([StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])
    return map_texts(df, [id_column], text_column, schema, start)
