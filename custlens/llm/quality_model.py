"""A quality classifier that learns which passages of a document matter.

A document is a bag of passages with one label. Every passage is encoded, a
gated attention layer weighs the passages against each other, and the weighted
sum of their encodings gives the document's score. Only documents are labelled;
the attention weights are learned from those labels.
"""

from __future__ import annotations

import pickle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from custlens.llm.hashes import word_bounds, word_hashes
from custlens.llm.rows import map_texts

PASSAGE_WORDS = 64
HIDDEN = 16
# The labelled documents used for fitting, and the stretches that a longer document's
# passages are averaged to. They bound what the driver holds while it fits.
# Scoring reads every passage of every document by itself.
FITTING_DOCUMENTS = 6000
FITTING_STRETCHES = 64


def _byte_classes() -> np.ndarray:
    """A class for each byte: small and capital letters, digits, spaces, line
    breaks, sentence marks, other signs, and bytes beyond ASCII."""
    classes = np.full(256, 6)
    for number, members in enumerate(["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                      "0123456789", " \t", "\n\r\v\f", ".,;:?'\"()-"]):
        classes[list(members.encode())] = number
    classes[128:] = 7
    return classes


_CLASSES = _byte_classes()
FEATURES = 64 + 3


def passage_features(text: str) -> np.ndarray:
    """One row of features for every passage of 64 words; an empty text has one.

    Shares of the 64 pairs of adjacent byte classes, mean word length, share of
    different words, and share of words that repeat the word before.
    """
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    starts, ends = word_bounds((_CLASSES[data] != 3) & (_CLASSES[data] != 4))
    if not len(starts):
        return np.zeros((1, FEATURES), dtype=np.float32)
    words = word_hashes(data, starts, ends)
    passage = np.arange(len(starts)) // PASSAGE_WORDS
    count = passage[-1] + 1
    sizes = np.bincount(passage)
    out = np.empty((count, FEATURES), dtype=np.float32)
    owner = np.searchsorted(starts[::PASSAGE_WORDS], np.arange(len(data)), side="right") - 1
    pairs = _CLASSES[data[:-1]] * 8 + _CLASSES[data[1:]]
    cells = np.bincount(np.maximum(owner[:-1], 0) * 64 + pairs, minlength=count * 64)
    cells = cells.reshape(count, 64)
    out[:, :64] = cells / np.maximum(cells.sum(1, keepdims=True), 1)
    out[:, 64] = np.bincount(passage, ends - starts) / sizes / 10
    order = np.lexsort((words, passage))
    new = np.append(True, (np.diff(words[order]) != 0) | (np.diff(passage[order]) != 0))
    out[:, 65] = np.bincount(passage[order], new) / sizes
    out[:, 66] = np.bincount(passage, np.append(False, words[1:] == words[:-1])) / sizes
    return out


def condense(bag: np.ndarray, most: int = FITTING_STRETCHES) -> np.ndarray:
    """A document's passages, or the means of ``most`` even stretches if it has more."""
    if len(bag) <= most:
        return bag
    starts = np.arange(most) * len(bag) // most
    return np.add.reduceat(bag, starts) / np.diff(starts, append=len(bag))[:, None].astype(bag.dtype)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class PassageAttention:
    """Passage encoder, gated attention and document score."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, seed: int = 7):
        random = np.random.default_rng(seed)
        self.mean, self.spread = mean, spread
        self.weights = {
            "encode": random.normal(0, 0.1, (FEATURES, HIDDEN)), "encode_bias": np.zeros(HIDDEN),
            "content": random.normal(0, 0.3, (HIDDEN, HIDDEN)),
            "gate": random.normal(0, 0.3, (HIDDEN, HIDDEN)),
            "attend": random.normal(0, 0.3, HIDDEN),
            "score": random.normal(0, 0.3, HIDDEN), "score_bias": np.zeros(1)}

    def forward(self, passages: np.ndarray, bags: np.ndarray, starts: np.ndarray) -> dict:
        """All layers for documents whose passages lie behind one another."""
        w = self.weights
        x = (passages - self.mean) / self.spread
        encoded = np.tanh(x @ w["encode"] + w["encode_bias"])
        content, gate = np.tanh(encoded @ w["content"]), _sigmoid(encoded @ w["gate"])
        energy = (content * gate) @ w["attend"]
        energy = np.exp(energy - np.maximum.reduceat(energy, starts)[bags])
        attention = energy / np.add.reduceat(energy, starts)[bags]
        document = np.add.reduceat(attention[:, None] * encoded, starts)
        return {"x": x, "encoded": encoded, "content": content, "gate": gate,
                "attention": attention, "document": document,
                "probability": _sigmoid(document @ w["score"] + w["score_bias"])}

    def gradients(self, f: dict, bags: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict:
        """Gradients of the mean log loss for one forward pass."""
        w = self.weights
        error = (f["probability"] - labels) / len(labels)
        to_document = (error[:, None] * w["score"])[bags]
        to_attention = (to_document * f["encoded"]).sum(1)
        mean = np.add.reduceat(f["attention"] * to_attention, starts)[bags]
        to_energy = f["attention"] * (to_attention - mean)
        gated = to_energy[:, None] * w["attend"]
        to_content = gated * f["gate"] * (1 - f["content"] ** 2)
        to_gate = gated * f["content"] * f["gate"] * (1 - f["gate"])
        to_encoded = (f["attention"][:, None] * to_document + to_content @ w["content"].T
                      + to_gate @ w["gate"].T) * (1 - f["encoded"] ** 2)
        return {"encode": f["x"].T @ to_encoded, "encode_bias": to_encoded.sum(0),
                "content": f["encoded"].T @ to_content, "gate": f["encoded"].T @ to_gate,
                "attend": (f["content"] * f["gate"]).T @ to_energy,
                "score": f["document"].T @ error, "score_bias": error.sum(keepdims=True)}

    def score(self, bags: list[np.ndarray]) -> np.ndarray:
        """The probability of label 1 for each document, given its passages."""
        if not bags:
            return np.empty(0)
        return self.forward(*_joined(bags))["probability"]


def _joined(bags: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(b) for b in bags])
    return np.concatenate(bags), np.repeat(np.arange(len(bags)), sizes), np.cumsum(sizes) - sizes


def fit(bags: list[np.ndarray], labels: np.ndarray, epochs: int = 40, batch: int = 128,
        rate: float = 0.005, seed: int = 7) -> PassageAttention:
    """Fit the model by stochastic gradient descent with adaptive moments."""
    every = np.concatenate(bags)
    model = PassageAttention(every.mean(0), every.std(0) + 0.01, seed)
    first = {k: np.zeros_like(v) for k, v in model.weights.items()}
    second = {k: np.zeros_like(v) for k, v in model.weights.items()}
    random, step = np.random.default_rng(seed), 0
    for _ in range(epochs):
        order = random.permutation(len(bags))
        for low in range(0, len(order), batch):
            chosen = order[low:low + batch]
            passages, owners, starts = _joined([bags[i] for i in chosen])
            found = model.gradients(model.forward(passages, owners, starts), owners, starts,
                                    labels[chosen])
            step += 1
            for name, gradient in found.items():
                first[name] += 0.1 * (gradient - first[name])
                second[name] += 0.001 * (gradient ** 2 - second[name])
                model.weights[name] -= (rate * first[name] / (1 - 0.9 ** step)
                                        / (np.sqrt(second[name] / (1 - 0.999 ** step)) + 1e-8))
    return model


def fit_on_table(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                 text_column: str = "text", label_column: str = "quality",
                 most: int = FITTING_DOCUMENTS) -> PassageAttention:
    """Fit the model on at most ``most`` labelled documents, chosen by a hash of their id.

    Labels without a document, null labels and null ids are left out. Without any
    labelled document the model knows nothing and scores every text 0.5.
    """
    chosen = (labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
              .groupBy(F.col(id_column).alias("__id")).agg(F.max(label_column).alias("__label"))
              .orderBy(F.xxhash64("__id"), "__id").limit(most))
    # At most ``most`` rows of two numbers are broadcast.
    texts = documents.select(F.col(id_column).alias("__id"), F.col(text_column).alias("__text_of"))
    sample = texts.join(F.broadcast(chosen), "__id").limit(most)

    def start():
        def work(texts: list[str]) -> list:
            return [[pickle.dumps(condense(passage_features(text))) for text in texts]]

        return work

    rows = map_texts(sample, ["__id", "__label"], "__text_of",
                     StructType([StructField("bag", BinaryType())]), start).collect()
    if not rows:
        model = PassageAttention(np.zeros(FEATURES), np.ones(FEATURES))
        model.weights["score"][:] = 0
        return model
    rows.sort(key=lambda row: (row["__id"], row["bag"]))
    return fit([pickle.loads(row["bag"]) for row in rows],
               np.array([float(row["__label"]) for row in rows]))


def score_texts(df: DataFrame, model: PassageAttention, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """The model's score of every whole text: (id, score between 0 and 1).

    Repeated rows and null ids give a row each, a null text counts as empty and
    is scored like one, and other columns are ignored.
    """
    def start():
        return lambda texts: [model.score([passage_features(text) for text in texts]).tolist()]

    return map_texts(df, [id_column], text_column,
                     StructType([StructField("score", DoubleType())]), start)
