"""Toxicity classifier: a support vector machine on a subsequence string kernel.

Two words are similar if they share letter triples in order, gaps allowed;
every skipped letter weakens the match.  An insult with inserted or swapped
letters so stays close to the plain one.  A text is the sum over its words,
seen through its similarity to a fixed number of landmark words (the Nyström
method), which keeps the machine linear and its cost per word constant.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficscope.llm import words as w
from trafficscope.llm.fitting import Model, calibrate, fit_in_task, labelled_texts, sigmoid

LANDMARKS = 64
#: Weight of each letter that a triple spans.
DECAY = 0.7
#: Offsets of a triple's second and third letter from its first.
GAPS = ((1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4))
#: Similarities are raised to this power, which is again a kernel; those below `NEAR` count as none.
SHARPNESS = 3
NEAR = 0.5

# Letters count without case; 0 marks the edges of a word, other bytes share the remaining codes.
_LETTER = (np.arange(256) % 36 + 27).astype(np.int32)
_LETTER[ord("a"):ord("z") + 1] = _LETTER[ord("A"):ord("Z") + 1] = np.arange(1, 27)


def _triples(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, code and weight of every triple of letters within a word."""
    lengths = (ends - starts + 2).astype(np.int32)
    first = np.cumsum(lengths) - lengths
    word = np.repeat(np.arange(len(starts), dtype=np.int32), lengths)
    letters = np.zeros(len(word), np.int32)
    inner = np.ones(len(word), bool)
    inner[first] = inner[first + lengths - 1] = False
    source = np.arange(len(word)) + np.repeat(starts - first - 1, lengths)
    letters[inner] = _LETTER[data[source[inner]]]
    words, codes, weights = [], [], []
    for second, third in GAPS:
        count = max(len(word) - third, 0)
        valid = np.flatnonzero(word[:count] == word[third:])
        codes.append(letters[valid] << 12 | letters[valid + second] << 6 | letters[valid + third])
        words.append(word[valid])
        weights.append(np.full(len(valid), DECAY ** (third - 2), np.float32))
    return np.concatenate(words), np.concatenate(codes), np.concatenate(weights)


def _distinct(word: np.ndarray, code: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The triples by word, equal ones of a word added up."""
    keys = word.astype(np.int64) << 18 | code
    order = np.argsort(keys)
    keys, heads = keys[order], _heads(keys[order])
    sums = np.add.reduceat(weight[order], heads) if len(heads) else weight
    return keys[heads] >> 18, keys[heads] & (1 << 18) - 1, sums


def _heads(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, int)


class Landmarks:
    """Similarity of words to a set of landmark words."""

    def __init__(self, text: str):
        data, offsets = w.text_bytes(pa.array([text]))
        starts, ends, _ = w.word_spans(data, offsets)
        self.count = len(starts)
        word, code, weight = _distinct(*_triples(data, starts, ends))
        known, column = np.unique(code, return_inverse=True)
        norm = np.sqrt(np.bincount(word, weight.astype(float) ** 2, self.count))
        self.table = np.zeros((len(known) + 1, self.count), np.float32)
        self.table[column, word] = weight / norm[word]
        self.row = np.full(1 << 18, len(known))
        self.row[known] = np.arange(len(known))
        self.most = self.table.max(1, initial=0)[self.row]
        self.between = self._similar(data, starts, ends)

    def _similar(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One row per word: its sharpened similarity to each landmark."""
        out = np.zeros((len(starts), self.count), np.float32)
        word, code, weight = _triples(data, starts, ends)
        # Taking each triple's nearest landmark bounds the similarity, so most words end here.
        bound = (np.bincount(word, weight * self.most[code], len(starts))
                 / np.sqrt(np.maximum(np.bincount(word, weight * weight, len(starts)), 1e-9)))
        chosen = np.flatnonzero(bound >= NEAR)
        for part in np.split(chosen, range(4096, len(chosen), 4096)):
            word, code, weight = _distinct(*_triples(data, starts[part], ends[part]))
            norm = np.sqrt(np.bincount(word, weight.astype(float) ** 2, len(part)))
            row = self.row[code]
            shared = row < len(self.table) - 1
            word, values = word[shared], self.table[row[shared]] * weight[shared, None]
            heads = _heads(word)
            if len(heads):
                near = np.add.reduceat(values, heads) / norm[word[heads], None]
                out[part[word[heads]]] = np.where(near < NEAR, 0, np.minimum(near, 1) ** SHARPNESS)
        return out

    def embed(self, texts: pa.Array) -> np.ndarray:
        """One row per text: its summed similarity to each landmark over the root of its word count."""
        data, offsets = w.text_bytes(texts)
        starts, ends, doc = w.word_spans(data, offsets)
        _, first, number = np.unique(w.word_hashes(data, starts, ends, fold_case=True), return_index=True,
                                     return_inverse=True)
        near = self._similar(data, starts[first], ends[first])
        close = near.any(1)[number]
        out = np.zeros((len(texts), self.count))
        found = np.flatnonzero(close)
        for part in np.split(found, range(65536, len(found), 65536)):
            heads = _heads(doc[part])
            if len(heads):
                out[doc[part][heads]] += np.add.reduceat(near[number[part]], heads)
        return out / np.sqrt(np.maximum(np.bincount(doc, minlength=len(texts)), 1))[:, None]


def _choose_landmarks(texts: pa.Array, labels: np.ndarray) -> str:
    """Words whose share of toxic texts most exceeds their share of others, as one text."""
    seen: dict[bytes, list[int]] = {}
    for text, label in zip(texts, labels):
        for word in {*text.as_py().translate(_LOWER).encode().split()}:
            seen.setdefault(word, [0, 0])[int(label > 0)] += 1
    ones, zeros = max((labels > 0).sum(), 1), max((labels <= 0).sum(), 1)

    def excess(item: tuple[bytes, list[int]]) -> tuple[float, bytes]:
        clean, toxic = item[1]
        together = (clean + toxic + 1) / (ones + zeros + 2)
        return (clean / zeros - toxic / ones) / np.sqrt(together * (1 - together)), item[0]

    common = [item for item in seen.items() if sum(item[1]) > 2] or list(seen.items())
    return b" ".join(word for word, _ in sorted(common, key=excess)[:LANDMARKS]).decode("utf-8", "replace")


_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def _separate(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights and bias of a linear machine with squared hinge loss, by Newton steps."""
    x = np.concatenate([x, np.ones((len(x), 1))], 1)
    y = np.where(labels > 0, 1.0, -1.0)
    cost = np.where(y > 0, 0.5 / max((y > 0).mean(), 1e-9), 0.5 / max((y < 0).mean(), 1e-9))
    weights = np.zeros(x.shape[1])
    for step in range(30):
        inside = y * (x @ weights) < 1
        part = x[inside] * cost[inside, None]
        new = np.linalg.solve(part.T @ x[inside] + 0.1 * np.eye(x.shape[1]), part.T @ y[inside])
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = (weights + new) / 2 if step > 15 else new
    return weights


def _fit(texts: pa.Array, labels: np.ndarray) -> Model:
    if not len(labels) or labels.min() == labels.max():
        return {"landmarks": np.zeros(0), "weights": np.zeros(1), "calibration": calibrate(0 * labels, labels)}
    text = _choose_landmarks(texts, labels)
    marks = Landmarks(text)
    x = np.concatenate([marks.embed(texts.slice(a, b - a)) for a, b in w.slices(texts)])
    # Inverse root of the landmarks' own kernel: the Nyström map.
    values, vectors = np.linalg.eigh(marks.between.astype(float) + 1e-3 * np.eye(marks.count))
    root = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    learn = np.arange(len(labels)) % 5 > 0
    weights = _separate(x[learn] @ root, labels[learn])
    scores = x @ (root @ weights[:-1]) + weights[-1]
    return {"landmarks": np.frombuffer(text.encode(), np.uint8), "weights": np.append(root @ weights[:-1], weights[-1]),
            "calibration": calibrate(scores[~learn], labels[~learn])}


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> Model:
    """The classifier, fitted on a bounded sample of the documents that `labels` marks toxic (1) or not (0)."""
    return fit_in_task(labelled_texts(docs, labels, label), _fit)


def score_toxicity(docs: DataFrame, model: Model, text: str = "text", output: str = "toxicity") -> DataFrame:
    """`docs` with the probability that the whole text is toxic.

    Null and empty texts get the probability of a text without any landmark;
    every row stays, repeated rows alike; an existing column named `output`
    is replaced.  A model fitted without both labels gives every text the
    same probability.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of landmarks

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weights, (slope, shift) = shared.value["weights"], shared.value["calibration"]
        marks = Landmarks(bytes(shared.value["landmarks"].astype(np.uint8)).decode())
        parts = [marks.embed(texts.slice(a, b - a)) @ weights[:-1] + weights[-1] for a, b in w.slices(texts)]
        return pa.array(sigmoid(slope * np.concatenate([np.zeros(0), *parts]) + shift))

    return docs.withColumn(output, score(F.col(text)))
