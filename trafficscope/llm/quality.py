"""Quality filter: counted rules and a hashed n-gram logistic regression.

The rules reject texts that are too short or repeat themselves.  For the rest
a logistic regression over hashed words and hashed character 3- and 4-grams
(by UTF-8 byte), fitted on labelled documents and calibrated on a fifth of
them, gives the probability that a text is good; `KEEP_FROM` is the fixed
threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficscope.llm import words as w
from trafficscope.llm.fitting import Model, calibrate, fit_in_task, labelled_texts, sigmoid

FEATURE_BITS = 16
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
KEEP_FROM = 0.5
#: Labelled rows that the regression is fitted on at most.
SAMPLE_ROWS = 2_000

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_RESULT = ", ".join(f"{c}: bigint" for c in _COUNTS)


def _repeats(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key within its row: does it occur again, and is it a later occurrence?"""
    mixed = w.mix(keys ^ w.mix(rows.astype(np.uint64)))
    order = np.argsort(mixed, kind="stable")
    same = mixed[order][1:] == mixed[order][:-1]
    again, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    return again, later


def _counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    rows = len(offsets) - 1
    starts, ends, doc = w.word_spans(data, offsets)
    hashes = w.word_hashes(data, starts, ends)
    total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
    in_word = np.zeros(len(data) + 1, np.int64)
    in_word[starts] += 1
    np.subtract.at(in_word, ends, 1)
    in_word = np.cumsum(in_word[:-1]) > 0

    # Lines are cut at line feeds and rows; those with a word are compared whole.
    cuts = np.union1d(np.flatnonzero(data == 10) + 1, offsets)
    cuts = cuts[cuts < len(data)]
    line_ends = np.concatenate([cuts[1:], [len(data)]]) if len(cuts) else cuts
    line_ends = line_ends - ((line_ends > cuts) & (data[np.maximum(line_ends - 1, 0)] == 10) if len(cuts) else 0)
    worded = np.searchsorted(starts, cuts) < np.searchsorted(starts, line_ends)
    cuts, line_ends = cuts[worded], line_ends[worded]
    line_doc = np.searchsorted(offsets, cuts, "right") - 1
    _, later = _repeats(w.word_hashes(data, cuts, line_ends), line_doc)

    windows = w.ngram_hashes(hashes, REPEAT_WINDOW)
    inside = np.flatnonzero(doc[:len(windows)] == doc[REPEAT_WINDOW - 1:]) if len(windows) else np.zeros(0, int)
    again, _ = _repeats(windows[inside], doc[inside])
    cover = np.zeros(len(doc) + 1, np.int64)
    np.add.at(cover, inside[again], 1)
    np.subtract.at(cover, inside[again] + REPEAT_WINDOW, 1)
    return {"n_words": np.bincount(doc, minlength=rows),
            "word_chars": total(in_word & (data & 0xC0 != 0x80)),
            "n_symbols": total(_SYMBOL[data]),
            "n_dup_lines": np.bincount(line_doc[later], minlength=rows),
            "n_repeat_words": np.bincount(doc[np.cumsum(cover[:-1]) > 0], minlength=rows)}


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature number and row of every word and every character 3- and 4-gram."""
    starts, ends, doc = w.word_spans(data, offsets)
    shift = np.uint64(64 - FEATURE_BITS)
    ids, rows = [w.word_hashes(data, starts, ends, fold_case=True) >> shift], [doc]
    size = np.diff(offsets)
    row = np.repeat(np.arange(len(size), dtype=np.int32), size)
    for n in (3, 4):
        count = max(len(data) - n + 1, 0)
        gram = np.full(count, n, np.uint64)
        for k in range(n):
            gram = gram << np.uint64(8) | data[k:k + count]
        inside = row[:count] == row[n - 1:] if count else np.zeros(0, bool)
        ids.append(w.mix(gram[inside]) >> shift)
        rows.append(row[:count][inside])
    return np.concatenate(ids).astype(np.int32), np.concatenate(rows).astype(np.int32)


def _mean_weight(weights: np.ndarray, ids: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    return (np.bincount(rows, weights[ids], count) / np.maximum(np.bincount(rows, minlength=count), 1)
            if len(ids) else np.zeros(count))


def _fit(texts: pa.Array, labels: np.ndarray) -> Model:
    """Weights by gradient steps on four fifths of the rows, calibration on the rest."""
    size, count = 1 << FEATURE_BITS, len(texts)
    weights, cells, values = np.zeros(size), [], []
    for start, stop in w.slices(texts):
        ids, rows = _features(*w.text_bytes(texts.slice(start, stop - start)))
        cell, times = np.unique((rows.astype(np.int64) + start) << FEATURE_BITS | ids, return_counts=True)
        cells.append(cell)
        values.append(times.astype(np.float32))
    if not count or labels.min() == labels.max():
        return {"weights": weights, "calibration": calibrate(np.zeros(count), labels)}
    cells, values = np.concatenate(cells), np.concatenate(values)
    rows, ids = (cells >> FEATURE_BITS).astype(np.int32), (cells & (size - 1)).astype(np.int32)
    values = values / np.bincount(rows, values, count)[rows]
    learn = np.arange(count) % 5 > 0
    balance = np.where(labels > 0, 0.5 / max(labels[learn].mean(), 1e-9), 0.5 / max(1 - labels[learn].mean(), 1e-9))
    balance = balance * learn / learn.sum()
    # Rare n-grams have small frequencies; scaling by their spread gives each a like step.
    scale = 1 / np.sqrt(np.bincount(ids, values.astype(float) ** 2, size) / count + 1e-9)
    first, speed, bias = np.zeros(size), np.zeros(size), 0.0
    for _ in range(60):
        error = balance * (sigmoid(np.bincount(rows, (weights * scale)[ids] * values, count) + bias) - labels)
        slope = scale * np.bincount(ids, values * error[rows], size) + 1e-4 * weights
        speed = 0.9 * speed + slope
        weights = weights - 0.5 * speed
        bias -= 0.5 * error.sum()
    weights = weights * scale
    scores = np.bincount(rows, weights[ids] * values, count)
    return {"weights": weights, "calibration": calibrate(scores[~learn], labels[~learn])}


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality") -> Model:
    """The model, fitted on a bounded sample of the documents that `labels` marks good (1) or bad (0)."""
    return fit_in_task(labelled_texts(docs, labels, label, most=SAMPLE_ROWS), _fit)


def assess_quality(docs: DataFrame, model: Model, text: str = "text", output: str = "quality") -> DataFrame:
    """`docs` with a struct of rule counts, `base_failed`, `good` (probability) and `kept`.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line) and n_repeat_words (words in
    8-word windows that occur again in the text) cover the whole text.  Null
    and empty texts have no words and fail the rules; every row stays; an
    existing column named `output` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # as large as the feature space, not the data
    fields = [*_COUNTS, "good"]

    @F.arrow_udf(f"struct<{_RESULT}, good: double>")
    def assess(texts: pa.Array) -> pa.Array:
        weights, (slope, shift) = shared.value["weights"], shared.value["calibration"]
        parts = [[np.zeros(0, np.int64)] for _ in _COUNTS] + [[np.zeros(0)]]
        for start, stop in w.slices(texts):
            data, offsets = w.text_bytes(texts.slice(start, stop - start))
            counts = _counts(data, offsets)
            mean = _mean_weight(weights, *_features(data, offsets), stop - start)
            for part, value in zip(parts, [*(counts[c] for c in _COUNTS), sigmoid(slope * mean + shift)]):
                part.append(value)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(p)) for p in parts], fields)

    found = docs.withColumn(output, assess(F.col(text)))
    counted = F.col(output)
    failed = ((counted["n_words"] < MIN_WORDS)
              | (100 * counted["n_repeat_words"] > MAX_REPEATED_PERCENT * counted["n_words"]))
    return found.withColumn(output, counted.withField("base_failed", failed)
                            .withField("kept", ~failed & (counted["good"] >= KEEP_FROM)))
