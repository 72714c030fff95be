"""Removed bytes equal those of a search through all earlier strings."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from tests.llm.rows import ODD_TEXTS, documents
from trafficscope.llm import repeated_bytes as r
from trafficscope.plans.tables import read_table


def plain_repeats(rows):
    """(n_bytes, n_removed, n_spans, kept) of (id, text) rows, in their order."""
    rows = [(float("inf") if i is None else i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, data in rows:
        for s in range(len(data) - r.MATCH + 1):
            piece = data[s:s + r.MATCH]
            first[piece] = min(first.get(piece, i), i)
    out = []
    for i, data in rows:
        gone = np.zeros(len(data) + 1, bool)
        for s in range(len(data) - r.MATCH + 1):
            if first[data[s:s + r.MATCH]] < i:
                gone[s:s + r.MATCH] = True
        spans = int((gone[:-1] & ~np.concatenate([[False], gone[:-2]])[:len(data)]).sum()) if data else 0
        out.append((len(data), int(gone.sum()), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return out


def check(rows, found):
    got = {}
    for x in found.collect():
        got.setdefault((x["doc_id"], x["text"]), []).append(tuple(x["repeats"]))
    for (i, text), expected in zip(rows, plain_repeats(rows)):
        result = [(a, b, c, bytes(d)) for a, b, c, d in got[(i, text)]]
        assert result and all(g == expected for g in result), (i, text and text[:80])


def test_small_texts(spark):
    draw = random.Random(9)
    word = lambda: "".join(draw.choice("abc é") for _ in range(draw.randrange(2, 9)))
    passages = [" ".join(word() for _ in range(n)) for n in (9, 12, 20, 60)]
    texts = [t for t in ODD_TEXTS if t is None or len(t) < 10_000]
    for _ in range(60):
        parts = [draw.choice(passages)[draw.randrange(9):] if draw.random() < 0.5 else word() for _ in range(6)]
        texts.append(" ".join(parts))
    texts += ["ab" * 300, "ab" * 40, "x" * 49, "x" * 50, "x" * 51, "y" * 200, texts[-1], texts[-2]]
    draw.shuffle(texts)
    docs = documents(spark, texts).withColumnRenamed("lang", "repeats").withColumnRenamed("source", "first")
    odd = docs.union(docs.where("doc_id < 3")).union(docs.where("doc_id = 7").selectExpr(
        "cast(null as bigint)", "text", "repeats", "first", "n_chars"))
    rows = [(x["doc_id"], x["text"]) for x in odd.collect()]
    check(rows, r.remove_repeats(odd))
    assert r.remove_repeats(docs.limit(0)).count() == 0


def test_a_passage_in_very_many_texts_is_not_merged_in_one_task(spark, monkeypatch):
    merge, most = r._merge, 1500

    def watched(batches):
        def counted():
            met = Counter()
            for batch in batches:
                met.update(batch.column(0).to_pylist())
                assert max(met.values(), default=0) < most, "too many pieces share an anchor"
                yield batch
        return merge(counted())

    monkeypatch.setattr(r, "_merge", watched)
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(40))
    passage = word() + word()
    docs = documents(spark, [f"{word()} {passage} {word()}" for _ in range(2000)]).select("doc_id", "text")
    check([tuple(x) for x in docs.orderBy("doc_id").collect()], r.remove_repeats(docs))


def test_crowds_are_told_from_shared_anchors_however_batches_are_cut():
    most = r._CROWD
    # (anchor, row): one text's own repeats, two texts, and one anchor more often than a merge takes.
    rows = [(1, 5), (1, 5), (2, 5), (2, 6), *((3, i) for i in range(most + 1)), (4, 9)]
    for size in (1, 3, 700, len(rows)):
        cut = [rows[i:i + size] for i in range(0, len(rows), size)]
        batches = [pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*part)], ["anchor", "row"])
                   for part in cut]
        found = [tuple(x.values()) for b in r._shared_anchors(iter(batches)) for x in b.to_pylist()]
        assert found == [(2, 5, False), (2, 6, False), *((3, i, True) for i in range(most + 1))]


def test_table(spark, data_dir):
    docs = read_table(spark, os.path.join(data_dir, "sf0.001"), "documents").select("doc_id", "text")
    check([tuple(x) for x in docs.collect()], r.remove_repeats(docs))


def test_merged_transforms_sort_all_suffixes():
    draw = random.Random(4)
    strings = [bytes(draw.choice(b"ab") for _ in range(draw.randrange(50, 110))) for _ in range(40)]
    owners = np.array([draw.randrange(100) for _ in strings])
    for string, found in zip(strings, r.first_owners(strings, owners)):
        for s, owner in enumerate(found.tolist()):
            assert owner == min(o for t, o in zip(strings, owners) if string[s:s + r.MATCH] in t)
