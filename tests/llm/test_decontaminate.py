"""Benchmark passages are found whole, shuffled and broken; other texts stay clean."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents
from trafficscope.llm import decontaminate as d
from trafficscope.plans.tables import read_table

ITEM = [f"w{i}" for i in range(40)]


def plain_tiles(doc, item, smallest):
    """Tiling by scanning every pair of positions for the longest unmarked run, again and again."""
    free_doc, free_item, tiles = [True] * len(doc), [True] * len(item), []
    while True:
        best = (smallest - 1, 0, 0)
        for a in range(len(doc)):
            for p in range(len(item)):
                n = 0
                while (a + n < len(doc) and p + n < len(item) and free_doc[a + n] and free_item[p + n]
                       and doc[a + n] == item[p + n]):
                    n += 1
                if n > best[0]:
                    best = (n, a, p)
        n, a, p = best
        if n < smallest:
            return tiles
        tiles.append((a, p, n))
        free_doc[a:a + n] = free_item[p:p + n] = [False] * n


def test_tiles_match_a_plain_search():
    draw = random.Random(3)
    for _ in range(60):
        doc, item = (np.array([draw.randrange(3) for _ in range(draw.randrange(1, 40))], np.uint64) for _ in "ab")
        assert d.tile(doc, item, 3) == plain_tiles(doc.tolist(), item.tolist(), 3)


def test_reordered_partial_and_clean_texts(spark):
    quarters = [" ".join(ITEM[i:i + 10]) for i in range(0, 40, 10)]
    texts = [*ODD_TEXTS, f"before {' '.join(ITEM)} after", " and ".join(reversed(quarters)).upper(),
             " or ".join(quarters[:2]), quarters[0], " ".join(ITEM[::-1]), "x y z short"]
    benchmark = spark.createDataFrame([(7, " ".join(ITEM)), (8, None), (None, ""), (9, "x y z")],
                                      "item_id int, text string")
    docs = documents(spark, texts).withColumnRenamed("lang", "item_id").withColumnRenamed("source", "leaks")
    rows = d.find_leaks(docs, benchmark).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    got = {r["doc_id"] - len(ODD_TEXTS): [(x["item_id"], x["coverage"], len(x["tiles"])) for x in r["leaks"]]
           for r in rows if r["leaks"]}
    assert got == {0: [(7, 1.0, 1)], 1: [(7, 1.0, 4)], 2: [(7, 0.5, 2)]}
    assert d.find_leaks(docs.limit(0), benchmark).count() == 0
    assert all(r["leaks"] == [] for r in d.find_leaks(docs, benchmark.limit(0)).collect())


def test_every_block_of_a_large_benchmark_counts(spark, data_dir, monkeypatch):
    base = os.path.join(data_dir, "sf0.001")
    docs, benchmark = read_table(spark, base, "documents"), read_table(spark, base, "benchmark")
    whole = {(r[0], r[1]) for r in d.find_leaks(docs, benchmark).select("doc_id", F.explode("leaks.item_id")).collect()}
    monkeypatch.setattr(d, "BLOCK_BYTES", 2000)
    parts = {(r[0], r[1]) for r in d.find_leaks(docs, benchmark).select("doc_id", F.explode("leaks.item_id")).collect()}
    assert whole == parts
    items = {r["item_id"]: r["text"] for r in benchmark.collect()}
    plain = {(r["doc_id"], i) for r in docs.collect() for i, t in items.items() if t in (r["text"] or "")}
    assert plain and plain <= whole
