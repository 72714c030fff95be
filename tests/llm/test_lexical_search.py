"""Ranks and scores equal those of plain sums over all documents."""

import math
import random
import re
from collections import Counter

from tests.llm.rows import ODD_TEXTS, documents
from trafficscope.llm import lexical_search
from trafficscope.llm.lexical_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_ranking(texts, searches, k):
    counted = [Counter(terms(text)) for text in texts]
    n_docs, total = sum(map(bool, counted)), sum(c.total() for c in counted)
    holders = Counter(term for c in counted for term in c)
    out = set()
    for item, text in searches:
        scores = []
        for doc, found in enumerate(counted):
            damping = 75 + 25 * found.total() * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (10**9 * found[t] // (1000 * found[t] + 12 * damping)) for t in terms(text) if t in found)
            scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1) if score}
    return out


def rows_of(found):
    return [tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect()]


def test_against_plain_sums(spark, monkeypatch):
    draw = random.Random(11)
    words = [f"w{n}" for n in range(40)] + ["Ça", "ça", "ÉTÉ", "It", "it"]
    texts = ODD_TEXTS + [" ".join(draw.choices(words, [1 / (1 + n) for n in range(45)], k=draw.randrange(60)))
                         for _ in range(500)] + ["w1 w2 w3"] * 30
    searches = [(n, " ".join(draw.choices(words, k=draw.randrange(1, 15)))) for n in range(40)]
    searches += [(50, None), (51, "!?"), (52, "unknown"), (53, "word x a"), (0, searches[0][1]), (None, "w7-w8")]
    asked = spark.createDataFrame(searches, "item_id int, text string")
    expected = plain_ranking(texts, searches, 7)
    docs = documents(spark, texts).repartition(3)
    found = rows_of(search_documents(docs, asked, k=7))
    assert len(found) == len(expected) and set(found) == expected
    # Searches in many blocks, and documents in many small indexes, give the same.
    monkeypatch.setattr(lexical_search, "INDEXED", 200)
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 300)
    assert set(rows_of(search_documents(docs, asked, k=7))) == expected


def test_empty_tables(spark):
    some, none = documents(spark, ["a b"]), documents(spark, ["a"]).limit(0)
    asked = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert search_documents(none, asked).count() == 0
    assert search_documents(some, asked.limit(0)).count() == 0
