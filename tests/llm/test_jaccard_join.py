"""Classes and link counts equal those of a comparison of all pairs."""

import itertools
import random
import re

import pytest

from tests.llm.rows import ODD_TEXTS, documents
from trafficscope.llm import jaccard_join as j
from trafficscope.llm.components import connected_components


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1 if words else 0)))


def plain_classes(texts):
    """Per text: index of its class's first text, and number of different similar sets."""
    sets = [plain_set(t) for t in texts]
    different = list({s for s in sets if s})
    alike = {s: {t for t in different if t != s and 5 * len(s & t) >= 4 * len(s | t)} for s in different}
    out = []
    for i, s in enumerate(sets):
        reached, front = {s}, [s]
        while front and s:
            new = alike[front.pop()] - reached
            reached |= new
            front += new
        out.append((min(k for k, t in enumerate(sets) if t in reached) if s else i, len(alike.get(s, ()))))
    return out


def texts():
    draw = random.Random(11)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(4))
    out = [t for t in ODD_TEXTS if t is None or t.isascii()]
    common = " ".join(word() for _ in range(30))
    for _ in range(12):
        base = [word() for _ in range(draw.choice([4, 6, 12, 60, 300]))]
        for _ in range(draw.randrange(1, 9)):
            copy = list(base)
            for _ in range(draw.randrange(0, 1 + len(base) // 20)):
                copy[draw.randrange(len(copy))] = word()
            out.append(" ".join(copy))
    out += [f"{common} {' '.join(word() for _ in range(60))}" for _ in range(20)]
    chain = [word() for _ in range(150)]
    return out + [" ".join(chain[i:i + 100]) for i in range(0, 50, 6)] + out[-3:]


@pytest.mark.parametrize("crowded, block", [(200, 2000), (3, 4)])
def test_all_links_and_classes(spark, monkeypatch, crowded, block):
    monkeypatch.setattr(j, "CROWDED", crowded)
    monkeypatch.setattr(j, "BLOCK_SETS", block)
    given = texts()
    docs = documents(spark, given).withColumnRenamed("lang", "_set").withColumnRenamed("source", "root")
    rows = j.join_similar(docs).collect()
    assert len(rows) == len(given)
    first = {}
    for r in sorted(rows, key=lambda r: r["doc_id"]):
        first.setdefault(r["_class"], r["doc_id"])
    got = {r["doc_id"]: (first[r["_class"]] if r["_class"] else r["doc_id"], r["_links"] or 0) for r in rows}
    assert [got[i] for i in range(len(given))] == plain_classes(given)
    # Five repeated rows: the blank ones stay, the other is a copy.
    kept = sorted(r["doc_id"] for r in j.keep_one_of_each(docs.union(docs.where("doc_id < 5"))).collect())
    blank = [i for i in range(5) if not plain_set(given[i])]
    assert kept == sorted([*{c for c, _ in plain_classes(given)}, *blank])
    assert j.join_similar(docs.limit(0)).count() == 0


def test_small_sets_that_differ_by_a_word_or_two(spark):
    draw = random.Random(5)
    given = []
    for n in range(400):
        base = [f"w{draw.randrange(10**6)}" for _ in range(8 + n % 9)]
        # Words added at the start or end make one or two more 5-grams.
        more = [f"w{draw.randrange(10**6)}" for _ in range(1 + n % 2)]
        given += [" ".join(base), " ".join(base + more if n % 3 else more + base), " ".join(more[:1] + base[:-1])]
    rows = j.join_similar(documents(spark, given)).select("doc_id", "_class", "_links").collect()
    first, expected = {}, plain_classes(given)
    for r in sorted(rows):
        first.setdefault(r["_class"], r["doc_id"])
    assert [(first[r["_class"]], r["_links"]) for r in sorted(rows)] == expected
    assert sum(links for _, links in expected) > 600


def test_columns_with_the_names_of_results(spark):
    docs = documents(spark, ["one two three four five six"] * 2 + [None]).toDF("doc_id", "text", "_text", "_class", "_rank")
    kept = j.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, docs.where("doc_id != 1").collect()))
    assert j.join_similar(docs).columns == ["doc_id", "text", "_text", "_rank", "_set", "_class", "_links"]


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (101, 100)] + [(200, k) for k in range(201, 230)]
    roots = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a int, b int")).collect()))
    assert roots == {i: 0 for i in range(61)} | {100: 100, 101: 100} | {k: 200 for k in range(200, 230)}
    assert len(roots) == len(set(itertools.chain(*edges)))
