"""Rule counts equal a plain count; the fitted verdict tells junk from prose on held-out rows."""

import os
import re
from collections import Counter

from tests.llm.rows import ODD_TEXTS, documents
from trafficscope.llm import quality as q
from trafficscope.plans.tables import read_table


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {i + k for i, x in enumerate(windows) if times[x] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered))


def test_counts(spark):
    line = "one two three four five six seven eight nine"
    texts = [*ODD_TEXTS, f"{line}\n{line}\n {line}\n\n\n\r\n\r\n{line} ten", "a b " * 9 + "c", "# $ | <x> é*\n#\n#",
             " ".join(map(str, range(100))), "a\n", "\na\na", "a\r\na\n"]
    docs = documents(spark, texts).withColumnRenamed("lang", "quality")
    model = q.fit_quality(docs.limit(0), spark.createDataFrame([], "doc_id bigint, quality int"))
    rows = q.assess_quality(docs, model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        got = row["quality"]
        assert tuple(got[c] for c in q._COUNTS) == plain_counts(row["text"])
        assert got["base_failed"] == (got["n_words"] < 20 or 100 * got["n_repeat_words"] > 30 * got["n_words"])
        assert not (got["kept"] and got["base_failed"])


def test_held_out_verdicts(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    model = q.fit_quality(docs, labels.where("doc_id % 4 > 0"))
    held = q.assess_quality(docs.join(labels.withColumnRenamed("quality", "label").where("doc_id % 4 = 0"), "doc_id"),
                            model).select("label", "quality.kept").toPandas()
    good, bad = held[held.label == 1], held[held.label == 0]
    assert good.kept.mean() > 0.95
    assert bad.kept.mean() < 0.2
