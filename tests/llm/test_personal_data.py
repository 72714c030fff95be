"""Certain spans equal those of plain regular expressions; the trees add similar ones."""

import re
import time

from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents
from trafficscope.llm import personal_data as p


def passes_luhn(digits):
    doubled = [int(d) * 2 if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text):
    text = text or ""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(x) <= 255 for x in m[0].split("."))]
    found += [("card", m) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
              if 14 <= len(digits(m)) <= 19 and passes_luhn(digits(m))]
    found += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m)) <= 15]
    return sorted((m.start(), p.KINDS.index(k), m.end()) for k, m in found)


# All names, numbers and addresses are made up for the test.
TEXTS = [*(t for t in ODD_TEXTS if t is None or len(t) < 60_000),
         "日本 𝔘 mail ann@example.com, a@b.c._x@y.z %@x.y a@@b.c a@b a@b. x.@y-.-",
         "1.2.3.4.5.6.7.8 999.1.1.1 256.1.1.1 001.002.003.0255 1.2.3 300.1.2.3.4", "4111 1111-1111 1111 and 4111111111111112",
         "0 0-0 00000000000000 12  34", "+1 (509) 555-6973 gone +123456789 +1234567890123456 ++1 2 3 4 5 6 7 8 9 0. +44 20 7946 0958)",
         "1 " * 3000, "1.2.3.4 " * 400, "a." * 9000 + "@x.y", "+1(" * 500]


def test_certain_spans(spark):
    docs = documents(spark, TEXTS).withColumnRenamed("lang", "personal_data").withColumnRenamed("source", "span")
    found = p.find_personal_data(docs, None)
    assert found.columns == [c for c in docs.columns]
    rows = found.collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert [(s["start"], s["rank"], s["end"]) for s in row["personal_data"]] == plain_spans(row["text"])
    assert p.fit_spans(docs.limit(0)) is None


def test_trees_add_spans_of_the_same_format(spark):
    certain = [f"call me +1 ({200 + i}) 555-{1000 + 7 * i} today" for i in range(200)]
    wrong = [f"order total {10**8 + 12345 * i} items" for i in range(200)]
    docs = documents(spark, [*certain, *wrong])
    model = p.fit_spans(docs)
    new = documents(spark, ["call me 1 (212) 555-7890 soon", "order total 123456789 items", None])
    rows = p.find_personal_data(new, model).orderBy("doc_id").select(F.col("personal_data.kind")).collect()
    assert [r[0] for r in rows] == [["phone"], [], []]


def test_common_loose_formats_are_found(spark):
    # All names and numbers are made up for the test.
    strict = [f"call me +1 ({200 + i}) 555-{1000 + 7 * i} or mail ann{i}@host{i}.org today" for i in range(200)]
    loose = [f"call me ({300 + i}) 555-{2000 + 7 * i} or mail bob{i} (at) host{i}.org today" for i in range(200)]
    wrong = [f"order total {10**8 + 12345 * i} items on 2024-03-{10 + i % 20} from shop{i}@home now" for i in range(200)]
    docs = documents(spark, [*strict, *loose, *wrong])
    rows = p.find_personal_data(docs, p.fit_spans(docs)).orderBy("doc_id").select("personal_data.kind").collect()
    assert [r[0] for r in rows] == [["phone", "email"]] * 400 + [[]] * 200
    clean = documents(spark, [*strict, *loose])
    rows = p.find_personal_data(clean, p.fit_spans(clean)).select("personal_data.kind").collect()
    assert [r[0] for r in rows] == [["phone", "email"]] * 400


def test_time_grows_with_the_text_and_not_its_square(spark):
    text = "10.0.0.1 ok\n" * 30_000
    docs = documents(spark, [text]).select("text")
    spans = F.filter("personal_data", lambda s: s["kind"] == "ip")
    begin = time.monotonic()
    count, last = p.find_personal_data(docs, None).select(F.size(spans), F.element_at(spans, -1)["end"]).first()
    assert (count, last) == (30_000, len(text) - 4)
    assert time.monotonic() - begin < 60


def test_the_trees_learn_from_every_example(spark, monkeypatch):
    seen = []

    class Watched(p.GBTClassifier):
        def fit(self, rows):
            seen.append(rows.agg(F.sum("spans")).first()[0])
            return super().fit(rows)

    monkeypatch.setattr(p, "GBTClassifier", Watched)
    # Made-up addresses: one is right, and is rewritten in four ways; one has no full host name.
    docs = spark.range(6_000).selectExpr("concat('ann', id, '@host.org and bob', id, '@host') AS text")
    p.fit_spans(docs)
    assert seen == [30_000]
