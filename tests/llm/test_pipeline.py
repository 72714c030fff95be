"""Every stage keeps whole rows of what it was given, and the last encodes them."""

import os

import corpus_pipeline as c
from trafficscope.plans.tables import read_table


def test_stages(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    docs = read_table(spark, base, "documents")
    for _, stage in c.STAGES[:-1]:
        kept = stage(spark, docs, base)
        assert kept.columns == docs.columns
        ids = [r[0] for r in kept.select("doc_id").collect()]
        assert len(ids) == len(set(ids)) and {r[0] for r in docs.select("doc_id").collect()} >= set(ids)
        assert len(ids) > 0.5 * docs.count()
    assert c.run(spark, base).columns == ["doc_id", "ids"]
