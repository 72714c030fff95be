"""The classifier finds held-out toxic rows, tolerates gapped insults, and spares clean texts."""

import os

from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents
from trafficscope.llm import toxicity as t
from trafficscope.llm.queries import hash_fold
from trafficscope.plans.tables import read_table


def test_held_out_rows(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    model = t.fit_toxicity(docs, labels.where(hash_fold(F.col("doc_id")) != 0))
    held = docs.join(labels.where(hash_fold(F.col("doc_id")) == 0), "doc_id")
    rows = t.score_toxicity(held, model).select("toxic", "toxicity").toPandas()
    toxic, clean = rows[rows.toxic == 1].toxicity, rows[rows.toxic == 0].toxicity
    assert (toxic >= 0.5).mean() > 0.8
    assert (clean >= 0.5).mean() < 0.01

    # Made-up insults with inserted letters and gaps.
    texts = ["you i-diot and wor*thless lo_ser", "stuupid cllown", "a pleasant afternoon by the lake", *ODD_TEXTS]
    scores = [r[0] for r in t.score_toxicity(documents(spark, texts), model).orderBy("doc_id")
              .select("toxicity").collect()]
    assert min(scores[:2]) >= 0.5 > max(scores[2:]) and min(scores) >= 0


def test_no_labels_and_clashing_columns(spark):
    docs = documents(spark, ODD_TEXTS).withColumnRenamed("lang", "toxicity").withColumnRenamed("source", "label")
    model = t.fit_toxicity(docs, spark.createDataFrame([(1, None), (None, 1)], "doc_id bigint, toxic int"))
    scored = t.score_toxicity(docs, model)
    assert scored.columns == docs.columns
    assert scored.select("toxicity").distinct().count() == 1
    assert t.score_toxicity(docs.limit(0), model).count() == 0
