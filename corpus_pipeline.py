"""From raw documents to training tokens, one written table per stage.

Each stage takes (spark, docs, base_dir), decides about every document that
the stage before kept, and returns the documents it keeps; the last returns
their token ids.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficscope.llm import bpe, decontaminate, jaccard_join, secret_scan, toxicity
from trafficscope.llm.queries import BYTE_BPE_FILE
from trafficscope.plans.tables import read_table

TOXIC_FROM = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject; it is fitted on the labelled ones among them."""
    model = toxicity.fit_toxicity(docs, read_table(spark, base_dir, "labels"))
    scored = toxicity.score_toxicity(docs, model, output="_toxicity")
    return scored.where(F.col("_toxicity") < TOXIC_FROM).select(*docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of exact and near copies: the one with the smallest id."""
    return jaccard_join.keep_one_of_each(docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontaminate.find_leaks(docs, read_table(spark, base_dir, "benchmark"), output="_leaks")
    return found.where(F.size("_leaks") == 0).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with every credential in their texts replaced by a mark."""
    redacted = secret_scan.redact_secrets(docs)
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.char_length("text").cast("bigint"))
    return redacted


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document; TOKENIZER_DIR names the folder of the vocabulary."""
    vocabulary = bpe.load_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE_FILE))
    return bpe.encode_bpe(docs, vocabulary).select("doc_id", "ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_similar),
    ("decontamination", drop_leaked),
    ("secrets", redact_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the `documents` table, each written as Parquet to the shared checkpoint folder."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    docs = read_table(spark, base_dir, "documents")
    target = f"{folder.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
