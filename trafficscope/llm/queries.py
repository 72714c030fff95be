"""The corpus operators applied to a folder of tables, with digests of their results.

Digests let two runs, or two implementations, be compared without storing
the texts again: spans as `kind:start:end` in code points, token ids and
texts as SHA-256.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficscope.llm import bpe, decontaminate, jaccard_join, quality, secret_scan, toxicity
from trafficscope.llm.lexical_search import search_documents
from trafficscope.llm.personal_data import KINDS, find_personal_data, fit_spans
from trafficscope.llm.repeated_bytes import give_to_documents, shorten_texts
from trafficscope.llm.token_counts import count_tokens
from trafficscope.operators.staging import stage
from trafficscope.plans.tables import read_table

BYTE_BPE_FILE = "byte_bpe_50k.json"

#: Texts with more tokens than this don't fit the context of the model that they are for.
CONTEXT_TOKENS = 1024


def hash_fold(doc_id: Column) -> Column:
    """One of five folds of the documents, by a checksum of the id's decimal text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def spans_text(spans: Column) -> Column:
    """`kind:start:end` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def base_digest(spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    """Number of spans of each kind, and the SHA-256 of their text."""
    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return [*map(count, kinds), F.sha2(spans_text(F.filter(spans, lambda s: s["kind"].isin(*kinds))), 256).alias("base_sha256")]


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in every document, as counts, a digest of the common kinds, and all spans."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = secret_scan.scan_secrets(docs)
    return found.select("doc_id", *base_digest(F.col("secrets"), ("assign", "access", "hex")),
                        spans_text(F.col("secrets")).alias("spans"))


def bpe_round_trip(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests.

    `tokenizer_dir` holds the vocabulary file; the environment variable
    TOKENIZER_DIR names it by default.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], BYTE_BPE_FILE)
    vocabulary = bpe.load_vocabulary(spark, path)
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    decoded = bpe.decode_bpe(bpe.encode_bpe(docs, vocabulary), vocabulary)
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it is too long for the context.

    `tokenizer_dir` is that of `bpe_round_trip`.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], BYTE_BPE_FILE)
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, bpe.load_vocabulary(spark, path))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty documents that share most with each benchmark item, by weighted terms."""
    return search_documents(read_table(spark, base_dir, "documents").select("doc_id", "text"),
                            read_table(spark, base_dir, "benchmark"))


def quality_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule counts and the keep decision of every document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, read_table(spark, base_dir, "labels"))
    return quality.assess_quality(docs, model).select(
        "doc_id", *(f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                             "base_failed", "kept", "good")))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each document is toxic; one fold's labels are held out of the fit."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = hash_fold(F.col("doc_id")) == 0
    model = toxicity.fit_toxicity(docs, read_table(spark, base_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per document and benchmark item that it contains, with the matching runs of words."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_leaks(docs, read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's class of similar documents, named by its smallest id, and its number of links.

    `n_links` counts the different texts that are similar to the document's
    own; `n_copies` the documents with the same set of word 5-grams.
    """
    docs = jaccard_join.join_similar(read_table(spark, base_dir, "documents").select("doc_id", "text")).drop("text")
    docs = stage(docs)
    classes = docs.groupBy("_class").agg(F.min("doc_id").alias("class_id"))
    copies = docs.groupBy("_set").agg(F.count("*").alias("n_copies"))
    return docs.join(classes, "_class", "left").join(copies, "_set", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.col("_links").alias("n_links"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies")).withColumn("n_links", F.coalesce("n_links", F.lit(0)))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document, as counts, a digest of the strict patterns' spans, and all spans."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    spans = F.col("personal_data")
    found = find_personal_data(docs, fit_spans(docs))
    return found.select("doc_id", *base_digest(F.filter(spans, lambda s: s["certain"]), KINDS),
                        spans_text(spans).alias("spans"))


def repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats long strings of earlier ones, and a digest of what is left."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    # The digest is taken once per distinct text, so texts don't travel back to their documents.
    shortened = shorten_texts(docs).withColumn("kept", F.sha2("kept", 256))
    found = give_to_documents(docs, shortened, nothing=F.sha2(F.lit(b""), 256))
    return found.select("doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans",
                        F.col("repeats.kept").alias("kept_sha256"))
