"""Ranks all documents for each of a set of searches by the terms they share.

Terms are runs of letters, digits and characters beyond ASCII, with A-Z in
lower case.  A document scores, for every term of the search, the term's
weight (rare terms weigh more) times a share that grows with the term's
occurrences and falls with the document's length, all in whole numbers.

Documents are first reduced to the occurrences of searched terms, a small
table.  Each task then indexes its own documents and scores them a term at a
time, the rarest first.  A document gets an accumulator at its first term;
once the terms that are left can't lift a new document to the k-th best
partial score, no more accumulators are made, and the remaining common terms
are looked up for the survivors alone.  So the best of each task are exact,
and the best of all are among them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficscope.llm.storage import written
from trafficscope.llm.words import slices, text_bytes, word_hashes, word_spans

#: Searches are answered in blocks of about this many characters, the most that is broadcast at once.
BLOCK_CHARS = 8 << 20
#: Occurrences that a task indexes at once.
INDEXED = 4 << 20

_GAPS = np.ones(256, bool)
_GAPS[[*b"0123456789", *b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", *b"abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]] = False


def terms_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every term of the column, in order, and its row."""
    data, offsets = text_bytes(texts)
    starts, ends, rows = word_spans(data, offsets, _GAPS)
    return word_hashes(data, starts, ends, fold_case=True), rows


def count_terms(docs: DataFrame, vocabulary: np.ndarray, doc_id: str, text: str) -> DataFrame:
    """Each document's number of terms, and which of the sorted `vocabulary` it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("length: bigint, terms: array<int>, times: array<bigint>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for texts in batches:
            parts = [_count(texts[first:end], known) for first, end in slices(texts)]
            yield pa.concat_arrays(parts) if parts else _count(texts, known)

    return docs.select(F.col(doc_id).alias("doc"), count(F.col(text)).alias("found")).select("doc", "found.*")


def _count(texts: pa.Array, known: np.ndarray) -> pa.StructArray:
    hashes, rows = terms_of(texts)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    searched = known[at] == hashes
    cells, times = np.unique(rows[searched] * len(known) + at[searched], return_counts=True)
    offsets = pa.array(np.searchsorted(cells, np.arange(len(texts) + 1) * len(known)), pa.int32())
    return pa.StructArray.from_arrays(
        [pa.array(np.bincount(rows, minlength=len(texts)).astype(np.int64)),
         pa.ListArray.from_arrays(offsets, pa.array((cells % len(known)).astype(np.int32))),
         pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int64)))], ["length", "terms", "times"])


class Index:
    """Some documents by term: which hold it, and what it adds to their scores before weighting."""

    def __init__(self, docs: np.ndarray, lengths: np.ndarray, owners: np.ndarray, terms: np.ndarray, times: np.ndarray,
                 n_docs: int, n_terms: int, vocabulary: int):
        damping = 75 + 25 * lengths * n_docs // max(n_terms, 1)
        shares = 1_000_000_000 * times // (1000 * times + 12 * damping[owners])
        order = np.argsort(terms, kind="stable")
        self.docs, self.owners, self.shares = docs, owners[order], shares[order]
        self.starts = np.searchsorted(terms[order], np.arange(vocabulary + 1))

    def best(self, terms: list[int], weights: list[int], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the `k` best documents that score `least` or more (ties by id).

        `weights` are those of `terms` times their repeats in the search; the
        rarest terms come first.
        """
        lists = [slice(self.starts[t], self.starts[t + 1]) for t in terms]
        most = [w * int(self.shares[s].max(initial=0)) for w, s in zip(weights, lists)]
        left = [sum(most[i:]) for i in range(len(most) + 1)]
        scores, done = np.zeros(len(self.docs), np.int64), 0
        while done < len(terms) and left[done] >= max(least, 1):
            scores[self.owners[lists[done]]] += weights[done] * self.shares[lists[done]]
            done += 1
            if len(scores) >= k:
                least = max(least, int(np.partition(scores, -k)[-k]))
        found = np.flatnonzero(scores)
        scores = scores[found]
        for weight, postings in zip(weights[done:], lists[done:]):
            owners = self.owners[postings]
            if len(owners):
                at = np.minimum(np.searchsorted(owners, found), len(owners) - 1)
                scores += np.where(owners[at] == found, weight * self.shares[postings.start + at], 0)
        good = scores >= max(least, 1)
        found, scores = self.docs[found[good]], scores[good]
        order = np.lexsort((found, -scores))[:k]
        return found[order], scores[order]


def search_documents(docs: DataFrame, searches: DataFrame, k: int = 20, doc_id: str = "doc_id", text: str = "text",
                     search_id: str = "item_id", search_text: str = "text") -> DataFrame:
    """The `k` best documents of each search: its id, `rank` (from 1), `doc_id` and `score` (above 0).

    Equal scores rank by ascending id (ids are whole numbers; a null id counts
    as no document's).  All documents take part, whatever their length; null
    and empty texts have no terms, and a search without terms finds nothing.
    Searches with equal id and text are one; different texts under one id are
    ranked apart.  Other columns are ignored.  Searches are broadcast in
    blocks of `BLOCK_CHARS` characters, each answered and written before the
    next one is read, so their number is free.
    """
    asked = searches.select(F.col(search_id).alias("search"), F.coalesce(F.col(search_text), F.lit("")).alias("asked"))
    asked, answers, block, size = asked.distinct(), [], [], 0
    for row in asked.toLocalIterator():
        block.append(row)
        size += len(row["asked"])
        if size >= BLOCK_CHARS:
            answers.append(written(_answer(docs, block, k, doc_id, text)))
            block, size = [], 0
    if block or not answers:
        answers.append(_answer(docs, block, k, doc_id, text))
    found = answers[0]
    for more in answers[1:]:
        found = found.unionByName(more)
    kind = searches.schema[search_id].dataType
    return found.select(F.col("search").cast(kind).alias(search_id), "rank", "doc_id", "score")


def _answer(docs: DataFrame, block: list, k: int, doc_id: str, text: str) -> DataFrame:
    """Ranks all documents for the searches of one block, which are numbered by place."""
    spark = docs.sparkSession
    hashes, rows = terms_of(pa.array([row["asked"] for row in block], pa.string()))
    vocabulary = np.unique(hashes) if len(hashes) else np.zeros(1, np.uint64)
    counted = written(count_terms(docs.where(F.col(doc_id).isNotNull()), vocabulary, doc_id, text))
    n_docs, n_terms = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holders = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in holders.items()}
    plans, bounds = [], np.searchsorted(rows, np.arange(len(block) + 1))
    for first, end in zip(bounds[:-1], bounds[1:]):
        terms, repeats = np.unique(np.searchsorted(vocabulary, hashes[first:end]), return_counts=True)
        known = sorted((holders[t], t, weight[t] * n) for t, n in zip(terms.tolist(), repeats.tolist()) if t in holders)
        plans.append(([t for _, t, _ in known], [w for _, _, w in known]))
    shared = spark.sparkContext.broadcast(plans)
    n_vocabulary = len(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least, held, size = [0] * len(shared.value), [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column("terms").flatten())
            if size >= INDEXED:
                yield from rank(held, least)
                held, size = [], 0
        if held:
            yield from rank(held, least)

    def rank(held: list[pa.RecordBatch], least: list[int]) -> Iterator[pa.RecordBatch]:
        part = pa.Table.from_batches(held).combine_chunks()
        terms = part["terms"].combine_chunks()
        owners = np.repeat(np.arange(len(part)), np.diff(terms.offsets.to_numpy()))
        index = Index(part["doc"].to_numpy(), part["length"].to_numpy(), owners, terms.flatten().to_numpy(),
                      part["times"].combine_chunks().flatten().to_numpy(), n_docs, n_terms, n_vocabulary)
        for place, (searched, weights) in enumerate(shared.value):
            found, scores = index.best(searched, weights, k, least[place])
            if len(found) == k:
                least[place] = int(scores[-1])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), place)), pa.array(found), pa.array(scores)],
                                             ["place", "doc_id", "score"])

    best = counted.select(F.col("doc").cast("bigint").alias("doc"), "length", "terms", "times") \
        .mapInArrow(run, "place bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("place").orderBy(F.desc("score"), "doc_id")
    names = spark.createDataFrame([(place, None if row["search"] is None else str(row["search"]))
                                   for place, row in enumerate(block)], "place bigint, search string")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(F.broadcast(names), "place").select("search", "rank", "doc_id", "score"))
