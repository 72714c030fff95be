"""Joins documents whose sets of word 5-grams have a Jaccard similarity of 0.8 or more.

The join follows chosen paths: in every run each set samples about one of its
5-grams, with a hash that all sets share, and sets that sampled the same one
meet in a bucket; crowded buckets are split again on another sampled 5-gram.
The number of runs follows from the target recall.  Buckets only propose
groups, by short sketches; the similarity of the sets within a group is then
computed exactly.

Sketches tell little about very small sets.  Two of them that are similar
differ in one or two 5-grams, so they are also joined, exactly, by what is
left of each without these.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficscope.llm import words as w
from trafficscope.llm.components import connected_components
from trafficscope.operators.staging import stage

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Chance that a pair exactly as similar as `MIN_SIMILARITY` meets in some run.
TARGET_RECALL = 0.999
#: Sets in a bucket beyond which it is split again.
CROWDED = 200
#: Sets that one task compares with each other, or with as many others.
BLOCK_SETS = 2000

#: Largest union of two sets that are joined by their remainders; similar ones differ by two 5-grams at most.
SMALL = 14

_SKETCH = 64
# Sketches agree on about as many places as the sets are similar; these margins allow for their error.
_MAYBE, _CLOSE = 0.4, 0.75

#: A pair meets with probability 1 - 1/e at least in a run, and stays together in a split with its similarity.
RUNS = math.ceil(math.log(1 - TARGET_RECALL) / math.log(1 - (1 - math.exp(-1)) * MIN_SIMILARITY))
_SEEDS = w.mix(np.arange(1, RUNS + 1, dtype=np.uint64))


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted by text then hash, and the text of each.

    Words compare without case.  A text of fewer than five words has one
    shingle, all of it; one without words has none.
    """
    data, offsets = w.text_bytes(texts)
    starts, ends, doc = w.word_spans(data, offsets)
    words = w.word_hashes(data, starts, ends, fold_case=True)
    grams = w.ngram_hashes(words, SHINGLE_WORDS)
    at = np.flatnonzero(doc[:len(grams)] == doc[SHINGLE_WORDS - 1:]) if len(grams) else np.zeros(0, int)
    count = np.bincount(doc, minlength=len(texts))
    short = np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
    begin = np.searchsorted(doc, short)
    whole = np.array([w.ngram_hashes(words[b:b + n], n)[0] for b, n in zip(begin, count[short])], np.uint64)
    hashes, rows = np.concatenate([grams[at], whole]), np.concatenate([doc[at], short])
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], rows[new]


def _sketches(hashes: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """One byte for each of 64 hash ranges: the smallest hash in it, or the next range's."""
    place = rows * _SKETCH + (hashes >> np.uint64(58)).astype(np.int64)
    head = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]])) if len(place) else place
    out, empty = np.zeros(count * _SKETCH, np.uint8), np.ones(count * _SKETCH, bool)
    out[place[head]] = (w.mix(hashes[head]) & np.uint64(255)).astype(np.uint8)
    empty[place[head]] = False
    out, empty = out.reshape(count, _SKETCH), empty.reshape(count, _SKETCH)
    for _ in range(_SKETCH - 1):
        if not empty.any():
            break
        following, known = np.roll(out, -1, 1) + np.uint8(37), ~np.roll(empty, -1, 1)
        out, empty = np.where(empty & known, following, out), empty & ~known
    return out


def _remainders(ids: np.ndarray, hashes: np.ndarray) -> list[dict[str, int]]:
    """Keys of a small set: of all of it, and of it without any one or two of its hashes.

    Keys are sums, like the ids.  Only those that can show a similarity of
    0.8 are given; `size` counts the hashes that are left.
    """
    size = len(hashes)
    if not 4 <= size <= SMALL:
        return []
    parts = w.mix(hashes)
    one, two = np.triu_indices(size, 1)
    gone = [np.zeros(1, np.uint64), parts if size >= 5 else parts[:0], (parts[one] + parts[two])[:None if size >= 10 else 0]]
    return [{"key": key, "removed": removed, "size": size - removed}
            for removed, sums in enumerate(gone) for key in (ids[0] - sums).view(np.int64).tolist()]


def _described(texts: pa.Array) -> list[pa.Array]:
    """For each text: id and sketch of its set, the buckets it goes to with their finer split, and `_remainders`."""
    hashes, rows = shingle_sets(texts)
    count = len(texts)
    size = np.bincount(rows, minlength=count)
    filled = np.flatnonzero(size)
    head = np.searchsorted(rows, filled)
    ids = np.zeros((count, 2), np.uint64)
    if len(filled):
        ids[filled, 0] = np.add.reduceat(w.mix(hashes), head)
        ids[filled, 1] = np.add.reduceat(w.mix(hashes ^ _SEEDS[0]), head)
    limit = (2.0**64 / (MIN_SIMILARITY * np.maximum(size, 1.25))).clip(max=2.0**64 - 2049).astype(np.uint64)[rows]
    bucket, finer, owner = [], [], []
    for seed in _SEEDS if len(filled) else []:
        drawn = w.mix(hashes ^ seed)
        taken = np.flatnonzero(drawn <= limit)
        least = np.zeros(count, np.uint64)
        least[filled] = np.minimum.reduceat(w.mix(drawn), head)
        bucket.append(w.mix(drawn[taken] + seed))
        finer.append(least[rows[taken]])
        owner.append(rows[taken])
    empty = [np.zeros(0, np.uint64)]
    owner = np.concatenate(owner or [np.zeros(0, int)])
    order = np.argsort(owner, kind="stable")
    paths = pa.StructArray.from_arrays([pa.array(np.concatenate(x or empty)[order].view(np.int64))
                                        for x in (bucket, finer)], ["bucket", "finer"])
    offsets = np.searchsorted(owner[order], np.arange(count + 1)).astype(np.int32)
    named = [ids[i].tobytes() if size[i] else None for i in range(count)]
    begin = np.searchsorted(rows, np.arange(count))
    small = [_remainders(i, hashes[b:b + n]) for i, b, n in zip(ids, begin, size)]
    return [pa.array(named, pa.binary()),
            pa.array([s.tobytes() for s in _sketches(hashes, rows, count)], pa.binary()),
            pa.ListArray.from_arrays(pa.array(offsets), paths),
            pa.array(small, pa.list_(pa.struct([("key", pa.int64()), ("removed", pa.int32()), ("size", pa.int32())])))]


_DESCRIBED = ("struct<set_id: binary, sketch: binary, paths: array<struct<bucket: bigint, finer: bigint>>, "
              "small: array<struct<key: bigint, removed: int, size: int>>>")


def _describe(texts: pa.Array) -> pa.Array:
    parts = [_described(texts.slice(a, b - a)) for a, b in w.slices(texts)] or [_described(texts)]
    return pa.StructArray.from_arrays([pa.concat_arrays(p) for p in zip(*parts)], ["set_id", "sketch", "paths", "small"])


def _shingles(texts: pa.Array) -> pa.Array:
    values, offsets = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for a, b in w.slices(texts):
        hashes, rows = shingle_sets(texts.slice(a, b - a))
        values.append(hashes)
        offsets.append(offsets[-1][-1] + np.searchsorted(rows, np.arange(1, b - a + 1)))
    return pa.ListArray.from_arrays(pa.array(np.concatenate(offsets).astype(np.int32)),
                                    pa.array(np.concatenate(values).view(np.int64)))


def _runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Stretches of rows that are equal in their first `keys` columns, within each batch."""
    for batch in batches:
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(keys)]
        change = np.zeros(max(batch.num_rows - 1, 0), bool)
        for c in columns:
            change |= c[1:] != c[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows] if batch.num_rows else []
        for a, b in zip(cuts, cuts[1:]):
            yield tuple(c[a] for c in columns), batch.slice(a, b - a)


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """All rows that are equal in their first `keys` columns, from sorted batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for key, part in _runs(batches, keys):
        if held and key != last:
            yield pa.Table.from_batches(held)
            held = []
        held.append(part)
        last = key
    if held:
        yield pa.Table.from_batches(held)


def _propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges that join the sets of a bucket whose sketches may resemble each other, about one for each set.

    A set leads unless it is close to one that leads already; the others are
    compared with leading sets only, and only those are held, so a bucket of
    near copies needs little memory and time.
    """
    current, leads, trees = None, [], []

    def root(tree: int) -> int:
        while trees[tree] != tree:
            tree = trees[tree]
        return tree

    for key, part in _runs(batches, 1):
        if key != current:
            current, leads, trees = key, [], []
        ids = part.column(1).to_pylist()
        sketches = np.frombuffer(b"".join(part.column(2).to_pylist()), np.uint8).reshape(-1, _SKETCH)
        left, found, met = np.arange(len(ids)), [], 0
        # The leading set that each set is joined to.
        joined = np.full(len(ids), -1)
        while len(left):
            if met == len(leads):
                leads.append((ids[left[0]], sketches[left[0]]))
                trees.append(met if joined[left[0]] < 0 else root(joined[left[0]]))
                left = left[1:]
            lead, sketch = leads[met]
            same = (sketches[left] == sketch).mean(1)
            alike = left[same >= _MAYBE]
            new = alike[joined[alike] < 0]
            found += [(lead, ids[k]) for k in new]
            for other in np.unique(joined[alike[joined[alike] >= 0]]).tolist():
                if root(other) != root(met):
                    found.append((lead, leads[other][0]))
                    trees[root(other)] = root(met)
            joined[new] = met
            left = left[same < _CLOSE]
            met += 1
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in zip(*found)], ["a", "b"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact similarities within a group, or between two of its blocks: links per set and one edge to each tree."""
    for table in _groups(batches, 3):
        one, two = (table.column(k)[0].as_py() for k in (1, 2))
        side, ids = table.column(3).to_numpy(), table.column(4).to_pylist()
        sets = table.column(5).combine_chunks()
        sets = sets if isinstance(sets, pa.Array) else pa.concat_arrays(sets.chunks)
        values = sets.flatten().to_numpy()
        size = np.diff(sets.offsets.to_numpy())
        owner = np.repeat(np.arange(len(ids)), size)
        # Shingles of one set only can't be shared.
        _, column, times = np.unique(values, return_inverse=True, return_counts=True)
        shared = times[column] > 1
        _, column = np.unique(column[shared], return_inverse=True)
        owner = owner[shared]
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        left = np.flatnonzero(side == one)
        right = left if one == two else np.flatnonzero(side == two)
        place = np.zeros(len(ids), int)
        place[left] = np.arange(len(left))
        place[right] = np.arange(len(right))
        common = np.zeros((len(left), len(right)), np.float32)
        for begin in range(0, int(column[-1]) + 1 if len(column) else 0, 1024):
            part = slice(*np.searchsorted(column, (begin, begin + 1024)))
            blocks = []
            for members, number in ((left, one), (right, two)):
                cells = np.zeros((len(members), 1024), np.float32)
                mine = side[owner[part]] == number
                cells[place[owner[part][mine]], column[part][mine] - begin] = 1
                blocks.append(cells)
            common += blocks[0] @ blocks[1].T
        near = common >= MIN_SIMILARITY * (size[left][:, None] + size[right][None] - common) - 1e-3
        if one == two:
            np.fill_diagonal(near, False)
        links = np.zeros(len(ids), np.int64)
        links[left] += near.sum(1)
        if one != two:
            links[right] += near.sum(0)
        # A spanning forest holds each tree of links with one edge per set.
        above = np.full(len(ids), -1)
        for start in left:
            if above[start] < 0 and links[start]:
                above[start], front = start, [start]
                while front:
                    at = front.pop()
                    row, others = (near[place[at]], right) if side[at] == one else (near[:, place[at]], left)
                    new = others[row]
                    new = new[above[new] < 0]
                    above[new] = start
                    front += new.tolist()
        kept = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays([pa.array([ids[k] for k in kept], pa.binary()),
                                          pa.array([ids[above[k]] for k in kept], pa.binary()),
                                          pa.array(links[kept])], ["a", "b", "links"])


def _small_links(sets: DataFrame) -> DataFrame:
    """Edges that connect all similar sets whose union has at most `SMALL` hashes; each edge is a similar pair.

    Sets with an equal remainder of n hashes are joined to one of them: to
    the set that is this remainder (n of n + 1 is enough from 4 on, n of n + 2
    from 8 on), or, from 8 on, to another that lacks one hash.
    """
    keys = sets.select("set_id", F.explode("small").alias("s")).select("set_id", "s.*")
    leads = (keys.groupBy("key").agg(F.min(F.struct("removed", "set_id")).alias("lead"), F.count("*").alias("sets"))
             .where("sets > 1 and lead.removed < 2"))
    similar = (F.col("lead.removed") == 0) | (F.col("removed") == 1) & (F.col("size") >= 8)
    return (keys.join(leads, "key").where(similar & (F.col("set_id") != F.col("lead.set_id")))
            .select(F.col("lead.set_id").alias("a"), F.col("set_id").alias("b")))


def _similar_sets(sets: DataFrame, texts: DataFrame) -> DataFrame:
    """(set_id, root, links) of every set that is similar to another one.

    `sets` describes each set (set_id, text_id, sketch, paths, small); `texts` holds
    the text of each text_id, repeated ones included.
    """
    sets = sets.dropDuplicates(["set_id"])
    paths = sets.select("set_id", "sketch", F.explode("paths").alias("p")).select("p.*", "set_id", "sketch")
    crowd = paths.groupBy("bucket").count().where("count > 1")
    met = paths.join(crowd, "bucket").select(
        F.when(F.col("count") > CROWDED, F.xxhash64("bucket", "finer")).otherwise(F.col("bucket")).alias("bucket"),
        "set_id", "sketch")
    groups = connected_components(met.repartition("bucket").sortWithinPartitions("bucket", "set_id")
                                  .mapInArrow(_propose, "a binary, b binary").unionByName(_small_links(sets)))

    # A group beyond a block is cut into blocks by a hash, and each pair of blocks is compared by itself.
    blocks = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    members = (groups.withColumnRenamed("node", "set_id").join(blocks, "root")
               .join(sets.select("set_id", "text_id"), "set_id")
               .select("text_id", F.struct("set_id", "root", "blocks").alias("member")))
    one_each = (texts.join(members, "text_id").groupBy("text_id")
                .agg(F.first("member").alias("member"), F.first("text").alias("text"))
                .select("member.*", F.arrow_udf(_shingles, "array<bigint>")(F.col("text")).alias("shingles"))
                .withColumn("side", F.pmod(F.hash("set_id"), F.col("blocks"))))
    pairs = one_each.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "root", F.least("side", "other").alias("one"), F.greatest("side", "other").alias("two"), "side", "set_id",
        "shingles")
    compared = stage(pairs.repartition("root", "one", "two").sortWithinPartitions("root", "one", "two")
                     .mapInArrow(_compare, "a binary, b binary, links bigint"))
    links = compared.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    return connected_components(compared).join(links, "node").withColumnRenamed("node", "set_id")


def _numbered(docs: DataFrame) -> DataFrame:
    """`docs` with columns c0, c1 and so on, so that no other name can clash with them."""
    return docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))


def join_similar(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with `_set` (its set of 5-grams), `_class` (its group of similar sets) and `_links`.

    Documents with equal sets share `_set`; `_links` counts the other sets
    that are similar to it; `_class` joins all sets that links connect.
    Null, empty and blank texts have a null `_set` and `_class` and no links.
    Every row stays, repeated rows included; columns of `docs` with one of
    the three names are replaced.
    """
    given = docs.drop("_set", "_class", "_links")
    texts = F.col(f"c{given.columns.index(text)}")
    rows = _numbered(given).withColumn("text_id", F.unhex(F.md5(texts.cast("binary"))))
    described = stage(rows.select("text_id", F.arrow_udf(_describe, _DESCRIBED)(texts).alias("d"))
                      .select("text_id", "d.*").where("set_id is not null"))
    found = _similar_sets(described, rows.select("text_id", texts.alias("text")))
    names = (described.select("text_id", "set_id").distinct().join(found, "set_id", "left")
             .select("text_id", "set_id", F.coalesce("root", "set_id"), F.coalesce("links", F.lit(0))))
    return rows.join(names, "text_id", "left").drop("text_id").toDF(*given.columns, "_set", "_class", "_links")


def keep_one_of_each(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The rows of `docs` without near copies: of each class the smallest id stays, a null id goes last.

    Blank texts have no class and all stay.
    """
    rows = _numbered(docs)
    text, doc_id = (f"c{docs.columns.index(c)}" for c in (text, doc_id))
    classed = join_similar(rows, text).withColumn(
        "_alone", F.when(F.col("_class").isNull(), F.monotonically_increasing_id()))
    first = Window.partitionBy("_class", "_alone").orderBy(F.col(doc_id).asc_nulls_last())
    return (classed.withColumn("_rank", F.row_number().over(first)).where("_rank = 1")
            .select(*rows.columns).toDF(*docs.columns))
