"""Removes long byte strings that an earlier document already holds.

Equal strings must first meet: every string of `MATCH` bytes is assigned to
the smallest hash among the shorter strings inside it, so equal ones go to
the same task, wherever they stand.  Only stretches whose hash occurs in two
texts travel.  A task builds the Burrows-Wheeler transform of each shard of
its stretches and merges the transforms by refining their interleaving: each
round sorts all suffixes by one more byte, using nothing but the transforms.
After `MATCH` rounds the blocks that never split are the repeated strings.

At the edges of a passage that many texts share, as many different stretches
have one hash.  Such a crowd is not merged in one task: its stretches are
sorted by their content, which settles all copies but the first, and the
strings of what is left by theirs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficscope.llm import words as w
from trafficscope.llm.storage import written, written_by_key

#: Bytes of a string that is removed when an earlier document holds it.
MATCH = 50

_ANCHOR = 24
_STARTS = 64
_TASK_BYTES = 1 << 20
#: Text that is cut at once, little enough for all its hashes to stay in a processor's cache.
_SLICE_BYTES = 1 << 17
#: Pieces with one anchor that a task merges at most.
_CROWD = 1 << 10
_SHARDS = 4
_BASE = int(w._BASE)
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
_NO_ID = (1 << 63) - 1

_PIECES = "text_id: binary, anchor: bigint, piece: bigint, first: bigint, bytes: binary, crowded: boolean"
_MASKS = "text_id binary, piece bigint, mask bigint"


def _hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` bytes from each position on, put together from runs of 1, 2, 4, ... bytes."""
    power = lambda n: np.uint64(pow(_BASE, n, 1 << 64))
    run, length, done = w._BYTE_CODES[data], 1, 0
    found = np.zeros(len(data) - size + 1, np.uint64)
    while True:
        if size & length:
            found += power(done) * run[done:done + len(found)]
            done += length
        if done == size:
            return w.mix(found)
        run = run[:-length] + power(length) * run[length:]
        length *= 2


def _string_hashes(held: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every `MATCH`-byte string of each row, with its row and its place in it."""
    data, offsets = w.text_bytes(held)
    count = np.maximum(np.diff(offsets) - MATCH + 1, 0)
    if not count.sum():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    row = np.repeat(np.arange(len(held)), count)
    place = np.arange(len(row)) - (np.cumsum(count) - count)[row]
    return _hashes(data, MATCH)[offsets[row] + place], row, place


def _may_share(held: pa.Array) -> np.ndarray:
    """The rows with a string whose hash occurs more than once; no other row can hold a repeated string."""
    string, row, _ = _string_hashes(held)
    order = np.argsort(string)
    same = string[order[1:]] == string[order[:-1]]
    return np.unique(row[np.concatenate([order[1:][same], order[:-1][same]])])


def pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of `MATCH`-byte strings with one anchor: row, first start, number of starts, anchor, hash of the bytes.

    A stretch of n starts covers n + `MATCH` - 1 bytes.
    """
    none = np.zeros(0, np.int64)
    if len(data) < MATCH:
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    least = _hashes(data, _ANCHOR)
    for step in (1, 2, 4, 8):
        least = np.minimum(least[:-step], least[step:])
    reach = MATCH - _ANCHOR + 1 - 16
    least = np.minimum(least[:-reach], least[reach:])
    size = np.diff(offsets)
    row = np.repeat(np.arange(len(size)), np.maximum(size - MATCH + 1, 0))
    begin = np.arange(len(row)) - np.searchsorted(row, np.arange(len(size)))[row] + offsets[row]
    anchor = least[begin]
    head = np.ones(len(row), bool)
    head[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
    head = np.flatnonzero(head)
    # Long stretches are cut; where does not matter.
    count = np.diff(np.append(head, len(row)))
    parts = -(-count // _STARTS)
    inner = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    head = np.repeat(head, parts) + inner * _STARTS
    count = np.minimum(np.repeat(count, parts) - inner * _STARTS, _STARTS)
    start = begin[head]
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(w._BYTE_CODES[data] * w.powers(len(data)),
                                                                dtype=np.uint64)])
    back = np.full(len(data) + 1, _INVERSE)
    back[0] = 1
    back = np.multiply.accumulate(back)
    content = w.mix((running[start + count + MATCH - 1] - running[start]) * back[start]) + count.astype(np.uint64)
    return row[head], start, count, anchor[head], content


def _shard_transform(symbols: np.ndarray, ends: np.ndarray, string: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order and Burrows-Wheeler transform of strings that each end in a 0.

    `symbols` are bytes plus one; `ends` and `string` give the place of the
    closing 0 and the number of the string at each position.
    """
    count = len(symbols)
    at = np.arange(count)
    key = np.zeros(count, np.int64)
    for k in range(7):
        inside = at + k <= ends
        key = key << 9 | np.where(inside, symbols[np.minimum(at + k, count - 1)], 0)
    depth = 7
    while True:
        order = np.argsort(key)
        rank = np.empty(count, np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], key[order][1:] != key[order][:-1]]))
        if rank[order[-1]] == count - 1:
            break
        # Past the closing 0 the strings' numbers decide.
        key = rank << 32 | np.where(at + depth <= ends, rank[np.minimum(at + depth, count - 1)], string)
        depth *= 2
    before = np.where(at > 0, symbols[at - 1], 0)
    return order, before[order]


def merge_transforms(transforms: list[np.ndarray], rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of all transforms in order of their first `rounds` symbols, and where a new prefix begins.

    Suffixes are numbered through the transforms in their order.  Each round
    moves every suffix to the one that starts a symbol earlier: a stable sort
    by the transforms' symbols refines the interleaving by one symbol, and a
    block splits where the symbol or the former block changes.
    """
    symbols = np.concatenate(transforms)
    earlier, closing, begin = np.zeros(len(symbols), np.int32), [], 0
    for transform in transforms:
        # The stable order of a transform's symbols leads from each suffix to the one before it.
        order = np.argsort(transform, kind="stable")
        ends = int((transform == 0).sum())
        earlier[begin + order[ends:]] = np.arange(begin + ends, begin + len(transform))
        closing.append(np.arange(begin, begin + ends, dtype=np.int32))
        begin += len(transform)
    closing = np.concatenate(closing)
    ends, place = len(closing), np.arange(len(symbols), dtype=np.int32)
    block = np.zeros(len(symbols), np.int32)
    new = np.ones(len(symbols), bool)
    for _ in range(rounds):
        symbol = symbols[place]
        order = np.argsort(symbol, kind="stable")[ends:]
        symbol, former = symbol[order], block[order]
        place = np.concatenate([closing, earlier[place[order]]])
        new[ends + 1:] = (symbol[1:] != symbol[:-1]) | (former[1:] != former[:-1])
        block = np.cumsum(new, dtype=np.int32)
    return place, new


def first_owners(strings: list[bytes], owners: np.ndarray) -> list[np.ndarray]:
    """For each string and start, the smallest owner of an equal `MATCH`-byte string."""
    size = np.array([len(s) + 1 for s in strings])
    offsets = np.concatenate([[0], np.cumsum(size)])
    string = np.repeat(np.arange(len(strings)), size)
    ends = offsets[1:][string] - 1
    # Bytes of UTF-8 stay below 0xF5, so one more fits.
    symbols = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.int16) + 1
    symbols[offsets[1:] - 1] = 0
    cuts = np.unique(np.linspace(0, len(strings), _SHARDS + 1).astype(int))
    transforms, suffixes = [], []
    for a, b in zip(cuts, cuts[1:]):
        part = slice(offsets[a], offsets[b])
        order, transform = _shard_transform(symbols[part], ends[part] - offsets[a], string[part])
        suffixes.append(order + offsets[a])
        transforms.append(transform.astype(np.uint8))
    place, new = merge_transforms(transforms, MATCH)
    suffix = np.concatenate(suffixes)[place]
    heads = np.flatnonzero(new)
    least = np.minimum.reduceat(owners[string[suffix]], heads)
    found = np.empty(len(symbols), np.int64)
    found[suffix] = np.repeat(least, np.diff(np.append(heads, len(new))))
    return [found[a:a + n - MATCH] for a, n in zip(offsets.tolist(), size.tolist())]


def _list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, row) of each distinct piece of each text, from (row, text)."""
    for batch in batches:
        for a, b in w.slices(batch.column(1), _SLICE_BYTES):
            row, _, _, anchor, content = pieces(*w.text_bytes(batch.column(1).slice(a, b - a)))
            _, first = np.unique(w.mix(content) ^ w.mix(row.astype(np.uint64)), return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchor[first].view(np.int64)),
                                              batch.column(0).slice(a, b - a).take(pa.array(row[first]))],
                                             ["anchor", "row"])


def _shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows, sorted by anchor, whose anchor occurs in two texts, and whether over `_CROWD` pieces have it."""
    held, crowd = None, None
    for batch in chain(batches, [None]):
        rows = [b for b in (held, batch) if b is not None and b.num_rows]
        if not rows:
            continue
        rows = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
        anchor, row = (c.to_numpy() for c in rows.columns)
        head = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        size = np.diff(np.append(head, len(anchor)))
        crowded = size > _CROWD
        crowded[0] |= anchor[0] == crowd
        kept, held = crowded | (np.minimum.reduceat(row, head) < np.maximum.reduceat(row, head)), None
        # The next batch may go on with the last anchor, whose rows wait for it until they are a crowd.
        if crowded[-1]:
            crowd = anchor[-1]
        elif batch is not None:
            kept[-1], held = False, rows.slice(head[-1])
        given = np.flatnonzero(np.repeat(kept, size))
        yield pa.RecordBatch.from_arrays([*rows.take(pa.array(given)).columns, pa.array(np.repeat(crowded, size)[given])],
                                         ["anchor", "row", "crowded"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct pieces of each text whose anchors are shared, from (text_id, first, text, anchors, crowds)."""
    for batch in batches:
        for a, b in w.slices(batch.column(2), _SLICE_BYTES):
            yield _pieces_of(batch.slice(a, b - a))


def _pieces_of(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = w.text_bytes(batch.column(2))
    row, start, count, anchor, content = pieces(data, offsets)

    def among(which: np.ndarray, listed: pa.ListArray) -> np.ndarray:
        owner = np.repeat(np.arange(batch.num_rows), np.diff(listed.offsets.to_numpy()))
        wanted = w.mix(listed.flatten().to_numpy().view(np.uint64)) ^ w.mix(owner.astype(np.uint64))
        return np.isin(w.mix(anchor[which]) ^ w.mix(row[which].astype(np.uint64)), wanted)

    shared = np.flatnonzero(among(np.arange(len(row)), batch.column(3)))
    _, first = np.unique(w.mix(content[shared]) ^ w.mix(row[shared].astype(np.uint64)), return_index=True)
    crowded = among(shared[first], batch.column(4))
    row, start, count, anchor, content = (x[shared[first]] for x in (row, start, count, anchor, content))
    size = count + MATCH - 1
    ends = np.concatenate([[0], np.cumsum(size)])
    cut = data[np.arange(ends[-1]) + np.repeat(start - ends[:-1], size)]
    held = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(cut)])
    return pa.RecordBatch.from_arrays(
        [batch.column(0).take(pa.array(row)), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
         batch.column(1).take(pa.array(row)), held, pa.array(crowded)],
        ["text_id", "anchor", "piece", "first", "bytes", "crowded"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which starts of each text's pieces to remove, from (anchor, piece, first, bytes, text_id) sorted in that order."""
    held: list[pa.RecordBatch] = []
    size = 0

    def solve() -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        anchor, piece, first = (table.column(k).to_numpy() for k in range(3))
        new = np.ones(len(anchor), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (piece[1:] != piece[:-1])
        # Equal pieces are merged once, for the smallest of their owners.
        head = np.flatnonzero(new)
        strings = table.column(3).combine_chunks().take(pa.array(head))
        owners = np.repeat(first[head][:, None], _STARTS, 1)
        # Equal strings have the same anchor, so a piece that is alone with its anchor has nothing to be merged with.
        same = anchor[head[1:]] == anchor[head[:-1]]
        met = np.flatnonzero(np.concatenate([[False], same]) | np.concatenate([same, [False]]))
        met = met[_may_share(strings.take(pa.array(met)))]
        if len(met):
            for place, found in zip(met.tolist(), first_owners(strings.take(pa.array(met)).to_pylist(), first[head[met]])):
                owners[place, :len(found)] = found
        starts = pc.binary_length(strings).to_numpy() - MATCH + 1
        owners[np.arange(_STARTS) >= starts[:, None]] = _NO_ID
        earlier = owners[np.cumsum(new) - 1] < first[:, None]
        mask = np.packbits(earlier, axis=1, bitorder="little").view("<i8")[:, 0]
        hit = np.flatnonzero(mask)
        return pa.RecordBatch.from_arrays([table.column(4).combine_chunks().take(pa.array(hit)), pa.array(piece[hit]),
                                           pa.array(mask[hit])], ["text_id", "piece", "mask"])

    for batch in batches:
        # A batch is cut where the anchor changes, so equal strings stay together.
        anchor = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(anchor[1:] != anchor[:-1]) + 1).tolist(), batch.num_rows]
        begin = 0
        for a, b in zip(cuts, cuts[1:]):
            if size + (a - begin) * 80 >= _TASK_BYTES and (a > 0 or held and held[-1].column(0)[-1].as_py() != anchor[0]):
                held += [batch.slice(begin, a - begin)] if a > begin else []
                yield solve()
                held, size, begin = [], 0, a
        if batch.num_rows > begin:
            held.append(batch.slice(begin))
            size += held[-1].nbytes
    if held:
        yield solve()


def _with_later(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches sorted by (key, anchor, first), and which rows come after the smallest `first` of their key and anchor."""
    last = least = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key, anchor, first = (batch.column(k).to_numpy() for k in range(3))
        new = np.concatenate([[(key[0], anchor[0]) != last], (key[1:] != key[:-1]) | (anchor[1:] != anchor[:-1])])
        smallest = np.concatenate([[first[0] if new[0] else least], first[new][1 if new[0] else 0:]])
        smallest = smallest[np.cumsum(new) - new[0]]
        last, least = (key[-1], anchor[-1]), smallest[-1]
        yield batch, first > smallest


def _split_crowd(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Masks for the later copies of pieces, and the single strings of the first ones.

    From (piece, anchor, first, text_id, bytes) sorted in that order; `string` is null where the mask is settled.
    """
    names = ["string", "anchor", "first", "text_id", "piece", "mask"]
    for batch, later in _with_later(batches):
        piece, anchor, first, text_id, held = batch.columns
        copy = pa.array(np.flatnonzero(later))
        starts = pc.binary_length(held.take(copy)).to_numpy() - MATCH + 1
        full = ~np.uint64(0) >> (64 - starts).astype(np.uint64)
        kept = lambda rows: [c.take(rows) for c in (anchor, first, text_id, piece)]
        yield pa.RecordBatch.from_arrays([pa.nulls(len(copy), pa.int64()), *kept(copy), pa.array(full.view(np.int64))], names)
        own = np.flatnonzero(~later)
        string, row, place = _string_hashes(held.take(pa.array(own)))
        bit = np.uint64(1) << place.astype(np.uint64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(string.view(np.int64)), *kept(pa.array(own[row])), pa.array(bit.view(np.int64))], names)


def _later_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The masks of strings that an earlier document holds, from (string, anchor, first, text_id, piece, mask)."""
    for batch, later in _with_later(batches):
        yield pa.RecordBatch.from_arrays(batch.take(pa.array(np.flatnonzero(later))).columns[3:], ["text_id", "piece", "mask"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text, from (text_id, first, text, pieces, masks); a mask marks the starts to remove."""
    for batch in batches:
        for a, b in w.slices(batch.column(2), _SLICE_BYTES):
            part = batch.slice(a, b - a)
            data, offsets = w.text_bytes(part.column(2))
            row, start, _, _, content = pieces(data, offsets)
            listed = part.column(3)
            owner = np.repeat(np.arange(part.num_rows), np.diff(listed.offsets.to_numpy()))
            known = w.mix(listed.flatten().to_numpy().view(np.uint64)) ^ w.mix(owner.astype(np.uint64))
            order = np.argsort(known)
            known, masks = known[order], part.column(4).flatten().to_numpy().view(np.uint64)[order]
            own = w.mix(content) ^ w.mix(row.astype(np.uint64))
            start, own = (start, own) if len(known) else (start[:0], own[:0])
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            hit = known[at] == own
            start, mask = start[hit], masks[at[hit]]
            marked, place = np.nonzero(np.unpackbits(mask.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            first = start[marked] + place
            cover = np.bincount(first, minlength=len(data) + 1) - np.bincount(first + MATCH, minlength=len(data) + 1)
            gone = np.cumsum(cover[:-1]) > 0
            edge = gone.copy()
            row_start = np.zeros(len(data) + 1, bool)
            row_start[offsets] = True
            edge[1:] &= ~gone[:-1] | row_start[1:-1]
            total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
            kept = [data[x:y][~gone[x:y]].tobytes() for x, y in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(kept, pa.binary()), pa.array(total(gone)),
                                              pa.array(total(edge))], ["text_id", "first", "kept", "n_removed", "n_spans"])


def _keys(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """`docs` with `_text`, the hash of its text, and `_order`, its id or the largest number."""
    return docs.withColumn("_order", F.coalesce(F.col(doc_id).cast("bigint"), F.lit(_NO_ID))).withColumn(
        "_text", F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary"))))


def _crowd_masks(crowd: DataFrame) -> DataFrame:
    """What `_merge` gives, for pieces any number of which may share an anchor."""
    split = written(crowd.select("piece", "anchor", "first", "text_id", "bytes")
                    .repartition("piece").sortWithinPartitions("piece", "anchor", "first")
                    .mapInArrow(_split_crowd, f"string bigint, anchor bigint, first bigint, {_MASKS}"))
    strings = (split.where("string is not null").repartition("string").sortWithinPartitions("string", "anchor", "first")
               .mapInArrow(_later_strings, _MASKS).groupBy("text_id", "piece").agg(F.bit_or("mask").alias("mask")))
    return split.where("string is null").select("text_id", "piece", "mask").unionByName(strings)


def shorten_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """What is left of each distinct text of `docs`, as its document with the smallest id keeps it.

    Columns: text_id (MD5), first (that smallest id), n_removed, n_spans and kept (binary).
    """
    texts = written_by_key(
        _keys(docs, doc_id, text).groupBy(F.col("_text").alias("text_id"))
        .agg(F.min("_order").alias("first"), F.coalesce(F.first(text), F.lit("")).alias("text")), "text_id")
    long = texts.where(F.octet_length("text") >= MATCH)
    # A short key saves much of this shuffle; texts that share one only get some anchors too many.
    long = long.withColumn("row", F.xxhash64("text_id"))
    anchors = long.select("row", "text").mapInArrow(_list_anchors, "anchor bigint, row bigint")
    shared = (anchors.repartition("anchor").sortWithinPartitions("anchor")
              .mapInArrow(_shared_anchors, "anchor bigint, row bigint, crowded boolean")
              .groupBy("row").agg(F.collect_set("anchor").alias("anchors"),
                                  F.collect_set(F.when(F.col("crowded"), F.col("anchor"))).alias("crowds"))
              .join(long.select("row", "text_id"), "row").drop("row"))
    found = written(long.join(shared, "text_id").select("text_id", "first", "text", "anchors", "crowds")
                    .mapInArrow(_cut, _PIECES))
    alone = (found.where("not crowded").select("anchor", "piece", "first", "bytes", "text_id")
             .repartition("anchor").sortWithinPartitions("anchor", "piece", "first").mapInArrow(_merge, _MASKS))
    masks = (alone.unionByName(_crowd_masks(found.where("crowded")))
             .groupBy("text_id").agg(F.collect_list(F.struct("piece", "mask")).alias("m")))
    none = F.array().cast("array<bigint>")
    return (texts.join(masks, "text_id", "left")
            .select("text_id", "first", "text", F.coalesce("m.piece", none).alias("pieces"),
                    F.coalesce("m.mask", none).alias("masks"))
            .mapInArrow(_remove, "text_id binary, first bigint, kept binary, n_removed bigint, n_spans bigint"))


def give_to_documents(docs: DataFrame, shortened: DataFrame, nothing: Column, doc_id: str = "doc_id",
                      text: str = "text", output: str = "repeats") -> DataFrame:
    """`docs` with a struct of the results of `shorten_texts`; `nothing` is what `kept` holds if all bytes go.

    Copies of a text lose every byte, but for those with the smallest id.
    """
    keyed = _keys(docs, doc_id, text).withColumn("_size", F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint"))
    known = shortened.select(F.col("text_id").alias("_text"), F.struct("*").alias("_known"))
    copy = (F.col("_order") > F.col("_known.first")) & (F.col("_size") >= MATCH)
    result = F.struct(
        F.col("_size").alias("n_bytes"),
        F.when(copy, F.col("_size")).otherwise(F.col("_known.n_removed")).alias("n_removed"),
        F.when(copy, F.lit(1).cast("bigint")).otherwise(F.col("_known.n_spans")).alias("n_spans"),
        F.when(copy, nothing).otherwise(F.col("_known.kept")).alias("kept"))
    return keyed.join(known, "_text").withColumn(output, result).drop("_order", "_text", "_size", "_known")


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", output: str = "repeats") -> DataFrame:
    """`docs` with what is left of each text without the strings that an earlier document holds.

    Every byte goes that a `MATCH`-byte string covers which also starts in a
    document with a smaller `doc_id` (an integer); strings are judged on the
    texts as given.  `output` is a struct: n_bytes, n_removed, n_spans (runs
    of removed bytes) and kept (binary: a cut may fall inside a character).
    A null text counts as empty, a null id comes after all others, and rows
    with the same id do not shorten each other.  Every row stays; an existing
    column named `output` is replaced.
    """
    return give_to_documents(docs, shorten_texts(docs, doc_id, text), F.lit(b""), doc_id, text, output)
