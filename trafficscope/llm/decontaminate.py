"""Finds benchmark items inside documents by greedy string tiling.

Documents and items that share a run of `MIN_TILE` words are compared: the
longest common run of words becomes a tile and is marked on both sides, then
the next longest among unmarked words, until none is left.  Tiles may lie in
any order, so an item whose sentences were shuffled is covered as well.  Runs
are measured with Karp-Rabin hashes of all prefixes.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from trafficscope.llm import words as w

#: Words in a row that a tile has at least; shorter items are never reported.
MIN_TILE = 5
#: Share of an item's words that tiles must cover.
MIN_COVERAGE = 0.5
#: Bytes of benchmark text that are compared with the documents at a time.
BLOCK_BYTES = 8 << 20

_FILTER_BITS = 22


@dataclass
class Items:
    """Word hashes of a block of items, and every seed with its item and position."""

    ids: list
    offsets: np.ndarray
    words: np.ndarray
    seeds: np.ndarray
    places: np.ndarray
    present: np.ndarray


def index_items(ids: list, texts: list[str | None]) -> Items:
    """Items ready to be looked up by seed."""
    data, offsets = w.text_bytes(pa.array(texts, pa.string()))
    starts, ends, item = w.word_spans(data, offsets)
    words = w.word_hashes(data, starts, ends, fold_case=True)
    seeds = w.ngram_hashes(words, MIN_TILE)
    places = np.flatnonzero(item[:len(seeds)] == item[MIN_TILE - 1:]) if len(seeds) else np.zeros(0, int)
    places = places[np.argsort(seeds[places], kind="stable")]
    present = np.zeros(1 << _FILTER_BITS, bool)
    present[seeds[places] & np.uint64((1 << _FILTER_BITS) - 1)] = True
    return Items(ids, np.searchsorted(item, np.arange(len(ids) + 1)), words, seeds[places], places, present)


def _prefix_hashes(words: np.ndarray) -> np.ndarray:
    """Karp-Rabin hashes of all prefixes: the sum of word times power of its position."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * w.powers(len(words)), dtype=np.uint64)])


def tile(doc: np.ndarray, item: np.ndarray, smallest: int = MIN_TILE) -> list[tuple[int, int, int]]:
    """Tiles (start in doc, start in item, words), longest first, none overlapping on either side."""
    power = w.powers(len(doc) + len(item) + 1)
    hashes_doc, hashes_item = _prefix_hashes(doc), _prefix_hashes(item)

    def run(at: np.ndarray, place: int) -> np.ndarray:
        """Length of the common run from each `at` in doc and `place` in item, by halving."""
        low, high = np.zeros(len(at), np.int64), np.minimum(len(doc) - at, len(item) - place)
        while (open_ := low < high).any():
            middle = np.where(open_, (low + high + 1) // 2, low)
            same = ((hashes_doc[at + middle] - hashes_doc[at]) * power[place]
                    == (hashes_item[place + middle] - hashes_item[place]) * power[at])
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    # Only where a run begins: the words before it differ.
    found = []
    order = np.argsort(doc, kind="stable")
    ranked = doc[order]
    for place, word in enumerate(item[:max(len(item) - smallest + 1, 0)]):
        at = order[np.searchsorted(ranked, word):np.searchsorted(ranked, word, "right")]
        if place:
            at = at[(at == 0) | (doc[at - 1] != item[place - 1])]
        sizes = run(at, place)
        found += [(-int(n), int(a), place) for n, a in zip(sizes, at) if n >= smallest]
    heapq.heapify(found)
    free_doc, free_item, tiles = np.ones(len(doc), bool), np.ones(len(item), bool), []
    while found:
        size, at, place = heapq.heappop(found)
        free = free_doc[at:at - size] & free_item[place:place - size]
        if free.all():
            tiles.append((at, place, -size))
            free_doc[at:at - size] = free_item[place:place - size] = False
            continue
        # What earlier tiles left of the run comes back as shorter runs.
        edges = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]]).astype(np.int8)))
        for begin, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - begin >= smallest:
                heapq.heappush(found, (begin - end, at + begin, place + begin))
    return tiles


def find_items(texts: pa.Array, items: Items) -> list[list[dict]]:
    """For each text, the items that its tiles cover enough."""
    data, offsets = w.text_bytes(texts)
    starts, ends, doc = w.word_spans(data, offsets)
    words = w.word_hashes(data, starts, ends, fold_case=True)
    seeds = w.ngram_hashes(words, MIN_TILE)
    at = np.flatnonzero(items.present[seeds & np.uint64((1 << _FILTER_BITS) - 1)])
    at = at[doc[at] == doc[at + MIN_TILE - 1]]
    out: list[list[dict]] = [[] for _ in range(len(texts))]
    low, high = (np.searchsorted(items.seeds, seeds[at], side) for side in ("left", "right"))
    shared: dict[tuple[int, int], set[int]] = {}
    for position, first, last in zip(at.tolist(), low.tolist(), high.tolist()):
        for place in items.places[first:last].tolist():
            item = int(np.searchsorted(items.offsets, place, "right")) - 1
            shared.setdefault((int(doc[position]), item), set()).add(place)
    begins = np.searchsorted(doc, np.arange(len(texts) + 1))
    for (row, item), places in sorted(shared.items()):
        size = int(items.offsets[item + 1] - items.offsets[item])
        # Tiles consist of shared seeds, so these bound the coverage.
        if len({p + k for p in places for k in range(MIN_TILE)}) < MIN_COVERAGE * size:
            continue
        tiles = tile(words[begins[row]:begins[row + 1]], items.words[items.offsets[item]:items.offsets[item + 1]])
        covered = sum(n for _, _, n in tiles) / size
        if covered >= MIN_COVERAGE:
            out[row].append({"item_id": items.ids[item], "coverage": covered, "tiles": [
                {"doc_word": a, "item_word": p, "words": n} for a, p, n in sorted(tiles)]})
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", output: str = "leaks",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """`docs` with the benchmark items that each whole text contains.

    `output` is an array of structs: item_id, coverage (share of the item's
    words) and tiles (first word in the document and in the item, words).
    Words compare without case.  Null and empty texts contain nothing, and
    null or short items are never found; repeated items are each reported;
    every row of `docs` stays, and a column named `output` is replaced.  The
    benchmark is compared in blocks of `BLOCK_BYTES`, so its size is free.
    """
    kind = benchmark.schema[item_id].dataType
    size = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    tiles = "array<struct<doc_word: bigint, item_word: bigint, words: bigint>>"
    item_type = to_arrow_type(kind)
    tile_type = pa.struct([("doc_word", pa.int64()), ("item_word", pa.int64()), ("words", pa.int64())])
    leaks = pa.list_(pa.struct([("item_id", item_type), ("coverage", pa.float64()), ("tiles", pa.list_(tile_type))]))

    def block_leaks(number: int):
        rows = benchmark.where(F.pmod(F.xxhash64(item_text), F.lit(blocks)) == number).select(item_id, item_text)
        rows = sorted(rows.collect(), key=lambda r: (str(r[0]), r[1] or ""))
        shared = docs.sparkSession.sparkContext.broadcast(index_items([r[0] for r in rows], [r[1] for r in rows]))

        @F.arrow_udf(f"array<struct<item_id: {kind.simpleString()}, coverage: double, tiles: {tiles}>>")
        def search(texts: pa.Array) -> pa.Array:
            out = []
            for begin, end in w.slices(texts):
                out += find_items(texts.slice(begin, end - begin), shared.value)
            return pa.array(out, leaks)

        return search(F.col(text))

    return docs.withColumn(output, F.concat(*map(block_leaks, range(blocks))))
