"""Byte-level BPE encoding and decoding with an existing vocabulary.

The text is split into pieces; each piece starts as its bytes, and adjacent
pairs merge in the vocabulary's order.  A segment tree over the ranks of the
adjacent pairs keeps the leftmost lowest rank at its root, so a merge costs
three point updates of logarithmic depth, and a piece of any length (a text
without white space is one piece) takes n log n steps.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficscope.llm.words import slices

#: Pieces that a task remembers before its store starts afresh; longer pieces than this many characters empty it too.
KEPT_PIECES = 200_000
LONG_PIECE = 256

#: Pieces whose trees advance together, and the deepest such trees (of 2^6 leaves).
SIDE_BY_SIDE = 2_048
SIDE_BY_SIDE_DEPTH = 6

_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                        r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_NONE = 1 << 62


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files, by letter."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    shifted = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(shifted)}


class Vocabulary:
    """Token bytes, merge ranks and special tokens of a byte-level BPE file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, ids = _byte_letters(), spec["model"]["vocab"]
        self.token_bytes = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes |= {i: token.encode() for token, i in self.special.items()}
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        #: (left << 32 | right) -> (rank << 32 | merged id)
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges.setdefault(ids[left] << 32 | ids[right], rank << 32 | ids[left + right])
        # The same as arrays: pairs in order, the rank of each, and the merged id by rank.
        self.pairs = np.array(sorted(self.merges))
        found = np.array([self.merges[pair] for pair in self.pairs.tolist()])
        self.pair_ranks = found >> 32
        self.merged = np.zeros(self.pair_ranks.max() + 1, np.int64)
        self.merged[self.pair_ranks] = found & 0xFFFFFFFF
        specials = sorted(self.special, key=len, reverse=True)
        self.split = regex.compile("(" + "|".join(map(regex.escape, specials)) + ")") if specials else None

    def pieces(self, text: str) -> list[str]:
        """The strings of `text` that merge on their own; special tokens are pieces of their own."""
        if not self.split or not self.split.search(text):
            return _PIECES.findall(text)
        return [piece for k, part in enumerate(self.split.split(text))
                for piece in ([part] if k % 2 else _PIECES.findall(part))]

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        ids = [self.byte_ids[b] for b in piece]
        count, merges = len(ids), self.merges
        if count < 2:
            return ids
        size = 1 << (count - 2).bit_length()
        # A leaf holds rank << 32 | position of its pair, so the minimum is the leftmost lowest rank.
        tree = [_NONE] * (2 * size)
        for i in range(count - 1):
            found = merges.get(ids[i] << 32 | ids[i + 1])
            if found is not None:
                tree[size + i] = found >> 32 << 32 | i
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))

        def put(leaf: int, value: int) -> None:
            node = size + leaf
            tree[node] = value
            while node > 1:
                node >>= 1
                low = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == low:
                    break
                tree[node] = low

        def pair(left: int, right: int) -> int:
            found = merges.get(ids[left] << 32 | ids[right])
            return _NONE if found is None else found >> 32 << 32 | left

        while tree[1] != _NONE:
            at = tree[1] & 0xFFFFFFFF
            gone = after[at]
            ids[at] = merges[ids[at] << 32 | ids[gone]] & 0xFFFFFFFF
            ids[gone] = -1
            following = after[at] = after[gone]
            if gone < count - 1:
                put(gone, _NONE)
            if following < count:
                before[following] = at
                put(at, pair(at, following))
            else:
                put(at, _NONE)
            if before[at] >= 0:
                put(before[at], pair(before[at], at))
        return [i for i in ids if i >= 0]


    def merge_all(self, pieces: list[bytes]) -> list[list[int]]:
        """Token ids of many pieces, whose segment trees advance side by side; very long ones merge alone."""
        out: list[list[int]] = [[]] * len(pieces)
        by_size: dict[int, list[int]] = {}
        for k, piece in enumerate(pieces):
            by_size.setdefault(max(len(piece) - 2, 0).bit_length(), []).append(k)
        for depth, members in by_size.items():
            if depth > SIDE_BY_SIDE_DEPTH:
                for k in members:
                    out[k] = self.merge(pieces[k])
                continue
            for first in range(0, len(members), SIDE_BY_SIDE):
                part = members[first:first + SIDE_BY_SIDE]
                for k, ids in zip(part, self._merge_trees([pieces[k] for k in part], 1 << depth)):
                    out[k] = ids
        return out

    def _ranked(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Leaf values (rank << 32 | position) of pairs that merge, `_NONE` for others; id -1 merges with nothing."""
        keys = left << 32 | right
        found = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[found] == keys, self.pair_ranks[found] << 32 | at, _NONE)

    def _merge_trees(self, pieces: list[bytes], size: int) -> list[list[int]]:
        """Token ids of pieces of at most `size` + 1 bytes: one tree per column, the same steps as in `merge`."""
        count, lengths = len(pieces), np.fromiter(map(len, pieces), np.int64, len(pieces))
        data = np.frombuffer(b"".join(piece.ljust(size + 2, b"\0") for piece in pieces), np.uint8)
        places = np.arange(size + 2)[:, None]
        ids = np.where(places < lengths, np.array(self.byte_ids)[data.reshape(count, size + 2).T], -1)
        tree = np.full((2 * size, count), _NONE)
        tree[size:] = self._ranked(ids[:size], ids[1:size + 1], places[:size])
        for node in range(size - 1, 0, -1):
            np.minimum(tree[2 * node], tree[2 * node + 1], out=tree[node])
        after = np.repeat(places + 1, count, 1)
        before = np.repeat(places - 1, count, 1)
        live = np.arange(count)
        while True:
            root = tree[1, live]
            going = root != _NONE
            live, root = live[going], root[going]
            if not len(live):
                break
            at = root & 0xFFFFFFFF
            gone = after[at, live]
            following = after[gone, live]
            ids[at, live] = self.merged[root >> 32]
            ids[gone, live] = -1
            after[at, live] = following
            before[following, live] = at
            # The leaf of the pair before the merged one; where there is none, its own leaf again.
            earlier = np.where(before[at, live] >= 0, before[at, live], at)
            tree[size + np.minimum(gone, size - 1), live] = _NONE
            tree[size + at, live] = self._ranked(ids[at, live], ids[following, live], at)
            led = np.where(earlier < at, self._ranked(ids[earlier, live], ids[at, live], earlier), tree[size + at, live])
            tree[size + earlier, live] = led
            nodes, trees = np.concatenate([gone.clip(max=size - 1), at, earlier]) + size, np.tile(live, 3)
            for _ in range(size.bit_length() - 1):
                nodes >>= 1
                tree[nodes, trees] = np.minimum(tree[2 * nodes, trees], tree[2 * nodes + 1, trees])
        kept = ids.T >= 0
        ends = np.cumsum(kept.sum(1)).tolist()
        flat = ids.T[kept].tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]


class Encoder:
    """Encodes and decodes texts; lives as long as one task and remembers the ids of short pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.special = {text: [i] for text, i in vocabulary.special.items()}
        self.known = dict(self.special)

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text; the text of a special token becomes that token."""
        pieces = [self.vocabulary.pieces(text) for text in texts]
        known = self.known
        fresh = list(set().union(*pieces).difference(known))
        known.update(zip(fresh, self.vocabulary.merge_all([piece.encode() for piece in fresh])))
        ids = [list(chain.from_iterable(map(known.__getitem__, found))) for found in pieces]
        if len(known) > KEPT_PIECES or any(len(piece) > LONG_PIECE for piece in fresh):
            self.known = dict(self.special)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.vocabulary.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


def load_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """The vocabulary file, read on the driver and shared; its size does not depend on the data."""
    return spark.sparkContext.broadcast(Vocabulary(path))


def encode_bpe(docs: DataFrame, vocabulary: Broadcast, text: str = "text", output: str = "ids") -> DataFrame:
    """`docs` with the token ids of the whole `text` as array<int>.

    Null and empty texts get an empty array; every row stays, repeated rows
    included; an existing column named `output` is replaced.
    """
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary.value)
        for texts in batches:
            parts = []
            for first, end in slices(texts):
                ids = encoder.encode_all([text or "" for text in texts[first:end].to_pylist()])
                offsets = np.cumsum([0, *map(len, ids)])
                flat = np.fromiter(chain.from_iterable(ids), np.int32, int(offsets[-1]))
                parts.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat)))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return docs.withColumn(output, encode(F.col(text)))


def decode_bpe(docs: DataFrame, vocabulary: Broadcast, ids: str = "ids", output: str = "text") -> DataFrame:
    """`docs` with the text of its token ids; null ids give an empty text."""
    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary.value)
        for rows in batches:
            yield pa.array([encoder.decode(row.values.to_numpy(zero_copy_only=False).tolist() if row.is_valid else [])
                            for row in rows], pa.string())

    return docs.withColumn(output, decode(F.col(ids)))
