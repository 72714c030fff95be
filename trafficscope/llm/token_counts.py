"""Counts the tokens of texts without encoding them.

Most pieces of ordinary text are tokens as they stand.  Which vocabulary
strings encode alone as one token is proven once, by splitting and merging
every one of them; pieces found in that set count one each, and only the
others are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import filterfalse

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficscope.llm.bpe import KEPT_PIECES, LONG_PIECE, Vocabulary
from trafficscope.llm.words import slices


def whole_tokens(vocabulary: Vocabulary) -> frozenset[str]:
    """The strings that are one piece of text and encode as one token, special tokens included.

    A vocabulary holds strings that never come out whole: parts of
    characters, strings that the splitter cuts, and merges that a lower rank
    forestalls.  They are not in the set.
    """
    texts = []
    for token in vocabulary.token_bytes.values():
        try:
            texts.append(token.decode())
        except UnicodeDecodeError:
            continue
    texts = [text for text in texts if vocabulary.pieces(text) == [text] and text not in vocabulary.special]
    merged = vocabulary.merge_all([text.encode() for text in texts])
    return frozenset(text for text, ids in zip(texts, merged) if len(ids) == 1) | vocabulary.special.keys()


class TokenCounter:
    """Counts tokens during one task; remembers the counts of pieces that had to be merged."""

    def __init__(self, vocabulary: Vocabulary, whole: frozenset[str]):
        self.vocabulary, self.whole, self.merged = vocabulary, whole, {}

    def count_all(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        counts, rests = [], []
        for text in texts:
            pieces = self.vocabulary.pieces(text)
            rest = list(filterfalse(self.whole.__contains__, pieces))
            counts.append(len(pieces) - len(rest))
            rests.append(rest)
        fresh = list(set().union(*rests).difference(self.merged))
        self.merged.update(zip(fresh, map(len, self.vocabulary.merge_all([piece.encode() for piece in fresh]))))
        counts = [count + sum(map(self.merged.__getitem__, rest)) for count, rest in zip(counts, rests)]
        if len(self.merged) > KEPT_PIECES or any(len(piece) > LONG_PIECE for piece in fresh):
            self.merged = {}
        return counts


def count_tokens(docs: DataFrame, vocabulary: Broadcast, text: str = "text", output: str = "n_tokens") -> DataFrame:
    """`docs` with the number of tokens of the whole `text` as bigint.

    The number is that of `encode_bpe`: the text of a special token counts
    one.  Null and empty texts have none; every row stays, repeated rows
    included; an existing column named `output` is replaced.
    """
    whole = docs.sparkSession.sparkContext.broadcast(whole_tokens(vocabulary.value))

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(vocabulary.value, whole.value)
        for texts in batches:
            yield pa.array([n for first, end in slices(texts) for n in counter.count_all(
                [value or "" for value in texts[first:end].to_pylist()])], pa.int64())

    return docs.withColumn(output, count(F.col(text)))
