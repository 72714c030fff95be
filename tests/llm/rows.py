"""Document rows that the corpus tests share; all texts are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ODD_TEXTS = [None, "", " ", "\n\n\t", "a", "a", "İstanbul ß 𝔘nicode text 日本語", "x" * 70_000, "word " * 12_000,
             "\x1c\x1d sep\x85arated   lines", "0" * 5_000, "<|endoftext|> text <|im_end|>"]


def documents(spark: SparkSession, texts: list[str | None], first: int = 0) -> DataFrame:
    """(doc_id, text, lang, source, n_chars) rows, numbered from `first`."""
    rows = [(first + i, t, None if i % 3 else "en", None if i % 4 else "src0", None if t is None else len(t))
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
