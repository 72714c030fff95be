"""Token counts equal the numbers of ids that the tokenizers library gives."""

import os

import pytest
from tokenizers import Tokenizer

from tests.llm.rows import ODD_TEXTS, documents
from tests.llm.test_bpe import FILE, random_texts
from trafficscope.llm import bpe
from trafficscope.llm.token_counts import count_tokens, whole_tokens


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], FILE)


def test_counts_equal_the_library(spark, path):
    texts = [*ODD_TEXTS, *random_texts(), "it's we'll THEY'RE I'd", "<|endoftext|><|endoftext|>", "<|endoftext|", "ab" * 3000]
    docs = documents(spark, texts).withColumnRenamed("lang", "n_tokens")
    rows = count_tokens(docs, bpe.load_vocabulary(spark, path)).collect()
    library = Tokenizer.from_file(path)
    assert len(rows) == len(texts)
    for row in rows:
        assert row["n_tokens"] == len(library.encode(row["text"] or "", add_special_tokens=False).ids)


def test_whole_tokens_are_those_that_the_library_keeps_whole(path):
    vocabulary, library = bpe.Vocabulary(path), Tokenizer.from_file(path)
    whole = whole_tokens(vocabulary)
    texts = [token.decode("utf-8", "ignore") for token in vocabulary.token_bytes.values()]
    alone = {text for text, found in zip(texts, library.encode_batch(texts, add_special_tokens=False))
             if len(found.ids) == 1}
    assert whole == alone


def test_empty_table(spark, path):
    assert count_tokens(documents(spark, ["a"]).limit(0), bpe.load_vocabulary(spark, path)).count() == 0
