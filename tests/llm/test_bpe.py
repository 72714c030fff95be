"""Token ids equal those of the tokenizers library, and decoding gives the text back."""

import os
import random

import pytest
from tokenizers import Tokenizer

from tests.llm.rows import ODD_TEXTS, documents
from trafficscope.llm import bpe

FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], FILE)


def random_texts():
    draw = random.Random(5)
    letters = "etaoin shrdlu  \n\t'.,0123é ßñ日本𝔘  \x1c\x85́İ" + "the " * 3
    return ["".join(draw.choice(letters) for _ in range(draw.randrange(200))) for _ in range(200)]


def test_ids_and_round_trip(spark, path):
    texts = [*ODD_TEXTS, *random_texts(), "it's we'll THEY'RE I'd", " lead", "trail ", "a" * 1001]
    vocabulary = bpe.load_vocabulary(spark, path)
    encoded = bpe.encode_bpe(documents(spark, texts), vocabulary)
    rows = bpe.decode_bpe(encoded, vocabulary, output="back").collect()
    library = Tokenizer.from_file(path)
    assert len(rows) == len(texts)
    for row in rows:
        expected = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == expected
        assert row["back"] == (row["text"] or "")


def test_broken_characters_and_empty_tables(spark, path):
    vocabulary = bpe.load_vocabulary(spark, path)
    library = Tokenizer.from_file(path)
    ids = library.encode("日本", add_special_tokens=False).ids[:-1]
    table = spark.createDataFrame([(ids, 1), (None, 2)], "ids array<int>, text int")
    got = [r["text"] for r in bpe.decode_bpe(table, vocabulary).collect()]
    assert got == [library.decode(ids, skip_special_tokens=False), ""]
    assert bpe.encode_bpe(documents(spark, ["a"]).limit(0), vocabulary).count() == 0
