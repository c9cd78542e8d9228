"""Token ids against the tokenizer library that the vocabulary was made for."""

import os
import random

import numpy as np
import pytest

from civiclake.llm import byte_bpe

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of letters, marks and white space of many scripts, long runs, special names and odd ones."""
    r = random.Random(1)
    pool = [*map(chr, range(0x3000)), *map(chr, range(0x4E00, 0x4E80)), *map(chr, range(0x1F600, 0x1F640)), *" \n\t" * 300, *"aest' re'll" * 90, "\x1c", "\x85"]
    texts = ["".join(r.choices(pool, k=r.randint(1, 300))) for _ in range(400)]
    return texts + ["a" * 5000, " " * 3000 + "x", "ab" * 2000, "<|endoftext|> it's", "", None, "x y " * 60_000]


def test_ids_equal_the_library_and_decode_to_the_text(spark, vocabulary, texts, monkeypatch):
    import tiktoken

    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string").selectExpr("*", "1 AS ids", "2 AS data")
    found = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, vocabulary), vocabulary).collect()
    assert len(found) == len(texts) + 1
    for doc_id, ids, data in found:
        text = texts[doc_id] or ""
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text) and data.decode() == text
    assert byte_bpe.encode_documents(docs.limit(0), vocabulary).count() == 0


def test_small_memory_changes_nothing(vocabulary, texts, monkeypatch):
    want = vocabulary.encode(t or "" for t in texts)
    monkeypatch.setattr(byte_bpe, "REMEMBERED_PARTS", 10)
    monkeypatch.setattr(byte_bpe, "CHUNK", 7)
    assert vocabulary.encode(t or "" for t in texts[:50] + texts[-4:-1]) == want[:50] + want[-4:-1]


def test_ranks_with_gaps():
    """A made-up vocabulary whose ranks skip numbers and whose longest token no pair of tokens makes."""
    ranks = {bytes([b]): 3 * b for b in range(256)} | {b"ab": 1000, b"abab": 2000, b"xyz": 3000}
    found = byte_bpe.ByteBpe(ranks).encode(["ababab", "xyz", "xyzw"])
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [[2000, 1000], [3000], [360, 363, 366, 357]]
