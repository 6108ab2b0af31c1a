import hashlib
import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from starhouse.llm.bpe import NEW_CAPITALS, WordEncoder, decode_ids, encode_texts, token_digests

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def encoder():
    with open(PATH, "rb") as file:
        return WordEncoder(file.read())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def merge_step_by_step(encoder, symbols):
    """Look for the lowest-ranked pair anew before each merge."""
    symbols = list(symbols)
    while True:
        ranks = [(encoder.rank.get(a * encoder.width + b, 1 << 60), i) for i, (a, b) in enumerate(zip(symbols, symbols[1:]))]
        best = min(ranks, default=(1 << 60, 0))
        if best[0] == 1 << 60:
            return symbols
        symbols[best[1] : best[1] + 2] = [encoder.merged[best[0]]]


def test_segment_tree_makes_the_same_merges_as_a_full_search(encoder):
    random.seed(5)
    for _ in range(2000):
        word = "".join(random.choices("aeinrsthoué", k=random.randint(1, 30))).encode()
        symbols = [*(encoder.inner[b] for b in word[:-1]), encoder.final[word[-1]]]
        assert encoder.merge(list(symbols)) == merge_step_by_step(encoder, symbols)


# Made-up texts, some of them deliberately odd.
TEXTS = [None, "", " \n", "Hello WORLD's end, isn't IT?", "ΑΣ ΑΣ. İstanbul ẞ", "é é ﬁ ½", "a <|endoftext|>b<|startoftext|> <|ENDOFTEXT|> <", "漢字 🙂🙂 12 345", "x" * 100_000, "the cat " * 20_000, "tab\tnbsp zero\u0000"]


def test_ids_and_decoded_texts_equal_the_library(spark, library):
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(TEXTS)] + [(1, "", "old")], "doc_id long, text string, decoded string")
    got = decode_ids(encode_texts(rows, PATH), PATH).collect()
    assert len(got) == len(TEXTS) + 1
    for row in got:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_random_texts(encoder, library):
    random.seed(2)
    for _ in range(3000):
        text = "".join(random.choices("aeinrstth 'lΣσİé<|>12.!\n", k=random.randint(0, 40)))
        assert np.frombuffer(encoder.encode(text), dtype="<i4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_no_rows_and_null_ids(spark):
    assert encode_texts(spark.createDataFrame([], "text string"), PATH).columns == ["text", "token_ids"]
    assert encode_texts(spark.createDataFrame([], "text string"), PATH).count() == 0
    got = decode_ids(spark.createDataFrame([(None,), ([],), ([320, 49407],)], "token_ids array<int>"), PATH).collect()
    assert [r["decoded"] for r in got] == [None, "", "a</w> <|endoftext|>"]


def test_characters_of_all_ages(encoder, library):
    texts = [f"a{chr(c)}b" for c in [*range(0x80, 0xD800, 7), *range(0xE000, 0x20000, 7), *NEW_CAPITALS, *NEW_CAPITALS.values(), 0x88F, 0x323B0]]
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(encoder.encode(text), dtype="<i4").tolist() == expected.ids


def test_digests_of_the_documents_table(spark, sf001, library):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = set()
    for row in pq.read_table(os.path.join(sf001, "documents.parquet"), columns=["doc_id", "text"]).to_pylist():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        expected.add((row["doc_id"], len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False))))
    assert {tuple(r) for r in token_digests(spark, sf001).collect()} == expected
