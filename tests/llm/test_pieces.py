import hashlib
import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from starhouse.llm import pieces
from starhouse.llm.pieces import PieceCodec, PieceModel, decode_pieces, encode_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(PieceModel.read(PATH))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=PATH)


def test_backtracking_gives_what_merging_gives(codec):
    random.seed(3)
    for _ in range(2000):
        word = "".join(random.choices("aeinrsthoué▁", k=random.randint(1, 30)))
        assert [codec.piece[i] for i in codec.encode_word(word)] == codec.merge(word)


# Made-up texts, some of them deliberately odd.
TEXTS = [None, "", " ", "   ", "a  b ", " \n\t\r", "Hello WORLD's end", "▁a ▁", "漢字 🙂🙂 12 345 ﬁ ².²", "</s><s><unk><0x41>", "nul\u0000", "x" * 100_000, " " * 5000, "the cat " * 20_000]


def test_ids_and_decoded_texts_equal_the_library(spark, library):
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(TEXTS)] + [(1, "", "old")], "doc_id long, text string, decoded string")
    got = encode_pieces(rows, PATH, decoded="decoded").collect()
    assert len(got) == len(TEXTS) + 1
    for row in got:
        ids = library.encode(row["text"] or "")
        assert row["piece_ids"] == ids
        assert row["decoded"] == library.decode(ids)


def test_random_texts(codec, library):
    random.seed(2)
    normal = list(codec.id)
    for i in range(6000):
        if i % 2:
            text = "".join(random.choices(normal, k=random.randint(1, 6))).replace("▁", " ")
        else:
            text = "".join(random.choices("aeinrstth  'lΣσİé<|>12.!\n漢🙂", k=random.randint(0, 40)))
        assert np.frombuffer(codec.encode(text), dtype="<i4").tolist() == library.encode(text)


def test_ids_that_no_text_gives(spark, library):
    # An unknown piece, control pieces and half a character.
    lists = [[0, 300], [1, 300, 2], [233, 191], [300, 233], []]
    got = decode_pieces(spark.createDataFrame([(None,), *((ids,) for ids in lists)], "piece_ids array<int>"), PATH).collect()
    assert [r["decoded"] for r in got] == [None, *map(library.decode, lists)]


def test_no_rows_and_other_models(spark, tmp_path):
    empty = encode_pieces(spark.createDataFrame([], "text string"), PATH)
    assert empty.columns == ["text", "piece_ids"] and empty.count() == 0
    # A made-up model whose normalizer changes texts.
    model = pieces.sentencepiece_model_pb2.ModelProto()
    with open(PATH, "rb") as file:
        model.ParseFromString(file.read())
    model.normalizer_spec.name = "nmt_nfkc"
    (tmp_path / "other.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="other.model"):
        PieceModel.read(str(tmp_path / "other.model"))


def test_digests_of_the_documents_table(spark, sf001, library):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = set()
    for row in pq.read_table(os.path.join(sf001, "documents.parquet"), columns=["doc_id", "text"]).to_pylist():
        ids = library.encode(row["text"] or "")
        expected.add((row["doc_id"], len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids))))
    assert {tuple(r) for r in pieces.piece_digests(spark, sf001).collect()} == expected


def test_pairs_are_merged_once_though_words_are_forgotten(monkeypatch):
    codec = PieceCodec(PieceModel.read(PATH))
    # Made-up words, more of them than are remembered at once.
    words = ["".join(random.Random(i).choices("aeinrst", k=12)) for i in range(300)]
    expected = [codec.encode(word) for word in words]
    monkeypatch.setattr(codec, "merge", lambda text: pytest.fail(f"{text} was merged again"))
    dict.clear(codec)
    assert [codec.encode(word) for word in words] == expected
    codec.clear()
    assert [codec.encode(word) for word in words] == expected
