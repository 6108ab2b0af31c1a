import random

import numpy as np
import pyarrow as pa
import pytest

from starhouse.llm.byte_network import CHUNK, CHUNK_STEP, GROUP, PADDING, ByteNetwork, chunk_symbols, score_quality
from starhouse.llm.labelled import sigmoid
from starhouse.llm.text_arrays import text_blocks


def symbols_by_hand(text):
    """Chunks of one text, with repeats looked for byte by byte."""
    data, chunks = text.encode(), []
    for start in range(0, max(len(data) - CHUNK + CHUNK_STEP, 1) if data else 0, CHUNK_STEP):
        chunk = data[start : start + CHUNK]
        again = [any(i - 7 - lag >= 0 and chunk[i - 7 : i + 1] == chunk[i - 7 - lag : i + 1 - lag] for lag in range(1, 37)) if i >= 7 else False for i in range(len(chunk))]
        chunks.append([b + 256 * a for b, a in zip(chunk, again, strict=True)] + [PADDING] * (CHUNK - len(chunk)))
    return chunks


def test_chunks_cover_every_byte_and_mark_repeats():
    r = random.Random(1)
    texts = ["", "a", "x" * 256, "é" * 129, "hello hello hello " * 40, "".join(r.choices("ab ", k=1000)), "".join(map(chr, r.choices(range(33, 500), k=700)))]
    for _, _, data, offsets in text_blocks(pa.array(texts)):
        got = [[] for _ in texts]
        for document, symbols in chunk_symbols(data, offsets):
            for d, row in zip(document, symbols.tolist(), strict=True):
                got[d].append(row)
    assert got == [symbols_by_hand(t) for t in texts]


def test_gradients_equal_differences():
    r = np.random.default_rng(2)
    network = ByteNetwork.random()
    for name in ("embedding", "filters", "bias", "output"):
        setattr(network, name, getattr(network, name).astype(np.float64))
    chunks = [r.integers(0, PADDING, (k, CHUNK)).astype(np.int16) for k in (1, 3)]
    labels, weights = np.array([1.0, 0.0]), np.array([1.0, 2.0])

    def loss():
        found = []
        for own in chunks:
            best, _ = network.respond(own)
            found.append(np.append(best.max(axis=0), best.mean(axis=0)))
        p = sigmoid(network.logits(np.array(found)))
        return float((weights * -(labels * np.log(p) + (1 - labels) * np.log(1 - p))).mean())

    for parameter, gradient in zip((network.embedding, network.filters, network.bias, network.output), network.gradients(chunks, labels, weights), strict=True):
        for place in np.argsort(-np.abs(gradient).ravel())[:6]:
            flat, old = parameter.reshape(-1), parameter.reshape(-1)[place]
            flat[place] = old + 1e-6
            up = loss()
            flat[place] = old - 1e-6
            slope = (up - loss()) / 2e-6
            flat[place] = old
            assert gradient.ravel()[place] == pytest.approx(slope, rel=2e-2, abs=1e-5)
    assert GROUP * 2 <= CHUNK - CHUNK_STEP


def text(i, good):
    """Made-up prose, or made-up junk."""
    r = random.Random(i)
    words = ["".join(r.choices("abcdefghijklmno", k=r.randint(2, 8))) for _ in range(r.randint(20, 150))]
    return " ".join(words) + "." if good else " ".join(f"{w.upper()}!!" if i % 3 else f"{w} {w} {w} {w}" for w in words)


def test_unseen_documents_and_odd_rows(spark):
    rows = [(i, text(i, i % 2), i % 2) for i in range(400)]
    documents = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q, None) for i, _, q in rows], "doc_id long, quality int, toxic int")
    odd = [(1000 + i, text(5000 + i, i % 2)) for i in range(60)] + [(2000, None), (2001, ""), (2001, ""), (None, "x"), (2002, text(3, 1) * 900)]
    new = spark.createDataFrame([(i, t, "x") for i, t in odd], "doc_id long, text string, predicted string")
    got = score_quality(documents.unionByName(new.select("doc_id", "text")), labels).collect()
    assert len(got) == 400 + len(odd) and all(0 <= r["score"] <= 1 for r in got)
    by_id = {r["doc_id"]: r for r in got}
    assert sum(by_id[1000 + i]["predicted"] == i % 2 for i in range(60)) >= 58
    assert by_id[2000]["score"] == by_id[2001]["score"]
    assert score_quality(new.limit(0), labels).count() == 0
    assert {r["predicted"] for r in score_quality(new, labels.limit(0)).collect()} == {1}
