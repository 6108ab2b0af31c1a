import random

import numpy as np
import pytest

from starhouse.llm.toxicity import maximal_segments, score_toxicity

PLAIN = "The ferry leaves the old harbour at {} and the crew waves to the people on the pier before the long crossing".split()


def recursive_segments(scores, shift=0):
    """The definition: take the best segment, then do the same on either side of it."""
    best = max(((sum(scores[a : b + 1]), -(b - a), -a, a, b) for a in range(len(scores)) for b in range(a, len(scores))), default=(0,))
    if best[0] <= 0:
        return []
    total, _, _, a, b = best
    return recursive_segments(scores[:a], shift) + [(a + shift, b + shift, total)] + recursive_segments(scores[b + 1 :], shift + b + 1)


def test_linear_scan_finds_the_segments_of_the_definition():
    random.seed(3)
    for _ in range(300):
        scores = np.array([random.gauss(-0.4, 1.5) for _ in range(random.randint(1, 25))])
        positive = np.flatnonzero(scores > 0)
        running = np.cumsum(scores)
        found = [(positive[a], positive[b], s) for a, b, s in maximal_segments(running[positive] - scores[positive], running[positive])]
        expected = recursive_segments(list(scores))
        assert [x[:2] for x in found] == [x[:2] for x in expected]
        assert np.allclose([x[2] for x in found], [x[2] for x in expected])


def sentence(i, insult=None):
    """Made-up text; the made-up insults stand in for toxic words."""
    words = [*PLAIN, f"number{i % 17}", f"deck{i % 5}"]
    random.Random(i).shuffle(words)
    if insult:
        words.insert(4, insult)
        words.insert(9, insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def tables(spark):
    insults = ["glorpan", "glorpish", "Snirk"]
    rows = [(i, sentence(i, insults[i % 3] if i % 4 == 0 else None), int(i % 4 == 0)) for i in range(240)]
    return spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"), spark.createDataFrame([(i, 1, t) for i, _, t in rows], "doc_id long, quality int, toxic int")


def test_unseen_documents_and_odd_rows(spark, tables):
    documents, labels = tables
    odd = [(1000, None), (1001, ""), (1002, "!?"), (1003, sentence(5, "SNIRK")), (1004, sentence(6, "glorpest")), (1005, sentence(7)), (1005, sentence(7)), (1006, (sentence(8) + " ") * 4000 + "snirk " * 9), (None, "snirk")]
    new = spark.createDataFrame([(i, t, "x") for i, t in odd], "doc_id long, text string, score string")
    got = score_toxicity(documents.unionByName(new.select("doc_id", "text")), labels).collect()
    assert len(got) == 240 + len(odd)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in got)
    by_id = {r["doc_id"]: r for r in got}
    assert [by_id[i]["predicted"] for i in range(1000, 1006)] == [0, 0, 0, 1, 1, 0]
    assert by_id[1003]["passages"] and "SNIRK" in by_id[1003]["passages"][0]
    assert "snirk" in by_id[1006]["passages"][-1]
    assert score_toxicity(new, labels).count() == len(odd)


def test_no_rows_and_no_labels(tables):
    documents, labels = tables
    assert score_toxicity(documents.limit(0), labels).count() == 0
    assert {r["predicted"] for r in score_toxicity(documents, labels.limit(0)).collect()} == {0}
