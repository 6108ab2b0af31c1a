import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starhouse.llm.quality_rules import fit_classifier, judge_block, judge_documents
from starhouse.llm.text_arrays import text_blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    """The measures of one text, worked out word by word."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
    }


GOOD = "The harbour office opens at nine and closes when the last boat of number {} has come in from the islands. "
BAD = "WIN {} BIG!! CLICK!! NOW!! FREE!! PRIZE!! TODAY!! ONLY!! HURRY!! UP!! CALL!! US!! AGAIN!! "

# Texts made up for the test, some of them deliberately odd.
TEXTS = [
    None, "", " \t\n", "one", "ä ö ü é 漢字 🙂 a b c d e f", "a b c d e a b c d e", "a b c d e f a b c d e",
    "same line\nsame line\n\n\n same line\nsame line", "x|y <z> & 100% #1 * $", "\r\n\x0b\x0ctab\tend\n" * 3,
    "word " * 30_000, GOOD.format(1) * 2, GOOD.format(5), BAD.format(5), "lone\x00zero byte\n" * 2, "éé\néé\né",
]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, (GOOD if i % 2 else BAD).format(i), i % 2) for i in range(1000, 1120)]
    return spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"), spark.createDataFrame([(i, q, None) for i, _, q in rows], "doc_id long, quality int, toxic int")


def test_measures_equal_a_count_word_by_word(spark, labelled):
    documents, labels = labelled
    odd = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in judge_documents(documents.unionByName(odd), labels).collect()}
    assert len(got) == 120 + len(TEXTS)
    for i, text in enumerate(TEXTS):
        expected = by_hand(text)
        assert {k: got[i][k] for k in expected} == expected, repr(text)[:80]
        failed = expected["n_words"] < 10 or 100 * expected["n_repeat_words"] > 20 * expected["n_words"]
        assert got[i]["base_failed"] == failed
        assert not (failed and got[i]["kept"])


def test_classifier_separates_unseen_rows(spark, labelled):
    documents, labels = labelled
    new = [(i, (GOOD if i % 2 else BAD).format(i)) for i in range(1, 41)]
    both = documents.unionByName(spark.createDataFrame(new, "doc_id long, text string"))
    kept = {r["doc_id"]: r["kept"] for r in judge_documents(both, labels).collect()}
    assert all(kept[i] == bool(i % 2) for i, _ in new)


def test_no_labels_or_no_rows(spark, labelled):
    documents, labels = labelled
    empty = judge_documents(documents.limit(0), labels)
    assert empty.count() == 0
    assert all(r["kept"] for r in judge_documents(documents, labels.limit(0)).where("not base_failed").collect())


def test_repeated_rows_extra_columns_and_null_ids(spark, labelled):
    documents, labels = labelled
    row = (None, GOOD.format(3), 7, 0.5)
    extra = spark.createDataFrame([row, row], "doc_id long, text string, n_words int, kept double")
    got = judge_documents(extra, labels).collect()
    assert len(got) == 2 and got[0] == got[1] and got[0]["doc_id"] is None and got[0]["n_words"] == len(GOOD.split())


def test_result_types(spark, labelled):
    kinds = dict(judge_documents(*labelled).dtypes)
    assert kinds["n_words"] == "bigint" and kinds["kept"] == "boolean"


def test_neighbours_change_no_score():
    texts = [t or "" for t in TEXTS] + [(GOOD if i % 3 else BAD).format(i) for i in range(60)]
    labels = np.array([i % 3 > 0 for i in range(60)], dtype=np.float32)
    model = fit_classifier(pa.array(texts[-60:]), labels, 0.6)

    def scores(own):
        return [s for _, _, data, offsets in text_blocks(pa.array(own)) for s in judge_block(model, data, offsets)["quality_score"].tolist()]

    assert scores(texts) == pytest.approx([scores([text])[0] for text in texts], abs=1e-9)
