import random

import pyarrow as pa
import pytest

from starhouse.llm.language_id import LANE_BYTES, CrossParser, identify_languages
from starhouse.llm.text_arrays import text_blocks

SYLLABLES = {"aa": "ka lo mi ru te so", "bb": "schn gro üb ell ank int", "cc": "ção nhe ar pel iu oz"}


def made_up(lang, i, words=40):
    """Text of an invented language."""
    r = random.Random(f"{lang}{i}")
    return " ".join("".join(r.choices(SYLLABLES[lang].split(), k=r.randint(1, 4))) for _ in range(words)) + "."


def phrases_by_hand(text, known):
    """Greedy longest phrases, found with plain substring search."""
    count, phrase = 0, ""
    for c in text:
        if phrase + c in known:
            phrase += c
        else:
            count, phrase = count + 1, c if c in known else ""
    return count


def test_phrase_counts_equal_substring_search():
    random.seed(1)
    texts = {k: "".join(random.choices("abc", [5, 3, 1], k=200)) for k in "xy"}
    parser = CrossParser({k: v.encode() for k, v in texts.items()})
    documents = ["", "abcabc", "zzz", "aabbz" * 9, "".join(random.choices("abcd", k=LANE_BYTES - 1))]
    for _, _, data, offsets in text_blocks(pa.array(documents)):
        got = parser.phrases(data, offsets)
    for row, text in zip(got, documents, strict=True):
        # The last phrase of a lane is counted too.
        assert row.tolist() == [phrases_by_hand(text, texts[k]) + bool(text) for k in "xy"]


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame([(i, made_up(lang, i), lang) for i in range(30) for lang in SYLLABLES], "doc_id long, text string, lang string")


def test_new_documents_of_each_language(spark, labelled):
    new = [(n, made_up(lang, n), lang) for n, lang in enumerate(list(SYLLABLES) * 10, 1000)]
    got = {r["doc_id"]: r for r in identify_languages(spark.createDataFrame(new, "doc_id long, text string, lang_pred string"), labelled).collect()}
    assert all(got[n]["lang_pred"] == lang and 0.5 < got[n]["score"] <= 1 for n, _, lang in new)


def test_odd_rows(spark, labelled):
    odd = [(1, None), (2, ""), (3, "123 !? \n"), (4, "🙂 🙂"), (5, made_up("bb", 5).upper()), (6, made_up("cc", 6, 50_000)), (7, "漢字"), (8, "k"), (8, "k")]
    rows = identify_languages(spark.createDataFrame(odd, "doc_id long, text string"), labelled).collect()
    got = {r["doc_id"]: r["lang_pred"] for r in rows}
    assert len(rows) == len(odd)
    assert [got[i] for i in range(1, 7)] == ["und"] * 4 + ["bb", "cc"]
    assert got[7] in SYLLABLES and got[8] in SYLLABLES


def test_nothing_to_learn_from_and_no_rows(spark, labelled):
    assert identify_languages(labelled.limit(0)).count() == 0
    without = labelled.selectExpr("doc_id", "text", "cast(null as string) lang")
    assert {(r["lang_pred"], r["score"]) for r in identify_languages(without).collect()} == {("und", 0.0)}
