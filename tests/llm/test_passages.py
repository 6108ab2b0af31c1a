import random
import re

import numpy as np

from starhouse.llm.passages import remove_repeated_passages
from starhouse.llm.text_arrays import span_hashes

R = random.Random(11)
VOCABULARY = ["".join(R.choices("abcdefghijklmnop", k=R.randint(2, 7))) for _ in range(3000)]


def prose(n_words):
    """Made-up sentences of 1 to 30 words."""
    words, out = R.choices(VOCABULARY, k=n_words), []
    while words:
        k = R.randint(1, 30)
        out.append(" ".join(words[:k]) + R.choice([".", "!", "?", ".\n"]))
        words = words[k:]
    return " ".join(out)


def word_hash(word):
    data = np.frombuffer("".join(c.lower() if c.isascii() else c for c in word).encode(), dtype=np.uint8)
    return int(span_hashes(data, np.array([0]), np.array([len(data)]))[0])


def pieces(sentence):
    """A sentence's words, cut after the smallest hash of any twelve words that aren't its end."""
    hashes = [word_hash(w[0]) for w in sentence]
    cuts = {min(range(a, a + 12), key=hashes.__getitem__) + 1 for a in range(len(sentence) - 12)}
    places = [0, *sorted(cuts), len(sentence)]
    return [sentence[a:b] for a, b in zip(places, places[1:], strict=False)]


def cut_by_hand(texts):
    """The definition: compare all runs of all documents, in order of document and place."""
    units, runs = {}, []
    for i, text in sorted(texts.items()):
        own, current = [], []
        words = list(re.finditer(r"[^\x20\x09-\x0D]+", text))
        for k, w in enumerate(words):
            current.append(w)
            gap = text[w.end() : words[k + 1].start()] if k + 1 < len(words) else "\n"
            if w[0][-1] in ".!?" or "\n" in gap:
                own += pieces(current)
                current = []
        units[i] = own
        size = [len(u) for u in own]
        found = set()
        for a in range(len(own)):
            found.update([(a, b) for b in range(a, len(own)) if sum(size[a : b + 1]) >= 30][:1])
            found.update([(b, a) for b in range(a, -1, -1) if sum(size[b : a + 1]) >= 30][:1])
        runs += [(tuple(w[0].lower() for u in own[a : b + 1] for w in u), i, a, b) for a, b in sorted(found)]
    seen, gone = set(), {i: set() for i in texts}
    for words, i, a, b in runs:
        if words in seen:
            gone[i].update(range(a, b + 1))
        seen.add(words)
    result = {}
    for i, own in units.items():
        places = [u[0].start() for u in own] + [len(texts[i])]
        result[i] = texts[i][: places[0]] + "".join(texts[i][places[k] : places[k + 1]] for k in range(len(own)) if k not in gone[i])
    return result, gone


def test_result_equals_a_comparison_of_all_runs(spark):
    shared = [prose(60) for _ in range(4)]
    texts = {i: prose(R.randint(0, 120)) for i in range(60)}
    for i in range(0, 60, 3):
        texts[i] = f"{texts[i]}\n{shared[i % 4]}\n{prose(40)}"
    texts[100] = texts[7] + "\n" + texts[7]
    texts[101] = shared[0].upper()
    expected, gone = cut_by_hand(texts)
    got = {r["doc_id"]: r for r in remove_repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert {i: r["text"] for i, r in got.items()} == expected
    assert {i: r["removed_sentences"] for i, r in got.items()} == {i: len(g) for i, g in gone.items()}
    assert got[101]["text"] == "" and all(got[i]["removed_sentences"] for i in range(12, 60, 3))
    assert not any(got[i]["removed_sentences"] for i in range(60) if i % 3)


def test_passages_within_a_line(spark):
    """Without marks that end a sentence, and behind and before any number of other words."""
    for mark in ("", ".\u201d", "\u0964", "\u061f"):
        passage = [w + (mark if k % 9 == 8 else "") for k, w in enumerate(R.choices(VOCABULARY, k=100))]
        texts = {i: " ".join([*R.choices(VOCABULARY, k=i), *passage, *R.choices(VOCABULARY, k=3 * i % 14)]) for i in range(26)}
        texts[26] = " ".join(["Other", *passage[:70], "words"]).upper()
        expected, _ = cut_by_hand(texts)
        got = {r["doc_id"]: r["text"] for r in remove_repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
        assert got == expected and got[0] == texts[0]
        assert all(len(got[i].split()) <= i + 3 * i % 14 + 24 for i in range(1, 26))
        assert len(got[26].split()) <= 2 + 24


def test_odd_rows(spark):
    passage = prose(80)
    rows = [(1, passage, None, 1), (1, passage, None, 1), (2, None, "x", 2), (3, "", "x", 3), (None, passage, "x", 4), (4, "  " + passage + " end", "é", 5), (5, (prose(50) + " ") * 2000, "x", 6)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, runs string, removed_sentences int")).collect()
    assert len(got) == len(rows) and set(got[0].asDict()) == {"doc_id", "text", "runs", "removed_sentences"}
    by_id = {r["doc_id"]: r for r in got}
    assert [by_id[i]["text"] for i in (1, 2, 3, None)] == [passage, None, "", passage]
    assert by_id[4]["text"] == "  end" and by_id[4]["runs"] == "é"
    assert 50 <= len(by_id[5]["text"].split()) < 150
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
