import random
import re
from collections import Counter

import pytest

from starhouse.llm import collocations as C


def brute_force(rows, least, most_words=3, phrases=2000):
    """The same by counting every phrase of every text in Python."""
    counts = {}
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, most_words + 1):
                own.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        total = sum(n for words, n in f.items() if len(words) == 1)
        known = {words: n for words, n in f.items() if len(words) > 1 and n >= least}
        covered = {inner for words, n in known.items() if len(words) > 2 for inner in (words[:-1], words[1:]) if 100 * n >= 50 * f[inner]}
        scored = []
        for words, a in known.items():
            if words not in covered:
                score, k = min((1000000 * a * a // (f[words[:k]] * f[words[k:]]), k) for k in range(1, len(words)))
                scored.append((-score, -a, " ".join(words).encode(), f[words[:k]], f[words[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:phrases], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(found)


def random_rows(n, seed):
    random.seed(seed)
    words = ["New", "York", "the", "of", "in", "é", "Zürich", "a", "b|", "new\tyork", "York,", "city.", "x\ny", "Ω"]
    return [(" ".join(random.choices(words, k=random.randint(0, 60))), random.choice(["en", "de", None])) for _ in range(n)]


@pytest.mark.parametrize("most_words", [2, 3, 4])
def test_equals_counting_every_phrase(spark, most_words):
    rows = [*random_rows(300, 1), (None, "en"), ("", "de"), ("one two three " * 2000, "fr"), ("  ", "xx")]
    table = spark.createDataFrame([(text, lang, "clash") for text, lang in rows], "text string, lang string, phrase string").repartition(5)
    got = sorted(map(tuple, C.find_collocations(table, most_words=most_words).collect()))
    assert got == brute_force(rows, 10, most_words) and len(got) > 10


def test_phrases_that_become_frequent_late(spark):
    # Made-up texts: each pair of words stands ten times in all, in few documents, so it crosses the threshold at any step.
    rows = [(f"w{i % 50} v{i % 50} u{i % 50}", "en") for i in range(500)]
    got = sorted(map(tuple, C.find_collocations(spark.createDataFrame(rows, "text string, lang string").repartition(3)).collect()))
    assert got == brute_force(rows, 10) and len(got) == 50


def test_scores_beyond_64_bits(spark):
    a, left, right = 3_000_000_000, 3_000_000_001, 3_000_000_007
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(C.score_of_cut().alias("score")).first()
    assert row.score == 1000000 * a * a // (left * right)


def test_no_rows(spark):
    assert C.find_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
