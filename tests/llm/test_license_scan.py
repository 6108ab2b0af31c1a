import random
import re

from starhouse.llm.license_scan import NOTICES, scan_licenses

R = random.Random(31)
WORDS = ["".join(R.choices("abcdefghijklm", k=R.randint(2, 8))) for _ in range(900)] + ["license", "under", "the", "version", "licensed", "work", "this", "is"]


def shingle_set(text):
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    return [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))] if words else []


def by_hand(text):
    """Every place of the text is compared with every notice."""
    found = {}
    own = shingle_set(text or "")
    for name, notice in NOTICES:
        held = set(shingle_set(notice))
        for i in range(len(own)):
            here = set(own[i : i + len(held)])
            share = len(held & here) / len(held)
            if share >= 0.8 and all(s in here for s in held if any(c.isdigit() for w in s for c in w)):
                found[name] = max(share, found.get(name, 0))
    return found


def test_notices_equal_a_comparison_of_every_place(spark):
    rows = []
    for i in range(250):
        text = " ".join(R.choices(WORDS, k=R.randint(0, 150)))
        for _, notice in R.sample(NOTICES, R.choice([0, 0, 1, 2])):
            words = notice.split()
            if R.random() < 0.3:  # a changed notice
                words[R.randrange(len(words))] = R.choice(WORDS)
            text += R.choice([". ", "\n# "]) + " ".join(words).upper() + ".\n" + " ".join(R.choices(WORDS, k=R.randint(0, 90)))
        rows.append((i, text, "x"))
    # Made-up odd rows.
    rows += [(900, None, "x"), (901, "", "x"), (902, " ! ", None), (903, "word " * 50_000 + NOTICES[3][1], "x"), (904, "MIT", "x")]
    got = {}
    for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, license string")).collect():
        got.setdefault(r["doc_id"], {})[r["license"]] = r["containment"]
    expected = {i: found for i, text, _ in rows if i != 903 and (found := by_hand(text))} | {903: {"Apache-2.0": 1.0}}
    assert len(expected) > 80
    assert {i: set(f) for i, f in got.items()} == {i: set(f) for i, f in expected.items()}


def test_nothing_to_scan_and_repeated_rows(spark):
    row = (1, "Released under the MIT License.")
    schema = "doc_id long, text string"
    assert scan_licenses(spark.createDataFrame([], schema)).count() == 0
    assert scan_licenses(spark.createDataFrame([row], schema), notices=[("X", "words that stand nowhere in it")]).count() == 0
    assert [tuple(r) for r in scan_licenses(spark.createDataFrame([row, row, (None, row[1])], schema)).orderBy("doc_id").collect()] == [(None, "MIT", 1.0), (1, "MIT", 1.0)]


def test_very_long_text_of_one_notice(spark):
    # Made-up text: one notice again and again, and another one far behind.
    text = "Released under the MIT License.\n" * 100_000 + "Licensed under the Apache License, Version 2.0"
    found = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert {(r["license"], r["containment"]) for r in found} == {("MIT", 1.0), ("Apache-2.0", 1.0)}
