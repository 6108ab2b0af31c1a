import random

import numpy as np
from xxhash import xxh64_intdigest

from starhouse.llm import simhash
from starhouse.llm.components import connected_components
from starhouse.llm.simhash import drop_near_duplicates, fuzzy_keys, group_near_duplicates, near_links


def fingerprint_by_hand(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def components_by_hand(nodes, links):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_close_fingerprints_always_share_a_key():
    random.seed(4)
    base = [random.getrandbits(64) for _ in range(4000)]
    near = [x ^ sum(1 << i for i in random.sample(range(64), random.randint(1, 3))) for x in base]
    stored, _ = fuzzy_keys(np.array(base, dtype=np.uint64))
    _, looked_up = fuzzy_keys(np.array(near, dtype=np.uint64))
    assert all(set(a) & set(b) for a, b in zip(stored.tolist(), looked_up.tolist(), strict=True))


def test_links_equal_a_comparison_of_all_pairs(spark):
    random.seed(9)
    values = {0, (1 << 64) - 1}
    for _ in range(40):
        x = random.getrandbits(64)
        for _ in range(8):
            values.add(x)
            x ^= sum(1 << i for i in random.sample(range(64), random.randint(1, 4)))
    nodes = list(enumerate(sorted(values)))
    frame = spark.createDataFrame([(i, x - (1 << 64) if x >> 63 else x) for i, x in nodes], "node long, fingerprint long")
    expected = {(i, j) for i, x in nodes for j, y in nodes if i < j and (x ^ y).bit_count() <= 3}
    assert {tuple(r) for r in near_links(frame).collect()} == expected
    assert len(expected) > 100


def test_components_of_chains_stars_and_cycles(spark):
    random.seed(6)
    links = [(i, i + 1) for i in range(0, 60)] + [(200, i) for i in range(100, 140)] + [(300, 301), (301, 302), (302, 300), (7, 7), (300, 301)]
    random.shuffle(links)
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = components_by_hand({n for link in links for n in link}, links)
    assert got == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_of_texts(spark):
    r = random.Random(2)
    words = ["".join(r.choices("abcdefgh", k=5)) for _ in range(400)]
    long = [" ".join(r.choices(words, k=300)) for _ in range(12)]
    # Made-up rows: copies, near copies, odd spacing and case, empty and very long texts.
    texts = [*long, *long, *[t.replace(" ", "\n\t", 5).upper() for t in long], *[t + " changed" for t in long], None, "", " \n", "one", "One", "two words", "é É", "x y " * 200_000]
    rows = [(i * 3 + 5, t, "other") for i, t in enumerate(texts)] + [(5, texts[0], "other"), (None, long[1], "x"), (None, "only null ids", "x")]
    got = group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    prints = {i: fingerprint_by_hand(t) for i, t, _ in rows if i is not None}
    links = [(i, j) for i, x in prints.items() for j, y in prints.items() if i < j and (x ^ y).bit_count() <= 3]
    expected = components_by_hand(prints, links)
    assert len(got) == len(rows)
    for row in got:
        if row["doc_id"] is not None:
            assert row["fingerprint"] == f"{prints[row['doc_id']]:016x}"
            assert row["component_id"] == expected[row["doc_id"]]
    assert sorted((r["component_id"] for r in got if r["doc_id"] is None), key=str) == [8, None]


def test_one_row_of_each_group_stays(spark):
    """Made-up rows that share a doc_id without sharing a text, and rows without a doc_id."""
    r = random.Random(8)
    a, b, c, d = (" ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(200)) for _ in range(4))
    rows = [(1, a), (1, b), (1, a), (2, b), (3, c), (None, c), (None, d), (None, d), (None, a.upper())]
    for given in (rows, rows[::-1]):
        kept = drop_near_duplicates(spark.createDataFrame(given, "doc_id long, text string")).collect()
        assert sorted((tuple(k) for k in kept), key=str) == sorted([(1, a), (1, b), (3, c), (None, d)], key=str)


def test_no_rows(spark):
    assert group_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_without_id_link_others(spark, monkeypatch):
    # Made-up fingerprints: 0b1 and 0b1111111 are near only to the one between them, which has no id.
    rows = spark.createDataFrame([(8, 0b1), (None, 0b1111), (5, 0b1111111), (3, 0xFF << 40), (None, 0xFFFF << 30)], "doc_id long, fingerprint long")
    monkeypatch.setattr(simhash, "fingerprints", lambda documents, shingle_words: documents)
    got = {(r["doc_id"], r["component_id"]) for r in group_near_duplicates(rows).collect()}
    assert got == {(8, 5), (None, 5), (5, 5), (3, 3), (None, None)}
