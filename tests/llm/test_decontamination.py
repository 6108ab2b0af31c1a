import random

import numpy as np
import pytest

from starhouse.llm.decontamination import common_subsequence, find_leaks, searchers, summarize_corpus, terms_of
from starhouse.llm.text_arrays import NOT_ALPHANUMERIC, find_words

R = random.Random(21)
COMMON = ["the", "of", "and", "a", "to", "in"]
RARE = ["".join(R.choices("abcdefghijklmnoprstu", k=R.randint(4, 9))) for _ in range(4000)]


def prose(n):
    """Made-up text with frequent and rare words."""
    return " ".join(R.choice(COMMON) if R.random() < 0.4 else R.choice(RARE) for _ in range(n))


def table_lcs(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        previous = row
        row = [0]
        for j, y in enumerate(b):
            row.append(previous[j] + 1 if x == y else max(row[-1], previous[j + 1]))
    return row[-1]


def test_common_subsequence_equals_the_table_method():
    for _ in range(500):
        a, b = ([R.randint(0, 6) for _ in range(R.randint(1, 40))] for _ in range(2))
        places = {x: sum(1 << i for i, y in enumerate(a) if x == y) for x in a}
        assert common_subsequence(places, len(a), b) == table_lcs(a, b)


@pytest.fixture(scope="module")
def tables(spark):
    items = [prose(R.randint(15, 60)) for _ in range(60)] + ["seven small words stand in this item", "", None]
    documents, planted = {}, set()
    for i in range(300):
        text = prose(R.randint(5, 300))
        if i % 3 == 0:
            item = R.randrange(61)
            leak = items[item]
            if i % 2 and item < 60:  # a paraphrase: some words replaced or left out
                words = leak.split()
                for k in R.sample(range(len(words) - 5), len(words) // 8):
                    words[k] = R.choice([*RARE, ""])
                leak = " ".join(words)
            text = f"{text}\n{leak.capitalize()}, {prose(R.randint(0, 200))}"
            planted.add((i, item))
        documents[i] = text
    return documents, items, planted


def test_planted_leaks_are_found_and_nothing_else(spark, tables):
    documents, items, planted = tables
    odd = [(1000, None), (1001, ""), (1002, "?!"), (1003, prose(60_000) + " " + items[0])]
    rows = spark.createDataFrame([(i, t, "x") for i, t in [*documents.items(), *odd]], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_leaks(rows, benchmark).collect()}
    planted = planted | {(1003, 0)}
    assert found <= planted
    assert len(found & planted) >= 0.95 * len(planted)


def test_paraphrases_are_found_wherever_they_begin(spark):
    """Made-up paraphrases that keep 65 to 85 % of an item's words, and its last five."""
    items = [prose(n) for n in (5, 7, 9, 10, 11, 13, 15, 16, 18, 20, 24, 30, 45, 60) for _ in range(3)]
    documents, planted = [], set()
    for item, text in enumerate(items):
        for lead in range(10):
            for kept in (0.65, 0.75, 0.85):
                words = text.split()
                for k in R.sample(range(max(len(words) - 5, 2)), min(int((1 - kept) * len(words) + 1e-9), max(len(words) - 5, 2))):
                    words[k] = R.choice(RARE)
                planted.add((len(documents), item))
                documents.append((len(documents), f"{prose(20 + lead)} {' '.join(words)} {prose(40)}"))
    found = find_leaks(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    pairs = {(r["doc_id"], r["item_id"]) for r in found.collect()}
    by_length = {}
    for document, item in planted:
        by_length.setdefault(len(items[item].split()), []).append((document, item) in pairs)
    assert min(sum(own) / len(own) for own in by_length.values()) >= 0.9, {k: sum(v) / len(v) for k, v in by_length.items()}
    longer = {i for i, text in enumerate(items) if len(text.split()) >= 15}
    assert {p for p in pairs if p[1] in longer} == {p for p in planted if p[1] in longer}


def test_the_latent_space_is_fitted_on_the_passages_of_all_documents(spark):
    texts = [prose(n) for n in R.choices(range(1, 60), k=3000)]
    corpus = summarize_corpus(spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, ""])], "doc_id long, text string").repartition(5))
    passages = [t.split()[low : low + 20] for t in texts for low in range(0, max(-(-len(t.split()) // 5) - 4, 0) * 5 + 1, 5)]
    assert corpus.passages == len(passages)
    # Random signs cancel out between passages, so the squares keep their sum.
    squares = sum(p.count(word) ** 2 for p in passages for word in set(p))
    assert np.square(corpus.mixtures).sum() == pytest.approx(squares, rel=0.1)


def test_words_of_every_document_have_a_place_in_the_latent_space(spark):
    rare = [f"rareword{i}" for i in range(3000)]
    documents = spark.createDataFrame([(i, f"the {word} of the {R.choice(RARE)}") for i, word in enumerate(rare)], "doc_id long, text string")
    [(_, space)] = searchers(documents, spark.createDataFrame([(1, prose(30))], "item_id long, text string"))
    data = np.frombuffer(" ".join(rare).encode(), dtype=np.uint8)
    terms = terms_of(find_words(data, np.array([0, len(data)]), NOT_ALPHANUMERIC))
    assert np.any(space[terms] != 0, axis=1).mean() > 0.99


def test_empty_tables(spark):
    some, none = spark.createDataFrame([(1, prose(40))], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(some, none).count() == 0
    assert find_leaks(some.limit(0), some.toDF("item_id", "text")).count() == 0
    assert find_leaks(some.union(some), some.toDF("item_id", "text")).count() == 2
