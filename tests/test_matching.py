"""Suggestions against a comparison of every id with every customer number."""

import random

from starhouse.plans import gold, matching


def apart(a, b):
    if a == b:
        return False
    edits = {a[:i] + a[i + 1 :] for i in range(len(a))} | {a[:i] + a[i + 1 : i + 2] + a[i : i + 1] + a[i + 2 :] for i in range(len(a) - 1)}
    same_but_one = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
    return b in edits or same_but_one or a in {b[:i] + b[i + 1 :] for i in range(len(b))}


def expected(customers, ids, source):
    def form(text):
        return None if text is None else text.upper().rstrip(" ")

    forms = [form(i) for i in ids if i is not None]
    numbers = [(i, key, form(key)) for i, key in customers]
    rows = set()
    for erp_id in set(forms) - {n for _, _, n in numbers}:
        found = {(source, erp_id, forms.count(erp_id), i, key, n in forms) for i, key, n in numbers if n is not None and apart(erp_id, n)}
        rows |= found or {(source, erp_id, forms.count(erp_id), None, None, None)}
    return rows


def test_equals_comparing_all_pairs(spark):
    random.seed(6)
    texts = ["".join(random.choices("AB1é", k=random.randint(0, 5))) for _ in range(150)]
    customers = [*enumerate(texts[:70]), (100, "ab1 "), (101, None), (102, "AB1")]
    ids = [*texts[70:], *texts[70:80], None, "b1a", "AB1"]
    got = matching.suggest_customers(spark.createDataFrame(customers, "cst_id long, cst_key string"), spark.createDataFrame([(i,) for i in ids], "cid string"), "s")
    rows = list(map(tuple, got.collect()))
    assert len(rows) == len(set(rows)) and set(rows) == expected(customers, ids, "s")


def test_ids_of_the_extracts(spark, odd):
    silver = gold.silver_frames(spark, odd)
    customers = [(r.cst_id, r.cst_key) for r in silver["crm_cust_info"].collect()]
    want = set()
    for source, name in (("demographics", "erp_cust_az12"), ("locations", "erp_loc_a101")):
        want |= expected(customers, [r.cid for r in silver[name].collect()], source)
    assert set(map(tuple, matching.erp_id_suggestions(spark, odd).collect())) == want
