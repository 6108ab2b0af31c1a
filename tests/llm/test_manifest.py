import hashlib
import random

from pyspark.sql import functions as F

from starhouse.llm import manifest as M

DDL = "doc_id long, source string, lang string, n_chars long, text string, leaf string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(nodes):
    """Root of ``nodes`` and the siblings of each, level by level, in plain Python."""
    proofs, level, at = [[] for _ in nodes], list(nodes), list(range(len(nodes)))
    while len(level) > 1:
        for i, own in enumerate(at):
            run = own // 3 * 3
            proofs[i].append(("".join(level[run:own]), "".join(level[own + 1 : run + 3])))
        level = [sha("".join(level[k : k + 3])) for k in range(0, len(level), 3)]
        at = [own // 3 for own in at]
    return level[0], proofs


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in sources}
    trees = {s: tree([leaf(r) for r in own[s]]) for s in sources}
    root, above = tree([trees[s][0] for s in sources])
    return sorted((str(r[0]), leaf(r), trees[s][0], root, proof + above[i]) for i, s in enumerate(sources) for r, proof in zip(own[s], trees[s][1], strict=True))


def found(rows):
    return sorted((str(r.doc_id), r.leaf, r.subroot, r.root, [(s.before, s.after) for s in r.proof]) for r in rows)


def test_manifest_equals_plain_trees(spark):
    random.seed(4)
    # Made-up rows: one source with more than a block of rows, small ones, null and empty values, repeated rows.
    rows = [(i, "big", "en", i, f"text {i}\n", "clash") for i in range(2 * M.BLOCK + 5)]
    rows += [(i, random.choice([None, "", "ä", "z", "Z", "lone"][:5]), None, None, random.choice([None, "", "é\n"]), "clash") for i in range(3000, 3060)]
    rows += [(9999, "lone", "en", 1, "x", "clash"), (None, "z", "en", 1, "y", "clash"), (5, "z", "en", 1, "y", "clash"), (5, "z", "en", 1, "y", "clash"), (5, "z", "en", 1, "", "clash")]
    random.shuffle(rows)
    assert found(M.build_manifest(spark.createDataFrame(rows, DDL)).collect()) == expected(rows)


def test_more_sources_than_a_block(spark):
    rows = [(i, f"source {i}", "en", 1, "x", "") for i in range(M.BLOCK + 3)]
    assert found(M.build_manifest(spark.createDataFrame(rows, DDL)).collect()) == expected(rows)


def test_changed_copies_are_found(spark):
    rows = spark.createDataFrame([(i, "ab"[i % 2], "en", 1, f"{i}", "") for i in range(40)], DDL)
    received = F.when(F.col("doc_id") == 7, M.document_digest(F.lit("other"))).otherwise(M.document_digest())
    got = M.check_received(M.build_manifest(rows.withColumn("received", received), keep=("received",))).collect()
    assert {r.doc_id for r in got if not r.verified} == {7} and len(got) == 40
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_one_row_and_none(spark):
    one = [(1, None, None, None, None, "")]
    assert found(M.build_manifest(spark.createDataFrame(one, DDL)).collect()) == expected(one)
    assert M.build_manifest(spark.createDataFrame([], DDL)).count() == 0
