"""Stored surrogate keys over several loads. The ids are made up."""

from starhouse.plans.keymap import update_key_map
from starhouse.sources.sinks import VersionedTable


def load(spark, ids, root):
    rows = update_key_map(spark.createDataFrame([(i,) for i in ids], "id bigint"), root, "id", "key").collect()
    return {r.id: (r.key, r.is_new) for r in rows}


def test_keys_stay_and_are_never_reused(spark, tmp_path):
    root = str(tmp_path)
    assert load(spark, [30, 10, 20, 10, None], root) == {10: (1, True), 20: (2, True), 30: (3, True)}
    # A stopped load has written a version but not committed it.
    VersionedTable(spark, root, "key_map").stage(spark.createDataFrame([(5, 99)], "id bigint, key bigint"))
    assert load(spark, [20, 5, 40], root) == {20: (2, False), 5: (4, True), 40: (5, True)}
    assert load(spark, [30, 50], root) == {30: (3, False), 50: (6, True)}
    assert load(spark, [30, 50], root) == {30: (3, False), 50: (6, False)}
