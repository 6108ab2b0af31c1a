"""Surrogate keys that stay stable across loads.

The stored key map assigns each natural id a surrogate key. A new load keeps
every known id's key and numbers ids seen for the first time after the
highest stored key, in id order, so keys stay unique and gap-free. Only the
new ids are globally ordered (by the gap-free key operator); known ids are a
plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.operators.keys import assign_gap_free_key
from starhouse.sources.sinks import VersionedTable


def merge_key_map(previous: DataFrame, current_ids: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """New key map for ``current_ids``: ``id_col``, ``key_col`` and ``is_new``.

    ``previous`` holds ``id_col`` and ``key_col`` with keys 1..M. Ids absent
    from ``current_ids`` are dropped from the output, their keys are not reused.
    """
    ids = current_ids.select(id_col).filter(F.col(id_col).isNotNull()).distinct()
    top = previous.agg(F.coalesce(F.max(key_col), F.lit(0)).cast("long")).first()[0]
    known = ids.join(previous.select(id_col, key_col), id_col).withColumn("is_new", F.lit(False))
    fresh = ids.join(previous.select(id_col), id_col, "left_anti")
    numbered = assign_gap_free_key(fresh, [id_col], key_col, first_key=top + 1).withColumn("is_new", F.lit(True))
    return known.select(id_col, key_col, "is_new").unionByName(numbered.select(id_col, key_col, "is_new"))


def update_key_map(current_ids: DataFrame, root: str, id_col: str, key_col: str) -> DataFrame:
    """Merge the current ids into the key map stored under ``root``; return ``merge_key_map``'s rows.

    The stored map also keeps ids that are gone, so their keys are never given out again. It is
    replaced in one step: a run that stops before that leaves the old map, and the next run
    numbers the same new ids alike.
    """
    spark = current_ids.sparkSession
    table = VersionedTable(spark, root, "key_map")
    kind = current_ids.schema[id_col].dataType.simpleString()
    previous = table.read() if table.exists() else spark.createDataFrame([], f"{id_col} {kind}, {key_col} bigint")
    merged = merge_key_map(previous, current_ids, id_col, key_col)
    table.replace(previous.unionByName(merged.filter("is_new").select(id_col, key_col)))
    return merged
