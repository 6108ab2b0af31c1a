"""Joins on keys that the two source systems spell differently.

Keys are compared through :func:`starhouse.functions.norm` (case and trailing
spaces ignored). No broadcast hints are given for tables that grow with the
data: adaptive execution switches to a broadcast join only when the runtime
size is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``, and otherwise
keeps a sort-merge join whose skewed partitions it splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.text import norm


def left_join_normalized(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
) -> DataFrame:
    """Left outer join on ``norm(left_key) == norm(right_key)``.

    Every left row stays; several matches multiply it; NULL keys never match.
    The normalized key is computed once per side and dropped afterwards.
    """
    lk, rk = "_jl_" + left_key, "_jr_" + right_key
    a = left.withColumn(lk, norm(left_key))
    b = right.withColumn(rk, norm(right_key))
    return a.join(b, F.col(lk) == F.col(rk), "left").drop(lk, rk)


def lookup_key(
    left: DataFrame,
    dimension: DataFrame,
    left_key: str,
    dim_key: str,
    surrogate: str,
    normalized: bool = False,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Add ``surrogate`` (and the ``carry`` attributes) from ``dimension`` to each left row.

    A left outer join; only the needed dimension columns take part, so the
    shuffled or broadcast side stays narrow.
    """
    extra = [F.col(c) for c in carry]
    if normalized:
        d = dimension.select(norm(dim_key).alias("_lk_dim"), F.col(surrogate), *extra)
        a = left.withColumn("_lk_left", norm(left_key))
    else:
        d = dimension.select(F.col(dim_key).alias("_lk_dim"), F.col(surrogate), *extra)
        a = left.withColumn("_lk_left", F.col(left_key))
    return a.join(d, F.col("_lk_left") == F.col("_lk_dim"), "left").drop("_lk_left", "_lk_dim")
