"""Distributed cumulative counts over a sorted value domain.

Scores such as "customers with a strictly greater value" need a running total
over all values in order. A window without a partition would do that in one
task; here the value histogram is globally sorted (range partitioned), pinned
by a reliable checkpoint, and every partition adds the total of the
partitions before it. Only one row per partition crosses to the broadcast
offsets table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.session import ensure_checkpoint_dir


def weight_before(histogram: DataFrame, value_col: str, weight_col: str, descending: bool = False) -> DataFrame:
    """Add ``before``: the total weight of all rows whose value sorts strictly earlier.

    ``histogram`` must hold one row per distinct non-NULL value. With
    ``descending`` the order is reversed, so ``before`` counts greater values.
    """
    spark = histogram.sparkSession
    ensure_checkpoint_dir(spark)
    v = F.col(value_col).desc() if descending else F.col(value_col).asc()
    ordered = histogram.orderBy(v).checkpoint(eager=True)
    with_part = ordered.withColumn("_part", F.spark_partition_id())
    totals = with_part.groupBy("_part").agg(F.sum(weight_col).alias("_total"))
    offsets = totals.select(
        "_part",
        F.coalesce(
            F.sum("_total").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    inside = Window.partitionBy("_part").orderBy(v).rowsBetween(Window.unboundedPreceding, -1)
    local = with_part.withColumn("_local", F.coalesce(F.sum(weight_col).over(inside), F.lit(0)))
    return local.join(F.broadcast(offsets), "_part").select(
        value_col, weight_col, (F.col("_offset") + F.col("_local")).cast("long").alias("before")
    )


def band_score(df: DataFrame, value_col: str, bands: int, higher_is_better: bool, total: int, name: str) -> DataFrame:
    """Score each row ``1..bands`` by how many rows have a strictly worse value.

    ``score = 1 + floor(bands * worse / total)``; equal values get equal scores.
    """
    hist = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_n"))
    ranked = weight_before(hist, value_col, "_n", descending=not higher_is_better)
    scores = ranked.select(
        value_col,
        (F.lit(1) + F.floor(F.lit(bands) * F.col("before") / F.lit(total))).cast("int").alias(name),
    )
    return df.join(scores, value_col, "left")
