"""Items found together in baskets, counted by one self-join.

A basket of n distinct items gives n * (n - 1) / 2 pairs, so this suits baskets of bounded size,
such as orders. Only the k best pairs of each task reach the final sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_item_pairs(memberships: DataFrame, basket_col: str, item_col: str, k: int = 100) -> DataFrame:
    """The ``k`` item pairs found together in the most baskets.

    ``memberships`` has one row per (basket, item) occurrence; repeats count
    once. Returns ``item_a < item_b``, ``basket_count`` and ``support``
    (basket_count over all distinct baskets), ranked by count descending,
    then ``item_a``, then ``item_b``; fewer rows if fewer pairs exist.
    """
    baskets = memberships.select(F.col(basket_col).alias("_b"), F.col(item_col).alias("_i")).filter(F.col("_b").isNotNull())
    total = baskets.select("_b").distinct().count()
    held = baskets.filter(F.col("_i").isNotNull()).distinct()
    counts = (
        held.withColumnRenamed("_i", "item_a")
        .join(held.withColumnRenamed("_i", "item_b"), "_b")
        .filter(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("basket_count"))
    )
    top = counts.orderBy(F.col("basket_count").desc(), "item_a", "item_b").limit(k)
    return top.withColumn("support", (F.col("basket_count") / F.lit(total)).cast("double"))
