"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, as (node, component).

    ``links`` has two bigint columns, ``a`` and ``b``; direction, repeats and loops don't
    matter, nodes without links are not returned. Links are rewired towards the smallest known
    neighbour, first those to larger nodes, then those to smaller ones, until every component is
    a star around its smallest node. That takes a number of rounds that grows with the
    logarithm of the graph's size. Only a count and a checksum reach Spark's driver; every round
    is a reliable checkpoint, so a lost executor costs at most that round.
    """
    ensure_checkpoint_dir(links.sparkSession)
    current = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct().checkpoint()
    state = _checksum(current)
    while True:
        current = _towards_smaller(_towards_larger(current)).checkpoint()
        previous, state = state, _checksum(current)
        if state == previous:
            break
    centres = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(centres)


def _checksum(links: DataFrame) -> tuple[int, str]:
    row = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], str(row["h"])


def _shuffled_anew(smallest: DataFrame) -> DataFrame:
    """The same rows under a computed key. Spark splits a hot key only in a join of two fresh shuffles."""
    return smallest.withColumn("u", F.col("u").bitwiseXOR(F.lit(0)))


def _towards_larger(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node next to it, or to the node itself."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(_shuffled_anew(smallest), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _towards_smaller(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(_shuffled_anew(smallest), "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()
