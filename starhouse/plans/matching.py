"""Suggestions for ERP ids that match no customer: customer numbers one typing error away."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.text import norm
from starhouse.plans import silver as S
from starhouse.session import DEFAULT_AS_OF


def with_one_left_out(text: Column) -> Column:
    """The text and all that is left of it without one of its characters."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    shorter = F.transform(places, lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))
    return F.array_distinct(F.concat(F.array(text), shorter))


def one_error_apart(a: Column, b: Column) -> Column:
    """Whether one character is inserted, removed or replaced, or two neighbouring ones are swapped."""
    swapped = F.exists(
        F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))),
        lambda i: F.concat(F.substr(a, F.lit(1), i - 1), F.substr(a, i + 1, F.lit(1)), F.substr(a, i, F.lit(1)), F.substr(a, i + 2)) == b,
    )
    return (a != b) & ((F.levenshtein(a, b) == 1) | ((F.length(a) == F.length(b)) & swapped))


def similar_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """All pairs of distinct texts, ``erp_id`` of ``left`` and ``number`` of ``right``, that are one error apart.

    Two such texts become equal when at most one character is left out of each. So they meet in an
    ordinary join, where every text has as many rows as characters, and few others meet there.
    """
    a = left.select("erp_id", F.explode(with_one_left_out(F.col("erp_id"))).alias("_rest"))
    b = right.select("number", F.explode(with_one_left_out(F.col("number"))).alias("_rest"))
    return a.join(b, "_rest").where(one_error_apart(F.col("erp_id"), F.col("number"))).select("erp_id", "number").distinct()


def suggest_customers(customers: DataFrame, ids: DataFrame, source: str) -> DataFrame:
    """For each of ``ids`` (cid) without a customer, the customers whose number is one error away.

    Ids compare upper-cased and without trailing spaces; NULL ids have no row. ``already_matched``
    marks customers whose own number the source has too, which makes them less likely owners.
    """
    numbers = customers.select(F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_number"), norm("cst_key").alias("number"))
    counted = ids.groupBy(norm("cid").alias("erp_id")).agg(F.count("*").alias("erp_rows")).where("erp_id is not null")
    unmatched = counted.join(numbers.select(F.col("number").alias("erp_id")), "erp_id", "left_anti")
    pairs = similar_pairs(unmatched, numbers.where("number is not null").select("number").distinct())
    known = counted.select(F.col("erp_id").alias("number"), F.lit(True).alias("_known"))
    found = pairs.join(known, "number", "left").join(numbers, "number").select("erp_id", "customer_id", "customer_number", F.coalesce("_known", F.lit(False)).alias("already_matched"))
    return unmatched.join(found, "erp_id", "left").select(F.lit(source).alias("source"), "erp_id", "erp_rows", "customer_id", "customer_number", "already_matched")


def erp_id_suggestions(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Suggestions for the ids of both ERP tables."""
    customers = S.silver_customers(spark, tables_dir, as_of)
    demographics = suggest_customers(customers, S.silver_demographics(spark, tables_dir, as_of), "demographics")
    return demographics.unionByName(suggest_customers(customers, S.silver_locations(spark, tables_dir, as_of), "locations"))
