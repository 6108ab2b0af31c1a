"""Approximate and sampled reports that stay cheap over the full fact.

- Distinct buyers use one HyperLogLog sketch per group, merged map-side. It
  starts as a list of hashes, so small groups are counted exactly.
- Revenue quantiles use ``percentile_approx`` (a mergeable quantile summary
  per group), so no group is ever sorted in one task.
- Heavy products are counted exactly with a map-side combined aggregation;
  the total comes from the aggregated counts, not a second scan.
- The audit sample keeps a row when a seeded hash of the row and its copy
  number falls under the sampling rate, so the same seed and input give the same rows whatever the
  partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.text import norm
from starhouse.plans import gold as G
from starhouse.plans import silver as S

# Two to this power registers: a relative error under 1 %.
SKETCH_BITS = 14
# Hash buckets of the sampler; the rate is kept / buckets.
SAMPLE_BUCKETS = 1_000_000


def build_approx_distinct_customers(flat: DataFrame) -> DataFrame:
    rows = flat.filter(F.col("customer_id").isNotNull()).select(
        F.year("order_date").alias("order_year"), norm("country").alias("country"), "customer_id"
    )
    return rows.groupBy("order_year", "country").agg(
        F.count(F.lit(1)).alias("exact_lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", SKETCH_BITS)).cast("double").alias("customers_est"),
    )


def build_approx_sales_quantiles(flat: DataFrame, accuracy: int = 10000) -> DataFrame:
    rows = flat.filter(F.col("sales").isNotNull())
    q = F.percentile_approx("sales", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("category").agg(F.count(F.lit(1)).alias("line_count"), q.alias("_q")).select(
        "category",
        "line_count",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def build_heavy_products(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Product numbers on at least ``min_share`` of all sales lines, with their counts.

    The per-product counts are computed once; the total is their sum, joined
    back as a one-row broadcast, so the sales are scanned a single time.
    """
    counts = sales.groupBy(norm("sls_prd_key").alias("product_number")).agg(F.count(F.lit(1)).alias("lines_est"))
    total = counts.agg(F.sum("lines_est").alias("_n")).withColumn("_k", F.lit(0))
    with_total = counts.withColumn("_k", F.lit(0)).join(F.broadcast(total), "_k")
    return with_total.filter(F.col("lines_est") >= F.lit(min_share) * F.col("_n")).select(
        "product_number",
        "lines_est",
        (F.col("lines_est") / F.col("_n")).cast("double").alias("share_est"),
    )


def build_sample_sales_audit(fact: DataFrame, seed: int = 42, rate: float = 0.01) -> DataFrame:
    """Rows kept with probability ``rate`` each, decided by a seeded hash of the row and its copy number.

    Rows equal in every column are counted and numbered, so each copy is chosen for itself.
    """
    cols = G.FACT_COLUMNS
    copies = fact.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n"))))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("_copy"), *[F.col(c) for c in cols]), F.lit(SAMPLE_BUCKETS))
    kept = copies.filter(bucket < F.lit(int(rate * SAMPLE_BUCKETS)))
    return kept.select(F.year("order_date").cast("int").alias("order_year"), *cols)


# --------------------------------------------------------------------------
# Queries over a raw extract folder.


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_approx_distinct_customers(G.report_sales(spark, tables_dir))


def approx_sales_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_approx_sales_quantiles(G.report_sales(spark, tables_dir))


def approx_heavy_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_heavy_products(S.silver_sales(spark, tables_dir))


def sample_sales_audit(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return build_sample_sales_audit(G.build_star(spark, tables_dir).fact_sales, seed)
