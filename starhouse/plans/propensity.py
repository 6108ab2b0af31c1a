"""The chance that a known buyer orders again in the coming quarter.

A logistic regression learns from earlier quarters: what was known about every buyer at a quarter's
beginning, and whether they ordered in it. The same measures at the cutoff give the scores, so
nothing that happened later has a part in them.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.plans import silver as S
from starhouse.session import DEFAULT_AS_OF, ensure_checkpoint_dir

CUTOFF = date(2024, 10, 1)
QUARTERS_LEARNED = 4
MEASURES = ["orders_a_year", "orders_last_year", "days_since_order", "days_known"]


def buyers_before(days: DataFrame, cutoff: F.Column) -> DataFrame:
    """Measures of every customer with an order day before ``cutoff``, from ``days`` (customer_id, day, orders)."""
    span = F.greatest(F.datediff(F.max("cutoff"), F.max("first_day")), F.lit(1)) / 365.25
    known = days.withColumn("cutoff", cutoff).where("day < cutoff")
    return known.groupBy("customer_id").agg(
        F.log1p(F.sum("orders") / span).alias("orders_a_year"),
        F.log1p(F.sum(F.when(F.col("day") >= F.add_months("cutoff", -12), F.col("orders")).otherwise(0))).alias("orders_last_year"),
        F.log1p(F.datediff(F.max("cutoff"), F.max("day"))).alias("days_since_order"),
        F.log1p(F.datediff(F.max("cutoff"), F.min("day"))).alias("days_known"),
    )


def order_propensity(sales: DataFrame, customers: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """past_orders, last_order_date and propensity of each of ``customers`` who ordered before ``cutoff``.

    If the quarters before hold no buyers, or only such as all did the same, everyone gets the share
    that ordered again, or a half if nothing is known.
    """
    spark = sales.sparkSession
    ensure_checkpoint_dir(spark)
    lines = sales.where(F.col("sls_order_dt") < F.lit(cutoff)).select(F.col("sls_cust_id").alias("customer_id"), F.col("sls_order_dt").alias("day"), "sls_ord_num")
    # Orders are counted before customers are looked up: the join brings all rows of a customer into one
    # task, and a reseller may have a large share of all orders, but never more days than there are.
    by_day = lines.groupBy("customer_id", "day").agg(F.count_distinct("sls_ord_num").alias("orders"))
    # The measures and labels of all quarters come from this table, which has a row for each customer and order day.
    days = by_day.join(customers.select(F.col("cst_id").alias("customer_id")).distinct(), "customer_id", "left_semi").checkpoint()
    days = days.crossJoin(F.broadcast(days.agg(F.min("day").alias("first_day"))))
    quarters = []
    for back in range(1, QUARTERS_LEARNED + 1):
        begin, end = (F.add_months(F.lit(cutoff), -3 * k) for k in (back, back - 1))
        again = days.where((F.col("day") >= begin) & (F.col("day") < end)).select("customer_id", F.lit(1.0).alias("label")).distinct()
        quarters.append(buyers_before(days, begin).join(again, "customer_id", "left").fillna(0.0, ["label"]))
    assembler = VectorAssembler(inputCols=MEASURES, outputCol="features")
    examples = assembler.transform(reduce(DataFrame.unionByName, quarters)).select("features", "label").checkpoint()
    share = examples.agg(F.avg("label")).first()[0]
    scored = buyers_before(days, F.lit(cutoff))
    if share is None or share in (0.0, 1.0):
        scored = scored.withColumn("propensity", F.lit(0.5 if share is None else share))
    else:
        model = LogisticRegression(regParam=1e-4).fit(examples)
        # A handful of numbers, so the scores are plain column arithmetic.
        logit = sum((float(weight) * F.col(name) for weight, name in zip(model.coefficients, MEASURES, strict=True)), F.lit(float(model.intercept)))
        scored = scored.withColumn("propensity", 1 / (1 + F.exp(-logit)))
    past = lines.groupBy("customer_id").agg(F.count_distinct("sls_ord_num").alias("past_orders"), F.max("day").alias("last_order_date"))
    return past.join(scored.select("customer_id", "propensity"), "customer_id")


def customer_order_propensity(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return order_propensity(S.silver_sales(spark, tables_dir, as_of), S.silver_customers(spark, tables_dir, as_of))
