"""What changed over time: customers' attributes, one sales load against another, and reported revenue."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.functions.text import norm
from starhouse.plans import silver as S
from starhouse.plans.loads import ORIGIN
from starhouse.plans.refresh import landed_lines
from starhouse.schemas import CRM_SALES_DETAILS
from starhouse.session import DEFAULT_AS_OF, warehouse_root
from starhouse.sources import landing as L
from starhouse.sources.sinks import full_refresh
from starhouse.sources.tables import read_raw
from starhouse.streaming.landing import clean_landed_sales, landed_customers, newest_customers, ranked_customers

SALES_COLUMNS = CRM_SALES_DETAILS.fieldNames()


# --------------------------------------------------------------------------
# Customers


def customer_versions(records: DataFrame) -> DataFrame:
    """One row for each stretch of time in which a customer's attributes stayed the same.

    ``records`` are raw customer records with where they landed, if they did. Of those with one id
    and date the newest counts. Successive records that agree once cleaned form one version. All
    steps need the records of a customer side by side, so they are shuffled once.
    """
    dated = newest_customers(ranked_customers(records).repartition("cst_id"), "cst_id", "cst_create_date")
    own = Window.partitionBy("cst_id").orderBy(F.col("cst_create_date").asc_nulls_first())
    attributes = F.struct("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")
    marked = S.clean_customer_values(dated).select("*", F.row_number().over(own).alias("_n"), attributes.eqNullSafe(F.lag(attributes).over(own)).alias("_same"))
    begun = marked.where((F.col("_n") == 1) | ~F.col("_same"))
    return begun.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cst_marital_status").alias("marital_status"),
        F.col("cst_gndr").alias("gender"),
        F.col("cst_create_date").alias("valid_from"),
        F.date_sub(F.lead("cst_create_date").over(own), 1).alias("valid_to"),
        F.lead("_n").over(own).isNull().alias("is_current"),
    )


def dim_customers_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of all customers of an extract folder and its landed files, stored as a table."""
    landed = landed_customers(L.lines_of_good_files(landed_lines(spark, tables_dir)))
    records = ranked_customers(read_raw(spark, tables_dir, "crm_cust_info")).unionByName(ranked_customers(landed))
    return full_refresh(customer_versions(records), f"{warehouse_root(spark)}/history", "dim_customers_history").read()


# --------------------------------------------------------------------------
# Sales loads


def load_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Sales lines of which two loads hold different numbers of copies.

    ``change`` is 'added' or 'removed' if only one load has a line with the same order and product
    number, else 'changed'. Lines are shuffled once, by order, with nothing but their columns and the load they are from.
    """
    lines = old.select(*SALES_COLUMNS, F.lit(False).alias("_new")).unionByName(new.select(*SALES_COLUMNS, F.lit(True).alias("_new"))).repartition("sls_ord_num")
    counted = lines.groupBy(*SALES_COLUMNS).agg(F.count_if(~F.col("_new")).alias("old_copies"), F.count_if("_new").alias("new_copies"))
    same_key = Window.partitionBy("sls_ord_num", norm("sls_prd_key"))
    change = F.when(F.max("old_copies").over(same_key) == 0, "added").when(F.max("new_copies").over(same_key) == 0, "removed").otherwise("changed")
    return counted.withColumn("change", change).where("old_copies <> new_copies").select(*SALES_COLUMNS, "old_copies", "new_copies", "change")


# --------------------------------------------------------------------------
# Reported revenue


def restated_revenue(start: DataFrame, updates: DataFrame) -> DataFrame:
    """Lines and sales of each order month at the start, and after each month whose landed files changed them.

    ``updates`` are cleaned landed lines with their origin, which replace lines as in
    ``merge_sales_updates``. The last line that landed for a key in a month takes the place of the
    one before, or of the start's lines. So each adds to one order month and takes from another,
    and all months are worked out at once.
    """
    month = F.trunc("sls_order_dt", "month").alias("order_month")
    key = [F.col("sls_ord_num").alias("_order"), norm("sls_prd_key").alias("_product")]
    landed = updates.select(*key, month, "sls_sales", F.trunc("landed_at", "month").alias("landed_month"), *ORIGIN)
    in_month = Window.partitionBy("_order", "_product", "landed_month").orderBy(*(F.col(c).desc() for c in ORIGIN))
    last = landed.withColumn("_r", F.row_number().over(in_month)).where("_r = 1")
    own = Window.partitionBy("_order", "_product").orderBy("landed_month")
    line = F.struct("order_month", "sls_sales")
    followed = last.select("_order", "_product", "landed_month", line.alias("line"), F.lead("landed_month").over(own).alias("_until"), F.row_number().over(own).alias("_n"))

    def changes(rows: DataFrame, landed_month: str, sign: int) -> DataFrame:
        return rows.select("line.order_month", F.col(landed_month).alias("landed_month"), F.lit(sign).alias("lines"), (sign * F.col("line.sls_sales").cast("long")).alias("sales"))

    before = start.select(*key, month, "sls_sales").select("_order", "_product", line.alias("line"))
    first = followed.where("_n = 1").select(F.col("_order").alias("_o"), F.col("_product").alias("_p"), "landed_month")
    replaced = before.join(first, F.col("_order").eqNullSafe(F.col("_o")) & F.col("_product").eqNullSafe(F.col("_p")))
    every = (
        changes(before.withColumn("landed_month", F.lit(None).cast("date")), "landed_month", 1)
        .unionByName(changes(replaced, "landed_month", -1))
        .unionByName(changes(followed, "landed_month", 1))
        .unionByName(changes(followed.where("_until is not null"), "_until", -1))
    )
    summed = every.groupBy("order_month", "landed_month").agg(F.sum("lines").alias("line_change"), F.coalesce(F.sum("sales"), F.lit(0)).alias("sales_change"))
    changed = summed.where("landed_month is null or line_change <> 0 or sales_change <> 0")
    # A row for each pair of months.
    so_far = Window.partitionBy("order_month").orderBy(F.col("landed_month").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return changed.select("order_month", "landed_month", F.sum("line_change").over(so_far).alias("line_count"), F.sum("sales_change").over(so_far).alias("total_sales"), "line_change", "sales_change")


def revenue_restatements(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    lines = L.lines_of_good_files(landed_lines(spark, tables_dir))
    return restated_revenue(S.silver_sales(spark, tables_dir, as_of), clean_landed_sales(lines, as_of))
