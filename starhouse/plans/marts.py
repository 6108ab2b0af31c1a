"""Reports over the star: customer, product and time-series marts.

Every report is a DataFrame plan over the flat sales table or the star.
Aggregations combine map-side before their shuffle, so a hot customer,
product or country adds rows to one partial aggregate per task rather than to
one reducer. Rankings use ``row_number() <= n``, which Spark limits per group
on both sides of the shuffle. Where a score needs a running count over all
customers, :mod:`starhouse.operators.ranking` computes it without a
single-partition window.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.functions.text import norm
from starhouse.operators.ranking import band_score
from starhouse.operators.windows import top_n_per_group
from starhouse.plans import gold as G
from starhouse.plans import silver as S
from starhouse.session import DEFAULT_AS_OF, ensure_checkpoint_dir
from starhouse.sources.tables import read_raw


def _sum0(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def _day(as_of: datetime | date) -> date:
    return as_of.date() if isinstance(as_of, datetime) else as_of


# --------------------------------------------------------------------------
# Customer marts


def build_customer_360(dim_customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Every dimension customer with lifetime order totals (zeros when none)."""
    per_key = fact.filter(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.count_distinct("order_number").alias("order_count"),
        F.sum("sales").cast("long").alias("total_sales"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    joined = dim_customers.join(per_key, "customer_key", "left")
    return joined.select(
        "customer_key", "customer_id", "customer_number", "country", "gender", "marital_status", "birthdate",
        F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
        F.coalesce("total_sales", F.lit(0)).cast("long").alias("total_sales"),
        "first_order_date", "last_order_date",
    )


def age_in_years(birth: F.Column, on: F.Column) -> F.Column:
    """Whole years from ``birth`` to ``on``; the birthday itself counts."""
    before_birthday = (F.month(on) < F.month(birth)) | (
        (F.month(on) == F.month(birth)) & (F.dayofmonth(on) < F.dayofmonth(birth))
    )
    return F.year(on) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)


# Age bands as (label, lowest age); the last band is open-ended.
AGE_BANDS = [("<25", 0), ("25-34", 25), ("35-44", 35), ("45-54", 45), ("55-64", 55), ("65+", 65)]


def age_band(age: F.Column) -> F.Column:
    expr = F.when(age.isNull() | (age < 0), F.lit("unknown"))
    for (label, low), nxt in zip(AGE_BANDS, AGE_BANDS[1:] + [(None, None)]):
        expr = expr.when(age < nxt[1], F.lit(label)) if nxt[1] is not None else expr.otherwise(F.lit(label))
    return expr


def build_sales_by_age_band(flat: DataFrame) -> DataFrame:
    rows = flat.filter(F.col("customer_key").isNotNull()).withColumn(
        "age_band", age_band(age_in_years(F.col("birthdate"), F.col("order_date")))
    )
    return rows.groupBy("age_band", "gender").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        _sum0("sales").alias("total_sales"),
    )


def build_inactive_customers(customers: DataFrame, sales: DataFrame, as_of: datetime | date) -> DataFrame:
    """Customers who never ordered or whose last order is over 365 days before ``as_of``.

    Silver customers and sales are enough: a last order date needs neither keys nor products.
    """
    last = sales.groupBy(F.col("sls_cust_id").alias("customer_id")).agg(F.max("sls_order_dt").alias("last_order_date"))
    per_id = customers.select(F.col("cst_id").alias("customer_id")).distinct().join(last, "customer_id", "left")
    day = F.lit(_day(as_of))
    days = F.datediff(day, F.col("last_order_date"))
    return per_id.filter(F.col("last_order_date").isNull() | (days > 365)).select(
        "customer_id", "last_order_date", days.cast("int").alias("days_inactive")
    )


def build_top_customers_by_country(flat: DataFrame, n: int = 5) -> DataFrame:
    revenue = (
        flat.filter(F.col("customer_id").isNotNull())
        .groupBy(norm("country").alias("country"), "customer_id")
        .agg(_sum0("sales").alias("revenue"))
    )
    ranked = top_n_per_group(
        revenue, ["country"], [F.col("revenue").desc(), F.col("customer_id").asc()], n, "sales_rank"
    )
    return ranked.select("country", F.col("sales_rank").cast("int"), "customer_id", "revenue")


def build_customer_lifetime_value(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    per_key = fact.filter(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_number").alias("order_count"),
        F.count(F.lit(1)).alias("line_count"),
        _sum0("sales").alias("total_sales"),
    )
    dims = dim_customers.select("customer_key", "customer_id", "country")
    return per_key.join(dims, "customer_key", "left").select(
        "customer_key", "customer_id", "country", "first_order_date", "last_order_date",
        "order_count", "line_count", "total_sales",
        (F.col("total_sales") / F.col("order_count")).cast("double").alias("avg_order_value"),
    )


def _customer_orders(flat: DataFrame) -> DataFrame:
    """Flat sales with a known order date and customer."""
    return flat.filter(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())


def build_customer_cohort_retention(flat: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort that orders again n months later."""
    months = (
        _customer_orders(flat)
        .select("customer_id", F.trunc("order_date", "month").alias("order_month"))
        .distinct()
    )
    cohorts = months.groupBy("customer_id").agg(F.min("order_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = (F.year("order_month") - F.year("cohort_month")) * 12 + F.month("order_month") - F.month("cohort_month")
    active = (
        months.join(cohorts, "customer_id")
        .groupBy("cohort_month", since.cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def build_rfm_segments(flat: DataFrame, as_of: datetime | date) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 from counts of strictly worse customers."""
    per_customer = _customer_orders(flat).groupBy("customer_id").agg(
        F.datediff(F.lit(_day(as_of)), F.max("order_date")).cast("int").alias("recency_days"),
        F.count_distinct("order_number").alias("frequency"),
        _sum0("sales").alias("monetary"),
    )
    # The three scores and the count read the same per-customer table: compute it once and
    # pin it in reliable storage instead of re-running the star for each of them.
    ensure_checkpoint_dir(per_customer.sparkSession)
    per_customer = per_customer.checkpoint(eager=True)
    total = per_customer.count()
    if total == 0:
        empty = per_customer.select(
            "customer_id", "recency_days", "frequency", "monetary",
            *[F.lit(None).cast("int").alias(c) for c in ("r_score", "f_score", "m_score")],
            F.lit(None).cast("string").alias("segment"),
        )
        return empty
    scored = band_score(per_customer, "recency_days", 5, higher_is_better=False, total=total, name="r_score")
    scored = band_score(scored, "frequency", 5, higher_is_better=True, total=total, name="f_score")
    scored = band_score(scored, "monetary", 5, higher_is_better=True, total=total, name="m_score")
    return scored.select(
        "customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
        F.concat(
            F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")
        ).alias("segment"),
    )


# --------------------------------------------------------------------------
# Time-series and product marts


def build_running_sales_by_country(flat: DataFrame) -> DataFrame:
    monthly = (
        flat.filter(F.col("order_date").isNotNull())
        .groupBy(norm("country").alias("country"), F.trunc("order_date", "month").alias("order_month"))
        .agg(_sum0("sales").alias("month_sales"))
    )
    w = Window.partitionBy("country").orderBy("order_month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("country", "order_month", "month_sales", F.sum("month_sales").over(w).cast("long").alias("running_sales"))


def build_product_line_mix(flat: DataFrame) -> DataFrame:
    lines = (
        flat.filter(F.col("order_date").isNotNull())
        .groupBy(F.year("order_date").alias("order_year"), "product_line")
        .agg(_sum0("sales").alias("line_sales"))
    )
    year_sales = F.sum("line_sales").over(Window.partitionBy("order_year")).cast("long")
    out = lines.withColumn("year_sales", year_sales)
    return out.select(
        "order_year", "product_line", "line_sales", "year_sales",
        F.when(F.col("year_sales") != 0, F.col("line_sales") / F.col("year_sales")).cast("double").alias("share"),
    )


def build_category_yoy_growth(flat: DataFrame) -> DataFrame:
    yearly = (
        flat.filter(F.col("order_date").isNotNull())
        .groupBy("category", F.year("order_date").alias("order_year"))
        .agg(_sum0("sales").alias("year_sales"))
    )
    # A range frame of exactly one year back finds the previous calendar year, not the previous row.
    prev = F.sum("year_sales").over(Window.partitionBy("category").orderBy("order_year").rangeBetween(-1, -1))
    out = yearly.withColumn("prev_year_sales", prev.cast("long"))
    growth = F.when(
        F.col("prev_year_sales") != 0,
        (F.col("year_sales") - F.col("prev_year_sales")) / F.col("prev_year_sales"),
    )
    return out.select("category", "order_year", "year_sales", "prev_year_sales", growth.cast("double").alias("growth"))


def build_monthly_sales_by_category(flat: DataFrame) -> DataFrame:
    return (
        flat.filter(F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("order_month"), "category")
        .agg(
            F.sum("sales").cast("long").alias("total_sales"),
            F.sum("quantity").cast("long").alias("total_quantity"),
            F.count_distinct("order_number").alias("order_count"),
            F.count(F.lit(1)).alias("line_count"),
        )
    )


def build_top_products_by_revenue(flat: DataFrame, n: int = 10) -> DataFrame:
    # The key determines number and name. As group columns they leave only sums to keep, which
    # takes a row for each product in memory; keeping a string of each group would sort all sales.
    per_product = (
        flat.filter(F.col("product_key").isNotNull() & F.col("order_date").isNotNull())
        .groupBy(F.year("order_date").alias("order_year"), "category", "product_key", "product_number", "product_name")
        .agg(
            _sum0("sales").alias("revenue"),
            _sum0("quantity").alias("quantity"),
        )
    )
    ranked = top_n_per_group(
        per_product,
        ["order_year", "category"],
        [F.col("revenue").desc(), F.col("product_number").asc(), F.col("product_key").asc()],
        n,
        "sales_rank",
    )
    return ranked.select(
        "order_year", "category", F.col("sales_rank").cast("int"), "product_key", "product_number",
        "product_name", "revenue", "quantity",
    )


def build_shipping_lead_times(flat: DataFrame) -> DataFrame:
    rows = flat.filter(F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull())
    days = F.datediff("shipping_date", "order_date")
    late = F.col("due_date").isNotNull() & (F.col("shipping_date") > F.col("due_date"))
    return (
        rows.groupBy(F.year("order_date").alias("order_year"), "category")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.avg(days).cast("double").alias("avg_days_to_ship"),
            F.max(days).cast("int").alias("max_days_to_ship"),
            F.count(F.when(late, 1)).alias("late_lines"),
        )
        .withColumn("late_share", (F.col("late_lines") / F.col("line_count")).cast("double"))
    )


def build_sales_product_version_asof(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each sales line with the product version valid on its order date.

    An equi-join on the normalized product number plus a validity-range
    condition: the join shuffles on the product number only, and a product
    has few versions, so no line pairs with unrelated rows.
    """
    p = products.select(
        norm("prd_key").alias("_pkey"), "prd_id", "prd_cost",
        F.col("prd_start_dt").alias("_from"), F.col("prd_end_dt").alias("_to"),
    )
    s = sales.withColumn("_skey", norm("sls_prd_key"))
    cond = (
        (F.col("_skey") == F.col("_pkey"))
        & (F.col("_from") <= F.col("sls_order_dt"))
        & (F.col("_to").isNull() | (F.col("sls_order_dt") <= F.col("_to")))
    )
    joined = s.join(p, cond, "left")
    cost = F.col("sls_quantity").cast("long") * F.col("prd_cost").cast("long")
    return joined.select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_quantity", "sls_sales", "prd_id", "prd_cost",
        cost.alias("cost_amount"),
        (F.col("sls_sales").cast("long") - cost).alias("margin"),
    )


def build_product_margin_by_month(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Monthly revenue, cost and margin per category, each sale costed at the version valid on its day.

    Every sale counts once: a product and day has one version, the newest of those
    valid then. Sales without a version or quantity have no cost.
    """
    k = categories.groupBy(norm("id").alias("_cat")).agg(F.min_by("cat", "id").alias("category"))
    p = products.withColumn("_cat", norm("cat_id")).join(k, "_cat", "left").select(
        norm("prd_key").alias("_key"), "prd_start_dt", "prd_end_dt", F.struct("prd_start_dt", "prd_id", "prd_cost", "category").alias("_version")
    )
    # Lines that agree in product, day, quantity and amount share a version: they are counted first.
    lines = sales.filter(F.col("sls_order_dt").isNotNull()).groupBy(norm("sls_prd_key").alias("_key"), "sls_order_dt", "sls_quantity", "sls_sales").agg(F.count(F.lit(1)).alias("n"))
    valid = (F.col("prd_start_dt") <= F.col("sls_order_dt")) & (F.col("prd_end_dt").isNull() | (F.col("sls_order_dt") <= F.col("prd_end_dt")))
    days = lines.select("_key", "sls_order_dt").distinct()
    version = days.join(p, "_key").filter(valid).groupBy("_key", "sls_order_dt").agg(F.max("_version").alias("v"))
    costed = F.col("v").isNotNull() & F.col("sls_quantity").isNotNull() & F.col("sls_sales").isNotNull()
    n, amount = F.col("n"), F.col("sls_sales").cast("long")

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("long")

    months = lines.join(version, ["_key", "sls_order_dt"], "left").groupBy(F.trunc("sls_order_dt", "month").alias("order_month"), F.col("v.category").alias("category")).agg(
        total(n).alias("line_count"),
        total(n * amount).alias("total_sales"),
        total(F.when(costed, n)).alias("costed_lines"),
        total(F.when(costed, n * amount)).alias("costed_sales"),
        total(F.when(costed, n * F.col("sls_quantity") * F.col("v.prd_cost"))).alias("total_cost"),
    )
    margin = F.col("costed_sales") - F.col("total_cost")
    return months.withColumn("margin", margin).withColumn("margin_share", F.when(F.col("costed_sales") != 0, margin / F.col("costed_sales")).cast("double"))


def build_product_cost_history(products_with_chain: DataFrame) -> DataFrame:
    """Version count, first and last start and cost per product chain."""
    order = F.struct("prd_start_dt", "prd_id")
    return products_with_chain.groupBy("product_key_norm").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by("prd_start_dt", order).alias("first_start"),
        F.max_by("prd_start_dt", order).alias("last_start"),
        F.min_by("prd_cost", order).alias("first_cost"),
        F.max_by("prd_cost", order).alias("last_cost"),
        F.count(F.when(F.col("prd_end_dt").isNull(), 1)).alias("open_versions"),
    ).select(
        "product_key_norm", "versions", "first_start", "last_start", "first_cost", "last_cost",
        (F.col("last_cost") - F.col("first_cost")).cast("int").alias("cost_change"), "open_versions",
    )


# --------------------------------------------------------------------------
# Order-level marts over silver sales


def build_order_size_distribution(sales: DataFrame) -> DataFrame:
    orders = sales.groupBy("sls_ord_num").agg(
        F.count(F.lit(1)).cast("int").alias("lines"), _sum0("sls_sales").alias("order_sales")
    )
    return orders.groupBy("lines").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("order_sales").cast("long").alias("total_sales"),
    ).withColumn("avg_order_sales", (F.col("total_sales") / F.col("order_count")).cast("double"))


def build_orders_rollup(sales: DataFrame) -> DataFrame:
    return sales.groupBy("sls_ord_num").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("sls_cust_id").alias("customer_count"),
        F.min("sls_cust_id").alias("customer_id"),
        F.min("sls_order_dt").alias("first_order_date"),
        F.max("sls_order_dt").alias("last_order_date"),
        F.max("sls_ship_dt").alias("last_ship_date"),
        _sum0("sls_quantity").alias("total_quantity"),
        _sum0("sls_sales").alias("total_sales"),
    )


def build_weekly_active_customers(sales: DataFrame) -> DataFrame:
    rows = sales.filter(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
    week = F.date_trunc("week", F.col("sls_order_dt")).cast("date")
    return rows.groupBy(week.alias("week_start")).agg(
        F.count_distinct("sls_cust_id").alias("active_customers"),
        F.count_distinct("sls_ord_num").alias("order_count"),
        F.count(F.lit(1)).alias("line_count"),
    )


def build_sales_date_consistency(sales: DataFrame) -> DataFrame:
    o, s, d = F.col("sls_order_dt"), F.col("sls_ship_dt"), F.col("sls_due_dt")
    return sales.groupBy(F.year(o).alias("order_year")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(o.isNull(), 1)).alias("missing_order"),
        F.count(F.when(s.isNull(), 1)).alias("missing_ship"),
        F.count(F.when(d.isNull(), 1)).alias("missing_due"),
        F.count(F.when(s < o, 1)).alias("ship_before_order"),
        F.count(F.when(d < o, 1)).alias("due_before_order"),
        F.count(F.when(s > d, 1)).alias("ship_after_due"),
    )


# --------------------------------------------------------------------------
# Queries over a raw extract folder.


def customer_360(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = G.build_star(spark, tables_dir)
    return build_customer_360(star.dim_customers, star.fact_sales)


def sales_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_sales_by_age_band(G.report_sales(spark, tables_dir))


def inactive_customers(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return build_inactive_customers(S.silver_customers(spark, tables_dir, as_of), S.silver_sales(spark, tables_dir, as_of), as_of)


def top_customers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_top_customers_by_country(G.report_sales(spark, tables_dir))


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = G.build_star(spark, tables_dir)
    return build_customer_lifetime_value(star.fact_sales, star.dim_customers)


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_customer_cohort_retention(G.report_sales(spark, tables_dir))


def rfm_segments(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return build_rfm_segments(G.report_sales(spark, tables_dir, as_of), as_of)


def running_sales_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_running_sales_by_country(G.report_sales(spark, tables_dir))


def product_line_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_product_line_mix(G.report_sales(spark, tables_dir))


def category_yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_category_yoy_growth(G.report_sales(spark, tables_dir))


def monthly_sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_monthly_sales_by_category(G.report_sales(spark, tables_dir))


def top_products_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_top_products_by_revenue(G.build_star(spark, tables_dir).flat())


def shipping_lead_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_shipping_lead_times(G.report_sales(spark, tables_dir))


def sales_product_version_asof(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return build_sales_product_version_asof(
        S.silver_sales(spark, tables_dir, as_of), S.silver_products(spark, tables_dir, as_of)
    )


def product_margin_by_month(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    s = G.silver_frames(spark, tables_dir, as_of)
    return build_product_margin_by_month(s["crm_sales_details"], s["crm_prd_info"], s["erp_px_cat_g1v2"])


def product_cost_history(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    bronze = read_raw(spark, tables_dir, "crm_prd_info")
    return build_product_cost_history(S.clean_products(bronze, as_of, keep_chain_key=True))


def order_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_order_size_distribution(S.silver_sales(spark, tables_dir))


def orders_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_orders_rollup(S.silver_sales(spark, tables_dir))


def weekly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_weekly_active_customers(S.silver_sales(spark, tables_dir))


def sales_date_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_sales_date_consistency(S.silver_sales(spark, tables_dir))


# --------------------------------------------------------------------------
# The same results in DuckDB SQL over the raw tables, the silver tables of customers (sc), products (sp),
# sales (ss), demographics (sd) and locations (sl), and the star: customers dc, products dp, sales fs, flat sales flat.

NORM_COUNTRY = "upper(rtrim(country, ' '))"

CUSTOMER_360_SQL = """
SELECT c.customer_key, c.customer_id, c.customer_number, c.country, c.gender, c.marital_status, c.birthdate,
       coalesce(a.order_count, 0) AS order_count, coalesce(a.total_sales, 0) AS total_sales,
       a.first_order_date, a.last_order_date
FROM dc c LEFT JOIN (
  SELECT customer_key, count(DISTINCT order_number) AS order_count, CAST(sum(sales) AS BIGINT) AS total_sales,
         min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM fs WHERE customer_key IS NOT NULL GROUP BY 1) a USING (customer_key)
"""

_AGE_SQL = """(year(order_date) - year(birthdate) - CASE WHEN month(order_date) < month(birthdate)
  OR (month(order_date) = month(birthdate) AND day(order_date) < day(birthdate)) THEN 1 ELSE 0 END)"""

SALES_BY_AGE_BAND_SQL = f"""
SELECT CASE WHEN {_AGE_SQL} IS NULL OR {_AGE_SQL} < 0 THEN 'unknown'
            WHEN {_AGE_SQL} < 25 THEN '<25' WHEN {_AGE_SQL} < 35 THEN '25-34'
            WHEN {_AGE_SQL} < 45 THEN '35-44' WHEN {_AGE_SQL} < 55 THEN '45-54'
            WHEN {_AGE_SQL} < 65 THEN '55-64' ELSE '65+' END AS age_band,
       gender, count(*) AS line_count, count(DISTINCT customer_id) AS customer_count,
       CAST(coalesce(sum(sales), 0) AS BIGINT) AS total_sales
FROM flat WHERE customer_key IS NOT NULL GROUP BY 1, 2
"""

INACTIVE_CUSTOMERS_SQL = """
SELECT customer_id, last_order_date, CAST(DATE '2025-01-01' - last_order_date AS INTEGER) AS days_inactive
FROM (SELECT c.customer_id, max(f.order_date) AS last_order_date
      FROM dc c LEFT JOIN fs f ON f.customer_key = c.customer_key GROUP BY 1) t
WHERE last_order_date IS NULL OR DATE '2025-01-01' - last_order_date > 365
"""

TOP_CUSTOMERS_BY_COUNTRY_SQL = f"""
SELECT country, CAST(sales_rank AS INTEGER) AS sales_rank, customer_id, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY revenue DESC, customer_id ASC) AS sales_rank
  FROM (SELECT {NORM_COUNTRY} AS country, customer_id, CAST(coalesce(sum(sales), 0) AS BIGINT) AS revenue
        FROM flat WHERE customer_id IS NOT NULL GROUP BY 1, 2) r) t
WHERE sales_rank <= 5
"""

CUSTOMER_LIFETIME_VALUE_SQL = """
SELECT a.customer_key, c.customer_id, c.country, a.first_order_date, a.last_order_date, a.order_count,
       a.line_count, a.total_sales, CAST(a.total_sales AS DOUBLE) / a.order_count AS avg_order_value
FROM (SELECT customer_key, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
             count(DISTINCT order_number) AS order_count, count(*) AS line_count,
             CAST(coalesce(sum(sales), 0) AS BIGINT) AS total_sales
      FROM fs WHERE customer_key IS NOT NULL GROUP BY 1) a
LEFT JOIN dc c USING (customer_key)
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT c.customer_id, date_trunc('month', f.order_date)::DATE AS order_month
        FROM fs f JOIN dc c ON c.customer_key = f.customer_key
        WHERE f.order_date IS NOT NULL AND c.customer_id IS NOT NULL),
  co AS (SELECT customer_id, min(order_month) AS cohort_month FROM m GROUP BY 1),
  sz AS (SELECT cohort_month, count(*) AS cohort_size FROM co GROUP BY 1)
SELECT co.cohort_month,
       CAST((year(m.order_month) - year(co.cohort_month)) * 12 + month(m.order_month) - month(co.cohort_month) AS INTEGER)
         AS months_since,
       sz.cohort_size, count(*) AS active_customers, CAST(count(*) AS DOUBLE) / sz.cohort_size AS retention
FROM m JOIN co USING (customer_id) JOIN sz USING (cohort_month)
GROUP BY 1, 2, 3
"""

RFM_SEGMENTS_SQL = """
WITH pc AS (SELECT c.customer_id, CAST(DATE '2025-01-01' - max(f.order_date) AS INTEGER) AS recency_days,
                count(DISTINCT f.order_number) AS frequency, CAST(coalesce(sum(f.sales), 0) AS BIGINT) AS monetary
         FROM fs f JOIN dc c ON c.customer_key = f.customer_key
         WHERE f.order_date IS NOT NULL AND c.customer_id IS NOT NULL GROUP BY 1),
  n AS (SELECT count(*) AS n FROM pc)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS segment
FROM (
  SELECT customer_id, recency_days, frequency, monetary,
         CAST(1 + floor(5 * (SELECT count(*) FROM pc q WHERE q.recency_days > p.recency_days) / n.n) AS INTEGER) AS r_score,
         CAST(1 + floor(5 * (SELECT count(*) FROM pc q WHERE q.frequency < p.frequency) / n.n) AS INTEGER) AS f_score,
         CAST(1 + floor(5 * (SELECT count(*) FROM pc q WHERE q.monetary < p.monetary) / n.n) AS INTEGER) AS m_score
  FROM pc p, n) s
"""

RUNNING_SALES_BY_COUNTRY_SQL = f"""
SELECT country, order_month, month_sales,
       CAST(sum(month_sales) OVER (PARTITION BY country ORDER BY order_month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_sales
FROM (SELECT {NORM_COUNTRY} AS country, date_trunc('month', order_date)::DATE AS order_month,
             CAST(coalesce(sum(sales), 0) AS BIGINT) AS month_sales
      FROM flat WHERE order_date IS NOT NULL GROUP BY 1, 2) m
"""

PRODUCT_LINE_MIX_SQL = """
SELECT order_year, product_line, line_sales, year_sales,
       CASE WHEN year_sales <> 0 THEN CAST(line_sales AS DOUBLE) / year_sales END AS share
FROM (SELECT *, CAST(sum(line_sales) OVER (PARTITION BY order_year) AS BIGINT) AS year_sales
      FROM (SELECT CAST(year(order_date) AS INTEGER) AS order_year, product_line,
                   CAST(coalesce(sum(sales), 0) AS BIGINT) AS line_sales
            FROM flat WHERE order_date IS NOT NULL GROUP BY 1, 2) l) t
"""

CATEGORY_YOY_GROWTH_SQL = """
WITH y AS (SELECT category, CAST(year(order_date) AS INTEGER) AS order_year,
               CAST(coalesce(sum(sales), 0) AS BIGINT) AS year_sales
        FROM flat WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT a.category, a.order_year, a.year_sales, b.year_sales AS prev_year_sales,
       CASE WHEN b.year_sales <> 0 THEN CAST(a.year_sales - b.year_sales AS DOUBLE) / b.year_sales END AS growth
FROM y a LEFT JOIN y b ON a.category IS NOT DISTINCT FROM b.category AND b.order_year = a.order_year - 1
"""

MONTHLY_SALES_BY_CATEGORY_SQL = """
SELECT date_trunc('month', order_date)::DATE AS order_month, category,
       CAST(sum(sales) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT order_number) AS order_count, count(*) AS line_count
FROM flat WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

TOP_PRODUCTS_BY_REVENUE_SQL = """
SELECT order_year, category, CAST(sales_rank AS INTEGER) AS sales_rank, product_key, product_number,
       product_name, revenue, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY order_year, category
                               ORDER BY revenue DESC, product_number ASC, product_key ASC) AS sales_rank
  FROM (SELECT CAST(year(order_date) AS INTEGER) AS order_year, category, product_key,
               any_value(product_number) AS product_number, any_value(product_name) AS product_name,
               CAST(coalesce(sum(sales), 0) AS BIGINT) AS revenue, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
        FROM flat WHERE product_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2, 3) p) t
WHERE sales_rank <= 10
"""

SHIPPING_LEAD_TIMES_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year, category, count(*) AS line_count,
       avg(shipping_date - order_date) AS avg_days_to_ship,
       CAST(max(shipping_date - order_date) AS INTEGER) AS max_days_to_ship,
       count(*) FILTER (WHERE due_date IS NOT NULL AND shipping_date > due_date) AS late_lines,
       CAST(count(*) FILTER (WHERE due_date IS NOT NULL AND shipping_date > due_date) AS DOUBLE) / count(*) AS late_share
FROM flat WHERE order_date IS NOT NULL AND shipping_date IS NOT NULL GROUP BY 1, 2
"""

SALES_PRODUCT_VERSION_ASOF_SQL = """
SELECT s.sls_ord_num, s.sls_prd_key, s.sls_order_dt, s.sls_quantity, s.sls_sales, p.prd_id, p.prd_cost,
       CAST(s.sls_quantity AS BIGINT) * p.prd_cost AS cost_amount,
       s.sls_sales - CAST(s.sls_quantity AS BIGINT) * p.prd_cost AS margin
FROM ss s LEFT JOIN sp p
  ON upper(rtrim(p.prd_key, ' ')) = upper(rtrim(s.sls_prd_key, ' '))
 AND p.prd_start_dt <= s.sls_order_dt AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)
"""

PRODUCT_COST_HISTORY_SQL = """
WITH v AS (SELECT upper(rtrim(r.prd_key, ' ')) AS product_key_norm, sp.*
           FROM sp JOIN crm_prd_info r ON r.prd_id = sp.prd_id)
SELECT product_key_norm, count(*) AS versions,
       arg_min(prd_start_dt, (prd_start_dt, prd_id)) AS first_start,
       arg_max(prd_start_dt, (prd_start_dt, prd_id)) AS last_start,
       arg_min(prd_cost, (prd_start_dt, prd_id)) AS first_cost,
       arg_max(prd_cost, (prd_start_dt, prd_id)) AS last_cost,
       arg_max(prd_cost, (prd_start_dt, prd_id)) - arg_min(prd_cost, (prd_start_dt, prd_id)) AS cost_change,
       count(*) FILTER (WHERE prd_end_dt IS NULL) AS open_versions
FROM v GROUP BY 1
"""

ORDER_SIZE_DISTRIBUTION_SQL = """
SELECT lines, count(*) AS order_count, CAST(sum(order_sales) AS BIGINT) AS total_sales,
       CAST(sum(order_sales) AS DOUBLE) / count(*) AS avg_order_sales
FROM (SELECT sls_ord_num, CAST(count(*) AS INTEGER) AS lines, coalesce(sum(sls_sales), 0) AS order_sales
      FROM ss GROUP BY 1) o GROUP BY 1
"""

ORDERS_ROLLUP_SQL = """
SELECT sls_ord_num, count(*) AS line_count, count(DISTINCT sls_cust_id) AS customer_count,
       min(sls_cust_id) AS customer_id, min(sls_order_dt) AS first_order_date, max(sls_order_dt) AS last_order_date,
       max(sls_ship_dt) AS last_ship_date, CAST(coalesce(sum(sls_quantity), 0) AS BIGINT) AS total_quantity,
       CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS total_sales
FROM ss GROUP BY 1
"""

WEEKLY_ACTIVE_CUSTOMERS_SQL = """
SELECT date_trunc('week', sls_order_dt)::DATE AS week_start, count(DISTINCT sls_cust_id) AS active_customers,
       count(DISTINCT sls_ord_num) AS order_count, count(*) AS line_count
FROM ss WHERE sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL GROUP BY 1
"""

SALES_DATE_CONSISTENCY_SQL = """
SELECT CAST(year(sls_order_dt) AS INTEGER) AS order_year, count(*) AS line_count,
       count(*) FILTER (WHERE sls_order_dt IS NULL) AS missing_order,
       count(*) FILTER (WHERE sls_ship_dt IS NULL) AS missing_ship,
       count(*) FILTER (WHERE sls_due_dt IS NULL) AS missing_due,
       count(*) FILTER (WHERE sls_ship_dt < sls_order_dt) AS ship_before_order,
       count(*) FILTER (WHERE sls_due_dt < sls_order_dt) AS due_before_order,
       count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) AS ship_after_due
FROM ss GROUP BY 1
"""
