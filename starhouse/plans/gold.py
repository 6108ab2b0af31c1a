"""Gold layer: the star schema and the tables derived straight from it.

``dim_customers`` and ``dim_products`` carry gap-free surrogate keys computed
by :func:`starhouse.operators.keys.assign_gap_free_key` (a global sort pinned
by a reliable checkpoint, never a single-partition window). ``fact_sales``
swaps natural keys for those surrogate keys with two narrow left joins, so it
is always rebuilt together with its dimensions.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.cleaning import resolve_gender
from starhouse.functions.text import norm
from starhouse.operators.joins import left_join_normalized, lookup_key
from starhouse.operators.keys import assign_gap_free_key
from starhouse.plans import silver as S
from starhouse.session import DEFAULT_AS_OF
from starhouse.sources.tables import read_raw

DIM_CUSTOMER_COLUMNS = [
    "customer_key", "customer_id", "customer_number", "first_name", "last_name",
    "country", "gender", "marital_status", "birthdate", "create_date",
]
DIM_PRODUCT_COLUMNS = [
    "product_key", "product_id", "product_number", "product_name", "category_id",
    "category", "subcategory", "maintenance", "product_line", "product_cost", "start_date",
]
FACT_COLUMNS = [
    "order_number", "product_key", "customer_key", "order_date", "shipping_date",
    "due_date", "sales", "quantity", "price",
]


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """CRM customers with ERP birth date, gender fallback and country, not yet numbered.

    Both ERP lookups are left joins on the customer number compared through
    ``norm``; duplicate ERP rows multiply customers, missing ones give NULLs.
    """
    d = demographics.select(F.col("cid").alias("_d_cid"), "bdate", "gen")
    loc = locations.select(F.col("cid").alias("_l_cid"), "cntry")
    joined = left_join_normalized(customers, d, "cst_key", "_d_cid")
    joined = left_join_normalized(joined, loc, "cst_key", "_l_cid")
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        resolve_gender("cst_gndr", "gen").alias("gender"),
        F.col("cst_marital_status").alias("marital_status"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def build_dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """The customer dimension: ``customer_rows`` keyed 1..N."""
    rows = customer_rows(customers, demographics, locations)
    order = ["customer_id", "country", "gender", "birthdate",
             "customer_number", "first_name", "last_name", "marital_status", "create_date"]
    return assign_gap_free_key(rows, order, "customer_key").select(*DIM_CUSTOMER_COLUMNS)


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with ERP category attributes, not yet numbered.

    The category list is a fixed master list; the planner broadcasts it from
    its measured size.
    """
    current = products.filter(F.col("prd_end_dt").isNull())
    k = categories.select(F.col("id").alias("_k_id"), "cat", "subcat", "maintenance")
    joined = left_join_normalized(current, k, "cat_id", "_k_id")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_line").alias("product_line"),
        F.col("prd_cost").alias("product_cost"),
        F.col("prd_start_dt").alias("start_date"),
    )


def build_dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The product dimension: ``product_rows`` keyed 1..N."""
    rows = product_rows(products, categories)
    order = ["start_date", "product_number", "product_id", "category", "subcategory", "maintenance"]
    return assign_gap_free_key(rows, order, "product_key").select(*DIM_PRODUCT_COLUMNS)


def build_fact_sales(sales: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Each cleaned order line with its customer and current product keys.

    Product numbers match the current version regardless of order date; an
    unknown customer or product keeps the line with a NULL key.
    """
    return fact_rows(build_sales_flat(sales, dim_customers, dim_products))


def fact_rows(flat: DataFrame) -> DataFrame:
    """The fact out of the flat table, which has the same lines and keys; no sale is looked up again."""
    return flat.select(*FACT_COLUMNS)


FLAT_CUSTOMER_COLUMNS = ("customer_id", "customer_number", "country", "gender", "marital_status", "birthdate")
FLAT_PRODUCT_COLUMNS = ("product_number", "product_name", "category", "subcategory", "product_line")


def build_sales_flat(sales: DataFrame, dim_customers: DataFrame, dim_products: DataFrame, products_first: bool = True) -> DataFrame:
    """The flat table straight from cleaned sales: two lookups that bring key and attributes together.

    A surrogate key determines its dimension row, so taking the attributes in
    the same join that finds the key gives the rows of ``fact JOIN dims`` with
    two shuffles of the sales instead of four.

    ``products_first`` changes only how much is shuffled. If products are shuffled too, joining them
    first leaves their sales side by side, so that the repeated attributes shrink to little in the
    second shuffle. Those of customers, with few sales each, would not. If products are few enough to
    be broadcast, they belong last: then the sales are shuffled once, without any attributes.
    """
    dc = dim_customers.select("customer_key", *[F.col(c).alias(f"_c_{c}") for c in FLAT_CUSTOMER_COLUMNS])
    dp = dim_products.select(
        "product_key", F.col("product_number").alias("_match"),
        *[F.col(c).alias(f"_p_{c}") for c in FLAT_PRODUCT_COLUMNS],
    )

    def with_products(f: DataFrame) -> DataFrame:
        return lookup_key(f, dp, "sls_prd_key", "_match", "product_key", normalized=True,
                          carry=tuple(f"_p_{c}" for c in FLAT_PRODUCT_COLUMNS))

    def with_customers(f: DataFrame) -> DataFrame:
        return lookup_key(f, dc.withColumn("_match", F.col("_c_customer_id")), "sls_cust_id", "_match", "customer_key",
                          carry=tuple(f"_c_{c}" for c in FLAT_CUSTOMER_COLUMNS))

    f = with_customers(with_products(sales)) if products_first else with_products(with_customers(sales))
    return f.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *[F.col(f"_c_{c}").alias(c) for c in FLAT_CUSTOMER_COLUMNS],
        *[F.col(f"_p_{c}").alias(c) for c in FLAT_PRODUCT_COLUMNS],
    )


def build_dim_products_history(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product version with its validity range and category."""
    k = categories.select(F.col("id").alias("_k_id"), "cat", "subcat")
    joined = left_join_normalized(products, k, "cat_id", "_k_id")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_cost").alias("product_cost"),
        F.col("prd_start_dt").alias("valid_from"),
        F.col("prd_end_dt").alias("valid_to"),
        F.col("prd_end_dt").isNull().alias("is_current"),
    )


def summary_group() -> list[Column]:
    return [F.year("order_date").alias("order_year"), norm("country").alias("country"), F.col("category")]


def summarize_sales(flat: DataFrame) -> DataFrame:
    """Sales, quantity, lines and distinct orders per order year, country and category."""
    return flat.groupBy(*summary_group()).agg(
        F.sum("sales").cast("long").alias("total_sales"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("order_number").alias("order_count"),
    )


def summarize_stored_sales(flat: DataFrame) -> DataFrame:
    """The same as ``summarize_sales`` over a stored table, which is cheap to read twice.

    Counting distinct orders shuffles nearly every line. Apart from the sums, they travel alone.
    """
    sums = flat.groupBy(*summary_group()).agg(F.sum("sales").alias("total_sales"), F.sum("quantity").alias("total_quantity"), F.count(F.lit(1)).alias("line_count"))
    orders = flat.groupBy(*summary_group()).agg(F.count_distinct("order_number").alias("order_count"))
    both = sums.unionByName(orders, allowMissingColumns=True).groupBy("order_year", "country", "category")
    return both.agg(*(F.sum(name).cast("long").alias(name) for name in ("total_sales", "total_quantity", "line_count", "order_count")))


def summarize_current_products(dim_products: DataFrame) -> DataFrame:
    """Count and cost range of current products per category and subcategory."""
    return dim_products.groupBy("category", "subcategory").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.min("product_cost").alias("min_cost"),
        F.max("product_cost").alias("max_cost"),
        F.sum("product_cost").cast("long").alias("total_cost"),
        (F.sum("product_cost") / F.count(F.lit(1))).cast("double").alias("avg_cost"),
    )


def _duplicate_values(df: DataFrame, key, name: str) -> DataFrame:
    dups = df.filter(key.isNotNull()).groupBy(key.alias("_k")).count().filter(F.col("count") > 1)
    return dups.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check_name"), "violations")


def _missing_dimension(fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str, name: str) -> DataFrame:
    keys = dim.select(F.col(dim_key).alias("_dk")).distinct()
    orphans = fact.select(fact_key).join(keys, F.col(fact_key) == F.col("_dk"), "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check_name"), "violations")


def check_star_integrity(dim_customers: DataFrame, dim_products: DataFrame, fact: DataFrame) -> DataFrame:
    """Six key checks of the star, each a count of violations (0 when clean)."""
    parts = [
        _duplicate_values(dim_customers, F.col("customer_key"), "customer_key_duplicates"),
        _duplicate_values(dim_customers, F.col("customer_id"), "customer_id_duplicates"),
        _duplicate_values(dim_products, F.col("product_key"), "product_key_duplicates"),
        _duplicate_values(dim_products, norm("product_number"), "product_number_duplicates"),
        _missing_dimension(fact, "customer_key", dim_customers, "customer_key", "sales_without_customer"),
        _missing_dimension(fact, "product_key", dim_products, "product_key", "sales_without_product"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class Star:
    """Silver inputs and gold outputs of one load, sharing the same DataFrames."""

    customers: DataFrame
    products: DataFrame
    sales: DataFrame
    demographics: DataFrame
    locations: DataFrame
    categories: DataFrame
    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame

    def flat(self) -> DataFrame:
        """The flat table, with customers looked up by hash.

        A sort-merge join would sort the sales once more, now with all their product attributes, and
        spill them. This way a task holds only its share of the customers, however many sales they have.
        """
        return build_sales_flat(self.sales, self.dim_customers.hint("shuffle_hash"), self.dim_products)


def build_star_from_silver(silver: dict[str, DataFrame]) -> Star:
    dc = build_dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    dp = build_dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    fact = build_fact_sales(silver["crm_sales_details"], dc, dp)
    return Star(
        customers=silver["crm_cust_info"],
        products=silver["crm_prd_info"],
        sales=silver["crm_sales_details"],
        demographics=silver["erp_cust_az12"],
        locations=silver["erp_loc_a101"],
        categories=silver["erp_px_cat_g1v2"],
        dim_customers=dc,
        dim_products=dp,
        fact_sales=fact,
    )


def silver_frames(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Silver DataFrames of all six feeds read from a raw extract folder."""
    return {name: clean(read_raw(spark, tables_dir, name), as_of) for name, clean in S.CLEANERS.items()}


def report_sales(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The flat sales table for reports that show no surrogate key.

    Numbering a dimension takes a global sort and a checkpoint. Here the keys only say whether a
    sale has a customer or product (0) or not (NULL), so neither is needed.
    """
    s = silver_frames(spark, tables_dir, as_of)
    customers = customer_rows(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]).withColumn("customer_key", F.lit(0))
    products = product_rows(s["crm_prd_info"], s["erp_px_cat_g1v2"]).withColumn("product_key", F.lit(0))
    return build_sales_flat(s["crm_sales_details"], customers, products)


def build_star(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> Star:
    return build_star_from_silver(silver_frames(spark, tables_dir, as_of))


# --------------------------------------------------------------------------
# Queries over a raw extract folder.

def dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_frames(spark, tables_dir)
    return build_dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_frames(spark, tables_dir)
    return build_dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])


def fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_star(spark, tables_dir).fact_sales


def sales_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_star(spark, tables_dir).flat()


def sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summarize_sales(report_sales(spark, tables_dir))


def star_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = build_star(spark, tables_dir)
    return check_star_integrity(star.dim_customers, star.dim_products, star.fact_sales)


def current_products_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_frames(spark, tables_dir)
    return summarize_current_products(product_rows(s["crm_prd_info"], s["erp_px_cat_g1v2"]))


def dim_products_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_frames(spark, tables_dir)
    return build_dim_products_history(s["crm_prd_info"], s["erp_px_cat_g1v2"])


# --------------------------------------------------------------------------
# The same results in DuckDB SQL over the star: customers dc, products dp, sales fs, flat sales flat.

SALES_SUMMARY_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year, upper(rtrim(country, ' ')) AS country, category,
       CAST(sum(sales) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(*) AS line_count, count(DISTINCT order_number) AS order_count
FROM flat GROUP BY 1, 2, 3
"""

CURRENT_PRODUCTS_BY_CATEGORY_SQL = """
SELECT category, subcategory, count(*) AS product_count, min(product_cost) AS min_cost,
       max(product_cost) AS max_cost, CAST(sum(product_cost) AS BIGINT) AS total_cost,
       CAST(sum(product_cost) AS DOUBLE) / count(*) AS avg_cost
FROM dp GROUP BY 1, 2
"""

STAR_INTEGRITY_SQL = """
SELECT 'customer_key_duplicates' AS check_name,
       (SELECT count(*) FROM (SELECT customer_key FROM dc GROUP BY 1 HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'customer_id_duplicates',
       (SELECT count(*) FROM (SELECT customer_id FROM dc WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'product_key_duplicates',
       (SELECT count(*) FROM (SELECT product_key FROM dp GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'product_number_duplicates',
       (SELECT count(*) FROM (SELECT upper(rtrim(product_number, ' ')) FROM dp
                              WHERE product_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'sales_without_customer',
       (SELECT count(*) FROM fs WHERE customer_key IS NULL OR customer_key NOT IN (SELECT customer_key FROM dc))
UNION ALL SELECT 'sales_without_product',
       (SELECT count(*) FROM fs WHERE product_key IS NULL OR product_key NOT IN (SELECT product_key FROM dp))
"""
