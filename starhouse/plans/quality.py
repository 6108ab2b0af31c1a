"""Data-quality audits of the raw feeds, the silver rules and the star's keys.

Audits run on the same cleaning expressions as the silver build, so what they
report is what the load did. Every audit is an aggregation that combines
map-side before its shuffle; a hot key adds one partial row per task, not
one reducer's worth of rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.functions import cleaning as C
from starhouse.functions.text import norm
from starhouse.operators.pairs import top_item_pairs
from starhouse.operators.windows import latest_per_key, next_version_end
from starhouse.plans import gold as G
from starhouse.plans import silver as S
from starhouse.schemas import RAW_TABLES
from starhouse.session import DEFAULT_AS_OF
from starhouse.sources.tables import read_raw

# Tie-breakers of the customer deduplication, shared with the silver build.
CUSTOMER_TIES = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]


def _rows_to_report(single_row: DataFrame, entries: list[tuple[list[Column], list[str]]]) -> DataFrame:
    """Turn one wide aggregate row into one row per entry with the given columns."""
    structs = [F.struct(*[v.alias(n) for v, n in zip(values, names)]) for values, names in entries]
    return single_row.select(F.inline(F.array(*structs)))


# --------------------------------------------------------------------------
# Resolution of sales lines against the silver customers and products


def build_orphan_sales(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales lines whose customer or current product cannot be found, with the reason."""
    known_customers = customers.select(F.col("cst_id").alias("_cid")).distinct().withColumn("_has_c", F.lit(True))
    current = (
        products.filter(F.col("prd_end_dt").isNull())
        .select(norm("prd_key").alias("_pkey"))
        .distinct()
        .withColumn("_has_p", F.lit(True))
    )
    s = sales.select("sls_ord_num", "sls_prd_key", "sls_cust_id", norm("sls_prd_key").alias("_skey"))
    s = s.join(known_customers, F.col("sls_cust_id") == F.col("_cid"), "left")
    s = s.join(current, F.col("_skey") == F.col("_pkey"), "left")
    no_c = F.col("_has_c").isNull()
    no_p = F.col("_has_p").isNull()
    reason = F.when(no_c & no_p, "both").when(no_c, "no_customer").when(no_p, "no_product")
    return (
        s.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .groupBy("sls_ord_num", "sls_prd_key", "sls_cust_id", "reason")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


def build_ambiguous_product_matches(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Normalized product numbers on sales lines that match several current versions."""
    versions = (
        products.filter(F.col("prd_end_dt").isNull())
        .groupBy(norm("prd_key").alias("product_number"))
        .agg(F.count(F.lit(1)).alias("current_versions"))
        .filter(F.col("current_versions") >= 2)
    )
    lines = sales.groupBy(norm("sls_prd_key").alias("product_number")).agg(F.count(F.lit(1)).alias("sales_lines"))
    return versions.join(lines, "product_number").select(
        "product_number",
        "current_versions",
        "sales_lines",
        (F.col("sales_lines") * (F.col("current_versions") - 1)).alias("extra_fact_rows"),
    )


def _alignment(customers: DataFrame, erp: DataFrame, source: str) -> DataFrame:
    crm_keys = customers.select(norm("cst_key").alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    erp_keys = erp.select(norm("cid").alias("_k"))
    per_key = erp_keys.groupBy("_k").agg(F.count(F.lit(1)).alias("_rows"))
    marked = per_key.join(crm_keys.withColumn("_crm", F.lit(True)), "_k", "left")
    totals = marked.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("erp_rows"),
        F.coalesce(F.sum(F.when(F.col("_crm") & F.col("_k").isNotNull(), F.col("_rows"))), F.lit(0))
        .cast("long")
        .alias("matched_rows"),
        F.count(F.when(F.col("_k").isNotNull() & (F.col("_rows") > 1), 1)).alias("duplicate_ids"),
    )
    erp_distinct = erp_keys.filter(F.col("_k").isNotNull()).distinct()
    crm_rows = customers.select(norm("cst_key").alias("_k"))
    without = crm_rows.join(erp_distinct, "_k", "left_anti").agg(F.count(F.lit(1)).alias("crm_without_match"))
    return totals.withColumn("_one", F.lit(1)).join(without.withColumn("_one", F.lit(1)), "_one").select(
        F.lit(source).alias("source"),
        "erp_rows",
        "matched_rows",
        (F.col("erp_rows") - F.col("matched_rows")).alias("unmatched_rows"),
        "duplicate_ids",
        "crm_without_match",
    )


def build_customer_id_alignment(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """How ERP ids line up with CRM customer numbers, one row per ERP source."""
    return _alignment(customers, demographics, "demographics").unionByName(
        _alignment(customers, locations, "locations")
    )


def build_gender_source_conflicts(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Customers whose CRM and ERP genders differ, with the value the dimension keeps."""
    d = demographics.select(norm("cid").alias("_k"), F.col("gen").alias("erp_gender"))
    c = customers.select(F.col("cst_id").alias("customer_id"), F.col("cst_gndr").alias("crm_gender"), norm("cst_key").alias("_k"))
    joined = c.join(d, "_k", "left")
    return (
        joined.filter(~F.col("crm_gender").eqNullSafe(F.col("erp_gender")))
        .select("customer_id", "crm_gender", "erp_gender")
        .distinct()
        .withColumn("resolved_gender", C.resolve_gender("crm_gender", "erp_gender"))
    )


# --------------------------------------------------------------------------
# Audits of the silver rules


def _text_of(c: Column, kind: str) -> Column:
    """Text form used to compare a raw value with its cleaned value."""
    if kind == "yyyymmdd":
        return F.date_format(c, "yyyyMMdd")
    if kind == "date":
        return F.date_format(c.cast("date"), "yyyy-MM-dd")
    return c.cast("string")


def _audit_counts(table: str, frame: DataFrame, pairs: list[tuple[str, Column, str, Column, str]]) -> DataFrame:
    """row_count, changed and nulled for (column, raw, raw kind, silver, silver kind) pairs of one frame."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (_, raw, raw_kind, clean, clean_kind) in enumerate(pairs):
        r, s = _text_of(raw, raw_kind), _text_of(clean, clean_kind)
        aggs.append(F.count(F.when(~r.eqNullSafe(s), 1)).alias(f"_c{i}"))
        aggs.append(F.count(F.when(raw.isNotNull() & clean.isNull(), 1)).alias(f"_n{i}"))
    one = frame.agg(*aggs)
    entries = [
        (
            [F.lit(table), F.lit(name), F.col("_rows"), F.col(f"_c{i}"), F.col(f"_n{i}")],
            ["table_name", "column_name", "row_count", "changed", "nulled"],
        )
        for i, (name, *_rest) in enumerate(pairs)
    ]
    return _rows_to_report(one, entries)


def build_repair_audit(raw: dict[str, DataFrame], as_of: datetime) -> DataFrame:
    """Per cleaning rule, how many values the silver build changed or nulled."""
    cust = latest_per_key(raw["crm_cust_info"].filter(F.col("cst_id").isNotNull()), "cst_id", "cst_create_date", CUSTOMER_TIES)
    col = F.col
    parts = [
        _audit_counts("crm_cust_info", cust, [
            ("cst_firstname", col("cst_firstname"), "text", C.sql_trim("cst_firstname"), "text"),
            ("cst_lastname", col("cst_lastname"), "text", C.sql_trim("cst_lastname"), "text"),
            ("cst_marital_status", col("cst_marital_status"), "text", C.decode_marital_status("cst_marital_status"), "text"),
            ("cst_gndr", col("cst_gndr"), "text", C.decode_gender("cst_gndr"), "text"),
        ]),
        _audit_counts("crm_prd_info", raw["crm_prd_info"].withColumn(
            "_end", next_version_end("prd_start_dt", norm("prd_key"), ["prd_start_dt", "prd_id"])
        ), [
            ("prd_cost", col("prd_cost"), "text", C.default_missing_cost("prd_cost"), "text"),
            ("prd_end_dt", col("prd_end_dt"), "date", col("_end"), "date"),
        ]),
        _audit_counts("crm_sales_details", raw["crm_sales_details"], [
            ("sls_order_dt", col("sls_order_dt"), "text", C.parse_int_date("sls_order_dt"), "yyyymmdd"),
            ("sls_ship_dt", col("sls_ship_dt"), "text", C.parse_int_date("sls_ship_dt"), "yyyymmdd"),
            ("sls_due_dt", col("sls_due_dt"), "text", C.parse_int_date("sls_due_dt"), "yyyymmdd"),
            ("sls_sales", col("sls_sales"), "text", C.repair_sales("sls_sales", "sls_quantity", "sls_price"), "text"),
            ("sls_price", col("sls_price"), "text", C.repair_price("sls_sales", "sls_quantity", "sls_price"), "text"),
        ]),
        _audit_counts("erp_cust_az12", raw["erp_cust_az12"], [
            ("cid", col("cid"), "text", C.strip_id_prefix("cid"), "text"),
            ("bdate", col("bdate"), "date", C.null_future_dates("bdate", as_of), "date"),
            ("gen", col("gen"), "text", C.decode_gender_synonyms("gen"), "text"),
        ]),
        _audit_counts("erp_loc_a101", raw["erp_loc_a101"], [
            ("cid", col("cid"), "text", C.strip_id_separators("cid"), "text"),
            ("cntry", col("cntry"), "text", C.normalize_country("cntry"), "text"),
        ]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Decoded raw columns: (table, column, decoder applied to the raw value).
DECODED_COLUMNS = [
    ("crm_cust_info", "cst_marital_status", C.decode_marital_status),
    ("crm_cust_info", "cst_gndr", C.decode_gender),
    ("crm_prd_info", "prd_line", C.decode_product_line),
    ("erp_cust_az12", "gen", C.decode_gender_synonyms),
    ("erp_loc_a101", "cntry", C.normalize_country),
]


def build_code_value_audit(raw: dict[str, DataFrame]) -> DataFrame:
    """Every raw code value with its decoded value and how many rows carry it.

    The decoder runs on the distinct values after the count, not on every row.
    """
    parts = []
    for table, column, decoder in DECODED_COLUMNS:
        counts = raw[table].groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(
            counts.select(
                F.lit(f"{table}.{column}").alias("column_name"),
                "raw_value",
                decoder(F.col("raw_value")).alias("decoded_value"),
                "row_count",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_duplicate_customer_records(customers_raw: DataFrame) -> DataFrame:
    """CRM ids with several records, how they differ and which last name silver keeps.

    Whole rows are first counted (the copies of one row combine map-side),
    then counted per (id, create date), then per id, so a customer with very
    many records never gathers them into one group.
    """
    keyed = customers_raw.filter(F.col("cst_id").isNotNull())
    whole = keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_date = whole.groupBy("cst_id", "cst_create_date").agg(
        F.count(F.lit(1)).alias("_distinct"), F.sum("_copies").alias("_copies")
    )
    per_id = per_date.groupBy("cst_id").agg(
        F.sum("_copies").cast("long").alias("record_count"),
        F.sum("_distinct").cast("long").alias("distinct_records"),
        F.max("cst_create_date").alias("newest_create_date"),
        F.max_by("_distinct", "cst_create_date").alias("_at_newest"),
        F.sum(F.when(F.col("cst_create_date").isNull(), F.col("_distinct"))).alias("_at_null"),
    ).filter(F.col("record_count") >= 2)
    kept = latest_per_key(keyed, "cst_id", "cst_create_date", CUSTOMER_TIES).select(
        "cst_id", F.col("cst_lastname").alias("kept_lastname")
    )
    tie = F.when(F.col("newest_create_date").isNull(), F.col("_at_null")).otherwise(F.col("_at_newest")) >= 2
    return per_id.join(kept, "cst_id").select(
        "cst_id", "record_count", "distinct_records", "newest_create_date", tie.alias("tie"), "kept_lastname"
    )


def build_duplicate_sales_lines(sales_raw: DataFrame) -> DataFrame:
    """Raw sales lines that occur more than once, identical in all nine columns."""
    cols = sales_raw.columns
    return (
        sales_raw.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


# --------------------------------------------------------------------------
# Column profile of the raw tables


def _min_max_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampNTZType) or isinstance(dtype, T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct non-NULL values per column: ``(_i, distinct_count)`` by column position.

    Every row is unpivoted into (column position, value as text) pairs, which
    are deduplicated map-side and then counted per position. The text form is
    one-to-one for each column type, so equal texts mean equal values. This is
    one shuffle of distinct pairs; asking Spark for several ``count_distinct``
    next to other aggregates instead copies every row once per column.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(i).alias("_i"), F.col(c).cast("string").alias("_v")) for i, c in enumerate(df.columns)])
    )
    unpivoted = df.select(pairs.alias("_p")).select("_p._i", "_p._v").filter(F.col("_v").isNotNull())
    return unpivoted.distinct().groupBy("_i").agg(F.count(F.lit(1)).alias("distinct_count"))


def profile_table(df: DataFrame, table: str) -> DataFrame:
    """One row per column: rows, NULLs, blank strings, exact distinct values, min and max as text."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"_null{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count(F.when(F.trim(c) == "", 1)).alias(f"_blank{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"_blank{i}"))
        aggs.append(F.min(c).alias(f"_min{i}"))
        aggs.append(F.max(c).alias(f"_max{i}"))
    one = df.agg(*aggs)
    names = ["_i", "table_name", "column_name", "row_count", "null_count", "blank_count", "min_value", "max_value"]
    entries = [
        (
            [
                F.lit(i), F.lit(table), F.lit(f.name), F.col("_rows"), F.col(f"_null{i}"), F.col(f"_blank{i}"),
                _min_max_text(F.col(f"_min{i}"), f.dataType), _min_max_text(F.col(f"_max{i}"), f.dataType),
            ],
            names,
        )
        for i, f in enumerate(fields)
    ]
    stats = _rows_to_report(one, entries)
    return stats.join(distinct_counts(df), "_i", "left").select(
        "table_name", "column_name", "row_count", "null_count", "blank_count",
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long").alias("distinct_count"),
        "min_value", "max_value",
    )


# --------------------------------------------------------------------------
# Queries over a raw extract folder.


def _raw(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, tables_dir, name) for name in RAW_TABLES}


def orphan_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = G.silver_frames(spark, tables_dir)
    return build_orphan_sales(s["crm_sales_details"], s["crm_cust_info"], s["crm_prd_info"])


def ambiguous_product_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = G.silver_frames(spark, tables_dir)
    return build_ambiguous_product_matches(s["crm_sales_details"], s["crm_prd_info"])


def customer_id_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = G.silver_frames(spark, tables_dir)
    return build_customer_id_alignment(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def gender_source_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = G.silver_frames(spark, tables_dir)
    return build_gender_source_conflicts(s["crm_cust_info"], s["erp_cust_az12"])


def repair_audit(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return build_repair_audit(_raw(spark, tables_dir), as_of)


def code_value_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_code_value_audit(_raw(spark, tables_dir))


def reconcile_revenue(bronze: DataFrame, sales: DataFrame, flat: DataFrame) -> DataFrame:
    """Delivered against reported revenue per order year.

    ``bronze`` gives the raw amounts by raw order date, ``sales`` the repaired ones, ``flat`` the
    rows that duplicate dimension matches have multiplied. Each is summed up on its own.
    """

    def total(value: Column | str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("long")

    year = F.year("order_date").alias("order_year")
    raw = bronze.select(C.parse_int_date("sls_order_dt").alias("order_date"), "sls_sales").groupBy(year).agg(F.count(F.lit(1)).alias("raw_lines"), total("sls_sales").alias("raw_sales"))
    repaired = sales.groupBy(F.year("sls_order_dt").alias("order_year")).agg(total("sls_sales").alias("repaired"))
    unassigned = F.col("customer_key").isNull() | F.col("product_key").isNull()
    reported = flat.groupBy(year).agg(F.count(F.lit(1)).alias("fact_lines"), total("sales").alias("reported_sales"), total(F.when(unassigned, F.col("sales"))).alias("unassigned_sales"))
    joined = raw.join(repaired, raw["order_year"].eqNullSafe(repaired["order_year"])).join(reported, raw["order_year"].eqNullSafe(reported["order_year"]))
    return joined.select(
        raw["order_year"], "raw_lines", "raw_sales",
        (F.col("repaired") - F.col("raw_sales")).alias("repair_effect"),
        (F.col("fact_lines") - F.col("raw_lines")).alias("extra_lines"),
        (F.col("reported_sales") - F.col("repaired")).alias("match_effect"),
        "reported_sales", "unassigned_sales",
    )


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile_revenue(read_raw(spark, tables_dir, "crm_sales_details"), S.silver_sales(spark, tables_dir), G.report_sales(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = [profile_table(read_raw(spark, tables_dir, name), name) for name in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_customer_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_duplicate_customer_records(read_raw(spark, tables_dir, "crm_cust_info"))


def duplicate_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_duplicate_sales_lines(read_raw(spark, tables_dir, "crm_sales_details"))


def order_basket_pairs(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """The product pairs bought together in the most orders, with their support."""
    sales = S.silver_sales(spark, tables_dir)
    memberships = sales.select("sls_ord_num", norm("sls_prd_key").alias("product"))
    pairs = top_item_pairs(memberships, "sls_ord_num", "product", k=top)
    return pairs.select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("basket_count").alias("order_count"),
        "support",
    )


# --------------------------------------------------------------------------
# The same results in DuckDB SQL over the raw tables, the silver tables of customers (sc), products (sp),
# sales (ss), demographics (sd) and locations (sl), and the star: customers dc, products dp, sales fs, flat sales flat.


ORPHAN_SALES_SQL = """
WITH r AS (
  SELECT s.sls_ord_num, s.sls_prd_key, s.sls_cust_id,
         s.sls_cust_id IS NULL OR s.sls_cust_id NOT IN (SELECT cst_id FROM sc WHERE cst_id IS NOT NULL) AS no_c,
         upper(rtrim(s.sls_prd_key, ' ')) NOT IN (
           SELECT upper(rtrim(prd_key, ' ')) FROM sp WHERE prd_end_dt IS NULL AND prd_key IS NOT NULL) AS no_p
  FROM ss s)
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       CASE WHEN no_c AND no_p THEN 'both' WHEN no_c THEN 'no_customer' ELSE 'no_product' END AS reason,
       count(*) AS line_count
FROM r WHERE no_c OR no_p GROUP BY 1, 2, 3, 4
"""

AMBIGUOUS_PRODUCT_MATCHES_SQL = """
SELECT v.product_number, v.current_versions, l.sales_lines, l.sales_lines * (v.current_versions - 1) AS extra_fact_rows
FROM (SELECT upper(rtrim(prd_key, ' ')) AS product_number, count(*) AS current_versions
      FROM sp WHERE prd_end_dt IS NULL GROUP BY 1 HAVING count(*) >= 2) v
JOIN (SELECT upper(rtrim(sls_prd_key, ' ')) AS product_number, count(*) AS sales_lines FROM ss GROUP BY 1) l
USING (product_number)
"""

_ALIGN = """
SELECT '{src}' AS source, count(*) AS erp_rows,
       count(*) FILTER (WHERE upper(rtrim(e.cid, ' ')) IN (SELECT upper(rtrim(cst_key, ' ')) FROM sc WHERE cst_key IS NOT NULL)) AS matched_rows,
       count(*) - count(*) FILTER (WHERE upper(rtrim(e.cid, ' ')) IN (SELECT upper(rtrim(cst_key, ' ')) FROM sc WHERE cst_key IS NOT NULL)) AS unmatched_rows,
       (SELECT count(*) FROM (SELECT upper(rtrim(cid, ' ')) FROM {tbl} WHERE cid IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS duplicate_ids,
       (SELECT count(*) FROM sc c WHERE c.cst_key IS NULL OR upper(rtrim(c.cst_key, ' ')) NOT IN
          (SELECT upper(rtrim(cid, ' ')) FROM {tbl} WHERE cid IS NOT NULL)) AS crm_without_match
FROM {tbl} e
"""

CUSTOMER_ID_ALIGNMENT_SQL = _ALIGN.format(src="demographics", tbl="sd") + " UNION ALL " + _ALIGN.format(src="locations", tbl="sl")

_DUP_WHOLE = "cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date"

DUPLICATE_CUSTOMER_RECORDS_SQL = f"""
WITH k AS (SELECT * FROM crm_cust_info WHERE cst_id IS NOT NULL),
     d AS (SELECT DISTINCT {_DUP_WHOLE} FROM k),
     n AS (SELECT cst_id, max(cst_create_date) AS newest FROM k GROUP BY 1),
     kept AS (SELECT cst_id, cst_lastname FROM (
        SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
               cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
               cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn FROM k) t WHERE rn = 1)
SELECT k.cst_id, count(*) AS record_count,
       (SELECT count(*) FROM d WHERE d.cst_id = k.cst_id) AS distinct_records,
       max(k.cst_create_date) AS newest_create_date,
       (SELECT count(*) FROM d JOIN n USING (cst_id) WHERE d.cst_id = k.cst_id
          AND d.cst_create_date IS NOT DISTINCT FROM n.newest) >= 2 AS tie,
       any_value(kept.cst_lastname) AS kept_lastname
FROM k JOIN kept USING (cst_id)
GROUP BY k.cst_id HAVING count(*) >= 2
"""

DUPLICATE_SALES_LINES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity,
       sls_price, count(*) AS copies
FROM crm_sales_details GROUP BY ALL HAVING count(*) >= 2
"""

BASKET_PAIRS_SQL = """
WITH m AS (SELECT DISTINCT sls_ord_num AS o, upper(rtrim(sls_prd_key, ' ')) AS p FROM crm_sales_details),
     n AS (SELECT count(DISTINCT sls_ord_num) AS n FROM crm_sales_details)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS order_count, CAST(count(*) AS DOUBLE) / any_value(n.n) AS support
FROM m a JOIN m b ON a.o = b.o AND a.p < b.p, n
GROUP BY 1, 2 ORDER BY order_count DESC, product_a, product_b LIMIT 100
"""
