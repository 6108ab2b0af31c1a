"""Queries over the landing zone: header check, typed lines and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.sources import landing as L
from starhouse.sources.tables import read_raw, table_path


def landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "landing_lines")


def landing_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.header_check(landing_lines(spark, tables_dir))


def ingest_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.ingest_sales(landing_lines(spark, tables_dir))


def ingest_customer_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.ingest_customers(landing_lines(spark, tables_dir))


def quarantine_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.quarantine(landing_lines(spark, tables_dir))


def refused_files(lines: DataFrame) -> DataFrame:
    """Landed files whose header is not the declared one: the header seen and the one expected."""
    landed = lines.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    expected = F.when(F.col("feed") == L.SALES_FEED, F.lit(L.SALES_LAYOUT.header)).when(F.col("feed") == L.CUSTOMER_FEED, F.lit(L.CUSTOMER_LAYOUT.header))
    return L.header_check(lines).filter(~F.col("header_ok")).join(landed, "file_name").select(
        "file_name", "landed_at", "feed", F.col("header").alias("header_seen"), expected.alias("header_expected"), F.col("data_lines").alias("refused_lines")
    )


def landing_rejected_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused files of the landing zone and of the corrections exported by hand."""
    again = spark.read.parquet(table_path(tables_dir, "landing_reexports"))
    lines = landing_lines(spark, tables_dir)
    return refused_files(lines.unionByName(again.select(lines.columns)))


# --------------------------------------------------------------------------
# The same results in DuckDB SQL over the landing table.

SALES_HEADER = L.SALES_LAYOUT.header
CUSTOMER_HEADER = L.CUSTOMER_LAYOUT.header

LANDING_HEADER_CHECK_SQL = f"""
SELECT file_name,
       CASE WHEN file_name LIKE 'source_crm/sales_details_%' THEN 'sales'
            WHEN file_name LIKE 'source_crm/cust_info_%' THEN 'customers' ELSE 'unknown' END AS feed,
       max(line) FILTER (WHERE line_no = 1) AS header,
       coalesce(CASE WHEN file_name LIKE 'source_crm/sales_details_%' THEN max(line) FILTER (WHERE line_no = 1) = '{SALES_HEADER}'
                     WHEN file_name LIKE 'source_crm/cust_info_%' THEN max(line) FILTER (WHERE line_no = 1) = '{CUSTOMER_HEADER}'
                END, false) AS header_ok,
       count(*) FILTER (WHERE line_no <> 1) AS data_lines
FROM landing_lines GROUP BY file_name
"""


def _num(f: str, t: str) -> str:
    return f"({f} = '' OR (regexp_full_match({f}, '-?[0-9]+') AND TRY_CAST({f} AS {t}) IS NOT NULL))"


def _len(f: str) -> str:
    return f"length({f}) <= 50"


def _val(f: str, t: str) -> str:
    return f"TRY_CAST(nullif({f}, '') AS {t})"


_SALES_PARSED = f"""
SELECT file_name, line_no, line, f,
  CASE WHEN len(f) <> 9 THEN 'field_count'
       WHEN NOT ({_num('f[3]', 'BIGINT')} AND {' AND '.join(_num(f'f[{i}]', 'INTEGER') for i in range(4, 10))}) THEN 'bad_number'
       WHEN NOT ({_len('f[1]')} AND {_len('f[2]')}) THEN 'too_long' END AS reason
FROM (SELECT *, string_split(line, ',') AS f FROM landing_lines
      WHERE file_name LIKE 'source_crm/sales_details_%' AND line_no <> 1)
"""

_DATE_OK = "(f[7] = '' OR (regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(f[7], '%Y-%m-%d') IS NOT NULL))"

_CUSTOMER_PARSED = f"""
SELECT file_name, line_no, line, f,
  CASE WHEN len(f) <> 7 THEN 'field_count'
       WHEN NOT {_num('f[1]', 'BIGINT')} THEN 'bad_number'
       WHEN NOT {_DATE_OK} THEN 'bad_date'
       WHEN NOT ({' AND '.join(_len(f'f[{i}]') for i in range(2, 7))}) THEN 'too_long' END AS reason
FROM (SELECT *, string_split(line, ',') AS f FROM landing_lines
      WHERE file_name LIKE 'source_crm/cust_info_%' AND line_no <> 1)
"""

INGEST_SALES_LINES_SQL = f"""
SELECT file_name, line_no, nullif(f[1], '') AS sls_ord_num, nullif(f[2], '') AS sls_prd_key,
       {_val('f[3]', 'BIGINT')} AS sls_cust_id, {_val('f[4]', 'INTEGER')} AS sls_order_dt,
       {_val('f[5]', 'INTEGER')} AS sls_ship_dt, {_val('f[6]', 'INTEGER')} AS sls_due_dt,
       {_val('f[7]', 'INTEGER')} AS sls_sales, {_val('f[8]', 'INTEGER')} AS sls_quantity,
       {_val('f[9]', 'INTEGER')} AS sls_price
FROM ({_SALES_PARSED}) WHERE reason IS NULL
"""

INGEST_CUSTOMER_LINES_SQL = f"""
SELECT file_name, line_no, {_val('f[1]', 'BIGINT')} AS cst_id, nullif(f[2], '') AS cst_key,
       nullif(f[3], '') AS cst_firstname, nullif(f[4], '') AS cst_lastname,
       nullif(f[5], '') AS cst_marital_status, nullif(f[6], '') AS cst_gndr,
       CAST(try_strptime(nullif(f[7], ''), '%Y-%m-%d') AS DATE) AS cst_create_date
FROM ({_CUSTOMER_PARSED}) WHERE reason IS NULL
"""

QUARANTINE_FEED_ROWS_SQL = f"""
SELECT file_name, line_no, line, reason FROM ({_SALES_PARSED}) WHERE reason IS NOT NULL
UNION ALL
SELECT file_name, line_no, line, reason FROM ({_CUSTOMER_PARSED}) WHERE reason IS NOT NULL
"""
