"""Audits against DuckDB statements and brute-force counts over the same rows."""

import os

import pyarrow.parquet as pq
import pytest

from starhouse.plans import quality as Q
from tests.oracle import assert_same

CASES = [
    (Q.orphan_sales, Q.ORPHAN_SALES_SQL),
    (Q.ambiguous_product_matches, Q.AMBIGUOUS_PRODUCT_MATCHES_SQL),
    (Q.customer_id_alignment, Q.CUSTOMER_ID_ALIGNMENT_SQL),
    (Q.duplicate_customer_records, Q.DUPLICATE_CUSTOMER_RECORDS_SQL),
    (Q.duplicate_sales_lines, Q.DUPLICATE_SALES_LINES_SQL),
    (Q.order_basket_pairs, Q.BASKET_PAIRS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("build,sql", CASES, ids=IDS)
def test_audit_matches_sql_on_odd_rows(spark, odd, build, sql):
    assert_same(build(spark, odd), odd, sql)


@pytest.mark.parametrize("build,sql", CASES, ids=IDS)
def test_audit_matches_sql_at_small_scale(spark, sf001, build, sql):
    assert_same(build(spark, sf001), sf001, sql)


def _text(v):
    if v is None:
        return None
    if hasattr(v, "strftime"):
        return v.strftime("%Y-%m-%d %H:%M:%S") if hasattr(v, "hour") else v.strftime("%Y-%m-%d")
    return str(v)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_column_profile_matches_brute_force(spark, folder):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {(r.table_name, r.column_name): r for r in Q.column_profile(spark, tables_dir).collect()}
    for table in ["crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101",
                  "erp_px_cat_g1v2", "landing_lines"]:
        data = pq.read_table(os.path.join(tables_dir, f"{table}.parquet")).to_pylist()
        for column in data[0].keys():
            values = [row[column] for row in data]
            present = [v for v in values if v is not None]
            r = got[(table, column)]
            assert r.row_count == len(values)
            assert r.null_count == len(values) - len(present)
            blanks = sum(1 for v in present if isinstance(v, str) and v.strip(" ") == "")
            assert r.blank_count == blanks, (table, column)
            assert r.distinct_count == len(set(present)), (table, column)
            if isinstance(present[0], str):
                lo = min(present, key=lambda s: [ord(ch) for ch in s])
                hi = max(present, key=lambda s: [ord(ch) for ch in s])
            else:
                lo, hi = min(present), max(present)
            assert (r.min_value, r.max_value) == (_text(lo), _text(hi)), (table, column)
