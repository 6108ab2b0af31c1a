"""Silver and gold tables against rows worked out by hand for each rule. All rows are made up."""

import os
import subprocess
import sys
from datetime import date, datetime

import pytest

from starhouse.plans import gold as G
from starhouse.plans import marts as M
from starhouse.plans import quality as Q
from starhouse.schemas import RAW_TABLES
from tests.oracle import assert_same

AS_OF = datetime(2025, 1, 1)
D = date


def ts(y, m, d, h=0):
    return datetime(y, m, d, h)


RAW = {
    "crm_cust_info": [
        (None, "CK0", "No", "Id", "S", "M", D(2024, 1, 1)),
        (1, "CK1", "  Ann ", "Lee\t ", " s", "f ", D(2024, 1, 2)),
        (1, "CK1", "Old", "Lee", "M", "M", D(2023, 1, 2)),
        (2, "CK2", None, " Bo", "X", "Female", None),
        (3, "CK3", "Cy", "Dee", "m", None, D(2024, 5, 1)),
        (3, "CK2", "Cy", "Dee", "m", "M", D(2024, 5, 1)),
        (4, "CK4", "Eve", "Fox", None, "", D(2020, 2, 29)),
    ],
    "crm_prd_info": [
        (10, "AA-BB-FF-1", "Frame ", None, " m ", ts(2020, 1, 1, 9), ts(2019, 1, 1)),
        (11, "AA-BB-ff-1 ", "Frame 2", -5, "r", ts(2021, 3, 1), None),
        (12, "AA-BB-FF-1", "Frame 3", 7, "S", ts(2021, 3, 1, 0), None),
        (13, "CC-DD-GG-2", "Glove", 3, "T", ts(2022, 1, 1), ts(2022, 2, 1)),
        (14, "AA-B", "Short", 1, "X", ts(2022, 1, 1), None),
        (15, "EE-FF-GG-2", "Glove too", 4, None, ts(2022, 1, 1), None),
    ],
    "crm_sales_details": [
        ("SO1", "ff-1", 1, 20240131, 20240230, 2024013, 10, 2, 5),
        ("SO1", "ff-1", 1, 20240131, 20240230, 2024013, 10, 2, 5),
        ("SO2", "GG-2 ", 9, 0, None, -2024011, None, 3, -4),
        ("SO3", "ZZ", None, 20241231, 20250101, 20250102, 7, None, None),
        ("SO4", "FF-1", 3, 20240101, 20240102, 20240103, -9, 2, 0),
        ("SO5", "FF-1", 4, 20240101, 20240102, 20240103, 11, 4, None),
    ],
    "erp_cust_az12": [
        ("NASCK1", D(1980, 1, 1), "M"), ("nasCK2", D(2025, 1, 1), " female "), ("CK3", D(2025, 1, 2), "MALE"),
        ("CK3", D(1900, 1, 1), None), ("XNAS9", None, "D"),
    ],
    "erp_loc_a101": [("CK-1", " de "), ("C-K-2", "usa"), ("CK3", " "), ("CK4", None), ("CK-5", "Germany ")],
    "erp_px_cat_g1v2": [("AA_BB", "Bikes", "Frames", "Yes"), ("CC_DD", "Clothing", "Gloves ", "NO")],
}

# Per table: the expected rows without the load stamp.
SILVER = {
    "crm_cust_info": [
        (1, "CK1", "Ann", "Lee\t", "Single", "Female", D(2024, 1, 2)),
        (2, "CK2", None, "Bo", "n/a", "n/a", None),
        (3, "CK2", "Cy", "Dee", "Married", "Male", D(2024, 5, 1)),
        (4, "CK4", "Eve", "Fox", "n/a", "n/a", D(2020, 2, 29)),
    ],
    "crm_prd_info": [
        (10, "AA_BB", "FF-1", "Frame ", 0, "Mountain", D(2020, 1, 1), D(2021, 2, 28)),
        (11, "AA_BB", "ff-1 ", "Frame 2", -5, "Road", D(2021, 3, 1), D(2021, 2, 28)),
        (12, "AA_BB", "FF-1", "Frame 3", 7, "Other Sales", D(2021, 3, 1), None),
        (13, "CC_DD", "GG-2", "Glove", 3, "Touring", D(2022, 1, 1), None),
        (14, "AA_B", "", "Short", 1, "n/a", D(2022, 1, 1), None),
        (15, "EE_FF", "GG-2", "Glove too", 4, "n/a", D(2022, 1, 1), None),
    ],
    "crm_sales_details": [
        ("SO1", "ff-1", 1, D(2024, 1, 31), None, None, 10, 2, 5),
        ("SO1", "ff-1", 1, D(2024, 1, 31), None, None, 10, 2, 5),
        ("SO2", "GG-2 ", 9, None, None, None, 12, 3, None),
        ("SO3", "ZZ", None, D(2024, 12, 31), D(2025, 1, 1), D(2025, 1, 2), 7, None, None),
        ("SO4", "FF-1", 3, D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 3), 0, 2, -4),
        ("SO5", "FF-1", 4, D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 3), 11, 4, 2),
    ],
    "erp_cust_az12": [
        ("CK1", D(1980, 1, 1), "Male"), ("CK2", D(2025, 1, 1), "Female"), ("CK3", None, "Male"),
        ("CK3", D(1900, 1, 1), "n/a"), ("S9", None, "n/a"),
    ],
    "erp_loc_a101": [("CK1", "GERMANY"), ("CK2", "United States"), ("CK3", "n/a"), ("CK4", "n/a"), ("CK5", "Germany")],
    "erp_px_cat_g1v2": [("AA_BB", "Bikes", "Frames", "Yes"), ("CC_DD", "Clothing", "Gloves ", "NO")],
}

CUSTOMERS = [
    (1, 1, "CK1", "Ann", "Lee\t", "GERMANY", "Female", "Single", D(1980, 1, 1), D(2024, 1, 2)),
    (2, 2, "CK2", None, "Bo", "United States", "Female", "n/a", D(2025, 1, 1), None),
    (3, 3, "CK2", "Cy", "Dee", "United States", "Male", "Married", D(2025, 1, 1), D(2024, 5, 1)),
    (4, 4, "CK4", "Eve", "Fox", "n/a", "n/a", "n/a", None, D(2020, 2, 29)),
]
PRODUCTS = [
    (1, 12, "FF-1", "Frame 3", "AA_BB", "Bikes", "Frames", "Yes", "Other Sales", 7, D(2021, 3, 1)),
    (2, 14, "", "Short", "AA_B", None, None, None, "n/a", 1, D(2022, 1, 1)),
    (3, 13, "GG-2", "Glove", "CC_DD", "Clothing", "Gloves ", "NO", "Touring", 3, D(2022, 1, 1)),
    (4, 15, "GG-2", "Glove too", "EE_FF", None, None, None, "n/a", 4, D(2022, 1, 1)),
]
FACT = [
    ("SO1", 1, 1, D(2024, 1, 31), None, None, 10, 2, 5),
    ("SO1", 1, 1, D(2024, 1, 31), None, None, 10, 2, 5),
    ("SO2", 3, None, None, None, None, 12, 3, None),
    ("SO2", 4, None, None, None, None, 12, 3, None),
    ("SO3", None, None, D(2024, 12, 31), D(2025, 1, 1), D(2025, 1, 2), 7, None, None),
    ("SO4", 1, 3, D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 3), 0, 2, -4),
    ("SO5", 1, 4, D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 3), 11, 4, 2),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("raw"))
    for name, rows in (RAW | {"landing_lines": []}).items():
        spark.createDataFrame(rows, RAW_TABLES[name]).write.parquet(f"{path}/{name}.parquet")
    return path


def same(df, rows):
    assert sorted(map(repr, map(tuple, df.collect()))) == sorted(map(repr, rows))


def test_star_rows(spark, folder):
    star = G.build_star(spark, folder)
    same(star.dim_customers, CUSTOMERS)
    same(star.dim_products, PRODUCTS)
    same(star.fact_sales, FACT)
    customers = {row[0]: (row[1], row[2], row[5], row[6], row[7], row[8]) for row in CUSTOMERS} | {None: (None,) * 6}
    products = {row[0]: (row[2], row[3], row[5], row[6], row[8]) for row in PRODUCTS} | {None: (None,) * 5}
    flat = [(*row, *customers[row[2]], *products[row[1]]) for row in FACT]
    same(star.flat(), flat)
    same(G.report_sales(spark, folder).drop("customer_key", "product_key"), [(row[0], *row[3:]) for row in flat])


def test_product_history_rows(spark, folder):
    category = {"AA_BB": ("Bikes", "Frames"), "CC_DD": ("Clothing", "Gloves ")}
    same(G.dim_products_history(spark, folder), [
        (i, number, name, cat, *category.get(cat, (None, None)), line, cost, start, end, end is None)
        for i, cat, number, name, cost, line, start, end in SILVER["crm_prd_info"]
    ])


def test_audits_of_the_same_rows(spark, folder):
    same(Q.gender_source_conflicts(spark, folder), [(1, "Female", "Male", "Female"), (2, "n/a", "Female", "Female"), (3, "Male", "Female", "Male"), (4, "n/a", None, "n/a")])
    codes = {(r.column_name, r.raw_value): (r.decoded_value, r.row_count) for r in Q.code_value_audit(spark, folder).collect()}
    assert len(codes) == 6 + 5 + 6 + 5 + 5
    assert codes["crm_cust_info.cst_marital_status", "m"] == ("Married", 2)
    assert codes["crm_cust_info.cst_gndr", "Female"] == ("n/a", 1)
    assert codes["crm_prd_info.prd_line", None] == ("n/a", 1)
    assert codes["erp_cust_az12.gen", " female "] == ("Female", 1)
    assert codes["erp_loc_a101.cntry", " de "] == ("GERMANY", 1)
    repairs = {(r.table_name, r.column_name): (r.row_count, r.changed, r.nulled) for r in Q.repair_audit(spark, folder).collect()}
    assert repairs == {
        ("crm_cust_info", "cst_firstname"): (4, 1, 0), ("crm_cust_info", "cst_lastname"): (4, 2, 0),
        ("crm_cust_info", "cst_marital_status"): (4, 4, 0), ("crm_cust_info", "cst_gndr"): (4, 4, 0),
        ("crm_prd_info", "prd_cost"): (6, 1, 0), ("crm_prd_info", "prd_end_dt"): (6, 3, 1),
        ("crm_sales_details", "sls_order_dt"): (6, 1, 1), ("crm_sales_details", "sls_ship_dt"): (6, 2, 2),
        ("crm_sales_details", "sls_due_dt"): (6, 3, 3), ("crm_sales_details", "sls_sales"): (6, 2, 0),
        ("crm_sales_details", "sls_price"): (6, 3, 1),
        ("erp_cust_az12", "cid"): (5, 3, 0), ("erp_cust_az12", "bdate"): (5, 1, 1), ("erp_cust_az12", "gen"): (5, 5, 0),
        ("erp_loc_a101", "cid"): (5, 3, 0), ("erp_loc_a101", "cntry"): (5, 5, 0),
    }


def test_revenue_and_margin_of_the_same_rows(spark, folder):
    same(Q.revenue_reconciliation(spark, folder), [(2024, 5, 29, 9, 0, 0, 38, 7), (None, 1, 0, 12, 1, 12, 24, 24)])
    same(M.product_margin_by_month(spark, folder), [(D(2024, 1, 1), "Bikes", 4, 31, 4, 31, 70, -39, -39 / 31), (D(2024, 12, 1), None, 1, 7, 0, 0, 0, 0, None)])


def test_load_stamp_does_not_depend_on_the_time_zone(folder):
    code = (
        "import sys; from starhouse.session import build_session; from starhouse.plans import silver\n"
        "spark = build_session(master='local[1]')\n"
        "print('STAMP', silver.silver_categories(spark, sys.argv[1]).selectExpr('cast(dwp_create_date as string)').first()[0])"
    )
    run = subprocess.run([sys.executable, "-c", code, folder], env=os.environ | {"TZ": "America/New_York", "PYTHONPATH": os.pathsep.join(sys.path)}, capture_output=True, text=True, timeout=120)
    assert "STAMP 2025-01-01 00:00:00" in run.stdout, run.stderr[-2000:]


@pytest.mark.parametrize("build,sql", [
    (G.sales_summary, G.SALES_SUMMARY_SQL),
    (G.star_integrity, G.STAR_INTEGRITY_SQL),
    (G.current_products_by_category, G.CURRENT_PRODUCTS_BY_CATEGORY_SQL),
])
def test_summaries_match_sql_on_odd_rows(spark, odd, build, sql):
    assert_same(build(spark, odd), odd, sql)


def test_surrogate_keys_are_gap_free(spark, sf01):
    star = G.build_star(spark, sf01)
    for df, key in [(star.dim_customers, "customer_key"), (star.dim_products, "product_key")]:
        keys = sorted(r[0] for r in df.select(key).collect())
        assert keys == list(range(1, len(keys) + 1))


def test_flat_sales_meet_their_products_before_their_customers(spark):
    """Sales lie side by side by product when the second join moves them, so repeated attributes take little room."""
    sales = spark.createDataFrame([], "sls_ord_num string, sls_prd_key string, sls_cust_id int, sls_order_dt date, sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int")
    customers = spark.createDataFrame([], "customer_key long, customer_id int, customer_number string, country string, gender string, marital_status string, birthdate date")
    products = spark.createDataFrame([], "product_key long, product_number string, product_name string, category string, subcategory string, product_line string")
    plan = G.build_sales_flat(sales, customers, products)._jdf.queryExecution().analyzed().toString()
    moved = plan.split("Join LeftOuter")[1].splitlines()[1]
    assert "_p_product_name" in moved
    assert "_c_country" not in moved


def test_flat_sales_are_not_sorted_with_their_product_attributes(spark, folder):
    """Of the sales, only narrow rows are held in memory. Unknown, missing and repeated customers stay as they are."""
    star = G.build_star(spark, folder)
    plan = star.flat()._jdf.queryExecution().optimizedPlan().toString()
    last_join = next(line for line in plan.splitlines() if "Join LeftOuter" in line)
    assert "shuffle_hash" in last_join and "_lk_left" in last_join
    assert "ShuffledHashJoin" in star.flat()._jdf.queryExecution().executedPlan().toString()
    same(star.flat(), [tuple(row) for row in G.build_sales_flat(star.sales, star.dim_customers, star.dim_products).collect()])
