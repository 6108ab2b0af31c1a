"""Landing-zone parsing against DuckDB statements and on hand-made lines."""

import datetime as dt

import os

import pyarrow.parquet as pq
import pytest

from starhouse.plans import ingest as I
from starhouse.sources import landing as L
from tests.oracle import assert_same

CASES = [
    (I.landing_header_check, I.LANDING_HEADER_CHECK_SQL),
    (I.ingest_sales_lines, I.INGEST_SALES_LINES_SQL),
    (I.ingest_customer_lines, I.INGEST_CUSTOMER_LINES_SQL),
    (I.quarantine_feed_rows, I.QUARANTINE_FEED_ROWS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("build,sql", CASES, ids=IDS)
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_landing_matches_sql(spark, folder, build, sql):
    import os

    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(build(spark, tables_dir), tables_dir, sql)


def _lines(spark, rows):
    landed = dt.datetime(2024, 1, 2)
    return spark.createDataFrame(
        [(f, n, text, landed) for f, n, text in rows], "file_name string, line_no bigint, line string, landed_at timestamp_ntz"
    )


def test_every_data_line_lands_in_exactly_one_output(spark):
    # Made-up landed files for the test, with one line of each failure kind.
    s = "source_crm/sales_details_20240101_1.csv"
    c = "source_crm/cust_info_20240101_1.csv"
    rows = [
        (s, 1, L.SALES_LAYOUT.header),
        (s, 2, "SO1,AB-1, 7,20240101,20240103,20240110,10,1,10"),
        (s, 3, "SO1,AB-1,7,20240101,20240103,20240110,10,1,10"),
        (s, 4, ""),
        (s, 5, "SO1;AB-1;7;20240101;20240103;20240110;10;1;10"),
        (s, 6, "SO1,AB-1,7,20240101,20240103,20240110,99999999999,1,10"),
        (s, 7, "SO1," + "X" * 51 + ",7,,,,,,"),
        (s, 8, 'SO2,"AB-1",-3,,,,,,'),
        (c, 1, L.CUSTOMER_LAYOUT.header),
        (c, 2, "11000,CK00000011000, Ann ,Lee,M,F,2024-02-29"),
        (c, 3, "11000,CK00000011000,Ann,Lee,M,F,2023-02-29"),
        (c, 4, "x,CK1,,,,,"),
        (c, 5, ",,,,,,"),
    ]
    lines = _lines(spark, rows)
    sales = {r.line_no: r for r in L.ingest_sales(lines).collect()}
    customers = {r.line_no: r for r in L.ingest_customers(lines).collect()}
    bad = {(r.file_name, r.line_no): r.reason for r in L.quarantine(lines).collect()}
    assert set(sales) == {3, 8}
    assert sales[8].sls_prd_key == '"AB-1"' and sales[8].sls_cust_id == -3 and sales[8].sls_order_dt is None
    assert bad[(s, 2)] == "bad_number"
    assert bad[(s, 4)] == "field_count" and bad[(s, 5)] == "field_count"
    assert bad[(s, 6)] == "bad_number" and bad[(s, 7)] == "too_long"
    assert set(customers) == {2, 5}
    assert customers[2].cst_firstname == " Ann " and customers[2].cst_create_date == dt.date(2024, 2, 29)
    assert bad[(c, 3)] == "bad_date" and bad[(c, 4)] == "bad_number"
    assert len(sales) + len(customers) + len(bad) == len(rows) - 2


def test_header_check_flags_wrong_and_unknown_files(spark):
    # Made-up landed files for the test.
    rows = [
        ("source_crm/sales_details_1.csv", 1, L.SALES_LAYOUT.header.upper()),
        ("source_crm/sales_details_1.csv", 2, "a"),
        ("source_crm/cust_info_1.csv", 2, "a"),
        ("other/file.csv", 1, L.SALES_LAYOUT.header),
    ]
    got = {r.file_name: r for r in L.header_check(_lines(spark, rows)).collect()}
    assert got["source_crm/sales_details_1.csv"].header_ok is False
    assert got["source_crm/cust_info_1.csv"].header is None and got["source_crm/cust_info_1.csv"].header_ok is False
    assert got["other/file.csv"].feed == "unknown" and got["other/file.csv"].header_ok is False
    assert L.lines_of_good_files(_lines(spark, rows)).count() == 0


def test_refused_files_are_those_with_another_first_line(spark, odd):
    files = {}
    for table in ("landing_lines", "landing_reexports"):
        for row in pq.read_table(os.path.join(odd, f"{table}.parquet")).to_pylist():
            files.setdefault(row["file_name"], []).append(row)
    expected = set()
    for name, rows in files.items():
        layout = next((x for x in (L.SALES_LAYOUT, L.CUSTOMER_LAYOUT) if name.startswith(x.prefix)), None)
        header = next((r["line"] for r in rows if r["line_no"] == 1), None)
        declared = ",".join(layout.schema.fieldNames()) if layout else None
        if header is None or header != declared:
            expected.add((name, rows[0]["landed_at"], layout.feed if layout else "unknown", header, declared, sum(r["line_no"] != 1 for r in rows)))
    assert {tuple(r) for r in I.landing_rejected_files(spark, odd).collect()} == expected and expected
