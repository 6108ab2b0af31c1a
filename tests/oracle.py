"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import duckdb

from starhouse.plans import gold

TABLES = [
    "crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12",
    "erp_loc_a101", "erp_px_cat_g1v2", "landing_lines",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


VIEWS = {"sc": "crm_cust_info", "sp": "crm_prd_info", "ss": "crm_sales_details", "sd": "erp_cust_az12", "sl": "erp_loc_a101"}
_stored: dict[str, str] = {}


def warehouse_views(spark, con, tables_dir: str) -> None:
    """Views of the silver tables and of the star, stored once per folder by the library itself.

    Their own rows are tested against rows worked out by hand; here they are the input of reports.
    """
    if tables_dir not in _stored:
        root = _stored[tables_dir] = tempfile.mkdtemp(prefix="views-")
        silver = gold.silver_frames(spark, tables_dir)
        for view, name in VIEWS.items():
            silver[name].write.parquet(f"{root}/{view}")
        star = gold.build_star_from_silver(silver)
        for view, df in {"dc": star.dim_customers, "dp": star.dim_products, "fs": star.fact_sales, "flat": star.flat()}.items():
            df.write.parquet(f"{root}/{view}")
    for view in [*VIEWS, "dc", "dp", "fs", "flat"]:
        con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{_stored[tables_dir]}/{view}/*.parquet')")


def _norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows, columns):
    return Counter(tuple(_norm_value(r[c]) for c in columns) for r in rows)


def spark_rows(df):
    return [r.asDict() for r in df.collect()]


def duck_rows(con, sql):
    rel = con.sql(sql)
    names = rel.columns
    return [dict(zip(names, r)) for r in rel.fetchall()], names


def assert_same(df, tables_dir: str, sql: str, columns=None):
    """Assert equal multisets of rows, column by column name."""
    con = duck(tables_dir)
    warehouse_views(df.sparkSession, con, tables_dir)
    expected, names = duck_rows(con, sql)
    cols = columns or df.columns
    assert set(cols) == set(names), (cols, names)
    got = _rows(spark_rows(df), cols)
    want = _rows(expected, cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}"
    )
