"""Reports over the star against DuckDB statements of the same definitions."""

from datetime import date

import pytest

from starhouse.plans import marts as M
from tests.oracle import assert_same

CASES = [
    (M.customer_360, M.CUSTOMER_360_SQL),
    (M.sales_by_age_band, M.SALES_BY_AGE_BAND_SQL),
    (M.running_sales_by_country, M.RUNNING_SALES_BY_COUNTRY_SQL),
    (M.product_line_mix, M.PRODUCT_LINE_MIX_SQL),
    (M.inactive_customers, M.INACTIVE_CUSTOMERS_SQL),
    (M.category_yoy_growth, M.CATEGORY_YOY_GROWTH_SQL),
    (M.order_size_distribution, M.ORDER_SIZE_DISTRIBUTION_SQL),
    (M.top_customers_by_country, M.TOP_CUSTOMERS_BY_COUNTRY_SQL),
    (M.sales_product_version_asof, M.SALES_PRODUCT_VERSION_ASOF_SQL),
    (M.product_cost_history, M.PRODUCT_COST_HISTORY_SQL),
    (M.sales_date_consistency, M.SALES_DATE_CONSISTENCY_SQL),
    (M.monthly_sales_by_category, M.MONTHLY_SALES_BY_CATEGORY_SQL),
    (M.top_products_by_revenue, M.TOP_PRODUCTS_BY_REVENUE_SQL),
    (M.customer_lifetime_value, M.CUSTOMER_LIFETIME_VALUE_SQL),
    (M.customer_cohort_retention, M.CUSTOMER_COHORT_RETENTION_SQL),
    (M.rfm_segments, M.RFM_SEGMENTS_SQL),
    (M.shipping_lead_times, M.SHIPPING_LEAD_TIMES_SQL),
    (M.orders_rollup, M.ORDERS_ROLLUP_SQL),
    (M.weekly_active_customers, M.WEEKLY_ACTIVE_CUSTOMERS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("build,sql", CASES, ids=IDS)
def test_report_matches_sql_on_odd_rows(spark, odd, build, sql):
    assert_same(build(spark, odd), odd, sql)


@pytest.mark.parametrize("build,sql", CASES, ids=IDS)
def test_report_matches_sql_at_small_scale(spark, sf001, build, sql):
    assert_same(build(spark, sf001), sf001, sql)


def test_rfm_scores_stay_in_range(spark, sf001):
    rows = M.rfm_segments(spark, sf001).collect()
    assert rows
    for r in rows:
        assert all(1 <= v <= 5 for v in (r.r_score, r.f_score, r.m_score))


def test_cohort_month_zero_retains_everyone(spark, sf001):
    rows = M.customer_cohort_retention(spark, sf001).filter("months_since = 0").collect()
    assert rows and all(r.retention == 1.0 for r in rows)


def test_top_products_add_up_sales_without_sorting_them(spark):
    flat = spark.createDataFrame(
        [(1, "P1", "One", "Bikes", date(2024, 1, 1), 5, 1), (1, "P1", "One", "Bikes", date(2024, 2, 1), 7, 2), (2, "P2", None, "Bikes", date(2024, 3, 1), 9, 1)],
        "product_key long, product_number string, product_name string, category string, order_date date, sales int, quantity int",
    )
    top = M.build_top_products_by_revenue(flat)
    assert [(r["product_number"], r["product_name"], r["revenue"], r["quantity"]) for r in top.orderBy("sales_rank").collect()] == [("P1", "One", 12, 3), ("P2", None, 9, 1)]
    assert "SortAggregate" not in top._jdf.queryExecution().executedPlan().toString()
