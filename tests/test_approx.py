"""Approximate reports checked against exact counts over the same rows."""

import bisect
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starhouse.functions.text import norm
from starhouse.plans import approx as A
from starhouse.plans import gold as G


@pytest.mark.parametrize("folder", ["odd_dir", "sf01"])
def test_distinct_customers_within_tolerance(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    flat = G.build_star(spark, tables_dir).flat().filter(F.col("customer_id").isNotNull())
    exact = {
        (r.y, r.c): (r.lines, r.n)
        for r in flat.groupBy(F.year("order_date").alias("y"), norm("country").alias("c"))
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    got = {(r.order_year, r.country): r for r in A.approx_distinct_customers(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for k, (lines, n) in exact.items():
        assert got[k].exact_lines == lines
        if n < 100:
            assert got[k].customers_est == n
        else:
            assert abs(got[k].customers_est - n) <= 0.05 * n


@pytest.fixture
def odd_dir(odd):
    return odd


@pytest.mark.parametrize("folder", ["odd_dir", "sf01"])
def test_quantiles_follow_the_rank_rule(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    flat = G.build_star(spark, tables_dir).flat().filter(F.col("sales").isNotNull())
    values = defaultdict(list)
    for r in flat.select("category", "sales").collect():
        values[r.category].append(r.sales)
    got = {r.category: r for r in A.approx_sales_quantiles(spark, tables_dir).collect()}
    assert set(got) == set(values)
    for cat, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[cat].line_count == n
        for q, v in ((0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)):
            lo, hi = bisect.bisect_left(vs, v) + 1, bisect.bisect_right(vs, v)
            assert hi >= lo, (cat, q, v)
            assert lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n, (cat, q, v, lo, hi, n)


def test_sample_is_reproducible_and_sized(spark, sf01):
    fact = G.build_star(spark, sf01).fact_sales.checkpoint()
    a = A.build_sample_sales_audit(fact, seed=7)
    b = A.build_sample_sales_audit(fact, seed=7)
    rows_a = sorted(map(repr, a.collect()))
    assert rows_a == sorted(map(repr, b.collect()))
    with_year = fact.withColumn("order_year", F.year("order_date"))
    assert a.exceptAll(with_year.select(a.columns)).count() == 0
    sizes = {r.order_year: r.n for r in with_year.groupBy("order_year").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.order_year: r.n for r in a.groupBy("order_year").agg(F.count(F.lit(1)).alias("n")).collect()}
    for year, n in sizes.items():
        assert abs(got.get(year, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
    assert sorted(map(repr, A.build_sample_sales_audit(fact, seed=8).collect())) != rows_a
