"""Published names: all layers, one release at a time."""

import tempfile

import pytest
from pyspark.sql import functions as F

from starhouse.plans import gold, publish
from starhouse.schemas import FEEDS
from starhouse.sources import sinks
from starhouse.sources.tables import read_raw


def counts(session):
    return {f"{schema}.{name}": n for schema, name, n, _ in publish.published_objects(session)}


def test_names_change_together_or_not_at_all(spark, odd, monkeypatch):
    root = f"{tempfile.mkdtemp(prefix='published-')}/published"
    bronze = {name: read_raw(spark, odd, name) for name in FEEDS}
    report = publish.publish_layers(spark, bronze, root)
    assert report.where("table_name is null").count() == 3
    before = counts(spark)
    fewer = bronze | {"crm_cust_info": bronze["crm_cust_info"].where("cst_id % 2 = 0")}
    broken = fewer | {"crm_sales_details": bronze["crm_sales_details"].withColumn("sls_quantity", F.raise_error(F.lit("disk full")).cast("int"))}
    with pytest.raises(Exception, match="disk full"):
        publish.publish_layers(spark, broken, root)
    assert counts(spark) == before

    # A load that stopped before its names changed: its tables are stored and committed, the names show the old ones.
    monkeypatch.setattr(sinks.TableSet, "publish_views", lambda self: None)
    publish.publish_layers(spark, fewer, root)
    monkeypatch.undo()
    assert counts(spark) == before

    # Stop between the statements that change the names: customers and sales are still of one load.
    tables = sinks.TableSet(spark, root, publish.OBJECTS)
    new = {name: tables.read(name).count() for name in ("gold.dim_customers", "gold.fact_sales")}
    old = {name: before[name] for name in new}
    assert new != old
    sql = type(spark).sql
    for most in (3, 4, 10):
        left = iter(range(most))

        def stopped(self, query, *args, left=left, **kwargs):
            if query.startswith("CREATE") and next(left, None) is None:
                raise RuntimeError("stopped")
            return sql(self, query, *args, **kwargs)

        monkeypatch.setattr(type(spark), "sql", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            tables.publish_views()
        monkeypatch.undo()
        assert {name: spark.table(name).count() for name in new} == (old if most == 3 else new)


def test_names_are_read_without_a_join(spark):
    """The version behind a name is a constant in the plan, so only its folder is read. Names used together show one load."""
    root = f"{tempfile.mkdtemp(prefix='published-')}/published"
    tables = sinks.TableSet(spark, root, ["default.numbers", "default.squares"])
    for most in (3, 5):
        numbers = spark.range(most)
        tables.commit({"default.numbers": tables.tables["default.numbers"].stage(numbers), "default.squares": tables.tables["default.squares"].stage(numbers.selectExpr("id * id AS square"))})
        tables.publish_views()
    plan = spark.table("default.numbers")._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "OneRowRelation" not in plan
    assert tables.versions()["default.numbers"] in plan
    both = spark.sql("SELECT n.id, s.square FROM default.numbers n JOIN default.squares s ON s.square = n.id * n.id ORDER BY n.id")
    assert [tuple(row) for row in both.collect()] == [(i, i * i) for i in range(5)]
