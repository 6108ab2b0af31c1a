"""All three layers under lasting SQL names, replaced together.

The names live in the session's catalog. With the default one, kept in memory, they last as long
as the application and answer in all of its sessions; with a persistent catalog they outlive it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.plans import silver as S
from starhouse.plans.jobs import GOLD_DERIVED, GOLD_OBJECTS, store_gold, store_table
from starhouse.schemas import FEEDS, REPORT_SCHEMA
from starhouse.session import DEFAULT_AS_OF, warehouse_root
from starhouse.sources.sinks import TableSet
from starhouse.sources.tables import read_raw

LAYERS = {"bronze": list(FEEDS), "silver": list(FEEDS), "gold": [*GOLD_OBJECTS, *GOLD_DERIVED]}
OBJECTS = [f"{schema}.{name}" for schema, names in LAYERS.items() for name in names]


def publish_layers(spark: SparkSession, bronze: dict[str, DataFrame], root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Store bronze, silver cleaned from it and gold built from that, and let all names show them at once.

    If anything fails, every name keeps its earlier contents. Returns layer, table_name, row_count
    and seconds of each table, and one row for each layer as a whole, with a NULL table_name.
    """
    tables = TableSet(spark, root, OBJECTS)
    report, silver = [], {}
    for name in FEEDS:
        stored, line = store_table(tables, f"bronze.{name}", bronze[name])
        silver[name], cleaned = store_table(tables, f"silver.{name}", S.CLEANERS[name](stored, as_of))
        report += [line, cleaned]
    report += store_gold(tables, silver, "gold.")
    tables.commit({name: version for name, version, _, _ in report})
    tables.publish_views()
    lines = spark.createDataFrame([(*name.split("."), count, seconds) for name, _, count, seconds in report], REPORT_SCHEMA)
    whole = lines.groupBy("layer").agg(F.sum("row_count").alias("row_count"), F.sum("seconds").alias("seconds"))
    return lines.unionByName(whole, allowMissingColumns=True)


def published_objects(session: SparkSession) -> list[tuple[str, str, int, str]]:
    """Schema, name, row count and columns of each published object, as a session finds them by name."""
    found = {name: session.table(name) for name in OBJECTS}
    counts = [df.agg(F.lit(name).alias("name"), F.count("*").alias("n")) for name, df in found.items()]
    both = counts[0]
    for own in counts[1:]:
        both = both.unionByName(own)
    return [(*row["name"].split("."), row["n"], ",".join(found[row["name"]].columns)) for row in both.collect()]


def publish_warehouse(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Publish a folder of extracts, and list the objects as another session sees them."""
    publish_layers(spark, {name: read_raw(spark, tables_dir, name) for name in FEEDS}, f"{warehouse_root(spark)}/published", as_of)
    return spark.createDataFrame(published_objects(spark.newSession()), "schema_name string, object_name string, row_count bigint, column_names string")
