"""Reading the raw extracts that a folder holds as one Parquet table each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.schemas import RAW_TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared column order and types.

    Only declared columns are selected, so Parquet reads no other column and
    later projections prune further down to the scan.
    """
    schema = RAW_TABLES[name]
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class RawTables:
    """The six feeds and the landing table of one extract folder, read lazily."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.tables_dir, name)

    def feeds(self) -> dict[str, DataFrame]:
        from starhouse.schemas import FEEDS

        return {name: self[name] for name in FEEDS}
