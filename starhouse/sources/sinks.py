"""Tables that are replaced atomically: immutable versions plus a commit log.

A write never touches the data readers are using. Each write goes to a new
version folder; only after Spark's job commit has finished is the version
appended to the table's commit log, a folder of tiny Parquet files. Readers
take the newest committed version. A write that fails or stops part way
leaves at most an uncommitted folder that nobody reads, so readers see the
complete previous contents or the complete new ones, never a mix and never
an empty table. Rerunning a write just commits one more identical version.

Old versions are kept: the library never deletes data it did not create in
the same run, so pruning them is left to the storage's retention policy.
"""

from __future__ import annotations

import time
import uuid
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"


def new_version() -> str:
    # Sortable by time, unique across concurrent writers.
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"


class VersionedTable:
    """A named table under ``root`` that is replaced as a whole on every write."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name

    @property
    def path(self) -> str:
        return f"{self.root}/{self.name}"

    def version_path(self, version: str) -> str:
        # Read from above, the folder's name is a column, by which the views choose a version.
        return f"{self.path}/data/version={version}"

    def stage(self, df: DataFrame) -> str:
        """Write ``df`` as a new, not yet visible version; return the version."""
        version = new_version()
        df.write.mode("errorifexists").option("compression", "zstd").parquet(self.version_path(version))
        return version

    def commit(self, version: str) -> None:
        """Make a staged version the current contents."""
        entry = self.spark.createDataFrame(
            [(version, datetime.now())], "version string, committed_at timestamp_ntz"
        )
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/{COMMITS}")

    def replace(self, df: DataFrame) -> str:
        version = self.stage(df)
        self.commit(version)
        return version

    def current_version(self) -> str | None:
        try:
            log = self.spark.read.parquet(f"{self.path}/{COMMITS}")
        except AnalysisException:
            return None
        return log.agg(F.max("version")).first()[0]

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self, version: str | None = None) -> DataFrame:
        """The current contents, or those of an earlier version."""
        version = version or self.current_version()
        if version is None:
            raise LookupError(f"table {self.name} has no committed contents under {self.root}")
        return self.spark.read.parquet(self.version_path(version))


class ReleaseLog:
    """Commit log of a whole warehouse: each record says which version of every table belongs to it.

    A record is one tiny file, so it is there or not. Readers take the newest one.
    """

    def __init__(self, spark: SparkSession, root: str, versions: str = "map<string,string>"):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/{COMMITS}"
        self.schema = f"release string, versions {versions}"

    def append(self, versions: dict) -> None:
        entry = self.spark.createDataFrame([(new_version(), versions)], self.schema)
        entry.coalesce(1).write.mode("append").parquet(self.path)

    def newest(self) -> dict | None:
        try:
            record = self.spark.read.schema(self.schema).parquet(self.path).orderBy(F.col("release").desc()).first()
        except AnalysisException:
            return None
        return record and record["versions"]


class TableSet:
    """Tables under ``root`` that depend on each other and become visible together.

    Each table's rows are staged as usual. One record in the set's own commit log then names the
    version of every table, so readers see all tables of one load or all of the load before.
    """

    def __init__(self, spark: SparkSession, root: str, names: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = ReleaseLog(spark, root)
        self.tables = {name: VersionedTable(spark, root, name) for name in names}

    def commit(self, versions: dict[str, str]) -> None:
        if set(versions) != set(self.tables):
            raise ValueError("a commit names a version of every table of the set")
        self.log.append(versions)

    def versions(self) -> dict[str, str]:
        """Version of every table in the newest commit."""
        newest = self.log.newest()
        if newest is None:
            raise LookupError(f"nothing has been committed under {self.root}")
        return newest

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.tables[name].version_path(self.versions()[name]))

    def publish_views(self) -> None:
        """Give the committed tables catalog names, which other sessions on the catalog can query.

        A table may be named with its schema. All views look their version up in one more view,
        named after the set's folder, and only that one changes from load to load. Replacing it is
        one step, and Spark resolves it once in a query. So no query joins tables of two loads. The
        version is a constant by the time a query runs, so its rows are read without a join.
        """
        versions = self.versions()
        release = f"{self.root.rsplit('/', 1)[-1]}_release"
        columns = ", ".join(f"'{version}' AS `{name}`" for name, version in sorted(versions.items()))
        for schema in sorted({name.split(".")[0] for name in versions if "." in name}):
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
        self.spark.sql(f"CREATE OR REPLACE VIEW default.{release} AS SELECT {columns}")
        for name, version in versions.items():
            own = ", ".join(f"t.`{c}`" for c in self.spark.read.parquet(self.tables[name].version_path(version)).columns)
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {name} AS SELECT {own} FROM parquet.`{self.tables[name].path}/data` t WHERE t.version = (SELECT `{name}` FROM default.{release})"
            )


def full_refresh(df: DataFrame, root: str, name: str) -> VersionedTable:
    """Replace the contents of table ``name`` under ``root`` with ``df``, atomically."""
    table = VersionedTable(df.sparkSession, root, name)
    table.replace(df)
    return table
