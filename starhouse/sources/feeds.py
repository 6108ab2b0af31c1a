"""Reading the CRM and ERP CSV feeds with their declared schemas.

A feed is a folder of CSV files: a header line, ``,`` between fields, no
quoting convention (quote characters are data), and an empty field for NULL.
Fields bind to the declared schema by position; nothing is inferred. A field
that does not convert fails the read, and so does a string longer than the
declared maximum; both errors name the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.schemas import MAX_TEXT_LENGTH

# Text forms of dates and timestamps inside the feeds.
DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


class FeedError(RuntimeError):
    """A feed could not be loaded; the message names the feed."""


def read_feed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Lazily read one feed folder with ``schema``; conversion errors raise when it runs."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("sep", ",")
        .option("quote", "")
        .option("escape", "")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", DATE_FORMAT)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


def length_checks(df: DataFrame) -> list[Column]:
    """Longest value of every string column, named after the column."""
    return [
        F.max(F.length(F.col(f.name))).alias(f.name)
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType)
    ]


def observed(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """``df`` with its row count and the longest value per string column observed while it is written."""
    obs = Observation(f"feed_{name}")
    return df.observe(obs, F.count(F.lit(1)).alias("_rows"), *length_checks(df)), obs


def check_lengths(name: str, metrics: dict) -> int:
    """Raise naming the feed if a string is over the maximum; return the row count."""
    for column, longest in metrics.items():
        if column != "_rows" and longest is not None and longest > MAX_TEXT_LENGTH:
            raise FeedError(f"feed {name}: column {column} has a value of {longest} characters (max {MAX_TEXT_LENGTH})")
    return int(metrics["_rows"])


def write_feed(df: DataFrame, path: str) -> None:
    """Write a DataFrame as a feed folder in the same format :func:`read_feed` reads, as gzip files."""
    (
        df.write.mode("overwrite")
        .option("compression", "gzip")
        .option("header", True)
        .option("sep", ",")
        .option("quote", "")
        .option("escape", "")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", DATE_FORMAT)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )
