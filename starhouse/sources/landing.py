"""Parsing landed CSV files that arrive as raw text lines.

Each landed line is one row ``(file_name, line_no, line, landed_at)``. A file's
feed follows from its name, line 1 is its header, and every other line is
split on ``,`` and checked against the feed's declared layout with plain
column expressions: no schema inference, no Python per row. A line either
parses into a typed row or is quarantined with the first reason it fails, so
every data line ends up in exactly one of the two outputs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.schemas import CRM_CUST_INFO, CRM_SALES_DETAILS, MAX_TEXT_LENGTH

SALES_FEED = "sales"
CUSTOMER_FEED = "customers"
UNKNOWN_FEED = "unknown"

# File name prefix of each landed feed.
FEED_PREFIXES = {SALES_FEED: "source_crm/sales_details_", CUSTOMER_FEED: "source_crm/cust_info_"}

# Quarantine reasons, in the order they are tested.
REASONS = ["field_count", "bad_number", "bad_date", "too_long"]

# Optional minus sign and digits, nothing else (\z: no trailing line break either).
_INTEGER_TEXT = r"^-?[0-9]+\z"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


@dataclass(frozen=True)
class Layout:
    """Declared layout of one landed feed."""

    feed: str
    schema: T.StructType
    date_format: str | None = None

    @property
    def header(self) -> str:
        return ",".join(self.schema.fieldNames())

    @property
    def prefix(self) -> str:
        return FEED_PREFIXES[self.feed]


SALES_LAYOUT = Layout(SALES_FEED, CRM_SALES_DETAILS)
CUSTOMER_LAYOUT = Layout(CUSTOMER_FEED, CRM_CUST_INFO, date_format="yyyy-MM-dd")
LAYOUTS = {SALES_FEED: SALES_LAYOUT, CUSTOMER_FEED: CUSTOMER_LAYOUT}


def feed_of(file_name: Column) -> Column:
    expr = None
    for feed, prefix in FEED_PREFIXES.items():
        test = file_name.startswith(prefix)
        expr = F.when(test, F.lit(feed)) if expr is None else expr.when(test, F.lit(feed))
    return expr.otherwise(F.lit(UNKNOWN_FEED))


def _field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based) of the split line, NULL when empty."""
    v = F.get(fields, i)
    return F.when(v != "", v)


def _is_number(text: Column, dtype: T.DataType) -> Column:
    """Empty, or an optional '-' and digits that fit ``dtype``."""
    fits = text.rlike(_INTEGER_TEXT) & text.try_cast(dtype).isNotNull()
    return text.isNull() | fits


def _is_date(text: Column, fmt: str) -> Column:
    return text.isNull() | (text.rlike(_DATE_TEXT) & F.try_to_date(text, fmt).isNotNull())


def _typed(text: Column, dtype: T.DataType, fmt: str | None) -> Column:
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.DateType):
        return F.try_to_date(text, fmt)
    return text.try_cast(dtype)


def parse_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Data lines of one feed's files with the parse result of each.

    Adds ``_fields`` (the split line), ``reason`` (NULL for a valid line) and
    the typed columns of the layout. Header lines are dropped.
    """
    schema = layout.schema
    data = lines.filter(F.col("file_name").startswith(layout.prefix) & (F.col("line_no") != 1))
    fields = F.split(F.col("line"), ",", -1)
    data = data.withColumn("_fields", fields)
    texts = [_field(F.col("_fields"), i) for i in range(len(schema.fields))]
    count_ok = F.size(F.col("_fields")) == len(schema.fields)
    number_ok = F.lit(True)
    date_ok = F.lit(True)
    length_ok = F.lit(True)
    for text, f in zip(texts, schema.fields):
        if isinstance(f.dataType, (T.LongType, T.IntegerType)):
            number_ok = number_ok & _is_number(text, f.dataType)
        elif isinstance(f.dataType, T.DateType):
            date_ok = date_ok & _is_date(text, layout.date_format)
        else:
            length_ok = length_ok & (text.isNull() | (F.length(text) <= MAX_TEXT_LENGTH))
    reason = (
        F.when(~count_ok, F.lit("field_count"))
        .when(~number_ok, F.lit("bad_number"))
        .when(~date_ok, F.lit("bad_date"))
        .when(~length_ok, F.lit("too_long"))
    )
    typed = [_typed(t, f.dataType, layout.date_format).alias(f.name) for t, f in zip(texts, schema.fields)]
    return data.select("file_name", "line_no", "line", "landed_at", reason.alias("reason"), *typed)


def valid_rows(parsed: DataFrame, layout: Layout) -> DataFrame:
    """Typed rows of the valid lines: file_name, line_no, then the layout's columns."""
    return parsed.filter(F.col("reason").isNull()).select("file_name", "line_no", *layout.schema.fieldNames())


def rejected_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def ingest_sales(lines: DataFrame) -> DataFrame:
    return valid_rows(parse_lines(lines, SALES_LAYOUT), SALES_LAYOUT)


def ingest_customers(lines: DataFrame) -> DataFrame:
    return valid_rows(parse_lines(lines, CUSTOMER_LAYOUT), CUSTOMER_LAYOUT)


def quarantine(lines: DataFrame) -> DataFrame:
    """Every invalid data line of every known feed, with the first reason it fails.

    Lines of files whose name matches no feed have no declared layout and are
    not data lines of any feed, so they appear in neither output.
    """
    parts = [rejected_rows(parse_lines(lines, layout)) for layout in LAYOUTS.values()]
    return parts[0].unionByName(parts[1])


def header_check(lines: DataFrame) -> DataFrame:
    """One row per landed file: its feed, its header line, whether it is the declared one, data lines.

    A single aggregation per file name; the header is picked by a conditional
    aggregate, so no join back to the lines is needed.
    """
    per_file = lines.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header"),
        F.count(F.when(F.col("line_no") != 1, 1)).alias("data_lines"),
    )
    feed = feed_of(F.col("file_name"))
    expected = F.when(feed == SALES_FEED, F.lit(SALES_LAYOUT.header)).when(
        feed == CUSTOMER_FEED, F.lit(CUSTOMER_LAYOUT.header)
    )
    ok = F.coalesce(F.col("header") == expected, F.lit(False))
    return per_file.select("file_name", feed.alias("feed"), "header", ok.alias("header_ok"), "data_lines")


def lines_of_good_files(lines: DataFrame) -> DataFrame:
    """Only the lines of files whose header is the declared one (semi-join on the file name)."""
    good = header_check(lines).filter(F.col("header_ok")).select("file_name")
    return lines.join(good, "file_name", "left_semi")
