"""Column-level cleaning rules of the silver layer.

Every rule is a plain Spark expression (no Python UDF), so it runs inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from starhouse.functions.text import norm, sql_trim

UNKNOWN = "n/a"

# Code tables of the silver layer: raw code (after trim and upper-case) -> label.
MARITAL_STATUS_CODES = {"S": "Single", "M": "Married"}
CRM_GENDER_CODES = {"F": "Female", "M": "Male"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER_CODES = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
# Country spellings folded to one label; other values pass through trimmed.
COUNTRY_CODES = {"DE": "GERMANY", "US": "United States", "USA": "United States"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode(c: Column | str, mapping: dict[str, str], default: str = UNKNOWN) -> Column:
    """Map a code to its label after trimming spaces and upper-casing.

    Codes are grouped by label so each label is one ``isin`` test; anything
    unmapped, including NULL, gives ``default``.
    """
    code = F.upper(sql_trim(_col(c)))
    expr = None
    for label, raws in _group(mapping).items():
        test = code == raws[0] if len(raws) == 1 else code.isin(*raws)
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def decode_marital_status(c: Column | str) -> Column:
    return decode(c, MARITAL_STATUS_CODES)


def decode_gender(c: Column | str) -> Column:
    return decode(c, CRM_GENDER_CODES)


def decode_product_line(c: Column | str) -> Column:
    return decode(c, PRODUCT_LINE_CODES)


def decode_gender_synonyms(c: Column | str) -> Column:
    return decode(c, ERP_GENDER_CODES)


def normalize_country(c: Column | str, mapping: dict[str, str] | None = None) -> Column:
    """Fold country codes to labels; blank or NULL is unknown; others pass trimmed."""
    raw = _col(c)
    trimmed = sql_trim(raw)
    code = F.upper(trimmed)
    expr = None
    for label, raws in _group(mapping or COUNTRY_CODES).items():
        test = code == raws[0] if len(raws) == 1 else code.isin(*raws)
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    blank = raw.isNull() | (trimmed == "")
    expr = F.when(blank, F.lit(UNKNOWN)) if expr is None else expr.when(blank, F.lit(UNKNOWN))
    return expr.otherwise(trimmed)


def _group(mapping: dict[str, str]) -> dict[str, list[str]]:
    out: dict[str, list[str]] = {}
    for raw, label in mapping.items():
        out.setdefault(label, []).append(raw)
    return out


def category_id(prd_key: Column | str) -> Column:
    """Characters 1-5 of the product key with '-' turned into '_'."""
    return F.translate(F.substring(_col(prd_key), 1, 5), "-", "_")


def product_number(prd_key: Column | str) -> Column:
    """Characters 7 onward of the product key ('' when shorter)."""
    return F.substring(_col(prd_key), 7, 2147483647)


def default_missing_cost(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(0))


def timestamp_to_date(c: Column | str) -> Column:
    return _col(c).cast("date")


def parse_int_date(c: Column | str) -> Column:
    """A ``yyyyMMdd`` number as a date; 0, wrong length or impossible dates give NULL.

    Eight characters and a valid date means a positive eight-digit number, so
    the date is taken apart with integer arithmetic rather than by formatting
    and parsing text. The nested conditions build a date only from a real
    month, and a day within that month.
    """
    v = _col(c)
    year = (v / 10000).cast("int")
    month = ((v / 100).cast("int") % 100).cast("int")
    day = (v % 100).cast("int")
    in_range = (v >= 10000000) & (v <= 99999999) & (month >= 1) & (month <= 12)
    last_day = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(in_range, F.when((day >= 1) & (day <= last_day), F.make_date(year, month, day)))


def expected_sales(quantity: Column | str, price: Column | str) -> Column:
    return _col(quantity) * F.abs(_col(price))


def repair_sales(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Recompute the line amount when it is missing, not positive or inconsistent.

    Reads raw values only, so it can sit in one ``select`` with ``repair_price``.
    """
    s = _col(sales)
    e = expected_sales(quantity, price)
    return F.when(s.isNull() | (s <= 0) | (s != e), e).otherwise(s)


def repair_price(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Derive a missing or non-positive price from the raw amount, truncating toward zero.

    A zero or NULL quantity gives NULL instead of a division error.
    """
    p = _col(price)
    return F.when(p.isNull() | (p <= 0), int_div(_col(sales), _col(quantity))).otherwise(p)


def int_div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero; NULL for a zero or NULL divisor.

    For 32-bit operands the double quotient is exact enough that the cast
    truncates to the true integer quotient.
    """
    return F.when(b != 0, (a / b).cast("int"))


def strip_id_prefix(c: Column | str, marker: str = "NAS", width: int = 3) -> Column:
    """Drop the first ``width`` characters of ids that contain ``marker`` in any case."""
    raw = _col(c)
    return F.when(raw.ilike(f"%{marker}%"), F.substring(raw, width + 1, 2147483647)).otherwise(raw)


def strip_id_separators(c: Column | str, separator: str = "-") -> Column:
    return F.replace(_col(c), F.lit(separator), F.lit(""))


def null_future_dates(c: Column | str, as_of: datetime | date) -> Column:
    day = as_of.date() if isinstance(as_of, datetime) else as_of
    return F.when(_col(c) <= F.lit(day), _col(c))


def resolve_gender(primary: Column | str, fallback: Column | str) -> Column:
    """CRM gender wins unless unknown; then the ERP value, else unknown."""
    a = _col(primary)
    return F.when(a != UNKNOWN, a).otherwise(F.coalesce(_col(fallback), F.lit(UNKNOWN)))


def load_stamp(as_of: datetime) -> Column:
    """``as_of`` as written; a datetime literal would pass through the machine's time zone."""
    return F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")


__all__ = [
    "UNKNOWN",
    "category_id",
    "decode",
    "decode_gender",
    "decode_gender_synonyms",
    "decode_marital_status",
    "decode_product_line",
    "default_missing_cost",
    "load_stamp",
    "norm",
    "normalize_country",
    "null_future_dates",
    "parse_int_date",
    "product_number",
    "repair_price",
    "repair_sales",
    "resolve_gender",
    "strip_id_prefix",
    "strip_id_separators",
    "timestamp_to_date",
]
