"""Column expressions: key normalization and the silver cleaning rules."""

from starhouse.functions import cleaning, text
from starhouse.functions.text import norm, sql_trim

__all__ = ["cleaning", "norm", "sql_trim", "text"]
