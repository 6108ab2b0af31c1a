"""String helpers that fix the warehouse's comparison rules.

Keys from the two source systems are matched ignoring case and trailing
spaces, so joins and version chains compare through :func:`norm`. Stored values
are never changed by it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_trim(c: Column | str) -> Column:
    """Remove leading and trailing space characters (U+0020 only; tabs stay)."""
    return F.trim(_col(c))


def norm(c: Column | str) -> Column:
    """Comparison form of a key: upper-cased, trailing spaces removed."""
    return F.upper(F.rtrim(_col(c)))
