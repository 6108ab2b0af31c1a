"""Window operators: newest row per key, version end dates and top-n per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_per_key(
    df: DataFrame,
    key: str,
    newest_by: str,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Keep one whole row per ``key``: the greatest ``newest_by`` (NULL lowest).

    Ties go to the smallest ``tie_breakers`` values, ascending with NULLs first.
    The ``row_number() == 1`` form lets Spark insert a partial group limit
    before the shuffle, so a hot key sends at most one row per map task.
    """
    order = [F.col(newest_by).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in tie_breakers]
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def next_version_end(
    start: Column | str,
    chain: Column,
    order: Sequence[Column | str],
) -> Column:
    """End date of a version: the next version's start date minus one day.

    Versions form a chain per ``chain`` value, ordered by ``order``; the last
    version gets NULL. The next start is taken as a date before subtracting.
    """
    w = Window.partitionBy(chain).orderBy(*[_c(o).asc_nulls_first() for o in order])
    return F.date_sub(F.lead(_c(start)).over(w).cast("date"), 1)


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column],
    n: int,
    rank_name: str = "rank",
) -> DataFrame:
    """Rows ranked ``1..n`` within each group, without ties.

    Spark evaluates ``row_number() <= n`` with a group limit on both sides of
    the shuffle, so each map task ships at most ``n`` rows per group.
    """
    w = Window.partitionBy(*[_c(g) for g in group_by]).orderBy(*order_by)
    ranked = df.withColumn(rank_name, F.row_number().over(w))
    return ranked.filter(F.col(rank_name) <= n)
