"""Gap-free surrogate keys without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no partition moves every row into
one task. Instead the rows are range-partitioned and sorted by a global sort,
the sorted partitions are pinned with a reliable checkpoint so every later
pass sees identical partitions, each partition is counted, and the counts
become offsets. A row's key is its partition's offset plus its position inside
the partition. The offsets table has one row per partition, a bound set by the
shuffle partition count rather than by the data, so it is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.session import ensure_checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def _asc(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.asc_nulls_first()


def assign_gap_free_key(
    df: DataFrame,
    order_by: Sequence[Column | str],
    key_name: str,
    first_key: int = 1,
) -> DataFrame:
    """Number rows ``first_key..first_key+N-1`` in ``order_by`` order (ascending, NULLs first).

    Rows equal in every ordering column receive consecutive keys in an
    unspecified order. The result is the input's columns with ``key_name``
    (bigint) in front.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order = [c if isinstance(c, Column) else _asc(c) for c in order_by]
    columns = df.columns
    # Reliable checkpoint: written to shared storage, survives executor loss and
    # fixes partition contents and order for both passes below.
    ordered = df.orderBy(*order).checkpoint(eager=True)
    with_pos = ordered.select(
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
        *columns,
    )
    offsets = (
        with_pos.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(
            "_part",
            (
                F.coalesce(
                    F.sum("_rows").over(
                        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                    ),
                    F.lit(0),
                )
            ).alias("_offset"),
        )
    )
    low_bits = (1 << _POSITION_BITS) - 1
    keyed = with_pos.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(low_bits)) + F.lit(first_key))
        .cast("long")
        .alias(key_name),
        *columns,
    )
    return keyed
