"""Sales totals of each order day, emitted once, when no more lines for it count.

A line counts if it lands at most 30 days after its order day. Spark keeps a running total for each
open day in its checkpointed state. The watermark follows the days on which anything lands, of any
feed and valid or not; when it passes a day's last one, the day's total is emitted and forgotten.
The state so has as many rows as there are open days.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from starhouse.streaming.landing import LATE_AFTER_DAYS, clean_landed_sales, landing_stream

TOTALS = "order_date date, line_count bigint, total_sales bigint"
DAY_MS = 86_400_000
ORDERLY_DAYS = 365
"""Spark silently drops what lands this long before something else has landed; less disorder stops the stream."""


def partial_totals(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up lines where they are read, so that few rows a day are shuffled."""
    for frame in frames:
        yield frame.groupby("order_date", as_index=False, dropna=False).agg(landed_day=("landed_day", "max"), line_count=("line_count", "sum"), total_sales=("total_sales", "sum"))


def add_to_day(key: tuple[date], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep a day's totals until it closes, then return them."""
    if pd.isna(key[0]):  # these rows only tell the time
        return
    if state.hasTimedOut:
        lines, sales = state.get
        state.remove()
        yield pd.DataFrame({"order_date": [key[0]], "line_count": [lines], "total_sales": [sales]})
        return
    lines, sales = state.get if state.exists else (0, 0)
    for frame in frames:
        lines, sales = lines + int(frame["line_count"].sum()), sales + int(frame["total_sales"].sum())
    closes = ((key[0] - date(1970, 1, 1)).days + LATE_AFTER_DAYS + 1 - ORDERLY_DAYS) * DAY_MS
    if state.getCurrentWatermarkMs() >= closes:
        raise ValueError(f"a line ordered on {key[0]} came after lines that landed later and closed its day")
    state.update((lines, sales))
    state.setTimeoutTimestamp(closes - 1)


def closed_day_totals(lines: DataFrame) -> DataFrame:
    """Stream of totals of closed days, from a stream of landed lines in the order of their landing."""
    landed_day = F.datediff(F.col("landed_at").cast("date"), F.lit(date(1970, 1, 1))).alias("landed_day")
    on_time = clean_landed_sales(lines).where(F.datediff(F.col("landed_at").cast("date"), "sls_order_dt") <= LATE_AFTER_DAYS)
    counted = on_time.select(F.col("sls_order_dt").alias("order_date"), landed_day, F.lit(1).cast("long").alias("line_count"), F.coalesce("sls_sales", F.lit(0)).cast("long").alias("total_sales"))
    # Every line tells the time, also those that don't count. They may not be filtered out behind
    # the watermark, since Spark would do so before it.
    clock = lines.select(F.lit(None).cast("date").alias("order_date"), landed_day, F.lit(0).cast("long").alias("line_count"), F.lit(0).cast("long").alias("total_sales"))
    summed = counted.unionByName(clock).mapInPandas(partial_totals, "order_date date, landed_day int, line_count bigint, total_sales bigint")
    timed = summed.withColumn("landed", F.timestamp_seconds(F.col("landed_day").cast("long") * 86400)).withWatermark("landed", f"{ORDERLY_DAYS} days")
    return timed.groupBy("order_date").applyInPandasWithState(add_to_day, TOTALS, "line_count bigint, total_sales bigint", "append", GroupStateTimeout.EventTimeTimeout)


def start_closing_days(
    spark: SparkSession, landing_dir: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Append each closed day to the Parquet table ``sink``; days still open wait in the checkpoint."""
    totals = closed_day_totals(landing_stream(spark, landing_dir, max_files_per_trigger))
    writer = totals.writeStream.queryName("closed_days").outputMode("append").format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def read_closed_days(spark: SparkSession, sink: str) -> DataFrame:
    try:
        return spark.read.schema(TOTALS).parquet(sink)
    except AnalysisException:
        return spark.createDataFrame([], TOTALS)
