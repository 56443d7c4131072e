"""Stateful streaming aggregates over scan deliveries.

Deliveries are cleaned as staged rows (with a fixed type dictionary, which is
all a streaming frame allows) and folded into a Structured Streaming
aggregate whose state lives in the checkpoint. Each micro-batch emits the
groups it changed (update mode) to a warehouse table (see
``starcube.streaming.sink``). A group's current value is the one of its latest
micro-batch.

Late and restated rows add to the group of their own week whenever they
arrive; nothing is dropped for lateness. The state holds one row per group
(region and week, or year and quarter), so it is bounded by the calendar and
the region list, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starcube.plans.staging import stage_scans
from starcube.sources.warehouse import Warehouse
from starcube.streaming.sink import BATCH, publish

ROWS_TOGETHER = 10_000


def stage_stream(deliveries: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Staged rows of a streaming frame of raw text rows, encoded with a fixed ``dictionary``."""
    staged, _ = stage_scans(deliveries, dictionary, extend=False)
    return staged


def _start(
    aggregated: DataFrame, name: str, wh: Warehouse, checkpoint: str, available_now: bool, interval: str
) -> StreamingQuery:
    writer = (
        aggregated.writeStream.queryName(name)
        .outputMode("update")
        .foreachBatch(lambda batch, batch_id: publish(batch, batch_id, wh, name))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def latest(updates: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Each group's values as of its latest micro-batch (one row per group)."""
    return updates.groupBy(*keys).agg(*[F.max_by(v, BATCH).alias(v) for v in values])


def running_volume_stream(
    deliveries: DataFrame,
    dictionary: DataFrame,
    wh: Warehouse,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the volume and row count of every (region, week) up to date as deliveries land."""
    per_week = stage_stream(deliveries, dictionary).groupBy("region", "date").agg(
        F.sum("total_volume").alias("volume"), F.count(F.lit(1)).alias("rows")
    )
    return _start(per_week, "running_volume", wh, checkpoint, available_now, interval)


def running_volume(wh: Warehouse) -> DataFrame:
    """(region, date, cumulative_volume), one row per staged row loaded so far.

    The running total is taken over the per-week totals (one row per region
    and week, so the window's frame of peers is a single row), then each week
    is repeated once per staged row it holds.
    """
    weeks = latest(wh.read("running_volume"), ["region", "date"], ["volume", "rows"])
    w = Window.partitionBy("region").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = weeks.select(
        "region", "date", "rows", F.sum("volume").over(w).cast("decimal(20,2)").alias("cumulative_volume")
    )
    # A week's rows are made in portions of ROWS_TOGETHER, which are dealt out before they are filled.
    portion = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("rows") - 1, F.lit(ROWS_TOGETHER).cast("bigint"))).alias("from")
    portions = running.select("*", portion).repartition("region", "date", "from")
    here = F.least(F.col("rows") - F.col("from"), F.lit(ROWS_TOGETHER)).cast("int")
    return portions.select("region", "date", "cumulative_volume", F.explode(F.array_repeat(F.lit(1), here))).drop("col")


def quarter_volume_stream(
    deliveries: DataFrame,
    dictionary: DataFrame,
    wh: Warehouse,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the total volume of every calendar (year, quarter) up to date as deliveries land."""
    staged = stage_stream(deliveries, dictionary)
    levels: list[Column] = [F.year("date").alias("year"), F.quarter("date").alias("quarter")]
    per_quarter = staged.groupBy(*levels).agg(F.sum("total_volume").alias("volume"))
    return _start(per_quarter, "quarter_volume", wh, checkpoint, available_now, interval)


def quarter_volume(wh: Warehouse) -> DataFrame:
    """(year, quarter, total_volume) as of the latest micro-batch."""
    quarters = latest(wh.read("quarter_volume"), ["year", "quarter"], ["volume"])
    return quarters.select("year", "quarter", F.col("volume").cast("decimal(20,2)").alias("total_volume"))
