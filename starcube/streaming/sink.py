"""A warehouse table that takes the output of micro-batches, each exactly once.

Every micro-batch has a partition of its own, which appears when all its rows
are written. A replayed micro-batch takes the place of its earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.sources.warehouse import Warehouse

BATCH = "batch_id"


def publish(batch: DataFrame, batch_id: int, wh: Warehouse, table: str) -> None:
    """Store the rows of one micro-batch in ``table``, which has their columns and ``batch_id``."""
    rows = batch.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
    if not wh.exists(table):
        wh.replace(table, rows.where("false"), [BATCH])
    wh.put(table, rows, [batch_id])
