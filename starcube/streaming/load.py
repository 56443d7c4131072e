"""Loading the warehouse from a stream of deliveries.

Each micro-batch runs the batch load on its own rows: the rows are cleaned
with the warehouse's saved type dictionary and written once, absent members
are inserted into the six dimensions, and the facts are added as a load of
their own. The load is known by the stream's checkpoint folder and the
micro-batch's number, so several streams and batch loads can share a warehouse.
A micro-batch replayed after a stop finds its members already present and takes
the place of its earlier load, so no member or fact is ever doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starcube.plans.loading import load_staged, save_dictionary, stage_into
from starcube.plans.screening import screen
from starcube.sources.warehouse import Warehouse
from starcube.streaming.sink import publish


def load_batch(wh: Warehouse, batch: DataFrame, batch_id: int, stream: str) -> None:
    """Load one micro-batch of raw deliveries of ``stream``."""
    load_staged(wh, stage_into(wh, batch), replace=False, source=f"{stream}#{batch_id}")


def load_stream(
    deliveries: DataFrame,
    wh: Warehouse,
    checkpoint: str,
    dictionary: DataFrame | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
    rejects: str | None = None,
) -> StreamingQuery:
    """Start loading ``deliveries`` (a streaming frame of raw text rows) into the warehouse.

    ``dictionary`` (type, type_encoded) seeds the saved type codes when the
    warehouse has none for some label. With ``available_now`` the query
    processes what has landed and stops; otherwise it runs every ``interval``.
    The checkpoint at ``checkpoint`` records which deliveries were loaded.
    Malformed lines go to the warehouse table ``rejects``; without one they fail
    the query.
    """
    if dictionary is not None:
        save_dictionary(wh, dictionary)

    def load(batch: DataFrame, batch_id: int) -> None:
        if rejects is not None:
            batch, bad = screen(batch)
            publish(bad, batch_id, wh, rejects)
        load_batch(wh, batch, batch_id, checkpoint)

    writer = (
        deliveries.writeStream.queryName("scan_load")
        .foreachBatch(load)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
