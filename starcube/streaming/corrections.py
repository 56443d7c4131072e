"""What corrects what in a stream of deliveries: repeated lines, and restatements of earlier ones.

Both queries take deliveries in the order in which they landed, and remember
lines for a stated time only: state older than that is dropped once the
watermark has passed it. The watermark stays ``LATE`` behind the newest
delivery, so a delivery that arrives out of order by no more is still taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from starcube.sources.scans import RAW_COLUMNS
from starcube.sources.warehouse import Warehouse
from starcube.streaming.aggregates import stage_stream
from starcube.streaming.sink import publish

#: A day in microseconds, the unit of all times inside the state.
DAY = 86_400_000_000
LATE = "7 days"
FIELDS = tuple(c for c in RAW_COLUMNS if c != "delivered_at")
#: Lines are remembered in this many groups of files, each in this many parts. A group costs time however few lines it has,
#: so their number must not grow with that of the files; the parts spread a very large file.
FILE_GROUPS, FILE_PARTS = 512, 16


def remember(state: GroupState, rows: list[tuple], until: int) -> None:
    """Keep ``rows`` for the group, as one array for each column, until the watermark has passed ``until``."""
    if rows:
        state.update(tuple(map(list, zip(*rows))))
        state.setTimeoutTimestamp(max(until // 1000, state.getCurrentWatermarkMs()) + 1)
    elif state.exists:
        state.remove()


def new_lines(lines: DataFrame, days: int = 100) -> DataFrame:
    """The streamed ``lines`` (raw text with ``line_id``) without those that merely repeat an earlier one of their file.

    A line is left out if an equal one was passed on at most ``days`` days before
    it landed. Order is by ``delivered_at``, then ``line_id``.
    """
    span = days * DAY
    # Nulls have no field in the JSON text, so they equal nulls only.
    line = F.sha2(F.to_json(F.struct(*FIELDS)), 256).alias("__line")
    told = lines.withWatermark("delivered_at", LATE).select("*", line, F.unix_micros("delivered_at").alias("__at"))
    group = {"__files": F.pmod(F.xxhash64("source_file"), F.lit(FILE_GROUPS)), "__part": F.pmod(F.xxhash64("__line"), F.lit(FILE_PARTS))}

    def pass_on(_: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        passed = dict(zip(*state.get)) if state.exists else {}
        arrived = pd.concat(parts).sort_values(["__at", "line_id"])
        kept = []
        for line, at in zip(arrived["__line"], arrived["__at"].tolist()):
            kept.append(line not in passed or at - passed[line] > span)
            if kept[-1]:
                passed[line] = at
        oldest = state.getCurrentWatermarkMs() * 1000 - span
        held = [(line, at) for line, at in passed.items() if at >= oldest]
        remember(state, held, max((at for _, at in held), default=0) + span)
        yield arrived[kept].drop(columns=["__line", "__at", "__files", "__part"])

    return told.withColumns(group).groupBy(*group).applyInPandasWithState(
        pass_on, lines.schema, "lines array<string>, passed array<bigint>", "append", GroupStateTimeout.EventTimeTimeout
    )


RESTATED = "date date, region string, city string, type_encoded int, delivered_at timestamp, average_price double, total_volume bigint"


def restatements(staged: DataFrame, days: int = 280) -> DataFrame:
    """Each restated row of a stream of ``staged`` rows beside the first delivery of its week, region, city and type.

    Rows whose file lies under ``restated/`` are restated. The first delivery is
    the earliest other row that landed by then and at most ``days`` days before;
    of several, the one with the smallest volume, then price. Without one, its
    columns are null.
    """
    span = days * DAY
    rows = staged.withWatermark("delivered_at", LATE).withColumn("restated", F.col("source_file").contains("/restated/"))
    columns = StructType.fromDDL(RESTATED).names

    def compare(_: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        # (city, type) -> (time, volume, price) of the first row of each delivery, earliest first.
        weekly: dict[tuple, list[tuple]] = {}
        for city, kind, *row in zip(*state.get) if state.exists else ():
            weekly.setdefault((city, kind), []).append(tuple(row))
        arrived = pd.concat(parts).sort_values(["at", "restated", "total_volume", "average_price"])
        first = []
        keys = zip(arrived["city"], arrived["type_encoded"].tolist(), arrived["restated"])
        for (city, kind, restated), row in zip(keys, zip(*(arrived[c].tolist() for c in ("at", "total_volume", "average_price")))):
            earlier = weekly.setdefault((city, kind), [])
            if restated:
                first.append(next((w for w in earlier if row[0] - w[0] <= span), (None, None, None)))
            elif not earlier or earlier[-1][0] < row[0]:
                earlier.append(row)
        held = [(*key, *row) for key, rows_of in weekly.items() for row in rows_of if row[0] + span >= state.getCurrentWatermarkMs() * 1000]
        remember(state, held, max((row[2] for row in held), default=0) + span)
        found = arrived.loc[arrived["restated"], columns].reset_index(drop=True)
        told = pd.DataFrame(first, columns=["first_at", "first_volume", "first_price"])
        yield found.join(told.astype({"first_at": "Int64", "first_volume": "Int64", "first_price": "float64"}))

    found = rows.select(*columns, "restated", F.unix_micros("delivered_at").alias("at")).groupBy("date", "region").applyInPandasWithState(
        compare, f"{RESTATED}, first_at bigint, first_volume bigint, first_price double",
        "city array<string>, kind array<int>, at array<bigint>, volume array<bigint>, price array<double>", "append", GroupStateTimeout.EventTimeTimeout,
    )
    # Pandas writes a missing number as NaN.
    price = F.when(F.col("first_at").isNotNull(), F.col("first_price")).alias("first_price")
    return found.select(*columns, F.timestamp_micros("first_at").alias("first_delivered_at"), price, "first_volume")


def _start(rows: DataFrame, name: str, wh: Warehouse, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = rows.writeStream.queryName(name).foreachBatch(lambda batch, batch_id: publish(batch, batch_id, wh, name)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def new_lines_stream(lines: DataFrame, wh: Warehouse, checkpoint: str, available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Keep the warehouse table ``new_lines`` up to date with ``new_lines`` of a stream."""
    return _start(new_lines(lines), "new_lines", wh, checkpoint, available_now, interval)


def restatement_stream(
    deliveries: DataFrame, dictionary: DataFrame, wh: Warehouse, checkpoint: str, available_now: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Clean streamed deliveries and keep the warehouse table ``restatements`` up to date with ``restatements`` of them."""
    return _start(restatements(stage_stream(deliveries, dictionary)), "restatements", wh, checkpoint, available_now, interval)
