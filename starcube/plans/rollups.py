"""Sales aggregates for every combination of time level, region and type, kept current by each load.

Roll-ups and drill-downs read a few thousand stored rows instead of the facts.
``load_sums`` holds the sums of every load at the finest levels, and
``sales_rollups`` those of all loads at all levels. A load that adds or replaces
facts changes its own sums and the months that they touch; no other load's
facts are read again. Where a load replaces facts of earlier ones, its sums are
those of its own facts less those of the replaced ones. A load's sums are always
computed anew, so a refresh that was stopped can be repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.operators.keys import stable
from starcube.plans.cube import warehouse_cube
from starcube.sources.warehouse import Warehouse

LEVELS = ("year", "quarter", "month", "region", "type")
SUMS = ("facts", "total_volume", "total_price")
TIME_LEVELS = ((), ("year",), ("year", "quarter"), ("year", "quarter", "month"))
SUMS_BY = ("load_id", "year")
SUMMED = ("load_id", *LEVELS, "average_price", "total_volume")


def sums_by_load(cube: DataFrame) -> DataFrame:
    """The finest sums of each load."""
    sums = cube.groupBy("load_id", *LEVELS).agg(
        F.count(F.lit(1)).alias("facts"),
        *(F.sum(c).cast("decimal(20,2)").alias(out) for c, out in (("total_volume", "total_volume"), ("average_price", "total_price"))),
    )
    return sums.select(*(c for c in (*LEVELS, *SUMS) if c not in SUMS_BY), *SUMS_BY)


def add_up(sums: DataFrame, *by: str) -> DataFrame:
    """Sums of several loads as one row for each finest group, and each value of ``by``."""
    return sums.groupBy(*by, *LEVELS).agg(F.sum("facts").alias("facts"), *(F.sum(c).cast("decimal(20,2)").alias(c) for c in SUMS[1:]))


def all_groupings(sums: DataFrame) -> DataFrame:
    """All 16 groupings of the finest sums; a level rolled up is null."""
    groupings = [[F.col(c) for c in (*time, *region, *kind)] for time in TIME_LEVELS for region in ((), ("region",)) for kind in ((), ("type",))]
    facts, prices = F.sum("facts"), F.sum("total_price").cast("decimal(20,2)")
    # The sum of an empty table has a row, but no facts.
    return sums.groupingSets(groupings, *LEVELS).agg(
        facts.alias("facts"),
        F.sum("total_volume").cast("decimal(20,2)").alias("total_volume"),
        prices.alias("total_price"),
        F.round(prices / facts.cast("decimal(12,0)"), 6).cast("decimal(14,6)").alias("avg_price"),
    ).where("facts > 0")


def read_rollups(wh: Warehouse) -> DataFrame:
    """(*LEVELS, facts, total_volume, avg_price) of all 16 groupings."""
    return wh.read("sales_rollups").drop("total_price")


def materialize_rollups(wh: Warehouse) -> DataFrame:
    """Store the aggregates of all facts and read them. From now on, every load keeps them current."""
    wh.replace("load_sums", sums_by_load(warehouse_cube(wh, SUMMED)), SUMS_BY)
    wh.replace("sales_rollups", all_groupings(add_up(wh.read("load_sums"))))
    return read_rollups(wh)


def net_sums(wh: Warehouse, load_id: int, added: DataFrame, replaced: DataFrame) -> DataFrame:
    """The sums of a load that adds facts and replaces others: those of the first less those of the second."""
    sums = lambda facts: sums_by_load(warehouse_cube(wh, SUMMED, facts.withColumn("load_id", F.lit(load_id).cast("bigint"))))
    less = sums(replaced).withColumns({c: -F.col(c) for c in SUMS})
    return add_up(sums(added).unionByName(less), "load_id").select(*wh.read("load_sums").columns)


def refresh_rollups(wh: Warehouse, loads: Sequence[int], sums: DataFrame | None = None) -> None:
    """Bring stored aggregates up to date after the facts of ``loads`` were added or replaced; does nothing without any.

    ``sums`` are the new sums of these loads, by default those of their facts.
    """
    if not wh.exists("sales_rollups"):
        return
    changed = F.col("load_id").isin(list(loads))
    if sums is None:
        sums = sums_by_load(warehouse_cube(wh, SUMMED).where(changed))
    new, held = stable(sums), wh.read("load_sums")
    months = ["year", "month"]
    touched = stable(new.select(*months).union(held.where(changed).select(*months)).distinct())
    kept = wh.read("sales_rollups").where(" AND ".join(f"{level} IS NOT NULL" for level in LEVELS)).join(touched, months, "left_anti")
    redone = add_up(held.where(~changed).join(touched, months, "left_semi").unionByName(new))
    # The loads' own sums go last: until then, repeating the refresh finds the same months.
    wh.replace("sales_rollups", all_groupings(kept.select(*LEVELS, *SUMS).unionByName(redone)))
    wh.put("load_sums", new, loads)
