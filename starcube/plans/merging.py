"""Merging region members whose names differ only in case and accents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.functions.text import fold_text
from starcube.operators.keys import stable
from starcube.plans.rollups import materialize_rollups, refresh_rollups
from starcube.sources.warehouse import Warehouse


def surviving_regions(members: DataFrame, staged: DataFrame) -> DataFrame:
    """``members`` (region_id, region) with ``survivor_id`` and ``survivor``: the spelling delivered first.

    Ties go to the smaller text in binary order; a spelling that no staged row has comes last.
    """
    first = staged.groupBy("region").agg(F.min("delivered_at").alias("first"))
    named = members.join(first, "region", "left").withColumn("folded", fold_text("region"))
    rank = F.struct(F.col("first").isNull(), "first", "region", "region_id")
    best = named.groupBy("folded").agg(F.min(rank).alias("best"))
    return named.join(best, "folded").select("region_id", "region", F.col("best.region_id").alias("survivor_id"), F.col("best.region").alias("survivor"))


def merge_regions(wh: Warehouse, staged: DataFrame) -> DataFrame:
    """Point all facts of region spellings that fold alike at one member and take the others out of ``dim_region``.

    ``staged`` tells when each spelling was first delivered. Only loads with a
    fact to change are written anew. The facts change before the members go, so
    a merge that was stopped can be run again; merging again changes nothing.
    Returns (region, survivor, facts, total_volume) for each member and its
    facts before the merge.
    """
    regions = stable(surviving_regions(wh.read("dim_region"), staged))
    merged = regions.where("region_id != survivor_id").select("region_id", "survivor_id")
    facts = wh.read("fact_sales")
    sums = facts.groupBy("region_id").agg(F.count("*").alias("facts"), F.sum("total_volume").alias("total_volume"))
    report = stable(regions.join(sums, "region_id", "left").select(
        "region", "survivor", F.coalesce("facts", F.lit(0)).alias("facts"),
        F.coalesce("total_volume", F.lit(0)).cast("decimal(20,2)").alias("total_volume"),
    ))
    if not merged.take(1):
        return report

    loads = [r["load_id"] for r in facts.join(merged, "region_id", "left_semi").select("load_id").distinct().collect()]
    if loads:
        moved = facts.where(F.col("load_id").isin(loads)).join(merged, "region_id", "left")
        wh.put("fact_sales", moved.withColumn("region_id", F.coalesce("survivor_id", "region_id")), loads)
        if wh.exists("sales_rollups") and wh.read("deliveries").take(1):
            # The sums of such loads allow for facts that they replaced, so they can't be renewed one by one.
            materialize_rollups(wh)
        else:
            refresh_rollups(wh, loads)
    wh.replace("dim_region", wh.read("dim_region").join(merged, "region_id", "left_anti"))
    return report
