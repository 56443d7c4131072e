"""Questions answered from small stored sketches instead of the facts.

Sketches merge, so one per finest group or dimension answers for any
combination of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.plans.cube import warehouse_cube
from starcube.plans.dimensions import DIMENSIONS, with_type_code
from starcube.plans.rollups import LEVELS, TIME_LEVELS
from starcube.sources.warehouse import Warehouse

#: Size of a price sketch. Ranks are off by about 0.35% of a group, also after merging.
PRICE_K = 800
#: A member sketch keeps 2 to this power hashes: exact up to that many members, then within about 0.6%.
MEMBER_LG_K = 15


def store_price_sketches(wh: Warehouse) -> None:
    """Store a KLL sketch of the prices of every finest group (month, region, type) as ``price_sketches``."""
    cents = (F.col("average_price") * 100).cast("bigint")
    cube = warehouse_cube(wh, (*LEVELS, "average_price"))
    wh.replace("price_sketches", cube.groupBy(*LEVELS).agg(F.count(F.lit(1)).alias("facts"), F.kll_sketch_agg_bigint(cents, PRICE_K).alias("prices")))


def median_prices(wh: Warehouse) -> DataFrame:
    """(*LEVELS, facts, median_price) for all 16 groupings of time, region and type, from the stored sketches."""
    groupings = [[F.col(c) for c in (*time, *region, *kind)] for time in TIME_LEVELS for region in ((), ("region",)) for kind in ((), ("type",))]
    merged = wh.read("price_sketches").groupingSets(groupings, *LEVELS).agg(F.sum("facts").alias("facts"), F.kll_merge_agg_bigint("prices", PRICE_K).alias("prices")).where("facts > 0")
    median = F.kll_sketch_get_quantile_bigint("prices", F.lit(0.5))
    return merged.select(*LEVELS, "facts", (median.cast("decimal(18,0)") / 100).cast("decimal(10,2)").alias("median_price"))


def member_sketches(members: dict[str, DataFrame]) -> DataFrame:
    """(dimension, members): a theta sketch of the distinct natural keys of each dimension."""

    def sketch(name: str, keys: DataFrame) -> DataFrame:
        # A hash of the typed key parts, so that a triple counts as one value.
        key: Column = F.xxhash64(*keys.columns)
        return keys.agg(F.lit(name).alias("dimension"), F.theta_sketch_agg(key, MEMBER_LG_K).alias("members"))

    first, *others = (sketch(name, keys) for name, keys in members.items())
    for other in others:
        first = first.union(other)
    return first


def staged_members(staged: DataFrame) -> dict[str, DataFrame]:
    """The natural keys of staged rows, by dimension."""
    return {d.name: d.keys_of(with_type_code(staged)) for d in DIMENSIONS}


def new_member_estimates(incoming: DataFrame, held: DataFrame) -> DataFrame:
    """(dimension, members, known, added) from the sketches of incoming rows and of the members held so far."""
    both = incoming.join(held.select("dimension", F.col("members").alias("held")), "dimension")
    estimate = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return both.select(
        "dimension", estimate("members").alias("members"),
        estimate(F.theta_intersection("members", "held")).alias("known"), estimate(F.theta_difference("members", "held")).alias("added"),
    )
