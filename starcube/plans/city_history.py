"""The city dimension with validity dates: which region a city belonged to, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcube.operators.intervals import with_valid_version
from starcube.operators.keys import index_rows
from starcube.plans.cube import warehouse_cube
from starcube.sources.warehouse import Warehouse

VERSIONS = "dim_city_version"


def region_periods(cube: DataFrame) -> DataFrame:
    """(city, region, valid_from, valid_to): the periods in which each city belonged to a region.

    In a quarter, a city belongs to the region with most of its volume, the
    first by name among equals. Successive quarters of one region make a period,
    which lasts until the city's next one begins; the last has no end.
    """
    quarter = F.trunc("date", "quarter").alias("quarter")
    volumes = cube.groupBy("city", quarter, "region").agg(F.sum("total_volume").alias("volume"))
    homes = volumes.groupBy("city", "quarter").agg(F.min(F.struct((-F.col("volume")).alias("least"), "region")).alias("home"))
    in_time = Window.partitionBy("city").orderBy("quarter")
    moves = homes.select("city", F.col("home.region").alias("region"), F.col("quarter").alias("valid_from"), F.lag("home.region").over(in_time).alias("before"))
    begun = moves.where(~F.col("region").eqNullSafe(F.col("before"))).drop("before")
    following = F.lead("valid_from").over(Window.partitionBy("city").orderBy("valid_from"))
    return begun.withColumn("valid_to", F.date_sub(following, 1))


def store_city_versions(wh: Warehouse) -> DataFrame:
    """Store the periods over all facts as the table ``dim_city_version``, each with an id, and read them."""
    periods = region_periods(warehouse_cube(wh, ("city", "region", "date", "total_volume")))
    wh.replace(VERSIONS, index_rows(periods.orderBy("city", "valid_from"), "city_version_id"))
    return wh.read(VERSIONS)


def with_city_version(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """``facts`` with the id and region of the city's version on their date; null before the first."""
    named = versions.withColumnRenamed("region", "valid_region")
    return with_valid_version(facts, named, "city", "date", "valid_from", ["city_version_id", "valid_region"])
