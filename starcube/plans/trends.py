"""Expected sales and the response of sales to price, estimated from the facts of the past."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def middle(values: Column) -> Column:
    """The median of an array of numbers; null for an empty one."""
    in_order = F.array_sort(values)
    return (F.get(in_order, F.floor((F.size(values) - 1) / 2).cast("int")) + F.get(in_order, F.floor(F.size(values) / 2).cast("int"))) / 2


def forecast_volume(cube: DataFrame, year: int = 2018, years: int = 2, around: int = 8) -> DataFrame:
    """(region, date, forecast, actual) for every Sunday of ``year`` and every region with earlier facts.

    A week's forecast is the region's median weekly volume in the same season
    of the ``years`` before: the weeks at most ``around`` weeks from the one 52
    (104, ...) weeks earlier. Few weeks hold very large deliveries, which would
    pull a mean far up. Weeks without sales count as 0 from the region's first
    week on. A region that was not yet there in that season gets the median of
    all its weeks.

    Facts are summed by week first. After that a region is one row with its
    volumes by week, so the history is neither joined nor sorted.
    """
    first_day = F.lit(dt.date(year, 1, 1))
    sunday = lambda date: F.next_day(F.date_sub(date, 1), "Sunday")
    last_week = F.date_sub(sunday(first_day), 7)
    weekly = cube.where(F.col("date") < first_day).groupBy("region", F.least(sunday("date"), last_week).alias("week"))
    history = weekly.agg(F.sum("total_volume").cast("double").alias("volume")).groupBy("region").agg(
        F.min("week").alias("first"), F.map_from_entries(F.collect_list(F.struct("week", "volume"))).alias("sold")
    )

    def sold(weeks: Column) -> Column:
        known = F.filter(weeks, lambda week: week.between(F.col("first"), last_week))
        return F.transform(known, lambda week: F.coalesce(F.col("sold")[week], F.lit(0.0)))

    near = F.array(*(F.lit(-7 * (52 * back + off)) for back in range(1, years + 1) for off in range(-around, around + 1)))
    season = F.transform(near, lambda days: F.date_add("date", days))
    ever = F.sequence("first", last_week, F.expr("INTERVAL 7 DAYS"))
    sundays = F.sequence(sunday(first_day), F.lit(dt.date(year, 12, 31)), F.expr("INTERVAL 7 DAYS"))
    expected = history.withColumn("usual", middle(sold(ever))).withColumn("date", F.explode(sundays))
    expected = expected.select("region", "date", F.greatest(F.lit(0.0), F.coalesce(middle(sold(season)), "usual")).alias("forecast"))

    actual = cube.where(F.year("date") == year).groupBy("region", "date").agg(F.sum("total_volume").alias("actual"))
    both = expected.join(actual, ["region", "date"], "left")
    return both.select("region", "date", "forecast", F.coalesce("actual", F.lit(0)).cast("decimal(20,2)").alias("actual"))


def price_elasticity(cube: DataFrame) -> DataFrame:
    """(region, type, facts, elasticity): by how many percent volume changes when the price rises by one percent.

    The slope of the least-squares line through the logarithms of price and
    volume, every fact weighing the same. Facts whose price or volume is 0
    have no logarithm and don't count. Null if all prices are equal.
    """
    price, volume = F.col("average_price"), F.col("total_volume")
    slope = F.regr_slope(F.ln(volume.cast("double")), F.ln(price.cast("double")))
    return cube.where((price > 0) & (volume > 0)).groupBy("region", "type").agg(
        F.count(F.lit(1)).alias("facts"), F.when(F.min(price) < F.max(price), slope).alias("elasticity")
    )
