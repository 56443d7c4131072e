"""OLAP reports over the cube (see ``starcube.plans.cube``).

Each report is a function of a cube DataFrame and its parameters, with the
parameters of the standard report set as defaults. Years, quarters and months
are calendar levels of the week date (the export's own year label plays no
part). Volumes are summed as decimal(20,2); prices are averaged unweighted as
decimal(14,6), rounded half up. Region and city names compare as exact text.

Only ``top_regions`` and ``cumulative_volume`` define a row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.functions import fold_text, fold_text_value
from starcube.sources.warehouse import Warehouse
from starcube.operators.olap import (
    aggregate,
    compare_periods,
    dice,
    mean_of,
    running_total,
    slice_by,
    slice_range,
    sum_of,
    top_k,
)

VOLUME = "total_volume"


def _volume() -> F.Column:
    return sum_of(VOLUME)


def volume_by_quarter(cube: DataFrame) -> DataFrame:
    """Drill down: (year, quarter, total_volume)."""
    return aggregate(cube, ["year", "quarter"], [_volume()])


def volume_by_year(cube: DataFrame) -> DataFrame:
    """Roll up: (year, total_volume)."""
    return aggregate(cube, ["year"], [_volume()])


def dice_region_year(cube: DataFrame, region: str = "Port Alden", year: int = 2017) -> DataFrame:
    """Dice: (region, year, total_volume) of one region in one year; no row when none match."""
    return aggregate(dice(cube, {"region": region, "year": year}), ["region", "year"], [_volume()])


def dice_region_month(cube: DataFrame, region: str = "Coastal Reach", month: int = 1) -> DataFrame:
    """Dice: (region, month, year, total_volume) for one region and calendar month, every year."""
    return aggregate(dice(cube, {"region": region, "month": month}), ["region", "month", "year"], [_volume()])


def quarters_of_year(cube: DataFrame, year: int = 2018) -> DataFrame:
    """Slice and roll up: (year, quarter, total_volume) of one year."""
    return aggregate(slice_by(cube, "year", year), ["year", "quarter"], [_volume()])


def regions_of_year(cube: DataFrame, year: int = 2018) -> DataFrame:
    """Slice and drill down: (region, year, total_volume) for every region of one year."""
    return aggregate(slice_by(cube, "year", year), ["region", "year"], [_volume()])


def months_of_region(cube: DataFrame, region: str = "Port Alden", year: int = 2018) -> DataFrame:
    """Slice and dice: (region, month, year, total_volume) for all months of one region and year."""
    return aggregate(dice(cube, {"region": region, "year": year}), ["region", "month", "year"], [_volume()])


def volume_by_year_range(cube: DataFrame, lo: int = 2016, hi: int = 2018) -> DataFrame:
    """Range slice and roll up: (year, total_volume) for years lo..hi."""
    return aggregate(slice_range(cube, "year", lo, hi), ["year"], [_volume()])


def regions_of_2016(cube: DataFrame) -> DataFrame:
    """Slice: (region, year, total_volume) of every region in 2016, with no threshold."""
    return regions_of_year(cube, 2016)


def top_regions(cube: DataFrame, year: int = 2017, k: int = 10) -> DataFrame:
    """Top-k: (region, total_volume), largest first, ties by region ascending."""
    per_region = aggregate(slice_by(cube, "year", year), ["region"], [_volume()])
    return top_k(per_region, VOLUME, k, ["region"])


def cumulative_volume(cube: DataFrame) -> DataFrame:
    """Running total: (region, date, cumulative_volume) for every fact, ordered by region and date.

    Peers (same region and date) all show the total including every one of
    them; the total never resets. See ``running_total`` for the skew-safe plan.
    """
    with_total = running_total(cube, VOLUME, ["region"], "date", "cumulative_volume")
    # The sale id parts the facts of a region's week, so that they can be sorted in several tasks.
    spread = ["sale_id"] if "sale_id" in cube.columns else []
    return with_total.orderBy("region", "date", *spread).select("region", "date", "cumulative_volume")


def cumulative_volume_of(wh: Warehouse) -> DataFrame:
    """``cumulative_volume`` over a warehouse's facts.

    The facts are summed by their ids. Names and dates join these few sums only,
    and the totals go back to the facts by id.
    """
    facts, ids = wh.read("fact_sales"), ["region_id", "date_id"]
    sums = facts.groupBy(*ids).agg(F.sum(VOLUME).alias(VOLUME))
    named = sums.join(wh.read("dim_region"), "region_id").join(wh.read("dim_date"), "date_id")
    totals = running_total(named, VOLUME, ["region"], "date", "cumulative_volume")
    with_total = facts.select("sale_id", *ids).join(totals.select(*ids, "region", "date", "cumulative_volume"), ids)
    return with_total.orderBy("region", "date", "sale_id").select("region", "date", "cumulative_volume")


def price_vs_adjacent_years(cube: DataFrame, focus: int = 2017, lo: int = 2016, hi: int = 2018) -> DataFrame:
    """(region, year, avg_price, avg_price_prev_year, avg_price_next_year) for the focus year.

    The range filter applies before the window and the focus filter after it,
    so the neighbours are the adjacent years with facts inside [lo, hi].
    """
    compared = yearly_price_with_neighbours(slice_range(cube, "year", lo, hi))
    return compared.where(F.col("year") == focus)


def dice_city_year(cube: DataFrame, city: str = "Harbor Gate", year: int = 2017) -> DataFrame:
    """Dice by city: (city, year, total_volume); every region's rows with that city name count."""
    return aggregate(dice(cube, {"city": city, "year": year}), ["city", "year"], [_volume()])


def dice_city_month(cube: DataFrame, city: str = "Sunfield", month: int = 1) -> DataFrame:
    """Dice by city: (city, month, year, total_volume) for one calendar month, every year."""
    return aggregate(dice(cube, {"city": city, "month": month}), ["city", "month", "year"], [_volume()])


def cities_of_year(cube: DataFrame, year: int = 2018) -> DataFrame:
    """Slice by city: (city, year, total_volume) per city name of one year."""
    return aggregate(slice_by(cube, "year", year), ["city", "year"], [_volume()])


def months_of_city(cube: DataFrame, city: str = "Milltown", year: int = 2018) -> DataFrame:
    """Slice and dice by city: (city, month, year, total_volume) for all months."""
    return aggregate(dice(cube, {"city": city, "year": year}), ["city", "month", "year"], [_volume()])


def volume_by_region_year_quarter(cube: DataFrame) -> DataFrame:
    """Three-level drill down: (region, year, quarter, total_volume)."""
    return aggregate(cube, ["region", "year", "quarter"], [_volume()])


def volume_by_year_month(cube: DataFrame) -> DataFrame:
    """Drill down to months: (year, month, total_volume)."""
    return aggregate(cube, ["year", "month"], [_volume()])


def volume_by_type_year(cube: DataFrame) -> DataFrame:
    """Drill across types: (type, year, total_volume), type being the stored code text."""
    return aggregate(cube, ["type", "year"], [_volume()])


def mean_price_by_region_year(cube: DataFrame) -> DataFrame:
    """(region, year, avg_price): unweighted mean of the facts' prices."""
    return aggregate(cube, ["region", "year"], [mean_of("average_price", "avg_price")])


def yearly_price_with_neighbours(cube: DataFrame) -> DataFrame:
    """(region, year, avg_price, avg_price_prev_year, avg_price_next_year) over all years.

    Neighbours are the nearest earlier and later years with facts; the window
    runs over the (region, year) means, one small row per region and year.
    """
    return compare_periods(
        cube,
        mean_of("average_price", "avg_price"),
        "avg_price",
        ["region"],
        "year",
        "avg_price_prev_year",
        "avg_price_next_year",
    )


def region_spelling_collisions(regions: DataFrame) -> DataFrame:
    """(region, folded, spellings) for distinct names sharing their folded form with another.

    ``regions`` holds distinct region names (a dimension, or the distinct
    names of staged rows); only those are folded.
    """
    folded = regions.select("region").distinct().withColumn("folded", fold_text("region"))
    sizes = folded.groupBy("folded").agg(F.count(F.lit(1)).alias("spellings"))
    return folded.join(sizes.where(F.col("spellings") > 1), "folded").select("region", "folded", "spellings")


def dice_region_year_ci(
    cube: DataFrame, regions: DataFrame, region: str = "Port Alden", year: int = 2017
) -> DataFrame:
    """Dice matching region names ignoring case and accents (spaces count).

    The distinct names in ``regions`` are folded and those equal to the folded
    parameter select the cube rows (a semi join against a handful of names).
    Returns (region = the parameter, year, total_volume); no row when nothing matches.
    """
    target = fold_text_value(region)
    names = regions.select("region").distinct()
    matching = names.where(fold_text("region") == F.lit(target))
    picked = slice_by(cube, "year", year).join(matching, "region", "left_semi")
    return aggregate(picked, ["year"], [_volume()]).select(
        F.lit(region).alias("region"), F.col("year"), F.col(VOLUME)
    )


def region_hierarchy_totals(staged: DataFrame, levels: DataFrame) -> DataFrame:
    """(level, year, regions, total_volume): totals that never add a region to one that contains it.

    Rows are summed per region and year before the levels are joined.
    """
    per_region = staged.groupBy("region", F.year("date").alias("year")).agg(F.sum("total_volume").alias("volume"))
    named = per_region.join(levels, "region", "left").withColumn("level", F.coalesce("level", F.lit("unlisted")))
    return named.groupBy("level", "year").agg(
        F.count_distinct("region").alias("regions"), F.sum("volume").cast("decimal(20,2)").alias(VOLUME)
    )


SIZES = ("plu_code_4046", "plu_code_4225", "plu_code_4770", "small_bags", "large_bags", "xlarge_bags")


def volume_by_size(wh: Warehouse) -> DataFrame:
    """(region, year, size, units): units of each fruit and bag size over the facts, zero included."""
    facts = wh.read("fact_sales").join(wh.read("dim_product"), "product_id").join(wh.read("dim_bags"), "bags_id")
    sums = facts.groupBy("region_id", "year").agg(*[F.sum(c).alias(c) for c in SIZES])
    return sums.join(wh.read("dim_region"), "region_id").unpivot(["region", "year"], list(SIZES), "size", "units")
