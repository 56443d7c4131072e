"""OLAP building blocks and reports on small made-up cubes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import plan_text
from starcube.operators.olap import running_total, slice_range, top_k
from starcube.plans import reports

D = dt.date


def cube(spark, rows):
    return spark.createDataFrame(
        rows, "region string, city string, date date, year int, quarter int, month int, type string, "
        "average_price decimal(10,2), total_volume decimal(10,2)"
    )


def row(region, date, volume, price="1.00", city="Milltown", type_="0"):
    return (region, city, date, date.year, (date.month - 1) // 3 + 1, date.month, type_, Decimal(price), Decimal(volume))


def test_running_total_peers_share_the_total_and_never_reset(spark):
    c = cube(spark, [
        row("A", D(2016, 12, 25), "1"),
        row("A", D(2017, 1, 1), "2"),
        row("A", D(2017, 1, 1), "2"),
        row("A", D(2017, 1, 8), "5"),
        row("B", D(2017, 1, 1), "7"),
    ])
    got = [(r["region"], r["date"], r["cumulative_volume"]) for r in reports.cumulative_volume(c).collect()]
    assert got == [
        ("A", D(2016, 12, 25), Decimal("1.00")),
        ("A", D(2017, 1, 1), Decimal("5.00")),
        ("A", D(2017, 1, 1), Decimal("5.00")),
        ("A", D(2017, 1, 8), Decimal("10.00")),
        ("B", D(2017, 1, 1), Decimal("7.00")),
    ]


def test_running_total_of_a_hot_group_matches_brute_force(spark):
    df = spark.range(20000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 50).cast("string")).alias("g"),
        (F.col("id") % 97).alias("t"),
        (F.col("id") % 11).alias("v"),
    )
    got = {(r["g"], r["t"], r["run"]) for r in running_total(df, "v", ["g"], "t", "run", "bigint").collect()}
    pdf = df.toPandas()
    per = pdf.groupby(["g", "t"])["v"].sum().groupby(level=0).cumsum()
    want = {(g, t, int(v)) for (g, t), v in per.items()}
    assert got == want
    assert running_total(df, "v", ["g"], "t", "run").count() == 20000


def test_compare_periods_skips_missing_years(spark):
    c = cube(spark, [
        row("A", D(2015, 3, 1), "1", "1.00"),
        row("A", D(2017, 3, 1), "1", "2.00"),
        row("A", D(2017, 4, 1), "1", "3.00"),
        row("A", D(2018, 3, 1), "1", "4.00"),
    ])
    got = {r["year"]: (r["avg_price"], r["avg_price_prev_year"], r["avg_price_next_year"])
           for r in reports.yearly_price_with_neighbours(c).collect()}
    assert got[2017] == (Decimal("2.500000"), Decimal("1.000000"), Decimal("4.000000"))
    focus = reports.price_vs_adjacent_years(c).collect()
    assert [(r["year"], r["avg_price_prev_year"], r["avg_price_next_year"]) for r in focus] == [
        (2017, None, Decimal("4.000000"))
    ]


def test_mean_price_rounds_half_up(spark):
    c = cube(spark, [row("A", D(2017, 1, 1), "1", "0.01"), row("A", D(2017, 1, 8), "1", "0.01"),
                     row("A", D(2017, 1, 15), "1", "0.02")])
    (r,) = reports.mean_price_by_region_year(c).collect()
    assert r["avg_price"] == Decimal("0.013333")


def test_top_k_breaks_ties_by_region(spark):
    rows = [row(f"R{i:02d}", D(2017, 5, 1), str(100 - i // 2)) for i in range(14)]
    got = [r["region"] for r in reports.top_regions(cube(spark, rows)).collect()]
    assert got == [f"R{i:02d}" for i in range(10)]
    assert "TakeOrderedAndProject" in plan_text(top_k(cube(spark, rows), "total_volume", 3, ["region"]))


def test_slices_and_dices(spark):
    c = cube(spark, [
        row("Port Alden", D(2017, 1, 1), "1"),
        row("Port Alden", D(2018, 1, 7), "2"),
        row("port alden", D(2017, 2, 5), "4"),
        row("Coastal Reach", D(2016, 1, 3), "8"),
        row("Coastal Reach", D(2017, 1, 1), "16"),
    ])
    assert [tuple(r) for r in reports.dice_region_year(c).collect()] == [("Port Alden", 2017, Decimal("1.00"))]
    months = sorted(tuple(r) for r in reports.dice_region_month(c).collect())
    assert months == [("Coastal Reach", 1, 2016, Decimal("8.00")), ("Coastal Reach", 1, 2017, Decimal("16.00"))]
    assert slice_range(c, "year", 2017, 2018).count() == 4
    assert reports.dice_region_year(c, "Nowhere").count() == 0


def test_case_and_accent_insensitive_dice(spark):
    c = cube(spark, [
        row("Port Alden", D(2017, 1, 1), "1"),
        row("port alden", D(2017, 2, 5), "4"),
        row("Port Alden ", D(2017, 2, 5), "8"),
    ])
    regions = c.select("region").distinct()
    (r,) = reports.dice_region_year_ci(c, regions).collect()
    assert tuple(r) == ("Port Alden", 2017, Decimal("5.00"))
    collisions = {x["region"] for x in reports.region_spelling_collisions(regions).collect()}
    assert collisions == {"Port Alden", "port alden"}


def test_quarters_sum_to_years(spark):
    rows = [row("A", D(2017, m, 1), str(m)) for m in range(1, 13)]
    c = cube(spark, rows)
    q = reports.volume_by_quarter(c).groupBy("year").agg(F.sum("total_volume").alias("v")).collect()
    y = reports.volume_by_year(c).collect()
    assert {(r["year"], r["v"]) for r in q} == {(r["year"], r["total_volume"]) for r in y}


def test_previous_and_next_rows_and_time_levels(spark):
    from starcube.operators.olap import add_time_levels, compare_periods, next_period, previous_period

    df = spark.createDataFrame(
        [("A", D(2016, 2, 7), 1), ("A", D(2017, 11, 5), 2), ("A", D(2018, 4, 1), 3), ("B", D(2017, 6, 4), 9)],
        "g string, date date, v int",
    )
    levels = {r["date"]: (r["year"], r["quarter"], r["month"]) for r in add_time_levels(df).collect()}
    assert levels[D(2017, 11, 5)] == (2017, 4, 11) and levels[D(2018, 4, 1)] == (2018, 2, 4)
    out = next_period(previous_period(df, "v", ["g"], "date", "prev"), "v", ["g"], "date", "next")
    got = {(r["g"], r["v"]): (r["prev"], r["next"]) for r in out.collect()}
    assert got == {("A", 1): (None, 2), ("A", 2): (1, 3), ("A", 3): (2, None), ("B", 9): (None, None)}
    yearly = compare_periods(add_time_levels(df), F.sum("v"), "total", ["g"], "year", "before", "after")
    rows = {(r["g"], r["year"]): (r["total"], r["before"], r["after"]) for r in yearly.collect()}
    assert rows[("A", 2017)] == (2, 1, 3) and rows[("B", 2017)] == (9, None, None)
