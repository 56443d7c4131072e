"""Forecasts and price elasticities."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starcube import jobs
from starcube.plans.trends import forecast_volume, price_elasticity

CUBE = "region string, date date, total_volume decimal(10,2)"


def plain_forecast(sales, region, sunday):
    """The forecast computed week by week from a plain list of sales."""
    weeks = defaultdict(float)
    for name, date, volume in sales:
        if name == region and date.year < 2018:
            weeks[date + dt.timedelta((6 - date.weekday()) % 7)] += float(volume)
    every = [min(weeks) + dt.timedelta(7 * i) for i in range((dt.date(2017, 12, 31) - min(weeks)).days // 7 + 1)]
    season = [w for w in every if any(abs((sunday - w).days - 364 * back) <= 56 for back in (1, 2))]
    return statistics.median(weeks[w] for w in season or every)


def test_forecasts_equal_a_plain_median_of_the_season(spark):
    day = dt.date(2016, 1, 3)
    sales = [("steady", day + dt.timedelta(7 * i), 100 + i * i % 37) for i in range(150)]
    sales += [("new", dt.date(2017, 12, 10), 40), ("new", dt.date(2017, 12, 12), 8), ("later", dt.date(2018, 3, 4), 5)]
    sales += [("steady", dt.date(2018, 3, 4), 7), ("steady", dt.date(2018, 3, 4), 7)]
    rows = forecast_volume(spark.createDataFrame(sales, "region string, date date, total_volume int")).collect()
    assert {r.region for r in rows} == {"steady", "new"} and len(rows) == 104
    for r in rows:
        assert r.forecast == pytest.approx(plain_forecast(sales, r.region, r.date))
        assert r.actual == sum(v for name, date, v in sales if (name, date) == (r.region, r.date))


def test_forecasts_beat_last_years_volumes_and_ignore_the_year_itself(spark, data_root):
    facts = jobs.cube(spark, f"{data_root}/sf0.01", ("region", "date", "total_volume"))
    rows = forecast_volume(facts).collect()
    weekly = {(r.region, r.date): r.v for r in facts.groupBy("region", "date").agg(F.sum("total_volume").alias("v")).collect()}
    last_year = sum(abs(weekly.get((r.region, r.date - dt.timedelta(364)), 0) - r.actual) for r in rows)
    assert sum(abs(r.forecast - float(r.actual)) for r in rows) < 0.9 * float(last_year)
    without = forecast_volume(facts.where("date < '2018-01-01'")).collect()
    assert {(r.region, r.date): r.forecast for r in without} == {(r.region, r.date): r.forecast for r in rows}


def test_no_facts_give_no_forecast(spark):
    assert forecast_volume(spark.createDataFrame([], CUBE)).count() == 0


def test_elasticity_is_the_exponent_of_the_price(spark):
    rows = [("a", "0", p, 1000 * p**-1.5) for p in (0.5, 1.0, 2.0, 4.0)] + [("a", "1", 1.1, v) for v in (5.0, 6.0, 7.0)]
    rows += [("a", "0", 0.0, 9.0), ("a", "0", 2.0, 0.0), ("b", "0", 1.0, 1.0), (None, "0", None, 1.0)]
    got = {(r.region, r.type): (r.facts, r.elasticity) for r in price_elasticity(spark.createDataFrame(rows, "region string, type string, average_price double, total_volume double")).collect()}
    assert got.keys() == {("a", "0"), ("a", "1"), ("b", "0")}
    assert got["a", "0"][0] == 4 and math.isclose(got["a", "0"][1], -1.5)
    assert got["a", "1"] == (3, None) and got["b", "0"] == (1, None)
