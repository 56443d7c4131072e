"""Interval joins, valid versions, city history, reports as known, sketches and streams of corrections."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from conftest import multiset, plan_text
from starcube.operators.intervals import overlapping, with_valid_version
from starcube.plans.city_history import region_periods
from starcube.plans.summaries import member_sketches, median_prices, new_member_estimates, store_price_sketches
from starcube.sources.warehouse import create_warehouse
from starcube.streaming.corrections import FILE_PARTS, new_lines_stream, restatement_stream
from starcube.streaming.deliveries import read_deliveries
from test_loading import export, scan


def test_overlaps_equal_those_of_comparing_all_pairs(spark):
    draw, start = random.Random(5), dt.datetime(2017, 1, 1)
    spans = {}
    for i in range(120):
        begin = start + dt.timedelta(hours=draw.randint(0, 500))
        spans[f"f{i}"] = ("ab"[i % 2], begin, begin + dt.timedelta(hours=draw.choice([0, 0, 1, 5, 60, 400])))
    table = spark.createDataFrame([(n, *s) for n, s in spans.items()], "name string, feed string, start timestamp, end timestamp")
    want = set()
    for a, (feed, begin, end) in spans.items():
        for b, (other, begin_b, end_b) in spans.items():
            if feed == other and (begin, a) < (begin_b, b) and begin_b <= end:
                want.add((feed, a, b, begin_b, min(end, end_b)))
    found = overlapping(table, "feed", "name", "start", "end")
    assert "CartesianProduct" not in plan_text(found) and "NestedLoop" not in plan_text(found)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(want) and set(got) == want
    assert overlapping(table.where("false"), "feed", "name", "start", "end").count() == 0


def test_rows_get_the_version_that_is_valid_on_their_date(spark):
    draw = random.Random(6)
    versions = {(c, since): f"{c}{since}" for c in "abc" for since in draw.sample(range(50), 7)}
    rows = [(n, draw.choice("abcd"), draw.randint(0, 60)) for n in range(300)] + [(300, None, 5), (301, "a", None)]
    table = spark.createDataFrame([(*k, v) for k, v in versions.items()], "city string, since int, region string")
    got = with_valid_version(spark.createDataFrame(rows, "n int, city string, at int"), table, "city", "at", "since", ["region"]).collect()
    want = {n: max(((s, v) for (c, s), v in versions.items() if c == city and at is not None and s <= at), default=(0, None))[1] for n, city, at in rows}
    assert len(got) == len(rows) and {r.n: r.region for r in got} == want


def test_city_periods_neither_overlap_nor_leave_a_gap(spark):
    sales = [("x", "A", "2016-02-01", 5), ("x", "B", "2016-02-01", 5), ("x", "A", "2016-08-01", 1), ("x", "B", "2016-11-01", 9), ("x", "A", "2017-01-08", 2)]
    cube = spark.createDataFrame(sales, "city string, region string, date string, total_volume int").withColumn("date", F.to_date("date"))
    got = [(r.region, str(r.valid_from), str(r.valid_to)) for r in region_periods(cube).orderBy("valid_from").collect()]
    assert got == [("A", "2016-01-01", "2016-09-30"), ("B", "2016-10-01", "2016-12-31"), ("A", "2017-01-01", "None")]


def test_median_prices_come_from_merged_sketches(spark):
    from starcube.plans.loading import load_warehouse

    draw, d = random.Random(8), dt.datetime(2017, 9, 1)
    prices = [round(draw.lognormvariate(0, 0.4), 2) for _ in range(3000)]
    weeks = ["2017-01-08", "2017-02-05", "2017-07-02"]
    rows = [scan(weeks[i % 3], "ab"[i % 2], "c", "organic", str(p), "5", d) for i, p in enumerate(prices)]
    wh = load_warehouse(create_warehouse(spark, "wh_medians"), spark.createDataFrame(rows, export(spark).schema)).warehouse
    store_price_sketches(wh)
    found = median_prices(wh)
    assert wh.stored("fact_sales").split(".")[-1] not in plan_text(found)
    for row in found.where("quarter IS NULL AND type IS NULL").collect():
        group = [p for i, p in enumerate(prices) if row.region in (None, "ab"[i % 2])]
        assert row.facts == len(group)
        assert min(sum(p <= float(row.median_price) for p in group), sum(p >= float(row.median_price) for p in group)) >= 0.48 * len(group)


def test_member_sketches_estimate_known_and_new_members(spark):
    held, incoming = spark.range(0, 60_000), spark.range(50_000, 130_000)
    few = [spark.createDataFrame([(v,) for v in values], "a string") for values in (["x", "x", None], ["x", "y", "y"])]
    got = {r.dimension: r[1:] for r in new_member_estimates(member_sketches({"many": incoming, "few": few[1]}), member_sketches({"many": held, "few": few[0]})).collect()}
    assert got["few"] == (2, 1, 1)
    assert all(abs(a - b) <= 0.05 * 80_000 for a, b in zip(got["many"], (80_000, 10_000, 70_000)))


def stream_all(spark, landing, parts, start):
    """Land and stream one part after another, each by a query that resumes from the checkpoint."""
    for part in parts:
        part.write.mode("append").parquet(landing)
        query = start(read_deliveries(spark, landing, 100, part.schema))
        query.awaitTermination()
        assert query.exception() is None


def test_a_repeated_line_is_passed_on_again_only_after_the_span(spark, scratch):
    days = {1: 0, 2: 0, 3: 60, 4: 100, 5: 101, 6: 150, 7: 202}
    lines = export(spark).limit(1).drop("delivered_at").crossJoin(spark.createDataFrame(list(days.items()), "line_id bigint, day int"))
    lines = lines.withColumn("delivered_at", F.timestamp_seconds(F.lit(1_480_000_000) + F.col("day") * 86_400)).withColumn("city", F.lit(None).cast("string"))
    other = lines.where("line_id = 6").withColumn("city", F.lit("null")).withColumn("line_id", F.lit(8).cast(LongType()))
    wh = create_warehouse(spark, "wh_new_lines")
    parts = [lines.where("day < 100").drop("day"), lines.where("day >= 100").union(other).drop("day")]
    stream_all(spark, f"{scratch}/new-lines", parts, lambda s: new_lines_stream(s, wh, f"{scratch}/new-lines-cp"))
    assert sorted(r.line_id for r in wh.read("new_lines").collect()) == [1, 5, 7, 8]


def test_lines_of_many_regions_are_remembered_in_few_groups(spark, scratch):
    # Made up for the test: one line for each of 60 regions, in two files, of which the first is delivered again.
    regions = spark.range(60).select("id", F.concat(F.lit("Region "), "id").alias("region"))
    line = export(spark).limit(1).drop("region", "source_file").crossJoin(regions)
    files = spark.createDataFrame([(0, "a.csv"), (100, "b.csv"), (200, "a.csv")], "start bigint, source_file string")
    lines = line.crossJoin(files).withColumn("line_id", F.col("start") + F.col("id")).drop("start", "id")
    lines.write.parquet(f"{scratch}/few-groups")
    wh = create_warehouse(spark, "wh_few_groups")
    query = new_lines_stream(read_deliveries(spark, f"{scratch}/few-groups", 100, lines.schema), wh, f"{scratch}/few-groups-cp")
    query.awaitTermination()
    assert query.exception() is None
    assert sorted(r.line_id for r in wh.read("new_lines").collect()) == [*range(60), *range(100, 160)]
    assert 0 < max(p.stateOperators[0].numRowsTotal for p in query.recentProgress) <= 2 * FILE_PARTS


def test_restated_rows_stand_beside_their_first_delivery(spark, scratch):
    day = lambda n: dt.datetime(2017, 1, 10) + dt.timedelta(days=n)
    weekly = lambda volume, n, city="c": scan("2017-01-08", "r", city, "organic", "1.5", volume, day(n))
    restated = lambda volume, n, city="c": scan("2017-01-08", "r", city, "organic", "2", volume, day(n), source_file="f/restated/x.csv")
    parts = [[weekly("9", 0), weekly("7", 0), weekly("5", 3), restated("6", 0)], [restated("8", 281), restated("8", 281), restated("8", 284), restated("1", 1, "other")]]
    codes = spark.createDataFrame([("organic", 1)], "type string, type_encoded int")
    wh = create_warehouse(spark, "wh_restatements")
    frames = [spark.createDataFrame(rows, export(spark).schema) for rows in parts]
    stream_all(spark, f"{scratch}/restated", frames, lambda s: restatement_stream(s, codes, wh, f"{scratch}/restated-cp"))
    got = multiset((r.city, r.total_volume, r.first_volume, r.first_price) for r in wh.read("restatements").collect())
    assert got == multiset([("c", 6, 7, 1.5), ("c", 8, 5, 1.5), ("c", 8, 5, 1.5), ("c", 8, None, None), ("other", 1, None, None)])
