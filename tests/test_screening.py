"""Malformed lines are found by column, and a stream sets them aside while the others load."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starcube.plans.loading import facts_with_members
from starcube.sources.warehouse import create_warehouse
from starcube.streaming.deliveries import read_deliveries
from starcube.streaming.load import load_stream
from starcube.streaming.sink import publish
from test_loading import export

# Deliberately corrupted cells, made up for the test, with the columns that they spoil.
CASES = [
    ({"week_date": "2017-02-30"}, ["week_date"]),
    ({"week_date": "20170205"}, ["week_date"]),
    ({"average_price": "1,25", "year": "FY17"}, ["average_price", "year"]),
    ({"total_volume": "12.5d"}, ["total_volume"]),
    ({"total_volume": "99999999.995"}, ["total_volume"]),
    ({"plu_4046": "1e400"}, ["plu_4046"]),
    ({"type": "Organic"}, ["type"]),
    ({"total_volume": "99999999.994", "plu_4046": "+1.9e+3", "plu_4225": ".5", "plu_4770": "5."}, []),
    ({"row_no": "x"}, []),
]
NEITHER = [{"year": "2015", "total_volume": "tbc"}, {"total_volume": "NA", "type": "Organic"}, {"city": None}]


def line(spark, cells):
    good = {"week_date": "2017-02-05", "type": "organic", "year": "2017", "city": "Milltown", "average_price": "1.25"}
    first = export(spark).limit(1)
    return first.withColumns({c: F.lit(v).cast("string") for c, v in (good | cells).items()})


def test_stream_sets_malformed_lines_aside(spark, scratch):
    landing, wh = f"{scratch}/screened-landing", create_warehouse(spark, "wh_screened")
    codes = spark.createDataFrame([("conventional", 0), ("organic", 1)], "type string, type_encoded int")
    for volume in "10.5", "tbc":
        line(spark, {"total_volume": volume}).write.mode("append").parquet(landing)
        query = load_stream(read_deliveries(spark, landing), wh, f"{scratch}/screened-cp", codes, rejects="bad_lines")
        query.awaitTermination()
    assert [(r.total_volume, r.bad_columns) for r in wh.read("bad_lines").collect()] == [("tbc", ["total_volume"])]
    assert [int(r.total_volume) for r in facts_with_members(wh).collect()] == [10]


def test_replayed_batch_is_published_once(spark):
    wh = create_warehouse(spark, "wh_replayed")
    for n in 5, 3:
        publish(spark.range(n), 7, wh, "numbers")
    assert wh.read("numbers").count() == 3
