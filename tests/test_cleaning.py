"""Staging the raw export: exclusion, incomplete rows, typing, truncation and the type dictionary.

Rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from conftest import plan_text
from starcube.operators.cleaning import (
    encode_labels,
    extend_label_dictionary,
    fit_label_dictionary,
    preview,
)
from starcube.plans.staging import clean_labelled, clean_scans, complete_rows, exclude_year, stage_scans
from starcube.sources.scans import RAW_COLUMNS, RAW_TEXT_SCHEMA, read_scan_export

DELIVERED = dt.datetime(2017, 3, 1, 12, 0, 0)


def scan(**over):
    row = {
        "row_no": "3",
        "week_date": "2017-01-08",
        "average_price": "1.005",
        "total_volume": "1.979701e+06",
        "plu_4046": "50.99",
        "plu_4225": "10.2",
        "plu_4770": "0",
        "total_bags": "30.7",
        "small_bags": "20.4",
        "large_bags": "10.3",
        "xlarge_bags": "0",
        "type": "organic",
        "year": "2017",
        "region": "Port Alden",
        "city": "Milltown",
        "source_file": "feed001/weekly/a.csv",
        "delivered_at": DELIVERED,
    }
    row.update(over)
    return tuple(row[c] for c in RAW_COLUMNS)


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_TEXT_SCHEMA)


def test_year_exclusion_tests_the_label_and_keeps_missing(spark):
    rows = [scan(), scan(year="2015"), scan(year="NA"), scan(year=None), scan(year="2016", week_date="2015-01-04")]
    kept = exclude_year(frame(spark, rows)).select("year").collect()
    assert sorted(str(r[0]) for r in kept) == ["2016", "2017", "NA", "None"]


def test_incomplete_rows_dropped_in_any_column(spark):
    rows = [scan(), scan(row_no="NaN"), scan(city=None), scan(plu_4770="#N/A"), scan(region="")]
    assert complete_rows(frame(spark, rows)).count() == 1


def test_staged_row_values(spark):
    rows = [scan(), scan(), scan(type="conventional", region="Port Alden ")]
    staged = clean_scans(frame(spark, rows)).orderBy("type_encoded").collect()
    assert len(staged) == 3  # repeats stay
    first = staged[0]
    assert first["type_encoded"] == 0 and first["region"] == "Port Alden "
    organic = staged[1]
    assert organic["type_encoded"] == 1
    assert organic["date"] == dt.date(2017, 1, 8)
    assert organic["total_volume"] == 1979701 and organic["plu_4046"] == 50 and organic["small_bags"] == 20
    assert organic["average_price"] == pytest.approx(1.005)
    assert organic["year"] == 2017
    assert "row_no" not in clean_scans(frame(spark, rows)).columns


def test_bad_date_fails_the_job(spark):
    with pytest.raises(PySparkException):
        clean_scans(frame(spark, [scan(week_date="2017-02-30")])).collect()


def test_bad_date_on_dropped_row_does_not_matter(spark):
    assert clean_scans(frame(spark, [scan(), scan(week_date="junk", year="2015")])).count() == 1


def test_dictionary_is_sorted_by_binary_order(spark):
    df = spark.createDataFrame([("organic",), ("conventional",), ("Organic",), (None,), ("organic",)], "type string")
    d = {r["type"]: r["type_encoded"] for r in fit_label_dictionary(df, "type").collect()}
    assert d == {"Organic": 0, "conventional": 1, "organic": 2}


def test_saved_dictionary_keeps_codes_for_later_batch(spark):
    saved = spark.createDataFrame([("conventional", 0), ("organic", 1)], "type string, type_encoded int")
    later = spark.createDataFrame([("organic",), ("zesty",), ("bulk",)], "type string")
    d = {r["type"]: r["type_encoded"] for r in extend_label_dictionary(saved, later, "type", "type_encoded").collect()}
    assert d == {"conventional": 0, "organic": 1, "bulk": 2, "zesty": 3}
    only_organic = stage_scans(frame(spark, [scan()]), saved)[0]
    assert [r["type_encoded"] for r in only_organic.collect()] == [1]


def test_encode_without_extension_leaves_unknown_null(spark):
    saved = spark.createDataFrame([("conventional", 0)], "type string, type_encoded int")
    df = spark.createDataFrame([("conventional",), ("organic",)], "type string")
    got = {r["type"]: r["type_encoded"] for r in encode_labels(df, saved, "type", "type_encoded").collect()}
    assert got == {"conventional": 0, "organic": None}


def test_preview_is_repeatable_top_k(spark):
    df = spark.range(1000).select((F.col("id") * 7 % 1000).alias("k"), F.col("id"))
    a = [r["k"] for r in preview(df.repartition(5), 5, ["k"]).collect()]
    b = [r["k"] for r in preview(df.repartition(3), 5, ["k"]).collect()]
    assert a == b == [0, 1, 2, 3, 4]
    assert "TakeOrderedAndProject" in plan_text(preview(df, 5, ["k"]))


def test_rows_stay_in_place_while_their_labels_are_encoded(spark):
    from conftest import plan_text
    from starcube.operators.cleaning import encode_labels

    rows = spark.range(1000).select(F.when(F.col("id") % 2 == 0, "organic").otherwise("conventional").alias("type"), "id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        encoded = encode_labels(rows, fit_label_dictionary(rows, "type", "code"), "type", "code")
        assert {tuple(r) for r in encoded.select("type", "code").distinct().collect()} == {("conventional", 0), ("organic", 1)}
        assert "SortMergeJoin" not in plan_text(encoded)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_cleaning_code_is_small_enough_for_the_jvm_to_compile(spark, small_dir):
    """The JVM interprets a Java method of more than 8,000 bytes for ever, which makes cleaning several times slower."""
    cleaned = clean_labelled(read_scan_export(spark, f"{small_dir}/weekly_scans.parquet"), keep_price_text=True)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", plan_text(cleaned, "codegen"))]
    assert sizes and max(sizes) < 8000
