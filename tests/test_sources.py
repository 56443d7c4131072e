"""Readers and writers: the original headed CSV layout, warehouse tables and SQL views."""

from __future__ import annotations

import datetime as dt

import pytest

from starcube.plans.staging import clean_scans
from starcube.sources.scans import RAW_COLUMNS, read_scan_csv
from starcube.sources.warehouse import TABLES, create_warehouse

# Made-up lines in the original export layout (blank index header, spaced names).
CSV_TEXT = """,Date,AveragePrice,Total Volume,4046,4225,4770,Total Bags,Small Bags,Large Bags,XLarge Bags,type,year,region
0,2016-01-03,1.00,100.9,10.9,20.1,30.5,6.6,1.2,2.2,3.2,conventional,2016,Port Alden 
1,2016-04-03,NA,200.5,11.2,21.0,31.0,6.9,1.3,2.3,3.3,organic,2016,Coastal Reach
2,2015-12-27,1.10,999.9,1.1,1.1,1.1,3.3,1.1,1.1,1.1,conventional,2015,Coastal Reach
"""


def test_original_csv_layout_is_mapped_and_kept_as_text(spark, scratch):
    folder = f"{scratch}/csv-export"
    import os

    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/export.csv", "w", encoding="utf-8") as fh:
        fh.write(CSV_TEXT)
    raw = read_scan_csv(spark, folder)
    assert raw.columns == list(RAW_COLUMNS)
    rows = sorted(raw.collect(), key=lambda r: r["row_no"])
    assert rows[0]["region"] == "Port Alden "
    assert rows[1]["average_price"] == "NA"
    assert rows[0]["city"] == "Port Alden "
    assert rows[0]["source_file"].endswith("export.csv")
    assert isinstance(rows[0]["delivered_at"], dt.datetime)
    staged = clean_scans(raw).collect()
    assert [(r["region"], r["total_volume"], r["type_encoded"]) for r in staged] == [("Port Alden ", 100, 0)]


def test_creating_a_warehouse_again_leaves_its_tables_alone(spark):
    wh = create_warehouse(spark, "wh_created")
    for table, columns in TABLES.items():
        assert wh.read(table).schema == spark.createDataFrame([], columns).schema
    wh.append("dim_region", spark.createDataFrame([("Port Alden", 1)], "region string, region_id bigint"))
    create_warehouse(spark, "wh_created")
    assert [tuple(r) for r in wh.read("dim_region").collect()] == [(1, "Port Alden")]


def test_csv_with_quotes_and_line_breaks_needs_every_column(spark, scratch):
    import os

    folder = f"{scratch}/quoted-export"
    os.makedirs(folder)
    head, first = CSV_TEXT.splitlines()[:2]
    with open(f"{folder}/export.csv", "w", encoding="utf-8") as fh:
        fh.write(f'{head},city\n{first},"North, ""Old""\nTown\\"\n')
    assert [r["city"] for r in read_scan_csv(spark, folder).collect()] == ['North, "Old"\nTown\\']
    with pytest.raises(ValueError, match="delivered_at"):
        read_scan_csv(spark, folder, every_column=True)


def test_every_csv_file_is_read_by_its_own_header(spark, scratch):
    import os

    folder = f"{scratch}/two-headers"
    os.makedirs(folder)
    head, first = CSV_TEXT.splitlines()[:2]
    files = {"a": (f"{head},city", f"{first},Milltown"), "b": (f"city,{head}", f"Sunfield,{first}")}
    for name, lines in files.items():
        with open(f"{folder}/{name}.csv", "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines))
    for line_breaks in True, False:
        rows = read_scan_csv(spark, folder, line_breaks=line_breaks).collect()
        assert sorted((r["city"], r["region"], r["average_price"]) for r in rows) == [("Milltown", "Port Alden ", "1.00"), ("Sunfield", "Port Alden ", "1.00")]
    with open(f"{folder}/c.csv", "w", encoding="utf-8") as fh:
        fh.write(f"{head.replace(',region', '')}\n{first}")
    with pytest.raises(ValueError, match="region"):
        read_scan_csv(spark, folder)


def test_only_csv_files_with_line_breaks_are_read_whole(spark, scratch):
    import os

    # Made-up rows with quotes and commas; those of the last file hold line breaks too.
    folder = f"{scratch}/csv-parts"
    os.makedirs(folder)
    head, first = CSV_TEXT.splitlines()[:2]
    cities = {"a": [f'{i}, ""Old""' for i in range(40)], "b": [f'{i}, ""Old""\n{i}' for i in range(40)], "c": ['x\ry"",""z']}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        parts = {}
        for name, end in ("a", "\r\n"), ("b", "\n"), ("c", "\n"):
            os.makedirs(f"{folder}/{name}")
            with open(f"{folder}/{name}/{name}.csv", "w", encoding="utf-8", newline="") as fh:
                fh.write(end.join([f"{head},city", *(f'{first},"{city}"' for city in cities[name])]))
            rows = read_scan_csv(spark, f"{folder}/{name}")
            parts[name] = rows.rdd.getNumPartitions()
            assert sorted(r["city"] for r in rows.collect()) == sorted(city.replace('""', '"') for city in cities[name])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert parts["a"] > 5 and parts["b"] == parts["c"] == 1
