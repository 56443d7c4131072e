"""The warehouse load: fresh, repeated, appended and incremental loads, on made-up export rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from conftest import plan_text
from starcube.plans.loading import facts_with_members, load_reconciliation, load_warehouse, seed_dimension
from starcube.sources.report import Section, write_report
from starcube.sources.scans import RAW_COLUMNS, RAW_TEXT_SCHEMA
from starcube.sources.staged_csv import export_staged, read_export, read_staged_csv, write_staged_csv
from starcube.sources.warehouse import create_warehouse, name_tables, open_warehouse
from starcube.streaming.load import load_batch
from starcube.plans.staging import clean_scans


def scan(week, region, city, type_, price, volume, delivered, year=None, **over):
    row = {
        "row_no": "1", "week_date": week, "average_price": price, "total_volume": volume,
        "plu_4046": "1.5", "plu_4225": "2.5", "plu_4770": "0", "total_bags": "3",
        "small_bags": "2", "large_bags": "1", "xlarge_bags": "0", "type": type_,
        "year": year or week[:4], "region": region, "city": city,
        "source_file": "feed001/weekly/x.csv", "delivered_at": delivered,
    }
    row.update(over)
    return tuple(row[c] for c in RAW_COLUMNS)


def export(spark):
    d1, d2 = dt.datetime(2017, 1, 10), dt.datetime(2018, 3, 1)
    rows = [
        scan("2017-01-08", "Port Alden", "Milltown", "organic", "1.005", "100.9", d1),
        scan("2017-01-08", "Port Alden", "Milltown", "organic", "1.005", "100.9", d1),  # repeated line
        scan("2017-01-08", "port alden", "Milltown", "conventional", "2.50", "5", d1, plu_4046="7"),
        scan("2015-06-07", "Port Alden", "Milltown", "organic", "1.00", "9", d1),  # excluded year
        scan("2017-02-05", "Coastal Reach", "Sunfield", "conventional", "NA", "9", d1),  # incomplete
        scan("2018-01-07", "Coastal Reach", "Sunfield", "conventional", "0.99", "1e+03", d2),
        scan("2017-01-08", "Port Alden", "Milltown", "organic", "1.10", "50", d2, source_file="feed001/restated/y.csv"),
    ]
    return spark.createDataFrame(rows, RAW_TEXT_SCHEMA)


def members(wh, table):
    return sorted(tuple(r) for r in wh.read(table).collect())


def test_fresh_load_and_rerun(spark, scratch):
    wh = create_warehouse(spark, "wh_fresh")
    first = load_warehouse(wh, export(spark))
    facts = sorted(
        (str(r["date"]), r["region"], r["type"], r["average_price"], r["total_volume"], r["year"])
        for r in facts_with_members(first.warehouse).collect()
    )
    assert facts == [
        ("2017-01-08", "Port Alden", "1", Decimal("1.01"), Decimal("100.00"), 2017),
        ("2017-01-08", "Port Alden", "1", Decimal("1.01"), Decimal("100.00"), 2017),
        ("2017-01-08", "Port Alden", "1", Decimal("1.10"), Decimal("50.00"), 2017),
        ("2017-01-08", "port alden", "0", Decimal("2.50"), Decimal("5.00"), 2017),
        ("2018-01-07", "Coastal Reach", "0", Decimal("0.99"), Decimal("1000.00"), 2018),
    ]
    assert members(first.warehouse, "dim_region") == [(1, "Coastal Reach"), (2, "Port Alden"), (3, "port alden")]
    assert members(first.warehouse, "dim_product") == [(1, 1, 2, 0), (2, 7, 2, 0)]
    assert {r["violations"] for r in first.checks.collect()} == {0}
    before = {t: members(first.warehouse, t) for t in ("dim_date", "dim_region", "dim_product", "dim_bags", "dim_city", "dim_type")}
    again = load_warehouse(wh, export(spark))
    after = {t: members(again.warehouse, t) for t in before}
    assert before == after
    ids = [r["sale_id"] for r in again.warehouse.read("fact_sales").collect()]
    assert len(ids) == 5
    assert len(set(ids)) == len(ids)


def test_reconciliation_balances(spark, scratch):
    raw = export(spark)
    result = load_warehouse(create_warehouse(spark, "wh_reconcile"), raw)
    (r,) = load_reconciliation(raw, result).collect()
    assert (r["raw_rows"], r["excluded_rows"], r["incomplete_rows"], r["staged_rows"]) == (7, 1, 1, 5)
    assert r["raw_rows"] == r["excluded_rows"] + r["incomplete_rows"] + r["staged_rows"]
    assert r["staged_rows"] == r["fact_rows"] + r["rejected_rows"]
    assert r["staged_volume"] == 1255 and r["fact_volume"] == Decimal("1255.00")


def test_second_batch_appends_and_keeps_first_ids(spark):
    wh, raw = create_warehouse(spark, "wh_batches"), export(spark)
    early = F.col("delivered_at") < F.lit("2018-01-01").cast("timestamp")
    load_warehouse(wh, raw.where(early))
    regions_before = members(wh, "dim_region")
    load_warehouse(wh, raw.where(~early), replace=False, source="later")
    assert members(wh, "dim_region") == regions_before + [(3, "Coastal Reach")]
    counts = lambda: {r["load_id"]: r["count"] for r in wh.read("fact_sales").groupBy("load_id").count().collect()}
    assert counts() == {1: 3, 2: 2}
    # Loading a source again replaces its own facts, also in years that it no longer has.
    load_warehouse(wh, raw.where(~early & (F.col("week_date") < "2018")), replace=False, source="later")
    assert counts() == {1: 3, 2: 1}
    load_warehouse(wh, raw.where(~early), replace=False)
    assert counts() == {1: 3, 2: 1, 3: 2}
    assert wh.read("fact_sales").select("sale_id").distinct().count() == 6


def test_seeded_members_keep_their_ids(spark, scratch):
    wh = create_warehouse(spark, "wh_seeded")
    seed_dimension(wh, "dim_region", spark.createDataFrame([(40, "Port Alden"), (7, "Retired")], "region_id bigint, region string"), ["region"])
    load_warehouse(wh, export(spark))
    assert members(wh, "dim_region") == [(7, "Retired"), (40, "Port Alden"), (41, "Coastal Reach"), (42, "port alden")]


def test_staged_csv_round_trip_keeps_spaces(spark, scratch):
    staged = clean_scans(export(spark).union(spark.createDataFrame(
        [scan("2017-03-05", " Côte Verte ", "A, \"quoted\" city", "organic", "1.00", "1", dt.datetime(2017, 3, 6, 1, 2, 3, 456789))],
        RAW_TEXT_SCHEMA)))
    path = f"{scratch}/staged-csv"
    write_staged_csv(staged, path)
    back = read_staged_csv(spark, path)
    assert back.schema == staged.schema
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, staged.collect()))


def test_a_later_export_takes_the_place_of_the_first(spark):
    wh, staged = create_warehouse(spark, "wh_exports"), clean_scans(export(spark))
    for rows in staged, staged.where("year = 2018"):
        export_staged(wh, rows)
    assert sorted(map(tuple, read_export(wh).collect())) == sorted(map(tuple, staged.where("year = 2018").collect()))


def test_report_keeps_section_and_row_order(spark, scratch):
    a = spark.createDataFrame([(2, "b"), (1, "a"), (3, None)], "n int, s string")
    empty = spark.createDataFrame([], "n int")
    ordered = spark.createDataFrame([("z", 1), ("a", 2), ("m", 3)], "s string, _rank int")
    path = f"{scratch}/report"
    lines = write_report([Section("First", a), Section("Empty", empty), Section("Ranked", ordered, ("_rank",))], path)
    text = [r["value"] for r in spark.read.text(path).collect()]
    assert [r["line"] for r in lines.collect()] == text
    assert text[0] == " ==== First ==== "
    assert text[1:4] == ["(1, a)", "(2, b)", "(3, NULL)"]
    assert text[4] == " ==== Empty ==== "
    assert text[5:] == [" ==== Ranked ==== ", "(z)", "(a)", "(m)"]


def test_any_session_reads_the_tables_by_name(spark):
    wh = create_warehouse(spark, "wh_named")
    other = spark.newSession()
    facts = lambda: other.sql("SELECT count(*), count(DISTINCT sale_id) FROM fact_sales JOIN dim_region USING (region_id)").first()[:]
    load_warehouse(wh, export(spark))
    assert set(name_tables(wh)) == {"dim_date", "dim_product", "dim_type", "dim_region", "dim_bags", "dim_city", "fact_sales"}
    assert facts() == (5, 5)
    load_warehouse(open_warehouse(other, "wh_named"), export(spark).where("region = 'Port Alden'"))
    assert facts() == (3, 3)
    assert wh.read("fact_sales").count() == 3


def test_a_stopped_load_is_not_seen(spark, monkeypatch):
    wh = load_warehouse(create_warehouse(spark, "wh_stopped"), export(spark)).warehouse
    monkeypatch.setattr(type(wh), "publish", lambda *_, **__: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        load_warehouse(wh, export(spark).limit(1))
    assert wh.read("fact_sales").count() == 5


def test_checks_read_the_loaded_rows_once(spark):
    from starcube.operators.quality import check_constraints
    from starcube.plans.loading import warehouse_rules

    wh = load_warehouse(create_warehouse(spark, "wh_scans"), export(spark)).warehouse
    plan = plan_text(check_constraints(warehouse_rules(wh, wh.read("fact_sales"))), "simple")
    assert plan.count(wh.stored("fact_sales").split(".")[-1]) == 1


def test_mean_prices_round_the_exact_quotient(spark):
    from starcube.operators.olap import mean_of

    prices = spark.range(160).selectExpr("cast(if(id = 0, 0.93, 0.90) as decimal(10,2)) as price")
    assert prices.agg(mean_of("price", "mean")).first()["mean"] == Decimal("0.900188")


def test_streams_and_batch_loads_share_a_warehouse(spark):
    wh = load_warehouse(create_warehouse(spark, "wh_shared"), export(spark)).warehouse
    one = export(spark).limit(1)
    for stream in ("first", "second", "second"):  # the last is a replay
        load_batch(wh, one, 0, stream)
    assert spark.sql("SELECT count(*), count(DISTINCT sale_id) FROM wh_shared.fact_sales").first()[:] == (7, 7)


def test_stored_marks_number_all_rows(spark, scratch):
    from starcube.operators.keys import mark_rows, number_rows

    path = f"{scratch}/marked"
    mark_rows(spark.range(0, 1600, 1, 7)).write.parquet(path)
    spark.conf.set("spark.sql.files.minPartitionNum", "23")
    try:
        ids = [r["n"] for r in number_rows(spark.read.parquet(path), "n").collect()]
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert sorted(ids) == list(range(1, 1601))


def test_line_breaks_survive_the_csv_export(spark, scratch):
    d = dt.datetime(2017, 1, 10)
    names = ["two\nlines", "50%0A", "cr\rlf\r\n", 'a "quoted", name']
    rows = clean_scans(spark.createDataFrame([scan("2017-01-08", n, "c", "organic", "1", "1", d) for n in names], RAW_TEXT_SCHEMA))
    write_staged_csv(rows, f"{scratch}/csv-breaks")
    assert sorted(r["region"] for r in read_staged_csv(spark, f"{scratch}/csv-breaks").collect()) == sorted(names)


def test_running_total_keeps_rows_without_a_key(spark):
    from starcube.operators.olap import running_total

    rows = spark.createDataFrame([(None, 1, 5), (None, 2, 6), ("a", 1, 7)], "k string, o int, v int")
    got = running_total(rows, "v", ["k"], "o", "total", "bigint").collect()
    assert sorted(r["total"] for r in got) == [5, 7, 11]


def delivery(spark, file, day, *lines):
    """Made-up lines (number, region) of one file, as landed on a day."""
    d = dt.datetime(2017, 2, day)
    rows = [(*scan("2017-01-08", region, "c", "organic", "1", "5", d)[:-2], file, d, line) for line, region in lines]
    return spark.createDataFrame(rows, StructType([*RAW_TEXT_SCHEMA.fields, StructField("line_id", LongType())]))


def files_warehouse(spark, name):
    from starcube.plans.loading import save_dictionary

    wh = create_warehouse(spark, name)
    save_dictionary(wh, spark.createDataFrame([("organic", 1)], "type string, type_encoded int"))
    return wh


def test_merged_regions_leave_no_fact_without_a_member(spark, scratch):
    from starcube.plans.merging import merge_regions

    days = {"port alden": 2, "Port Alden": 1, "Port Alden ": 3, "Elsewhere": 1}
    rows = [scan("2017-01-08", name, "c", "organic", "1", "5", dt.datetime(2017, 1, day)) for name, day in days.items()]
    raw_rows = spark.createDataFrame(rows, RAW_TEXT_SCHEMA)
    result = load_warehouse(create_warehouse(spark, "wh_merged"), raw_rows)
    wh = result.warehouse
    survivors = {r["region"]: (r["survivor"], r["facts"]) for r in merge_regions(wh, result.staged).collect()}
    assert survivors == {name: ("Port Alden" if name == "port alden" else name, 1) for name in days}
    merged = lambda: sorted(r["region"] for r in wh.read("fact_sales").join(wh.read("dim_region"), "region_id").collect())
    assert merged() == ["Elsewhere", "Port Alden", "Port Alden", "Port Alden "]
    assert sorted(r["region"] for r in wh.read("dim_region").collect()) == ["Elsewhere", "Port Alden", "Port Alden "]
    stored = wh.stored("dim_region")
    merge_regions(wh, result.staged)
    assert wh.stored("dim_region") == stored
    load_warehouse(wh, raw_rows)
    assert merged() == sorted(days)


def test_rollups_follow_loads_and_equal_a_rebuild(spark):
    from starcube.plans.rollups import materialize_rollups, read_rollups, refresh_rollups

    wh, raw = create_warehouse(spark, "wh_rollups"), export(spark)
    materialize_rollups(wh)
    assert read_rollups(wh).count() == 0
    current = lambda: sorted(map(str, read_rollups(wh).collect()))

    def check():
        held = current()
        assert held == sorted(map(str, materialize_rollups(wh).collect()))
        return held

    load_warehouse(wh, raw, replace=False, source="a")
    first = check()
    load_warehouse(wh, raw.where("region = 'Port Alden'"), replace=False, source="b")
    assert check() != first
    # The source's new delivery has no facts in 2018, and one group less in 2017.
    load_warehouse(wh, raw.where("region = 'Port Alden'"), replace=False, source="a")
    held = check()
    refresh_rollups(wh, [1, 2])
    assert current() == held
    load_warehouse(wh, raw.where("false"), replace=False, source="b")
    load_warehouse(wh, raw, replace=False, source="a")
    assert check() == first
