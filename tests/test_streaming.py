"""Streaming load and aggregates over made-up delivery files, stopped and resumed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import multiset
from starcube.operators.cleaning import fit_label_dictionary
from starcube.plans.cube import staged_cube
from starcube.plans.loading import facts_with_members, load_warehouse
from starcube.plans.reports import cumulative_volume, volume_by_quarter
from starcube.plans.staging import clean_scans
from starcube.sources.warehouse import create_warehouse
from starcube.streaming.aggregates import quarter_volume, quarter_volume_stream, running_volume, running_volume_stream
from starcube.streaming.deliveries import read_deliveries
from starcube.streaming.load import load_stream
from test_loading import export


def deliveries(spark):
    """The made-up export split into three delivery files, plus a late restatement."""
    raw = export(spark)
    late = raw.where(F.col("region") == "Port Alden").withColumn("delivered_at", F.lit(dt.datetime(2019, 5, 1)))
    return [raw.where(F.col("delivered_at") < F.lit("2017-06-01").cast("timestamp")),
            raw.where(F.col("delivered_at") >= F.lit("2017-06-01").cast("timestamp")), late]


def run_in_two_goes(spark, landing, start):
    parts = deliveries(spark)
    for batch in parts[:1], parts[1:]:
        for df in batch:
            df.coalesce(1).write.mode("append").parquet(landing)
        q = start(read_deliveries(spark, landing))
        q.awaitTermination()
        assert q.exception() is None
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def codes(spark):
    return spark.createDataFrame([("conventional", 0), ("organic", 1)], "type string, type_encoded int")


def test_stream_load_equals_batch_load(spark, scratch):
    wh, cp = create_warehouse(spark, "wh_stream"), f"{scratch}/stream-wh-cp"
    everything = run_in_two_goes(spark, f"{scratch}/landing-load", lambda s: load_stream(s, wh, cp, codes(spark)))
    streamed = facts_with_members(wh).drop("load_id")
    batch = facts_with_members(load_warehouse(create_warehouse(spark, "wh_batch"), everything).warehouse).drop("load_id")
    assert multiset(streamed.collect()) == multiset(batch.collect())
    regions = wh.read("dim_region")
    assert regions.count() == regions.select("region").distinct().count()


def test_stream_running_volume_equals_batch(spark, scratch):
    wh, cp = create_warehouse(spark, "wh_running"), f"{scratch}/rv-cp"
    everything = run_in_two_goes(spark, f"{scratch}/landing-rv", lambda s: running_volume_stream(s, codes(spark), wh, cp))
    want = cumulative_volume(staged_cube(clean_scans(everything), ("region", "date", "total_volume")))
    assert multiset(running_volume(wh).collect()) == multiset(want.collect())


def test_stream_quarters_equal_batch(spark, scratch):
    wh, cp = create_warehouse(spark, "wh_quarter"), f"{scratch}/qv-cp"
    everything = run_in_two_goes(spark, f"{scratch}/landing-qv", lambda s: quarter_volume_stream(s, codes(spark), wh, cp))
    want = volume_by_quarter(staged_cube(clean_scans(everything), ("year", "quarter", "total_volume")))
    assert multiset(quarter_volume(wh).collect()) == multiset(want.collect())


def test_fitted_codes_match_saved_codes(spark):
    assert {tuple(r) for r in fit_label_dictionary(export(spark), "type", "type_encoded").collect()} == {
        tuple(r) for r in codes(spark).collect()
    }


def test_many_small_files_make_one_micro_batch(spark, scratch):
    landing, sizes = f"{scratch}/landing-parts", []
    export(spark).repartition(4).write.parquet(landing)
    for limit in 512 << 20, 1:
        rows = read_deliveries(spark, landing, bytes_per_trigger=limit)
        query = rows.writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count())).option("checkpointLocation", f"{scratch}/parts-{limit}").trigger(availableNow=True).start()
        query.awaitTermination()
        assert query.exception() is None
    total = export(spark).count()
    assert sizes[0] == total and sum(sizes[1:]) == total and len(sizes) > 2
