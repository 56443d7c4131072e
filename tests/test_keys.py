"""Surrogate keys, new members, lookups and the resolved/rejected split."""

from __future__ import annotations

from pyspark.sql import functions as F

from starcube.operators.keys import (
    assign_keys,
    index_rows,
    insert_absent,
    lookup_key,
    new_members,
    split_resolved,
)


def test_ids_are_dense_in_key_order_whatever_the_partitioning(spark):
    members = spark.range(500).select((F.col("id") * 37 % 500).alias("k"))
    for parts in (1, 7, 32):
        out = assign_keys(members.repartition(parts), ["k"], "k_id", start=10).collect()
        assert sorted((r["k"], r["k_id"]) for r in out) == [(k, k + 10) for k in range(500)]


def test_index_rows_numbers_every_row_once(spark):
    df = spark.range(1000).repartition(9)
    ids = [r["n"] for r in index_rows(df, "n", start=1).collect()]
    assert sorted(ids) == list(range(1, 1001))


def test_insert_absent_keeps_existing_ids_and_is_idempotent(spark):
    existing = spark.createDataFrame([(3, "b"), (9, "d")], "id bigint, name string")
    incoming = spark.createDataFrame([("a",), ("b",), ("b",), ("c",), (" b",), ("B",)], "name string")
    added = insert_absent(incoming, existing, ["name"], "id").collect()
    assert sorted((r["name"], r["id"]) for r in added) == [(" b", 10), ("B", 11), ("a", 12), ("c", 13)]
    full = existing.unionByName(spark.createDataFrame(added, "id bigint, name string"))
    assert insert_absent(incoming, full, ["name"], "id").count() == 0


def test_multi_column_members(spark):
    incoming = spark.createDataFrame([(1, 2, 3), (1, 2, 3), (0, 0, 0), (1, 2, 4)], "a bigint, b bigint, c bigint")
    existing = spark.createDataFrame([(1, 0, 0, 0)], "id bigint, a bigint, b bigint, c bigint")
    got = sorted(tuple(r) for r in new_members(incoming, existing, ["a", "b", "c"]).collect())
    assert got == [(1, 2, 3), (1, 2, 4)]


def test_lookup_is_null_when_absent_and_keeps_rows(spark):
    facts = spark.createDataFrame([("x",), ("y",), ("x",), (None,)], "k string")
    dim = spark.createDataFrame([(1, "x")], "k_id bigint, k string")
    got = sorted((r["k"] or "", r["k_id"] or 0) for r in lookup_key(facts, dim, ["k"], "k_id").collect())
    assert got == [("", 0), ("x", 1), ("x", 1), ("y", 0)]


def test_split_resolved_partitions_rows(spark):
    df = spark.createDataFrame([(1, 2), (None, 2), (1, None)], "a bigint, b bigint")
    kept, rejected = split_resolved(df, ["a", "b"])
    assert kept.count() == 1 and rejected.count() == 2
