"""Data-quality rules count planted violations."""

from __future__ import annotations

from starcube.operators.quality import TableRules, check_constraints


def test_planted_violations_are_counted(spark):
    dim = spark.createDataFrame(
        [(1, "a"), (2, "b"), (2, "c"), (3, "c"), (4, None), (5, "x" * 51)], "region_id bigint, region string"
    )
    fact = spark.createDataFrame([(1, 1), (2, 1), (3, 9), (4, None), (4, 2)], "sale_id bigint, region_id bigint")
    report = check_constraints([
        TableRules("dim_region", dim, "region_id", ("region",), True, {"region": 50}),
        TableRules("fact_sales", fact, "sale_id", (), False, {}, {"fk_region": ("region_id", dim, "region_id")}),
    ])
    got = {(r["table_name"], r["rule"]): r["violations"] for r in report.collect()}
    assert got == {
        ("dim_region", "pk_unique"): 1,
        ("dim_region", "nk_unique"): 1,
        ("dim_region", "not_null"): 1,
        ("dim_region", "length_50"): 1,
        ("fact_sales", "pk_unique"): 1,
        ("fact_sales", "fk_region"): 2,
    }


def test_length_counts_code_points(spark):
    dim = spark.createDataFrame([(1, "é" * 50), (2, "é" * 51)], "type_id bigint, type string")
    report = check_constraints([TableRules("dim_type", dim, "type_id", ("type",), True, {"type": 50})])
    got = {r["rule"]: r["violations"] for r in report.collect()}
    assert got["length_50"] == 1
