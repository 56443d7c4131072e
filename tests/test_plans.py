"""Plan shape of the reports over a loaded warehouse: pruning, pushdown, joins, no Python in the hot path."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from conftest import plan_text
from starcube import jobs

REPORTS = [
    "volume_by_quarter", "volume_by_year", "dice_region_year", "dice_region_month", "quarters_of_year",
    "regions_of_year", "months_of_region", "volume_by_year_range", "regions_of_2016", "top_regions",
    "cumulative_volume", "price_vs_adjacent_years", "dice_city_year", "cities_of_year",
]


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_has_no_python_and_no_cartesian(spark, small_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_year_slice_prunes_fact_partitions(spark, small_dir):
    plan = plan_text(jobs.regions_of_year(spark, small_dir))
    fact_scans = [line for line in plan.splitlines() if "PartitionFilters" in line and "year" in line]
    assert any("2018" in line for line in fact_scans)


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_text(jobs.volume_by_year(spark, small_dir))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert all("average_price" not in s and "product_id" not in s for s in schemas)


def test_only_needed_dimensions_are_joined(spark, small_dir):
    plan = plan_text(jobs.volume_by_year(spark, small_dir))
    assert "dim_date" not in plan and "dim_region" not in plan
    plan = plan_text(jobs.volume_by_quarter(spark, small_dir))
    assert "dim_date" in plan and "dim_region" not in plan and "dim_product" not in plan


def test_running_total_window_runs_on_per_day_sums(spark, small_dir):
    plan = plan_text(jobs.cumulative_volume(spark, small_dir))
    # The window's input is an aggregate per (region, date), not the raw fact rows.
    assert "Window" in plan and "HashAggregate" in plan


def test_id_lookups_are_equi_joins(spark, small_dir):
    from starcube.plans.dimensions import read_dimensions
    from starcube.plans.fact import resolve_ids

    wh = jobs.loaded(spark, small_dir).warehouse
    plan = plan_text(resolve_ids(jobs.staged(spark, small_dir), read_dimensions(wh)))
    assert plan.count("Join") >= 6
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_only_rows_without_a_key_carry_their_staged_columns(spark, small_dir):
    from starcube.plans.dimensions import read_dimensions
    from starcube.plans.fact import resolve_loaded

    wh, staged = jobs.loaded(spark, small_dir).warehouse, jobs.staged(spark, small_dir).limit(10)
    rows = staged.unionByName(staged.limit(1).withColumns({"region": F.lit(None).cast("string"), "source_file": F.lit("odd")}))
    resolved = resolve_loaded(rows, read_dimensions(wh))
    assert "source_file" not in resolved.columns
    got = resolved.select("region_id", "city_id", "unresolved.source_file").collect()
    assert sorted((r.region_id is None, r.city_id is None, r.source_file) for r in got if r.region_id is None or r.source_file) == [(True, False, "odd")]
    assert len(got) == 11
