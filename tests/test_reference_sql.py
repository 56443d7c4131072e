"""Every job with reference SQL returns the same rows as that SQL, on the smallest tables and the odd rows."""

from __future__ import annotations

import os

import pytest

from conftest import multiset, normalised, sql_rows
from starcube import jobs
from starcube.plans import sql

JOBS_WITH_SQL = {
    "load_resent_files": (jobs.load_resent_files, sql.LOAD_RESENT_FILES_SQL),
    "merge_region_members": (jobs.merge_region_members, sql.MERGE_REGION_MEMBERS_SQL),
    "region_hierarchy_totals": (jobs.region_hierarchy_totals, sql.REGION_HIERARCHY_TOTALS_SQL),
    "materialize_rollups": (jobs.materialize_rollups, sql.MATERIALIZE_ROLLUPS_SQL),
    "refresh_rollups": (jobs.refresh_rollups, sql.REFRESH_ROLLUPS_SQL),
    "city_region_history": (jobs.city_region_history, sql.CITY_REGION_HISTORY_SQL),
    "load_by_valid_region": (jobs.load_by_valid_region, sql.LOAD_BY_VALID_REGION_SQL),
    "report_as_known": (jobs.report_as_known, sql.REPORT_AS_KNOWN_SQL),
    "overlapping_deliveries": (jobs.overlapping_deliveries, sql.OVERLAPPING_DELIVERIES_SQL),
    "price_elasticity": (jobs.price_elasticity, sql.PRICE_ELASTICITY_SQL),
    "volume_by_size": (jobs.volume_by_size, sql.VOLUME_BY_SIZE_SQL),
    "sql_after_reload": (jobs.sql_after_reload, sql.SQL_AFTER_RELOAD_SQL),
    "clean_scans": (jobs.clean_scans, sql.CLEAN_SCANS_SQL),
    "export_staged_csv": (jobs.export_staged_csv, sql.CLEAN_SCANS_SQL),
    "read_raw": (jobs.read_raw, sql.READ_RAW_SQL),
    "exclude_year": (jobs.exclude_year, sql.EXCLUDE_YEAR_SQL),
    "drop_incomplete": (jobs.drop_incomplete, sql.DROP_INCOMPLETE_SQL),
    "parse_week_date": (jobs.parse_week_date, sql.PARSE_WEEK_DATE_SQL),
    "truncate_volumes": (jobs.truncate_volumes, sql.TRUNCATE_VOLUMES_SQL),
    "label_encode_type": (jobs.label_encode_type, sql.LABEL_ENCODE_TYPE_SQL),
    "distinct_type_codes": (jobs.distinct_type_codes, sql.DISTINCT_TYPE_CODES_SQL),
    "preview_rows": (jobs.preview_rows, sql.PREVIEW_ROWS_SQL),
    "coerce_measures": (jobs.coerce_measures, sql.COERCE_MEASURES_SQL),
    "dimension_member_counts": (jobs.dimension_member_counts, sql.DIMENSION_MEMBER_COUNTS_SQL),
    "build_date_dim": (jobs.build_date_dim, sql.BUILD_DATE_DIM_SQL),
    "build_product_dim": (jobs.build_product_dim, sql.BUILD_PRODUCT_DIM_SQL),
    "build_type_dim": (jobs.build_type_dim, sql.BUILD_TYPE_DIM_SQL),
    "build_region_dim": (jobs.build_region_dim, sql.BUILD_REGION_DIM_SQL),
    "build_bags_dim": (jobs.build_bags_dim, sql.BUILD_BAGS_DIM_SQL),
    "build_city_dim": (jobs.build_city_dim, sql.BUILD_CITY_DIM_SQL),
    "new_region_members": (jobs.new_region_members, sql.NEW_REGION_MEMBERS_SQL),
    "new_product_members": (jobs.new_product_members, sql.NEW_PRODUCT_MEMBERS_SQL),
    "lookup_region_id": (jobs.lookup_region_id, sql.LOOKUP_REGION_ID_SQL),
    "lookup_date_id": (jobs.lookup_date_id, sql.LOOKUP_DATE_ID_SQL),
    "resolve_against_known": (jobs.resolve_against_known, sql.RESOLVE_AGAINST_KNOWN_SQL),
    "incremental_region_load": (jobs.incremental_region_load, sql.INCREMENTAL_REGION_LOAD_SQL),
    "incremental_date_load": (jobs.incremental_date_load, sql.INCREMENTAL_DATE_LOAD_SQL),
    "incremental_load": (jobs.incremental_load, sql.INCREMENTAL_LOAD_SQL),
    "load_warehouse": (jobs.load_warehouse, sql.LOAD_WAREHOUSE_SQL),
    "load_in_two_batches": (jobs.load_in_two_batches, sql.LOAD_IN_TWO_BATCHES_SQL),
    "check_constraints": (jobs.check_constraints, sql.CHECK_CONSTRAINTS_SQL),
    "load_reconciliation": (jobs.load_reconciliation, sql.LOAD_RECONCILIATION_SQL),
    "build_cube": (jobs.build_cube, sql.BUILD_CUBE_SQL),
    "volume_by_quarter": (jobs.volume_by_quarter, sql.VOLUME_BY_QUARTER_SQL),
    "volume_by_year": (jobs.volume_by_year, sql.VOLUME_BY_YEAR_SQL),
    "dice_region_year": (jobs.dice_region_year, sql.DICE_REGION_YEAR_SQL),
    "dice_region_month": (jobs.dice_region_month, sql.DICE_REGION_MONTH_SQL),
    "quarters_of_year": (jobs.quarters_of_year, sql.QUARTERS_OF_YEAR_SQL),
    "regions_of_year": (jobs.regions_of_year, sql.REGIONS_OF_YEAR_SQL),
    "months_of_region": (jobs.months_of_region, sql.MONTHS_OF_REGION_SQL),
    "volume_by_year_range": (jobs.volume_by_year_range, sql.VOLUME_BY_YEAR_RANGE_SQL),
    "regions_of_2016": (jobs.regions_of_2016, sql.REGIONS_OF_2016_SQL),
    "top_regions": (jobs.top_regions, sql.TOP_REGIONS_SQL),
    "cumulative_volume": (jobs.cumulative_volume, sql.CUMULATIVE_VOLUME_SQL),
    "price_vs_adjacent_years": (jobs.price_vs_adjacent_years, sql.PRICE_VS_ADJACENT_YEARS_SQL),
    "yearly_price_with_neighbours": (jobs.yearly_price_with_neighbours, sql.YEARLY_PRICE_WITH_NEIGHBOURS_SQL),
    "mean_price_by_region_year": (jobs.mean_price_by_region_year, sql.MEAN_PRICE_BY_REGION_YEAR_SQL),
    "dice_city_year": (jobs.dice_city_year, sql.DICE_CITY_YEAR_SQL),
    "dice_city_month": (jobs.dice_city_month, sql.DICE_CITY_MONTH_SQL),
    "cities_of_year": (jobs.cities_of_year, sql.CITIES_OF_YEAR_SQL),
    "months_of_city": (jobs.months_of_city, sql.MONTHS_OF_CITY_SQL),
    "volume_by_region_year_quarter": (jobs.volume_by_region_year_quarter, sql.VOLUME_BY_REGION_YEAR_QUARTER_SQL),
    "volume_by_year_month": (jobs.volume_by_year_month, sql.VOLUME_BY_YEAR_MONTH_SQL),
    "volume_by_type_year": (jobs.volume_by_type_year, sql.VOLUME_BY_TYPE_YEAR_SQL),
    "region_spelling_collisions": (jobs.region_spelling_collisions, sql.REGION_SPELLING_COLLISIONS_SQL),
    "dice_region_year_ci": (jobs.dice_region_year_ci, sql.DICE_REGION_YEAR_CI_SQL),
}

ORDERED = {"top_regions", "cumulative_volume", "preview_rows"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def input_dir(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(JOBS_WITH_SQL))
def test_job_matches_reference_sql(spark, input_dir, name):
    job, statement = JOBS_WITH_SQL[name]
    df = job(spark, input_dir)
    got = df.collect()
    cols, want = sql_rows(input_dir, statement)
    assert df.columns == cols
    assert multiset(got) == multiset(want)
    if name in ORDERED:
        assert [normalised(r) for r in got] == [normalised(r) for r in want]


def test_report_lists_sections_in_order(spark, small_dir):
    lines = jobs.write_olap_report(spark, small_dir).collect()
    titles = [r["line"] for r in lines if r["line"].startswith(" ==== ")]
    assert titles == [f" ==== {t} ==== " for t in jobs.REPORT_TITLES]
    assert [r["section_no"] for r in lines] == sorted(r["section_no"] for r in lines)
    windowing = [r["line"] for r in lines if r["section_no"] == 11 and not r["line"].startswith(" ==== ")]
    assert len(windowing) == jobs.cumulative_volume(spark, small_dir).count()
    top = [r["line"] for r in lines if r["section_no"] == 10 and not r["line"].startswith(" ==== ")]
    ranked = jobs.top_regions(spark, small_dir).collect()
    assert [line.split(",")[0].lstrip("(") for line in top] == [r["region"] for r in ranked]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_approx_sizes_within_five_percent(spark, data_root, folder):
    input_dir = f"{data_root}/{folder}"
    approx = {r["dimension"]: r["members"] for r in jobs.approx_dimension_sizes(spark, input_dir).collect()}
    exact = {r["dimension"]: r["members"] for r in jobs.dimension_member_counts(spark, input_dir).collect()}
    assert approx.keys() == exact.keys() == {"date", "product", "type", "region", "bags", "city"}
    for name, n in exact.items():
        if n < 20:
            assert approx[name] == n
        else:
            assert abs(approx[name] - n) <= 0.05 * n
