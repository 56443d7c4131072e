"""Runnable jobs: one function per job, each taking a session and the folder of input tables.

The input folder holds one parquet table per name: ``weekly_scans`` (the raw
export) and, for incremental loads, ``known_regions``, ``known_dates`` and
``known_types`` (members of an earlier load).

Jobs that need the loaded warehouse load it once per session and input
folder, into a database of the catalog whose files lie under the session's checkpoint folder
(``spark.checkpoint.dir``, shared storage on a cluster), and then read it:
the OLAP reports run over the fact table and its dimensions, not over the
raw export.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.operators.cleaning import preview
from starcube.operators.keys import checkpoint_root, insert_absent, lookup_key, mark_rows, new_members, number_rows
from starcube.operators.intervals import overlapping
from starcube.plans import delivered_files, reports, trends
from starcube.plans.city_history import store_city_versions, with_city_version
from starcube.plans.cube import CUBE_COLUMNS, warehouse_cube
from starcube.plans.dimensions import (
    BY_NAME,
    DIMENSIONS,
    approx_dimension_sizes as approx_sizes,
    dimension_member_counts as member_counts,
)
from starcube.plans.fact import ID_COLUMNS, coerce_measures as coerce, fact_columns, resolve_ids, split_facts
from starcube.plans.known_at import volume_as_known
from starcube.plans.loading import (
    LoadResult,
    facts_with_members,
    load_reconciliation as reconcile,
    load_warehouse as load,
    save_dictionary,
    seed_dimension,
)
from starcube.plans.merging import merge_regions
from starcube.plans.rollups import materialize_rollups as store_rollups, read_rollups
from starcube.plans.staging import (
    clean_labelled,
    complete_rows,
    encode_type,
    exclude_year as exclude,
    fit_type_dictionary,
    truncate_volumes as truncate,
    week_dates,
)
from starcube.plans.summaries import median_prices, member_sketches, new_member_estimates, staged_members, store_price_sketches
from starcube.sources.report import Section, write_report
from starcube.sources.scans import read_scan_csv, read_scan_export, type_raw_scans
from starcube.sources.staged_csv import STAGED_COLUMNS, export_staged, read_export
from starcube.sources.warehouse import PARTITIONS, Warehouse, create_warehouse, name_tables

FACTS_BY_REGION_TYPE_YEAR = """
SELECT region, type, year(date) AS year, count(*) AS facts, CAST(sum(total_volume) AS DECIMAL(20, 2)) AS total_volume
FROM fact_sales
JOIN dim_date USING (date_id) JOIN dim_product USING (product_id) JOIN dim_type USING (type_id)
JOIN dim_region USING (region_id) JOIN dim_bags USING (bags_id) JOIN dim_city USING (city_id)
GROUP BY region, type, year(date)
"""
#: The input tables that hold the members of an earlier load.
KNOWN_TABLES = {
    "date": "known_dates", "product": "known_products", "type": "known_types",
    "region": "known_regions", "bags": "known_bags", "city": "known_cities",
}
BATCH_SPLIT = "2018-01-01 00:00:00"
#: Codes that loads in several batches agree on, whatever labels a batch holds.
TYPE_CODES = [("conventional", 0), ("organic", 1)]


def table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """An input table of ``input_dir``; the scan export is read with its all-text schema."""
    path = f"{input_dir.rstrip('/')}/{name}.parquet"
    if name == "weekly_scans":
        return read_scan_export(spark, path)
    return spark.read.parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the session's checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/starcube-{name}-{uuid.uuid4().hex}"


def new_warehouse(spark: SparkSession) -> Warehouse:
    """An empty warehouse in a database of its own."""
    return create_warehouse(spark, f"scans_{uuid.uuid4().hex[:12]}", scratch_path(spark, "warehouse"))


def type_codes(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(TYPE_CODES, "type string, type_encoded int")


def raw(spark: SparkSession, input_dir: str) -> DataFrame:
    return type_raw_scans(table(spark, input_dir, "weekly_scans"))


_staged: dict[tuple, DataFrame] = {}
_loads: dict[tuple, LoadResult] = {}
_landed: dict[tuple, Warehouse] = {}
_lock = threading.RLock()


def input_key(spark: SparkSession, export: DataFrame) -> tuple:
    """What identifies an input within a session: its files, so that newly landed ones count as a new input."""
    return spark.sparkContext.applicationId, *sorted(export.inputFiles())


def staged_with_price_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Staged rows, cleaned and written once per session and input, with the price's text beside them."""
    export = table(spark, input_dir, "weekly_scans")
    with _lock:
        key = input_key(spark, export)
        if key not in _staged:
            path = scratch_path(spark, "staged")
            clean_labelled(export, keep_price_text=True).write.parquet(path)
            rows = spark.read.parquet(path)
            _staged[key] = encode_type(rows, fit_type_dictionary(rows), keep_price_text=True)
        return _staged[key]


def staged(spark: SparkSession, input_dir: str) -> DataFrame:
    return staged_with_price_text(spark, input_dir).select(*STAGED_COLUMNS)


def loaded(spark: SparkSession, input_dir: str) -> LoadResult:
    """The warehouse loaded from ``input_dir``, once per session and input."""
    export = table(spark, input_dir, "weekly_scans")
    with _lock:
        key = input_key(spark, export)
        if key not in _loads:
            _loads[key] = load(new_warehouse(spark), export)
        return _loads[key]


def cube(spark: SparkSession, input_dir: str, columns=CUBE_COLUMNS) -> DataFrame:
    return warehouse_cube(loaded(spark, input_dir).warehouse, columns)


# Cleaning ---------------------------------------------------------------


def read_raw(spark: SparkSession, input_dir: str) -> DataFrame:
    """The export with typed fields: tokens null, numbers double, nothing dropped."""
    return raw(spark, input_dir)


def exclude_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Typed rows without those labelled 2015 in the year column."""
    return type_raw_scans(exclude(table(spark, input_dir, "weekly_scans")))


def drop_incomplete(spark: SparkSession, input_dir: str) -> DataFrame:
    """Non-excluded typed rows with no missing cell."""
    return complete_rows(table(spark, input_dir, "weekly_scans"))


def parse_week_date(spark: SparkSession, input_dir: str) -> DataFrame:
    """(week_date, date) per distinct present week-date text; a bad date fails."""
    return week_dates(raw(spark, input_dir))


def truncate_volumes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every typed row's volumes truncated toward zero."""
    out = truncate(raw(spark, input_dir))
    return out.select("week_date", "region", "total_volume", "plu_4046", "plu_4225", "plu_4770",
                      "total_bags", "small_bags", "large_bags", "xlarge_bags")


def label_encode_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """The fitted type dictionary (type, type_encoded), saved for later batches and read back."""
    return save_dictionary(new_warehouse(spark), fit_type_dictionary(complete_rows(table(spark, input_dir, "weekly_scans"))))


def clean_scans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Staged rows."""
    return staged(spark, input_dir)


def clean_csv_export(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Staged rows from a folder of headed CSV files, written as the table ``staged_scans`` and read back."""
    wh = new_warehouse(spark)
    wh.replace("staged_scans", clean_labelled(read_scan_csv(spark, csv_dir, every_column=True)))
    rows = wh.read("staged_scans")
    return encode_type(rows, fit_type_dictionary(rows))


def distinct_type_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct type codes of the staged rows."""
    return staged(spark, input_dir).select("type_encoded").distinct()


def preview_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """First five staged rows by delivery time, landing path, then the other columns."""
    s = staged(spark, input_dir)
    order = ["delivered_at", "source_file", *[c for c in STAGED_COLUMNS if c not in ("delivered_at", "source_file")]]
    return preview(s, 5, order)


def export_staged_csv(spark: SparkSession, input_dir: str) -> DataFrame:
    """Staged rows written as a headed CSV folder and read back with the staged schema."""
    wh = new_warehouse(spark)
    export_staged(wh, staged(spark, input_dir))
    return read_export(wh)


def coerce_measures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each staged row's price and volume as decimal(10,2)."""
    return coerce(staged_with_price_text(spark, input_dir)).select("date", "region", "average_price", "total_volume")


# Dimensions ---------------------------------------------------------------


def dimension_member_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    return member_counts(staged(spark, input_dir))


def approx_dimension_sizes(spark: SparkSession, input_dir: str) -> DataFrame:
    return approx_sizes(staged(spark, input_dir))


def _dimension(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return loaded(spark, input_dir).warehouse.read(BY_NAME[name].table)


def build_date_dim(spark: SparkSession, input_dir: str) -> DataFrame:
    return _dimension(spark, input_dir, "date")


def build_product_dim(spark: SparkSession, input_dir: str) -> DataFrame:
    return _dimension(spark, input_dir, "product")


def build_type_dim(spark: SparkSession, input_dir: str) -> DataFrame:
    return _dimension(spark, input_dir, "type")


def build_region_dim(spark: SparkSession, input_dir: str) -> DataFrame:
    return _dimension(spark, input_dir, "region")


def build_bags_dim(spark: SparkSession, input_dir: str) -> DataFrame:
    return _dimension(spark, input_dir, "bags")


def build_city_dim(spark: SparkSession, input_dir: str) -> DataFrame:
    return _dimension(spark, input_dir, "city")


def new_region_members(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct staged region names absent from known_regions."""
    return new_members(staged(spark, input_dir).select("region"), table(spark, input_dir, "known_regions"), ["region"])


def new_product_members(spark: SparkSession, input_dir: str) -> DataFrame:
    """Product triples delivered from 2018 on that no earlier delivery held."""
    s = staged(spark, input_dir)
    split = F.lit(BATCH_SPLIT).cast("timestamp")
    product = BY_NAME["product"]
    keys = [F.col(c).alias(m) for c, m in zip(("plu_4046", "plu_4225", "plu_4770"), product.members)]
    first = s.groupBy(*keys).agg(F.min("delivered_at").alias("first"))
    return first.where(F.col("first") >= split).select(*product.members)


def lookup_region_id(spark: SparkSession, input_dir: str) -> DataFrame:
    """(region, region_id) per distinct staged region; null when unknown."""
    names = staged(spark, input_dir).select("region").distinct()
    return lookup_key(names, table(spark, input_dir, "known_regions"), ["region"], "region_id")


def lookup_date_id(spark: SparkSession, input_dir: str) -> DataFrame:
    """(date, date_id) per distinct staged date; null when unknown."""
    dates = staged(spark, input_dir).select("date").distinct()
    return lookup_key(dates, table(spark, input_dir, "known_dates"), ["date"], "date_id")


def resolve_against_known(spark: SparkSession, input_dir: str) -> DataFrame:
    """Staged rows with their known date, region and type ids and a kept/rejected status.

    Kept and rejected rows are written to folders of their own.
    """
    s = staged(spark, input_dir).withColumn("type", F.col("type_encoded").cast("string"))
    s = lookup_key(s, table(spark, input_dir, "known_dates"), ["date"], "date_id")
    s = lookup_key(s, table(spark, input_dir, "known_regions"), ["region"], "region_id")
    s = lookup_key(s, table(spark, input_dir, "known_types"), ["type"], "type_id")
    resolved = F.col("date_id").isNotNull() & F.col("region_id").isNotNull() & F.col("type_id").isNotNull()
    out = s.select(
        "date", "region", "type_encoded", "total_volume", "date_id", "region_id", "type_id",
        F.when(resolved, F.lit("kept")).otherwise(F.lit("rejected")).alias("status"),
    )
    path = scratch_path(spark, "resolved")
    out.write.partitionBy("status").parquet(path)
    return spark.read.schema(out.schema).parquet(path)


def _incremental_dimension(spark: SparkSession, input_dir: str, name: str, known: str) -> DataFrame:
    dim = BY_NAME[name]
    wh = new_warehouse(spark)
    seed_dimension(wh, dim.table, table(spark, input_dir, known), list(dim.members))
    added = insert_absent(dim.keys_of(staged(spark, input_dir)), wh.read(dim.table), dim.members, dim.id_col)
    wh.append(dim.table, added)
    return wh.read(dim.table)


def incremental_region_load(spark: SparkSession, input_dir: str) -> DataFrame:
    return _incremental_dimension(spark, input_dir, "region", "known_regions")


def incremental_date_load(spark: SparkSession, input_dir: str) -> DataFrame:
    return _incremental_dimension(spark, input_dir, "date", "known_dates")


# Loads ---------------------------------------------------------------


def load_fact(spark: SparkSession, input_dir: str) -> DataFrame:
    """The fact table of the load."""
    return loaded(spark, input_dir).warehouse.read("fact_sales").drop("delivery_id", "load_id")


def load_warehouse(spark: SparkSession, input_dir: str) -> DataFrame:
    """The loaded facts joined back to their members."""
    return facts_with_members(loaded(spark, input_dir).warehouse).drop("load_id")


def check_constraints(spark: SparkSession, input_dir: str) -> DataFrame:
    """The data-quality report the load ran before writing its facts."""
    return loaded(spark, input_dir).checks


def load_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    return reconcile(table(spark, input_dir, "weekly_scans"), loaded(spark, input_dir))


def build_cube(spark: SparkSession, input_dir: str) -> DataFrame:
    return cube(spark, input_dir)


def incremental_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load into a warehouse whose region, date and type dimensions hold the earlier members."""
    wh = new_warehouse(spark)
    for name, known in (("region", "known_regions"), ("date", "known_dates"), ("type", "known_types")):
        dim = BY_NAME[name]
        seed_dimension(wh, dim.table, table(spark, input_dir, known), list(dim.members))
    load(wh, table(spark, input_dir, "weekly_scans"))
    fact = wh.read("fact_sales")
    return (
        fact.join(wh.read("dim_region"), "region_id")
        .join(wh.read("dim_date"), "date_id")
        .join(wh.read("dim_type"), "type_id")
        .select("region", "region_id", "date", "date_id", "type", "type_id", "average_price", "total_volume")
    )


def load_in_two_batches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deliveries before 2018 loaded fresh, later ones appended; each fact with its batch."""
    export = table(spark, input_dir, "weekly_scans")
    split = F.lit(BATCH_SPLIT).cast("timestamp")
    wh = new_warehouse(spark)
    save_dictionary(wh, type_codes(spark))
    load(wh, export.where(F.col("delivered_at") < split))
    second = load(wh, export.where(F.col("delivered_at") >= split), replace=False)
    batch = F.when(F.col("load_id") == second.load_id, 2).otherwise(1).alias("batch")
    return facts_with_members(wh).select("date", "region", "city", "type", "average_price", "total_volume", batch)


def load_rejects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Staged rows that lack one of the six members of the earlier load, with the ids they do have.

    No member is added. Rows with all six ids are written as facts, the others
    as a table of rejects.
    """
    dims = {}
    for d in DIMENSIONS:
        known = table(spark, input_dir, KNOWN_TABLES[d.name])
        dims[d.name] = known.groupBy(*d.members).agg(F.min(d.id_col).alias(d.id_col))
    path = scratch_path(spark, "resolved")
    mark_rows(resolve_ids(staged_with_price_text(spark, input_dir), dims)).write.parquet(path)
    kept, rejected = split_facts(number_rows(spark.read.parquet(path), "sale_id"))
    new_warehouse(spark).replace("fact_sales", fact_columns(kept, load_id=1), PARTITIONS["fact_sales"])
    rejects = scratch_path(spark, "rejects")
    rejected.select(*STAGED_COLUMNS, *ID_COLUMNS).write.parquet(rejects)
    return spark.read.parquet(rejects)


def sql_after_reload(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the export twice into one warehouse, then sum its facts by region, type and year in plain SQL."""
    wh = new_warehouse(spark)
    for _ in range(2):
        load(wh, table(spark, input_dir, "weekly_scans"))
    name_tables(wh)
    return spark.sql(FACTS_BY_REGION_TYPE_YEAR)


def landed(spark: SparkSession, input_dir: str) -> Warehouse:
    """A warehouse of the landed delivery files, each delivery loaded in its turn, once per session and input.

    Its roll-ups exist from the start, and every delivery keeps them current.
    """
    lines = table(spark, input_dir, "landed_scans")
    with _lock:
        key = input_key(spark, lines)
        if key not in _landed:
            wh = new_warehouse(spark)
            save_dictionary(wh, type_codes(spark))
            store_rollups(wh)
            delivered_files.load_in_turn(wh, lines)
            _landed[key] = wh
        return _landed[key]


def load_resent_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Facts of the landed files' newest deliveries, each delivery loaded in its turn."""
    return delivered_files.facts_with_lines(landed(spark, input_dir))


def city_region_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """The periods in which each city belonged to a region, stored as a dimension with validity dates."""
    return store_city_versions(loaded(spark, input_dir).warehouse).drop("city_version_id")


def load_by_valid_region(spark: SparkSession, input_dir: str) -> DataFrame:
    """Facts of the landed files with the region that their city belonged to on their date.

    The facts are stored with the id of the city's version.
    """
    versions, wh = store_city_versions(loaded(spark, input_dir).warehouse), landed(spark, input_dir)
    facts = delivered_files.facts_with_lines(wh).select("line_id", "city", "date", "region", "total_volume")
    wh.replace("sales_by_city_version", with_city_version(facts, versions).drop("valid_region"))
    regions = versions.select("city_version_id", F.col("region").alias("valid_region"))
    stored = wh.read("sales_by_city_version").join(regions, "city_version_id", "left")
    return stored.select("line_id", "city", "date", "region", "valid_region", "total_volume")


def report_as_known(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each region's yearly volume as it was known at every month's end."""
    return volume_as_known(table(spark, input_dir, "landed_scans"))


def overlapping_deliveries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Files of one feed that landed at the same time, so that arrival order can't tell which is newer."""
    rows = table(spark, input_dir, "weekly_scans")
    files = rows.groupBy("source_file").agg(F.min("delivered_at").alias("start"), F.max("delivered_at").alias("end"))
    pairs = overlapping(files.withColumn("feed", F.substring_index("source_file", "/", 1)), "feed", "source_file", "start", "end")
    return pairs.withColumnsRenamed({"first": "first_file", "second": "second_file"})


def median_price_rollups(spark: SparkSession, input_dir: str) -> DataFrame:
    """The approximate median price at every level of time, region and type, from stored sketches."""
    wh = loaded(spark, input_dir).warehouse
    store_price_sketches(wh)
    return median_prices(wh)


def approx_new_members(spark: SparkSession, input_dir: str) -> DataFrame:
    """How many members a load brings to each dimension, and how many of them are known, from stored sketches."""
    known = {d.name: table(spark, input_dir, KNOWN_TABLES[d.name]).select(*d.members) for d in DIMENSIONS}
    wh = new_warehouse(spark)
    wh.replace("member_sketches", member_sketches(known))
    return new_member_estimates(member_sketches(staged_members(staged(spark, input_dir))), wh.read("member_sketches"))


def merge_region_members(spark: SparkSession, input_dir: str) -> DataFrame:
    """The surviving spelling of each region name, after a fresh warehouse was merged accordingly."""
    result = load(new_warehouse(spark), table(spark, input_dir, "weekly_scans"))
    return merge_regions(result.warehouse, result.staged)


# Reports ---------------------------------------------------------------


def volume_by_quarter(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.volume_by_quarter(cube(spark, input_dir, ("year", "quarter", "total_volume")))


def volume_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.volume_by_year(cube(spark, input_dir, ("year", "total_volume")))


def dice_region_year(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.dice_region_year(cube(spark, input_dir, ("region", "year", "total_volume")))


def dice_region_month(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.dice_region_month(cube(spark, input_dir, ("region", "month", "year", "total_volume")))


def quarters_of_year(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.quarters_of_year(cube(spark, input_dir, ("year", "quarter", "total_volume")))


def regions_of_year(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.regions_of_year(cube(spark, input_dir, ("region", "year", "total_volume")))


def months_of_region(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.months_of_region(cube(spark, input_dir, ("region", "month", "year", "total_volume")))


def volume_by_year_range(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.volume_by_year_range(cube(spark, input_dir, ("year", "total_volume")))


def regions_of_2016(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.regions_of_2016(cube(spark, input_dir, ("region", "year", "total_volume")))


def top_regions(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.top_regions(cube(spark, input_dir, ("region", "year", "total_volume")))


def cumulative_volume(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.cumulative_volume_of(loaded(spark, input_dir).warehouse)


def price_vs_adjacent_years(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.price_vs_adjacent_years(cube(spark, input_dir, ("region", "year", "average_price")))


def dice_city_year(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.dice_city_year(cube(spark, input_dir, ("city", "year", "total_volume")))


def dice_city_month(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.dice_city_month(cube(spark, input_dir, ("city", "month", "year", "total_volume")))


def cities_of_year(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.cities_of_year(cube(spark, input_dir, ("city", "year", "total_volume")))


def months_of_city(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.months_of_city(cube(spark, input_dir, ("city", "month", "year", "total_volume")))


def volume_by_region_year_quarter(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.volume_by_region_year_quarter(cube(spark, input_dir, ("region", "year", "quarter", "total_volume")))


def volume_by_year_month(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.volume_by_year_month(cube(spark, input_dir, ("year", "month", "total_volume")))


def volume_by_type_year(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.volume_by_type_year(cube(spark, input_dir, ("type", "year", "total_volume")))


def mean_price_by_region_year(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.mean_price_by_region_year(cube(spark, input_dir, ("region", "year", "average_price")))


def yearly_price_with_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.yearly_price_with_neighbours(cube(spark, input_dir, ("region", "year", "average_price")))


def region_spelling_collisions(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.region_spelling_collisions(staged(spark, input_dir).select("region"))


def dice_region_year_ci(spark: SparkSession, input_dir: str) -> DataFrame:
    wh = loaded(spark, input_dir).warehouse
    return reports.dice_region_year_ci(warehouse_cube(wh, ("region", "year", "total_volume")), wh.read("dim_region").select("region"))


# Report sink ---------------------------------------------------------------

REPORT_TITLES: tuple[str, ...] = (
    "Roll Down Results",
    "Drill Up Results",
    "Dice Results 1",
    "Dice Results 2",
    "Quarterly Sales Records",
    "Region Sales Records",
    "Specific Region Sales Records",
    "Yearly Sales Records",
    "OLAP Results",
    "Top Regions Records",
    "Windowing Records",
    "Window Records",
)


def olap_report_sections(spark: SparkSession, input_dir: str) -> list[Section]:
    """The twelve region reports as report sections, in report order."""
    from starcube.operators.olap import with_rank

    results = [
        (volume_by_quarter(spark, input_dir), ()),
        (volume_by_year(spark, input_dir), ()),
        (dice_region_year(spark, input_dir), ()),
        (dice_region_month(spark, input_dir), ()),
        (quarters_of_year(spark, input_dir), ()),
        (regions_of_year(spark, input_dir), ()),
        (months_of_region(spark, input_dir), ()),
        (volume_by_year_range(spark, input_dir), ()),
        (regions_of_2016(spark, input_dir), ()),
        (with_rank(top_regions(spark, input_dir), "total_volume", ["region"]), ("_rank",)),
        (cumulative_volume(spark, input_dir), ("region", "date")),
        (price_vs_adjacent_years(spark, input_dir), ()),
    ]
    return [Section(t, df, order) for t, (df, order) in zip(REPORT_TITLES, results)]


def write_olap_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the twelve reports as one titled text report; returns its lines."""
    return write_report(olap_report_sections(spark, input_dir), scratch_path(spark, "olap-report"))


ALL_DIMENSIONS = tuple(d.name for d in DIMENSIONS)


def region_hierarchy_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Volume and number of regions per region level and year; regions of no known level are 'unlisted'."""
    return reports.region_hierarchy_totals(staged(spark, input_dir), table(spark, input_dir, "region_levels"))


def volume_by_size(spark: SparkSession, input_dir: str) -> DataFrame:
    """Units sold per fruit and bag size, for each region and year."""
    return reports.volume_by_size(loaded(spark, input_dir).warehouse)


def materialize_rollups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sales per time level, region and type in all combinations, stored in the warehouse."""
    return store_rollups(loaded(spark, input_dir).warehouse)


def refresh_rollups(spark: SparkSession, input_dir: str) -> DataFrame:
    """The stored roll-ups after the landed deliveries were loaded in their turn, each of which kept them current."""
    return read_rollups(landed(spark, input_dir))


def forecast_volume(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each region's expected weekly volume for 2018, from the years before, beside what was sold."""
    return trends.forecast_volume(cube(spark, input_dir, ("region", "date", "total_volume")))


def price_elasticity(spark: SparkSession, input_dir: str) -> DataFrame:
    """How strongly volume responds to price, for each region and type."""
    return trends.price_elasticity(cube(spark, input_dir, ("region", "type", "average_price", "total_volume")))
