"""Loading the scan warehouse.

``load_warehouse`` is the entry point: raw export in, seven tables out.

1. clean the export into staged rows with the saved type dictionary (fitted
   and saved on the first load) and write them once;
2. insert the absent members of the six dimensions (their jobs run
   concurrently);
3. resolve each staged row's six ids, write the result once, split kept and
   rejected rows, number the facts;
4. run the data-quality rules over the dimensions and the new facts;
5. publish the facts: by default they replace the fact table; on request they
   are added as a load of their own.

Re-running, or restarting after a stop at any point, is safe: dimensions only
gain absent members (so ids never change), the dictionary only gains unseen
labels, and facts appear only once they are all written. A source that is
loaded again takes the place of its earlier facts, so none is counted twice.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.functions import is_missing, null_if_missing
from starcube.operators.cleaning import extend_label_dictionary
from starcube.operators.keys import mark_rows, next_id, number_rows, stable
from starcube.operators.quality import TableRules, check_constraints
from starcube.plans.cube import warehouse_cube
from starcube.plans.dimensions import DIMENSIONS, load_dimensions, read_dimensions
from starcube.plans.fact import ID_COLUMNS, fact_columns, resolve_loaded, split_facts
from starcube.plans.rollups import materialize_rollups, refresh_rollups
from starcube.plans.staging import EXCLUDED_YEAR, clean_labelled, encode_type, fit_type_dictionary
from starcube.sources.scans import RAW_COLUMNS
from starcube.sources.warehouse import PARTITIONS, Warehouse

#: A load numbers its facts from its own multiple of this, so no load has to look at another's facts.
SALES_PER_LOAD = 1 << 40


@dataclass
class LoadResult:
    """What one load did. ``staged`` and ``rejected`` read the rows it has written."""

    warehouse: Warehouse
    load_id: int
    staged: DataFrame
    rejected: DataFrame
    checks: DataFrame
    members_added: dict[str, int]


def save_dictionary(wh: Warehouse, dictionary: DataFrame) -> DataFrame:
    """Add the labels that the saved dictionary lacks; returns the dictionary in use.

    Codes once saved never change.
    """
    added = stable(dictionary.join(wh.read("type_dictionary").select("type"), "type", "left_anti"))
    if added.take(1):
        wh.append("type_dictionary", added)
    return wh.read("type_dictionary")


def warehouse_rules(wh: Warehouse, fact: DataFrame) -> list[TableRules]:
    """The data-quality rules of the seven tables, ``fact`` standing for fact_sales."""
    dims = read_dimensions(wh)
    rules = [
        TableRules(d.table, dims[d.name], d.id_col, d.members, True, dict(d.max_lengths)) for d in DIMENSIONS
    ]
    fks = {f"fk_{d.name}": (d.id_col, dims[d.name], d.id_col) for d in DIMENSIONS}
    rules.append(TableRules("fact_sales", fact, "sale_id", (), False, {}, fks))
    return rules


def load_key(wh: Warehouse, source: str) -> int:
    """The number of the load from ``source``: the one it had before, or a new one."""
    loads = wh.read("loads")
    known = loads.where(F.col("source") == source).agg(F.min("load_id")).first()[0]
    if known is not None:
        return known
    new = next_id(loads, "load_id")
    wh.append("loads", wh.spark.createDataFrame([(new, source)], "load_id bigint, source string"))
    return new


def load_staged(wh: Warehouse, staged: DataFrame, replace: bool = True, source: str | None = None, parallel: bool = True) -> LoadResult:
    """Load staged rows (already written once) into the dimensions and the fact.

    ``source`` names what the rows came from. An added load takes the place of
    an earlier one from the same source; without a name it is always a new one.
    """
    added = load_dimensions(wh, staged, parallel=parallel)
    load_id = load_key(wh, source or ("whole export" if replace else f"unnamed {uuid.uuid4().hex}"))

    # The checks, the fact table and the rejects all read this one copy. Each
    # row's place is stored with it, so its sale id can't change.
    resolved_path = wh.new_folder("resolved")
    mark_rows(resolve_loaded(staged, read_dimensions(wh))).write.parquet(resolved_path)
    resolved = number_rows(wh.spark.read.parquet(resolved_path), "sale_id", (load_id - 1) * SALES_PER_LOAD + 1)
    kept, rejected = split_facts(resolved)
    facts = fact_columns(kept, load_id)

    checks = wh.spark.createDataFrame(check_constraints(warehouse_rules(wh, facts)).collect(), "table_name string, rule string, violations bigint")
    if replace:
        wh.replace("fact_sales", facts, PARTITIONS["fact_sales"])
        if wh.exists("sales_rollups"):
            materialize_rollups(wh)
    else:
        wh.put("fact_sales", facts, [load_id])
        refresh_rollups(wh, [load_id])
    return LoadResult(wh, load_id, staged, rejected.select("unresolved.*", *ID_COLUMNS), checks, added)


def stage_into(wh: Warehouse, raw_text: DataFrame, year: int = EXCLUDED_YEAR) -> DataFrame:
    """Clean the raw export and write the rows once; returns them encoded with the saved dictionary.

    The export is read in a single pass: rows are written with their type
    label, and the dictionary is fitted (or extended) from the written
    copy's label column alone, then applied on read as a literal lookup.
    """
    path = wh.new_folder("staged")
    clean_labelled(raw_text, year, keep_price_text=True).write.parquet(path)
    written = wh.spark.read.parquet(path)
    saved = wh.read("type_dictionary")
    if saved.take(1):
        dictionary = extend_label_dictionary(saved, written, "type", "type_encoded")
    else:
        dictionary = fit_type_dictionary(written)
    return encode_type(written, save_dictionary(wh, dictionary), keep_price_text=True)


def load_warehouse(wh: Warehouse, raw_text: DataFrame, replace: bool = True, source: str | None = None, parallel: bool = True) -> LoadResult:
    """Clean ``raw_text`` (the export as read, all text) and load it into the warehouse.

    ``replace=True`` (the default) replaces the fact table; ``replace=False``
    adds the facts as the load of ``source``.
    """
    return load_staged(wh, stage_into(wh, raw_text), replace, source, parallel)


def seed_dimension(wh: Warehouse, table: str, members: DataFrame, key: list[str]) -> None:
    """Add earlier members (with their own ids) to a dimension, skipping keys it already has."""
    fresh = stable(members.join(wh.read(table).select(*key), key, "left_anti"))
    if fresh.take(1):
        wh.append(table, fresh)


def facts_with_members(wh: Warehouse) -> DataFrame:
    """Each fact joined back to its members: date, region, city, type, price, volume, year, load_id."""
    return warehouse_cube(wh, ("date", "region", "city", "type", "average_price", "total_volume", "year", "load_id"))


def load_reconciliation(raw_text: DataFrame, result: LoadResult, year: int = EXCLUDED_YEAR) -> DataFrame:
    """One row balancing the load: raw = excluded + incomplete + staged, staged = facts + rejected.

    The raw counts come from one aggregate over the export's text, with the
    same exclusion and completeness tests staging applies; the staged and
    fact figures from the rows this load wrote.
    """
    excluded = null_if_missing("year").try_cast("int").eqNullSafe(F.lit(year))
    any_missing = F.lit(False)
    for c in RAW_COLUMNS:
        any_missing = any_missing | (is_missing(c) if c != "delivered_at" else F.col(c).isNull())
    raw_counts = raw_text.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(excluded).alias("excluded_rows"),
        F.count_if(~excluded & any_missing).alias("incomplete_rows"),
    )
    staged_counts = result.staged.agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.coalesce(F.sum("total_volume"), F.lit(0)).cast("bigint").alias("staged_volume"),
    )
    fact = result.warehouse.read("fact_sales").where(F.col("load_id") == result.load_id)
    fact_counts = fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.coalesce(F.sum("total_volume"), F.lit(0)).cast("decimal(20,2)").alias("fact_volume"),
    )
    rejected_counts = result.rejected.agg(F.count(F.lit(1)).alias("rejected_rows"))
    # Four single-row aggregates side by side: joined on a constant key, one row each.
    one = F.lit(1)
    row = (
        raw_counts.withColumn("_k", one)
        .join(staged_counts.withColumn("_k", one), "_k")
        .join(fact_counts.withColumn("_k", one), "_k")
        .join(rejected_counts.withColumn("_k", one), "_k")
    )
    return row.select(
        F.col("raw_rows").cast("bigint"),
        F.col("excluded_rows").cast("bigint"),
        F.col("incomplete_rows").cast("bigint"),
        F.col("staged_rows").cast("bigint"),
        F.col("fact_rows").cast("bigint"),
        F.col("rejected_rows").cast("bigint"),
        "staged_volume",
        "fact_volume",
    )
