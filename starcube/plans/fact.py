"""Fact rows: fixed-point measures and resolved dimension ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.functions import strict_cast
from starcube.operators.keys import lookup_key, split_resolved
from starcube.plans.dimensions import BAGS, CITY, DATE, DIMENSIONS, PRODUCT, REGION, TYPE, Dimension, with_type_code
from starcube.sources.staged_csv import STAGED_COLUMNS

ID_COLUMNS: tuple[str, ...] = tuple(d.id_col for d in DIMENSIONS)
MONEY = "decimal(10,2)"
#: Small dimensions first: their keys need not travel with the rows when those are shuffled for the triples.
LOOKUP_ORDER: tuple[Dimension, ...] = (DATE, TYPE, REGION, CITY, PRODUCT, BAGS)


def price_decimal(df: DataFrame) -> Column:
    """The price as decimal(10,2), rounded half away from zero.

    Rounded from the price's original text when the rows carry it
    (``average_price_text``), so that 1.005 gives 1.01 whatever its binary
    double is; otherwise from the double. A value over 99999999.99 fails.
    """
    source = F.col("average_price_text") if "average_price_text" in df.columns else F.col("average_price")
    return strict_cast(source, MONEY, "average_price")


def coerce_measures(staged: DataFrame) -> DataFrame:
    """Staged rows with ``average_price`` and ``total_volume`` as decimal(10,2); overflow fails."""
    return staged.withColumns(
        {
            "average_price": price_decimal(staged),
            "total_volume": strict_cast(F.col("total_volume"), MONEY, "total_volume"),
        }
    )


def resolve_ids(staged: DataFrame, dims: dict[str, DataFrame], specs: tuple[Dimension, ...] = LOOKUP_ORDER) -> DataFrame:
    """Staged rows plus the id of each dimension member equal to the row's key (null when absent).

    Six left equi-joins. Small dimensions (date, type, region, city) are
    broadcast by the planner from their measured size; the product and bag
    triples are joined by sort-merge, with adaptive execution splitting a hot
    triple (such as all-zero bags) across tasks.
    """
    out = with_type_code(staged)
    for d in specs:
        out = lookup_key(out, d.as_lookup(dims[d.name]), list(d.staged), d.id_col)
    return out


def resolve_loaded(staged: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """What facts are made of, for staged rows whose members ``dims`` holds: date, measures and the six ids.

    Such a row lacks an id only if a part of that key is null. These rows carry
    all their staged columns in ``unresolved``; the others leave theirs behind,
    as the joins shuffle and sort every row.
    """
    price = "average_price_text" if "average_price_text" in staged.columns else "average_price"
    incomplete = reduce(Column.__or__, (F.col(c).isNull() for d in DIMENSIONS for c in d.staged))
    marked = with_type_code(staged).withColumn("unresolved", F.when(incomplete, F.struct(*STAGED_COLUMNS)))
    return resolve_ids(marked, dims).select("date", price, "total_volume", *ID_COLUMNS, "unresolved")


def split_facts(resolved: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with all six ids, rejected rows with their staged columns)."""
    return split_resolved(resolved, ID_COLUMNS)


def fact_columns(resolved: DataFrame, load_id: int, delivery_id: Column | None = None) -> DataFrame:
    """Fact columns of numbered, resolved rows: ids, decimal measures, calendar year of the date, load id, and delivery if any."""
    measured = coerce_measures(resolved)
    return measured.select(
        "sale_id",
        *ID_COLUMNS,
        "average_price",
        "total_volume",
        F.lit(delivery_id).cast("bigint").alias("delivery_id"),
        F.lit(load_id).cast("bigint").alias("load_id"),
        F.year("date").alias("year"),
    )
