"""The query cube: facts with the levels the reports group and filter on.

``warehouse_cube`` reads the fact table and joins only the dimensions the
requested columns need (a report on years and quarters joins ``dim_date``
alone). ``year`` is the fact's partition column, so a year slice prunes whole
partition folders before any row is read. The dimensions joined here (date,
region, city, type) are small; the planner broadcasts them from their
measured size.

``staged_cube`` builds the same columns straight from staged rows, for
reporting on data that has not been loaded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.plans.dimensions import CITY, DATE, REGION, TYPE
from starcube.plans.fact import price_decimal
from starcube.sources.warehouse import Warehouse

CUBE_COLUMNS: tuple[str, ...] = (
    "region",
    "city",
    "date",
    "year",
    "quarter",
    "month",
    "type",
    "average_price",
    "total_volume",
)

_DATE_LEVELS = {"date", "quarter", "month"}


def warehouse_cube(wh: Warehouse, columns: Sequence[str] = CUBE_COLUMNS, facts: DataFrame | None = None) -> DataFrame:
    """``columns`` of all facts or the given ones (from ``CUBE_COLUMNS`` plus those of ``fact_sales``), one row per fact."""
    wanted = set(columns)
    cube = wh.read("fact_sales") if facts is None else facts
    if wanted & _DATE_LEVELS:
        cube = cube.join(wh.read(DATE.table), DATE.id_col)
    if "region" in wanted:
        cube = cube.join(wh.read(REGION.table), REGION.id_col)
    if "city" in wanted:
        cube = cube.join(wh.read(CITY.table).withColumnRenamed("city_name", "city"), CITY.id_col)
    if "type" in wanted:
        cube = cube.join(wh.read(TYPE.table), TYPE.id_col)
    derived = {"quarter": F.quarter("date"), "month": F.month("date")}
    return cube.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in columns])


def staged_cube(staged: DataFrame, columns: Sequence[str] = CUBE_COLUMNS) -> DataFrame:
    """The cube columns computed directly from staged rows (no warehouse)."""
    exprs = {
        "region": F.col("region"),
        "city": F.col("city"),
        "date": F.col("date"),
        "year": F.year("date"),
        "quarter": F.quarter("date"),
        "month": F.month("date"),
        "type": F.col("type_encoded").cast("string"),
        "average_price": price_decimal(staged),
        "total_volume": F.col("total_volume").cast("decimal(10,2)"),
    }
    return staged.select(*[exprs[c].alias(c) for c in columns])
