"""The six dimensions of the scan warehouse and their incremental load.

Each dimension holds one row per distinct natural key of the staged rows,
compared exactly (case, spaces and Unicode form count), with a surrogate id.
Loading inserts only absent members, numbered after the current largest id in
natural-key order; existing members and ids never change, so re-running a load
adds nothing.

``product`` and ``bags`` hold volume triples, so they can be nearly as large
as the fact: nothing here assumes a dimension is small.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.operators.keys import insert_absent
from starcube.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Dimension:
    """A dimension: its table, id column, and natural key as staged and as stored."""

    name: str
    table: str
    id_col: str
    staged: tuple[str, ...]
    members: tuple[str, ...]
    max_lengths: dict[str, int] = field(default_factory=dict)

    def keys_of(self, staged: DataFrame) -> DataFrame:
        """The natural key of every staged row, named as in the dimension table."""
        return staged.select(*[F.col(s).alias(m) for s, m in zip(self.staged, self.members)])

    def as_lookup(self, dim: DataFrame) -> DataFrame:
        """The dimension with its key columns renamed to the staged names, for joining staged rows."""
        return dim.select(F.col(self.id_col), *[F.col(m).alias(s) for s, m in zip(self.staged, self.members)])


DATE = Dimension("date", "dim_date", "date_id", ("date",), ("date",))
PRODUCT = Dimension(
    "product",
    "dim_product",
    "product_id",
    ("plu_4046", "plu_4225", "plu_4770"),
    ("plu_code_4046", "plu_code_4225", "plu_code_4770"),
)
TYPE = Dimension("type", "dim_type", "type_id", ("type_code",), ("type",), {"type": 20})
REGION = Dimension("region", "dim_region", "region_id", ("region",), ("region",), {"region": 50})
BAGS = Dimension(
    "bags",
    "dim_bags",
    "bags_id",
    ("small_bags", "large_bags", "xlarge_bags"),
    ("small_bags", "large_bags", "xlarge_bags"),
)
CITY = Dimension("city", "dim_city", "city_id", ("city",), ("city_name",))

DIMENSIONS: tuple[Dimension, ...] = (DATE, PRODUCT, TYPE, REGION, BAGS, CITY)
BY_NAME: dict[str, Dimension] = {d.name: d for d in DIMENSIONS}


def with_type_code(staged: DataFrame) -> DataFrame:
    """Add ``type_code``: the type code as stored in ``dim_type`` ('0', '1')."""
    return staged.withColumn("type_code", F.col("type_encoded").cast("string"))


def members_to_add(staged: DataFrame, existing: DataFrame, dim: Dimension) -> DataFrame:
    """Rows to append to ``dim``: its absent members with new ids (checkpointed)."""
    return insert_absent(dim.keys_of(with_type_code(staged)), existing, dim.members, dim.id_col)


def load_dimension(wh: Warehouse, staged: DataFrame, dim: Dimension) -> int:
    """Insert the absent members of ``dim`` into its table; returns how many were added."""
    added = members_to_add(staged, wh.read(dim.table), dim)
    n = added.count()
    if n:
        wh.append(dim.table, added)
    return n


def load_dimensions(
    wh: Warehouse, staged: DataFrame, dims: tuple[Dimension, ...] = DIMENSIONS, parallel: bool = True
) -> dict[str, int]:
    """Load every dimension; returns members added per dimension.

    The dimensions are independent, so their jobs are submitted from
    separate threads and share the cluster instead of running one after
    another.
    """
    if not parallel:
        return {d.name: load_dimension(wh, staged, d) for d in dims}
    with ThreadPoolExecutor(max_workers=len(dims)) as pool:
        futures = {d.name: pool.submit(load_dimension, wh, staged, d) for d in dims}
        return {name: f.result() for name, f in futures.items()}


def read_dimensions(wh: Warehouse, dims: tuple[Dimension, ...] = DIMENSIONS) -> dict[str, DataFrame]:
    return {d.name: wh.read(d.table) for d in dims}


def _unpivot_counts(row_df: DataFrame, names: list[str], value_type: str) -> DataFrame:
    pairs = ", ".join(f"'{n}', cast(`{n}` as {value_type})" for n in names)
    return row_df.selectExpr(f"stack({len(names)}, {pairs}) as (dimension, members)")


def dimension_member_counts(staged: DataFrame, dims: tuple[Dimension, ...] = DIMENSIONS) -> DataFrame:
    """(dimension, members): exact distinct natural keys per dimension.

    Each key set is counted on its own columns; one pass for all would copy every row six times.
    """
    keyed = with_type_code(staged)
    counts = [keyed.agg(F.lit(d.name).alias("dimension"), F.count_distinct(*d.staged).alias("members")) for d in dims]
    return reduce(DataFrame.union, counts)


def _sketch_input(dim: Dimension):
    """The value a dimension's key is counted by: the key itself, or a 64-bit hash of a date or triple."""
    if len(dim.staged) == 1 and dim.staged[0] != "date":
        return F.col(dim.staged[0])
    return F.xxhash64(*[F.col(c) for c in dim.staged])


def approx_dimension_sizes(
    staged: DataFrame, dims: tuple[Dimension, ...] = DIMENSIONS, lg_config_k: int = 14
) -> DataFrame:
    """(dimension, members): HyperLogLog estimates of the distinct keys, in one scan.

    Each dimension is one Apache DataSketches HLL sketch (``hll_sketch_agg``),
    a compact binary value merged across tasks, so the cost is one pass with
    no shuffle of keys. With ``lg_config_k`` 14 the relative standard error
    is about 0.8%, and small key sets (a few hundred values) are counted
    exactly. Dates and triples are counted by a 64-bit hash of the key.
    """
    keyed = with_type_code(staged)
    sketches = keyed.agg(
        *[F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(d), lg_config_k)).alias(d.name) for d in dims]
    )
    return _unpivot_counts(sketches, [d.name for d in dims], "double")
