"""Surrogate keys, member detection and key lookups for dimensional loading.

Surrogate ids are dense ranks in natural-key order, computed in a distributed
way: the members are range-partitioned and sorted (``orderBy``), the sorted
result is checkpointed so that its partitions are fixed, each row takes its
position within its partition, and a small table of per-partition counts turns
that into a global position. No step holds more than one partition's rows in
one task, the ids do not depend on how many partitions were used, and the
counts table has one row per partition, so broadcasting it is bounded.

The checkpoint goes to the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster must be shared storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_PART = "__part"
_POS = "__pos"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set on the context if it is not yet.

    Taken from the context, else from ``spark.checkpoint.dir``. A session
    naming neither uses ``_checkpoints`` under its warehouse folder if it runs
    on one machine, and fails on a cluster, where that folder may be local.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if path:
        return path
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir()


def stable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the checkpoint folder and cut its lineage.

    The result has fixed partitions and row order, and survives the loss of
    the executors that computed it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def mark_rows(df: DataFrame) -> DataFrame:
    """Add each row's partition and position, to be written with it and numbered by ``number_rows``.

    The marks only hold for the run that computes them, so they must be stored
    with the rows and not be computed again.
    """
    # monotonically_increasing_id is (partition index << 33) + position in partition.
    place = F.monotonically_increasing_id()
    return df.select("*", F.shiftright(place, 33).alias(_PART), place.bitwiseAND((1 << 33) - 1).alias(_POS))


def number_rows(marked: DataFrame, out: str, start: int = 1) -> DataFrame:
    """Number stored rows of ``mark_rows`` ``start, start+1, ...`` in partition order, then row order."""
    counts = marked.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    number = F.lit(start).cast("bigint") + F.col("__offset") + F.col(_POS)
    return marked.join(F.broadcast(offsets), _PART).withColumn(out, number).drop(_PART, _POS, "__offset")


def index_rows(df: DataFrame, out: str, start: int = 1) -> DataFrame:
    """Number the rows of ``df``, which is checkpointed with its marks first."""
    return number_rows(stable(mark_rows(df)), out, start)


def assign_keys(members: DataFrame, keys: Sequence[str], id_col: str, start: int = 1) -> DataFrame:
    """Give each member (distinct ``keys``) a unique id, dense from ``start`` in key order.

    ``members`` must hold each key once. Returns (``id_col``, *keys).
    """
    ordered = members.select(*keys).orderBy(*keys)
    return index_rows(ordered, id_col, start).select(id_col, *keys)


def next_id(existing: DataFrame, id_col: str) -> int:
    """One more than the largest id of ``existing`` (1 when it is empty)."""
    top = existing.agg(F.max(id_col)).first()[0]
    return 1 if top is None else int(top) + 1


def new_members(incoming: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct key values of ``incoming`` that ``existing`` lacks (exact comparison).

    The distinct is a partial (map-side) aggregate, so a key repeated on many
    rows is collapsed before the shuffle.
    """
    return incoming.select(*keys).distinct().join(existing.select(*keys), list(keys), "left_anti")


def insert_absent(incoming: DataFrame, existing: DataFrame, keys: Sequence[str], id_col: str, start: int | None = None) -> DataFrame:
    """The rows to append to a dimension: absent members with ids from ``start``, by default above the current maximum.

    Existing members and ids are never touched; running it again after the
    append yields nothing. The result is checkpointed, so it can be appended
    to the table ``existing`` was read from.
    """
    return assign_keys(new_members(incoming, existing, keys), keys, id_col, start or next_id(existing, id_col))


def lookup_key(df: DataFrame, dim: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Add ``id_col``: the id of the member equal on ``keys``, or null when absent.

    A left equi-join; Spark broadcasts the dimension when its measured size is
    small and otherwise uses a sort-merge join, splitting skewed keys of the
    probe side at run time (adaptive execution).
    """
    return df.join(dim.select(id_col, *keys), list(keys), "left")


def split_resolved(df: DataFrame, id_cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(rows with every id resolved, rows with some id null)."""
    all_set = F.lit(True)
    for c in id_cols:
        all_set = all_set & F.col(c).isNotNull()
    return df.where(all_set), df.where(~all_set)
