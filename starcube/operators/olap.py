"""OLAP building blocks over a cube (a fact joined to the levels it needs).

Slices and dices are filters that Catalyst pushes down to the scan (and, on a
year-partitioned fact, prunes whole partitions). Aggregates are partial on the
map side, then final after a shuffle on the group keys, so a hot group costs
one row per task before the shuffle. Windows run over small aggregated tables
or over pre-aggregated peers, never over one unbounded group in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def add_time_levels(df: DataFrame, date_col: str = "date", levels: Sequence[str] = ("year", "quarter", "month")) -> DataFrame:
    """Add calendar ``year``, ``quarter`` (1-4) and ``month`` (1-12) derived from ``date_col``."""
    exprs = {"year": F.year(date_col), "quarter": F.quarter(date_col), "month": F.month(date_col)}
    return df.withColumns({lvl: exprs[lvl] for lvl in levels})


def slice_by(cube: DataFrame, level: str, value) -> DataFrame:
    """Keep one member of one level (exact equality)."""
    return cube.where(F.col(level) == F.lit(value))


def dice(cube: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    """Keep rows equal to every ``level: value`` of ``conditions``."""
    cond = F.lit(True)
    for level, value in conditions.items():
        cond = cond & (F.col(level) == F.lit(value))
    return cube.where(cond)


def slice_range(cube: DataFrame, level: str, lo, hi) -> DataFrame:
    """Keep rows whose ``level`` lies in [lo, hi], both included."""
    return cube.where(F.col(level).between(F.lit(lo), F.lit(hi)))


def sum_of(col: str, alias: str | None = None) -> Column:
    """SUM of a decimal(10,2) measure, typed decimal(20,2) as Spark widens it."""
    return F.sum(col).cast("decimal(20,2)").alias(alias or col)


def mean_of(col: str, alias: str) -> Column:
    """Unweighted mean of a decimal(10,2) measure, rounded half up to decimal(14,6).

    The exact sum is divided by the count: an average would go through a double.
    """
    mean = F.sum(col).cast("decimal(20,2)") / F.count(col).cast("decimal(12,0)")
    return F.round(mean, 6).cast("decimal(14,6)").alias(alias)


def aggregate(cube: DataFrame, levels: Sequence[str], measures: Sequence[Column]) -> DataFrame:
    """Group by ``levels`` and compute ``measures``; empty groups are absent."""
    return cube.groupBy(*levels).agg(*measures)


def running_total(
    df: DataFrame,
    measure: str,
    by: Sequence[str],
    order: str,
    out: str,
    out_type: str = "decimal(20,2)",
) -> DataFrame:
    """Each row plus the sum of ``measure`` over its ``by`` group up to and including its ``order`` value.

    Rows with equal ``order`` values are peers: all show the total including
    every one of them (a RANGE frame). Instead of sorting each group's rows in
    one task, the rows are first summed per (group, order value) with a
    partial aggregate, the running sum is taken over those per-value sums, and
    the result is joined back to the rows on (group, order value). A group
    holding a third of all rows therefore never lands in one task whole.
    """
    keys = [*by, order]
    per_value = df.groupBy(*keys).agg(F.sum(measure).alias("__value_sum"))
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("__value_sum").over(w).cast(out_type).alias(out)
    running = per_value.select(*[F.col(k).alias(f"__{k}") for k in keys], total)
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    return df.join(running, same).drop(*[f"__{k}" for k in keys])


def previous_period(df: DataFrame, measure: str, by: Sequence[str], order: str, out: str) -> DataFrame:
    """Value of ``measure`` on the previous row of the group in ``order``; null on the first."""
    w = Window.partitionBy(*by).orderBy(order)
    return df.withColumn(out, F.lag(measure, 1).over(w))


def next_period(df: DataFrame, measure: str, by: Sequence[str], order: str, out: str) -> DataFrame:
    """Value of ``measure`` on the next row of the group in ``order``; null on the last."""
    w = Window.partitionBy(*by).orderBy(order)
    return df.withColumn(out, F.lead(measure, 1).over(w))


def compare_periods(
    cube: DataFrame,
    measure: Column,
    name: str,
    by: Sequence[str],
    period: str,
    prev_name: str,
    next_name: str,
) -> DataFrame:
    """Aggregate ``measure`` per (``by``, ``period``) and add the previous and next period's value.

    One window specification is shared by the lag and the lead. Adjacent means
    the adjacent aggregated row: periods without rows are skipped, not
    filled. The window runs over the aggregated table (one row per group and
    period).
    """
    grouped = cube.groupBy(*by, period).agg(measure.alias(name))
    w = Window.partitionBy(*by).orderBy(period)
    return grouped.select(
        *by,
        period,
        name,
        F.lag(name, 1).over(w).alias(prev_name),
        F.lead(name, 1).over(w).alias(next_name),
    )


def top_k(df: DataFrame, measure: str, k: int, tie_break: Sequence[str]) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties broken by ``tie_break`` ascending.

    ``orderBy`` directly followed by ``limit`` is planned as a top-k
    (TakeOrderedAndProject): each task keeps k rows, and the final merge sees
    k rows per task.
    """
    return df.orderBy(F.col(measure).desc(), *[F.col(c).asc() for c in tie_break]).limit(k)


def with_rank(df: DataFrame, measure: str, tie_break: Sequence[str], out: str = "_rank") -> DataFrame:
    """Add the 1-based position in (``measure`` descending, ``tie_break``) order.

    Meant for already-limited results such as ``top_k`` (a window without
    partitioning runs in one task).
    """
    w = Window.orderBy(F.col(measure).desc(), *[F.col(c).asc() for c in tie_break])
    return df.withColumn(out, F.row_number().over(w))
