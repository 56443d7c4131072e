"""Joins on time: overlapping intervals, and the version that is valid at a moment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def overlapping(intervals: DataFrame, by: str, name: str, start: str, end: str) -> DataFrame:
    """(``by``, first, second, overlap_from, overlap_to) for every two intervals of one ``by`` that share an instant.

    ``intervals`` holds each ``name`` once, with timestamps ``start`` and
    ``end``, both included. ``first`` begins earlier, or has the smaller name if
    both begin together.

    Of two overlapping intervals, the second begins within the first. So a
    first interval is laid out over slices of time, a second stands in the slice
    of its beginning, and slices join by equality. A slice is as long as the
    mean interval, so all intervals together fill at most two slices each.
    """
    length = F.unix_micros(end) - F.unix_micros(start)
    width = max(1, int(intervals.agg(F.avg(length)).first()[0] or 0))
    cut = lambda at: F.floor(F.unix_micros(at) / F.lit(width)).cast("bigint")
    first = intervals.select(by, F.struct(start, name).alias("a"), F.col(end).alias("a_end"), F.explode(F.sequence(cut(start), cut(end))).alias("slice"))
    second = intervals.select(by, F.struct(start, name).alias("b"), F.col(end).alias("b_end"), cut(start).alias("slice"))
    pairs = first.join(second, [by, "slice"]).where(F.col("a") < F.col("b")).where(F.col(f"b.{start}") <= F.col("a_end"))
    return pairs.select(
        by, F.col(f"a.{name}").alias("first"), F.col(f"b.{name}").alias("second"),
        F.col(f"b.{start}").alias("overlap_from"), F.least("a_end", "b_end").alias("overlap_to"),
    )


def with_valid_version(rows: DataFrame, versions: DataFrame, by: str, at: str, since: str, columns: Sequence[str]) -> DataFrame:
    """``rows`` with the ``columns`` of the latest of ``versions`` that began (``since``) by the row's ``at``; null if none did.

    The versions of one ``by`` become a sorted array, so the rows are joined
    once by equality and neither sorted nor multiplied. That suits members with
    up to some thousand versions each.
    """
    history = versions.groupBy(by).agg(F.sort_array(F.collect_list(F.struct(since, *columns))).alias("__history"))
    begun = F.filter("__history", lambda version: version[since] <= F.col(at))
    current = rows.join(history, by, "left").withColumn("__version", F.get(begun, F.size(begun) - 1))
    return current.select(*rows.columns, *(F.col(f"__version.{c}").alias(c) for c in columns))
