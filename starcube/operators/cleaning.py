"""Row-level cleaning operators: filters, projections, casts and label encoding.

All are narrow transformations (no shuffle) except the label dictionary fit,
which aggregates the distinct labels.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.functions import strict_to_date, truncate_to_long
from starcube.operators.keys import assign_keys, lookup_key, new_members


def parse_date(df: DataFrame, col: str, out: str | None = None, fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Parse text ``col`` to a date column ``out``; a present bad value fails the job."""
    return df.withColumn(out or col, strict_to_date(col, fmt, what=col))


def truncate_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Truncate numeric columns toward zero to bigint, row by row."""
    return df.withColumns({c: truncate_to_long(c, what=c) for c in cols})


def fit_label_dictionary(df: DataFrame, col: str, code_col: str | None = None) -> DataFrame:
    """0-based codes for the distinct non-null labels of ``col`` in ascending binary order.

    Returns (``col``, ``code_col``). Labels are deduplicated before the shuffle.
    """
    empty = df.sparkSession.createDataFrame([], f"`{col}` string, `{code_col or f'{col}_encoded'}` int")
    return extend_label_dictionary(empty, df, col, code_col or f"{col}_encoded")


def extend_label_dictionary(dictionary: DataFrame, df: DataFrame, col: str, code_col: str) -> DataFrame:
    """Add labels of ``df`` missing from ``dictionary`` with codes after its largest.

    Existing codes never change, so a later batch is encoded consistently with
    the first one; new labels are numbered in ascending binary order among
    themselves.
    """
    unseen = new_members(df.where(F.col(col).isNotNull()), dictionary, [col])
    top = dictionary.agg(F.max(code_col)).first()[0]
    added = assign_keys(unseen, [col], "_code", start=0 if top is None else int(top) + 1)
    return dictionary.select(col, code_col).unionByName(added.select(col, F.col("_code").cast("int").alias(code_col)))


def encode_labels(df: DataFrame, dictionary: DataFrame, col: str, code_col: str) -> DataFrame:
    """Add ``code_col`` from ``dictionary``; a label absent from it gets null.

    Many rows share few labels, so each task gets the whole dictionary. Joined by
    label, all rows would gather in as many tasks as there are labels.
    """
    return lookup_key(df, F.broadcast(dictionary), [col], code_col)


def preview(df: DataFrame, n: int = 5, order_by: Iterable[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a fixed order (all columns when ``order_by`` is None).

    Planned as a top-k (TakeOrderedAndProject): each task keeps its n best
    rows, so nothing close to the whole input reaches one task.
    """
    keys = list(order_by) if order_by is not None else list(df.columns)
    return df.orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in keys]).limit(n)
