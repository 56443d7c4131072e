"""Casts that fail loudly instead of turning bad input into null.

Spark's ANSI mode already raises on bad casts, but a session may run with it
switched off. These helpers raise regardless of the session setting, and stay
plain Catalyst expressions (``try_cast`` / ``try_to_date`` plus ``raise_error``).

The checks are kept short because Spark writes those of all columns into one Java
method, and the JVM never compiles a method of more than 8,000 bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _or_fail(converted: Column, source: Column, problem: str) -> Column:
    """``converted``, or a failed job with ``problem`` and the value where only the conversion is null."""
    return F.coalesce(converted, F.when(source.isNotNull(), F.raise_error(F.concat(F.lit(problem), source.cast("string")))))


def strict_cast(col: Column | str, data_type: DataType | str, what: str = "value") -> Column:
    """Cast ``col``; a present value that does not convert (or overflows) fails the job."""
    c = _as_col(col)
    kind = data_type if isinstance(data_type, str) else data_type.simpleString()
    return _or_fail(c.try_cast(data_type), c, f"cannot convert {what} to {kind}: ")


def strict_to_date(col: Column | str, fmt: str = "yyyy-MM-dd", what: str = "date") -> Column:
    """Parse text to a date with ``fmt``; a present value that does not parse fails the job."""
    c = _as_col(col)
    return _or_fail(F.try_to_date(c, fmt), c, f"invalid {what} (expected {fmt}): ")


def truncate_to_long(col: Column | str, what: str = "volume") -> Column:
    """Truncate a number, or its text, toward zero to a bigint (50.99 -> 50, -2.9 -> -2).

    Truncation happens per value, before any sum. Casting a double to an
    integral type truncates toward zero in Spark; a value outside the bigint
    range, or text that is no number, fails the job.
    """
    c = _as_col(col)
    return _or_fail(c.try_cast("double").try_cast("bigint"), c, f"cannot convert {what} to bigint: ")
