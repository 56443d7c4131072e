"""Missing-value tokens of scan exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The texts that count as a missing cell: the default NA strings of the pandas
# CSV reader, which scan exports were cleaned with. Matched exactly
# (case-sensitive, no trimming); the empty string is one of them.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def null_if_missing(col: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """The text of ``col``, or null when it is null or exactly one of ``tokens``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def is_missing(col: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """True when ``col`` is null or exactly one of ``tokens`` (never null itself)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | c.isin(*tokens)
