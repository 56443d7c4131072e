"""Accent- and case-insensitive text folding.

Spark compares strings as binary UTF-8. A relational database with an
accent- and case-insensitive default collation treats 'port alden' and
'Port Alden' as the same region. ``fold_text`` gives the key such a
comparison uses: the text decomposed canonically (NFD), combining marks
removed and case folded. Spaces and punctuation are kept.

Python's ``unicodedata`` is the only exact implementation available, so this is
a vectorised pandas UDF. Callers apply it to distinct names (a dimension, or
the distinct values of a column), never to every fact row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def fold_text_value(text: str | None) -> str | None:
    """Fold one string: NFD, drop combining marks, case fold."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return stripped.casefold()


@F.pandas_udf(StringType())
def _fold_series(values: pd.Series) -> pd.Series:
    return values.map(fold_text_value, na_action="ignore")


def fold_text(col: Column | str) -> Column:
    """Column expression folding ``col`` for case- and accent-insensitive matching."""
    return _fold_series(F.col(col) if isinstance(col, str) else col)
