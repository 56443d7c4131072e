"""Column expressions shared by the operators.

All of them are built-in Spark expressions (JVM side, whole-stage codegen),
except ``fold_text``, a vectorised pandas UDF meant for small sets of distinct
names.
"""

from starcube.functions.missing import MISSING_TOKENS, is_missing, null_if_missing
from starcube.functions.casts import strict_cast, strict_to_date, truncate_to_long
from starcube.functions.text import fold_text, fold_text_value

__all__ = [
    "MISSING_TOKENS",
    "is_missing",
    "null_if_missing",
    "strict_cast",
    "strict_to_date",
    "truncate_to_long",
    "fold_text",
    "fold_text_value",
]
