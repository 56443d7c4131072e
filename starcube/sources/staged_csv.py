"""Staged rows as a headed CSV folder.

The staged table is the typed, cleaned form of the export. Writing it as CSV
must not lose anything: spaces at either end of text are kept (Spark's CSV
writer trims them by default), timestamps keep microseconds and an offset,
and reading back uses the staged schema rather than inference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from starcube.sources.scans import VOLUME_COLUMNS
from starcube.sources.warehouse import Warehouse, ddl

STAGED_SCHEMA = StructType(
    [
        StructField("date", DateType(), True),
        StructField("average_price", DoubleType(), True),
        *[StructField(c, LongType(), True) for c in VOLUME_COLUMNS],
        StructField("year", IntegerType(), True),
        StructField("region", StringType(), True),
        StructField("city", StringType(), True),
        StructField("source_file", StringType(), True),
        StructField("delivered_at", TimestampType(), True),
        StructField("type_encoded", IntegerType(), True),
    ]
)

STAGED_COLUMNS: tuple[str, ...] = tuple(f.name for f in STAGED_SCHEMA.fields)

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "escape": '"',
}
# A header that differs from the schema, or a value of another type, fails.
_STRICT = {"enforceSchema": "false", "mode": "FAILFAST"}


_LINE_BREAKS = [("%", "%25"), ("\n", "%0A"), ("\r", "%0D")]


def _replaced(field: StructField, pairs: list[tuple[str, str]]) -> Column:
    """A column with each pair's first text replaced by its second; only text columns change."""
    value = F.col(field.name)
    if isinstance(field.dataType, StringType):
        for old, new in pairs:
            value = F.replace(value, F.lit(old), F.lit(new))
    return value.alias(field.name)


def write_staged_csv(staged: DataFrame, path: str) -> None:
    """Write staged rows as a new headed CSV folder (which must not exist yet); no index column.

    Line breaks inside a text are written as %0A and %0D, and % itself as %25,
    so that every row is one line and large files can be read in parts.
    """
    staged.select(*(_replaced(f, _LINE_BREAKS) for f in STAGED_SCHEMA)).write.options(**_CSV_OPTIONS).csv(path)


def with_line_breaks(rows: DataFrame) -> DataFrame:
    """Rows as they were before ``write_staged_csv``."""
    back = [(new, old) for old, new in reversed(_LINE_BREAKS)]
    return rows.select(*(_replaced(f, back) for f in STAGED_SCHEMA))


def read_staged_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a staged CSV folder by column name with the staged schema."""
    return with_line_breaks(spark.read.options(**_CSV_OPTIONS, **_STRICT).schema(STAGED_SCHEMA).csv(path))


def export_staged(wh: Warehouse, staged: DataFrame, table: str = "staged_csv") -> None:
    """Write staged rows as CSV files and make them the content of a catalog table, in place of an earlier export."""
    path = wh.new_folder(table)
    write_staged_csv(staged, path)
    wh.publish(table, ddl(staged.select(*STAGED_COLUMNS)), path, using="csv", options=_CSV_OPTIONS | _STRICT)


def read_export(wh: Warehouse, table: str = "staged_csv") -> DataFrame:
    """The staged rows of the newest export."""
    return with_line_breaks(wh.read(table))
