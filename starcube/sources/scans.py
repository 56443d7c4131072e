"""Readers for the raw weekly scan export.

The export keeps every field as the text the feed wrote. It is always read with
an explicit schema (never inferred): 16 text columns plus the delivery
timestamp. ``type_raw_scans`` then nulls the missing-value tokens and gives the
numeric fields their types.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from starcube.functions import null_if_missing, strict_cast, truncate_to_long

# The eight volume columns, in export order.
VOLUME_COLUMNS: tuple[str, ...] = (
    "total_volume",
    "plu_4046",
    "plu_4225",
    "plu_4770",
    "total_bags",
    "small_bags",
    "large_bags",
    "xlarge_bags",
)

RAW_COLUMNS: tuple[str, ...] = (
    "row_no",
    "week_date",
    "average_price",
    *VOLUME_COLUMNS,
    "type",
    "year",
    "region",
    "city",
    "source_file",
    "delivered_at",
)

RAW_TEXT_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in RAW_COLUMNS if c != "delivered_at"]
    + [StructField("delivered_at", TimestampType(), True)]
)

# Header names of the original CSV layout mapped to our column names. The index
# column has a blank header, which pandas calls 'Unnamed: 0'.
EXPORT_HEADERS: dict[str, str] = {
    "": "row_no",
    "Unnamed: 0": "row_no",
    "Date": "week_date",
    "AveragePrice": "average_price",
    "Total Volume": "total_volume",
    "4046": "plu_4046",
    "4225": "plu_4225",
    "4770": "plu_4770",
    "Total Bags": "total_bags",
    "Small Bags": "small_bags",
    "Large Bags": "large_bags",
    "XLarge Bags": "xlarge_bags",
    "type": "type",
    "year": "year",
    "region": "region",
    "city": "city",
}


def read_scan_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the parquet scan export as text, with the explicit all-text schema."""
    return spark.read.schema(RAW_TEXT_SCHEMA).parquet(path)


CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8", "escape": '"'}


#: A line that is a whole row: fields in quotes, with their own quotes doubled, or without any quote.
WHOLE_ROW = r"""\A(?:"(?:[^"]++|"")*+"|[^",]*+)(?:,(?:"(?:[^"]++|"")*+"|[^",]*+))*+\r?\z"""


def files_by_header(spark: SparkSession, path: str, line_breaks: bool = True) -> list[tuple[list[str], bool]]:
    """The files under ``path``, those with the same header line together, and whether some of their rows span lines.

    Without ``line_breaks``, no row is taken to do so.
    """
    lines = spark.read.text(path, lineSep="\n").select("_metadata.file_path", "_metadata.file_block_start", "value", F.monotonically_increasing_id().alias("at"))
    headers = lines.where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "at").alias("header"))
    # A carriage return counts as a line break wherever it stands.
    partial = F.col("value").contains('"') & ~F.col("value").rlike(WHOLE_ROW) | F.col("value").rlike(r"\r[\s\S]")
    spanning = lines.where(partial if line_breaks else F.lit(False)).select("file_path").distinct().withColumn("spans", F.lit(True))
    files = headers.join(spanning, "file_path", "left").groupBy("header", F.coalesce("spans", F.lit(False)).alias("spans"))
    return [(r["files"], r["spans"]) for r in files.agg(F.collect_list("file_path").alias("files")).collect()]


def read_scan_csv(spark: SparkSession, path: str, every_column: bool = False, line_breaks: bool = True) -> DataFrame:
    """Read exports in the original headed CSV layout, all fields as text.

    Each file's own header tells which column is which, by ``EXPORT_HEADERS``;
    the index column is accepted under any of its names. When a file carries no
    landing path or delivery time, they come from its metadata (path and
    modification time). An export without a city column (the original
    layout) names each row's city by its region text, so its rows stay
    complete and city reports fall back to regions. No whitespace is trimmed, and
    a doubled quote inside a quoted field is one quote. A file that lacks any
    other column is an error; with ``every_column`` the city, path and time
    must be there too.

    Large files are read in parts. Only a file with line breaks inside quotes is
    read whole, by one task. Turn ``line_breaks`` off to spare the search for them.
    """
    exports = [_read_with_header(spark, files, every_column, spans) for files, spans in files_by_header(spark, path, line_breaks)]
    if not exports:
        raise ValueError(f"{path} holds no export")
    return reduce(DataFrame.unionByName, exports)


def _read_with_header(spark: SparkSession, files: list[str], every_column: bool, line_breaks: bool) -> DataFrame:
    """The rows of files that share one header."""
    df = spark.read.options(**CSV_OPTIONS, multiLine=line_breaks).csv(files)
    # Spark names a column with a blank header after its place: _c0, _c1, ...
    headers = ["" if re.fullmatch(r"_c\d+", c) else c for c in df.columns]
    renamed = df.select([F.col(f"`{c}`").alias(EXPORT_HEADERS.get(header, header)) for c, header in zip(df.columns, headers)])
    cols = set(RAW_COLUMNS) if every_column else set(renamed.columns)
    if "source_file" not in cols:
        renamed = renamed.withColumn("source_file", F.col("_metadata.file_path"))
    if "delivered_at" not in cols:
        renamed = renamed.withColumn("delivered_at", F.col("_metadata.file_modification_time"))
    if "city" not in cols and "region" in cols:
        renamed = renamed.withColumn("city", F.col("region"))
    missing = [c for c in RAW_COLUMNS if c not in renamed.columns]
    if missing:
        raise ValueError(f"{files[0]} lacks the export columns {missing}")
    return renamed.select(
        *[F.col(c).cast("string") if c != "delivered_at" else F.col(c).cast("timestamp") for c in RAW_COLUMNS]
    )


def type_raw_scans(text: DataFrame, keep_price_text: bool = False, complete: bool = False, whole_volumes: bool = False) -> DataFrame:
    """Null the missing tokens and type the numeric fields.

    ``row_no`` becomes bigint, ``year`` int, the price and the eight volumes
    double (plain or exponent notation). Text fields keep their exact text; a
    present number that does not parse fails the job. With ``keep_price_text``
    the price's original text is kept beside it as ``average_price_text`` so
    that the fact's fixed-point price can be rounded from the text itself.
    Rows known to be ``complete`` have no missing tokens to look for. With
    ``whole_volumes`` the volumes are truncated toward zero to bigint at once.
    """
    present = F.col if complete else null_if_missing
    volume = truncate_to_long if whole_volumes else lambda text, what: strict_cast(text, "double", what)
    cols = [
        strict_cast(present("row_no"), "bigint", "row_no").alias("row_no"),
        present("week_date").alias("week_date"),
        strict_cast(present("average_price"), "double", "average_price").alias("average_price"),
        *[volume(present(c), c).alias(c) for c in VOLUME_COLUMNS],
        present("type").alias("type"),
        strict_cast(present("year"), "int", "year").alias("year"),
        present("region").alias("region"),
        present("city").alias("city"),
        present("source_file").alias("source_file"),
        F.col("delivered_at"),
    ]
    if keep_price_text:
        cols.append(present("average_price").alias("average_price_text"))
    return text.select(*cols)
