"""Document lengths in flat token files, which hold ids of fixed width and no index.

Every document ends with a separator id. Files are read in blocks, and a
vectorised comparison finds the separators of each. A document may begin in one
block and end blocks later, so a prefix scan over the blocks of a file passes on
where the last separator was and how many came before. The scan has two levels,
within stripes of blocks and over the stripes, so no task needs all blocks of a
large file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcube.operators.keys import stable

BLOCK_BYTES = 8 << 20
STRIPE = 4096


def open_file(uri: str) -> pa.NativeFile:
    """A random-access file of any store that Arrow knows (local, HDFS, S3, ...)."""
    scheme, _, rest = uri.partition(":")
    store, path = fs.FileSystem.from_uri(uri if rest.startswith("//") else f"{scheme}://{rest}")
    return store.open_input_file(path)


def separator_positions(spark: SparkSession, path: str, separator: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(file, block, ends): where documents end in each block, counted in tokens from the file's start.

    Tokens after a file's last separator make up a last document, which ends
    with the file. A cut-off token at a file's end is not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    files = files.select("path", (F.col("length") - F.col("length") % width).alias("length")).where("length > 0")
    size = block_bytes // width * width
    blocks = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("length") - 1) / size))).alias("block"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                begin = row["block"] * size
                with open_file(row["path"]) as file:
                    data = file.read_at(min(size, row["length"] - begin), begin)
                ids = np.frombuffer(data, f"<u{width}", len(data) // width)
                ends = np.flatnonzero(ids == separator) + begin // width
                if begin + size >= row["length"] and len(ids) and ids[-1] != separator:
                    ends = np.append(ends, begin // width + len(ids))
                yield pa.RecordBatch.from_pylist([{"file": row["path"], "block": row["block"], "ends": ends}], _BLOCKS)

    return blocks.repartition("path", "block").mapInArrow(scan, "file string, block long, ends array<long>")


_BLOCKS = pa.schema([("file", pa.string()), ("block", pa.int64()), ("ends", pa.list_(pa.int64()))])


def document_lengths(spark: SparkSession, path: str, separator: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(file, document, start, n_tokens) for every document of the token files under ``path``.

    ``document`` counts from 0 within a file and ``start`` is its first token;
    the separator is not counted. Two separators in a row enclose an empty
    document. Ids are unsigned little-endian numbers of ``width`` bytes.
    """
    found = stable(separator_positions(spark, path, separator, width, block_bytes))
    blocks = found.withColumn("stripe", F.floor(F.col("block") / STRIPE)).withColumn("n", F.size("ends")).withColumn("last", F.element_at(F.when(F.col("n") > 0, F.col("ends")), -1))

    def earlier(*keys: str, by: str):
        return Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)

    stripes = blocks.groupBy("file", "stripe").agg(F.sum("n").alias("n"), F.max("last").alias("last"))
    over = earlier("file", by="stripe")
    stripes = stripes.select("file", "stripe", F.coalesce(F.sum("n").over(over), F.lit(0)).alias("n_before"), F.max("last").over(over).alias("last_before"))
    over = earlier("file", "stripe", by="block")
    scanned = blocks.withColumn("n_here", F.coalesce(F.sum("n").over(over), F.lit(0))).withColumn("last_here", F.max("last").over(over)).join(stripes, ["file", "stripe"])
    first = F.coalesce("last_here", "last_before", F.lit(-1).cast("long")) + 1
    documents = F.transform("ends", lambda end, i: F.struct(
        (F.col("n_before") + F.col("n_here") + i).alias("document"), F.when(i > 0, F.get("ends", i - 1) + 1).otherwise(first).alias("start"), end.alias("end")
    ))
    return scanned.select("file", F.explode(documents).alias("d")).select("file", "d.document", "d.start", (F.col("d.end") - F.col("d.start")).alias("n_tokens"))
