"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starcube.operators.keys import checkpoint_root


def new_folder(spark: SparkSession) -> str:
    """The name of a folder under ``spark.checkpoint.dir`` that nothing else uses."""
    return f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"


def written(df: DataFrame, path: str | None = None) -> DataFrame:
    """``df`` written once as compressed columns to ``path``, or to a new folder, and read from there."""
    path = path or new_folder(df.sparkSession)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
