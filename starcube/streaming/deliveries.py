"""The landing folder of scan deliveries as a streaming source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starcube.sources.scans import RAW_TEXT_SCHEMA


def read_deliveries(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1, schema: StructType = RAW_TEXT_SCHEMA, bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet delivery files of ``landing_dir``, by default with the export's all-text schema.

    Files are taken in landing order (file modification time), at most
    ``files_per_trigger`` per micro-batch, so each micro-batch is one or a few
    deliveries. The schema is never inferred.

    Where deliveries land in many part files, set ``bytes_per_trigger`` instead:
    a micro-batch then takes files up to that size, however many they are.
    """
    limit = ("maxBytesPerTrigger", bytes_per_trigger) if bytes_per_trigger else ("maxFilesPerTrigger", files_per_trigger)
    return (
        spark.readStream.schema(schema)
        .option(*limit)
        .parquet(landing_dir)
    )
