"""Streaming and static readers of a landing folder.

A landing folder receives the manifest rows of deliveries as Parquet files
named ``season_files*.parquet`` and their text lines as ``season_lines*.parquet``.
Deliveries are streamed; lines are read as a static table re-listed every
micro-batch, so lines that landed with a delivery are visible to its batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SEASON_FILES_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("league", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("expected_lines", T.IntegerType()),
        T.StructField("uploader", T.StringType()),
    ]
)

SEASON_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("delivery_id", T.LongType()),
        T.StructField("league", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


def delivery_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SEASON_FILES_SCHEMA).option("pathGlobFilter", "season_files*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def landed_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    return spark.read.schema(SEASON_LINES_SCHEMA).option("pathGlobFilter", "season_lines*.parquet").parquet(landing_dir)
