"""Corpus tables and intermediate tables in shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from courtrate.session import state_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder for an intermediate table, below the shared checkpoint folder."""
    return state_path(spark, "corpus", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result once and read it back.

    Later passes read its columns instead of computing them again, and a lost
    executor costs a read. Spark also learns the table's size from its files,
    and picks broadcast or shuffle joins by it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
