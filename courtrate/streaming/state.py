"""Newest-delivery-wins bookkeeping shared by the streaming jobs.

Every micro-batch records the deliveries it applied in a folder of its own, after
it has written its tables. The newest recorded delivery of a file (by
``delivered_at``, then ``delivery_id``) is the applied one, and a batch wins only
with a newer one, so late or replayed deliveries change nothing. No record is
ever rewritten by a later batch: a stop during a write costs nothing but the
current batch, which the stream then repeats from the records before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtrate.operators.deliveries import current_deliveries
from courtrate.plans.joins import materialize

STATE_COLUMNS = ("file_name", "delivery_id", "delivered_at", "league", "year")
RECORD = "file_name string, delivery_id bigint, delivered_at timestamp, league string, year int"


def applied_state(spark: SparkSession, records: str, batch_id: int) -> DataFrame:
    """Per file name, the delivery that the batches before ``batch_id`` applied."""
    if batch_id == 0:
        return spark.createDataFrame([], RECORD)
    earlier = spark.read.schema(f"{RECORD}, batch bigint").parquet(records).filter(F.col("batch") < batch_id)
    return current_deliveries(earlier).select(*STATE_COLUMNS)


def winners(batch: DataFrame, applied: DataFrame) -> DataFrame:
    """Newest delivery per file in the batch that is newer than the applied one."""
    newest = current_deliveries(batch).select(*STATE_COLUMNS)
    prior = applied.select(
        "file_name", F.col("delivered_at").alias("_at"), F.col("delivery_id").alias("_id")
    )
    joined = newest.join(prior, "file_name", "left")
    newer = F.col("_id").isNull() | (F.col("delivered_at") > F.col("_at")) | (
        (F.col("delivered_at") == F.col("_at")) & (F.col("delivery_id") > F.col("_id"))
    )
    return joined.filter(newer).select(*STATE_COLUMNS)


def next_state(applied: DataFrame, won: DataFrame) -> DataFrame:
    """Applied deliveries after taking the winners."""
    kept = applied.join(won.select("file_name"), "file_name", "left_anti")
    return materialize(kept.select(*STATE_COLUMNS).unionByName(won))


def record_applied(won: DataFrame, records: str, batch_id: int) -> None:
    """Record what a batch applied; a repeated batch replaces its own record."""
    won.write.mode("overwrite").parquet(f"{records}/batch={batch_id}")
