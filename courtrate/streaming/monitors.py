"""Delivery monitors kept current as deliveries stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtrate.operators import cleaning
from courtrate.functions.text import is_kept
from courtrate.operators.deliveries import file_seasons
from courtrate.session import source_tag, stream_path
from courtrate.sources.sinks import ensure_table, overwrite_partitions, rewrite_table
from courtrate.streaming.sources import delivery_stream, landed_lines


def delivery_volume_daily(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliveries, bytes and lines per UTC day, as a stateful windowed aggregation.

    No watermark: a delivery arriving years late still updates its day.  The
    state holds one row per calendar day that saw a delivery, so it stays small.
    Complete output mode rewrites the result table from the state each batch.
    """
    tag = source_tag(landing_dir)
    table = f"delivery_volume_daily_{tag}"
    counts = landed_lines(spark, landing_dir).groupBy("delivery_id").agg(F.count(F.lit(1)).alias("n_lines"))
    stream = delivery_stream(spark, landing_dir, max_files_per_trigger).join(counts, "delivery_id", "left")
    daily = stream.groupBy(F.window("delivered_at", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("size_bytes").alias("bytes"),
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("long").alias("lines"),
    )
    result = daily.select(F.col("w.start").alias("window_start"), "deliveries", "bytes", "lines")
    query = (
        result.writeStream.outputMode("complete")
        .foreachBatch(lambda df, _id: rewrite_table(df, table))
        .option("checkpointLocation", stream_path(spark, tag, "volume_daily"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not ensure_table(spark, table):
        return spark.createDataFrame([], "window_start timestamp, deliveries bigint, bytes bigint, lines bigint")
    return spark.table(table)


def delivery_checks(spark: SparkSession, batch: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per delivery of the batch, data and rejected line counts, and the rejected lines.

    Each delivery is judged alone, as if it were its file's current content.
    """
    meta = file_seasons(batch).select("delivery_id", "league", "year", "delivered_at")
    dl = lines.select("line_id", "delivery_id", "line").join(meta, "delivery_id")
    kept = dl.filter(is_kept(F.col("line")))
    staged = cleaning.stage_lines(kept)
    judged = cleaning.accepted_flag(staged.join(kept.select("line_id", "delivery_id"), "line_id"))
    per = judged.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("data_lines"), F.count(F.when(~F.col("accepted"), 1)).alias("rejected_lines")
    )
    checks = meta.join(per, "delivery_id", "left").select(
        "delivery_id", "league", "delivered_at",
        F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
        F.coalesce("rejected_lines", F.lit(0)).alias("rejected_lines"),
    )
    rejected = cleaning.reject_lines(staged).join(kept.select("line_id", "delivery_id"), "line_id")
    return checks, rejected


def reject_rate_hourly(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per league and UTC hour of delivery: deliveries, data lines, rejected lines and their share.

    Each micro-batch judges its deliveries' lines, quarantines the rejected
    ones and records one check row per delivery; both are written by
    replacing the batch's own partition, so a replayed batch counts once.
    The hourly figures aggregate the check rows, late deliveries included.
    """
    tag = source_tag(landing_dir)
    checks_table = f"delivery_checks_{tag}"
    quarantine_table = f"rejects_stream_{tag}"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        checks, rejected = delivery_checks(spark, batch, landed_lines(spark, landing_dir))
        overwrite_partitions(rejected.withColumn("batch_id", F.lit(batch_id).cast("bigint")), quarantine_table, ["batch_id"])
        overwrite_partitions(checks.withColumn("batch_id", F.lit(batch_id).cast("bigint")), checks_table, ["batch_id"])

    query = (
        delivery_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", stream_path(spark, tag, "reject_rate"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not ensure_table(spark, checks_table, ["batch_id"]):
        checks = spark.createDataFrame(
            [], "delivery_id bigint, league string, delivered_at timestamp, data_lines bigint, rejected_lines bigint"
        )
    else:
        checks = spark.table(checks_table)
    # One row per delivery even if a batch was recorded under two ids.
    checks = checks.dropDuplicates(["delivery_id"])
    hourly = checks.groupBy("league", F.window("delivered_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("data_lines").cast("long").alias("data_lines"),
        F.sum("rejected_lines").cast("long").alias("rejected_lines"),
    )
    return hourly.select(
        "league", F.col("w.start").alias("window_start"), "deliveries", "data_lines", "rejected_lines",
        F.try_divide(F.col("rejected_lines").cast("double"), F.col("data_lines").cast("double")).alias("reject_share"),
    )
