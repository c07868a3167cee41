"""Incremental rating and trend refresh driven by streamed deliveries.

Rating: a delivery changes its season's statistics, so every row of that
season is re-rated; it can change a player's youngest age, so the player's
rows in other seasons get a new experience.  The player table is partitioned
by (league, year) and only the touched season partitions are rewritten.
Every batch also appends the leagues it touched to a change feed, which the
trend refresh streams to recompute the trend rows of those leagues only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtrate.operators import careers, cleaning
from courtrate.operators.corrections import rerate
from courtrate.plans.core import AGE_TREND_TABLE, EXP_TREND_TABLE, PLAYER_TABLE, REJECTS_TABLE
from courtrate.plans.joins import materialize
from courtrate.schema import TREND_COLUMNS, categories_from_table, rated_columns
from courtrate.session import source_tag, stream_path
from courtrate.sources.sinks import ensure_table, overwrite_partitions, table_or_none
from courtrate.sources.tables import RATING_CATEGORIES, read_table
from courtrate.streaming import state as st
from courtrate.streaming.ingest import SEASON, staged_for_seasons
from courtrate.streaming.sources import delivery_stream, landed_lines


def live_database(spark: SparkSession, landing_dir: str, database: str | None) -> str:
    """The database whose tables the stream keeps current; by default every landing folder has one."""
    name = database or f"live_{source_tag(landing_dir)}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
    return name


def incremental_rating_refresh(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None, database: str | None = None
) -> DataFrame:
    """Keep tables ``player`` and ``rejects`` of a database current as deliveries stream in; return the first."""
    database = live_database(spark, landing_dir, database)
    tag = f"{source_tag(landing_dir)}-{database}"
    player_table, rejects_table = f"{database}.{PLAYER_TABLE}", f"{database}.{REJECTS_TABLE}"
    records = stream_path(spark, tag, "player_applied")
    changes_path = stream_path(spark, tag, "player_changes")
    categories = categories_from_table(read_table(spark, landing_dir, RATING_CATEGORIES))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        applied = st.applied_state(spark, records, batch_id)
        won = materialize(st.winners(batch, applied))
        if not won.isEmpty():
            seasons = materialize(won.select(*SEASON).distinct())
            new_state = st.next_state(applied, won)
            staged = materialize(staged_for_seasons(landed_lines(spark, landing_dir), new_state, seasons))
            parsed = materialize(cleaning.parse_lines(staged))
            rows = materialize(rerate(table_or_none(spark, player_table, SEASON), parsed, seasons, categories))
            overwrite_partitions(rows, player_table, SEASON, replaced=seasons)
            rejected = materialize(cleaning.reject_lines(staged))
            overwrite_partitions(rejected, rejects_table, SEASON, replaced=seasons)
            # A league counts as changed even if none of its rows are left.
            changed = seasons.select("league").union(rows.select("league")).distinct()
            changed.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
                f"{changes_path}/batch={batch_id}"
            )
        st.record_applied(won, records, batch_id)

    query = (
        delivery_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", stream_path(spark, tag, "rating"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not ensure_table(spark, player_table, SEASON):
        return spark.createDataFrame([], scoring_schema(spark, categories))
    return spark.table(player_table).select(*rated_columns(categories))


def scoring_schema(spark: SparkSession, categories):
    from pyspark.sql import types as T

    from courtrate.schema import PARSED_SCHEMA

    fields = list(PARSED_SCHEMA.fields) + [T.StructField("experience", T.IntegerType())]
    fields += [T.StructField(c, T.DoubleType()) for c in rated_columns(categories)[len(fields):]]
    return T.StructType(fields)


def incremental_career_refresh(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None, database: str | None = None
) -> DataFrame:
    """Keep tables ``age_trend`` and ``exp_trend`` current from the changes of the same database's table ``player``."""
    incremental_rating_refresh(spark, landing_dir, max_files_per_trigger, database)
    database = live_database(spark, landing_dir, database)
    tag = f"{source_tag(landing_dir)}-{database}"
    player_table = f"{database}.{PLAYER_TABLE}"
    age_table, exp_table = f"{database}.{AGE_TREND_TABLE}", f"{database}.{EXP_TREND_TABLE}"
    changes_path = stream_path(spark, tag, "player_changes")
    cols = ["league", "axis", "ageOrExp"] + list(TREND_COLUMNS)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        leagues = materialize(batch.select("league").distinct())
        ensure_table(spark, player_table, SEASON)
        rated = spark.table(player_table).join(leagues, "league")
        trend = materialize(careers.trends(careers.career_deltas(rated)).select(*cols))
        overwrite_partitions(trend.filter(F.col("axis") == "age"), age_table, ["league"], replaced=leagues)
        overwrite_partitions(trend.filter(F.col("axis") == "exp"), exp_table, ["league"], replaced=leagues)

    try:
        changes = spark.readStream.schema("league string, batch_id long").parquet(changes_path)
    except Exception:  # no change feed yet: nothing was ever rated
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in cols))
    query = (
        changes.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", stream_path(spark, tag, "careers"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not (ensure_table(spark, age_table, ["league"]) and ensure_table(spark, exp_table, ["league"])):
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in cols))
    return spark.table(age_table).select(*cols).unionByName(spark.table(exp_table).select(*cols))
