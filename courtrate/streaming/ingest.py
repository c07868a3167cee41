"""Keep staged lines current while deliveries stream in.

Each micro-batch takes, per file name, the newest delivery that beats the
applied one, and rewrites the season partitions of those files from all
current files of the season.  The staged partitions are written before the
record of what was applied, so a batch replayed after a failure redoes the same
partition rewrite; the stream checkpoint records which landing files were
consumed, so no delivery is lost or applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtrate.operators import cleaning
from courtrate.plans.joins import materialize
from courtrate.schema import STAGED_COLUMNS
from courtrate.session import source_tag, stream_path
from courtrate.sources.sinks import ensure_table, overwrite_partitions
from courtrate.streaming import state as st
from courtrate.streaming.sources import delivery_stream, landed_lines

SEASON = ["league", "year"]


def staged_for_seasons(lines: DataFrame, state: DataFrame, seasons: DataFrame) -> DataFrame:
    """Staged lines of every applied file of the given seasons."""
    files = state.join(seasons, ["league", "year"]).select("delivery_id", "file_name", "year")
    current = lines.select("line_id", "delivery_id", "league", "line_no", "line").join(files, "delivery_id")
    return cleaning.stage_lines(current)


def ingest_season_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream deliveries of a landing folder into staged lines; return the staged lines."""
    tag = source_tag(landing_dir)
    staged_table = f"staged_lines_stream_{tag}"
    records = stream_path(spark, tag, "ingest_applied")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        applied = st.applied_state(spark, records, batch_id)
        won = materialize(st.winners(batch, applied))
        if not won.isEmpty():
            seasons = won.select(*SEASON).distinct()
            staged = staged_for_seasons(landed_lines(spark, landing_dir), st.next_state(applied, won), seasons)
            overwrite_partitions(materialize(staged), staged_table, SEASON, replaced=seasons)
        st.record_applied(won, records, batch_id)

    query = (
        delivery_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", stream_path(spark, tag, "ingest"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not ensure_table(spark, staged_table, SEASON):
        return spark.createDataFrame([], "line_id bigint, league string, year int, line string")
    return spark.table(staged_table).select(*STAGED_COLUMNS)
