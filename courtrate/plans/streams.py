"""Streaming jobs over a landing folder, run until every landed delivery is processed.

The folder holding the landing tables is itself a landing folder: its
``season_files.parquet`` and ``season_lines.parquet`` are the landed files.
Each job checkpoints under the shared state folder, keyed by the landing
folder, so a rerun resumes where the previous run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtrate.streaming import incremental, ingest, monitors


def ingest_season_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep staged lines current as deliveries arrive, arrive late or are re-delivered."""
    return ingest.ingest_season_stream(spark, data_dir)


def delivery_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, lines and bytes per UTC day as deliveries stream in."""
    return monitors.delivery_volume_daily(spark, data_dir)


DELIVERY_VOLUME_DAILY_SQL = """
SELECT CAST(date_trunc('day', delivered_at AT TIME ZONE 'UTC') AS TIMESTAMP) AS window_start,
  count(*) AS deliveries, sum(size_bytes) AS bytes, CAST(coalesce(sum(n), 0) AS BIGINT) AS lines
FROM season_files f LEFT JOIN (SELECT delivery_id, count(*) AS n FROM season_lines GROUP BY 1) l USING (delivery_id)
GROUP BY 1
"""


def reject_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league and delivery hour, how many delivered data lines fail parsing."""
    return monitors.reject_rate_hourly(spark, data_dir)


def _reject_rate_sql() -> str:
    from courtrate.plans.reports import VALIDATE_DELIVERIES_SQL

    return "WITH v AS (" + VALIDATE_DELIVERIES_SQL + """)
SELECT f.league, CAST(date_trunc('hour', f.delivered_at AT TIME ZONE 'UTC') AS TIMESTAMP) AS window_start,
  count(*) AS deliveries, CAST(sum(v.data_lines) AS BIGINT) AS data_lines,
  CAST(sum(v.rejected_lines) AS BIGINT) AS rejected_lines,
  CAST(sum(v.rejected_lines) AS DOUBLE) / NULLIF(sum(v.data_lines), 0) AS reject_share
FROM season_files f JOIN v USING (delivery_id)
GROUP BY 1, 2
"""


REJECT_RATE_HOURLY_SQL = _reject_rate_sql()


def incremental_rating_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep table player current as deliveries stream in."""
    return incremental.incremental_rating_refresh(spark, data_dir)


def incremental_career_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the age and experience trend tables current as table player changes."""
    return incremental.incremental_career_refresh(spark, data_dir)
