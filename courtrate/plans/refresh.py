"""Batch refresh jobs: the resumable clean -> rate -> trends run, and the file upsert.

Each stage reads what the previous stage wrote.  A stage that completes
records a marker in the shared state folder holding a fingerprint of the
landing input and of the files its output tables consist of; a restarted run
skips every stage whose marker still matches, so it resumes at the first stage
not completed and a rerun on unchanged input rewrites nothing.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtrate.operators import careers, cleaning, deliveries, scoring
from courtrate.plans.core import (
    AGE_TREND_TABLE,
    EXP_TREND_TABLE,
    PLAYER_TABLE,
    REJECTS_TABLE,
    STAGED_TABLE,
    write_trend_tables,
)
from courtrate.plans.joins import materialize, write_intermediate
from courtrate.plans.panel import landing_fingerprint
from courtrate.schema import BASKETBALL_CATEGORIES, STAGED_COLUMNS
from courtrate.session import source_tag, state_path
from courtrate.sources.files import read_season_lines
from courtrate.sources.sinks import overwrite_partitions, replace_tables, write_table
from courtrate.sources.tables import read_landing


def tables_signature(spark: SparkSession, tables) -> str:
    """Hash of the data files the tables consist of; changes whenever any table is rewritten."""
    parts = []
    for name in tables:
        try:
            parts.append(name + "=" + ",".join(sorted(spark.table(name).inputFiles())))
        except AnalysisException:
            parts.append(name + "=missing")
    return hashlib.sha1("|".join(parts).encode("utf-8")).hexdigest()


class StageLog:
    """Completion markers of one run's stages, kept in the shared state folder."""

    def __init__(self, spark: SparkSession, run: str, fingerprint: str):
        self.spark = spark
        self.root = state_path(spark, "refresh", run)
        self.fingerprint = fingerprint

    def _path(self, stage: str) -> str:
        return f"{self.root}/{stage}"

    def done(self, stage: str, tables) -> bool:
        try:
            rows = self.spark.read.json(self._path(stage)).collect()
        except AnalysisException:
            return False
        if not rows:
            return False
        marker = rows[0]
        return marker["fingerprint"] == self.fingerprint and marker["tables"] == tables_signature(self.spark, tables)

    def mark(self, stage: str, tables) -> None:
        record = {"stage": stage, "fingerprint": self.fingerprint, "tables": tables_signature(self.spark, tables)}
        self.spark.createDataFrame([json.dumps(record)], "string").coalesce(1).write.mode("overwrite").text(
            self._path(stage)
        )


def clean_stage(spark: SparkSession, data_dir: str) -> None:
    """Clean job: current content of every file into the staged table, partitioned by league and year."""
    landing = read_landing(spark, data_dir, with_categories=False)
    current = deliveries.current_lines(landing.files, landing.lines)
    write_table(cleaning.stage_lines(current), STAGED_TABLE, partition_by=["league", "year"])


def rate_stage(spark: SparkSession, data_dir: str) -> None:
    """Rating job: staged table into the rejects table and the rated ``player`` table."""
    staged = spark.table(STAGED_TABLE).select(*STAGED_COLUMNS)
    categories = read_landing(spark, data_dir).categories()
    parsed = materialize(cleaning.parse_lines(staged))
    replace_tables(
        {REJECTS_TABLE: cleaning.reject_lines(staged), PLAYER_TABLE: scoring.rate_seasons(parsed, categories)}
    )


def trends_stage(spark: SparkSession, data_dir: str) -> None:
    """Trend job: ``player`` table into the ``age_trend`` and ``exp_trend`` tables."""
    rated = spark.table(PLAYER_TABLE)
    write_trend_tables(careers.trends(careers.career_deltas(rated)), AGE_TREND_TABLE, EXP_TREND_TABLE)


STAGES = (
    ("clean", clean_stage, (STAGED_TABLE,)),
    ("rate", rate_stage, (REJECTS_TABLE, PLAYER_TABLE)),
    ("trends", trends_stage, (AGE_TREND_TABLE, EXP_TREND_TABLE)),
)

OUTPUTS = (
    ("staged", STAGED_TABLE),
    ("rejects", REJECTS_TABLE),
    ("player", PLAYER_TABLE),
    ("age_trend", AGE_TREND_TABLE),
    ("exp_trend", EXP_TREND_TABLE),
)


def refresh_all_ratings(spark: SparkSession, data_dir: str, stop_after: str | None = None) -> DataFrame:
    """Run cleaning, rating and trends in order, resuming after a stop; report rows per output.

    ``stop_after`` ends the run after the named stage, as an interrupted run would.
    """
    run = source_tag(f"{data_dir} {spark.catalog.currentDatabase()}")
    log = StageLog(spark, run, landing_fingerprint(read_landing(spark, data_dir)))
    rerun = False
    for stage, job, tables in STAGES:
        if rerun or not log.done(stage, tables):
            job(spark, data_dir)
            log.mark(stage, tables)
            rerun = True
        if stage == stop_after:
            break
    counts = []
    for output, table in OUTPUTS:
        try:
            t = spark.table(table)
        except AnalysisException:
            continue  # not written yet: the run was stopped before this stage
        counts.append(t.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(output).alias("output"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def rate_season_folder(
    spark: SparkSession,
    folder: str,
    database: str = "default",
    first_year: int = 0,
    last_year: int = 9999,
    categories=BASKETBALL_CATEGORIES,
) -> DataFrame:
    """Rate a folder of season CSV files into tables of a database; return the rated rows.

    Only seasons from ``first_year`` to ``last_year`` count, as if there were no
    others. Replaces the tables ``player``, ``age_trend``, ``exp_trend`` and
    ``rejects`` of the database, which is created if absent.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    lines = read_season_lines(spark, folder).filter(F.col("year").between(first_year, last_year))
    staged = write_intermediate(cleaning.stage_lines(lines), "season-folder")
    write_table(cleaning.reject_lines(staged), f"{database}.{REJECTS_TABLE}")
    parsed = materialize(cleaning.parse_lines(staged))
    write_table(scoring.rate_seasons(parsed, categories), f"{database}.{PLAYER_TABLE}")
    rated = spark.table(f"{database}.{PLAYER_TABLE}")
    trend = careers.trends(careers.career_deltas(rated))
    write_trend_tables(trend, f"{database}.{AGE_TREND_TABLE}", f"{database}.{EXP_TREND_TABLE}")
    return rated.drop("line_id")


MERGED_TABLE = "staged_lines_merged"
APPLIED_TABLE = "staged_lines_applied"
# Every file has a partition of its own, so its siblings of the season keep their data files.
FILE = ["league", "year", "file_name"]


def _identical_contents(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """For (delivery_id, previous_delivery_id) pairs: whether both hold the same lines in the same order."""
    cur = lines.select("delivery_id", "line_no", "line").join(pairs.select("delivery_id"), "delivery_id")
    prev = lines.select(
        F.col("delivery_id").alias("previous_delivery_id"), "line_no", F.col("line").alias("prev_line")
    ).join(pairs, "previous_delivery_id").select("delivery_id", "line_no", "prev_line")
    seq = cur.join(prev, ["delivery_id", "line_no"], "full_outer")
    diff = seq.groupBy("delivery_id").agg(
        F.count(F.when(~F.coalesce(F.col("line") == F.col("prev_line"), F.lit(False)), 1)).alias("_d")
    )
    return pairs.join(diff, "delivery_id", "left").select(
        "delivery_id", (F.coalesce(F.col("_d"), F.lit(0)) == 0).alias("identical")
    )


def upsert_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each file's newest delivery into the staged lines and report what changed per file.

    Files that did not change keep their partitions untouched; a
    re-delivery identical to the applied one only updates the applied-state
    table.  A different source, or no earlier state, rewrites everything.
    """
    landing = read_landing(spark, data_dir, with_categories=False)
    files, lines = landing.files, landing.lines
    report = deliveries.upsert_report(files, lines)
    tag = source_tag(data_dir)
    current = deliveries.current_deliveries(files).select("file_name", "delivery_id", "league", "year")
    try:
        applied = spark.table(APPLIED_TABLE)
        spark.table(MERGED_TABLE)
        fresh = applied.filter(F.col("source") != tag).limit(1).count() > 0 or applied.limit(1).count() == 0
    except AnalysisException:
        applied, fresh = None, True
    if fresh:
        staged = cleaning.stage_lines(deliveries.current_lines(files, lines), "file_name")
        write_table(staged, MERGED_TABLE, partition_by=FILE)
    else:
        prior = applied.select("file_name", F.col("delivery_id").alias("previous_delivery_id"))
        moved = current.join(prior, "file_name", "left").filter(
            F.col("previous_delivery_id").isNull() | (F.col("previous_delivery_id") != F.col("delivery_id"))
        )
        pairs = moved.filter(F.col("previous_delivery_id").isNotNull()).select("delivery_id", "previous_delivery_id")
        same = _identical_contents(lines, pairs).filter("identical").select("delivery_id")
        changed = materialize(moved.join(same, "delivery_id", "left_anti"))
        new_lines = lines.select("line_id", "delivery_id", "league", "line_no", "line").join(
            changed.select("delivery_id", "file_name", "year"), "delivery_id"
        )
        staged = materialize(cleaning.stage_lines(new_lines, "file_name"))
        overwrite_partitions(staged, MERGED_TABLE, FILE, replaced=changed)
    state = materialize(current.withColumn("source", F.lit(tag)))
    write_table(state, APPLIED_TABLE)
    return report


UPSERT_REDELIVERED_FILES_SQL = """
WITH o AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY delivered_at DESC, delivery_id DESC) AS rk,
             count(*) OVER (PARTITION BY file_name) AS n FROM season_files),
p AS (SELECT c.file_name, c.league, c.n, c.delivery_id AS cur_id, v.delivery_id AS prev_id
      FROM o c LEFT JOIN o v ON v.file_name = c.file_name AND v.rk = 2 WHERE c.rk = 1),
cc AS (SELECT delivery_id, line, count(*) AS k FROM season_lines GROUP BY 1, 2),
a AS (SELECT p.file_name, cc.line, cc.k FROM p JOIN cc ON cc.delivery_id = p.cur_id WHERE p.prev_id IS NOT NULL),
b AS (SELECT p.file_name, cc.line, cc.k FROM p JOIN cc ON cc.delivery_id = p.prev_id),
d AS (SELECT coalesce(a.file_name, b.file_name) AS file_name, coalesce(a.k, 0) - coalesce(b.k, 0) AS diff
      FROM a FULL OUTER JOIN b ON a.file_name = b.file_name AND a.line = b.line),
s AS (SELECT file_name, sum(greatest(diff, 0)) AS added, sum(greatest(-diff, 0)) AS removed FROM d GROUP BY 1),
la AS (SELECT p.file_name, l.line_no, l.line FROM p JOIN season_lines l ON l.delivery_id = p.cur_id WHERE p.prev_id IS NOT NULL),
lb AS (SELECT p.file_name, l.line_no, l.line FROM p JOIN season_lines l ON l.delivery_id = p.prev_id),
m AS (SELECT coalesce(la.file_name, lb.file_name) AS file_name,
        count(*) FILTER (WHERE la.line IS DISTINCT FROM lb.line) AS mism
      FROM la FULL OUTER JOIN lb ON la.file_name = lb.file_name AND la.line_no = lb.line_no GROUP BY 1)
SELECT p.file_name, p.league, CAST(p.n AS INTEGER) AS deliveries, p.cur_id AS current_delivery_id,
  p.prev_id AS previous_delivery_id,
  CASE WHEN p.prev_id IS NULL THEN 'new' WHEN coalesce(m.mism, 0) = 0 THEN 'identical' ELSE 'replaced' END AS status,
  CAST(coalesce(s.added, 0) AS INTEGER) AS lines_added, CAST(coalesce(s.removed, 0) AS INTEGER) AS lines_removed
FROM p LEFT JOIN s USING (file_name) LEFT JOIN m USING (file_name)
"""


def merged_staged_lines(spark: SparkSession) -> DataFrame:
    """The staged lines kept current by ``upsert_redelivered_files``."""
    return spark.table(MERGED_TABLE).select(*STAGED_COLUMNS)


