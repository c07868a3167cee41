"""The rating jobs over a landing folder: clean, parse, rate, careers, trends.

Each function takes a session and the folder holding the landing tables and
returns the query's result.  Functions that own an output (staged lines, the
rejects quarantine, the ``player`` table, the trend tables) write it, replacing
any earlier version, and return what the written output holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtrate.operators import careers, scoring
from courtrate.operators.scoring import first_scores, season_moments as moments_of
from courtrate.plans.oracle_sql import (
    BASE_CTES,
    CAREER_CTES,
    RATED_CTES,
    REJECTS_SELECT,
    TREND_STATS_SQL,
    with_ctes,
)
from courtrate.plans.panel import Panel
from courtrate.schema import STAGED_COLUMNS, TREND_COLUMNS, rated_columns
from courtrate.sources.sinks import replace_tables, write_table

STAGED_TABLE = "staged_lines"
REJECTS_TABLE = "rejects"
PLAYER_TABLE = "player"
AGE_TREND_TABLE = "age_trend"
EXP_TREND_TABLE = "exp_trend"
LEGACY_AGE_TREND_TABLE = "age_trend_first_delta_nan"
LEGACY_EXP_TREND_TABLE = "exp_trend_first_delta_nan"

TREND_KEY = ["league", "axis", "ageOrExp"]


def write_staged(panel: Panel, table: str = STAGED_TABLE) -> DataFrame:
    """Write staged lines partitioned by league and year, replacing all earlier output.

    Returns the staged rows just written (listing every season folder again
    to read them back would only repeat the write's own result).
    """
    write_table(panel.staged, table, partition_by=["league", "year"])
    return panel.staged.select(*STAGED_COLUMNS)


def write_rejects(panel: Panel, table: str = REJECTS_TABLE) -> DataFrame:
    write_table(panel.rejects, table)
    return panel.spark.table(table)


def write_trend_tables(trend: DataFrame, age_table: str, exp_table: str) -> DataFrame:
    """Write the 'age' rows and the 'exp' rows of a trend result to their own tables."""
    cols = TREND_KEY + list(TREND_COLUMNS)
    trend = trend.select(*cols)
    replace_tables({age_table: trend.filter(F.col("axis") == "age"), exp_table: trend.filter(F.col("axis") == "exp")})
    spark = trend.sparkSession
    return spark.table(age_table).unionByName(spark.table(exp_table))


def clean_season_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every file's current content into staged lines, written partitioned by league and year."""
    return write_staged(Panel.of(spark, data_dir))


CLEAN_SEASON_FILES_SQL = with_ctes(BASE_CTES) + "SELECT line_id, league, year, line FROM staged"


def parse_player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed player-season rows of every staged line whose fields are all valid."""
    return Panel.of(spark, data_dir).parsed


PARSE_PLAYER_SEASONS_SQL = with_ctes(BASE_CTES) + "SELECT * FROM parsed"


def reject_malformed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every staged line that cannot be parsed, with reason and failing field."""
    return write_rejects(Panel.of(spark, data_dir))


REJECT_MALFORMED_ROWS_SQL = with_ctes(BASE_CTES) + REJECTS_SELECT


def rate_player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate every accepted row within its season and write table ``player``.

    Rejected lines are quarantined in the rejects table by the same run.
    """
    panel = Panel.of(spark, data_dir)
    replace_tables({REJECTS_TABLE: panel.rejects, PLAYER_TABLE: panel.rated})
    return spark.table(PLAYER_TABLE).select(*rated_columns(panel.categories))


RATE_PLAYER_SEASONS_SQL = with_ctes(BASE_CTES, RATED_CTES) + "SELECT * FROM rated"


def season_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: rows, mean of the nine rated inputs, sample stddev of the seven counts."""
    panel = Panel.of(spark, data_dir)
    return moments_of(panel.parsed, panel.categories)


SEASON_MOMENTS_SQL = with_ctes(BASE_CTES) + """
SELECT league, year, count(*) AS rows,
  avg(FGP) fgp_avg, avg(FTP) ftp_avg, avg("3P") tp_avg, avg(TRB) trb_avg, avg(AST) ast_avg,
  avg(STL) stl_avg, avg(BLK) blk_avg, avg(TOV) tov_avg, avg(PTS) pts_avg,
  stddev_samp("3P") tp_stddev, stddev_samp(TRB) trb_stddev, stddev_samp(AST) ast_stddev,
  stddev_samp(STL) stl_stddev, stddev_samp(BLK) blk_stddev, stddev_samp(TOV) tov_stddev,
  stddev_samp(PTS) pts_stddev
FROM parsed GROUP BY league, year
"""


def season_score_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: moments of the weighted shooting impacts, range of the count z-scores."""
    panel = Panel.of(spark, data_dir)
    first = first_scores(panel.parsed, moments_of(panel.parsed, panel.categories), panel.categories)
    return scoring.season_score_extents(first, panel.categories)


SEASON_SCORE_EXTENTS_SQL = with_ctes(BASE_CTES, RATED_CTES) + """
SELECT league, year,
  avg(fgw) fgw_avg, stddev_samp(fgw) fgw_stddev, min(fgw) fgw_min, max(fgw) fgw_max,
  avg(ftw) ftw_avg, stddev_samp(ftw) ftw_stddev, min(ftw) ftw_min, max(ftw) ftw_max,
  min(z3P) tp_min, max(z3P) tp_max, min(zTRB) trb_min, max(zTRB) trb_max,
  min(zAST) ast_min, max(zAST) ast_max, min(zSTL) stl_min, max(zSTL) stl_max,
  min(zBLK) blk_min, max(zBLK) blk_max, min(zTOV) tov_min, max(zTOV) tov_max,
  min(zPTS) pts_min, max(zPTS) pts_max
FROM first GROUP BY league, year
"""


def player_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's youngest age and every parsed row's experience measured from it."""
    rows = scoring.with_experience(Panel.of(spark, data_dir).parsed)
    return rows.select("line_id", "league", "name", "year", "age", "min_age", "experience")


PLAYER_EXPERIENCE_SQL = with_ctes(BASE_CTES) + """
SELECT line_id, league, name, year, age,
  min(age) OVER (PARTITION BY league, name) AS min_age,
  age - min(age) OVER (PARTITION BY league, name) AS experience
FROM parsed
"""


def rating_total_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternative totals: standardised shooting terms, and totals over defined categories only."""
    panel = Panel.of(spark, data_dir)
    return scoring.total_variants(panel.scored, panel.categories)


RATING_TOTAL_VARIANTS_SQL = with_ctes(BASE_CTES, RATED_CTES) + """
SELECT line_id, league, name, year, zTOT,
  zFG + zFT + z3P + zTRB + zAST + zSTL + zBLK + zTOV + zPTS AS zTOT_standardized,
  CASE WHEN fgw IS NULL AND ftw IS NULL AND z3P IS NULL AND zTRB IS NULL AND zAST IS NULL
        AND zSTL IS NULL AND zBLK IS NULL AND zTOV IS NULL AND zPTS IS NULL THEN NULL
       ELSE coalesce(fgw, 0) + coalesce(ftw, 0) + coalesce(z3P, 0) + coalesce(zTRB, 0) + coalesce(zAST, 0)
          + coalesce(zSTL, 0) + coalesce(zBLK, 0) + coalesce(zTOV, 0) + coalesce(zPTS, 0) END AS zTOT_defined,
  nFG + nFT + n3P + nTRB + nAST + nSTL + nBLK + nTOV + nPTS AS nTOT,
  CASE WHEN nFG IS NULL AND nFT IS NULL AND n3P IS NULL AND nTRB IS NULL AND nAST IS NULL
        AND nSTL IS NULL AND nBLK IS NULL AND nTOV IS NULL AND nPTS IS NULL THEN NULL
       ELSE coalesce(nFG, 0) + coalesce(nFT, 0) + coalesce(n3P, 0) + coalesce(nTRB, 0) + coalesce(nAST, 0)
          + coalesce(nSTL, 0) + coalesce(nBLK, 0) + coalesce(nTOV, 0) + coalesce(nPTS, 0) END AS nTOT_defined,
  CAST((zFG IS NOT NULL)::INT + (zFT IS NOT NULL)::INT + (z3P IS NOT NULL)::INT + (zTRB IS NOT NULL)::INT
     + (zAST IS NOT NULL)::INT + (zSTL IS NOT NULL)::INT + (zBLK IS NOT NULL)::INT
     + (zTOV IS NOT NULL)::INT + (zPTS IS NOT NULL)::INT AS INTEGER) AS defined_categories
FROM scored
"""


def career_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every rated row, the change in zTOT and nTOT since the previous row of its career."""
    return Panel.of(spark, data_dir).deltas


CAREER_DELTAS_SQL = with_ctes(BASE_CTES, RATED_CTES, CAREER_CTES) + """
SELECT line_id, league, name, year, age, experience, zTOT, nTOT, deltaZ, deltaN FROM deltas
"""

_BY_AXIS_SQL = """
by_axis AS (
  SELECT league, 'age' AS axis, age AS ageOrExp, zTOT, nTOT, deltaZ, deltaN FROM deltas
  UNION ALL
  SELECT league, 'exp' AS axis, experience AS ageOrExp, zTOT, nTOT, deltaZ, deltaN FROM deltas
)
"""


def career_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league, age and experience curves of ratings and their changes; writes age_trend, exp_trend."""
    trend = careers.trends(Panel.of(spark, data_dir).deltas)
    return write_trend_tables(trend, AGE_TREND_TABLE, EXP_TREND_TABLE)


CAREER_TRENDS_SQL = with_ctes(BASE_CTES, RATED_CTES, CAREER_CTES, _BY_AXIS_SQL) + f"""
SELECT league, axis, CAST(ageOrExp AS INTEGER) AS ageOrExp,
  {TREND_STATS_SQL}
FROM by_axis GROUP BY league, axis, ageOrExp
"""


def career_trends_first_delta_nan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend tables in the legacy convention where a career's first delta is NaN."""
    deltas = careers.career_deltas(Panel.of(spark, data_dir).rated, first_delta="nan")
    return write_trend_tables(careers.trends(deltas), LEGACY_AGE_TREND_TABLE, LEGACY_EXP_TREND_TABLE)


CAREER_TRENDS_FIRST_DELTA_NAN_SQL = with_ctes(BASE_CTES, RATED_CTES, CAREER_CTES, """
nan_deltas AS (
  SELECT league, age, experience, zTOT, nTOT,
    CASE WHEN career_row = 1 AND zTOT IS NOT NULL THEN 'NaN'::DOUBLE ELSE deltaZ END AS deltaZ,
    CASE WHEN career_row = 1 AND nTOT IS NOT NULL THEN 'NaN'::DOUBLE ELSE deltaN END AS deltaN
  FROM deltas
),
by_axis AS (
  SELECT league, 'age' AS axis, age AS ageOrExp, zTOT, nTOT, deltaZ, deltaN FROM nan_deltas
  UNION ALL
  SELECT league, 'exp' AS axis, experience AS ageOrExp, zTOT, nTOT, deltaZ, deltaN FROM nan_deltas
)
""") + f"""
SELECT league, axis, CAST(ageOrExp AS INTEGER) AS ageOrExp,
  {TREND_STATS_SQL}
FROM by_axis GROUP BY league, axis, ageOrExp
"""


def career_trends_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and experience curves pooled over all leagues (careers still per league)."""
    return careers.trends(Panel.of(spark, data_dir).deltas, ids=())


CAREER_TRENDS_POOLED_SQL = with_ctes(BASE_CTES, RATED_CTES, CAREER_CTES, _BY_AXIS_SQL) + f"""
SELECT axis, CAST(ageOrExp AS INTEGER) AS ageOrExp,
  {TREND_STATS_SQL}
FROM by_axis GROUP BY axis, ageOrExp
"""
