"""Report queries over a landing folder: ratings, careers, rosters and data quality.

Each function takes a session and the folder holding the landing tables.  The
``*_SQL`` constants restate each report in DuckDB SQL over the same tables;
tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtrate.operators import deliveries, names, quality, ratings, rosters
from courtrate.plans.oracle_sql import (
    BASE_CTES,
    CAREER_CTES,
    KEPT_EXPR,
    RATED_CTES,
    STAGE_EXPR,
    judged_cte,
    with_ctes,
)
from courtrate.plans.panel import Panel

_RATED = with_ctes(BASE_CTES, RATED_CTES)
_DELTAS = with_ctes(BASE_CTES, RATED_CTES, CAREER_CTES)
_PARSED = with_ctes(BASE_CTES)


def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten rated rows of every season by normalised total, ties kept."""
    return ratings.season_leaders(Panel.of(spark, data_dir).rated)


SEASON_LEADERS_SQL = _RATED + """
SELECT league, year, CAST(rank AS INTEGER) AS rank, line_id, name, team, nTOT, zTOT FROM (
  SELECT *, rank() OVER (PARTITION BY league, year ORDER BY nTOT DESC) AS rank
  FROM rated WHERE nTOT IS NOT NULL) WHERE rank <= 10
"""


def category_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five rows of every season in each category by normalised category score."""
    panel = Panel.of(spark, data_dir)
    return ratings.category_leaders(panel.rated, panel.categories)


CATEGORY_LEADERS_SQL = _RATED + """
, long AS (
  UNPIVOT (SELECT line_id, league, year, name, nFG AS "FG", nFT AS "FT", n3P AS "3P", nTRB AS "TRB",
                  nAST AS "AST", nSTL AS "STL", nBLK AS "BLK", nTOV AS "TOV", nPTS AS "PTS" FROM rated)
  ON "FG", "FT", "3P", "TRB", "AST", "STL", "BLK", "TOV", "PTS" INTO NAME category VALUE value
)
SELECT league, year, category, CAST(rank AS INTEGER) AS rank, line_id, name, value FROM (
  SELECT *, rank() OVER (PARTITION BY league, year, category ORDER BY value DESC) AS rank
  FROM long WHERE value IS NOT NULL) WHERE rank <= 5
"""


def career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per career: span, seasons, best season and average rating."""
    return ratings.career_summary(Panel.of(spark, data_dir).rated)


CAREER_SUMMARY_SQL = _RATED + """
SELECT league, name, count(*) AS rows, CAST(count(DISTINCT year) AS INTEGER) AS seasons,
  min(year) AS first_year, max(year) AS last_year, max(nTOT) AS best_nTOT,
  min(year) FILTER (WHERE nTOT = best) AS best_year, avg(nTOT) AS mean_nTOT, sum(zTOT) AS sum_zTOT
FROM (SELECT *, max(nTOT) OVER (PARTITION BY league, name) AS best FROM rated)
GROUP BY league, name
"""


def breakout_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, the rows with the largest rise in normalised total since the previous career row."""
    return ratings.breakout_seasons(Panel.of(spark, data_dir).deltas)


BREAKOUT_SEASONS_SQL = _DELTAS + """
SELECT league, year, line_id, name, deltaN, nTOT FROM (
  SELECT *, max(deltaN) OVER (PARTITION BY league, year) AS m FROM deltas WHERE deltaN IS NOT NULL)
WHERE deltaN = m
"""


def career_running_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-row moving average of nTOT and running sum of zTOT along each career."""
    return ratings.career_running_metrics(Panel.of(spark, data_dir).rated)


CAREER_RUNNING_METRICS_SQL = _RATED + """
SELECT line_id, league, name, year,
  CAST(row_number() OVER c AS INTEGER) AS career_row,
  avg(nTOT) OVER (c ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_nTOT_3,
  sum(zTOT) OVER (c ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_zTOT
FROM rated
WINDOW c AS (PARTITION BY league, name ORDER BY experience ASC NULLS FIRST, year ASC NULLS FIRST,
             team ASC NULLS FIRST, zTOT ASC NULLS FIRST, nTOT ASC NULLS FIRST, line_id ASC NULLS FIRST)
"""


def season_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentile rank of each row's normalised total within its season."""
    return ratings.season_percentile_rank(Panel.of(spark, data_dir).rated)


SEASON_PERCENTILE_RANK_SQL = _RATED + """
SELECT line_id, league, year, nTOT,
  CASE WHEN count(*) OVER s = 1 THEN 0.0
       ELSE (rank() OVER (PARTITION BY league, year ORDER BY nTOT) - 1) / (count(*) OVER s - 1) END AS pct_rank
FROM rated WHERE nTOT IS NOT NULL
WINDOW s AS (PARTITION BY league, year)
"""


def team_season_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and season: players, summed and mean rating, best-rated player."""
    return ratings.team_season_strength(Panel.of(spark, data_dir).rated)


_TEAM_STRENGTH_SQL = """
SELECT league, year, team, count(*) AS rows, count(DISTINCT name) AS players,
  sum(nTOT) AS sum_nTOT, avg(nTOT) AS mean_nTOT,
  min(name) FILTER (WHERE nTOT = best) AS best_name
FROM (SELECT *, max(nTOT) OVER (PARTITION BY league, year, team) AS best FROM rated WHERE team <> 'TOT')
GROUP BY league, year, team
"""
TEAM_SEASON_STRENGTH_SQL = _RATED + _TEAM_STRENGTH_SQL


def league_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, how unevenly rating is spread across teams."""
    return ratings.league_parity(ratings.team_season_strength(Panel.of(spark, data_dir).rated))


LEAGUE_PARITY_SQL = _RATED + ", strength AS (" + _TEAM_STRENGTH_SQL + """)
SELECT league, year, count(*) AS teams, stddev_samp(mean_nTOT) AS parity_stddev,
  max(mean_nTOT) - min(mean_nTOT) AS spread
FROM strength WHERE mean_nTOT IS NOT NULL GROUP BY league, year
"""


def position_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and listed position, mean normalised score of each category and of the total."""
    panel = Panel.of(spark, data_dir)
    return ratings.position_profiles(panel.rated, panel.categories)


POSITION_PROFILES_SQL = _RATED + """
SELECT league, year, position, count(*) AS rows,
  avg(nFG) AS mean_nFG, avg(nFT) AS mean_nFT, avg(n3P) AS mean_n3P, avg(nTRB) AS mean_nTRB,
  avg(nAST) AS mean_nAST, avg(nSTL) AS mean_nSTL, avg(nBLK) AS mean_nBLK, avg(nTOV) AS mean_nTOV,
  avg(nPTS) AS mean_nPTS, avg(nTOT) AS mean_nTOT
FROM rated GROUP BY league, year, position
"""


def category_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league, Pearson correlation of every pair of category z-scores."""
    panel = Panel.of(spark, data_dir)
    return ratings.category_correlations(panel.rated, panel.categories)


def _corr_sql() -> str:
    cats = ["FG", "FT", "3P", "TRB", "AST", "STL", "BLK", "TOV", "PTS"]
    parts = []
    for i, a in enumerate(cats):
        for b in cats[i + 1:]:
            za, zb = f"z{a}", f"z{b}"
            parts.append(
                f"SELECT league, '{a}' AS cat_a, '{b}' AS cat_b, "
                f"count(*) FILTER (WHERE {za} IS NOT NULL AND {zb} IS NOT NULL) AS n, "
                f"CASE WHEN count(*) FILTER (WHERE {za} IS NOT NULL AND {zb} IS NOT NULL) < 2 THEN NULL "
                f"WHEN isnan(corr({za}, {zb})) THEN NULL ELSE greatest(-1.0, least(1.0, corr({za}, {zb}))) END AS corr "
                f"FROM rated GROUP BY league"
            )
    return "\nUNION ALL\n".join(parts)


CATEGORY_CORRELATIONS_SQL = _RATED + _corr_sql()


def aging_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league, quadratic aging curve of normalised rating and its peak age."""
    return ratings.aging_curve_fit(Panel.of(spark, data_dir).rated)


AGING_CURVE_FIT_SQL = _RATED + """
, pts AS (SELECT league, CAST(age AS DOUBLE) AS x, nTOT AS y FROM rated WHERE nTOT IS NOT NULL AND age >= 1),
m AS (
  SELECT league, count(*) AS n, count(DISTINCT x) AS ages, avg(x) AS mx FROM pts GROUP BY league
),
c AS (
  SELECT p.league, m.n, m.ages,
    sum((x - mx)) AS u1, sum((x - mx) ^ 2) AS u2, sum((x - mx) ^ 3) AS u3, sum((x - mx) ^ 4) AS u4,
    sum(y) AS v0, sum(y * (x - mx)) AS v1, sum(y * (x - mx) ^ 2) AS v2, any_value(mx) AS mx
  FROM pts p JOIN m USING (league) GROUP BY p.league, m.n, m.ages
),
sol AS (
  SELECT league, n, ages, mx,
    n * (u2 * u4 - u3 * u3) - u1 * (u1 * u4 - u3 * u2) + u2 * (u1 * u3 - u2 * u2) AS d,
    v0 * (u2 * u4 - u3 * u3) - u1 * (v1 * u4 - u3 * v2) + u2 * (v1 * u3 - u2 * v2) AS da,
    n * (v1 * u4 - u3 * v2) - v0 * (u1 * u4 - u3 * u2) + u2 * (u1 * v2 - v1 * u2) AS db,
    n * (u2 * v2 - v1 * u3) - u1 * (u1 * v2 - v1 * u2) + v0 * (u1 * u3 - u2 * u2) AS dc
  FROM c
),
abc AS (
  SELECT league, n,
    CASE WHEN ages >= 3 THEN da / d - (db / d) * mx + (dc / d) * mx * mx END AS a,
    CASE WHEN ages >= 3 THEN db / d - 2 * (dc / d) * mx END AS b,
    CASE WHEN ages >= 3 THEN dc / d END AS c
  FROM sol
)
SELECT league, n, a, b, c, CASE WHEN c < 0 THEN -b / (2 * c) END AS peak_age FROM abc
"""


def debut_cohort_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average rating by experience for each debut cohort of each league."""
    return ratings.debut_cohort_curves(Panel.of(spark, data_dir).rated)


DEBUT_COHORT_CURVES_SQL = _RATED + """
SELECT league, debut_year, experience, count(*) AS rows, count(DISTINCT name) AS players, avg(nTOT) AS mean_nTOT
FROM (SELECT *, min(year) OVER (PARTITION BY league, name) AS debut_year FROM rated)
GROUP BY league, debut_year, experience
"""


def career_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each debut cohort, how many of its players still appear each later season."""
    return rosters.career_retention(Panel.of(spark, data_dir).parsed)


CAREER_RETENTION_SQL = _PARSED + """
, py AS (SELECT DISTINCT league, name, year FROM parsed),
d AS (SELECT *, min(year) OVER (PARTITION BY league, name) AS debut_year FROM py),
coh AS (SELECT league, debut_year, count(DISTINCT name) AS cohort_size, max(year) AS last FROM d GROUP BY 1, 2),
ks AS (SELECT league, debut_year, cohort_size, CAST(unnest(range(0, last - debut_year + 1)) AS INTEGER) AS k FROM coh),
act AS (SELECT league, debut_year, year, count(*) AS active FROM d GROUP BY 1, 2, 3)
SELECT ks.league, ks.debut_year, ks.k, ks.cohort_size, coalesce(act.active, 0) AS active,
  coalesce(act.active, 0) / ks.cohort_size AS share
FROM ks LEFT JOIN act ON act.league = ks.league AND act.debut_year = ks.debut_year AND act.year = ks.debut_year + ks.k
"""


def career_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stretch of missed seasons inside a player's career."""
    return rosters.career_gaps(Panel.of(spark, data_dir).parsed)


CAREER_GAPS_SQL = _PARSED + """
SELECT league, name, from_year, year AS to_year, year - from_year - 1 AS missed FROM (
  SELECT *, lag(year) OVER (PARTITION BY league, name ORDER BY year) AS from_year
  FROM (SELECT DISTINCT league, name, year FROM parsed))
WHERE year - from_year > 1
"""


def one_season_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players whose whole recorded career falls in one season."""
    return rosters.one_season_players(Panel.of(spark, data_dir).parsed)


ONE_SEASON_PLAYERS_SQL = _PARSED + """
SELECT league, name, min(year) AS year, count(*) AS rows FROM parsed GROUP BY league, name
HAVING min(year) = max(year)
"""


def cross_league_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that appear in two or more leagues in the same year."""
    return rosters.cross_league_names(Panel.of(spark, data_dir).parsed)


CROSS_LEAGUE_NAMES_SQL = _PARSED + """
SELECT name, year, list_sort(list(DISTINCT league)) AS leagues, CAST(count(DISTINCT league) AS INTEGER) AS n_leagues
FROM parsed GROUP BY name, year HAVING count(DISTINCT league) >= 2
"""


def roster_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: players returning from, new since and departed after the previous year."""
    return rosters.roster_turnover(Panel.of(spark, data_dir).parsed)


ROSTER_TURNOVER_SQL = _PARSED + """
, py AS (SELECT DISTINCT league, year, name FROM parsed),
seasons AS (SELECT DISTINCT league, year FROM py)
SELECT s.league, s.year,
  (SELECT count(*) FROM py a WHERE a.league = s.league AND a.year = s.year) AS players,
  (SELECT count(*) FROM py a JOIN py b ON a.name = b.name AND b.league = a.league AND b.year = a.year - 1
     WHERE a.league = s.league AND a.year = s.year) AS returning,
  (SELECT count(*) FROM py a WHERE a.league = s.league AND a.year = s.year
     AND NOT EXISTS (SELECT 1 FROM py b WHERE b.league = a.league AND b.year = a.year - 1 AND b.name = a.name)) AS new_players,
  (SELECT count(*) FROM py b WHERE b.league = s.league AND b.year = s.year - 1
     AND NOT EXISTS (SELECT 1 FROM py a WHERE a.league = b.league AND a.year = b.year + 1 AND a.name = b.name)) AS departed
FROM seasons s
WHERE EXISTS (SELECT 1 FROM seasons p WHERE p.league = s.league AND p.year = s.year - 1)
"""


def traded_player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each traded player-season: its combined TOT row checked against the per-team rows."""
    return rosters.traded_player_seasons(Panel.of(spark, data_dir).parsed)


TRADED_PLAYER_SEASONS_SQL = _PARSED + """
SELECT league, year, name,
  CAST(count(*) FILTER (WHERE team = 'TOT') AS INTEGER) AS tot_rows,
  CAST(count(*) FILTER (WHERE team <> 'TOT') AS INTEGER) AS team_rows,
  CAST(sum(GP) FILTER (WHERE team = 'TOT') AS BIGINT) AS tot_GP,
  CAST(sum(GP) FILTER (WHERE team <> 'TOT') AS BIGINT) AS team_GP,
  CAST(count(DISTINCT team) FILTER (WHERE team <> 'TOT') AS INTEGER) AS teams,
  coalesce(count(*) FILTER (WHERE team = 'TOT') = 1 AND count(*) FILTER (WHERE team <> 'TOT') >= 2
    AND sum(GP) FILTER (WHERE team = 'TOT') = sum(GP) FILTER (WHERE team <> 'TOT'), false) AS consistent
FROM parsed GROUP BY league, year, name HAVING count(*) FILTER (WHERE team = 'TOT') >= 1
"""


def namesake_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names within a league whose ages imply more than one person."""
    return rosters.namesake_candidates(Panel.of(spark, data_dir).parsed)


NAMESAKE_CANDIDATES_SQL = _PARSED + """
SELECT league, name, min(year - age) AS min_birth, max(year - age) AS max_birth,
  CAST(count(DISTINCT year - age) AS INTEGER) AS distinct_births, count(*) AS rows
FROM parsed WHERE age >= 1 GROUP BY league, name HAVING max(year - age) - min(year - age) > 1
"""


def career_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split namesakes into persons by chaining rows whose birth years agree within one year."""
    return rosters.career_identity_resolution(Panel.of(spark, data_dir).parsed)


CAREER_IDENTITY_RESOLUTION_SQL = _PARSED + """
, b AS (SELECT line_id, league, name, year, CASE WHEN age >= 1 THEN year - age END AS birth_year FROM parsed),
yrs AS (SELECT DISTINCT league, name, birth_year FROM b WHERE birth_year IS NOT NULL),
isl AS (SELECT *, sum(CASE WHEN birth_year - prev <= 1 THEN 0 ELSE 1 END)
          OVER (PARTITION BY league, name ORDER BY birth_year) AS island
        FROM (SELECT *, lag(birth_year) OVER (PARTITION BY league, name ORDER BY birth_year) AS prev FROM yrs)),
tagged AS (SELECT b.*, isl.island FROM b LEFT JOIN isl USING (league, name, birth_year))
SELECT line_id, league, name, year, birth_year,
  CASE WHEN island IS NULL THEN line_id ELSE min(line_id) OVER (PARTITION BY league, name, island) END AS person_id
FROM tagged
"""


def rating_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating counts and averages by season, by league and overall in one result."""
    return ratings.rating_rollup(Panel.of(spark, data_dir).rated)


RATING_ROLLUP_SQL = _RATED + """
SELECT CASE grouping(league, year) WHEN 0 THEN 'season' WHEN 1 THEN 'league' ELSE 'all' END AS level,
  league, year, count(*) AS rows, count(nTOT) AS rated, avg(nTOT) AS mean_nTOT, max(nTOT) AS max_nTOT
FROM rated GROUP BY ROLLUP (league, year)
"""


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league, the distribution of normalised totals in bins of width one half."""
    return ratings.rating_histogram(Panel.of(spark, data_dir).rated)


RATING_HISTOGRAM_SQL = _RATED + """
SELECT league, floor(nTOT / 0.5) * 0.5 AS bin_low, count(*) AS rows
FROM rated WHERE nTOT IS NOT NULL GROUP BY 1, 2
"""


def age_experience_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league, rating counts and means for every age and experience pair, each margin and the total."""
    return ratings.age_experience_grid(Panel.of(spark, data_dir).rated)


AGE_EXPERIENCE_GRID_SQL = _RATED + """
SELECT league,
  CASE grouping(age, experience) WHEN 0 THEN 'age_exp' WHEN 1 THEN 'age' WHEN 2 THEN 'exp' ELSE 'all' END AS grouping_set,
  age, experience, count(*) AS rows, avg(nTOT) AS mean_nTOT
FROM rated GROUP BY GROUPING SETS ((league, age, experience), (league, age), (league, experience), (league))
"""


def career_rating_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per player with the average normalised total at each experience 0 to 9."""
    return ratings.career_rating_pivot(Panel.of(spark, data_dir).rated)


CAREER_RATING_PIVOT_SQL = _RATED + "SELECT league, name, " + ", ".join(
    f"avg(nTOT) FILTER (WHERE experience = {k}) AS exp_{k}" for k in range(10)
) + " FROM rated GROUP BY league, name"


def outlier_stat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated rows with an extreme category score (|z| >= 4)."""
    panel = Panel.of(spark, data_dir)
    return ratings.outlier_stat_lines(panel.rated, panel.categories)


OUTLIER_STAT_LINES_SQL = _RATED + """
, m AS (SELECT *, greatest(abs(zFG), abs(zFT), abs(z3P), abs(zTRB), abs(zAST), abs(zSTL), abs(zBLK),
                           abs(zTOV), abs(zPTS)) AS mz FROM rated)
SELECT line_id, league, year, name,
  CASE WHEN abs(zFG) = mz THEN 'FG' WHEN abs(zFT) = mz THEN 'FT' WHEN abs(z3P) = mz THEN '3P'
       WHEN abs(zTRB) = mz THEN 'TRB' WHEN abs(zAST) = mz THEN 'AST' WHEN abs(zSTL) = mz THEN 'STL'
       WHEN abs(zBLK) = mz THEN 'BLK' WHEN abs(zTOV) = mz THEN 'TOV' ELSE 'PTS' END AS category,
  mz AS max_abs_z
FROM m WHERE mz >= 4
"""


def stat_line_sanity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rows whose numbers contradict each other, with the rules they fail."""
    return rosters.stat_line_sanity_check(Panel.of(spark, data_dir).parsed)


STAT_LINE_SANITY_CHECK_SQL = _PARSED + """
, r AS (SELECT line_id, league, year, name, list_filter([
  CASE WHEN age < 0 OR GP < 0 OR GS < 0 OR least(MP, FG, FGA, FGP, "3P", "3PA", "3PP", "2P", "2PA", "2PP", eFG,
       FT, FTA, FTP, ORB, DRB, TRB, AST, STL, BLK, TOV, PF, PTS) < 0 THEN 'negative_value' END,
  CASE WHEN FGP NOT BETWEEN 0 AND 1 OR "3PP" NOT BETWEEN 0 AND 1 OR "2PP" NOT BETWEEN 0 AND 1
       OR FTP NOT BETWEEN 0 AND 1 OR eFG NOT BETWEEN 0 AND 1.5 THEN 'rate_range' END,
  CASE WHEN FG > FGA OR "3P" > "3PA" OR "2P" > "2PA" OR FT > FTA THEN 'made_le_attempts' END,
  CASE WHEN GS > GP THEN 'gs_le_gp' END,
  CASE WHEN ORB + DRB > 0 AND abs(TRB - ORB - DRB) > 0.15 THEN 'rebounds_sum' END], lambda x: x IS NOT NULL) AS failed
FROM parsed)
SELECT * FROM r WHERE len(failed) > 0
"""


def era_category_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and category: rows, non-zero inputs, and whether the category can be scored."""
    panel = Panel.of(spark, data_dir)
    return ratings.era_category_availability(panel.scored, panel.categories)


ERA_CATEGORY_AVAILABILITY_SQL = _RATED + "\n UNION ALL\n".join(
    f"""SELECT league, year, '{cat}' AS category, count(*) AS rows,
  count(*) FILTER (WHERE "{stat}" <> 0) AS nonzero_rows, bool_or(z{cat} IS NOT NULL) AS defined
FROM rated GROUP BY league, year"""
    for cat, stat in (("FG", "FGP"), ("FT", "FTP"), ("3P", "3P"), ("TRB", "TRB"), ("AST", "AST"),
                      ("STL", "STL"), ("BLK", "BLK"), ("TOV", "TOV"), ("PTS", "PTS"))
)


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One overview row per season: files, lines, accepted and rejected rows, players, teams, mean rating."""
    panel = Panel.of(spark, data_dir)
    return quality.season_summary(panel.current, panel.staged, panel.rated)


SEASON_SUMMARY_SQL = _RATED + """
, f AS (SELECT league, year, CAST(count(DISTINCT file_name) AS INTEGER) AS files FROM cur GROUP BY 1, 2),
s AS (SELECT league, year, count(*) AS staged_lines, count(*) FILTER (WHERE bad IS NULL) AS accepted_rows,
        count(*) FILTER (WHERE bad IS NOT NULL) AS rejected_rows FROM judged GROUP BY 1, 2),
p AS (SELECT league, year, count(DISTINCT name) AS players, count(DISTINCT team) FILTER (WHERE team <> 'TOT') AS teams,
        count(nTOT) AS rated_rows, avg(nTOT) AS mean_nTOT FROM rated GROUP BY 1, 2)
SELECT f.league, f.year, f.files, coalesce(s.staged_lines, 0) AS staged_lines,
  coalesce(s.accepted_rows, 0) AS accepted_rows, coalesce(s.rejected_rows, 0) AS rejected_rows,
  coalesce(p.players, 0) AS players, coalesce(p.teams, 0) AS teams, coalesce(p.rated_rows, 0) AS rated_rows, p.mean_nTOT
FROM f LEFT JOIN s ON s.league = f.league AND s.year = f.year LEFT JOIN p ON p.league = f.league AND p.year = f.year
"""


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines repeated verbatim inside the current content of a season file."""
    return quality.duplicate_lines(Panel.of(spark, data_dir).current)


DUPLICATE_LINES_SQL = _PARSED + """
SELECT file_name, line, CAST(count(*) AS INTEGER) AS copies, min(line_no) AS first_line_no
FROM cur_lines WHERE regexp_matches(line, '[^\\x00-\\x20]') AND NOT starts_with(line, 'Rk')
GROUP BY file_name, line HAVING count(*) > 1
"""


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every re-delivered file, the lines each delivery added or removed relative to the one before."""
    landing = Panel.of(spark, data_dir).landing
    return deliveries.delivery_changes(landing.files, landing.lines)


DELIVERY_CHANGES_SQL = """
WITH o AS (SELECT delivery_id, file_name,
             lag(delivery_id) OVER (PARTITION BY file_name ORDER BY delivered_at, delivery_id) AS prev
           FROM season_files),
c AS (SELECT delivery_id, line, count(*) AS n FROM season_lines GROUP BY 1, 2),
cur AS (SELECT o.file_name, o.delivery_id, o.prev, c.line, c.n FROM o JOIN c USING (delivery_id) WHERE o.prev IS NOT NULL),
prv AS (SELECT o.file_name, o.delivery_id, o.prev, c.line, c.n FROM o JOIN c ON c.delivery_id = o.prev),
d AS (SELECT coalesce(cur.file_name, prv.file_name) AS file_name, coalesce(cur.delivery_id, prv.delivery_id) AS delivery_id,
        coalesce(cur.prev, prv.prev) AS previous_delivery_id, coalesce(cur.line, prv.line) AS line,
        coalesce(cur.n, 0) - coalesce(prv.n, 0) AS diff
      FROM cur FULL OUTER JOIN prv ON cur.delivery_id = prv.delivery_id AND cur.line = prv.line)
SELECT file_name, delivery_id, previous_delivery_id, CASE WHEN diff > 0 THEN 'added' ELSE 'removed' END AS change,
  line, CAST(abs(diff) AS INTEGER) AS copies
FROM d WHERE diff <> 0
"""


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivery against its manifest row and flag incomplete, headerless or malformed ones."""
    from courtrate.sources.sinks import write_table

    landing = Panel.of(spark, data_dir).landing
    write_table(quality.validate_deliveries(landing.files, landing.lines), "delivery_validation")
    return spark.table("delivery_validation")


VALIDATE_DELIVERIES_SQL = with_ctes(
    """
f AS (SELECT *, TRY_CAST(substr(file_name, length(league) + 10, 4) AS INTEGER) AS year FROM season_files),
cur AS (SELECT delivery_id FROM (SELECT *, row_number() OVER (PARTITION BY file_name
          ORDER BY delivered_at DESC, delivery_id DESC) AS rn FROM season_files) WHERE rn = 1),
l AS (SELECT l.delivery_id, l.line AS raw, f.year FROM season_lines l JOIN f USING (delivery_id)),
st AS (SELECT delivery_id, """ + STAGE_EXPR + """ AS line FROM l WHERE """ + KEPT_EXPR + """)
""",
    judged_cte("j", "st"),
) + """
SELECT f.delivery_id, f.file_name, f.league,
  CAST(coalesce(r.n, 0) AS INTEGER) AS received_lines, f.expected_lines,
  CASE WHEN f.expected_lines IS NOT NULL THEN coalesce(r.n, 0) = f.expected_lines END AS complete,
  coalesce(r.hdr, false) AS has_header,
  CAST(coalesce(d.data_lines, 0) AS INTEGER) AS data_lines,
  CAST(coalesce(d.rejected, 0) AS INTEGER) AS rejected_lines,
  f.delivery_id IN (SELECT delivery_id FROM cur) AS is_current,
  regexp_full_match(file_name, 'leagues_' || league || '_[0-9]{4}_.*\\.csv') AS name_ok
FROM f
LEFT JOIN (SELECT delivery_id, count(*) AS n, bool_or(starts_with(raw, 'Rk,Player,')) AS hdr FROM l GROUP BY 1) r USING (delivery_id)
LEFT JOIN (SELECT delivery_id, count(*) AS data_lines, count(*) FILTER (WHERE bad IS NOT NULL) AS rejected
           FROM j GROUP BY 1) d USING (delivery_id)
"""


def season_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league, the seasons missing between its first and last delivered season."""
    return deliveries.season_coverage(Panel.of(spark, data_dir).landing.files)


SEASON_COVERAGE_SQL = """
WITH s AS (SELECT DISTINCT league, TRY_CAST(substr(file_name, length(league) + 10, 4) AS INTEGER) AS year FROM season_files),
span AS (SELECT league, min(year) AS lo, max(year) AS hi FROM s GROUP BY league),
every AS (SELECT league, CAST(unnest(range(lo, hi + 1)) AS INTEGER) AS year FROM span)
SELECT league, year FROM every e
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.league = e.league AND s.year = e.year)
"""


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current file: counts of kinds of lines and of the repairs cleaning made."""
    panel = Panel.of(spark, data_dir)
    return quality.file_quality_report(deliveries.current_deliveries(panel.landing.files), panel.current)


FILE_QUALITY_REPORT_SQL = with_ctes(
    BASE_CTES,
    """
k AS (SELECT file_name, league, year, line AS raw,
        NOT regexp_matches(line, '[^\\x00-\\x20]') AS blank,
        regexp_matches(line, '[^\\x00-\\x20]') AND starts_with(line, 'Rk') AS header
      FROM cur_lines),
dl AS (SELECT *, """ + STAGE_EXPR + """ AS line,
         string_split(replace(raw, '*', ''), ',') AS parts
       FROM k WHERE NOT blank AND NOT header)
""",
    judged_cte("jd", "dl"),
) + """
SELECT c.file_name, c.league, c.year, CAST(count(raw) AS INTEGER) AS lines,
  CAST(count(*) FILTER (WHERE blank) AS INTEGER) AS blank_lines,
  CAST(count(*) FILTER (WHERE header) AS INTEGER) AS header_lines,
  CAST(count(*) FILTER (WHERE NOT blank AND NOT header) AS INTEGER) AS data_lines,
  CAST(coalesce(any_value(q.accepted), 0) AS INTEGER) AS accepted,
  CAST(coalesce(any_value(q.rejected), 0) AS INTEGER) AS rejected,
  CAST(coalesce(any_value(q.starred), 0) AS INTEGER) AS starred_lines,
  CAST(coalesce(any_value(q.filled), 0) AS INTEGER) AS filled_fields,
  CAST(coalesce(any_value(q.repeated), 0) AS INTEGER) AS repeated_lines
FROM cur c LEFT JOIN k USING (file_name) LEFT JOIN (
  SELECT file_name, count(*) FILTER (WHERE bad IS NULL) AS accepted, count(*) FILTER (WHERE bad IS NOT NULL) AS rejected,
    count(*) FILTER (WHERE contains(raw, '*')) AS starred,
    sum(len(list_filter(parts[2:len(parts) - 1], lambda x: x = ''))) AS filled,
    count(*) - count(DISTINCT raw) AS repeated
  FROM jd GROUP BY file_name) q USING (file_name)
GROUP BY c.file_name, c.league, c.year
"""


def player_name_search(spark: SparkSession, data_dir: str, q: str = "  ann   ALPHA ") -> DataFrame:
    """Careers whose name matches ``q`` regardless of case, accents and spacing."""
    return names.player_name_search(Panel.of(spark, data_dir).parsed, q)


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of one league written differently that are the same after normalisation."""
    return names.name_variants(Panel.of(spark, data_dir).parsed)


def similar_player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rated season, the five most similar seasons of other players in its league."""
    from courtrate.operators.neighbors import similar_player_seasons as nearest

    panel = Panel.of(spark, data_dir)
    return nearest(panel.rated, categories=panel.categories)


SIMILAR_PLAYER_SEASONS_SQL = _RATED + """
, pts AS (SELECT line_id, league, name, nFG, nFT, n3P, nTRB, nAST, nSTL, nBLK, nTOV, nPTS FROM rated
          WHERE nFG IS NOT NULL AND nFT IS NOT NULL AND n3P IS NOT NULL AND nTRB IS NOT NULL AND nAST IS NOT NULL
            AND nSTL IS NOT NULL AND nBLK IS NOT NULL AND nTOV IS NOT NULL AND nPTS IS NOT NULL),
d AS (SELECT a.line_id, b.line_id AS neighbor_line_id,
        sqrt((a.nFG - b.nFG) ^ 2 + (a.nFT - b.nFT) ^ 2 + (a.n3P - b.n3P) ^ 2 + (a.nTRB - b.nTRB) ^ 2
           + (a.nAST - b.nAST) ^ 2 + (a.nSTL - b.nSTL) ^ 2 + (a.nBLK - b.nBLK) ^ 2 + (a.nTOV - b.nTOV) ^ 2
           + (a.nPTS - b.nPTS) ^ 2) AS distance
      FROM pts a JOIN pts b ON a.league = b.league AND a.name <> b.name)
SELECT line_id, CAST(neighbor_rank AS INTEGER) AS neighbor_rank, neighbor_line_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY distance, neighbor_line_id) AS neighbor_rank FROM d)
WHERE neighbor_rank <= 5
"""


def similar_player_seasons_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rated season, five nearly most similar seasons of other players, for leagues of any size."""
    from courtrate.operators.neighbor_index import similar_player_seasons_scaled as nearly_nearest

    panel = Panel.of(spark, data_dir)
    return nearly_nearest(panel.rated, categories=panel.categories)
