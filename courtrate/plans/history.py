"""Jobs over a league's whole history: career values, forecasts, the register of persons, past baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtrate.operators import careers, cleaning, corrections, history, rosters, scoring
from courtrate.operators.deliveries import file_seasons
from courtrate.plans.core import CAREER_TRENDS_SQL, RATING_TOTAL_VARIANTS_SQL
from courtrate.plans.joins import write_intermediate
from courtrate.plans.oracle_sql import BASE_CTES, RATED_CTES, judged_cte, with_ctes
from courtrate.plans.panel import Panel
from courtrate.plans.reports import CAREER_IDENTITY_RESOLUTION_SQL
from courtrate.session import source_tag
from courtrate.sources.sinks import table_location, table_or_none, write_table

PERSONS_TABLE = "player_persons"


def all_time_player_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every player of a league's history by the sum of their yearly ratings.

    Namesakes are kept apart, and a traded season counts once.
    """
    panel = Panel.of(spark, data_dir)
    totals = scoring.total_variants(panel.scored, panel.categories)
    persons = rosters.career_identity_resolution(panel.parsed)
    ranked = history.all_time_value(panel.rated, totals, persons)
    return ranked.select(
        "league", "person_id", "name", "seasons", "first_year", "last_year", "career_value", "best_value", "rank"
    )


ALL_TIME_PLAYER_VALUE_SQL = f"""
WITH totals AS ({RATING_TOTAL_VARIANTS_SQL}), persons AS ({CAREER_IDENTITY_RESOLUTION_SQL}),
rows_of AS ({with_ctes(BASE_CTES)} SELECT line_id, league, name, year, team, GP FROM parsed),
years AS (
  SELECT league, person_id, name, year, nTOT_defined AS value
  FROM rows_of JOIN totals USING (line_id, league, name, year) JOIN persons USING (line_id, league, name, year)
  QUALIFY row_number() OVER (PARTITION BY person_id, year ORDER BY team = 'TOT' DESC, GP DESC, line_id) = 1
),
valued AS (
  SELECT league, person_id, name, count(*) AS seasons, min(year) AS first_year, max(year) AS last_year,
    sum(value ORDER BY value) AS career_value, max(value) AS best_value
  FROM years WHERE value IS NOT NULL GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY league ORDER BY career_value DESC) AS rank FROM valued
"""


def rating_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every current player's normalised total over the next five seasons."""
    panel = Panel.of(spark, data_dir)
    return history.forecast(panel.rated, careers.trends(panel.deltas))


RATING_FORECAST_SQL = f"""
WITH trend AS ({CAREER_TRENDS_SQL}),
rows_of AS ({with_ctes(BASE_CTES, RATED_CTES)} SELECT * FROM rated),
starting AS (
  SELECT league, name, year, age, nTOT FROM rows_of r
  WHERE year = (SELECT max(year) FROM rows_of WHERE league = r.league)
  QUALIFY row_number() OVER (PARTITION BY league, name ORDER BY team = 'TOT' DESC, GP DESC, line_id) = 1
)
SELECT s.league, s.name, CAST(s.year + k AS INTEGER) AS year, CAST(s.age + k AS INTEGER) AS age, s.nTOT AS last_nTOT,
  s.nTOT + (SELECT CASE WHEN count(deltaN_mean) = k THEN sum(deltaN_mean) END FROM trend t
            WHERE t.league = s.league AND axis = 'age' AND ageOrExp > s.age AND ageOrExp <= s.age + k) AS projected_nTOT
FROM starting s, range(1, 6) years(k) WHERE s.nTOT IS NOT NULL AND s.age >= 1
"""


def player_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register of persons behind the player rows; table ``player_persons`` gives every row its person."""
    rows = history.person_rows(Panel.of(spark, data_dir).parsed)
    write_table(rows, PERSONS_TABLE)
    return history.registry(spark.table(PERSONS_TABLE))


def season_baseline_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each delivery moved its season's category averages.

    Statistics are stored per delivery. A later run reads only the lines of new
    deliveries and merges the rest from what is stored.
    """
    panel = Panel.of(spark, data_dir)
    files = file_seasons(panel.landing.files)
    names = "_".join(c.name for c in panel.categories).lower()
    table = f"delivery_statistics_{source_tag(f'{data_dir} {names}')}"
    stored = table_or_none(spark, table)
    new = files if stored is None else files.join(stored, "delivery_id", "left_anti")
    # Rows are counted by delivery, so its id takes the place of the line's.
    lines = panel.landing.lines.withColumn("line_id", F.col("delivery_id"))
    parsed = cleaning.parse_lines(corrections.staged_files(lines, new)).withColumnRenamed("line_id", "delivery_id")
    found = history.delivery_statistics(parsed, panel.categories)
    # Deliveries without a valid row are stored as well, so that they are not read again.
    empty = new.select("delivery_id").withColumns(
        {"category": F.lit(None).cast("string"), "mean": F.lit(None).cast("double"), "squares": F.lit(None).cast("double")}
    ).withColumn("rows", F.lit(0).cast("bigint"))
    found = write_intermediate(found.unionByName(empty.join(found, "delivery_id", "left_anti")), "delivery-statistics")
    found.write.mode("append").parquet(table_location(spark, table))
    stored = table_or_none(spark, table)
    spark.catalog.refreshTable(table)
    return history.baseline_history(files, stored, panel.categories)


SEASON_BASELINE_HISTORY_SQL = f"""
WITH events AS (
  SELECT *, TRY_CAST(substr(file_name, length(league) + 10, 4) AS INTEGER) AS year,
    row_number() OVER (ORDER BY delivered_at, delivery_id) AS place
  FROM season_files
),
every_line AS (
  SELECT delivery_id, year, CAST(year AS VARCHAR) || ',' ||
    replace(replace(replace(line, '*', ''), ',,', ',0,'), ',,', ',0,') AS line
  FROM season_lines JOIN events USING (delivery_id)
  WHERE regexp_matches(line, '[^\\x00-\\x20]') AND NOT starts_with(line, 'Rk')
),
{judged_cte("judged_lines", "every_line")},
numbers AS (
  SELECT delivery_id, category, CAST(trim(f[position]) AS DOUBLE) AS value
  FROM judged_lines, (VALUES ('FG', 12), ('FT', 22), ('3P', 13), ('TRB', 25), ('AST', 26), ('STL', 27), ('BLK', 28),
    ('TOV', 29), ('PTS', 31)) positions(category, position)
  WHERE bad IS NULL
),
seen AS (
  SELECT e.delivery_id, e.place, p.delivery_id AS part_id, p.place AS part_place,
    max(p.place) OVER (PARTITION BY e.delivery_id, p.file_name) AS newest,
    max(p.place) FILTER (WHERE p.place < e.place) OVER (PARTITION BY e.delivery_id, p.file_name) AS newest_before
  FROM events e JOIN events p ON p.league = e.league AND p.year = e.year AND p.place <= e.place
),
moved AS (
  SELECT s.delivery_id, category, count(value) FILTER (WHERE part_place = newest_before) AS rows_before,
    count(value) FILTER (WHERE part_place = newest) AS rows_after,
    avg(value) FILTER (WHERE part_place = newest_before) AS mean_before,
    avg(value) FILTER (WHERE part_place = newest) AS mean_after,
    stddev_samp(value) FILTER (WHERE part_place = newest_before) AS stddev_before,
    stddev_samp(value) FILTER (WHERE part_place = newest) AS stddev_after
  FROM seen s JOIN numbers n ON n.delivery_id = s.part_id GROUP BY ALL
)
SELECT delivery_id, league, year, category, coalesce(rows_before, 0) AS rows_before, coalesce(rows_after, 0) AS rows_after,
  mean_before, mean_after, stddev_before, stddev_after
FROM events CROSS JOIN (SELECT category FROM rating_categories) LEFT JOIN moved USING (delivery_id, category)
"""
