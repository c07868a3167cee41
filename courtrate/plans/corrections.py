"""Jobs for files that were corrected, resent or withdrawn after they were rated."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtrate.operators import careers, cleaning, corrections, scoring
from courtrate.operators.corrections import SEASON
from courtrate.operators.deliveries import current_deliveries, file_seasons
from courtrate.plans.core import AGE_TREND_TABLE, EXP_TREND_TABLE, PLAYER_TABLE, STAGED_TABLE, TREND_KEY
from courtrate.plans.joins import write_intermediate
from courtrate.plans.oracle_sql import BASE_CTES, RATED_CTES, with_ctes
from courtrate.plans.panel import Panel
from courtrate.schema import PARSED_COLUMNS, STAGED_COLUMNS, TREND_COLUMNS, rated_columns
from courtrate.session import output_path, source_tag
from courtrate.sources.releases import SEASON_INDEX, Releases
from courtrate.sources.sinks import replace_tables
from courtrate.sources.tables import read_landing, read_table

WITHDRAWALS = "file_withdrawals"


def trend_tables(player: DataFrame) -> dict[str, DataFrame]:
    """The rows of tables ``age_trend`` and ``exp_trend`` for the given rated rows."""
    trend = careers.trends(careers.career_deltas(player)).select(*TREND_KEY, *TREND_COLUMNS)
    trend = write_intermediate(trend, "trends")
    return {AGE_TREND_TABLE: trend.filter("axis = 'age'"), EXP_TREND_TABLE: trend.filter("axis = 'exp'")}


def apply_file_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take withdrawn files out of staged lines, ratings and trends; report what each season lost.

    Only seasons with a withdrawn file are rated again. Other seasons of their
    players get a new experience where a younger season is gone. All four tables
    change together, after their new rows are written.
    """
    panel = Panel.of(spark, data_dir)
    files, lines = panel.landing.files, panel.landing.lines
    current = current_deliveries(files)
    withdrawn = write_intermediate(
        corrections.withdrawn_files(files, read_table(spark, data_dir, WITHDRAWALS)), "withdrawn-files"
    )
    seasons = withdrawn.select(*SEASON).distinct()

    left = current.join(withdrawn, "file_name", "left_anti").join(seasons, SEASON, "left_semi")
    staged = write_intermediate(corrections.staged_files(lines, left), "left-lines")
    removed = cleaning.accepted_flag(corrections.staged_files(lines, withdrawn))
    parsed = write_intermediate(cleaning.parse_lines(staged), "left-rows")
    rated = write_intermediate(corrections.rerate(panel.rated, parsed, seasons, panel.categories), "left-ratings")
    player = write_intermediate(corrections.replace_seasons(panel.rated, rated, seasons), "player-left")

    report = write_intermediate(
        corrections.withdrawal_report(current, withdrawn, removed, panel.rated, rated), "withdrawal-report"
    )
    kept = panel.staged.join(seasons, SEASON, "left_anti").select(*STAGED_COLUMNS)
    replace_tables({STAGED_TABLE: kept.unionByName(staged.select(*STAGED_COLUMNS))}, partition_by=SEASON)
    replace_tables({PLAYER_TABLE: player, **trend_tables(player)})
    return report


def _rated_from(files: str) -> str:
    """Reference SQL: staged lines and rated rows of the given deliveries only."""
    ctes = with_ctes(f"season_files AS ({files})", BASE_CTES, RATED_CTES)
    return f"({ctes} SELECT s.league, s.year, s.line_id, r.line_id AS rated_id, r.name, r.nTOT, r.experience " \
        "FROM staged s LEFT JOIN rated r USING (line_id))"


_CURRENT = """(SELECT *, TRY_CAST(substr(file_name, length(league) + 10, 4) AS INTEGER) AS year
  FROM main.season_files QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY delivered_at DESC, delivery_id DESC) = 1)"""

APPLY_FILE_WITHDRAWALS_SQL = f"""
WITH gone AS (
  SELECT file_name FROM {_CURRENT} c
  WHERE EXISTS (SELECT 1 FROM file_withdrawals w WHERE w.file_name = c.file_name AND w.withdrawn_at >= c.delivered_at)
),
seasons AS (
  SELECT league, year, count(*) FILTER (WHERE file_name IN (FROM gone)) AS files_withdrawn,
    count(*) FILTER (WHERE file_name NOT IN (FROM gone)) AS files_left
  FROM {_CURRENT} GROUP BY ALL
),
before AS {_rated_from("SELECT * FROM main.season_files")},
after AS {_rated_from("SELECT * FROM main.season_files WHERE file_name NOT IN (FROM gone)")},
changes AS (
  SELECT b.league, b.year, count(*) FILTER (WHERE a.line_id IS NULL) AS lines_removed,
    count(b.rated_id) FILTER (WHERE a.line_id IS NULL) AS rows_removed,
    count(*) FILTER (WHERE a.rated_id IS NOT NULL AND a.experience <> b.experience) AS experience_changed
  FROM before b LEFT JOIN after a USING (line_id) GROUP BY ALL
)
SELECT league, year, files_withdrawn, files_left, coalesce(lines_removed, 0) AS lines_removed,
  coalesce(rows_removed, 0) AS rows_removed, coalesce(experience_changed, 0) AS experience_changed,
  files_left = 0 AS season_gone
FROM seasons LEFT JOIN changes USING (league, year)
WHERE files_withdrawn > 0 OR experience_changed > 0
"""


def rating_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player of every revised season, the rating first published and the current one.

    Only seasons with a corrected file are rated a second time.
    """
    panel = Panel.of(spark, data_dir)
    files, lines = panel.landing.files, panel.landing.lines
    first = file_seasons(corrections.first_deliveries(files))
    resent = current_deliveries(files).join(first.select("delivery_id"), "delivery_id", "left_anti")
    originals = first.join(resent.select("file_name"), "file_name", "left_semi")
    seasons = write_intermediate(
        corrections.revised_seasons(corrections.with_digest(originals, lines), corrections.with_digest(resent, lines)),
        "revised-seasons",
    )
    staged = corrections.staged_files(lines, first.join(seasons, SEASON, "left_semi"))
    parsed = write_intermediate(cleaning.parse_lines(staged), "first-rows")
    rated = scoring.score_without_experience(parsed, panel.categories)
    return corrections.compare_ratings(rated, panel.rated.join(seasons, SEASON, "left_semi"))


RATING_REVISIONS_SQL = f"""
WITH ordered AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY delivered_at, delivery_id) AS place,
    count(*) OVER (PARTITION BY file_name) AS deliveries
  FROM main.season_files
),
texts AS (SELECT delivery_id, string_agg(line, chr(30) ORDER BY line_no) AS text FROM season_lines GROUP BY delivery_id),
revised AS (
  SELECT DISTINCT o.league, TRY_CAST(substr(o.file_name, length(o.league) + 10, 4) AS INTEGER) AS year
  FROM ordered o JOIN {_CURRENT} c USING (file_name)
  LEFT JOIN texts a ON a.delivery_id = o.delivery_id LEFT JOIN texts b ON b.delivery_id = c.delivery_id
  WHERE o.place = 1 AND a.text IS DISTINCT FROM b.text
),
first_rating AS {_rated_from("SELECT * EXCLUDE (place, deliveries) FROM ordered WHERE place = 1")},
current_rating AS {_rated_from("SELECT * FROM main.season_files")},
both_ratings AS (
  SELECT league, year, name, nTOT, true AS is_first FROM first_rating WHERE rated_id IS NOT NULL
  UNION ALL SELECT league, year, name, nTOT, false FROM current_rating WHERE rated_id IS NOT NULL
)
SELECT league, year, name, count(*) FILTER (WHERE is_first) AS first_rows,
  count(*) FILTER (WHERE NOT is_first) AS current_rows,
  avg(nTOT) FILTER (WHERE is_first) AS first_nTOT, avg(nTOT) FILTER (WHERE NOT is_first) AS current_nTOT
FROM both_ratings JOIN revised USING (league, year) GROUP BY league, year, name
"""


def _with_experience(player: DataFrame) -> DataFrame:
    """Add experience, which a change of any season can move in all others, to stored ratings."""
    scores = [c for c in player.columns if c not in PARSED_COLUMNS]
    return scoring.with_experience(player, "left").select(*PARSED_COLUMNS, "experience", *scores)


def releases_of(spark: SparkSession, data_dir: str) -> Releases:
    """The yearly rating releases of a landing folder."""
    folder = output_path(spark, "rating_releases", source_tag(data_dir))
    return Releases(spark, folder, by_season={STAGED_TABLE: lambda lines: lines, PLAYER_TABLE: _with_experience})


def rating_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish staged lines, ratings and trends as known at each year's end; report every season of each release.

    A release stores and rates only seasons that got a delivery since the one
    before, and shares all others with it. Trends are worked out again for the
    leagues of these seasons. Its tables become visible together and stay readable:
    ``releases_of(spark, folder).table("player", 2021)``.
    """
    landing = read_landing(spark, data_dir)
    categories = landing.categories()
    releases = releases_of(spark, data_dir)
    files = write_intermediate(corrections.with_digest(landing.files, landing.lines), "delivery-digests")
    digests = files.select("delivery_id", "digest")
    years = [r[0] for r in files.select(F.year("delivered_at")).distinct().orderBy(F.year("delivered_at")).collect()]

    def current_by(release: int) -> DataFrame:
        return current_deliveries(files.filter(F.year("delivered_at") <= release)).join(digests, "delivery_id")

    reports, known, previous = [], current_by(0), None
    stored = [c for c in rated_columns(categories) if c != "experience"]
    for release in years:
        current = write_intermediate(current_by(release), "release-files")
        earlier = known.select("file_name", F.col("delivery_id").alias("old_id"), F.col("digest").alias("old_digest"))
        seen = known.select(*SEASON, F.lit(True).alias("seen")).distinct()
        compared = current.join(earlier, "file_name", "left").join(seen, SEASON, "left")
        other_text = F.coalesce(F.col("digest") != F.col("old_digest"), F.lit(True))
        status = compared.groupBy(*SEASON).agg(
            F.when(~F.bool_or(F.coalesce("seen", F.lit(False))), "new")
            .when(F.bool_or(other_text), "revised")
            .otherwise("unchanged")
            .alias("status")
        )
        # A file resent unchanged is no revision, but its rows carry the new delivery's line ids.
        moved = compared.filter("old_id IS NULL OR old_id <> delivery_id")
        seasons = write_intermediate(moved.select(*SEASON).distinct(), "release-seasons")

        attempt = uuid.uuid4().hex
        lines = corrections.staged_files(landing.lines, current.join(seasons, SEASON, "left_semi"))
        lines = releases.write(attempt, STAGED_TABLE, lines.select(*STAGED_COLUMNS))
        parsed = write_intermediate(cleaning.parse_lines(lines), "release-rows")
        rated = scoring.score_without_experience(parsed, categories).select(*stored)
        rated = releases.write(attempt, PLAYER_TABLE, rated)

        index = lines.groupBy(*SEASON).agg(F.lit(attempt).alias("attempt"), F.count("*").alias("staged_lines")).join(
            rated.groupBy(*SEASON).agg(F.count("*").alias("rated_rows"), F.avg("nTOT").alias("mean_nTOT")), SEASON, "left"
        )
        if previous is not None:
            shared = releases.read(previous, SEASON_INDEX).join(seasons, SEASON, "left_anti")
            index = index.unionByName(shared)
        index = releases.write(attempt, SEASON_INDEX, index)

        leagues = seasons.select("league").distinct()
        trends = trend_tables(releases.read(attempt, PLAYER_TABLE).join(leagues, "league", "left_semi"))
        for name, trend in trends.items():
            if previous is not None:
                trend = trend.unionByName(releases.read(previous, name).join(leagues, "league", "left_anti"))
            releases.write(attempt, name, trend)
        releases.commit(release, attempt)

        known, previous = current, attempt
        reports.append(
            status.join(index, SEASON, "left")
            .fillna(0, ["staged_lines", "rated_rows"])
            .select(F.lit(release).alias("release"), *SEASON, "staged_lines", "rated_rows", "mean_nTOT", "status")
        )
    if not reports:
        return spark.createDataFrame(
            [], "release int, league string, year int, staged_lines bigint, rated_rows bigint, mean_nTOT double, status string"
        )
    return reduce(DataFrame.unionByName, reports)
