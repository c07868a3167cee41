"""Reports over parsed rows: careers, rosters, namesakes and data checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtrate.plans.joins import join_small


def player_years(parsed: DataFrame) -> DataFrame:
    """Distinct (league, name, year) of the parsed rows."""
    return parsed.select("league", "name", "year").distinct()


def career_gaps(parsed: DataFrame) -> DataFrame:
    """Every stretch of missed seasons between consecutive years of a player's career.

    The window runs over distinct years, so a player's partition holds at most
    one row per season.
    """
    w = Window.partitionBy("league", "name").orderBy("year")
    py = player_years(parsed).withColumn("from_year", F.lag("year").over(w))
    gaps = py.filter(F.col("year") - F.col("from_year") > 1)
    return gaps.select(
        "league", "name", "from_year", F.col("year").alias("to_year"),
        (F.col("year") - F.col("from_year") - 1).alias("missed"),
    )


def one_season_players(parsed: DataFrame) -> DataFrame:
    g = parsed.groupBy("league", "name").agg(
        F.min("year").alias("year"), F.max("year").alias("_last"), F.count(F.lit(1)).alias("rows")
    )
    return g.filter(F.col("year") == F.col("_last")).select("league", "name", "year", "rows")


def cross_league_names(parsed: DataFrame) -> DataFrame:
    """Names seen in two or more leagues in one year; the set aggregates map-side."""
    g = parsed.groupBy("name", "year").agg(F.array_sort(F.collect_set("league")).alias("leagues"))
    g = g.withColumn("n_leagues", F.size("leagues"))
    return g.filter(F.col("n_leagues") >= 2)


def roster_turnover(parsed: DataFrame) -> DataFrame:
    """Returning, new and departed players against the league's previous year.

    A full outer join of each season's distinct names with the previous
    season's, keyed by (league, year, name), which is unique on both sides.
    """
    py = player_years(parsed)
    prev = py.select("league", (F.col("year") + 1).alias("year"), "name").withColumn("_p", F.lit(1))
    cur = py.withColumn("_c", F.lit(1))
    both = cur.join(prev, ["league", "year", "name"], "full_outer")
    g = both.groupBy("league", "year").agg(
        F.count("_c").alias("players"),
        F.count(F.when(F.col("_c").isNotNull() & F.col("_p").isNotNull(), 1)).alias("returning"),
        F.count(F.when(F.col("_c").isNull(), 1)).alias("departed"),
    )
    has_both = (F.col("players") > 0) & (F.col("returning") + F.col("departed") > 0)
    return g.filter(has_both).select(
        "league", "year", "players", "returning",
        (F.col("players") - F.col("returning")).alias("new_players"), "departed",
    )


def traded_player_seasons(parsed: DataFrame) -> DataFrame:
    tot = F.col("team") == F.lit("TOT")
    g = parsed.groupBy("league", "year", "name").agg(
        F.count(F.when(tot, 1)).cast("int").alias("tot_rows"),
        F.count(F.when(~tot, 1)).cast("int").alias("team_rows"),
        F.sum(F.when(tot, F.col("GP").cast("long"))).alias("tot_GP"),
        F.sum(F.when(~tot, F.col("GP").cast("long"))).alias("team_GP"),
        F.count_distinct(F.when(~tot, F.col("team"))).cast("int").alias("teams"),
    )
    consistent = (F.col("tot_rows") == 1) & (F.col("team_rows") >= 2) & F.coalesce(
        F.col("tot_GP") == F.col("team_GP"), F.lit(False)
    )
    return g.filter(F.col("tot_rows") >= 1).withColumn("consistent", consistent)


def birth_year(parsed: DataFrame) -> DataFrame:
    """Add ``birth_year = year - age`` where the age is recorded (>= 1), else NULL."""
    return parsed.withColumn("birth_year", F.when(F.col("age") >= 1, F.col("year") - F.col("age")))


def namesake_candidates(parsed: DataFrame) -> DataFrame:
    b = birth_year(parsed).filter(F.col("birth_year").isNotNull())
    g = b.groupBy("league", "name").agg(
        F.min("birth_year").alias("min_birth"),
        F.max("birth_year").alias("max_birth"),
        F.count_distinct("birth_year").cast("int").alias("distinct_births"),
        F.count(F.lit(1)).alias("rows"),
    )
    return g.filter(F.col("max_birth") - F.col("min_birth") > 1)


def career_identity_resolution(parsed: DataFrame) -> DataFrame:
    """Split namesakes into persons: rows of one name whose birth years chain within one year.

    Birth years are integers, so the connected components of the "differ by at
    most one" link are the runs of consecutive distinct birth years of a name.
    Gaps-and-islands over the distinct birth years finds them without iteration;
    that window holds one row per distinct birth year of a name.
    """
    rows = birth_year(parsed).select("line_id", "league", "name", "year", "birth_year")
    births = rows.filter(F.col("birth_year").isNotNull()).select("league", "name", "birth_year").distinct()
    w = Window.partitionBy("league", "name").orderBy("birth_year")
    step = F.when(F.col("birth_year") - F.lag("birth_year").over(w) <= 1, 0).otherwise(1)
    islands = births.withColumn("_island", F.sum(step).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    linked = rows.join(islands, ["league", "name", "birth_year"], "left")
    persons = (
        linked.filter(F.col("_island").isNotNull())
        .groupBy("league", "name", "_island")
        .agg(F.min("line_id").alias("_pid"))
    )
    out = linked.join(persons, ["league", "name", "_island"], "left")
    return out.select(
        "line_id", "league", "name", "year", "birth_year",
        F.coalesce(F.col("_pid"), F.col("line_id")).alias("person_id"),
    )


def stat_line_sanity_check(parsed: DataFrame) -> DataFrame:
    from courtrate.schema import DOUBLE_FIELDS

    c = F.col
    negative = c("age") < 0
    for name in ["GP", "GS", *DOUBLE_FIELDS]:
        negative = negative | (c(name) < 0)

    def outside(col, hi):
        return (c(col) < 0) | (c(col) > hi)

    rules = [
        ("negative_value", negative),
        ("rate_range", outside("FGP", 1) | outside("3PP", 1) | outside("2PP", 1) | outside("FTP", 1) | outside("eFG", 1.5)),
        ("made_le_attempts", (c("FG") > c("FGA")) | (c("3P") > c("3PA")) | (c("2P") > c("2PA")) | (c("FT") > c("FTA"))),
        ("gs_le_gp", c("GS") > c("GP")),
        ("rebounds_sum", (c("ORB") + c("DRB") > 0) & (F.abs(c("TRB") - c("ORB") - c("DRB")) > 0.15)),
    ]
    failed = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    return parsed.select("line_id", "league", "year", "name", failed.alias("failed")).filter(F.size("failed") > 0)


def career_retention(parsed: DataFrame) -> DataFrame:
    """Share of each debut cohort still playing k seasons after its debut.

    Per player, the debut year; per (cohort, year), distinct active players;
    every k from 0 to the cohort's last seen year is generated with ``sequence``
    (bounded by the league's span of seasons), so years with no active player
    appear with 0.
    """
    py = player_years(parsed)
    debut = py.groupBy("league", "name").agg(F.min("year").alias("debut_year"))
    tagged = join_small(py, debut, ["league", "name"])
    active = tagged.groupBy("league", "debut_year", "year").agg(F.count(F.lit(1)).alias("active"))
    cohorts = tagged.groupBy("league", "debut_year").agg(
        F.count_distinct("name").alias("cohort_size"), F.max("year").alias("_last")
    )
    ks = cohorts.select(
        "league", "debut_year", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.col("_last") - F.col("debut_year"))).alias("k"),
    ).withColumn("year", F.col("debut_year") + F.col("k"))
    out = ks.join(active, ["league", "debut_year", "year"], "left")
    active_n = F.coalesce(F.col("active"), F.lit(0)).cast("long")
    return out.select(
        "league", "debut_year", F.col("k").cast("int"), "cohort_size",
        active_n.alias("active"), (active_n / F.col("cohort_size")).alias("share"),
    )
