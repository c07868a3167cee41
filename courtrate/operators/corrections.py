"""What corrected, resent and withdrawn files change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtrate.operators import cleaning, scoring
from courtrate.operators.deliveries import current_deliveries
from courtrate.schema import PLAYER_KEYS, SEASON_KEYS, rated_columns

SEASON = list(SEASON_KEYS)


def first_deliveries(files: DataFrame) -> DataFrame:
    """The delivery rows that came first for their file name; ties go to the smaller id."""
    first = files.groupBy("file_name").agg(F.min(F.struct("delivered_at", "delivery_id")).alias("first"))
    return files.join(first.select(F.col("first.delivery_id").alias("delivery_id")), "delivery_id", "left_semi")


def with_digest(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``digest``: equal for deliveries whose lines have the same text in the same order.

    Sums of two hashes per line need no sorting and are added up before the shuffle.
    """
    hashes = [F.sum(F.xxhash64(F.lit(seed), "line_no", "line").cast("decimal(38,0)")) for seed in (0, 1)]
    digests = (
        lines.join(deliveries.select("delivery_id"), "delivery_id", "left_semi")
        .groupBy("delivery_id")
        .agg(F.concat_ws(":", F.count("*"), *hashes).alias("digest"))
    )
    return deliveries.join(digests, "delivery_id", "left").withColumn("digest", F.coalesce("digest", F.lit("empty")))


def withdrawn_files(files: DataFrame, notices: DataFrame) -> DataFrame:
    """The current deliveries that a notice withdraws, as ``current_deliveries`` lists them.

    A notice covers every delivery up to its own time, so a later one brings the file back.
    """
    last = notices.groupBy("file_name").agg(F.max("withdrawn_at").alias("withdrawn_at"))
    covered = current_deliveries(files).join(last, "file_name").filter("withdrawn_at >= delivered_at")
    return covered.drop("withdrawn_at")


def rerate(old: DataFrame | None, parsed: DataFrame, seasons: DataFrame, categories) -> DataFrame:
    """Rows of every season that a change touches, re-rated where needed.

    ``parsed`` holds the new rows of the changed ``seasons``. Returns the full new
    content of these, and of every other season with a player from them, whose
    experience can differ.
    """
    columns, player = rated_columns(categories), list(PLAYER_KEYS)
    experience = F.col("age") - F.col("min_age")
    scored = scoring.score_without_experience(parsed, categories)
    if old is None:
        return scored.join(scoring.first_age(parsed), player).withColumn("experience", experience).select(*columns)
    others = old.join(seasons, SEASON, "left_anti")
    affected = parsed.select(*player).unionByName(old.join(seasons, SEASON).select(*player)).distinct()
    ages = others.join(affected, player).select(*player, "age").unionByName(parsed.select(*player, "age"))
    youngest = ages.groupBy(*player).agg(F.min("age").alias("min_age"))
    new_rows = scored.join(youngest, player).withColumn("experience", experience)
    touched = others.join(affected, player).select(*SEASON).distinct()
    moved = (
        others.join(touched, SEASON)
        .join(youngest, player, "left")
        .withColumn("experience", F.coalesce(experience, "experience"))
    )
    return new_rows.select(*columns).unionByName(moved.select(*columns))


def replace_seasons(old: DataFrame, new: DataFrame, seasons: DataFrame) -> DataFrame:
    """``old`` with the given seasons, and all seasons of ``new``, taken from ``new``."""
    replaced = new.select(*SEASON).unionByName(seasons.select(*SEASON)).distinct()
    return old.join(replaced, SEASON, "left_anti").unionByName(new)


def staged_files(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Staged lines of the given deliveries, which have a ``year``."""
    chosen = deliveries.select("delivery_id", "year")
    return cleaning.stage_lines(
        lines.select("line_id", "delivery_id", "league", "line_no", "line").join(chosen, "delivery_id")
    )


def counted(condition: Column) -> Column:
    return F.count(F.when(condition, 1))


def withdrawal_report(
    current: DataFrame, withdrawn: DataFrame, removed: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Per season, what withdrawn files took away.

    ``removed`` holds the judged staged lines of the ``withdrawn`` deliveries,
    ``before`` and ``after`` the rated rows.
    """
    gone = F.col("gone")
    marked = current.join(withdrawn.select("file_name", F.lit(True).alias("gone")), "file_name", "left")
    files = marked.groupBy(*SEASON).agg(
        counted(gone).alias("files_withdrawn"), counted(gone.isNull()).alias("files_left")
    )
    lines = removed.groupBy(*SEASON).agg(
        F.count("*").alias("lines_removed"), counted(F.col("accepted")).alias("rows_removed")
    )
    earlier = before.select("line_id", F.col("experience").alias("experience_before"))
    changed = after.select(*SEASON, "line_id", "experience").join(earlier, "line_id")
    moved = changed.filter(~F.col("experience").eqNullSafe(F.col("experience_before")))
    moved = moved.groupBy(*SEASON).agg(F.count("*").alias("experience_changed"))
    report = files.join(lines, SEASON, "left").join(moved, SEASON, "left").fillna(0)
    return report.filter("files_withdrawn > 0 OR experience_changed > 0").select(
        *SEASON,
        "files_withdrawn",
        "files_left",
        "lines_removed",
        "rows_removed",
        "experience_changed",
        (F.col("files_left") == 0).alias("season_gone"),
    )


def revised_seasons(first: DataFrame, current: DataFrame) -> DataFrame:
    """Seasons of which a file's ``current`` delivery has another digest than its ``first``."""
    earlier = first.select("file_name", F.col("digest").alias("first_digest"))
    return current.join(earlier, "file_name").filter("digest <> first_digest").select(*SEASON).distinct()


def compare_ratings(first: DataFrame, current: DataFrame) -> DataFrame:
    """Per season and name, rows and mean nTOT of two ratings of the same seasons."""
    both = first.select(*SEASON, "name", "nTOT", F.lit(True).alias("is_first")).unionByName(
        current.select(*SEASON, "name", "nTOT", F.lit(False).alias("is_first"))
    )
    in_first = F.col("is_first")
    return both.groupBy(*SEASON, "name").agg(
        counted(in_first).alias("first_rows"),
        counted(~in_first).alias("current_rows"),
        F.avg(F.when(in_first, F.col("nTOT"))).alias("first_nTOT"),
        F.avg(F.when(~in_first, F.col("nTOT"))).alias("current_nTOT"),
    )
