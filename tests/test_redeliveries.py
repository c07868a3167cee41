"""Corrected, emptied and interrupted deliveries, and tables of several databases."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

import frames
import landing
from courtrate.plans import core, refresh, reports
from courtrate.streaming import incremental, ingest, state
from test_golden import SEASONS


def deliver_header_only(folder, everything, years):
    """Land new deliveries that hold a header alone; ``everything`` gets old and new ones together."""
    extra = [
        (f"leagues_007_{year}_per_game_per_game.csv", "2020-02-01T00:00:00", ["", landing.RAW_HEADER]) for year in years
    ]
    landing.write_league(everything, SEASONS, "007", extra)
    for table in ("season_lines", "season_files"):
        rows = pq.read_table(os.path.join(everything, f"{table}.parquet"))
        pq.write_table(rows.filter(pc.field("delivery_id") >= 1000 + len(SEASONS)), f"{folder}/{table}-1.parquet")


@pytest.mark.parametrize("years", [[1981], sorted(SEASONS)])
def test_streams_drop_seasons_that_lost_all_lines(spark, tmp_path, years):
    folder, everything = str(tmp_path / "landing"), str(tmp_path / "everything")
    landing.write_league(folder, SEASONS, "007")
    assert ingest.ingest_season_stream(spark, folder).count() == 9
    assert incremental.incremental_career_refresh(spark, folder).count() == 8
    deliver_header_only(folder, everything, years)
    staged = ingest.ingest_season_stream(spark, folder)
    assert dict(staged.dtypes)["league"] == "string"
    frames.assert_same(staged, frames.duck_result(core.CLEAN_SEASON_FILES_SQL, everything), key=["line_id"])
    trends = incremental.incremental_career_refresh(spark, folder)
    frames.assert_same(trends, frames.duck_result(core.CAREER_TRENDS_SQL, everything), key=["league", "axis", "ageOrExp"])
    rated = incremental.incremental_rating_refresh(spark, folder)
    frames.assert_same(rated, frames.duck_result(core.RATE_PLAYER_SEASONS_SQL, everything), key=["line_id"])


def test_ingest_repeats_an_interrupted_batch(spark, tmp_path, monkeypatch):
    folder, everything = str(tmp_path / "landing"), str(tmp_path / "everything")
    landing.write_league(folder, SEASONS, "007")
    ingest.ingest_season_stream(spark, folder)
    deliver_header_only(folder, everything, [1980])

    def stop(*_):
        raise RuntimeError("stopped before the batch was recorded")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped before"):
        patch.setattr(state, "record_applied", stop)
        ingest.ingest_season_stream(spark, folder)
    staged = ingest.ingest_season_stream(spark, folder)
    frames.assert_same(staged, frames.duck_result(core.CLEAN_SEASON_FILES_SQL, everything), key=["line_id"])


def test_changed_categories_change_the_ratings(spark, tmp_path):
    folder = str(tmp_path / "league")
    landing.write_league(folder, SEASONS)
    before = {r["line_id"]: r["zTOV"] for r in core.rate_player_seasons(spark, folder).collect()}
    table = landing.CATEGORIES.to_pandas().assign(sign=1)
    table.astype({"sign": "int32"}).to_parquet(f"{folder}/rating_categories.parquet")
    spark.catalog.refreshByPath(folder)
    after = {r["line_id"]: r["zTOV"] for r in core.rate_player_seasons(spark, folder).collect()}
    assert after == {k: -v for k, v in before.items()}


def test_season_folder_rates_a_range_into_its_own_database(spark, tmp_path):
    (tmp_path / "GLD").mkdir()
    for (year, lines), end in zip(SEASONS.items(), ("\n", "\r\n", "\r")):
        text = end.join(["", landing.RAW_HEADER, *lines, "4,broken"])
        (tmp_path / "GLD" / f"leagues_GLD_{year}_per_game_per_game.csv").write_bytes(text.encode())
    everything = refresh.rate_season_folder(spark, str(tmp_path), "all_years").count()
    late = refresh.rate_season_folder(spark, str(tmp_path), "late_years", 1981, 1982)
    assert (everything, late.count()) == (9, 6)
    assert (spark.table("all_years.player").count(), spark.table("late_years.player").count()) == (9, 6)
    assert spark.table("late_years.rejects").count() == 2
    # Experience starts with the first season of the range.
    assert {r["experience"] for r in late.filter("year = 1981").collect()} == {0}
    landing.write_league(str(tmp_path / "landing"), {y: SEASONS[y] for y in (1981, 1982)})
    same = core.rate_player_seasons(spark, str(tmp_path / "landing")).drop("line_id")
    pairs = zip(same.sort("name", "year").collect(), late.sort("name", "year").collect(), strict=True)
    assert all(frames.close(tuple(a), tuple(b)) for a, b in pairs)


def test_leagues_are_named_by_their_folder(spark, tmp_path):
    (tmp_path / "A_1999_B").mkdir()
    text = "\n".join(["", landing.RAW_HEADER, *SEASONS[1981]])
    (tmp_path / "A_1999_B" / "leagues_A_1999_B_2001_per_game_per_game.csv").write_text(text)
    (tmp_path / "leagues_GLD_1981_per_game_per_game.csv").write_text(text)
    rated = refresh.rate_season_folder(spark, str(tmp_path), "odd_names")
    assert {(r.league, r.year) for r in rated.collect()} == {("A_1999_B", 2001), ("GLD", 1981)}


def test_files_without_lines_are_reported(spark, tmp_path):
    folder = str(tmp_path)
    landing.write_league(folder, SEASONS, extra_files=[("leagues_GLD_1990_per_game_per_game.csv", "2020-02-01T00:00:00", [])])
    report = {r.year: r for r in reports.file_quality_report(spark, folder).collect()}
    assert (report[1990].lines, report[1990].accepted, report[1990].repeated_lines) == (0, 0, 0)
    assert report[1981].accepted == 3
    frames.assert_same(
        reports.file_quality_report(spark, folder), frames.duck_result(reports.FILE_QUALITY_REPORT_SQL, folder), key=["file_name"]
    )


def test_a_changed_file_leaves_its_siblings_alone(spark, tmp_path):
    """The season 1981 comes in two files, and the second is corrected."""
    folder, second = str(tmp_path), "leagues_GLD_1981_per_game_per_game_2.csv"
    first_half = {1980: SEASONS[1980], 1981: SEASONS[1981][:2]}
    rest = (second, "2020-02-01T00:00:00", SEASONS[1981][2:])
    landing.write_league(folder, first_half, extra_files=[rest])
    refresh.upsert_redelivered_files(spark, folder)
    before = set(spark.table(refresh.MERGED_TABLE).inputFiles())
    corrected = (second, "2020-03-01T00:00:00", [SEASONS[1981][2].replace(",5.1", ",6.1")])
    landing.write_league(folder, first_half, extra_files=[rest, corrected])
    spark.catalog.refreshByPath(folder)
    refresh.upsert_redelivered_files(spark, folder)
    after = set(spark.table(refresh.MERGED_TABLE).inputFiles())
    assert len(before) == len(after) == 3 and all("_2.csv" in f for f in before ^ after)
    merged = refresh.merged_staged_lines(spark)
    frames.assert_same(merged, frames.duck_result(core.CLEAN_SEASON_FILES_SQL, folder), key=["line_id"])


def test_streams_keep_the_named_tables_of_a_database(spark, tmp_path):
    folder = str(tmp_path)
    landing.write_league(folder, SEASONS)
    incremental.incremental_career_refresh(spark, folder, database="live_ratings")
    counts = {t: spark.table(f"live_ratings.{t}").count() for t in ("player", "rejects", "age_trend", "exp_trend")}
    assert counts == {"player": 9, "rejects": 0, "age_trend": 5, "exp_trend": 3}
