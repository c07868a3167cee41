"""Resumable refresh, file upsert and exports."""

import os

import pyarrow.parquet as pq

import frames
import landing
from courtrate.plans import core, refresh
from test_golden import SEASONS


def test_refresh_resumes_and_reruns_without_change(spark, tmp_path):
    d = str(tmp_path / "league")
    landing.write_league(d, SEASONS)
    partial = {r["output"] for r in refresh.refresh_all_ratings(spark, d, stop_after="clean").collect()}
    assert "staged" in partial
    first = {r["output"]: r["rows"] for r in refresh.refresh_all_ratings(spark, d).collect()}
    assert first == {"staged": 9, "rejects": 0, "player": 9, "age_trend": 5, "exp_trend": 3}
    files_before = sorted(spark.table("player").inputFiles())
    again = {r["output"]: r["rows"] for r in refresh.refresh_all_ratings(spark, d).collect()}
    assert again == first
    assert sorted(spark.table("player").inputFiles()) == files_before


def test_upsert_applies_only_changed_files(spark, tmp_path):
    d = str(tmp_path / "league")
    landing.write_league(d, SEASONS)
    first = refresh.upsert_redelivered_files(spark, d).collect()
    assert {r["status"] for r in first} == {"new"}
    # Deliver 1981 again with one line changed, and 1982 again unchanged, a day later.
    changed = ["", landing.RAW_HEADER] + [SEASONS[1981][0].replace(",24.0", ",25.0")] + SEASONS[1981][1:]
    same_rows = pq.read_table(os.path.join(d, "season_lines.parquet")).to_pylist()
    same_1982 = [r["line"] for r in same_rows if r["delivery_id"] == 1002]
    extra = [
        ("leagues_GLD_1981_per_game_per_game.csv", "2020-02-01T00:00:00", changed),
        ("leagues_GLD_1982_per_game_per_game.csv", "2020-02-02T00:00:00", same_1982),
    ]
    landing.write_league(d, SEASONS, extra_files=extra)
    spark.catalog.refreshByPath(d)  # the tables were replaced in place
    report = {r["file_name"][12:16]: r for r in refresh.upsert_redelivered_files(spark, d).collect()}
    assert report["1981"]["status"] == "replaced"
    assert report["1982"]["status"] == "identical"
    assert report["1980"]["status"] == "new"
    # An identical re-delivery is skipped, so its lines keep the ids of the delivery
    # applied before; the staged text per season equals a full clean.
    merged = refresh.merged_staged_lines(spark).select("league", "year", "line")
    full = core.clean_season_files(spark, d).select("league", "year", "line")
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0
