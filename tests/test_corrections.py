"""Withdrawn, corrected and resent files, and the releases that keep earlier ratings."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import frames
import landing
from courtrate.operators import careers
from courtrate.plans import corrections
from courtrate.plans.panel import Panel
from courtrate.sources.releases import Releases
from courtrate.sources.tables import Landing
from test_golden import SEASONS

SEASON = ["league", "year"]


def write_notices(folder: str, notices: list[tuple[str, str]]) -> None:
    table = pa.table(
        {
            "withdrawal_id": pa.array(range(len(notices)), pa.int64()),
            "file_name": pa.array([n for n, _ in notices], pa.string()),
            "withdrawn_at": pa.array(
                [dt.datetime.fromisoformat(at).replace(tzinfo=dt.timezone.utc) for _, at in notices],
                pa.timestamp("us", tz="UTC"),
            ),
            "reason": pa.array([None] * len(notices), pa.string()),
        }
    )
    pq.write_table(table, os.path.join(folder, "file_withdrawals.parquet"))


def file_name(year: int) -> str:
    return f"leagues_GLD_{year}_per_game_per_game.csv"


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def state_of(spark, folder: str, files) -> Panel:
    """A fresh rating of the given deliveries only."""
    whole = Panel(spark, folder).landing
    return Panel(spark, landing=Landing(files=whole.files.filter(files), lines=whole.lines, categories_table=whole.categories_table))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "query,sql,key",
    [
        (corrections.apply_file_withdrawals, corrections.APPLY_FILE_WITHDRAWALS_SQL, SEASON),
        (corrections.rating_revisions, corrections.RATING_REVISIONS_SQL, [*SEASON, "name"]),
    ],
    ids=["withdrawals", "revisions"],
)
def test_reports_match_reference_sql(spark, folder, query, sql, key):
    path = frames.data_dir(folder)
    frames.assert_same(query(spark, path), frames.duck_result(sql, path), key=key)


def test_tables_equal_a_rating_without_the_withdrawn_files(spark, tmp_path):
    """1980 is withdrawn for good, 1981 was sent again later, and one notice names no file."""
    folder = str(tmp_path)
    again = (file_name(1981), "2021-01-01T00:00:00", ["", landing.RAW_HEADER, *SEASONS[1981]])
    landing.write_league(folder, SEASONS, extra_files=[again])
    write_notices(
        folder,
        [(file_name(1980), "2020-06-01T00:00:00"), (file_name(1980), "2020-07-01T00:00:00")]
        + [(file_name(1981), "2020-06-01T00:00:00"), ("unknown.csv", "2020-06-01T00:00:00")],
    )
    found = {r.year: r for r in corrections.apply_file_withdrawals(spark, folder).collect()}
    # Without 1980, Ann and Cy start later, so all their rows move; Bo has one row left.
    assert {y: (r.files_withdrawn, r.lines_removed, r.rows_removed, r.experience_changed) for y, r in found.items()} == {
        1980: (1, 3, 3, 0),
        1981: (0, 0, 0, 2),
        1982: (0, 0, 0, 2),
    }
    assert found[1980].season_gone and not found[1982].season_gone
    fresh = state_of(spark, folder, f"file_name <> '{file_name(1980)}'")
    assert same_rows(spark.table("staged_lines").select(fresh.staged.columns), fresh.staged)
    columns = [c for c in fresh.rated.columns if not c.startswith(("z", "n")) or c == "name"]
    assert same_rows(spark.table("player").select(columns), fresh.rated.select(columns))
    trend = {(r.axis, r.ageOrExp): r for r in careers.trends(fresh.deltas).collect()}
    for table, axis in (("age_trend", "age"), ("exp_trend", "exp")):
        rows = spark.table(table).collect()
        assert {(axis, r.ageOrExp) for r in rows} == {k for k in trend if k[0] == axis}
        assert all(r.deltaN_mean == pytest.approx(trend[axis, r.ageOrExp].deltaN_mean) for r in rows if r.deltaN_count)


def test_a_whole_league_can_disappear(spark, tmp_path):
    folder = str(tmp_path)
    landing.write_league(folder, SEASONS)
    write_notices(folder, [(file_name(y), "2022-01-01T00:00:00") for y in SEASONS])
    assert all(r.season_gone for r in corrections.apply_file_withdrawals(spark, folder).collect())
    assert [spark.table(t).count() for t in ("staged_lines", "player", "age_trend", "exp_trend")] == [0, 0, 0, 0]


def test_only_corrected_seasons_are_revised(spark, tmp_path):
    """1981 is corrected in one line and 1982 resent unchanged."""
    folder = str(tmp_path)
    corrected = ["", landing.RAW_HEADER, SEASONS[1981][0].replace(",24.0", ",12.0"), *SEASONS[1981][1:]]
    resent = ["", landing.RAW_HEADER, *SEASONS[1982][:2], landing.RAW_HEADER, *SEASONS[1982][2:]]
    landing.write_league(
        folder,
        SEASONS,
        extra_files=[
            (file_name(1981), "2021-03-01T00:00:00", corrected),
            (file_name(1982), "2021-03-01T00:00:00", resent),
        ],
    )
    found = {r.name: r for r in corrections.rating_revisions(spark, folder).collect()}
    assert set(found) == {"Ann Alpha", "Bo Beta", "Di Delta"} and {r.year for r in found.values()} == {1981}
    assert found["Ann Alpha"].first_nTOT == pytest.approx(1.356016, abs=1e-6)
    assert found["Ann Alpha"].current_nTOT < found["Ann Alpha"].first_nTOT
    assert found["Bo Beta"].current_nTOT > found["Bo Beta"].first_nTOT

    # As releases: 2020 holds the first versions, 2021 the corrected ones.
    rows = {(r.release, r.year): r for r in corrections.rating_releases(spark, folder).collect()}
    assert {k: r.status for k, r in rows.items()} == {
        (2020, 1980): "new",
        (2020, 1981): "new",
        (2020, 1982): "new",
        (2021, 1980): "unchanged",
        (2021, 1981): "revised",
        (2021, 1982): "unchanged",
    }
    assert all(r.staged_lines == r.rated_rows == 3 for r in rows.values())
    releases = corrections.releases_of(spark, folder)
    for release, files in ((2020, "year(delivered_at) = 2020"), (2021, "true")):
        fresh = state_of(spark, folder, files)
        assert same_rows(releases.table("staged_lines", release), fresh.staged)
        expected = {r.line_id: (r.experience, r.nTOT) for r in fresh.rated.collect()}
        assert {r.line_id: (r.experience, pytest.approx(r.nTOT)) for r in releases.table("player", release).collect()} == expected


def test_a_stopped_release_stays_invisible(spark, tmp_path):
    releases = Releases(spark, str(tmp_path))
    with pytest.raises(LookupError):
        releases.table("a")
    old, new = spark.range(3), spark.range(5)
    releases.publish(1, {"a": old, "b": old})
    broken = new.selectExpr("CASE WHEN id >= 0 THEN raise_error('stopped') ELSE id END AS id")
    with pytest.raises(Exception, match="stopped"):
        releases.publish(1, {"a": new, "b": broken})
    assert [releases.table(t).count() for t in ("a", "b")] == [3, 3]
    releases.publish(1, {"a": new, "b": new})
    releases.publish(2, {"a": old, "b": old})
    assert [releases.table(t, r).count() for t in ("a", "b") for r in (1, 2)] == [5, 3, 5, 3]


def test_a_stopped_write_leaves_all_tables_whole(spark):
    from courtrate.sources.sinks import replace_tables

    old, new = spark.range(3), spark.range(5)
    broken = new.selectExpr("CASE WHEN id >= 0 THEN raise_error('stopped') ELSE id END AS id")
    replace_tables({"first_part": old, "second_part": old})
    reader = spark.table("first_part")
    for stopped in ({"first_part": broken, "second_part": new}, {"first_part": new, "second_part": broken}):
        with pytest.raises(Exception, match="stopped"):
            replace_tables(stopped)
        assert [spark.table(t).count() for t in ("first_part", "second_part")] == [3, 3]
    replace_tables({"first_part": new, "second_part": new})
    assert [spark.table(t).count() for t in ("first_part", "second_part")] == [5, 5]
    assert reader.count() == 3


def test_releases_store_every_version_of_a_season_once(spark, tmp_path):
    """1980 arrives a year after the others and makes all players older in experience; 1981 is corrected later."""
    folder = str(tmp_path)
    late = (file_name(1980), "2021-03-01T00:00:00", ["", landing.RAW_HEADER, *SEASONS[1980]])
    corrected = (file_name(1981), "2022-03-01T00:00:00", ["", landing.RAW_HEADER, *SEASONS[1981][:2]])
    landing.write_league(folder, {y: SEASONS[y] for y in (1981, 1982)}, extra_files=[late, corrected])
    counts = {(r.release, r.year): r.staged_lines for r in corrections.rating_releases(spark, folder).collect()}
    assert counts == {(2020, 1981): 3, (2020, 1982): 3} | {(2021, y): 3 for y in SEASONS} | {
        (2022, 1980): 3, (2022, 1981): 2, (2022, 1982): 3
    }
    releases = corrections.releases_of(spark, folder)
    for name in ("staged_lines", "player"):
        # Six lines at first, then three of 1980 and two of 1981.
        assert spark.read.parquet(f"{releases.folder}/*/{name}").count() == 6 + 3 + 2
    for release in (2020, 2021, 2022):
        fresh = state_of(spark, folder, f"year(delivered_at) <= {release}")
        found = releases.table("player", release)
        assert found.columns == fresh.rated.columns
        assert same_rows(found.select("line_id", "name", "experience"), fresh.rated.select("line_id", "name", "experience"))
        trend = {(r.axis, r.ageOrExp): r.deltaN_count for r in careers.trends(fresh.deltas).collect()}
        stored = releases.table("age_trend", release).union(releases.table("exp_trend", release))
        assert {(r.axis, r.ageOrExp): r.deltaN_count for r in stored.collect()} == trend
