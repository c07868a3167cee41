"""Career values, forecasts, the register of persons and past baselines."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

import frames
import landing
from courtrate.functions.names import normalize_name
from courtrate.operators.history import all_time_value
from courtrate.operators.ordered import rank_from_top
from courtrate.plans import core, history
from test_golden import SEASONS

CASES = [
    (history.all_time_player_value, history.ALL_TIME_PLAYER_VALUE_SQL, ["person_id"]),
    (history.rating_forecast, history.RATING_FORECAST_SQL, ["league", "name", "year"]),
    (history.season_baseline_history, history.SEASON_BASELINE_HISTORY_SQL, ["delivery_id", "category"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, folder, query, sql, key):
    path = frames.data_dir(folder)
    frames.assert_same(query(spark, path), frames.duck_result(sql, path), key=key)


def test_every_value_is_ranked_whatever_its_range(spark):
    rows = [("a", float(v)) for v in [3, 3, 10**9, -(10**9), 0, 0, 0, 1e-9]] + [("b", 1.0), (None, 2.0)]
    rows += [("c", float(i % 700)) for i in range(3000)]
    found = rank_from_top(spark.createDataFrame(rows, "league string, v double"), ["league"], "v").collect()
    assert len(found) == len(rows)
    assert all(r["rank"] == 1 + sum(k == r.league and v > r.v for k, v in rows) for r in found[::17] + found[:12])


def test_career_values_are_worked_out_once(spark):
    rated = spark.createDataFrame([(1, "A", "x", 2000, "T", 9)], "line_id long, league string, name string, year int, team string, GP int")
    values, persons = rated.selectExpr("line_id", "1.5D AS nTOT_defined"), rated.selectExpr("line_id", "line_id AS person_id")
    ranked = all_time_value(rated, values, persons)
    assert "ExistingRDD" not in ranked._jdf.queryExecution().sparkPlan().toString()
    assert [(r.person_id, r.career_value, r["rank"]) for r in ranked.collect()] == [(1, 1.5, 1)]


def test_registry_matches_brute_force(spark):
    """Link rows pair by pair, then compare persons and the stored table."""
    path = frames.data_dir("odd")
    parsed = core.parse_player_seasons(spark, path).select("line_id", "league", "name", "year", "age").collect()
    names = defaultdict(list)
    for r in parsed:
        names[r.league, normalize_name(r.name)].append((r.line_id, r.name, r.year, r.year - r.age if r.age >= 1 else None))
    expected = {}
    for (league, _), rows in names.items():
        groups: list[list] = []
        for row in sorted((r for r in rows if r[3] is not None), key=lambda r: r[3]):
            if groups and row[3] - groups[-1][-1][3] <= 1:
                groups[-1].append(row)
            else:
                groups.append([row])
        undated = [r for r in rows if r[3] is None]
        groups = [groups[0] + undated] if len(groups) == 1 else groups + [[r] for r in undated]
        for group in groups:
            counts = Counter(r[1] for r in group)
            births = [r[3] for r in group if r[3] is not None]
            expected[min(r[0] for r in group)] = (
                league,
                min(counts, key=lambda n: (-counts[n], n)),
                tuple(sorted(counts)),
                min(births, default=None),
                min(r[2] for r in group),
                max(r[2] for r in group),
                len({r[2] for r in group}),
                len(group),
            )
    found = {r[0]: (r[1], r[2], tuple(r[3]), *r[4:]) for r in history.player_registry(spark, path).collect()}
    assert found == expected
    assert spark.table("player_persons").count() == len(parsed)


def test_a_later_run_reads_new_deliveries_only(spark, tmp_path, monkeypatch):
    """1981 is delivered again with one line less; the sums by hand use its PTS column."""
    folder = str(tmp_path)
    landing.write_league(folder, SEASONS)
    first = history.season_baseline_history(spark, folder).filter("category = 'PTS' AND year = 1981").collect()
    assert [(r.rows_before, r.rows_after) for r in first] == [(0, 3)]
    assert first[0].mean_after == pytest.approx((24.0 + 15.0 + 5.1) / 3)
    again = ("leagues_GLD_1981_per_game_per_game.csv", "2021-01-01T00:00:00", ["", *SEASONS[1981][:2]])
    landing.write_league(folder, SEASONS, extra_files=[again])
    spark.catalog.refreshByPath(folder)
    judged = []
    staged_files = history.corrections.staged_files
    monkeypatch.setattr(
        history.corrections, "staged_files", lambda lines, files: judged.extend(files.collect()) or staged_files(lines, files)
    )
    second = history.season_baseline_history(spark, folder).filter("category = 'PTS' AND year = 1981")
    assert [r.delivery_id for r in judged] == [1003]
    last = second.orderBy("delivery_id").collect()[-1]
    assert (last.rows_before, last.rows_after) == (3, 2)
    assert last.mean_after == pytest.approx(19.5) and last.stddev_after == pytest.approx(4.5 * 2**0.5)
