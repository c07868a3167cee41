"""Raw season CSV files read from a folder run through the same jobs as the landing tables."""

import os

from courtrate.operators import careers
from courtrate.plans.panel import Panel
from courtrate.schema import RAW_HEADER
from courtrate.sources.files import landing_from_files, read_raw_lines
from test_golden import EXPECTED, SEASONS


def _write_files(folder):
    os.makedirs(folder, exist_ok=True)
    for year, rows in SEASONS.items():
        body = ["", RAW_HEADER] + rows[:2] + [RAW_HEADER] + rows[2:]
        with open(os.path.join(folder, f"leagues_GLD_{year}_per_game_per_game.csv"), "w", encoding="utf-8") as fh:
            fh.write("\n".join(body))
    with open(os.path.join(folder, "notes.txt"), "w", encoding="utf-8") as fh:
        fh.write("not a season file\n")


def test_lines_are_numbered_exactly(spark, tmp_path):
    folder = str(tmp_path / "raw")
    _write_files(folder)
    rows = read_raw_lines(spark, folder).orderBy("file_name", "line_no").collect()
    assert len(rows) == 3 * 6
    first = [r for r in rows if "1980" in r["file_name"]]
    assert [r["line_no"] for r in first] == [1, 2, 3, 4, 5, 6]
    assert first[0]["line"] == "" and first[1]["line"] == RAW_HEADER


def test_raw_files_rate_like_the_golden_league(spark, tmp_path):
    folder = str(tmp_path / "raw")
    _write_files(folder)
    panel = Panel(spark, landing=landing_from_files(spark, folder))
    rated = {(r["name"], r["year"]): r for r in panel.rated.collect()}
    deltas = {(r["name"], r["year"]): r for r in careers.career_deltas(panel.rated).collect()}
    assert len(rated) == len(EXPECTED)
    for name, year, age, exp, ztot, _zsum, ntot, dz, _dn in EXPECTED:
        assert abs(rated[(name, year)]["zTOT"] - ztot) < 1e-6
        assert abs(rated[(name, year)]["nTOT"] - ntot) < 1e-6
        assert rated[(name, year)]["experience"] == exp
        if dz is not None:
            assert abs(deltas[(name, year)]["deltaZ"] - dz) < 1e-6
