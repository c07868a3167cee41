"""Repairs of rejected lines, on the test tables and on an invented league."""

import pytest

import frames
import landing
from courtrate.plans import core, repairs
from test_golden import SEASONS


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repairs_match_reference_sql(spark, folder):
    path = frames.data_dir(folder)
    expected = frames.duck_result(repairs.REPAIR_REJECTED_LINES_SQL, path)
    frames.assert_same(repairs.repair_rejected_lines(spark, path), expected, key=["line_id"])


def with_fields(line: str, **fields: str) -> str:
    """A season line with some fields replaced, given as ``f<place>``."""
    parts = line.split(",")
    for place, value in fields.items():
        parts[int(place[1:])] = value
    return ",".join(parts)


def test_each_repair_and_what_it_leaves(spark, tmp_path):
    # Invented lines, damaged on purpose.
    year = max(SEASONS)
    line = SEASONS[year][0]
    name, age = line.split(",")[1].strip("*"), int(line.split(",")[3])
    broken = {
        "turned": with_fields(line, f1='"Doe,  Jane "'),
        "aged": with_fields(line, f3="2x"),
        "unknown": with_fields(line, f1="Never Seen", f3="2x"),
        "pointless": with_fields(line, f1="Jane Doe", f8="5.1", f11="1.2", f18="2", f29=" "),
        "all": with_fields(line, f1='"Doe, Jane"', f29=""),
        "two commas": with_fields(line, f1='"Doe, Jane, Jr."'),
        "short": "1,Jane Doe,C",
    }
    seasons = SEASONS | {year: [*SEASONS[year], *broken.values()]}
    folder = str(tmp_path / "league")
    landing.write_league(folder, seasons)
    rejected = {r.line_id: r.line for r in core.reject_malformed_rows(spark, folder).collect()}
    found = {r.line_id: r for r in repairs.repair_rejected_lines(spark, folder).collect()}
    assert found.keys() == rejected.keys()
    of = dict(zip(broken, [found[i] for i in sorted(found)]))

    assert (of["turned"].name, of["turned"].repairs) == ("Jane Doe", ["name"])
    assert (of["aged"].name, of["aged"].age, of["aged"].repairs) == (name, age, ["age"])
    assert (of["pointless"].PTS, of["pointless"].repairs) == (13.4, ["PTS"])
    assert of["all"].repairs == ["name", "PTS"]
    for fault in ("unknown", "two commas", "short"):
        r = of[fault]
        assert (r.repaired, r.repairs, r.name, r.age, r.PTS, r.nTOT) == (False, [], None, None, None, None)

    left = {r.line_id for r in spark.table(repairs.QUARANTINE_TABLE).collect()}
    assert left == {i for i, r in found.items() if not r.repaired}
    joint = spark.table(repairs.JOINT_TABLE)
    accepted = core.parse_player_seasons(spark, folder)
    assert joint.count() == accepted.count() + len(rejected) - len(left)
    assert accepted.exceptAll(joint.select(*accepted.columns)).isEmpty()
