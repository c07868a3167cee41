"""Dirty lines: what cleaning keeps and repairs, and why parsing rejects a line.

All lines are invented for the test, including the deliberately damaged ones.
"""

import pytest

import landing
from courtrate.plans import core, reports

GOOD = "1,Ann Alpha*,C,22,AAA,80,,36.0,8.0,16.0,.500,,,,8.0,16.0,.500,.500,4.0,5.0,.800,3.0,8.0,11.0,2.0,1.0,2.0,3.0,3.0,20.0"
OTHER = "2,Bo Beta,PG,25,BBB,70,3,30.0,4.0,10.0,.400,1.0,3.0,.333,3.0,7.0,.429,.450,1.0,2.0,.500,1.0,2.0,3.0,8.0,2.0,0.0,2.0,2.0,10.0"

DIRTY = {
    "blank_tab": "\t ",
    "bom": "﻿",
    "header_lower": "rk,player,pos,age,tm,g,gs,mp,fg,fga,fg%,3p,3pa,3p%,2p,2pa,2p%,efg%,ft,fta,ft%,orb,drb,trb,ast,stl,blk,tov,pf,pts",
    "age_abc": GOOD.replace(",22,", ",abc,"),
    "age_decimal": GOOD.replace(",22,", ",22.5,"),
    "quoted_comma": GOOD.replace("Ann Alpha*", '"Alpha, Ann"'),
    "short": ",".join(GOOD.split(",")[:20]),
    "pts_nan": GOOD[: GOOD.rindex(",")] + ",NaN",
    "pts_empty": GOOD[: GOOD.rindex(",")] + ",",
    "surplus": GOOD + ",extra",
    "padded": GOOD.replace(",36.0,", ", 36.0 ,"),
    "carriage_return": OTHER + "\r",
    "inf_mp": GOOD.replace(",36.0,", ",inf,"),
    "exponent": GOOD.replace(",36.0,", ",3e1,"),
}


@pytest.fixture(scope="module")
def dirty_dir(tmp_path_factory):
    target = str(tmp_path_factory.mktemp("dirty"))
    landing.write_league(target, {1990: [GOOD, OTHER] + list(DIRTY.values())})
    return target


def _by_line(rows):
    return {r["line"].split(",", 1)[1] if "," in r["line"] else r["line"]: r for r in rows}


def test_cleaning_drops_blank_and_header_lines(spark, dirty_dir):
    staged = [r["line"] for r in core.clean_season_files(spark, dirty_dir).collect()]
    assert not any(line[5:].startswith("Rk") for line in staged)
    assert all(line.startswith("1990,") for line in staged)
    # the blank file-start line, the tab line and both upper-case headers are gone
    assert len(staged) == 2 + len(DIRTY) - 1
    expected = "1990," + GOOD.replace("*", "").replace(",80,,36.0,", ",80,0,36.0,").replace(",.500,,,,8.0,", ",.500,0,0,0,8.0,")
    assert expected in staged


def test_reject_reasons(spark, dirty_dir):
    rejects = core.reject_malformed_rows(spark, dirty_dir).collect()
    got = {(r["reason"], r["field"], r["value"]) for r in rejects}
    assert ("too_few_fields", None, None) in got
    assert ("bad_number", "age", "abc") in got
    assert ("bad_number", "age", "22.5") in got
    assert ("bad_number", "age", "C") in got  # the quoted comma shifts the position into age
    assert ("bad_number", "PTS", "NaN") in got
    assert ("bad_number", "PTS", "") in got
    assert ("bad_number", "MP", "inf") in got
    assert ("bad_number", "MP", "3e1") in got
    short = [r for r in rejects if r["reason"] == "too_few_fields"]
    assert sorted(r["n_fields"] for r in short) == [2, 21]  # the lone byte-order mark, the short row
    # a lower-case header is a data line whose age field reads "age"
    assert ("bad_number", "age", "age") in got


def test_accepted_lines(spark, dirty_dir):
    parsed = core.parse_player_seasons(spark, dirty_dir).collect()
    names = sorted(r["name"] for r in parsed)
    assert names == ["Ann Alpha", "Ann Alpha", "Ann Alpha", "Bo Beta", "Bo Beta"]
    padded = [r for r in parsed if r["MP"] == 36.0]
    assert len(padded) == 3
    cr = [r for r in parsed if r["name"] == "Bo Beta"]
    assert all(r["PTS"] == 10.0 for r in cr)


def test_accepted_and_rejected_partition_the_staged_lines(spark, dirty_dir):
    staged = {r["line_id"] for r in core.clean_season_files(spark, dirty_dir).collect()}
    parsed = {r["line_id"] for r in core.parse_player_seasons(spark, dirty_dir).collect()}
    rejected = {r["line_id"] for r in core.reject_malformed_rows(spark, dirty_dir).collect()}
    assert parsed | rejected == staged and not parsed & rejected


def test_file_quality_counts(spark, dirty_dir):
    r = reports.file_quality_report(spark, dirty_dir).collect()[0]
    assert r["blank_lines"] == 2 and r["header_lines"] == 2
    assert r["data_lines"] == 2 + len(DIRTY) - 1
    assert r["accepted"] + r["rejected"] == r["data_lines"]
