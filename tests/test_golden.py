"""A small invented league with hand-computed ratings, deltas and trends."""

import pytest

import landing
from courtrate.plans import core

# Invented players; three seasons with stars, empty runs, zero attempts,
# a missed season and a late debut.
SEASONS = {
    1980: [
        "1,Ann Alpha*,C,22,AAA,80,,36.0,8.0,16.0,.500,,,,8.0,16.0,.500,.500,4.0,5.0,.800,3.0,8.0,11.0,2.0,1.0,2.0,3.0,3.0,20.0",
        "2,Bo Beta,PG,25,TOT,70,,30.0,4.0,10.0,.400,1.0,3.0,.333,3.0,7.0,.429,.450,1.0,2.0,.500,1.0,2.0,3.0,8.0,2.0,0.0,2.0,2.0,10.0",
        "3,Cy Gamma,SF-PF,23,BBB,10,,5.0,0.9,2.0,.450,0.2,1.0,.200,0.7,1.0,.700,.500,0.0,0.0,,0.5,0.5,1.0,0.5,0.0,0.4,1.0,1.0,2.0",
    ],
    1981: [
        "1,Ann Alpha*,C,23,AAA,82,82,38.0,9.9,18.0,.550,0.0,0.1,.000,9.9,17.9,.553,.550,4.2,6.0,.700,4.0,9.0,13.0,3.0,1.2,2.5,3.5,3.0,24.0",
        "2,Bo Beta,PG,26,BBB,75,60,32.0,5.4,12.0,.450,1.5,4.0,.375,3.9,8.0,.488,.513,2.7,3.0,.900,1.0,3.0,4.0,9.0,2.2,0.1,2.5,2.0,15.0",
        "3,Di Delta,SG,22,CCC,40,5,15.0,2.0,5.0,.400,0.5,2.0,.250,1.5,3.0,.500,.450,0.6,1.0,.600,0.5,1.5,2.0,1.0,0.5,0.2,0.8,1.5,5.1",
    ],
    1982: [
        "1,Ann Alpha*,C,24,AAA,78,78,37.0,10.4,20.0,.520,0.1,0.4,.250,10.3,19.6,.526,.523,6.0,8.0,.750,3.5,8.5,12.0,4.0,1.0,3.0,3.0,2.8,26.9",
        "2,Cy Gamma,PF,25,BBB,60,20,20.0,3.0,6.0,.500,0.4,1.0,.400,2.6,5.0,.520,.533,1.3,2.0,.650,2.0,3.0,5.0,1.0,0.6,0.8,1.2,2.5,7.7",
        "3,Di Delta,SG,23,CCC,70,50,28.0,4.2,10.0,.420,2.0,5.0,.400,2.2,5.0,.440,.520,1.7,2.0,.850,0.5,2.5,3.0,3.5,1.5,0.3,1.6,2.0,12.1",
    ],
}

# name, year, age, experience, zTOT, zTOT over the nine published z, nTOT, deltaZ, deltaN
EXPECTED = [
    ("Ann Alpha", 1980, 22, 0, 3.802137, 3.388535, 3.000000, None, None),
    ("Ann Alpha", 1981, 23, 1, 2.361749, 1.552514, 1.356016, -1.440387, -1.643984),
    ("Ann Alpha", 1982, 24, 2, 2.997821, 3.188163, 2.917496, 0.636072, 1.561480),
    ("Bo Beta", 1980, 25, 0, 1.693305, 0.634080, 0.628032, None, None),
    ("Bo Beta", 1981, 26, 1, 2.414154, 2.753649, 2.546848, 0.720849, 1.918816),
    ("Cy Gamma", 1980, 23, 0, -3.228774, -4.022615, -3.628032, None, None),
    ("Cy Gamma", 1982, 25, 2, -3.359254, -4.260209, -3.947188, -0.130480, -0.319156),
    ("Di Delta", 1981, 22, 0, -3.642570, -4.306163, -3.902863, None, None),
    ("Di Delta", 1982, 23, 1, 0.681433, 1.072046, 1.029693, 4.324003, 4.932556),
]

# axis, ageOrExp, valueZ_count, valueZ_mean, valueZ_stddev, deltaZ_count, deltaZ_mean, deltaZ_min
TRENDS = [
    ("age", 22, 2, 0.079783, 5.264202, 0, None, None),
    ("age", 23, 3, -0.061864, 2.868424, 2, 1.441808, -1.440387),
    ("age", 24, 1, 2.997821, None, 1, 0.636072, 0.636072),
    ("age", 25, 2, -0.832975, 3.572699, 1, -0.130480, -0.130480),
    ("age", 26, 1, 2.414154, None, 1, 0.720849, 0.720849),
    ("exp", 0, 4, -0.343976, 3.676209, 0, None, None),
    ("exp", 1, 3, 1.819112, 0.985607, 3, 1.201488, -1.440387),
    ("exp", 2, 2, -0.180716, 4.495131, 2, 0.252796, -0.130480),
]


def approx(v):
    return None if v is None else pytest.approx(v, abs=1e-6)


@pytest.fixture(scope="module")
def league_dir(tmp_path_factory):
    target = str(tmp_path_factory.mktemp("golden"))
    landing.write_league(target, SEASONS)
    return target


def test_totals_experience_and_deltas(spark, league_dir):
    rated = {(r["name"], r["year"]): r for r in core.rate_player_seasons(spark, league_dir).collect()}
    variants = {(r["name"], r["year"]): r for r in core.rating_total_variants(spark, league_dir).collect()}
    deltas = {(r["name"], r["year"]): r for r in core.career_deltas(spark, league_dir).collect()}
    assert len(rated) == len(EXPECTED)
    for name, year, age, exp, ztot, zsum, ntot, dz, dn in EXPECTED:
        r = rated[(name, year)]
        assert (r["age"], r["experience"]) == (age, exp)
        assert r["zTOT"] == approx(ztot)
        assert r["nTOT"] == approx(ntot)
        assert variants[(name, year)]["zTOT_standardized"] == approx(zsum)
        assert deltas[(name, year)]["deltaZ"] == approx(dz)
        assert deltas[(name, year)]["deltaN"] == approx(dn)


def test_category_scores_of_one_row(spark, league_dir):
    r = [x for x in core.rate_player_seasons(spark, league_dir).collect() if x["name"] == "Ann Alpha" and x["year"] == 1980][0]
    z = [1.067490, 1.152242, -0.755929, 1.133893, -0.377964, 0.0, 1.133893, -1.0, 1.034910]
    n = [1.0, 1.0, -0.666667, 1.0, -0.333333, 0.0, 1.0, -1.0, 1.0]
    cats = ["FG", "FT", "3P", "TRB", "AST", "STL", "BLK", "TOV", "PTS"]
    assert [r["z" + c] for c in cats] == [approx(v) for v in z]
    assert [r["n" + c] for c in cats] == [approx(v) for v in n]


def test_trend_curves(spark, league_dir):
    rows = {(r["axis"], r["ageOrExp"]): r for r in core.career_trends(spark, league_dir).collect()}
    assert len(rows) == len(TRENDS)
    for axis, k, vc, vm, vs, dc, dm, dmin in TRENDS:
        r = rows[(axis, k)]
        assert r["league"] == "GLD"
        assert (r["valueZ_count"], r["deltaZ_count"]) == (vc, dc)
        assert r["valueZ_mean"] == approx(vm)
        assert r["valueZ_stddev"] == approx(vs)
        assert r["deltaZ_mean"] == approx(dm)
        assert r["deltaZ_min"] == approx(dmin)


def test_legacy_first_delta_is_nan(spark, league_dir):
    import math

    rows = {(r["axis"], r["ageOrExp"]): r for r in core.career_trends_first_delta_nan(spark, league_dir).collect()}
    for key in [("age", 22), ("age", 23), ("age", 25), ("exp", 0)]:
        r = rows[key]
        assert r["deltaZ_count"] == r["valueZ_count"]
        assert math.isnan(r["deltaZ_mean"]) and math.isnan(r["deltaZ_max"])
    assert math.isnan(rows[("age", 22)]["deltaZ_min"]) and math.isnan(rows[("exp", 0)]["deltaZ_min"])
    assert rows[("age", 23)]["deltaZ_min"] == approx(-1.440387)
    assert rows[("age", 24)]["deltaZ_mean"] == approx(0.636072)
