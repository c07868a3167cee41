"""Approximate reports within their error bounds; sampling and name matching by brute force."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

import frames
from courtrate.functions.names import normalize_name
from courtrate.plans import core, reports


def test_name_search_ignores_case_accents_and_spacing(spark, tmp_path):
    import landing

    # Invented names: one spelled with a precomposed accent, one decomposed with extra spaces.
    good = "1,Zoë Quill,C,22,AAA,80,5,36.0,8.0,16.0,.500,1,1,1,8.0,16.0,.500,.500,4.0,5.0,.800,3.0,8.0,11.0,2.0,1.0,2.0,3.0,3.0,20.0"
    other = good.replace("Zoë Quill", "zoë  QUILL").replace(",22,", ",23,")
    d = str(tmp_path / "names")
    landing.write_league(d, {2001: [good, other]})
    for q in ["zoe quill", "  ZOË   quill ", "Zoë Quill"]:
        hits = {r["name"] for r in reports.player_name_search(spark, d, q).collect()}
        assert hits == {"Zoë Quill", "zoë  QUILL"}
    assert reports.player_name_search(spark, d, "   ").count() == 0
    variants = reports.name_variants(spark, d).collect()
    assert {r["name"] for r in variants} == {"Zoë Quill", "zoë  QUILL"}
    assert all(r["variants"] == 2 and r["norm_name"] == "zoe quill" for r in variants)


def test_name_variants_match_brute_force(spark):
    d = frames.data_dir("odd")
    got = {(r["league"], r["name"]): (r["norm_name"], r["variants"], r["rows"]) for r in reports.name_variants(spark, d).collect()}
    rows = defaultdict(int)
    for r in core.parse_player_seasons(spark, d).select("league", "name").collect():
        rows[(r["league"], r["name"])] += 1
    forms = defaultdict(set)
    for (league, name) in rows:
        forms[(league, normalize_name(name))].add(name)
    expected = {
        (league, name): (norm, len(names), rows[(league, name)])
        for (league, norm), names in forms.items() if len(names) > 1 for name in names
    }
    assert got == expected
