"""Corpus operators against brute force on small invented documents, odd rows included."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtrate.llm import (
    contamination,
    language,
    licenses,
    mixing,
    near_duplicates,
    quality_rules,
    ranking,
    repeats,
    sharding,
    tables,
    token_files,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, words string"
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BLANK = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abdeilnorstu", k=draw.randint(2, 8))) for _ in range(n))


# Made-up documents: prose, copies, near copies, nulls, blanks, one very long text.
# The column "words" has the name of an intermediate column on purpose.
ITEM = prose(900, 25)
BASE = prose(1, 300)
TEXTS = [
    BASE,
    BASE,
    BASE.upper(),
    BASE.replace(BASE.split()[150], "changed", 1),
    " ".join(BASE.split()[:290]) + " the end is new",
    prose(2, 120) + " " + " ".join(ITEM.split()[3:17]) + ". " + prose(3, 60),
    None,
    "",
    " \n\t ",
    "one",
    "one two",
    "É ñ 12\n\nÉ ñ 12\n  \nÉ ñ 12",
    prose(4, 20000),
    "x " * 80,
    "Released under the MIT License.\n" + prose(5, 70),
    prose(6, 60) + "\nLicensed under CC BY-NC 4.0.",
    prose(7, 90) + " <|endoftext|> tail  double   spaces   end ",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", None, "xx"][i % 3], ["a", "a", "b", None][i % 4], None, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_contamination_matches_brute_force(spark, docs, none):
    items = [(1, ITEM), (2, "one two"), (3, None), (4, ""), (5, ITEM)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    windows: dict[tuple, set] = {}
    for item, text in items:
        w = ALNUM.findall(lower(text))
        for i in range(max(len(w) - 9, min(len(w), 1))):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item)
    found = {r.doc_id: r for r in contamination.find_contamination(docs, benchmark).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        w, hit, ids = ALNUM.findall(lower(text)), set(), set()
        for start in range(len(w)):
            for size in (2, 10):
                if items_here := windows.get(tuple(w[start : start + size])):
                    if start + size <= len(w):
                        hit.update(range(start, start + size))
                        ids |= items_here
        covered = {p for s in found[i].spans for p in range(s.start, s.start + s["length"])}
        assert (found[i].n_words, covered, set(found[i]["items"])) == (len(w), hit, ids)
    assert contamination.find_contamination(none, benchmark).count() == 0
    assert contamination.find_contamination(docs, benchmark.limit(0)).count() == len(TEXTS)
    clean = contamination.remove_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(not r.spans for r in found.values())


def test_rule_counts_match_brute_force(docs, none):
    for r in quality_rules.rule_counts(docs.drop("words")).collect():
        text = r.text or ""
        w = BLANK.findall(text)
        grams = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        repeated = {p for i, g in enumerate(grams) if grams.count(g) > 1 for p in range(i, i + 3)} if len(w) < 9999 else set()
        lines = [x for x in text.split("\n") if BLANK.search(x)]
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
    assert quality_rules.judge_quality(none, none).count() == 0


def test_likelihood_separates_trusted_prose_from_noise(spark):
    rows = [(i, prose(i % 7, 80)) for i in range(40)] + [(100 + i, "#%$ &&& " * 10 + prose(500 + i, 60)) for i in range(5)]
    corpus = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = {r.doc_id: r.kept for r in quality_rules.judge_quality(corpus, corpus.filter("doc_id < 30"), buckets=256).collect()}
    assert all(kept[i] for i in range(40)) and not any(kept[100 + i] for i in range(5))


def test_least_score_follows_the_trusted_documents(spark):
    # Made-up texts: so few that even trusted ones have low scores.
    rows = [(i, prose(i % 7, 80)) for i in range(140)] + [(200 + i, prose(i, 80) + " &&& ***" * 5) for i in range(5)]
    corpus = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = quality_rules.judge_quality(corpus, corpus.filter("doc_id < 100")).collect()
    assert all(r.kept == (r.doc_id < 200) for r in found)


@pytest.mark.parametrize("shingle,percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_brute_force(docs, none, shingle, percent):
    sets = []
    for text in TEXTS:
        w = BLANK.findall(lower(text))
        sets.append({tuple(w[i : i + shingle]) for i in range(max(len(w) - shingle + 1, 1))} if w else set())
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = min(group[i], group[j])
    found = near_duplicates.find_near_duplicates(docs, shingle, percent).collect()
    expected = [(i, len(s), group[i], group[i] == i) for i, s in enumerate(sets)]
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found) == expected
    kept = near_duplicates.remove_near_duplicates(docs, shingle, percent)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert near_duplicates.find_near_duplicates(none).count() == 0


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    base = prose(1, 400).split()
    rows = [(i, " ".join(base[i:] + [f"new{i}"] * i)) for i in range(30)]
    found = near_duplicates.find_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def test_repeats_match_brute_force(docs, none):
    seen: set[bytes] = set()
    found = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {p for k, s in enumerate(strings) if s in seen for p in range(k, k + 50)}
        seen.update(strings)
        assert found[i].n_bytes == len(data)
        assert bytes(found[i].kept) == bytes(c for p, c in enumerate(data) if p not in gone)
        assert {p for s in found[i].spans for p in range(s.start, s.end)} == gone
    assert repeats.remove_repeats(none).count() == 0


def test_near_copies_are_cut_without_storing_their_strings(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "scratch_path", lambda _, name: str(tmp_path / name))
    # Made-up near copies, each with changed words, some with text that repeats itself.
    base, texts = prose(1, 1500).split(), []
    for i in range(40):
        draw = random.Random(i)
        words = [draw.choice(["é", "new", ""]) if draw.random() < 0.01 else w for w in base[draw.randrange(300) :]]
        texts.append(" ".join(words) + "ab" * draw.randrange(90) * (i % 3))
    found = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    kept, seen = {r.doc_id: bytes(r.kept) for r in found}, set()
    for i, data in enumerate(t.encode() for t in texts):
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {p for k, s in enumerate(strings) if s in seen for p in range(k, k + 50)}
        seen.update(strings)
        assert kept[i] == bytes(c for p, c in enumerate(data) if p not in gone)
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < sum(map(len, texts))


def test_a_copy_listed_twice_stays_two_rows(spark):
    rows = [(1, BASE), (2, BASE), (2, BASE)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, bytes(r.kept)) for r in found) == [(1, BASE.encode()), (2, b""), (2, b"")]


def test_phrases_and_notices(docs, none):
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert len(found) == len(TEXTS)
    assert (found[14].places, found[14].phrase_labels) == ([3], ["mit"])
    assert [n.label for n in found[14].notices] == ["mit"] and [n.label for n in found[15].notices] == ["cc-by-nc"]
    assert not any(r.places or r.notices for i, r in found.items() if i not in (14, 15))
    assert licenses.scan_licenses(none).count() == 0


def test_wrapped_notices_match(spark):
    bsd = "Redistribution and use in source and binary forms, with or without\n# modification, are permitted"
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software"
    # Made-up texts; the number of words before a notice moves it over the borders of blocks.
    texts = [(i, f"{prose(i, i)}\n{(bsd, mit)[i % 2]}\n{prose(i + 1, i * 7 % 90)}") for i in range(100)]
    scattered = " ".join(w + " " + prose(3, 9) for w in bsd.split())
    corpus = spark.createDataFrame([*texts, (100, scattered)], "doc_id bigint, text string")
    found = {(r.doc_id, r.label, r.containment) for r in licenses.match_notices(corpus).collect()}
    assert found == {(i, ("bsd", "mit")[i % 2], 1.0) for i in range(100)}


def test_rights_are_reserved_only_by_words_close_together(spark):
    # Made-up texts.
    long_line = f"all {prose(1, 20)} rights {prose(2, 20)} reserved"
    texts = [(1, "All rights reserved."), (2, prose(3, 50) + "\nCopyright 2020 A. Body. All rights\nreserved."), (3, long_line)]
    found = licenses.match_notices(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.label) for r in found} == {(1, "all-rights-reserved"), (2, "all-rights-reserved")}


def test_shards_are_even_and_growth_moves_few_bytes(spark, none):
    rows = [(i, "x" * (i * 37 % 900)) for i in range(3000)]
    records = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*").withColumns(
        {"size": sharding.record_size(mixing.F.col("text")), "virtual_slot": sharding.slot_of(mixing.F.col("doc_id"))}
    )
    sizes = sharding.slot_sizes(records)
    first = sharding.edit_slot_map(sizes, 8).cache()
    placed = sharding.assign_shards(records, first).toPandas()
    by_shard = placed.groupby("shard")
    assert by_shard["size"].sum().max() < 1.01 * by_shard["size"].sum().min()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in by_shard)
    grown = sharding.edit_slot_map(sizes, 9, first).toPandas().merge(first.toPandas(), on="virtual_slot")
    assert set(grown.version_x) == {2}
    # A ninth of the bytes has to move to fill the new shard.
    assert grown.bytes_x[grown.shard_x != grown.shard_y].sum() < 0.15 * grown.bytes_x.sum()
    assert sharding.edit_slot_map(sharding.slot_sizes(records.limit(0)), 8).count() == 0


def test_mix_meets_its_limit_and_keeps_every_document(spark, docs, none):
    rows = [(i, prose(i, 20), "big" if i < 300 else f"small{i % 3}") for i in range(400)]
    corpus = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    plan = mixing.plan_mix(corpus)
    drawn = mixing.draw_documents(corpus, plan).toPandas()
    assert set(drawn.doc_id) == set(range(400))
    share = drawn.source.value_counts(normalize=True)
    for r in plan.collect():
        assert r.passes <= 2.01 and abs(share[r.source] - r.weight) < 0.02
    even = mixing.plan_mix(corpus, target_entropy=1.3, budget=4000).collect()
    assert -sum(r.weight * np.log(r.weight) for r in even) == pytest.approx(1.3, abs=0.01)
    odd = mixing.draw_documents(docs, mixing.plan_mix(docs))
    assert {r.doc_id for r in odd.collect()} == set(range(len(TEXTS)))
    assert mixing.draw_documents(none, mixing.plan_mix(none)).count() == 0


def test_ranking_weighs_all_pairs_of_labelled_documents(spark):
    # Invented texts: good ones have fewer capitals on average, but the kinds overlap.
    rows = [(i, ("A" * (i * 7 % 5 + 3 * (i % 3 == 0)) + " word" * (1 + i % 11)), int(i % 3 > 0)) for i in range(120)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    learned = ranking.learn_ranking(corpus, corpus.select("doc_id", "quality"))
    found = corpus.select("quality", ranking.features(F.col("text"))).collect()
    x = np.array([r[1] for r in found])
    scale = x.std(axis=0) + 1e-9
    kind = np.array([r[0] for r in found])
    apart = ((x[kind == 1][:, None] - x[kind == 0]) / scale).reshape(-1, x.shape[1])
    weights = np.array(learned.weights) * scale
    slope = apart.T @ (1 / (1 + np.exp(apart @ weights))) / len(apart) - 1e-3 * weights
    assert np.abs(slope).max() < 2e-3


def test_ranking_orders_held_out_documents(spark, docs, none):
    rows = [(i, prose(i, 60) if i % 3 else prose(i, 60).upper() + " !! ## " * 9) for i in range(300)]
    corpus = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, min(i % 3, 1)) for i in range(200)], "doc_id bigint, quality int")
    learned = ranking.learn_ranking(corpus, labels)
    scored = corpus.filter("doc_id >= 200").select("doc_id", learned.score(mixing.F.col("text")).alias("score")).collect()
    assert all((r.score >= ranking.CUT_SCORE) == bool(r.doc_id % 3) for r in scored)
    assert all(0 <= r.score <= 1 for r in docs.select(learned.score(mixing.F.col("text")).alias("score")).collect())
    assert ranking.keep_good(docs, labels.limit(0)).count() == len(TEXTS)


def test_languages_are_told_apart(spark, docs, none):
    spell = {"aa": str.maketrans("abdeil", "zqwxyk"), "bb": {}}
    rows = [(i, prose(i, 40).translate(spell[x]), x) for i in range(200) for x in [("aa", "bb")[i % 2]]]
    corpus = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.learn_languages(corpus.filter("doc_id < 120"))
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(corpus, model).collect()}
    assert np.mean([found[i] == ("aa", "bb")[i % 2] for i in range(120, 200)]) > 0.95
    odd = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    assert len(odd) == len(TEXTS) and {i for i, r in odd.items() if r.lang_pred == "und"} == {6, 7, 8}
    assert language.identify_languages(docs, language.learn_languages(none)).count() == len(TEXTS)


def test_excerpts_are_ranked_by_hash_range_first(spark):
    rows = [("ab"[i % 2], i * 7919 % 5000, str(i)) for i in range(5000)]
    drawn = language.first_excerpts(spark.createDataFrame(rows, "lang string, draw bigint, excerpt string"), 40)
    assert sorted(map(tuple, drawn.collect())) == [r for x in "ab" for r in sorted(r for r in rows if r[0] == x)[:40]]
    plan = drawn._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("+- Window [") == 2 and "pmod(draw" in plan


def test_token_files_round_trip(spark, docs, none, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    letters = sorted(tokenizers.pre_tokenizers.ByteLevel.alphabet())
    plain = tokenizers.Tokenizer(
        tokenizers.models.BPE({c: i + 1 for i, c in enumerate(letters)} | {"Ġo": 300, "on": 301}, [("Ġ", "o"), ("o", "n")])
    )
    plain.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False)
    token_files.write_tokens(docs, str(tmp_path / "tokens"), plain.to_str())
    stored = token_files.read_tokens(spark, str(tmp_path / "tokens"))
    sums = {r.doc_id: r.ids_crc32 for r in token_files.ids_checksum(stored).collect()}
    start = 0
    for r in sorted(stored.collect()):
        ids = plain.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (r.start, r.n_tokens, r.ids) == (start, len(ids), ids)
        assert sums[r.doc_id] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    token_files.write_tokens(none, str(tmp_path / "empty"), plain.to_str(), delta=True)
    assert token_files.read_tokens(spark, str(tmp_path / "empty")).count() == 0
