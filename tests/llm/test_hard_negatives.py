"""Mined negatives against brute force over all pairs of invented vectors."""

from __future__ import annotations

import math
import random

import pytest

from courtrate.llm import hard_negatives

SCHEMA = "vec_id bigint, label int, vector array<bigint>, slot string, cell string"


def brute_force(items: list[tuple], anchors: set, positives: int = 5, negatives: int = 3) -> set[tuple]:
    found = set()
    for anchor, label, vector in items:
        if anchor not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, l) for i, l, v in items if i != anchor)
        same = [(i, -s) for s, i, l in scored if l == label][:positives]
        for positive, score in same:
            window = [(i, -s) for s, i, l in scored if l != label and 50 * score <= -100 * s <= 95 * score]
            found |= {(anchor, positive, r + 1, i, score, s) for r, (i, s) in enumerate(window[:negatives])}
    return found


def invented(n: int, spread: int, seed: int) -> list[tuple]:
    """Few distinct components give many equal scores."""
    draw = random.Random(seed)
    return [(i, draw.choice([0, 0, 0, 1, 2]), [draw.randint(-spread, spread) for _ in range(4)]) for i in range(n)]


@pytest.mark.parametrize("spread", [2, 40, 1 << 24])
def test_negatives_match_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "ITEM_BLOCK", 40)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 7)
    monkeypatch.setattr(hard_negatives, "SCORES", 50)
    rows = invented(240, spread, spread)
    rows += [(1000, 7, [spread] * 4), (1001, 8, [-1, -1, -1, -1]), (1002, 8, [1, 1, 1, 1])]
    odd = [(2000, None, [1, 1, 1, 1]), (2001, 0, None), (2002, 0, [1, None, 1, 1])]
    frame = spark.createDataFrame([(*r, "clash", "clash") for r in rows + odd], SCHEMA)
    found = hard_negatives.mine_hard_negatives(frame, frame.filter("vec_id % 5 = 0"))
    assert {tuple(r) for r in found.collect()} == brute_force(rows, {r[0] for r in rows if r[0] % 5 == 0})


def test_repeated_rows_and_short_vectors_count_once(spark):
    rows = [(0, 1, [4, 4]), (1, 1, [4, 4]), (2, 2, [3, 3]), (3, 2, [6])]
    frame = spark.createDataFrame([(*r, "", "") for r in rows + rows], SCHEMA)
    found = hard_negatives.mine_hard_negatives(frame, frame.filter("vec_id = 0"))
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 1, 2, 32, 24), (0, 1, 2, 3, 32, 24)]


def test_an_empty_table_gives_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(empty, empty).count() == 0


def test_broken_embeddings_take_no_part(spark):
    draw = random.Random(3)
    rows = [(i, draw.randint(0, 9), [draw.gauss(0, 0.3) for _ in range(8)]) for i in range(300)]
    odd = [(350, None, [0.1] * 8), (400, 1, None), (450, 1, [math.nan] * 8), (500, 1, [math.inf] * 8), (550, 1, [None] * 8)]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, label int, embedding array<double>")
    found = hard_negatives.mine_embeddings(frame)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    items = [(i, l, [math.floor(256 * x) for x in v]) for i, l, v in rows]
    assert {tuple(r) for r in found.collect()} == brute_force(items, set(range(0, 300, 50)))
