"""SimHash groups against brute force, on invented texts and fingerprints."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from courtrate.llm import fingerprints, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abdeilnorstu", k=draw.randint(2, 8))) for _ in range(n))


# Made-up documents: copies, near copies, nulls, blanks, short ones, an unusual
# alphabet and one very long text. Some ids are repeated or missing.
LONG = prose(1, 900)
ROWS = [
    (5, LONG),
    (3, LONG.upper()),
    (9, LONG.replace(LONG.split()[400], "changed", 1)),
    (7, LONG + " more"),
    (11, None),
    (12, ""),
    (13, " \n\t"),
    (20, "one"),
    (21, "one two"),
    (22, "ONE  Two"),
    (23, "É ñ ß É ñ ß \U0001f600"),
    (30, prose(2, 30_000)),
    (31, "same " * 300),
    (5, prose(3, 40)),
    (None, prose(4, 40)),
    (None, LONG),
]


def fingerprint(text: str | None, n: int) -> int:
    found = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(found[i : i + n]) for i in range(len(found) - n + 1)] or ([" ".join(found)] if found else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(values: list[int], distance: int) -> dict[int, int]:
    """The smallest value that each can reach, by trying every pair."""
    lowest = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= distance and lowest[a] < lowest[b]:
                    lowest[b], changed = lowest[a], True
    return lowest


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", "clash") for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string, mask string")


def test_groups_match_brute_force(docs):
    found = {tuple(r) for r in fingerprints.group_by_fingerprint(docs, 3).collect()}
    prints = [fingerprint(t, 3) for _, t in ROWS]
    reach = groups(sorted(set(prints)), 3)
    lowest: dict[int, int] = {}
    for (i, _), p in zip(ROWS, prints):
        if i is not None:
            lowest[reach[p]] = min(i, lowest.get(reach[p], i))
    known = {p for (i, _), p in zip(ROWS, prints) if i is not None}
    expected = {
        (i, fingerprints.signed(p), lowest[reach[p]] if p in known else None) for (i, _), p in zip(ROWS, prints)
    }
    assert found == expected
    assert {i for i, _, c in found if c == 3} >= {3, 5, 9}
    assert {i for i, _, c in found if c == 11} == {11, 12, 13}


def test_an_empty_table_gives_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert fingerprints.group_by_fingerprint(empty).count() == 0


@pytest.mark.parametrize("most", [4096, 8])
def test_links_join_all_close_fingerprints(spark, most):
    """Dense clusters around a few centres; with small buckets they must be divided."""
    draw = random.Random(5)
    values = set()
    for _ in range(6):
        centre = draw.getrandbits(64)
        for _ in range(40):
            flips = draw.sample(range(64), draw.randint(0, 5))
            values.add(centre ^ sum(1 << f for f in flips))
    expected = groups(sorted(values), 3)
    frame = spark.createDataFrame([(fingerprints.signed(v),) for v in values], "fingerprint bigint")
    links = [(r.a & (1 << 64) - 1, r.b & (1 << 64) - 1) for r in fingerprints.close_fingerprints(frame, 3, most).collect()]
    assert all(0 < (a ^ b).bit_count() <= 3 for a, b in links)
    lowest = {v: v for v in values}
    for _ in values:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    assert lowest == expected


@pytest.mark.parametrize("distance", [1, 2, 3, 5])
def test_some_chain_holds_every_close_pair(distance):
    draw = random.Random(distance)
    masks = fingerprints.chain_masks(distance)
    for _ in range(3000):
        difference = sum(1 << bit for bit in draw.sample(range(64), distance))
        held = [m for m in masks if not difference & m]
        assert held
        assert all(any(not difference & f for f in fingerprints.finer_masks(m, distance)) for m in held)


def test_majority_counts_long_runs():
    draw = np.random.default_rng(1)
    sizes = [0, 1, 2, 255, 256, 0, 3000]
    hashes = draw.integers(0, 1 << 64, sum(sizes), dtype=np.uint64) | np.uint64(1)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    for low, high, got in zip(ends, ends[1:], fingerprints.majority_bits(hashes, ends)):
        run = [int(h) for h in hashes[low:high]]
        assert int(got) == sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in run) > len(run))


def test_query_writes_fingerprints_as_hexadecimal(spark, docs, tmp_path):
    docs.filter("doc_id < 23").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.fingerprint_groups(spark, str(tmp_path))
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    prints = {(r.doc_id, r.fingerprint) for r in found.collect()}
    assert prints == {(i, f"{fingerprint(t, 3):016x}") for i, t in ROWS if i is not None and i < 23}
