"""The whole pipeline on invented documents, with odd rows and clashing column names."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

EXTRA = ["cut", "passes", "whole", "shard", "start", "size", "slot", "virtual_slot", "words", "document", "score"]


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abdeilnorstu", k=draw.randint(2, 8))) for _ in range(n)).capitalize() + "."


def junk(seed: int, n: int) -> str:
    draw = random.Random(-seed)
    return " ".join(draw.choice(["###", "$$$ $$", "BUY NOW!!!", "|| ||"]) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents 0 to 59 are good and 60 to 79 junk; then copies, a benchmark passage, null and empty texts."""
    path = str(tmp_path_factory.mktemp("corpus"))
    item = prose(900, 30)
    texts = [prose(i, 80) for i in range(60)] + [junk(i, 60) for i in range(60, 80)]
    texts += [texts[3], texts[4] + " more", prose(500, 60) + " " + item + " " + prose(501, 20), None, "", prose(600, 20_000)]
    rows = [(i, t, "en", "ab"[i % 2] if i % 9 else None, *[f"{c} {i}" for c in EXTRA]) for i, t in enumerate(texts)]
    schema = "doc_id bigint, text string, lang string, source string, " + ", ".join(f"`{c}` string" for c in EXTRA)
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 60), 0) for i in range(80)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_every_stage_takes_effect_and_keeps_other_columns(spark, folder):
    found = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in found}
    assert set(range(60)) <= ids
    assert not ids & set(range(60, 80)), "junk"
    assert not ids & {80, 81}, "copies"
    assert 82 not in ids, "benchmark passage"
    for r in found:
        kept = [r[f"document_{c}" if c in ("size", "virtual_slot", "shard", "slot") else c] for c in EXTRA]
        assert kept == [f"{c} {r.doc_id}" for c in EXTRA]
    by_shard: dict[int, list[int]] = {}
    for r in found:
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())


def test_an_empty_corpus_gives_no_rows(spark, folder, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
