"""Stored slot maps, license tables given by the caller, and the sample of each language."""

import pytest
from pyspark.sql import functions as F

from courtrate.llm import language, licenses, queries, sharding

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""


def test_stored_slot_map_is_edited_when_the_corpus_grows(spark, tmp_path):
    path = str(tmp_path / "map")

    def sizes(rows: int):
        records = spark.range(rows).select(
            sharding.slot_of(F.col("id")).alias("virtual_slot"), (F.col("id") % 90 + 8).alias("size")
        )
        return sharding.slot_sizes(records)

    maps = [sharding.next_slot_map(sizes(n), k, path).toPandas() for n, k in ((0, 4), (3000, 4), (3000, 4), (3100, 4), (3100, 5))]
    assert len(maps[0]) == 0
    assert [set(m.version) for m in maps[1:]] == [{1}, {2}, {3}, {4}]
    moved = []
    for before, after in zip(maps[1:], maps[2:]):
        both = before.merge(after, on="virtual_slot")
        moved.append(both.bytes_y[both.shard_x != both.shard_y].sum() / both.bytes_y.sum())
        loads = after.groupby("shard").bytes.sum()
        assert loads.max() < 1.05 * loads.min()
    assert moved[0] == 0 and moved[1] < 0.05 and moved[2] < 0.3


def test_shard_query_keeps_documents_in_place(spark, tmp_path):
    # Made-up documents, among them a null and an empty text.
    texts = [None, "", *("x" * (i * 37 % 900) for i in range(500))]
    folder = str(tmp_path)
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{folder}/documents.parquet")
    first, second = (sorted(queries.document_shards(spark, folder).collect()) for _ in range(2))
    assert first == second and [r.doc_id for r in first] == list(range(len(texts)))
    assert [r["size"] for r in first] == [len(t or "") + 8 for t in texts]
    for shard in range(queries.SHARDS):
        slots = sorted(r.slot for r in first if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_whole_licenses_from_a_table(spark):
    table = spark.createDataFrame([("isc", ISC), ("blank", " - ")], "label string, text string")
    # Made-up texts: an exact copy with other line breaks, one with changed words, the first sentence only.
    copy = "x = 1\n" * 40 + "// " + ISC.replace("\n", " ").replace(". ", ".\n// ")
    texts = [(1, copy), (2, ISC.replace("AUTHOR", "HOLDER").lower()), (3, ISC.split(".")[0]), (4, None)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    found = {r.doc_id: [n.label for n in r.notices] for r in licenses.scan_licenses(docs, notices=table).collect()}
    assert found == {1: ["isc"], 2: ["isc"], 3: [], 4: []}
    assert licenses.match_notices(docs, table.limit(0)).count() == 0


@pytest.mark.parametrize("sample", [5, 300, 10_000])
def test_language_sample_holds_the_lowest_draws(spark, sample):
    rows = spark.range(9000).select(
        F.when(F.col("id") < 8000, "en").otherwise("fr").alias("lang"), F.xxhash64("id").alias("draw"), F.lit("x").alias("excerpt")
    )
    found = language.first_excerpts(rows, sample).toPandas()
    for lang, group in rows.toPandas().groupby("lang"):
        assert sorted(found.draw[found.lang == lang]) == sorted(group.draw)[:sample]
