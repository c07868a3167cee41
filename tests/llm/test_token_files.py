"""Selective reads of token files, and the bounds on what an encoder remembers."""

from __future__ import annotations

import glob

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from courtrate.llm import token_files

tokenizers = pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def tokenizer():
    letters = sorted(tokenizers.pre_tokenizers.ByteLevel.alphabet())
    merges = [("Ġ", "o"), ("o", "n"), (",", ","), ("e", ",")]
    vocabulary = {c: i + 1 for i, c in enumerate(letters)} | {a + b: 300 + i for i, (a, b) in enumerate(merges)}
    plain = tokenizers.Tokenizer(tokenizers.models.BPE(vocabulary, merges))
    plain.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False)
    return plain


@pytest.fixture(scope="module")
def stored(spark, tokenizer, tmp_path_factory):
    """Repeated rows, rows without an id, and a column with the name of a written one."""
    path = str(tmp_path_factory.mktemp("tokens") / "files")
    rows = [(i, f"on one, {i}", "clash") for i in range(500)] + [(7, "again", ""), (7, "again", ""), (None, None, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, before string").repartition(7)
    token_files.write_tokens(docs, path, tokenizer.to_str())
    return path


def test_starts_count_all_tokens_before(spark, stored):
    rows = token_files.read_tokens(spark, stored).collect()
    assert len(rows) == 503
    start = 0
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == start and len(r.ids) == r.n_tokens
        start += r.n_tokens
    assert [r.doc_id for r in sorted(rows, key=lambda r: r.start)][:3] == [None, 0, 1]


def test_a_range_of_ids_is_filtered_in_the_scan(spark, stored):
    everything = {(r.doc_id, r.start) for r in token_files.read_tokens(spark, stored).collect()}
    few = token_files.read_tokens(spark, stored, 5, 9)
    assert {(r.doc_id, r.start) for r in few.collect()} == {x for x in everything if x[0] is not None and 5 <= x[0] <= 9}
    plan = few._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(doc_id,5)" in plan and "LessThanOrEqual(doc_id,9)" in plan
    assert "ids" not in few.select("doc_id", "start")._jdf.queryExecution().executedPlan().toString()


def test_files_have_page_indexes(stored):
    for file in glob.glob(f"{stored}/*.parquet"):
        groups = pq.ParquetFile(file).metadata
        assert all(groups.row_group(g).column(0).has_offset_index for g in range(groups.num_row_groups))


def test_marks_and_spaces_cut_where_words_end(tokenizer, monkeypatch):
    texts = ["one, one,, on. on; 'one's o,on \n ,on ,, é,on on!", "", None, "e,e ,e", " on" * 50]
    monkeypatch.setattr(token_files, "REMEMBERED_BYTES", 8)
    encoder = token_files.PieceEncoder(tokenizer.to_str())
    for _ in range(2):
        found = encoder.encode(pa.array(texts)).to_pylist()
        assert found == [tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]
    assert encoder.held < 100
