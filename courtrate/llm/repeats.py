"""Remove long byte strings that an earlier document holds already.

A byte is removed when a string of ``LENGTH`` bytes around it also starts in a
document with a smaller id. Strings are judged on the input, and none crosses
documents.

1. Texts are cut into sections where their content says so, so that copied
   passages are mostly cut alike. All strings of a section that an earlier
   document holds repeat. This settles copies and all but the edges of near copies.
2. Every other string is represented by the smallest hash of the ``GRAM``-byte
   grams inside it, its anchor. Equal strings have equal anchors, and neighbouring
   strings mostly share theirs, so there are few of them.
3. Only strings whose anchor occurs in several documents can repeat. Neighbours
   with the same anchor travel as one passage, and are compared one by one where
   all passages of their anchor meet.
4. The covered bytes of every document are joined into spans and cut out.

The first document that holds a string holds it outside the sections of step 1,
so the later steps miss none. Sections and strings are compared by 64-bit hashes.
Null texts are empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtrate.llm.tables import stored

LENGTH = 50
GRAM = 24
# Mean number of strings in a section, a power of two, and the most in a passage.
SECTION = 64
PASSAGE = 32
ARROW = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
_BASE = 0x9E3779B97F4A7C15
_LETTERS = np.random.default_rng(11).integers(0, 1 << 64, 256, dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2 ** bits`` powers of the base and of its inverse."""
    found = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(1 << bits, base, np.uint64)
        powers[0] = 1
        found.append(np.cumprod(powers))
    return tuple(found)


class Hashes:
    """64-bit hashes of the byte runs of one text."""

    def __init__(self, data: np.ndarray):
        powers, self.inverse = _powers(max(len(data).bit_length(), 16))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_LETTERS.take(data, mode="clip") * powers[: len(data)], out=self.sums[1:])

    def grams(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from every position on."""
        hashes = self.sums[length:] - self.sums[:-length]
        hashes *= self.inverse[: len(hashes)]
        return _mixed(hashes)

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        return _mixed(hashes + (ends - starts).astype(np.uint64))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    return hashes


def anchors(grams: np.ndarray) -> np.ndarray:
    """For every string of ``LENGTH`` bytes, the smallest gram hash inside it."""
    smallest, width = grams, 1
    count = LENGTH - GRAM + 1
    while width < count:
        step = min(width, count - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    return smallest.view(np.int64)


def sections(hashes: Hashes, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of strings that start in each section of a text, and a hash of all their bytes."""
    starts = len(grams) - (LENGTH - GRAM)
    cuts = np.flatnonzero(grams[1:starts] & np.uint64(SECTION - 1) == 0) + 1
    edges = np.concatenate([[0], cuts, [starts]])
    return np.diff(edges), hashes.runs(edges[:-1], edges[1:] + LENGTH - 1).view(np.int64)


def in_sections(hashes: Hashes, grams: np.ndarray, held: list[int] | None) -> np.ndarray:
    """Whether each string of a text starts in one of the ``held`` sections."""
    if not held:
        return np.zeros(len(grams) - (LENGTH - GRAM), bool)
    sizes, keys = sections(hashes, grams)
    known = set(held)
    return np.repeat([key in known for key in keys.tolist()], sizes)


def find_sections(data: np.ndarray) -> tuple[np.ndarray]:
    hashes = Hashes(data)
    return (sections(hashes, hashes.grams(GRAM))[1],)


def find_anchors(data: np.ndarray, held: list[int] | None) -> tuple[np.ndarray]:
    """The anchors of the strings outside ``held`` sections, once for neighbours."""
    hashes = Hashes(data)
    grams = hashes.grams(GRAM)
    found = anchors(grams)
    if held:
        found = found[~in_sections(hashes, grams, held)]
    return (np.concatenate([found[:1], found[1:][found[1:] != found[:-1]]]),)


def find_passages(data: np.ndarray, held: list[int] | None, shared: list[int] | None) -> tuple:
    """Anchor, start and bytes of every run of strings outside ``held`` that have one of the ``shared`` anchors."""
    keys, at, found = [], [], []
    if shared:
        hashes, known = Hashes(data), set(shared)
        grams = hashes.grams(GRAM)
        names, gone = anchors(grams), in_sections(hashes, grams, held)
        turns = np.flatnonzero((names[1:] != names[:-1]) | (gone[1:] != gone[:-1])) + 1
        edges = np.concatenate([[0], turns, [len(names)]])
        text = data.tobytes()
        runs = zip(edges[:-1].tolist(), edges[1:].tolist(), names[edges[:-1]].tolist(), gone[edges[:-1]].tolist())
        for start, end, key, settled in runs:
            if not settled and key in known:
                for a in range(start, end, PASSAGE):
                    keys.append(key)
                    at.append(a)
                    found.append(text[a : min(a + PASSAGE, end) + LENGTH - 1])
    return np.array(keys, np.int64), np.array(at, np.int64), found


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        rest = [batch.column(i).to_pylist() for i in range(2, batch.num_columns)]
        for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), *rest):
            yield row[0], np.frombuffer((row[1] or "").encode(), np.uint8), *row[2:]


def _rows(found: Iterator[tuple], schema: pa.Schema, size: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Gather (id, array, ...) results into batches with one row per array element."""
    held, count = [], 0
    for item in found:
        held.append(item)
        count += len(item[1])
        if count >= size:
            yield _batch(held, schema)
            held, count = [], 0
    if held:
        yield _batch(held, schema)


def _batch(held: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    owners = pa.array([x[0] for x in held], schema.field(0).type)
    repeats = np.repeat(np.arange(len(held)), [len(x[1]) for x in held])
    columns = [np.concatenate([x[i] for x in held]) for i in range(1, min(len(held[0]), 3))]
    texts = [pa.array([text for x in held for text in x[3]], pa.binary())] if len(held[0]) > 3 else []
    return pa.RecordBatch.from_arrays([owners.take(pa.array(repeats)), *map(pa.array, columns), *texts], schema=schema)


def _rows_of(texts: DataFrame, find: Callable[..., tuple], columns: str = "") -> DataFrame:
    """Rows ``doc_id, key`` and ``columns``, from what ``find`` makes of a text's bytes and the columns after it."""
    schema = T.StructType([texts.schema["doc_id"], *T.StructType.fromDDL(f"key bigint{columns}")])
    arrow = pa.schema([(f.name, ARROW[f.dataType.simpleString()]) for f in schema])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _rows(((i, *find(data, *rest)) for i, data, *rest in _texts(batches) if len(data) >= LENGTH), arrow)

    return texts.mapInArrow(rows, schema)


def _chosen(keys: DataFrame, condition: Column, name: str) -> DataFrame:
    """Each document's keys, as a list, that meet a condition on their ``first`` and ``last`` document."""
    same = Window.partitionBy("key")
    found = keys.withColumns({"first": F.min("doc_id").over(same), "last": F.max("doc_id").over(same)}).filter(condition)
    return found.groupBy("doc_id").agg(F.collect_list("key").alias(name))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id, n_bytes, spans, kept``.

    ``spans`` lists the removed runs as (start, end) in bytes, ``kept`` holds the
    remaining bytes.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    repeats = F.col("doc_id") > F.col("first")

    held = stored(_chosen(_rows_of(texts, find_sections), repeats, "held"), "held-sections")
    # Left joins only: all three read the same shuffled texts.
    known = texts.join(held, "doc_id", "left")
    shared = _chosen(_rows_of(known, find_anchors), F.col("first") < F.col("last"), "anchors")
    found = _rows_of(known.join(shared, "doc_id", "left"), find_passages, ", at bigint, passage binary")

    # Equal strings have equal anchors, so they meet without another shuffle.
    places = F.explode(F.sequence(F.lit(0), F.octet_length("passage") - LENGTH))
    strings = found.repartition("key").withColumn("place", places)
    strings = strings.withColumn("string", F.xxhash64(F.expr(f"substring(passage, place + 1, {LENGTH})"))).drop("passage")
    first = F.min("doc_id").over(Window.partitionBy("key", "string"))
    repeated = strings.withColumn("first", first).filter(repeats)
    covered = repeated.groupBy("doc_id").agg(F.collect_list((F.col("at") + F.col("place")).cast("int")).alias("at"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                batch = whole.slice(first, 1000)
                sizes, spans, kept = [], [], []
                for _, data, held, at in _texts(iter([batch])):
                    edges = np.zeros(len(data) + 1, np.int64)
                    if held or at:
                        hashes = Hashes(data)
                        starts = in_sections(hashes, hashes.grams(GRAM), held)
                        starts[at or []] = True
                        edges[: len(starts)] += starts
                        edges[LENGTH:] -= starts
                    gone = np.cumsum(edges)[:-1] > 0
                    turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                    sizes.append(len(data))
                    spans.append([{"start": int(a), "end": int(b)} for a, b in turns.reshape(-1, 2)])
                    kept.append(data[~gone].tobytes())
                span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())],
                    names=["doc_id", "n_bytes", "spans", "kept"],
                )

    kind = docs.schema["doc_id"].dataType
    run = T.ArrayType(T.StructType().add("start", T.IntegerType()).add("end", T.IntegerType()))
    out = T.StructType().add("doc_id", kind).add("n_bytes", T.LongType()).add("spans", run).add("kept", T.BinaryType())
    return known.join(covered, "doc_id", "left").mapInArrow(cut, out)
