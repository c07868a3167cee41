"""Find near-duplicate documents with MinHash bands and odd sketches.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold; groups are the connected components of the links.

1. Documents with equal shingle sets are folded into one representative.
2. MinHash samples of each set are cut into bands. Representatives that agree
   in a band share a bucket and are candidates.
3. The samples are also folded into an odd sketch, a bitmap that holds the
   parity of hits per bit. The population count of the XOR of two sketches
   estimates a high similarity closely.
4. In each bucket, the sketches give a spanning forest of the most similar
   pairs. Those are confirmed on the full sets and merged into groups. Then all
   remaining candidate pairs between different groups are confirmed as well, so
   that a bucket of n similar documents needs about n comparisons of full sets
   instead of n * n / 2, and no link between groups is lost. Buckets that hold
   several groups get longer sketches for this, which tell pairs just below the
   threshold from links.

At the default settings a pair at similarity 0.8 shares no band with a
probability of 0.00005, and one at 0.85 with 0.0000005. Texts shorter than a
shingle form a single one. Texts without words, and null texts, are linked with
nothing. Rows that share a document id count as one document and stay or go
together; rows without an id are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtrate.llm.components import connected_components
from courtrate.llm.tables import stored
from courtrate.llm.text import WHITESPACE, let, lower_ascii, ngram_hashes, words

SHINGLE = 5
PERCENT = 80
BANDS = 25
BAND_ROWS = 5
SAMPLES = 256
# Samples behind the sketches that compare different groups.
FINE_SAMPLES = 1024
BITS_PER_SAMPLE = 4
# Three to four standard deviations of a similarity estimated from SAMPLES samples.
MARGIN = 0.08
# Members of a bucket that are compared in one step; larger buckets are cut into blocks.
BLOCK = 2048


def shingle_set(text: Column, n: int) -> Column:
    """Distinct hashes of the lower-cased text's ``n``-word shingles."""
    hashes = F.transform(words(lower_ascii(text), WHITESPACE), lambda w: F.xxhash64(w))
    return let(
        hashes,
        lambda h: F.when(F.size(h) >= n, F.array_distinct(ngram_hashes(h, n)))
        .when(F.size(h) > 0, F.array(F.xxhash64(h)))
        .otherwise(F.array().cast("array<bigint>")),
    )


class MinHasher:
    """Samples, band keys and odd sketches for many sets of 64-bit hashes at once."""

    def __init__(self, samples: int = SAMPLES, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.size = samples * BITS_PER_SAMPLE
        self.factors = rng.integers(1, 1 << 32, samples, dtype=np.uint32) | np.uint32(1)
        self.masks = rng.integers(0, 1 << 32, samples, dtype=np.uint32)
        self.bits = rng.integers(0, 1 << 32, (2, samples), dtype=np.uint32) | np.uint32(1)

    def samples(self, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The smallest hash of every set under each hash function; sets are not empty."""
        x = (values.view(np.uint64) >> np.uint64(32)).astype(np.uint32)
        out = np.empty((len(starts), len(self.masks)), np.uint32)
        for i in range(len(self.masks)):
            out[:, i] = np.minimum.reduceat((x ^ self.masks[i]) * self.factors[i], starts)
        return out

    def bands(self, samples: np.ndarray) -> np.ndarray:
        rows = samples[:, : BANDS * BAND_ROWS].reshape(len(samples), BANDS, BAND_ROWS).astype(np.uint64)
        keys = np.arange(1, BANDS + 1, dtype=np.uint64)[None, :].repeat(len(samples), 0)
        for i in range(BAND_ROWS):
            keys = (keys ^ rows[:, :, i]) * np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(29)
        return keys.view(np.int64)

    def sketches(self, samples: np.ndarray) -> np.ndarray:
        """Flip one bit per sample; a bit hit twice is clear again."""
        at = ((samples * self.bits[0]) ^ self.bits[1]) * np.uint32(0x85EBCA6B)
        at = (at >> np.uint32(32 - self.size.bit_length() + 1)).astype(np.int64)
        at += np.arange(len(samples))[:, None] * self.size
        hits = np.bincount(at.ravel(), minlength=len(samples) * self.size).astype(np.uint8) & 1
        return np.packbits(hits.reshape(len(samples), self.size), axis=1).view(np.int64)


def _lists(values: np.ndarray) -> pa.Array:
    offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    return table.column(column).combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def add_signatures(sets: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Replace the column ``shingles``, never empty, by ``bands`` and ``sketch``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = MinHasher(samples)
        for whole in batches:
            for first in range(0, whole.num_rows, 512):
                batch = whole.slice(first, 512)
                shingles = batch.column("shingles")
                starts = shingles.offsets.to_numpy()[:-1].astype(np.int64)
                drawn = hasher.samples(shingles.flatten().to_numpy(), starts - starts[0])
                others = [batch.column(c) for c in names]
                yield pa.RecordBatch.from_arrays(
                    [*others, _lists(hasher.bands(drawn)), _lists(hasher.sketches(drawn))],
                    names=[*names, "bands", "sketch"],
                )

    names = [c for c in sets.columns if c != "shingles"]
    array = T.ArrayType(T.LongType())
    schema = T.StructType([sets.schema[c] for c in names]).add("bands", array).add("sketch", array)
    return sets.mapInArrow(sign, schema)


def largest_distance(similarity: float, samples: int = SAMPLES) -> int:
    """The most differing sketch bits at which a pair may have the similarity."""
    least = max(similarity - MARGIN * (SAMPLES / samples) ** 0.5, 0.0)
    return int(samples * BITS_PER_SAMPLE / 2 * (1 - np.exp(-4 * (1 - least) / BITS_PER_SAMPLE))) + 1


def spanning_pairs(sketches: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """A spanning forest of the closest pairs, by Prim's algorithm: at most n - 1 pairs."""
    n = len(sketches)
    far = np.iinfo(np.int64).max
    nearest, partner = np.full(n, far), np.zeros(n, np.int64)
    outside = np.ones(n, bool)
    at, pairs = 0, []
    for _ in range(n - 1):
        outside[at] = False
        distance = np.bitwise_count(sketches ^ sketches[at]).sum(axis=1, dtype=np.int64)
        closer = outside & (distance < nearest)
        nearest[closer], partner[closer] = distance[closer], at
        at = int(np.where(outside, nearest, far).argmin())
        if nearest[at] <= limit:
            pairs.append((int(partner[at]), at))
    return pairs


def crossing_pairs(
    sketches: np.ndarray, groups: np.ndarray, bands: np.ndarray, bucket: int, limit: int
) -> list[tuple[int, int]]:
    """All close pairs of different groups that agree in no earlier band than the bucket's."""
    pairs = []
    if (groups == groups[0]).all():
        return pairs
    for i in range(len(sketches) - 1):
        rest = np.flatnonzero(groups[i + 1 :] != groups[i]) + i + 1
        rest = rest[np.bitwise_count(sketches[rest] ^ sketches[i]).sum(axis=1) <= limit]
        earliest = (bands[rest] == bands[i]).argmax(axis=1)
        pairs += [(i, int(j)) for j in rest[bands[i][earliest] == bucket]]
    return pairs


def candidate_pairs(members: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` from the ``bucket, members, id, sketch`` rows of shared buckets.

    With a column ``component`` they are all close pairs of different components,
    by sketches of ``FINE_SAMPLES``; without it a spanning forest of each bucket. A bucket of more than ``BLOCK``
    members is cut into blocks, and every two blocks are compared in a step of
    their own.
    """
    crossing = "component" in members.columns
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    dealt = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    step = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    columns = ["step", "id", "sketch"] + ["component", "bands", "bucket"] * crossing
    dealt = dealt.withColumn("step", step).select(columns).repartition("step").sortWithinPartitions("step", "id")
    limit = largest_distance(similarity, FINE_SAMPLES if crossing else SAMPLES)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_steps(batches):
            steps = table.column("step").to_numpy()
            sketches = _matrix(table, "sketch").view(np.uint64)
            if crossing:
                groups, bands = table.column("component").to_numpy(), _matrix(table, "bands")
                buckets = table.column("bucket").to_numpy()
            edges = np.flatnonzero(np.diff(steps)) + 1
            a, b = [], []
            for low, high in zip([0, *edges], [*edges, len(steps)]):
                part = slice(low, high)
                if crossing:
                    pairs = crossing_pairs(sketches[part], groups[part], bands[part], buckets[low], limit)
                else:
                    pairs = spanning_pairs(sketches[part], limit)
                a += [low + i for i, _ in pairs]
                b += [low + j for _, j in pairs]
            ids = table.column("id").combine_chunks()
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(a, pa.int64())), ids.take(pa.array(b, pa.int64()))], names=["a", "b"]
            )

    kind = members.schema["id"].dataType
    found = dealt.mapInArrow(compare, T.StructType().add("a", kind).add("b", kind))
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def whole_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``step`` so that no step is cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        steps = batch.column("step").to_numpy()
        if not len(steps):
            continue
        last = int(np.searchsorted(steps, steps[-1]))
        if last or (held and held[-1].column("step")[-1].as_py() != steps[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(left, "a").join(right, "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.withColumn("shared", shared).filter(
        100 * F.col("shared") >= percent * (F.size("x") + F.size("y") - F.col("shared"))
    ).select("a", "b")


def mixed_buckets(members: DataFrame, sets: DataFrame) -> DataFrame:
    """The members of buckets that hold several components, with sketches of ``FINE_SAMPLES``."""
    spread = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = stored(
        members.drop("sketch").join(spread.filter("low < high").select("bucket"), "bucket"), "mixed-buckets"
    )
    compared = sets.filter(F.size("shingles") > 0).join(mixed.select("id").distinct(), "id", "left_semi")
    return mixed.join(add_signatures(compared, FINE_SAMPLES).select("id", "sketch"), "id")


def find_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Per document row: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest document id of the group, ``kept`` marks the
    document that has it. ``percent`` is the least similarity of a link.
    """
    shingles = let(
        shingle_set(F.col("text"), shingle),
        # Two hashes of the sorted set tell equal sets.
        lambda s: F.struct(
            s.alias("shingles"),
            F.xxhash64(F.sort_array(s)).alias("set_hash"),
            F.xxhash64(F.lit(1), F.sort_array(s)).alias("set_check"),
        ),
    )
    hashed = docs.select("doc_id", shingles.alias("s")).select(
        "doc_id", F.size("s.shingles").alias("n_shingles"), "s.*"
    )
    signed = stored(add_signatures(hashed.filter("n_shingles > 0")), "signatures")
    same_set = ["set_hash", "set_check"]
    folded = stored(
        signed.filter("doc_id IS NOT NULL")
        .groupBy(same_set)
        .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")),
        "distinct-sets",
    )

    banded = folded.select("id", F.explode("bands").alias("bucket"))
    shared = stored(banded.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1"), "shared-buckets")
    members = stored(banded.join(shared, "bucket").join(folded.select("id", "sketch", "bands"), "id"), "bucket-members")

    ids = stored(members.select("id").distinct(), "candidate-ids")
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(ids, "id", "left_semi")
    sets = stored(texts.select("id", shingle_set(F.col("text"), shingle).alias("shingles")), "candidate-sets")

    links = stored(confirmed(candidate_pairs(members, percent / 100), sets, percent), "near-links")
    groups = connected_components(links)
    labelled = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    more = confirmed(candidate_pairs(mixed_buckets(labelled, sets), percent / 100), sets, percent)
    groups = connected_components(links.union(more))

    labels = stored(
        folded.join(groups, "id", "left").select(*same_set, F.coalesce("component", "id").alias("component_id")),
        "set-components",
    )
    found = signed.select("doc_id", "n_shingles", *same_set).join(labels, same_set, "left").drop(*same_set)
    wordless = docs.filter(F.size(words(F.col("text"), WHITESPACE)) == 0).select(
        "doc_id", F.lit(0).alias("n_shingles"), F.col("doc_id").alias("component_id")
    )
    return found.union(wordless).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def remove_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """One document of every group, with its columns unchanged."""
    extra = find_near_duplicates(docs, shingle, percent).filter("NOT kept").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)
