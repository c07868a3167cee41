"""Find near-duplicate documents by SimHash fingerprints and the pigeonring principle.

Every shingle of a text is hashed to 64 bits. A bit of the text's fingerprint is
set when over half of its shingles set it, so similar texts have similar
fingerprints. Two texts are linked when few bits differ.

The fingerprint is a ring of eight bytes. If at most ``distance`` bits differ in
all, then some byte begins a chain whose first ``l`` bytes differ in at most
``l * distance / 8`` bits, for every ``l`` at once. For three bits this means two
equal bytes, followed by three bytes of which at most one differs. So fingerprints
are put in buckets by such chains, one for each start and each byte that may
differ, and only members of a bucket are compared in full.

A bucket with too many members is divided by its remaining bits, of which one
part must be equal again, until all parts are small: no link is lost and no task
holds a large bucket. Inside a bucket, a search from neighbour to neighbour
yields a spanning forest of the links, never all pairs.

Null texts and texts without words have fingerprint zero and are linked like any
other. Texts shorter than a shingle form a single one; long texts are hashed
whole. Rows that share a document id are judged by their own texts. A row without
an id gets the group of its fingerprint, if a row with an id has that one too.
No other column than ``doc_id`` and ``text`` is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtrate.llm.components import connected_components
from courtrate.llm.near_duplicates import whole_steps
from courtrate.llm.tables import stored
from courtrate.llm.text import WHITESPACE, let, lower_ascii, run_at, starts, words

SHINGLE = 5
DISTANCE = 3
BYTES = 8
# Members of a bucket that are compared in one step; larger buckets are divided.
BUCKET = 4096


def shingle_hashes(text: Column, n: int) -> Column:
    """The XXH64 hash, with seed 42, of every ``n`` consecutive words joined by spaces."""
    return let(
        words(lower_ascii(text), WHITESPACE),
        lambda w: F.when(
            F.size(w) >= n, F.transform(starts(w, n), lambda i: F.xxhash64(F.concat_ws(" ", *run_at(w, i, n))))
        )
        .when(F.size(w) > 0, F.array(F.xxhash64(F.array_join(w, " "))))
        .otherwise(F.array().cast("array<bigint>")),
    )


def majority_bits(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Per run of hashes, the bits set in over half of them; zero for an empty run.

    Eight counters of one byte each are added up at once, so runs are summed in
    pieces of at most 255 hashes.
    """
    begins, sizes = ends[:-1], np.diff(ends)
    out = np.zeros(len(sizes), np.uint64)
    filled = np.flatnonzero(sizes)
    if not len(filled):
        return out
    begins, sizes = begins[filled], sizes[filled]
    pieces = -(-sizes // 255)
    first = np.cumsum(pieces) - pieces
    at = np.repeat(begins - 255 * first, pieces) + 255 * np.arange(pieces.sum())
    found = np.zeros(len(filled), np.uint64)
    for bit in range(8):
        lanes = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        counts = np.add.reduceat(lanes, at).astype("<u8").view(np.uint8).reshape(-1, 8)
        most = 2 * np.add.reduceat(counts, first, axis=0, dtype=np.int64) > sizes[:, None]
        found |= (most << (8 * np.arange(8) + bit).astype(np.uint64)).sum(axis=1, dtype=np.uint64)
    out[filled] = found
    return out


def fold_hashes(hashed: DataFrame) -> DataFrame:
    """Replace the column ``hashes`` by ``fingerprint``."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 512):
                batch = whole.slice(first, 512)
                hashes = batch.column("hashes")
                ends = hashes.offsets.to_numpy().astype(np.int64)
                prints = majority_bits(hashes.flatten().to_numpy().view(np.uint64), ends - ends[0])
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c) for c in names], pa.array(prints.view(np.int64))], names=[*names, "fingerprint"]
                )

    names = [c for c in hashed.columns if c != "hashes"]
    schema = T.StructType([hashed.schema[c] for c in names]).add("fingerprint", T.LongType())
    return hashed.mapInArrow(fold, schema)


def chain_masks(distance: int) -> list[int]:
    """The bits that are equal on some chain of any two fingerprints within ``distance``."""
    budgets = [length * distance // BYTES for length in range(1, BYTES + 1)]
    equal, loose = budgets.count(0), budgets.count(1)
    masks = set()
    for start in range(BYTES):
        chain = [(start + i) % BYTES for i in range(equal + loose)]
        for differs in chain[equal:]:
            masks.add(sum(0xFF << 8 * byte for byte in chain if byte != differs))
    return sorted(masks)


def finer_masks(mask: int, distance: int) -> list[int]:
    """``mask`` with one more part of the other bits; one of these parts is equal as well."""
    free = [bit for bit in range(8 * BYTES) if not mask >> bit & 1]
    cuts = [len(free) * i // (distance + 1) for i in range(distance + 2)]
    return [mask | sum(1 << bit for bit in free[low:high]) for low, high in zip(cuts, cuts[1:])]


def signed(mask: int) -> int:
    """The same 64 bits as a signed number."""
    return mask - (1 << 64) if mask >> 63 else mask


def near_forest(values: np.ndarray, distance: int) -> tuple[list[int], list[int]]:
    """Links between ``values``, as places in it, that join all that can reach each other."""
    a, b = [], []
    left = np.arange(len(values))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(values[left] ^ values[at]) <= distance
            found = left[near]
            if len(found):
                left = left[~near]
                a += [at] * len(found)
                b += found.tolist()
                reached += found.tolist()
    return a, b


def bucket_links(members: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` inside the buckets of the ``bucket, fingerprint`` rows."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_steps(batches):
            buckets = table.column("step").to_numpy()
            values = table.column("fingerprint").to_numpy().view(np.uint64)
            edges = np.concatenate([[0], np.flatnonzero(np.diff(buckets)) + 1, [len(buckets)]])
            # Most buckets are pairs; these are compared at once.
            pairs = edges[:-1][np.diff(edges) == 2]
            pairs = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= distance]
            a, b = [pairs], [pairs + 1]
            for low, high in zip(edges[:-1], edges[1:]):
                if high - low > 2:
                    left, right = near_forest(values[low:high], distance)
                    a.append(low + np.array(left, np.int64))
                    b.append(low + np.array(right, np.int64))
            x, y = values.view(np.int64)[np.concatenate(a)], values.view(np.int64)[np.concatenate(b)]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], names=["a", "b"])

    dealt = members.select(F.col("bucket").alias("step"), "fingerprint").repartition("step")
    return dealt.sortWithinPartitions("step").mapInArrow(search, "a bigint, b bigint").distinct()


def close_fingerprints(fingerprints: DataFrame, distance: int = DISTANCE, most: int = BUCKET) -> DataFrame:
    """Links ``a, b`` that join all fingerprints within ``distance`` of each other.

    ``fingerprints`` holds distinct values in the column ``fingerprint``. ``most``
    is the size up to which buckets are compared.
    """
    spark = fingerprints.sparkSession
    masks = chain_masks(distance)
    chains = F.explode(F.array(*[F.lit(signed(m)) for m in masks]))
    keyed = fingerprints.select("fingerprint", chains.alias("mask"))
    links = spark.createDataFrame([], "a bigint, b bigint")
    while True:
        keyed = keyed.withColumn("bucket", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))))
        sizes = stored(keyed.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1"), "bucket-sizes")
        small = keyed.join(sizes.filter(F.col("members") <= most), "bucket")
        links = links.union(stored(bucket_links(small, distance), "bucket-links"))
        large = sizes.filter(F.col("members") > most)
        if large.isEmpty():
            return links.distinct()
        # A fixed number of masks, whatever the data.
        finer = [(signed(m), signed(f)) for m in masks for f in finer_masks(m, distance)]
        masks = sorted({f for m in masks for f in finer_masks(m, distance)})
        parts = F.broadcast(spark.createDataFrame(finer, "mask bigint, finer bigint"))
        keyed = stored(
            keyed.join(large, "bucket").join(parts, "mask").select("fingerprint", F.col("finer").alias("mask")).distinct(),
            "divided-buckets",
        )


def group_by_fingerprint(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """Per document row: ``doc_id, fingerprint, component_id``.

    ``component_id`` is the smallest document id that can be reached by links,
    the document's own included. ``fingerprint`` is a signed 64-bit number.
    """
    hashed = docs.select("doc_id", shingle_hashes(F.col("text"), shingle).alias("hashes"))
    printed = stored(fold_hashes(hashed), "fingerprints")
    known = stored(
        printed.filter("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("low")),
        "distinct-fingerprints",
    )
    groups = connected_components(close_fingerprints(known.select("fingerprint"), distance))
    groups = groups.withColumnRenamed("id", "fingerprint")
    linked = stored(known.join(groups, "fingerprint"), "linked-fingerprints")
    lowest = linked.groupBy("component").agg(F.min("low").alias("lowest"))
    reached = linked.join(lowest, "component").select("fingerprint", "lowest")
    labels = stored(
        known.join(reached, "fingerprint", "left").select(
            "fingerprint", F.coalesce("lowest", "low").alias("component_id")
        ),
        "fingerprint-groups",
    )
    return printed.join(labels, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
