"""Mine hard negatives: items of other labels that score just below a positive.

Every anchor has as positives the best-scoring items of its own label. Each
positive opens a window of scores, from a share of its own score up to another
share, and the best items of other labels inside the window are its negatives.

The windows of one anchor overlap. Their upper limits cut the scores into slots
that do not, and every item belongs to one slot. It is enough to keep the few
best items of each slot, in every block of items first and then over all blocks.
The answer for a window is then the merge of its own slot and those below, down
to the window's lower end. So the items are read once for all windows.

Anchors and items are compared block by block. The blocks of a task have a fixed
size, whatever the size of the tables.

Scores are inner products of integer vectors and are exact; they must fit 64 bits.
Equal scores go by the smaller id. Items without a label or a whole vector take no
part, and shorter vectors are filled up with zeros. Of rows that share an id only the
one with the smallest label and vector counts. An anchor without positives, or a
positive without items in its window, yields no rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtrate.llm.tables import stored
from courtrate.llm.vectors import is_finite, matrix

POSITIVES = 5
NEGATIVES = 3
LOW_PERCENT = 50
HIGH_PERCENT = 95
# Every so many ids one embedding is an anchor, and components are taken in steps of 1 / STEPS.
ANCHOR_EVERY = 50
STEPS = 256
# Rows of a block, and scores that are held at a time.
ITEM_BLOCK = 1 << 16
ANCHOR_BLOCK = 1 << 13
SCORES = 1 << 21

Block = tuple[np.ndarray, np.ndarray, np.ndarray]


def sorted_block(table: pa.Table) -> tuple[Block, np.ndarray]:
    """Ids, labels and vectors by label and id, one row per id, and the places they had in ``table``."""
    table = table.combine_chunks()
    ids, labels = table.column("vec_id").to_numpy(), table.column("label").to_numpy()
    vectors = matrix(table.column("vector").combine_chunks(), np.int64)
    at = np.argsort(ids, kind="stable")
    if (ids[at[1:]] == ids[at[:-1]]).any():
        at = np.lexsort((*vectors.T[::-1], labels, ids))
        at = at[np.concatenate([[True], ids[at[1:]] != ids[at[:-1]]])]
    at = at[np.argsort(labels[at], kind="stable")]
    return (ids[at], labels[at], vectors[at]), at


def inner_products(anchors: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Exact products, in the fastest type that holds them."""
    width = max(anchors.shape[1], items.shape[1])
    anchors, items = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (anchors, items))
    most = float(np.abs(anchors).max(initial=0)) * float(np.abs(items).max(initial=0)) * width
    kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64
    return anchors.astype(kind) @ items.astype(kind).T


def best_in_slots(
    scores: np.ndarray, able: np.ndarray, ids: np.ndarray, limits: np.ndarray, most: int
) -> tuple[np.ndarray, ...]:
    """Row, column and slot of the ``most`` best scores in every slot of every row.

    ``able`` marks the scores that count. ``limits`` holds the upper limits of each
    row's slots in falling order. Ties go to the column with the smaller id.
    """
    row, column = np.nonzero(able)
    score = scores[row, column]
    slot = (score[:, None] <= limits[row]).sum(axis=1) - 1
    order = np.lexsort((ids[column], -score, slot, row))
    order = order[slot[order] >= 0]
    row, column, slot = row[order], column[order], slot[order]
    group = row * limits.shape[1] + slot
    first = np.searchsorted(group, group)
    kept = np.arange(len(group)) - first < most
    return row[kept], column[kept], slot[kept]


def compare_blocks(
    anchors: DataFrame, items: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``compare`` to every block of anchors with every block of items."""
    cores = items.sparkSession.sparkContext.defaultParallelism
    across = max(cores, math.ceil(items.count() / ITEM_BLOCK))
    down = max(1, math.ceil(anchors.count() / ANCHOR_BLOCK))
    block = F.xxhash64("vec_id")
    left = anchors.withColumns({"down": F.pmod(block, F.lit(down)), "across": F.explode(F.sequence(F.lit(0), F.lit(across - 1)))})
    right = items.withColumns({"across": F.pmod(block, F.lit(across)), "down": F.explode(F.sequence(F.lit(0), F.lit(down - 1)))})
    cell = (F.col("down") * across + F.col("across")).alias("cell")
    left = left.select("*", cell).drop("down", "across").groupBy("cell")
    right = right.select("*", cell).drop("down", "across").groupBy("cell")
    return left.cogroup(right).applyInArrow(compare, schema)


def find_positives(items: DataFrame, anchors: DataFrame, positives: int = POSITIVES) -> DataFrame:
    """The best items of an anchor's own label: ``anchor_id, place, positive_id, positive_score``."""

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        (a_ids, a_labels, a_vectors), _ = sorted_block(left)
        (ids, labels, vectors), _ = sorted_block(right)
        found = [(a_ids[:0], ids[:0], np.empty(0, np.int64))]
        for label in np.intersect1d(a_labels, labels):
            low, high = np.searchsorted(labels, [label, label + 1])
            mine = np.flatnonzero(a_labels == label)
            step = max(1, SCORES // (high - low))
            for some in (mine[i : i + step] for i in range(0, len(mine), step)):
                scores = inner_products(a_vectors[some], vectors[low:high])
                able = ids[low:high] != a_ids[some][:, None]
                if high - low > positives + 1:
                    # One more than asked for, as the anchor itself may be among them.
                    able &= scores >= np.partition(scores, -positives - 1, axis=1)[:, -positives - 1, None]
                top = np.full((len(some), 1), np.iinfo(np.int64).max)
                row, column, _ = best_in_slots(scores, able, ids[low:high], top, positives)
                found.append((a_ids[some][row], ids[low:high][column], scores[row, column].astype(np.int64)))
        return pa.table([np.concatenate(x) for x in zip(*found)], names=["anchor_id", "positive_id", "positive_score"])

    pairs = compare_blocks(anchors, items, compare, "anchor_id bigint, positive_id bigint, positive_score bigint")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    ranked = pairs.withColumn("place", F.row_number().over(best))
    return ranked.filter(F.col("place") <= positives).select("anchor_id", "place", "positive_id", "positive_score")


def best_of_slots(items: DataFrame, anchors: DataFrame, negatives: int = NEGATIVES) -> DataFrame:
    """The best items of other labels in every slot: ``anchor_id, slot, negative_id, negative_score``.

    ``anchors`` have the falling upper limits of their slots in ``limits`` and the
    least score of any window in ``least``. Slots are numbered from 0.
    """

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        (a_ids, a_labels, a_vectors), at = sorted_block(left)
        (ids, labels, vectors), _ = sorted_block(right)
        sizes = np.diff(left.column("limits").combine_chunks().offsets.to_numpy())[at]
        limits = matrix(left.column("limits").combine_chunks(), np.int64)[at]
        limits[np.arange(limits.shape[1]) >= sizes[:, None]] = -1
        least = left.column("least").to_numpy()[at]
        found = [(a_ids[:0], np.empty(0, np.int32), ids[:0], np.empty(0, np.int64))]
        step = max(1, SCORES // max(1, len(ids)))
        for some in (slice(i, i + step) for i in range(0, len(a_ids), step)):
            scores = inner_products(a_vectors[some], vectors)
            able = (scores >= least[some, None]) & (scores <= limits[some, :1])
            able &= labels != a_labels[some, None]
            row, column, slot = best_in_slots(scores, able, ids, limits[some], negatives)
            found.append((a_ids[some][row], slot.astype(np.int32), ids[column], scores[row, column].astype(np.int64)))
        return pa.table(
            [np.concatenate(x) for x in zip(*found)], names=["anchor_id", "slot", "negative_id", "negative_score"]
        )

    pairs = compare_blocks(
        anchors, items, compare, "anchor_id bigint, slot int, negative_id bigint, negative_score bigint"
    )
    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("negative_score"), "negative_id")
    return pairs.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= negatives).drop("place")


def mine_hard_negatives(
    items: DataFrame,
    anchors: DataFrame,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    low_percent: int = LOW_PERCENT,
    high_percent: int = HIGH_PERCENT,
) -> DataFrame:
    """Per anchor and positive, its ranked hard negatives.

    ``items`` and ``anchors`` have the columns ``vec_id``, ``label`` and ``vector``,
    an array of whole numbers. Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.
    """
    columns = [F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.col("vector").cast("array<bigint>")]
    whole = F.forall("vector", lambda x: x.isNotNull())
    items, anchors = (x.select(columns).dropna().filter(whole) for x in (items, anchors))
    chosen = stored(find_positives(items, anchors, positives), "positives")

    # A positive with a negative score has an empty window.
    score = F.col("positive_score")
    windows = chosen.filter(score >= 0).withColumns(
        {
            "limit": F.floor(score * high_percent / F.lit(100).cast("decimal(3,0)")),
            "least": F.ceil(score * low_percent / F.lit(100).cast("decimal(3,0)")),
        }
    )
    slots = windows.groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.col("limit").cast("bigint")), asc=False).alias("limits"),
        F.min("least").cast("bigint").alias("least"),
    )
    asked = anchors.join(slots.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    kept = stored(best_of_slots(items, asked, negatives), "slots")

    # Every anchor has at most positives * negatives entries here.
    entry = F.struct((-F.col("negative_score")).alias("order"), "negative_id", "slot")
    merged = kept.groupBy("anchor_id").agg(F.array_sort(F.collect_list(entry)).alias("entries"))
    inside = F.filter("entries", lambda e: (e.slot >= F.col("place") - 1) & (-e.order >= F.col("least")))
    ranked = windows.join(merged, "anchor_id").select(
        "anchor_id", "positive_id", "positive_score", F.posexplode(F.slice(inside, 1, negatives)).alias("at", "entry")
    )
    return ranked.select(
        "anchor_id",
        "positive_id",
        (F.col("at") + 1).cast("int").alias("rank"),
        "entry.negative_id",
        "positive_score",
        (-F.col("entry.order")).alias("negative_score"),
    )


def mine_embeddings(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every fiftieth embedding, from ``vec_id, label, embedding`` rows.

    Embeddings that hold a null, NaN or infinite component take no part.
    """
    steps = F.transform("embedding", lambda x: F.floor(STEPS * x.cast("double")))
    whole = embeddings.filter(is_finite(F.col("embedding")))
    items = whole.select("vec_id", "label", steps.alias("vector"))
    return mine_hard_negatives(items, items.filter(F.col("vec_id") % ANCHOR_EVERY == 0))
