"""Whiten embeddings along their principal components.

The covariance is taken over the distinct vectors, so copies don't count. Vectors
are whole numbers, and their sums and products are added up exactly on the
cluster. What reaches the driver is one matrix as wide as a vector, whatever the
number of rows. ``spectrum`` finds its components from the exact characteristic
polynomial, so the result does not depend on how rows are spread over tasks.

Vectors that are null or hold a null are left out. Shorter vectors are filled up
with zeros. Every repeated row is returned. Components without any variance are
left out, so equal vectors, like an empty table, give no rows. A row without an
id is whitened like any other. No other column than ``vec_id`` and ``vector`` is
read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtrate.llm.spectrum import largest_components
from courtrate.llm.tables import stored
from courtrate.llm.vectors import matrix

COMPONENTS = 16
TOTAL = pa.decimal128(38, 0)


@dataclass
class Whitening:
    """``n`` distinct vectors, their ``sums``, and what turns a vector into its whitened components."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def scaled(self, vectors: np.ndarray) -> np.ndarray:
        """``n`` times the distance of every vector from the mean, in whole numbers."""
        return self.n * vectors - self.sums

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        centred = self.scaled(vectors) / self.n
        return centred @ self.components.T / np.sqrt(self.variances)


def exact_products(vectors: np.ndarray) -> np.ndarray:
    """The sum of every vector's products of two entries, as Python integers."""
    size = vectors.shape[1]
    total = np.zeros((size, size), object)
    most = int(np.abs(vectors).max(initial=1)) ** 2
    step = (1 << 53) // most
    if not step:
        return total + vectors.astype(object).T @ vectors.astype(object)
    for first in range(0, len(vectors), step):
        part = vectors[first : first + step].astype(np.float64)
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


def scatter(distinct: DataFrame, width: int) -> tuple[int, list[int], list[list[int]]]:
    """The number of vectors, their sums, and n * n times their covariance, all exact."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), object)
        for batch in batches:
            vectors = matrix(batch.column("vector"), np.int64, width)
            # A one in front of every vector adds up the rows and the entries as well.
            total += exact_products(np.column_stack([np.ones(len(vectors), np.int64), vectors]))
        values = pa.array([Decimal(int(x)) for x in total.ravel()], TOTAL)
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), values], names=["place", "total"])

    parts = distinct.mapInArrow(add_up, "place int, total decimal(38,0)")
    found = {r.place: int(r.total) for r in parts.groupBy("place").agg(F.sum("total").alias("total")).collect()}
    whole = [[found.get(i * (width + 1) + j, 0) for j in range(width + 1)] for i in range(width + 1)]
    n, sums = whole[0][0], whole[0][1:]
    return n, sums, [[n * whole[i + 1][j + 1] - sums[i] * sums[j] for j in range(width)] for i in range(width)]


def learn_whitening(vectors: DataFrame, components: int = COMPONENTS) -> tuple[Whitening, DataFrame]:
    """Learn from the distinct values of the column ``vector``; also returns these."""
    distinct = stored(vectors.select("vector").distinct(), "distinct-vectors")
    width = distinct.agg(F.max(F.size("vector"))).first()[0] or 0
    n, sums, scattered = scatter(distinct, width)
    values, found = largest_components(distinct.sparkSession, scattered, components)
    trace = sum(scattered[i][i] for i in range(width))
    squared = max(n, 1) ** 2
    learned = Whitening(n, np.array(sums, np.int64), found, np.array([v / squared for v in values]), trace / squared)
    return learned, distinct


def identity_error(distinct: DataFrame, learned: Whitening) -> float:
    """The largest entry by which the whitened vectors' covariance misses the identity."""
    size = len(learned.variances)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            white = learned.apply(matrix(batch.column("vector"), np.int64, len(learned.sums)))
            total += white.T @ white
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["place", "total"]
        )

    parts = distinct.mapInArrow(add_up, "place int, total double").groupBy("place").agg(F.sum("total").alias("total"))
    same = F.when(F.col("place") % (size + 1) == 0, 1.0).otherwise(0.0)
    return parts.agg(F.max(F.abs(F.col("total") / learned.n - same))).first()[0] or 0.0


def whiten(items: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Per row and component, from 1: ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    ``items`` has the columns ``vec_id`` and ``vector``, an array of whole numbers.
    ``deviation`` is n * n times the squared distance from the mean, or null where
    that exceeds 64 bits. ``explained`` is the component's share of the variance.
    """
    whole = F.forall("vector", lambda x: x.isNotNull())
    items = items.select("vec_id", F.col("vector").cast("array<bigint>")).filter(whole)
    learned, distinct = learn_whitening(items, components)
    width = len(learned.sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column("vector"), np.int64, width)
            scaled = learned.scaled(vectors)
            too_long = (scaled.astype(np.float64) ** 2).sum(axis=1) >= 2.0**63
            white = learned.apply(vectors)
            ends = np.arange(0, white.size + 1, max(white.shape[1], 1), dtype=np.int32)[: len(white) + 1]
            ends = ends if white.size else np.zeros(len(white) + 1, np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    pa.array((scaled**2).sum(axis=1), mask=too_long),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel())),
                ],
                names=["vec_id", "deviation", "white"],
            )

    kind = items.schema["vec_id"].dataType.simpleString()
    rows = items.mapInArrow(project, f"vec_id {kind}, deviation bigint, white array<double>")
    explained = F.array(*[F.lit(float(v / learned.total_variance)) for v in learned.variances]).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("white").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(learned.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(float(identity_error(distinct, learned))).alias("identity_error"),
    )
