"""Rank documents by quality, learned from preferences between pairs of documents.

The Bradley-Terry model gives every document a strength. The odds that one is
preferred to another are the exponential of the difference. Strengths are linear
in a few text statistics, so the weights follow from logistic loss on feature
differences. The cut between good and bad is a quantile of the strengths of
labelled good documents, or lies halfway to the bad ones where there is a gap.

Every good document is compared with every bad one. Documents of nearly equal
strength are summed up first, so the work grows with the documents and not with
their pairs. Statistics and strengths are column expressions over whole texts. Empty and null texts have
features of zero and a strength like any other text. Without labels of both
kinds every document gets the same score and passes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtrate.llm.tables import stored
from courtrate.llm.text import WHITESPACE, let, words

# Strengths are summed up in steps of this width; the odds of a pair differ by as much at most.
STEP = 0.1
# The share of labelled good documents that the cut gives up.
GIVEN_UP = 0.001
# The score of a document right at the cut.
CUT_SCORE = 0.3

COUNTED = {
    "capitals": r"\p{Lu}",
    "symbols": r"[#*$%&<>]",
    "bars": r"\|",
    "exclamations": r"!",
    "stops": r"[.,;:?]",
    "digits": r"\p{Nd}",
}


def features(text: Column) -> Column:
    """Text statistics as an array of doubles."""
    text = F.coalesce(text, F.lit(""))
    size = F.char_length(text)
    shares = [F.regexp_count(text, F.lit(pattern)) / F.greatest(size, F.lit(1)) for pattern in COUNTED.values()]
    # How fast the vocabulary grows with the text: 0 for one word repeated, near 1 for prose.
    variety = let(
        F.transform(words(text, WHITESPACE), lambda w: F.xxhash64(w)),
        lambda w: F.array(
            F.log(F.size(F.array_distinct(w)) + F.lit(1.0)) / F.log(F.size(w) + F.lit(2.0)),
            F.log(F.size(w) + F.lit(1.0)) / 10,
        ),
    )
    return F.concat(F.array(*shares), variety)


@dataclass
class Ranking:
    """Weights of the features and the strength at the cut."""

    weights: list[float]
    cut: float

    def score(self, text: Column) -> Column:
        """Between 0 and 1; ``CUT_SCORE`` right at the cut."""
        odds = math.log(CUT_SCORE / (1 - CUT_SCORE)) - self.cut
        strength = let(
            features(text), lambda x: sum((F.get(x, i) * w for i, w in enumerate(self.weights)), F.lit(odds))
        )
        return 1 / (1 + F.exp(-strength))


def learn_ranking(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Learn from all ``labels`` with ``doc_id`` and ``quality``, 1 for good and 0 for bad documents."""
    measured = docs.select("doc_id", features(F.col("text")).alias("features"))
    known = labels.filter("quality IN (0, 1)").select("doc_id", "quality")
    size = len(COUNTED) + 2
    rows = measured.join(known, "doc_id").select("quality", *[F.get("features", i).alias(f"x{i}") for i in range(size)])
    rows = stored(rows, "labelled-features")
    names = rows.columns[1:]
    found = rows.agg(
        F.count_distinct("quality").alias("kinds"),
        *[F.avg(x).alias(f"mean_{x}") for x in names],
        *[F.stddev_pop(x).alias(f"scale_{x}") for x in names],
    ).first()
    if found.kinds < 2:
        return Ranking([], 0.0)
    scale = np.array([found[f"scale_{x}"] for x in names]) + 1e-9
    centred = [((F.col(x) - found[f"mean_{x}"]) / float(by)).alias(x) for x, by in zip(names, scale)]
    weights = fit_pairs(rows.select("quality", *centred)) / scale

    strength = sum(F.col(x) * float(w) for x, w in zip(names, weights))

    def quantile(quality: int, share: float) -> Column:
        return F.percentile_approx(F.when(F.col("quality") == quality, strength), share, 1_000_000)

    lowest_good, highest_bad = rows.agg(quantile(1, GIVEN_UP), quantile(0, 1 - GIVEN_UP)).first()
    # Where the two kinds leave a gap, the cut lies in its middle: unseen good documents may score lower.
    return Ranking(weights.tolist(), min(lowest_good, (lowest_good + highest_bad) / 2))


def fit_pairs(points: DataFrame, penalty: float = 1e-3) -> np.ndarray:
    """Newton steps on the mean logistic loss of all pairs of a good and a bad document.

    ``points`` has ``quality``, then the features. A step reads the count, the sums and the
    products of the features for each range of strengths.
    """
    names = points.columns[1:]
    size = len(names)
    upper = np.triu_indices(size)
    sums = [F.count("*"), *[F.sum(x) for x in names], *[F.sum(F.col(names[i]) * F.col(names[j])) for i, j in zip(*upper)]]
    weights = np.zeros(size)
    for _ in range(25):
        strength = sum(F.col(x) * float(w) for x, w in zip(names, weights))
        ranges = np.array(points.groupBy("quality", F.round(strength / STEP)).agg(*sums).collect(), dtype=float)
        parts = []
        for quality in (1, 0):
            held = ranges[ranges[:, 0] == quality][:, 2:]
            products = np.zeros((len(held), size, size))
            products[:, upper[0], upper[1]] = products[:, upper[1], upper[0]] = held[:, size + 1 :]
            parts.append((held[:, 0], held[:, 1 : size + 1], products))
        (good, good_sums, good_products), (bad, bad_sums, bad_products) = parts
        ahead = (good_sums @ weights / good)[:, None] - bad_sums @ weights / bad
        wrong = 1 / (1 + np.exp(np.clip(ahead, -30, 30)))
        pairs = good.sum() * bad.sum()
        slope = ((wrong @ bad) @ good_sums - (good @ wrong) @ bad_sums) / pairs - penalty * weights
        bend = wrong * (1 - wrong)
        across = good_sums.T @ bend @ bad_sums
        curve = np.tensordot(bend @ bad, good_products, 1) + np.tensordot(good @ bend, bad_products, 1) - across - across.T
        change = np.linalg.solve(curve / pairs + penalty * np.eye(size), slope)
        weights += change
        if np.abs(change).max() < 1e-3:
            break
    return weights


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score reaches the cut, with their columns unchanged."""
    return docs.filter(learn_ranking(docs, labels).score(F.col("text")) >= CUT_SCORE)
