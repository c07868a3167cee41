"""Mix document sources to target weights by temperature.

A source's natural share of the tokens is raised to an exponent between 0
(all sources equal) and 1 (as they are) and normalised. The exponent is found
by bisection so that the mix just meets a limit: the most passes over any one
source, or a target entropy.

The weights are then realised as a stream of documents. Each source is read in
passes. Every pass is a new permutation by hash, and the last one stops where
the source's token budget is used up. The stream is cut into blocks, and each
block holds every source at its weight.

A null text counts one token, like an empty one. Repeated rows are documents of
their own and are drawn together. An empty table gives an empty plan.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtrate.llm.tables import stored

MAX_PASSES = 2.0
BLOCKS = 64
# Hash ranges per source in which the last pass is cut; only one of them is sorted.
BINS = 1024
PROBES = 8
ROUNDS = 12


def count_tokens(text: Column) -> Column:
    """Words of a text plus one for its end, so that no document is weightless."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint") + 1


def order_in_pass(number: Column, seed: int) -> Column:
    """A document's place in the permutation of a pass, from 0 up to 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), number, "doc_id"), 11) / float(1 << 53)


def find_exponent(
    sources: DataFrame, max_passes: float = MAX_PASSES, target_entropy: float | None = None
) -> float:
    """The exponent in [0, 1] for ``sources`` with a token ``share`` each.

    With ``target_entropy`` (in nats) it is the largest exponent whose mix has
    at least that entropy, or 0 if none has. Otherwise it is the smallest one
    that asks for at most ``max_passes`` passes over any source while every
    source is read at least once. Each round probes several exponents in one
    pass over the source table, which stays distributed.
    """
    low, high = 0.0, 1.0
    smallest, largest = sources.agg(F.min("share"), F.max("share")).first()
    if smallest is None:
        return 1.0
    for _ in range(ROUNDS):
        probes = [low + (high - low) * i / (PROBES + 1) for i in range(1, PROBES + 1)]
        if target_entropy is None:
            enough = [(largest / smallest) ** (1 - a) > max_passes for a in probes]
        else:
            power = [F.pow("share", F.lit(a)) for a in probes]
            sums = sources.agg(*[F.sum(p) for p in power], *[F.sum(p * F.log("share")) for p in power]).first()
            entropies = [
                math.log(sums[i]) - a * sums[i + PROBES] / sums[i] for i, a in enumerate(probes)
            ]
            enough = [h >= target_entropy for h in entropies]
        # Both conditions hold up to some exponent and fail beyond it.
        passed = [a for a, ok in zip(probes, enough) if ok]
        failed = [a for a, ok in zip(probes, enough) if not ok]
        low, high = max(passed, default=low), min(failed, default=high)
    return low if target_entropy is not None else high


def plan_mix(
    docs: DataFrame,
    max_passes: float = MAX_PASSES,
    target_entropy: float | None = None,
    budget: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Per source: ``source, tokens, weight, passes, cut``.

    ``passes`` is how often the source is read, ``cut`` where the permutation of
    the last, partial pass ends. ``budget`` is the number of tokens of the whole
    mix. By default it is the smallest one that uses every document at least
    once. A null source is a source of its own.
    """
    sized = docs.select("doc_id", "source", count_tokens(F.col("text")).alias("n_tokens"))
    ordered = sized.select("source", "n_tokens", "doc_id")
    totals = stored(sized.groupBy("source").agg(F.sum("n_tokens").alias("tokens")), "source-tokens")
    corpus = totals.agg(F.sum("tokens")).first()[0] or 0
    sources = totals.withColumn("share", F.col("tokens") / corpus) if corpus else totals.withColumn("share", F.lit(1.0))
    exponent = find_exponent(sources, max_passes, target_entropy)
    norm = sources.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0] or 1.0
    weighted = sources.withColumn("weight", F.pow("share", F.lit(exponent)) / norm)
    if budget is None:
        budget = weighted.agg(F.max(F.col("tokens") / F.col("weight"))).first()[0] or 0
    weighted = weighted.withColumn("passes", F.col("weight") * budget / F.col("tokens"))
    # Rounding must not turn one whole pass into slightly less.
    whole = F.floor(F.col("passes") + 1e-9)
    weighted = stored(weighted.withColumn("whole", whole), "source-weights")
    rest = (F.col("passes") - F.col("whole")) * F.col("tokens")

    same_source = ordered["source"].eqNullSafe(weighted["source"])
    last = ordered.join(weighted.drop("share"), same_source).drop(ordered["source"])
    last = last.withColumn("at", order_in_pass(F.col("whole"), seed)).withColumn("bin", F.floor(F.col("at") * BINS))
    bins = last.groupBy("source", "tokens", "passes", "whole", "bin").agg(F.sum("n_tokens").alias("n_tokens"))
    so_far = F.sum("n_tokens").over(Window.partitionBy("source").orderBy("bin"))
    edge = stored(
        bins.withColumn("end", so_far)
        .filter((F.col("end") >= rest) & (F.col("end") - F.col("n_tokens") < rest))
        .select("source", "bin", (rest - F.col("end") + F.col("n_tokens")).alias("room")),
        "source-edges",
    )
    at_edge = last["source"].eqNullSafe(edge["source"]) & (last["bin"] == edge["bin"])
    taken = F.sum("n_tokens").over(Window.partitionBy("source").orderBy("at", "doc_id"))
    cuts = (
        last.join(edge, at_edge)
        .select(last["source"], "at", "doc_id", "n_tokens", "room")
        .withColumn("taken", taken)
        .filter("taken <= room")
        .groupBy("source")
        .agg(F.max("at").alias("cut"))
    )
    # Where not even the edge's first document fits, the pass ends with the bin before.
    ends = edge.join(cuts, edge["source"].eqNullSafe(cuts["source"]), "left").select(
        edge["source"], F.coalesce("cut", F.col("bin") / BINS - 1e-12).alias("cut")
    )
    return stored(
        weighted.join(ends, weighted["source"].eqNullSafe(ends["source"]), "left").select(
            weighted["source"], "tokens", "weight", "passes", "whole", F.coalesce("cut", F.lit(-1.0)).alias("cut")
        ),
        "source-plan",
    )


def draw_documents(docs: DataFrame, plan: DataFrame, blocks: int = BLOCKS, seed: int = 0) -> DataFrame:
    """Repeat documents as planned: their columns, then ``mix_pass, mix_order, mix_block``.

    Sorting by ``mix_block`` and ``mix_order`` gives the stream. Columns of the
    documents with one of these three names are replaced; all others are kept.
    """
    docs = docs.drop("mix_pass", "mix_order", "mix_block")
    # All working columns are in one struct, so that they clash with none of the documents' own.
    plan = plan.select(F.struct("source", "passes", "whole", "cut").alias("_mix_plan"))
    numbers = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_mix_plan.whole")))
    drawn = docs.join(plan, F.col("source").eqNullSafe(F.col("_mix_plan.source"))).withColumn("mix_pass", numbers)
    drawn = drawn.withColumn("mix_order", order_in_pass(F.col("mix_pass"), seed))
    block = F.floor((F.col("mix_pass") + F.col("mix_order")) / F.col("_mix_plan.passes") * blocks)
    return (
        drawn.filter((F.col("mix_pass") < F.col("_mix_plan.whole")) | (F.col("mix_order") <= F.col("_mix_plan.cut")))
        .withColumn("mix_block", F.least(block, F.lit(blocks - 1)).cast("int"))
        .drop("_mix_plan")
    )
