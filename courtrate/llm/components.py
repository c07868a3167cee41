"""Connected components of a link table, computed with joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtrate.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Per linked id, the smallest id it can reach: ``id, component``.

    ``links`` has the columns ``a`` and ``b``; order and repetition don't matter.
    Alternating star steps replace each node's links by links to its smallest
    neighbour, first for larger and then for smaller neighbours. After about
    log(n) steps every component is a star around its smallest id. Each step is
    stored, so a lost executor repeats one step at most.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u != v").distinct(),
        "links",
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
            )
        before = state
        both = edges.union(edges.select("v", "u"))
        nearest = both.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
        larger = both.join(nearest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        nearest = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = larger.join(nearest, "u").select(
            F.when(F.col("v") == F.col("low"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("low").alias("v")
        )
        edges = stored(smaller.distinct(), "stars")
