"""Approximate aggregates and reproducible sampling for cheap exploration at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCALE = 1 << 30


def approx_distinct_players(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per season: exact row count and a HyperLogLog++ estimate of distinct names.

    The sketch is merged map-side, so memory per group is fixed by ``rsd``
    whatever the season's size.
    """
    return parsed.groupBy("league", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("name", rsd).alias("players_est"),
    )


def approx_rating_quantiles(rated: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per (league, age): exact count and approximate quartiles of nTOT.

    ``percentile_approx`` keeps a bounded quantile summary per group (rank
    error about 1/accuracy) and returns values that occur in the group.
    """
    rows = rated.filter(F.col("nTOT").isNotNull() & (F.col("age") >= 1))
    q = F.percentile_approx("nTOT", [0.25, 0.5, 0.75], accuracy)
    g = rows.groupBy("league", "age").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select(
        "league", "age", "n",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
    )


def hash_sample(df: DataFrame, fraction: float, seed: int, key: str = "line_id") -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a seeded hash of its key.

    The decision depends only on the key and the seed, so the sample is the
    same however the input is partitioned or ordered.
    """
    u = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(_SCALE))
    return df.filter(u < F.lit(int(fraction * _SCALE)))
