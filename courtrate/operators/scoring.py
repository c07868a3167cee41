"""Rating player seasons within their season.

Two aggregate passes per season, each joined back. A season table has one row for
some hundred players, so it is always broadcast: rated rows are wide, and moving
them for each pass would cost more than all the rest. No whole season ever sits
in one task, which a season-partitioned window would require.

1. moments: mean of every category input, sample stddev of the counts;
   first scores: weighted impacts for rates, z-scores for counts.
2. extents: mean, stddev and range of each impact, range of each count z;
   final scores: standardised impacts, max-abs normalised scores, totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtrate.functions.stats import (
    deviation,
    defined_count,
    defined_sum,
    maxabs_bound,
    nonzero_spread,
    signed,
    standardize,
    strict_sum,
)
from courtrate.plans.joins import keep
from courtrate.schema import (
    BASKETBALL_CATEGORIES,
    PLAYER_KEYS,
    SEASON_KEYS,
    n_columns,
    rated_columns,
    z_columns,
)

KEYS = list(SEASON_KEYS)


def join_seasons(rows: DataFrame, seasons: DataFrame) -> DataFrame:
    """Add the columns of a table with one row per season, which is computed once, without moving ``rows``."""
    return rows.join(F.broadcast(keep(seasons)), KEYS)


def season_moments(parsed: DataFrame, categories=BASKETBALL_CATEGORIES) -> DataFrame:
    """Per season: row count, mean of every category input, sample stddev of the counts."""
    avgs = [F.avg(c.stat).alias(f"{c.alias}_avg") for c in categories]
    sds = [F.stddev_samp(c.stat).alias(f"{c.alias}_stddev") for c in categories if c.weight is None]
    return parsed.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("rows"), *avgs, *sds)


def first_scores(parsed: DataFrame, moments: DataFrame, categories=BASKETBALL_CATEGORIES) -> DataFrame:
    """Add each rate's weighted impact and each count's z-score.

    ``moments`` is broadcast and its columns are dropped afterwards.
    """
    spreads = [nonzero_spread(F.col(f"{c.alias}_stddev")).alias(f"{c.alias}_stddev") for c in categories if c.weight is None]
    joined = join_seasons(parsed, moments.select(*KEYS, *[f"{c.alias}_avg" for c in categories], *spreads))
    cols = []
    for c in categories:
        mean = F.col(f"{c.alias}_avg")
        if c.weight is not None:
            impact = deviation(F.col(c.stat), mean) * F.col(c.weight)
            cols.append(signed(impact, c.sign).alias(c.impact))
        else:
            z = (F.col(c.stat) - mean) / F.col(f"{c.alias}_stddev")
            cols.append(signed(z, c.sign).alias(c.z))
    return joined.select(*parsed.columns, *cols)


def season_score_extents(first: DataFrame, categories=BASKETBALL_CATEGORIES) -> DataFrame:
    """Per season: mean, stddev, min, max of each impact; min, max of each count z."""
    aggs = []
    for c in categories:
        if c.weight is not None:
            aggs += [
                F.avg(c.impact).alias(f"{c.impact}_avg"),
                F.stddev_samp(c.impact).alias(f"{c.impact}_stddev"),
                F.min(c.impact).alias(f"{c.impact}_min"),
                F.max(c.impact).alias(f"{c.impact}_max"),
            ]
    for c in categories:
        if c.weight is None:
            aggs += [F.min(c.z).alias(f"{c.alias}_min"), F.max(c.z).alias(f"{c.alias}_max")]
    return first.groupBy(*KEYS).agg(*aggs)


def final_scores(first: DataFrame, extents: DataFrame, categories=BASKETBALL_CATEGORIES) -> DataFrame:
    """Standardise impacts, normalise every z by its season's largest |z|, add totals.

    For a rate the season's largest |z| is taken at the extreme impacts with the
    same expression as each row's z, so it equals the maximum over the rows.
    ``zTOT`` sums the impacts of rates and the z of counts; ``nTOT`` sums all n.
    What is the same for a whole season is worked out before the join.
    """
    limits = []
    for c in categories:
        if c.weight is not None:
            avg, sd = F.col(f"{c.impact}_avg"), F.col(f"{c.impact}_stddev")
            hi, lo = (standardize(F.col(f"{c.impact}_{end}"), avg, sd) for end in ("max", "min"))
            limits += [avg, nonzero_spread(sd).alias(f"{c.impact}_stddev")]
        else:
            hi, lo = F.col(f"{c.alias}_max"), F.col(f"{c.alias}_min")
        limits.append(F.nullif(maxabs_bound(hi, lo), F.lit(0.0)).alias(f"{c.n}_bound"))
    joined = join_seasons(first, extents.select(*KEYS, *limits))
    z, n, ztot_terms = {}, {}, []
    for c in categories:
        if c.weight is not None:
            z[c.name] = (F.col(c.impact) - F.col(f"{c.impact}_avg")) / F.col(f"{c.impact}_stddev")
            ztot_terms.append(F.col(c.impact))
        else:
            z[c.name] = F.col(c.z)
            ztot_terms.append(F.col(c.z))
        n[c.name] = z[c.name] / F.col(f"{c.n}_bound")
    base = [F.col(x) for x in first.columns if x not in {c.z for c in categories}]
    out = joined.select(
        *base,
        *[z[c.name].alias(c.z) for c in categories],
        strict_sum(ztot_terms).alias("zTOT"),
        *[n[c.name].alias(c.n) for c in categories],
    )
    return out.withColumn("nTOT", strict_sum([F.col(c.n) for c in categories]))


def first_age(parsed: DataFrame) -> DataFrame:
    """Youngest recorded age of each player (league, exact name)."""
    return parsed.groupBy(*PLAYER_KEYS).agg(F.min("age").alias("min_age"))


def with_experience(parsed: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``min_age`` and ``experience = age - min_age``.

    A grouped minimum joined back rather than a window, so the aggregation is
    partial and a frequent name never lands whole in one task. With a left join,
    readers that use neither column skip this step.
    """
    joined = parsed.join(first_age(parsed), list(PLAYER_KEYS), how)
    return joined.withColumn("experience", F.col("age") - F.col("min_age"))


def score_without_experience(parsed: DataFrame, categories=BASKETBALL_CATEGORIES) -> DataFrame:
    """Scoring columns that depend on a row's own season only."""
    first = first_scores(parsed, season_moments(parsed, categories), categories)
    return final_scores(first, season_score_extents(first, categories), categories)


def score_seasons(parsed: DataFrame, categories=BASKETBALL_CATEGORIES) -> DataFrame:
    """All scoring columns: parsed columns, impacts of rates, z, n, totals, experience.

    Experience comes first, so that rows move by player before they get their scores.
    """
    moments = season_moments(parsed, categories)
    extents = season_score_extents(first_scores(parsed, moments, categories), categories)
    return final_scores(first_scores(with_experience(parsed, "left"), moments, categories), extents, categories)


def rate_seasons(parsed: DataFrame, categories=BASKETBALL_CATEGORIES) -> DataFrame:
    """Rated rows: parsed columns, experience, nine z, zTOT, nine n, nTOT."""
    return score_seasons(parsed, categories).select(*rated_columns(categories))


def total_variants(scored: DataFrame, categories=BASKETBALL_CATEGORIES) -> DataFrame:
    """Alternative totals of each rated row, from ``score_seasons`` output.

    ``zTOT_standardized`` sums the nine published z columns (standardised
    shooting terms instead of raw impacts); ``zTOT_defined`` sums the defined
    terms of ``zTOT``'s own nine; ``nTOT_defined`` the defined n columns;
    ``defined_categories`` counts the defined z columns.
    """
    zs = [F.col(c) for c in z_columns(categories)]
    ns = [F.col(c) for c in n_columns(categories)]
    ztot_terms = [F.col(c.impact) if c.weight is not None else F.col(c.z) for c in categories]
    return scored.select(
        "line_id",
        "league",
        "name",
        "year",
        "zTOT",
        strict_sum(zs).alias("zTOT_standardized"),
        defined_sum(ztot_terms).alias("zTOT_defined"),
        "nTOT",
        defined_sum(ns).alias("nTOT_defined"),
        defined_count(zs).alias("defined_categories"),
    )
