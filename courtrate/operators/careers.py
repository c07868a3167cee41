"""Careers: season-to-season changes and the age and experience curves.

A career is every rated row of one player (league, exact name), ordered by
experience, year, team, zTOT, nTOT and line_id, so the order is total and does
not depend on how rows happen to be partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtrate.operators.ordered import previous_values
from courtrate.schema import PLAYER_KEYS, TREND_MEASURES

# A career goes by experience and year; the other columns order the rows of one year.
CAREER_SEASON = ("experience", "year")
SEASON_ORDER = ("team", "zTOT", "nTOT", "line_id")
AXES = (("age", "age"), ("exp", "experience"))


def career_deltas(rated: DataFrame, first_delta: str = "null", keys=PLAYER_KEYS) -> DataFrame:
    """Change in zTOT and nTOT since the previous row of the same career.

    ``first_delta="null"`` leaves a career's first delta NULL; ``"nan"`` gives it
    NaN (when its own total is defined), the legacy convention.  Missed seasons
    are bridged without scaling.
    """
    cols = ["line_id", "league", "name", "year", "age", "experience", "team", "zTOT", "nTOT"]
    prev = previous_values(rated.select(*cols), keys, CAREER_SEASON, SEASON_ORDER, ["zTOT", "nTOT"])
    first = F.col("_first")

    def delta(col: str) -> Column:
        step = F.col(col) - F.col(f"_prev_{col}")
        if first_delta == "nan":
            return F.when(first & F.col(col).isNotNull(), F.lit(float("nan"))).otherwise(step)
        return step

    return prev.select(
        "line_id",
        "league",
        "name",
        "year",
        "age",
        "experience",
        "zTOT",
        "nTOT",
        delta("zTOT").alias("deltaZ"),
        delta("nTOT").alias("deltaN"),
    )


def _trend_aggs() -> list[Column]:
    out = []
    for measure, col in zip(TREND_MEASURES, ("zTOT", "nTOT", "deltaZ", "deltaN")):
        c = F.col(col)
        out += [
            F.count(c).alias(f"{measure}_count"),
            F.avg(c).alias(f"{measure}_mean"),
            F.stddev_samp(c).alias(f"{measure}_stddev"),
            F.max(c).alias(f"{measure}_max"),
            F.min(c).alias(f"{measure}_min"),
        ]
    return out


def by_axis(deltas: DataFrame, ids=("league",)) -> DataFrame:
    """Emit every row once per axis: ``axis`` is 'age' or 'exp', ``ageOrExp`` its value.

    An unpivot (one Expand over the input), so the deltas are read once.
    """
    axis = F.explode(
        F.array(*[F.struct(F.lit(a).alias("axis"), F.col(c).alias("ageOrExp")) for a, c in AXES])
    )
    return deltas.select(*ids, "zTOT", "nTOT", "deltaZ", "deltaN", axis.alias("_a")).select(
        *ids, "_a.axis", "_a.ageOrExp", "zTOT", "nTOT", "deltaZ", "deltaN"
    )


def trends(deltas: DataFrame, ids=("league",)) -> DataFrame:
    """Per (ids, axis, ageOrExp): count, mean, stddev, max, min of the totals and deltas.

    A grouped aggregation with partial (map-side) aggregation; the group count is
    small (ids x ages), so the shuffle carries only partial aggregates.
    """
    return by_axis(deltas, ids).groupBy(*ids, "axis", "ageOrExp").agg(*_trend_aggs())
