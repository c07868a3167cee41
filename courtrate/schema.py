"""Column layouts and the rated-category model of the basketball preset."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Raw CSV header of a season file, as delivered.
RAW_HEADER = (
    "Rk,Player,Pos,Age,Tm,G,GS,MP,FG,FGA,FG%,3P,3PA,3P%,2P,2PA,2P%,eFG%,"
    "FT,FTA,FT%,ORB,DRB,TRB,AST,STL,BLK,TOV,PF,PTS"
)

# Staged lines carry the season year as field 0, so a data line has 31 fields.
STAGED_FIELD_COUNT = 31

# Output names of the integer fields and their positions in a staged line.
INT_FIELDS = (("age", 4), ("GP", 6), ("GS", 7))
# Output names of the decimal fields, positions 8 to 30 of a staged line.
DOUBLE_FIELDS = (
    "MP", "FG", "FGA", "FGP", "3P", "3PA", "3PP", "2P", "2PA", "2PP", "eFG",
    "FT", "FTA", "FTP", "ORB", "DRB", "TRB", "AST", "STL", "BLK", "TOV", "PF", "PTS",
)
DOUBLE_FIRST_POSITION = 8
# Text fields: name, position and team.
STRING_FIELDS = (("name", 2), ("position", 3), ("team", 5))

# Every numeric field in the order rejects report the first failure.
NUMERIC_CHECK_ORDER = tuple(n for n, _ in INT_FIELDS) + DOUBLE_FIELDS

STAGED_COLUMNS = ("line_id", "league", "year", "line")

PARSED_COLUMNS = (
    "line_id", "league", "year", "name", "position", "age", "team", "GP", "GS",
) + DOUBLE_FIELDS

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("league", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("team", T.StringType()),
        T.StructField("GP", T.IntegerType()),
        T.StructField("GS", T.IntegerType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in DOUBLE_FIELDS]
)

SEASON_KEYS = ("league", "year")
PLAYER_KEYS = ("league", "name")


@dataclass(frozen=True)
class Category:
    """One rated category.

    ``stat`` is the parsed input column.  A category with a ``weight`` is a rate:
    its contribution is the weighted impact ``(stat - season mean) * weight``,
    which is then standardised.  Without a weight it is a count, standardised
    directly.  ``sign`` is -1 where fewer is better.
    """

    name: str
    ordinal: int
    stat: str
    weight: str | None
    sign: int

    @property
    def alias(self) -> str:
        """Lower-case label used in per-season statistic names (``3P`` -> ``tp``)."""
        label = self.stat.lower()
        return "t" + label[1:] if label.startswith("3") else label

    @property
    def impact(self) -> str:
        """Name of the weighted impact column of a rate category (``fgw``, ``ftw``)."""
        return self.name.lower() + "w"

    @property
    def z(self) -> str:
        return "z" + self.name

    @property
    def n(self) -> str:
        return "n" + self.name


# The nine rated categories of the basketball preset: name, order, input column,
# weighting attempts column (rates only) and sign (-1 where fewer is better).
BASKETBALL_CATEGORIES = (
    Category("FG", 1, "FGP", "FGA", 1),
    Category("FT", 2, "FTP", "FTA", 1),
    Category("3P", 3, "3P", None, 1),
    Category("TRB", 4, "TRB", None, 1),
    Category("AST", 5, "AST", None, 1),
    Category("STL", 6, "STL", None, 1),
    Category("BLK", 7, "BLK", None, 1),
    Category("TOV", 8, "TOV", None, -1),
    Category("PTS", 9, "PTS", None, 1),
)


def categories_from_table(rating_categories: DataFrame) -> tuple[Category, ...]:
    """Read the category list from a ``rating_categories`` table, in ordinal order.

    The table is a fixed, tiny configuration table (one row per category), so
    collecting it to build column expressions is bounded.
    """
    rows = rating_categories.select(
        "category", "ordinal", "stat_column", "weight_column", "sign"
    ).collect()
    cats = [
        Category(r["category"], int(r["ordinal"]), r["stat_column"], r["weight_column"], int(r["sign"]))
        for r in rows
    ]
    return tuple(sorted(cats, key=lambda c: c.ordinal))


def z_columns(categories) -> list[str]:
    return [c.z for c in categories]


def n_columns(categories) -> list[str]:
    return [c.n for c in categories]


def rated_columns(categories=BASKETBALL_CATEGORIES) -> list[str]:
    """Column order of the rated player table."""
    return (
        list(PARSED_COLUMNS)
        + ["experience"]
        + z_columns(categories)
        + ["zTOT"]
        + n_columns(categories)
        + ["nTOT"]
    )


TREND_STATS = ("count", "mean", "stddev", "max", "min")
TREND_MEASURES = ("valueZ", "valueN", "deltaZ", "deltaN")
TREND_COLUMNS = tuple(f"{m}_{s}" for m in TREND_MEASURES for s in TREND_STATS)
