"""Repair quarantined lines whose true values follow from the line or from the player's other seasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtrate.functions.text import field, split_fields, trim_control, valid_decimal, valid_int
from courtrate.operators.cleaning import NUMERIC_POSITIONS
from courtrate.schema import PLAYER_KEYS, STRING_FIELDS

_POSITION = dict(NUMERIC_POSITIONS) | dict(STRING_FIELDS)
_BLANKS = r"[\x00-\x20]*"
_PART = _BLANKS + r'([^",\x00-\x20](?:[^",]*[^",\x00-\x20])?)' + _BLANKS
# A staged line up to its name field, which is written "last name, first name" in double quotes.
INVERTED_NAME = r'^([^,]*,[^,]*,)"' + _PART + "," + _PART + r'"(?=,)'


def birth_years(accepted: DataFrame) -> DataFrame:
    """``league, name, born`` of the players whose every recorded age gives the same year of birth."""
    born = F.col("year") - F.col("age")
    years = accepted.filter("age >= 1").groupBy(*PLAYER_KEYS).agg(F.min(born).alias("born"), F.max(born).alias("latest"))
    return years.filter("born = latest").drop("latest")


def points_scored(fields: Column) -> Column:
    """Two points a field goal, one a free throw and one more a three-pointer; NULL where one is not a number.

    Decimals keep the text exact: 5.1 field goals are 10.2 points.
    """

    def number(name: str) -> Column:
        text = trim_control(field(fields, _POSITION[name]))
        return F.when(valid_decimal(text), text.try_cast("decimal(30,10)"))

    return (2 * number("FG") + number("FT") + number("3P")).cast("string")


def repair_lines(rejects: DataFrame, accepted: DataFrame) -> DataFrame:
    """Rejected lines after all repairs: ``line_id, league, year, line, repairs``.

    ``repairs`` names those that changed the line, in the order in which they are made:

    - ``name``: ``"Doe, Jane"`` becomes ``Jane Doe``. Its comma had moved all later fields.
    - ``age``: an unreadable age follows from the birth year that the ``accepted`` rows of the player agree on.
    - ``PTS``: blank points follow from the baskets made.

    A repaired line may still have other faults, so it has to be parsed again.
    """
    turned = F.regexp_replace("line", INVERTED_NAME, "$1$3 $2")
    lines = rejects.select(
        "line_id",
        "league",
        "year",
        F.coalesce(turned != F.col("line"), F.lit(False)).alias("turned"),
        split_fields(turned).alias("fields"),
    ).withColumn("name", field(F.col("fields"), _POSITION["name"]))
    lines = lines.join(birth_years(accepted), list(PLAYER_KEYS), "left")

    fields = F.col("fields")
    refused = ~valid_int(trim_control(field(fields, _POSITION["age"])))
    age = F.when(refused, (F.col("year") - F.col("born")).cast("string"))
    points = F.when(trim_control(field(fields, _POSITION["PTS"])) == "", points_scored(fields))
    lines = lines.withColumns({"age": age, "points": points})

    def repaired(value: Column, at: Column) -> Column:
        return (
            F.when(at == _POSITION["age"], F.coalesce("age", value))
            .when(at == _POSITION["PTS"], F.coalesce("points", value))
            .otherwise(value)
        )

    made = F.array(
        F.when(F.col("turned"), "name"), F.when(F.col("age").isNotNull(), "age"), F.when(F.col("points").isNotNull(), "PTS")
    )
    return lines.select(
        "line_id", "league", "year", F.array_join(F.transform("fields", repaired), ",").alias("line"),
        F.array_compact(made).alias("repairs"),
    )
