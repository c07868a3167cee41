"""Finding players by name and spotting differently written names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtrate.functions.names import normalize_name, normalized_name


def player_names(parsed: DataFrame) -> DataFrame:
    """Per (league, exact name): rows, first and last year, and the normalised name.

    Names are aggregated first, so the UDF sees each distinct name once per league.
    """
    g = parsed.groupBy("league", "name").agg(
        F.count(F.lit(1)).alias("rows"), F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )
    return g.withColumn("norm_name", normalized_name(F.col("name")))


def player_name_search(parsed: DataFrame, q: str) -> DataFrame:
    """Careers whose normalised name equals the normalised query; an empty query matches nothing."""
    target = normalize_name(q) or ""
    names = player_names(parsed)
    return names.filter((F.lit(target) != F.lit("")) & (F.col("norm_name") == F.lit(target))).select(
        "league", "name", "rows", "first_year", "last_year"
    )


def name_variants(parsed: DataFrame) -> DataFrame:
    """Names of one league that differ exactly but share their normalised form."""
    names = player_names(parsed)
    forms = names.groupBy("league", "norm_name").agg(F.count(F.lit(1)).cast("int").alias("variants"))
    shared = forms.filter(F.col("variants") > 1)
    return names.join(shared, ["league", "norm_name"]).select("league", "name", "norm_name", "variants", "rows")
