"""Players over a league's whole history: persons, career values, forecasts, and past statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtrate.functions.names import normalized_name
from courtrate.operators.ordered import rank_from_top
from courtrate.operators.rosters import birth_year
from courtrate.plans.joins import write_intermediate
from courtrate.schema import SEASON_KEYS

SEASON = list(SEASON_KEYS)
FORECAST_YEARS = 5


def counted_first() -> Column:
    """Orders a player's rows of one year: combined rows of traded players, then most games, then the smaller id."""
    return F.struct(F.coalesce(F.col("team") == "TOT", F.lit(False)), "GP", -F.col("line_id"))


def all_time_value(rated: DataFrame, totals: DataFrame, persons: DataFrame) -> DataFrame:
    """Rank the persons of a league by the sum of their best-supported yearly ratings.

    ``totals`` has ``nTOT_defined`` and ``persons`` has ``person_id``, both by ``line_id``.
    """
    rows = (
        rated.select("line_id", "league", "name", "year", "team", "GP")
        .join(totals.select("line_id", "nTOT_defined"), "line_id")
        .join(persons.select("line_id", "person_id"), "line_id")
    )
    years = rows.groupBy("league", "person_id", "name", "year").agg(F.max_by("nTOT_defined", counted_first()).alias("value"))
    # A person has few seasons. Adding them in a fixed order lets equal careers tie exactly.
    values = F.array_sort(F.collect_list("value"))
    careers = (
        years.filter("value IS NOT NULL")
        .groupBy("league", "person_id", "name")
        .agg(
            F.count("*").alias("seasons"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.aggregate(values, F.lit(0.0), lambda total, v: total + v).alias("career_value"),
            F.max("value").alias("best_value"),
        )
    )
    # Ranking reads the values twice, and they take far longer to work out than to store.
    return rank_from_top(write_intermediate(careers, "career-values"), ["league"], "career_value")


def forecast(rated: DataFrame, trend: DataFrame, years: int = FORECAST_YEARS) -> DataFrame:
    """Project every current player's nTOT along the mean changes of their league's age trend.

    The sums of changes are worked out once per league and starting age.
    """
    last = rated.groupBy("league").agg(F.max("year").alias("year"))
    current = rated.join(last, ["league", "year"]).groupBy("league", "name", "year").agg(
        F.max_by(F.struct("age", "nTOT"), counted_first()).alias("start")
    )
    current = current.select("league", "name", "year", "start.*").filter("age >= 1 AND nTOT IS NOT NULL")
    steps = current.select("league", "age").distinct().select(
        "league", "age", F.explode(F.sequence(F.lit(1), F.lit(years))).alias("passed")
    )
    changes = trend.filter("axis = 'age'").select("league", (F.col("ageOrExp")).alias("to_age"), "deltaN_mean")
    known = steps.withColumn("to_age", F.col("age") + F.col("passed")).join(changes, ["league", "to_age"], "left")
    so_far = Window.partitionBy("league", "age").orderBy("passed")
    sums = known.select(
        "league",
        "age",
        "passed",
        F.when(F.count("deltaN_mean").over(so_far) == F.col("passed"), F.sum("deltaN_mean").over(so_far)).alias("change"),
    )
    return current.join(sums, ["league", "age"]).select(
        "league",
        "name",
        (F.col("year") + F.col("passed")).alias("year"),
        (F.col("age") + F.col("passed")).alias("age"),
        F.col("nTOT").alias("last_nTOT"),
        (F.col("nTOT") + F.col("change")).alias("projected_nTOT"),
    )


def person_rows(parsed: DataFrame) -> DataFrame:
    """Every parsed row's ``person_id``: one person has one normalised name and a chain of birth years.

    A row without a birth year joins its name's only person that has one.
    """
    spellings = parsed.select("league", "name").distinct().withColumn("norm_name", normalized_name("name"))
    rows = birth_year(parsed).select("line_id", "league", "name", "year", "birth_year").join(spellings, ["league", "name"])
    key = ["league", "norm_name"]
    along = Window.partitionBy(*key).orderBy("birth_year")
    starts = F.when(F.col("birth_year") - F.lag("birth_year").over(along) <= 1, 0).otherwise(1)
    births = rows.filter("birth_year IS NOT NULL").select(*key, "birth_year").distinct().withColumn("starts", starts)
    births = births.select(*key, "birth_year", F.sum("starts").over(along).alias("chain"))
    dated = rows.join(births, [*key, "birth_year"])
    persons = dated.groupBy(*key, "chain").agg(F.min("line_id").alias("person_id"))
    only = persons.groupBy(*key).agg(F.count("*").alias("persons"), F.first("chain").alias("chain")).filter("persons = 1")
    undated = rows.filter("birth_year IS NULL").join(only.drop("persons"), key, "left")
    columns = ["line_id", "league", "name", "year", "birth_year", "norm_name", "chain"]
    chained = dated.select(columns).unionByName(undated.select(columns))
    # Undated rows that join a person can have the smallest id.
    lowest = chained.filter("chain IS NOT NULL").groupBy(*key, "chain").agg(F.min("line_id").alias("person_id"))
    return chained.join(lowest, [*key, "chain"], "left").select(
        "line_id", "league", "name", "year", "birth_year", F.coalesce("person_id", "line_id").alias("person_id")
    )


def registry(rows: DataFrame) -> DataFrame:
    """One row per person of ``person_rows``, under the name on most rows."""
    # Few spellings and years per person; strings compare by code point.
    names = rows.groupBy("person_id", "name").agg(F.count("*").alias("rows"))
    most = F.array_sort(F.collect_list(F.struct((-F.col("rows")).alias("order"), "name")))
    names = names.groupBy("person_id").agg(
        F.element_at(most, 1)["name"].alias("name"), F.array_sort(F.collect_set("name")).alias("spellings")
    )
    spans = rows.groupBy("person_id").agg(
        F.first("league").alias("league"),
        F.min("birth_year").alias("birth_year"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct("year").alias("seasons"),
        F.count("*").alias("rows"),
    )
    return names.join(spans, "person_id").select(
        "person_id", "league", "name", "spellings", "birth_year", "first_year", "last_year", "seasons", "rows"
    )


def delivery_statistics(parsed: DataFrame, categories) -> DataFrame:
    """Mergeable statistics of every delivery and category: ``delivery_id, category, rows, mean, squares``.

    ``squares`` sums the squared distances from the mean.
    """
    parts = [
        F.struct(
            F.lit(c.name).alias("category"), F.avg(c.stat).alias("mean"), (F.var_pop(c.stat) * F.count(c.stat)).alias("squares")
        )
        for c in categories
    ]
    found = parsed.groupBy("delivery_id").agg(F.count("*").alias("rows"), F.array(*parts).alias("parts"))
    return found.select("delivery_id", "rows", F.explode("parts").alias("part")).select("delivery_id", "part.*", "rows")


def baseline_history(files: DataFrame, statistics: DataFrame, categories) -> DataFrame:
    """Mean and deviation of each season's categories just before and after every delivery.

    ``files`` has one row per delivery with its ``year``. A season has few files and
    deliveries, so its states are merged from their statistics alone.
    """
    events = files.select(*SEASON, "delivery_id", F.struct("delivered_at", "delivery_id").alias("at"))
    arrived = files.select(*SEASON, "file_name", F.struct("delivered_at", "delivery_id").alias("then"))
    seen = events.join(arrived, SEASON).filter(F.col("then") <= F.col("at"))
    states = []
    for moment, known in (("before", seen.filter(F.col("then") < F.col("at"))), ("after", seen)):
        newest = known.groupBy("delivery_id", "file_name").agg(F.max("then").alias("then"))
        parts = newest.select("delivery_id", F.col("then.delivery_id").alias("part_id")).join(
            statistics.withColumnRenamed("delivery_id", "part_id"), "part_id"
        )
        key = ["delivery_id", "category"]
        whole = parts.groupBy(*key).agg(F.sum("rows").alias("n"), (F.sum(F.col("rows") * F.col("mean")) / F.sum("rows")).alias("m"))
        apart = F.col("squares") + F.col("rows") * (F.col("mean") - F.col("m")) ** 2
        spread = parts.join(whole, key).groupBy(*key, "n", "m").agg(F.sum(apart).alias("squares"))
        states.append(
            spread.select(
                *key,
                F.col("n").alias(f"rows_{moment}"),
                F.col("m").alias(f"mean_{moment}"),
                F.when(F.col("n") > 1, F.sqrt(F.col("squares") / (F.col("n") - 1))).alias(f"stddev_{moment}"),
            )
        )
    names = F.explode(F.array(*[F.lit(c.name) for c in categories]))
    every = files.select("delivery_id", *SEASON, names.alias("category"))
    joined = every.join(states[0], ["delivery_id", "category"], "left").join(states[1], ["delivery_id", "category"], "left")
    return joined.fillna(0, ["rows_before", "rows_after"]).select(
        "delivery_id",
        *SEASON,
        "category",
        *[f"{s}_{m}" for s in ("rows", "mean", "stddev") for m in ("before", "after")],
    )
